"""Properties: numbering does not depend on partitioning; summaries equal plain Python."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom.operators import sequences

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None, "c"]), st.integers(0, 5), st.integers(-3, 3)),
    min_size=1, max_size=60, unique_by=lambda r: r[1] * 1000 + r[2] * 7 + hash(r[0]) % 97)


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, parts=st.integers(1, 7), blocked=st.booleans())
def test_number_rows_matches_sorted_enumeration(spark, rows, parts, blocked):
    data = [(g, k, v, i) for i, (g, k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, k int, v int, id long").repartition(parts)
    out = sequences.number_rows(df, [F.col("k").asc(), F.col("v").desc(), F.col("id").asc()], ["g"], "n",
                                max_group_rows=0 if blocked else 10**6)
    got = {r.id: r.n for r in out.collect()}
    expected = {}
    for g in {r[0] for r in data}:
        members = sorted((r for r in data if r[0] == g), key=lambda r: (r[1], -r[2], r[3]))
        expected.update({r[3]: i for i, r in enumerate(members)})
    assert got == expected


@settings(max_examples=6, deadline=None)
@given(n=st.integers(0, 25), size=st.integers(1, 4))
def test_sliding_runs_match_python(spark, n, size):
    df = spark.createDataFrame([(i, f"l{i}") for i in range(n)], "line_no long, value string")
    got = sorted((r.run_start, tuple(r.lines)) for r in sequences.sliding_runs(df, n, size).collect())
    values = [f"l{i}" for i in range(n)]
    if n == 0:
        expected = []
    elif n < size:
        expected = [(0, tuple(values))]
    else:
        expected = [(s, tuple(values[s:s + size])) for s in range(n - size + 1)]
    assert got == expected


@settings(max_examples=6, deadline=None)
@given(n=st.integers(0, 5000), size=st.integers(1, 1200))
def test_chunk_bounds_match_python(spark, n, size):
    got = sorted(tuple(r) for r in sequences.chunk_bounds(n, spark, size).collect())
    expected = [(c, c * size, min((c + 1) * size, n) - 1, min((c + 1) * size, n) - c * size)
                for c in range((n + size - 1) // size)]
    assert got == expected


log_rows = st.lists(st.tuples(st.sampled_from([0, 1, 2]), st.integers(0, 40), st.integers(0, 30)),
                    min_size=1, max_size=80)


@settings(max_examples=6, deadline=None)
@given(rows=log_rows, blocked=st.booleans())
def test_late_records_and_holes_match_python(spark, rows, blocked):
    import datetime as dt

    from logloom.operators import log_metrics
    from logloom.sources.log import LOG_SCHEMA

    t0 = dt.datetime(2026, 3, 2)
    # One timestamp per coordinate, so repeated coordinates are exact copies.
    first = {}
    for p, o, s in rows:
        first.setdefault((p, o), s)
    data = [(None, None, "t", p, o, t0 + dt.timedelta(seconds=first[(p, o)]), 0) for p, o, _ in rows]
    log = spark.createDataFrame(data, LOG_SCHEMA).repartition(3)
    limit = 0 if blocked else 10**6
    got_late = {(r.partition, r.offset): r.lateness_seconds
                for r in log_metrics.late_records(log, 0.0, max_group_rows=limit).collect()}
    got_holes = sorted((r.partition, r.hole_from, r.hole_until)
                       for r in log_metrics.offset_holes(log, max_group_rows=limit).collect())
    exp_late, exp_holes = {}, []
    for p in {p for p, _ in first}:
        offs = sorted(o for q, o in first if q == p)
        best = None
        for o in offs:
            s = first[(p, o)]
            if best is not None and best > s:
                exp_late[(p, o)] = float(best - s)
            best = s if best is None else max(best, s)
        exp_holes += [(p, a + 1, b) for a, b in zip(offs, offs[1:]) if b - a > 1]
    assert got_late == exp_late
    assert got_holes == sorted(exp_holes)


emp_rows = st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.one_of(st.none(), st.integers(-3, 3))),
                    min_size=1, max_size=30)
