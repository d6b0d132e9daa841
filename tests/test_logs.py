import collections
import math

import pyarrow.parquet as pq
import pytest
from logloom.plans import logs as plans
from logloom.sources.log import log_table
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

SQL_CASES = [
    (plans.topic_counts, plans.TOPIC_COUNTS_SQL),
    (plans.offset_ranges, plans.OFFSET_RANGES_SQL),
    (plans.partition_counts, plans.PARTITION_COUNTS_SQL),
    (plans.payload_bytes, plans.PAYLOAD_BYTES_SQL),
    (plans.topic_positions, plans.TOPIC_POSITIONS_SQL),
    (plans.sorted_partition_report, plans.SORTED_PARTITION_REPORT_SQL),
    (plans.redelivered_records, plans.REDELIVERED_RECORDS_SQL),
    (plans.hourly_topic_volume, plans.HOURLY_TOPIC_VOLUME_SQL),
    (plans.late_records, plans.LATE_RECORDS_SQL),
    (plans.offset_holes, plans.OFFSET_HOLES_SQL),
    (plans.key_churn_hourly, plans.KEY_CHURN_HOURLY_SQL),
    (plans.partition_skew_report, plans.PARTITION_SKEW_REPORT_SQL),
    (plans.daily_payment_totals, plans.DAILY_PAYMENT_TOTALS_SQL),
]


def odd_dir():
    return sf_dir("0.01").replace("sf0.01", "odd")


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, job, sql):
    d = sf_dir("0.01")
    assert_same(job(spark, d), duck(d), sql)


def records(d):
    t = pq.read_table(f"{d}/log_records.parquet").to_pylist()
    seen = {}
    for r in t:
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return seen


def dec(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


@pytest.mark.parametrize("which", ["0.01", "odd"])
def test_decode_and_format_against_python(spark, which):
    d = sf_dir(which) if which != "odd" else odd_dir()
    recs = records(d)
    got = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in plans.decode_records(spark, d).collect()}
    assert got == {k: (dec(r["key"]), dec(r["value"])) for k, r in recs.items()}
    lines = {(r.topic, r.partition, r.offset): r.line for r in plans.format_record_lines(spark, d).collect()}
    k0 = next(iter(recs))
    r0 = recs[k0]
    assert lines[k0] == f"{dec(r0['key']) if r0['key'] is not None else 'null'} --> " \
                        f"{dec(r0['value']) if r0['value'] is not None else 'null'}"
    assert len(lines) == len(recs)


def valid(b):
    if b is None:
        return True
    try:
        bytes(b).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_invalid_text_against_python(spark):
    d = odd_dir()
    recs = records(d)
    exp = {k: (not valid(r["key"]), not valid(r["value"])) for k, r in recs.items()
           if not valid(r["key"]) or not valid(r["value"])}
    got = {(r.topic, r.partition, r.offset): (r.bad_key, r.bad_value)
           for r in plans.invalid_text_records(spark, d).collect()}
    assert got == exp and got


def test_latest_value_per_key_against_python(spark):
    d = odd_dir()
    best = {}
    for k, r in records(d).items():
        if r["key"] is None:
            continue
        kk = (r["topic"], r["partition"], bytes(r["key"]))
        if kk not in best or r["offset"] > best[kk]["offset"]:
            best[kk] = r
    exp = {(t, p, dec(k)): (dec(r["value"]), r["offset"]) for (t, p, k), r in best.items()
           if r["value"] is not None}
    got = {(r.topic, r.partition, r.key): (r.value, r.offset)
           for r in plans.latest_value_per_key(spark, d).collect()}
    assert got == exp


def test_new_messages_against_python(spark):
    d = odd_dir()
    stored = set(pq.read_table(f"{d}/stored_messages.parquet").column("msg").to_pylist())
    exp = {dec(r["value"]) for r in records(d).values() if r["value"] is not None} - stored
    got = [r.msg for r in plans.new_messages(spark, d).collect()]
    assert len(got) == len(set(got)) and set(got) == exp


def test_hot_and_heavy_keys_against_python(spark):
    d = sf_dir("0.01")
    counts = collections.Counter()
    totals = collections.Counter()
    for r in records(d).values():
        totals[r["topic"]] += 1
        if r["key"] is not None:
            counts[(r["topic"], bytes(r["key"]))] += 1
    heavy = {(t, dec(k)) for (t, k), n in counts.items() if n >= 0.01 * totals[t]}
    got = {(r.topic, r.key): r.est_records for r in plans.approx_heavy_keys(spark, d).collect()}
    assert set(got) == heavy
    for (t, k), est in got.items():
        assert abs(est - counts[(t, k.encode())]) <= 0.001 * totals[t]
    hot = plans.hot_keys_per_topic(spark, d).collect()
    for t in totals:
        ranked = sorted(((-n, k) for (tt, k), n in counts.items() if tt == t))[:10]
        rows = sorted((r for r in hot if r.topic == t), key=lambda r: r.position)
        assert [(r.key, r.records) for r in rows] == [(dec(k), -n) for n, k in ranked]
        assert all(math.isclose(r.share, r.records / totals[t]) for r in rows)


def test_approx_distinct_and_quantiles(spark):
    d = sf_dir("0.01")
    recs = records(d)
    keys = collections.defaultdict(set)
    sizes = collections.defaultdict(list)
    for r in recs.values():
        if r["key"] is not None:
            keys[r["topic"]].add(bytes(r["key"]))
        if r["value"] is not None:
            sizes[r["topic"]].append(len(r["value"]))
    for r in plans.approx_distinct_keys(spark, d).collect():
        exact = len(keys[r.topic])
        assert abs(r.distinct_keys - exact) <= 0.05 * exact
    for r in plans.approx_value_size_quantiles(spark, d).collect():
        s = sorted(sizes[r.topic])
        n = len(s)
        assert r.sizes == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert s[lo - 1] <= v <= s[hi - 1]


@pytest.mark.parametrize("which", ["0.01", "odd"])
def test_block_scans_match_sql(spark, which):
    from logloom.operators import log_metrics as lm
    from logloom.sources.log import log_table

    d = sf_dir(which) if which != "odd" else odd_dir()
    log = log_table(d).read(spark)
    assert_same(lm.late_records(log, 0.0, max_group_rows=0), duck(d), plans.LATE_RECORDS_SQL)
    assert_same(lm.offset_holes(log, max_group_rows=0), duck(d), plans.OFFSET_HOLES_SQL)


def test_partition_report_sorts_as_text(spark):
    import datetime as dt

    from logloom.operators import log_metrics as lm
    from logloom.sources.log import LOG_SCHEMA

    t = dt.datetime(2026, 3, 2)
    rows = [(None, None, "a", p, o, t, 0) for p in (2, 10, 1) for o in range(p)]
    got = [(r.position, r.line) for r in
           lm.sorted_partition_report(spark.createDataFrame(rows, LOG_SCHEMA)).orderBy("position").collect()]
    assert got == [(1, "a 1 1"), (2, "a 10 10"), (3, "a 2 2")]


def test_empty_keys_count_as_keys(spark):
    from logloom.operators.sketches import approx_distinct_keys

    rows = [("t", bytearray(k)) for k in (b"", b"a", b"b", b"")] + [("t", None), ("u", bytearray(b"")), ("v", None)]
    got = approx_distinct_keys(spark.createDataFrame(rows, "topic string, key binary")).collect()
    assert {r.topic: r.distinct_keys for r in got} == {"t": 3.0, "u": 1.0, "v": 0.0}
