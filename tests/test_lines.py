import pytest
from pyspark.sql import functions as F

from logloom.operators import access_log, publish, sequences
from logloom.plans import lines as plans
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

CASES = [
    (plans.number_lines, plans.NUMBER_LINES_SQL),
    (plans.head_lines, plans.HEAD_LINES_SQL),
    (plans.chunk_bounds, plans.CHUNK_BOUNDS_SQL),
    (plans.sliding_pairs, plans.SLIDING_PAIRS_SQL),
    (plans.ordered_concat, plans.ORDERED_CONCAT_SQL),
    (plans.publish_lines, plans.PUBLISH_LINES_SQL),
    (plans.publish_chunks, plans.PUBLISH_CHUNKS_SQL),
    (plans.request_error_rates, plans.REQUEST_ERROR_RATES_SQL),
    (plans.read_committed_lines, plans.READ_COMMITTED_LINES_SQL),
    (plans.chunk_integrity, plans.CHUNK_INTEGRITY_SQL),
    (plans.load_status, plans.LOAD_STATUS_SQL),
    (plans.access_log_table, plans.ACCESS_LOG_TABLE_SQL),
]


@pytest.mark.parametrize("which", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, job, sql, which):
    d = sf_dir(which) if which != "odd" else sf_dir("0.01").replace("sf0.01", "odd")
    assert_same(job(spark, d), duck(d), sql)


def test_numbering_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(f"f{i % 3}", i * 10, f"line {i}") for i in range(500)],
                               "file_name string, byte_offset long, value string")
    a = {tuple(r) for r in sequences.number_lines(df).collect()}
    b = {tuple(r) for r in sequences.number_lines(df.repartition(17).union(df.limit(50)),
                                                  max_group_rows=0).collect()}
    assert a == b and sorted(r[0] for r in a) == list(range(500))


def test_short_input_gives_one_short_run(spark):
    df = spark.createDataFrame([(0, "only")], "line_no long, value string")
    assert [(r.run_start, r.lines) for r in sequences.sliding_runs(df, 1, 2).collect()] == [(0, ["only"])]


def test_chunks_failed_run_then_rerun(spark, scratch):
    # Lines invented for the test; chunk 1 is made to fail on the first run.
    df = spark.createDataFrame([(i, f"l{i}") for i in range(25)], "line_no long, value string")
    with pytest.raises(publish.PublishError):
        broken = F.when(F.col("line_no") == 15, F.raise_error(F.lit("unreadable line"))).otherwise(F.col("value"))
        publish.publish_chunks(df.withColumn("value", broken), scratch, load_id=7, size=10)
    states = lambda: sorted((r.chunk, r.state) for r in spark.read.parquet(f"{scratch}/manifest").collect())
    assert states() == [(0, "committed"), (1, "aborted"), (2, "committed")]
    kept = publish.read_committed(spark.read.parquet(f"{scratch}/rows"), spark.read.parquet(f"{scratch}/manifest"))
    assert sorted(int(r.key) for r in kept.collect()) == [*range(10), *range(20, 25)]
    first = publish.publish_chunks(df, scratch, load_id=7, size=10)
    got = sorted((r.chunk, int(r.key), r.value) for r in first.collect())
    assert got == [(i // 10, i, f"l{i}") for i in range(25)]
    assert states() == [(0, "committed"), (1, "aborted"), (1, "committed"), (2, "committed")]
    again = publish.publish_chunks(df, scratch, load_id=7, size=10)
    assert again.count() == 25 and len(states()) == 4
    committed = spark.read.parquet(f"{scratch}/manifest").where(F.col("state") == "committed")
    bounds = sorted((r.chunk, r.first_index, r.last_index, r.line_count) for r in committed.collect())
    assert bounds == [(0, 0, 9, 10), (1, 10, 19, 10), (2, 20, 24, 5)]


def test_text_files_numbered_in_file_order(spark, scratch):
    import os

    # Invented log lines spread over three files.
    files = {"b.log": [f"b{i}" for i in range(700)], "a.log": [f"a{i}" for i in range(1200)],
             "c.log": ["", "c1", "c2 é"]}
    for name, rows in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(rows) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((r.line_no, r.value)
                     for r in sequences.number_text_lines(spark, scratch, max_group_rows=0).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [v for name in sorted(files) for v in files[name]]
    assert got == list(enumerate(expected))


def test_common_friends_property(spark):
    import itertools
    import random

    from logloom.operators import graph

    for seed in range(3):
        rnd = random.Random(seed)
        sets = {u: set(rnd.sample(range(20), rnd.randint(0, 8))) - {u} for u in range(1, 30)}
        raw = [f"{u}, " + " ".join(map(str, sorted(fs) * 2)) for u, fs in sets.items()]
        lines = spark.createDataFrame([(x,) for x in raw + raw[:5]], "value string")
        lists = graph.parse_friend_lines(lines).lists
        got = {(r.a, r.b): r.shared
               for r in graph.common_friends(graph.friend_edges(lists), bucket_users=3).collect()}
        exp = {(a, b): len(sets[a] & sets[b]) for a, b in itertools.combinations(sorted(sets), 2)
               if sets[a] & sets[b]}
        assert got == exp


def test_odd_access_lines(spark, scratch):
    # Made-up lines: quotes inside fields, spaces in the path, and each way of being unreadable.
    head = 'h - - [28/Feb/2026:13:05:09 +0100] '
    good = ['1.2.3.4 - bob [02/Mar/2026:13:05:09 +0000] "GET /a  b HTTP/1.1" 200 12 "-" "x \\"q\\" y"\r',
            head + '"GET / HTTP/1.0" 404 - "" "' + '\\"x' * 20_000 + '"']
    bad = {"junk": "not an access log line", "a\nb\nc\nd\ne\nf\ng\nh": "not an access log line",
           head + '"GET / HTTP/1.0" 404 9 "" "a\\"': "not an access log line",
           head + '"GET /" 404 9 "" "a"': "request without method, path and protocol",
           head + '"GET / HTTP/1.0" 404 99999999999999999999 "" "a"': "size out of range",
           head.replace("28", "30") + '"GET / HTTP/1.0" 404 9 "" "a"': "time does not exist"}
    lines = [("f", i, value) for i, value in enumerate([*good, "", "\r", *bad])]
    access_log.write_access_log(spark.createDataFrame(lines * 2, "file_name string, byte_offset long, value string"),
                                f"{scratch}/t", f"{scratch}/q")
    first, second = access_log.read_access_log(spark, f"{scratch}/t").orderBy("byte_offset").collect()
    assert (first.user, first.method, first.path, first.protocol, first.status, first.bytes, first.referer, first.agent) == \
        ("bob", "GET", "/a  b", "HTTP/1.1", 200, 12, None, 'x \\"q\\" y')
    assert second.user is None and second.bytes is None and second.referer == "" and len(second.agent) == 60_000
    assert {r.text: r.reason for r in spark.read.parquet(f"{scratch}/q").collect()} == bad


def test_publishing_stops_after_too_many_failed_chunks(spark, scratch):
    # Lines invented for the test, none of which can be read.
    df = spark.createDataFrame([(i, "l") for i in range(80)], "line_no long, value string")
    with pytest.raises(publish.PublishError, match="not tried"):
        publish.publish_chunks(df.withColumn("value", F.raise_error(F.concat(F.lit("unreadable "), "value")).cast("string")), scratch, 1, size=10, max_failed=2)
    assert spark.read.parquet(f"{scratch}/manifest").count() == 2
    assert publish.publish_chunks(df, scratch, 1, size=10).count() == 80
