import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logloom.plans import streams as plans
from logloom.sources.log import KafkaLog, LogTable, log_table
from logloom.streaming import jobs
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck, spark_rows

CASES = [
    (plans.stream_partition_report, plans.STREAM_PARTITION_REPORT_SQL),
    (plans.secure_stream_partition_report, plans.SECURE_STREAM_PARTITION_REPORT_SQL),
    (plans.stream_throughput, plans.STREAM_THROUGHPUT_SQL),
    (plans.commit_after_output, plans.COMMIT_AFTER_OUTPUT_SQL),
    (plans.archive_log_table, plans.ARCHIVE_LOG_TABLE_SQL),
    (plans.seek_stream_read, plans.SEEK_STREAM_READ_SQL),
    (plans.assigned_stream_read, plans.ASSIGNED_STREAM_READ_SQL),
    (plans.sliding_window_records, plans.SLIDING_WINDOW_RECORDS_SQL),
    (plans.window_offset_ranges, plans.WINDOW_OFFSET_RANGES_SQL),
    (plans.event_time_window_counts, plans.EVENT_TIME_WINDOW_COUNTS_SQL),
    (plans.activity_sessions, plans.ACTIVITY_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, job, sql):
    d = sf_dir("0.01")
    assert_same(job(spark, d), duck(d), sql)


def split_log(src_dir, out_dir, parts=3, copies=True):
    """The log table dealt over ``parts`` files without any order, plus a file of copies."""
    t = pq.read_table(os.path.join(src_dir, "log_records.parquet"))
    n = t.num_rows
    t = t.take(np.random.default_rng(1).permutation(n))
    os.makedirs(out_dir, exist_ok=True)
    for i in range(parts):
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts),
                       os.path.join(out_dir, f"part-{i}.parquet"))
    if copies:
        pq.write_table(t.slice(0, n // 5), os.path.join(out_dir, f"part-{parts}.parquet"))
    return out_dir


def test_report_does_not_depend_on_batches_or_restarts(spark, scratch):
    d = sf_dir("0.01")
    files = split_log(d, os.path.join(scratch, "log"))
    exp = spark_rows(plans.stream_partition_report(spark, d))
    target, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    src = LogTable(files, "*.parquet", max_files_per_trigger=1)
    jobs.partition_report_job(src.read_stream(spark), target, ckpt)
    assert spark_rows(jobs.partition_report_result(spark, target)) == exp
    assert jobs.batch_reports(spark, target).select("batch_id").distinct().count() >= 3
    # Restart from the same checkpoint: nothing new, nothing recounted.
    jobs.partition_report_job(src.read_stream(spark), target, ckpt)
    assert spark_rows(jobs.partition_report_result(spark, target)) == exp
    # A lost checkpoint: a new query replays the whole log into the same target.
    jobs.partition_report_job(src.read_stream(spark), target, os.path.join(scratch, "ckpt2"))
    assert spark_rows(jobs.partition_report_result(spark, target)) == exp


def test_windows_and_throughput_over_many_batches(spark, scratch):
    d = sf_dir("0.01")
    files = split_log(d, os.path.join(scratch, "log"))
    src = LogTable(files, "*.parquet", max_files_per_trigger=1)
    t1, c1 = os.path.join(scratch, "w"), os.path.join(scratch, "wc")
    jobs.window_partials_job(src.read_stream(spark), t1, c1, by_partition=False)
    assert_same(jobs.event_time_window_counts_result(spark, t1), duck(d), plans.EVENT_TIME_WINDOW_COUNTS_SQL)
    t2, c2 = os.path.join(scratch, "t"), os.path.join(scratch, "tc")
    jobs.throughput_job(src.read_stream(spark), t2, c2)
    assert_same(jobs.throughput_result(spark, t2), duck(d), plans.STREAM_THROUGHPUT_SQL)
    t3, c3 = os.path.join(scratch, "a"), os.path.join(scratch, "ac")
    jobs.archive_job(src.read_stream(spark), t3, c3)
    assert_same(jobs.archive_result(spark, t3), duck(d), plans.ARCHIVE_LOG_TABLE_SQL)


def test_secure_report_needs_stores_and_reads_its_source(spark):
    with pytest.raises(ValueError):
        plans.secure_stream_partition_report(spark, sf_dir("0.01"), KafkaLog("h:9093", ("a",)))
    other = log_table(sf_dir("0.001"))
    assert_same(plans.secure_stream_partition_report(spark, sf_dir("0.01"), other), duck(sf_dir("0.001")),
                plans.STREAM_PARTITION_REPORT_SQL)


def test_sessions_join_over_batches_and_restarts(spark, scratch):
    d = sf_dir("0.01")
    src = LogTable(split_log(d, os.path.join(scratch, "log")), "*.parquet", max_files_per_trigger=1)
    target = os.path.join(scratch, "out")
    for checkpoint in ("first", "first", "second"):
        jobs.activity_job(src.read_stream(spark), target, os.path.join(scratch, checkpoint))
        assert_same(jobs.activity_sessions_result(spark, target), duck(d), plans.ACTIVITY_SESSIONS_SQL)


def test_empty_stream_throughput(spark, scratch):
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    target = os.path.join(scratch, "out")
    jobs.throughput_job(LogTable(empty).read_stream(spark), target, os.path.join(scratch, "c"))
    assert [tuple(r) for r in jobs.throughput_result(spark, target).collect()] == [(0, 0)]


def test_hourly_distinct_keys_within_bound(spark):
    d = sf_dir("0.01")
    exact = dict(((r[0], r[1]), r[2]) for r in duck(d).execute(
        """SELECT topic, epoch_us(date_trunc('hour', "timestamp")), count(DISTINCT key)
           FROM log_records GROUP BY ALL""").fetchall())
    got = plans.approx_distinct_keys_hourly(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.topic, int(r.hour_start.timestamp() * 1_000_000))]
        assert abs(r.distinct_keys - e) <= 0.05 * e


@pytest.mark.parametrize("length,slide", [("5 seconds", "2 seconds"), ("3 seconds", "3 seconds"), ("1 minute", "7 seconds")])
def test_panes_add_up_to_windows_of_any_length(spark, scratch, length, slide):
    log = log_table(sf_dir("0.01"))
    jobs.window_partials_job(log.read_stream(spark), f"{scratch}/out", f"{scratch}/state", False, length, slide)
    got = jobs.event_time_window_counts_result(spark, f"{scratch}/out")
    w = F.window("timestamp", length, slide)
    records = log.read(spark).select("topic", "partition", "offset", "timestamp").distinct()
    expected = records.groupBy(w.alias("w"), "topic").count().select("w.start", "w.end", "topic", "count")
    assert spark_rows(got) == spark_rows(expected)


def test_stateful_window_counts_match_exact_counts(spark, scratch):
    d = sf_dir("0.01")
    target = os.path.join(scratch, "out")
    jobs.stateful_window_counts_job(LogTable(d, "log_records.parquet").read_stream(spark), target,
                                    os.path.join(scratch, "c"))
    assert_same(jobs.stateful_window_counts_result(spark, target), duck(d), plans.EVENT_TIME_WINDOW_COUNTS_SQL)


def test_empty_log_gives_empty_results(spark, scratch):
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    for job, result in ((jobs.archive_job, jobs.archive_result), (jobs.partition_report_job, jobs.batch_reports),
                        (jobs.record_progress_job, jobs.record_progress_result)):
        target = os.path.join(scratch, job.__name__)
        job(LogTable(empty).read_stream(spark), target, f"{target}-c")
        assert result(spark, target).count() == 0


def test_groups_on_one_target_progress_apart(spark, scratch):
    d, target = sf_dir("0.001"), os.path.join(scratch, "out")
    for group in ("one", "two"):
        jobs.commit_after_output_job(LogTable(d, "log_records.parquet").read_stream(spark), target, os.path.join(scratch, group), group)
    rows = jobs.commit_after_output_result(spark, target).groupBy("consumer_group").count().collect()
    assert {r.consumer_group for r in rows} == {"one", "two"} and len({r["count"] for r in rows}) == 1
