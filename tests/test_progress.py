"""Consumed offsets as bitmaps: exact in any order, flat to read, and safe across crashes."""

import os
import random

import pytest
from pyspark.sql import functions as F

from logloom.sources.log import LogTable
from logloom.streaming import jobs
from logloom.streaming.app import JOBS, StreamSettings
from logloom.streaming.batches import BatchTable, Progress, RecordStore
from logloom.streaming.transactional import SqliteConnect, create_tables, message_table_job
from tests.test_sinks import stream_of, write_log

SCHEMA = "topic string, partition int, offset long"


def test_many_small_batches_read_one_state_each(spark, scratch):
    pick, progress, seen, read = random.Random(2), Progress(os.path.join(scratch, "p")), set(), []
    places = [("a", p, o) for p in (0, 1) for o in (0, 1, 32_767, 32_768, 32_769, *range(40_000, 40_200, 3))]
    for number in range(30):
        rows = pick.sample(places, 9) * 2
        batch = spark.createDataFrame(rows, SCHEMA).coalesce(1)
        new = progress.new_records(batch, "q", number)
        found = {tuple(r) for r in new.collect()}
        assert found == set(rows) - seen
        progress.record(new, "q", number)
        seen |= set(rows)
        read.append(progress._consumed(batch, "another.0")[0].count())
    assert max(read) <= 2 * 3  # two partitions with offsets in three buckets
    again = {tuple(r) for r in progress.new_records(batch, "q", 29).collect()}
    assert again == found  # the last batch, delivered again, consumes the same records


def test_crash_before_progress_counts_once_with_or_without_the_checkpoint(spark, scratch, monkeypatch):
    log = os.path.join(scratch, "log")
    write_log(spark, log, "a", [("t", 0, o, "k", "v") for o in (0, 3)])
    for restart in ("same", "other"):
        target, record = os.path.join(scratch, restart), Progress.record
        with monkeypatch.context() as patch:
            patch.setattr(Progress, "record", lambda *_: 1 / 0)
            try:
                jobs.partition_report_job(stream_of(spark, log), target, f"{target}-same")
            except Exception as error:
                assert "ZeroDivisionError" in str(error) or "division" in str(error)
        assert BatchTable(f"{target}/report").read(spark).count() == 1 and Progress.record is record
        assert jobs.partition_report_result(spark, target).count() == 0
        jobs.partition_report_job(stream_of(spark, log), target, f"{target}-{restart}")
        assert [tuple(r) for r in jobs.partition_report_result(spark, target).collect()] == [("t", 0, 2, 0, 4)]


def test_topics_named_like_numbers_are_archived_with_others(spark, scratch):
    log, target = os.path.join(scratch, "log"), os.path.join(scratch, "out")
    write_log(spark, log, "a", [("2024", 0, 0, "k", "v")])
    source = LogTable(log, "*.parquet", max_files_per_trigger=1)
    jobs.archive_job(source.read_stream(spark), target, os.path.join(scratch, "c"))
    write_log(spark, log, "b", [("2024", 0, 0, "k", "v"), ("2024", 0, 1, "k", "v"), ("web", 0, 0, "k", "v")])
    jobs.archive_job(source.read_stream(spark), target, os.path.join(scratch, "c"))
    assert sorted((r.topic, r.offset) for r in jobs.archive_result(spark, target).collect()) == [("2024", 0), ("2024", 1), ("web", 0)]


def test_latest_reads_only_what_arrives_after_the_first_start(spark, scratch):
    log, conf = os.path.join(scratch, "log"), {"checkpoint": os.path.join(scratch, "c"), "target": os.path.join(scratch, "out"), "trigger": None}
    settings = StreamSettings.from_mapping(conf | {"log_table": log, "start": "latest"})
    followed = lambda: (JOBS["record-progress"](settings, settings.read_stream(spark)), sorted(
        (r.partition, r.offset) for r in jobs.record_progress_result(spark, settings.target).collect()))[1]
    write_log(spark, log, "a", [("t", 0, o, "k", "v") for o in (0, 3)])
    assert followed() == []
    write_log(spark, log, "b", [("t", 0, o, "k", "v") for o in (3, 5)] + [("t", 1, 0, "k", "v")])
    assert followed() == [(0, 5), (1, 0)]
    write_log(spark, log, "c", [("t", 0, 4, "k", "v")])
    assert followed() == [(0, 4), (0, 5), (1, 0)]


def test_records_are_not_read_to_look_them_up_in_an_empty_store(spark, scratch):
    store = RecordStore(os.path.join(scratch, "store"))
    rows = spark.createDataFrame([("t", 0, 1), ("t", 0, None), (None, 0, 2)], SCHEMA)
    unreadable = rows.withColumn("topic", F.raise_error(F.lit("was read")).cast("string"))
    assert store.near(unreadable) is None
    store.add(rows.limit(0))
    assert store.near(unreadable) is None and store.read(spark, SCHEMA).count() == 0
    for _ in range(2):  # rows without a topic or an offset equal none that are stored
        store.add(rows)
    found = [tuple(r) for r in store.read(spark, SCHEMA).collect()]
    assert sorted(found, key=str) == sorted([("t", 0, 1), *[("t", 0, None), (None, 0, 2)] * 2], key=str)
    with pytest.raises(Exception, match="was read"):
        store.near(unreadable)


def test_two_streams_leave_each_message_once_in_a_database(spark, scratch):
    log, connect = os.path.join(scratch, "log"), SqliteConnect(os.path.join(scratch, "store.db"))
    create_tables(connect)
    write_log(spark, log, "a", [("t", o % 3, o, "k", f"message {o % 700}") for o in range(2000)] + [("t", 0, 2000, "k", None), ("t", 0, 2001, "k", "x" * 256)])
    streams = [message_table_job(stream_of(spark, log), connect, os.path.join(scratch, f"bad{i}"), os.path.join(scratch, f"c{i}"), "1 second") for i in (1, 2)]
    for stream in streams:
        stream.processAllAvailable()
        stream.stop()
    message_table_job(stream_of(spark, log), connect, os.path.join(scratch, "bad3"), os.path.join(scratch, "c3"))
    found = [m for m, in connect().execute("SELECT msg FROM messages")]
    assert sorted(found) == sorted({f"message {i}" for i in range(700)})
    assert sorted(r.reason for r in spark.read.parquet(os.path.join(scratch, "bad1")).collect()) == ["null value", "too long"]
