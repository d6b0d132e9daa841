import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logloom.sources.log import LogTable
from logloom.streaming import jobs, transactional
from logloom.streaming.transactional import SqliteConnect, TransactionError

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def write_log(spark, folder, name, rows):
    """Invented log records (topic, partition, offset, key, value) written as one file."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "key": pa.array([k.encode() if k is not None else None for _, _, _, k, _ in rows], pa.binary()),
        "value": pa.array([v.encode() if v is not None else None for _, _, _, _, v in rows], pa.binary()),
        "topic": pa.array([t for t, _, _, _, _ in rows], pa.string()),
        "partition": pa.array([p for _, p, _, _, _ in rows], pa.int32()),
        "offset": pa.array([o for _, _, o, _, _ in rows], pa.int64()),
        "timestamp": pa.array([T0 + dt.timedelta(seconds=o) for _, _, o, _, _ in rows], pa.timestamp("us", "UTC")),
        "timestampType": pa.array([0] * len(rows), pa.int32()),
    })
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def stream_of(spark, folder):
    return LogTable(folder, "*.parquet").read_stream(spark)


def test_idempotent_store_survives_replays(spark, scratch):
    log = os.path.join(scratch, "log")
    write_log(spark, log, "a", [("t", 0, 0, "k", "hello"), ("t", 0, 1, "k", "Hello"), ("t", 0, 2, "k", None),
                                ("t", 1, 0, None, "x" * 256), ("t", 1, 1, "k", "old"), ("t", 1, 2, "k", "hello")])
    store, bad = os.path.join(scratch, "store"), os.path.join(scratch, "bad")
    jobs.init_message_store(spark.createDataFrame([("old",), ("hello ",)], "msg string"), store)
    jobs.idempotent_messages_job(stream_of(spark, log), store, bad, os.path.join(scratch, "c1"))
    got = sorted(r.msg for r in jobs.read_message_store(spark, store).collect())
    assert got == ["Hello", "hello", "hello ", "old"]
    reasons = sorted(r.reason for r in spark.read.parquet(bad).collect())
    assert reasons == ["null value", "too long"]
    # Replaying the whole log under a new checkpoint changes nothing.
    jobs.idempotent_messages_job(stream_of(spark, log), store, bad, os.path.join(scratch, "c2"))
    assert sorted(r.msg for r in jobs.read_message_store(spark, store).collect()) == got


def test_record_store_resumes_after_last_offset(spark, scratch):
    log = os.path.join(scratch, "log")
    write_log(spark, log, "a", [("t", 0, o, "k", f"v{o}") for o in range(3)])
    target = os.path.join(scratch, "out")
    jobs.record_progress_job(stream_of(spark, log), target, os.path.join(scratch, "c1"))
    write_log(spark, log, "b", [("t", 0, o, "k", f"v{o}") for o in range(2, 6)])
    jobs.record_progress_job(stream_of(spark, log), target, os.path.join(scratch, "c2"))
    rows = sorted((r.offset, r.value) for r in jobs.record_progress_result(spark, target).collect())
    assert rows == [(o, f"v{o}") for o in range(6)]


def seed_store(scratch, ledger, metrics):
    connect = SqliteConnect(os.path.join(scratch, "store.db"))
    transactional.create_tables(connect)
    con = connect()
    con.executemany("INSERT INTO txn_offsets VALUES (?, ?, ?)", ledger)
    con.executemany("INSERT INTO txn_data VALUES (?, ?)", metrics)
    con.commit()
    con.close()
    return connect


def state(connect):
    return (sorted(transactional._fetch(connect, "SELECT topic, part, off FROM txn_offsets")),
            sorted(transactional._fetch(connect, "SELECT topic, metric FROM txn_data")))


def test_batch_transactions_count_each_record_once(spark, scratch):
    connect = seed_store(scratch, [("test", 0, 0), ("test", 1, 0)], [("test", 0)])
    log = os.path.join(scratch, "log")
    write_log(spark, log, "a", [("test", 0, o, "k", "v") for o in range(3)] +
              [("test", 1, o, "k", "v") for o in range(2)] + [("other", 0, 0, "k", "v")])
    transactional.txn_batch_job(stream_of(spark, log), connect, ["test"], os.path.join(scratch, "c1"))
    assert state(connect) == ([("test", 0, 3), ("test", 1, 2)], [("test", 5)])
    transactional.txn_batch_job(stream_of(spark, log), connect, ["test"], os.path.join(scratch, "c2"))
    assert state(connect) == ([("test", 0, 3), ("test", 1, 2)], [("test", 5)])
    write_log(spark, log, "b", [("test", 0, o, "k", "v") for o in range(2, 5)])
    transactional.txn_batch_job(stream_of(spark, log), connect, ["test"], os.path.join(scratch, "c3"))
    assert state(connect) == ([("test", 0, 5), ("test", 1, 2)], [("test", 7)])


def test_conflicting_update_rolls_back(scratch):
    connect = seed_store(scratch, [("test", 0, 5), ("test", 1, 2)], [("test", 7)])
    con = connect()
    with pytest.raises(TransactionError):
        # The second row's stored offset is stale, so the whole transaction is undone.
        transactional._commit(con, [("test", 0, 5, 1, 6), ("test", 1, 1, 1, 3)])
    con.rollback()
    con.close()
    assert state(connect) == ([("test", 0, 5), ("test", 1, 2)], [("test", 7)])


def test_refuses_repeated_ledger_rows_and_missing_metrics(spark, scratch):
    connect = seed_store(scratch, [("test", 0, 0), ("test", 0, 0)], [("test", 0)])
    log = os.path.join(scratch, "log")
    write_log(spark, log, "a", [("test", 0, 0, "k", "v")])
    with pytest.raises(TransactionError):
        transactional.txn_batch_job(stream_of(spark, log), connect, ["test"], os.path.join(scratch, "c"))


def test_partition_transactions_commit_independently(spark, scratch):
    connect = seed_store(scratch, [("good", 0, 0), ("bad", 0, 0), ("good", 1, 10)],
                         [("good", 100), ("bad", 1), ("bad", 2)])
    log = os.path.join(scratch, "log")
    write_log(spark, log, "a", [("good", 0, o, "k", "v") for o in range(4)] +
              [("bad", 0, o, "k", "v") for o in range(3)] + [("good", 1, 3, "k", "v")])
    transactional.txn_partition_job(stream_of(spark, log), connect, os.path.join(scratch, "c1"))
    got = sorted(tuple(r) for r in transactional.partition_result(spark, connect).collect())
    assert got == [("bad", 0, 0, False, None), ("good", 0, 4, True, 104), ("good", 1, 10, True, 104)]
    transactional.txn_partition_job(stream_of(spark, log), connect, os.path.join(scratch, "c2"))
    assert sorted(tuple(r) for r in transactional.partition_result(spark, connect).collect()) == got


def test_record_store_counts_batches_stored_without_progress(spark, scratch):
    from pyspark.sql import functions as F

    from logloom.functions.text import decode_utf8
    from logloom.streaming.batches import RecordStore

    log = os.path.join(scratch, "log")
    write_log(spark, log, "a", [("t", 0, o, "k", f"v{o}") for o in range(3)])
    target = os.path.join(scratch, "out")
    jobs.record_progress_job(stream_of(spark, log), target, os.path.join(scratch, "c1"))
    write_log(spark, log, "b", [("t", 0, o, "k", f"v{o}") for o in range(3, 6)])
    # A crashed run stored file b's records but never finished its batch.
    crashed = (spark.read.parquet(os.path.join(log, "b.parquet"))
               .select("topic", "partition", "offset", decode_utf8("key").alias("key"),
                       decode_utf8("value").alias("value")))
    RecordStore(f"{target}/records").append(crashed)
    jobs.record_progress_job(stream_of(spark, log), target, os.path.join(scratch, "c2"))
    rows = jobs.record_progress_result(spark, target)
    assert rows.count() == 6 and rows.select("offset").distinct().count() == 6
    assert rows.where(F.col("offset") == 5).first().value == "v5"


def test_retried_partition_commit_is_a_no_op(spark, scratch):
    from pyspark.sql import Row

    connect = seed_store(scratch, [("good", 0, 0)], [("good", 100)])
    commit = transactional._commit_partitions(connect, "query", 0)
    row = Row(topic="good", partition=0, off=0, records=4, next_off=4)
    commit([row])
    commit([row])  # the same task attempted again after its commit
    assert state(connect) == ([("good", 0, 4)], [("good", 104)])
    assert transactional._fetch(connect, "SELECT count(*) FROM txn_failures") == [(0,)]


def test_commit_after_output_replays_rather_than_loses(spark, scratch):
    from logloom.streaming.batches import BatchTable

    log = os.path.join(scratch, "log")
    write_log(spark, log, "a", [("t", 0, o, "k", "v") for o in range(4)] + [("t", 1, 0, "k", "v")])
    target = os.path.join(scratch, "out")
    # A crashed run wrote its report but never recorded the group's progress.
    early = spark.createDataFrame([("t", 0, 4, 0, 4)], "topic string, partition int, records long, "
                                                     "from_offset long, until_offset long")
    BatchTable(f"{target}/report").write(early, "crashed-query", 0)
    jobs.commit_after_output_job(stream_of(spark, log), target, os.path.join(scratch, "c"), group="g")
    got = sorted(tuple(r) for r in jobs.commit_after_output_result(spark, target).collect())
    assert got == [("g", "t", 0, 4), ("g", "t", 1, 1)]
    reports = BatchTable(f"{target}/report").read(spark)
    assert reports.where("query_id = 'crashed-query'").count() == 1
    assert reports.where("query_id != 'crashed-query'").count() == 2


def test_replayed_batch_supersedes_its_earlier_attempt(spark, scratch):
    from logloom.streaming.batches import BatchTable

    table = BatchTable(os.path.join(scratch, "t"))
    table.write(spark.createDataFrame([(1,), (2,)], "x int"), "q", 0)
    table.write(spark.createDataFrame([(3,)], "x int"), "q", 1)
    table.write(spark.createDataFrame([(1,), (2,), (5,)], "x int"), "q", 0)  # the replay of batch 0
    assert sorted((r.batch_id, r.x) for r in table.read(spark).collect()) == [(0, 1), (0, 2), (0, 5), (1, 3)]
    assert sorted(table.batch_ids(spark, "q")) == [0, 1]


@pytest.mark.parametrize("by_partition", [False, True])
def test_late_files_count(spark, scratch, by_partition):
    log, checkpoint = os.path.join(scratch, "log"), os.path.join(scratch, "c")
    connect = seed_store(scratch, [("t", 0, 3)], [("t", 100)])

    def job():
        stream = LogTable(log, "*.parquet", max_files_per_trigger=1).read_stream(spark)
        if by_partition:
            transactional.txn_partition_job(stream, connect, checkpoint)
        else:
            transactional.txn_batch_job(stream, connect, ["t"], checkpoint)

    write_log(spark, log, "a", [("t", 0, o, "k", "v") for o in (5, 6, 9)])
    write_log(spark, log, "b", [("t", 0, o, "k", "v") for o in (2, 3, 5, 7)])  # lower offsets and a copy arrive later
    job()
    assert state(connect) == ([("t", 0, 10)], [("t", 105)])
    write_log(spark, log, "c", [("t", 0, 4, "k", "v")])
    job()  # a restart accepts what lies below the present offset
    assert state(connect) == ([("t", 0, 10)], [("t", 106)])


class DropsOnce:
    """A connection factory whose connection is lost once, before partition 1 can commit."""

    def __init__(self, connect, flag):
        self.connect, self.flag = connect, flag

    def __call__(self):
        con, flag = self.connect(), self.flag

        class Connection:
            def execute(self, sql, params=()):
                if "UPDATE txn_offsets" in sql and params[2] == 1 and not os.path.exists(flag):
                    open(flag, "w").close()
                    raise ConnectionError("connection lost")
                return con.execute(sql, params)

            def __getattr__(self, name):
                return getattr(con, name)

        return Connection()


def test_lost_connection_fails_the_batch_and_loses_nothing(spark, scratch):
    store = seed_store(scratch, [("t", 0, 0), ("t", 1, 0)], [("t", 0)])
    connect = DropsOnce(store, os.path.join(scratch, "dropped"))
    log, checkpoint = os.path.join(scratch, "log"), os.path.join(scratch, "c")
    write_log(spark, log, "a", [("t", p, o, "k", "v") for p in (0, 1) for o in range(5)])
    with pytest.raises(Exception, match="connection lost"):
        transactional.txn_partition_job(stream_of(spark, log), connect, checkpoint)
    write_log(spark, log, "b", [("t", p, o, "k", "v") for p in (0, 1) for o in range(5, 8)])
    transactional.txn_partition_job(stream_of(spark, log), connect, checkpoint)
    assert state(store) == ([("t", 0, 8), ("t", 1, 8)], [("t", 16)])


def test_repeated_ledger_rows_are_one_partition(spark, scratch):
    connect = seed_store(scratch, [("t", 0, 2), ("t", 0, 2), (None, 0, 1)], [("t", 0)])
    log = os.path.join(scratch, "log")
    write_log(spark, log, "a", [("t", 0, o, "k", "v") for o in range(5)])
    transactional.txn_partition_job(stream_of(spark, log), connect, os.path.join(scratch, "c"))
    assert [tuple(r) for r in transactional.partition_result(spark, connect).collect()] == [("t", 0, 5, True, 3)]
