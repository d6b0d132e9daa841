"""Exactly-once topic counters: counts and offsets committed in one database transaction.

The database ledger is the authority on progress (``txn_offsets``: topic,
part, off) and holds the counters (``txn_data``: topic, metric). For each
micro-batch:

1. records that an earlier batch of the query counted are dropped, by their coordinates, so copies
   count once and records may arrive in any order;
2. the rest is summarized on Spark per partition (count, next offset);
3. the counters, the offsets and the batch's number are updated in one transaction. A batch that is
   delivered again finds its number (``txn_batches``) and changes nothing.

A query counts the records from the offsets that the ledger held when it first started. They
are kept beside its checkpoint, so a restart also accepts records below the present offsets. A query with a new
checkpoint starts from the ledger as it is.

``txn_batch_job`` commits one transaction per micro-batch on the driver.
``txn_partition_job`` commits one transaction per log partition on the executors, so one
partition can commit while another fails. A topic without exactly one counter fails its partitions for good, which
``txn_failures`` records. Any other error, such as a lost connection, fails the batch after
the other partitions have committed, and Spark delivers it again.

``connect`` is a picklable zero-argument function returning a DB-API
connection (``sqlite3`` here, a PostgreSQL driver on a cluster).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from itertools import islice

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import BROADCAST_MAX_ROWS
from logloom.sources.log import COORDINATES
from logloom.streaming.batches import Progress, query_id, run, stored_files
from logloom.streaming.jobs import split_messages

SCHEMA_STATEMENTS = [
    "CREATE TABLE IF NOT EXISTS txn_data (topic VARCHAR(255), metric BIGINT)",
    "CREATE TABLE IF NOT EXISTS txn_offsets (topic VARCHAR(255), part INTEGER, off BIGINT)",
    "CREATE TABLE IF NOT EXISTS txn_failures (topic VARCHAR(255), part INTEGER, reason VARCHAR(255))",
    "CREATE TABLE IF NOT EXISTS txn_batches (query_id VARCHAR(255), topic VARCHAR(255), part INTEGER, batch_id BIGINT)",
    "CREATE TABLE IF NOT EXISTS messages (msg VARCHAR(255) PRIMARY KEY)",
]


class SqliteConnect:
    """A picklable connection factory for a SQLite file visible to every task (single
    machine); on a cluster pass a factory for a shared database instead."""

    def __init__(self, path: str, timeout: float = 60.0):
        self.path = path
        self.timeout = timeout

    def __call__(self):
        import sqlite3

        con = sqlite3.connect(self.path, timeout=self.timeout, isolation_level="DEFERRED")
        return con


class TransactionError(RuntimeError):
    """A transaction was rolled back or refused before anything was committed."""


def create_tables(connect: Callable) -> None:
    con = connect()
    try:
        for stmt in SCHEMA_STATEMENTS:
            con.execute(stmt)
        con.commit()
    finally:
        con.close()


def _fetch(connect: Callable, sql: str, params=()) -> list[tuple]:
    con = connect()
    try:
        return list(con.execute(sql, params).fetchall())
    finally:
        con.close()


def read_ledger(connect: Callable, topics: Iterable[str] | None = None) -> list[tuple[str, int, int]]:
    rows = _fetch(connect, "SELECT topic, part, off FROM txn_offsets "
                           "WHERE topic IS NOT NULL AND part IS NOT NULL AND off IS NOT NULL")
    wanted = None if topics is None else set(topics)
    return [r for r in rows if wanted is None or r[0] in wanted]


def metric_row_counts(connect: Callable) -> dict[str, int]:
    return dict(_fetch(connect, "SELECT topic, count(*) FROM txn_data WHERE topic IS NOT NULL GROUP BY topic"))


def check_ledger(ledger: list[tuple[str, int, int]], metric_rows: dict[str, int], topics=None) -> None:
    """Refuse to start when a (topic, part) repeats, or a listed topic has not exactly one
    metric row."""
    seen = set()
    for t, p, _ in ledger:
        if (t, p) in seen:
            raise TransactionError(f"ledger repeats {t}/{p}")
        seen.add((t, p))
    for t in topics or ():
        if metric_rows.get(t, 0) != 1:
            raise TransactionError(f"topic {t} has {metric_rows.get(t, 0)} metric rows")


def ledger_frame(spark: SparkSession, ledger: Iterable[tuple[str, int, int]]) -> DataFrame:
    """The ledger (one row per log partition) as a lookup table, marked for broadcast when its
    row count is within the broadcast bound. Of repeated rows the largest offset counts."""
    rows: dict[tuple[str, int], int] = {}
    for topic, part, off in ledger:
        rows[topic, part] = max(off, rows.get((topic, part), off))
    df = spark.createDataFrame([(*key, off) for key, off in sorted(rows.items())], "topic string, partition int, off long")
    return F.broadcast(df) if len(rows) <= BROADCAST_MAX_ROWS else df


class _Counted:
    """What a query counts: the records from its first start offsets on, each once."""

    def __init__(self, spark: SparkSession, checkpoint: str, ledger: list[tuple[str, int, int]]):
        starts = f"{checkpoint}-starts"
        if not stored_files(spark, starts):
            ledger_frame(spark, ledger).withColumnRenamed("off", "start").coalesce(1).write.mode("append").parquet(starts)
        rows = spark.read.parquet(starts)
        self.starts = F.broadcast(rows) if rows.count() <= BROADCAST_MAX_ROWS else rows
        self.progress = Progress(f"{checkpoint}-counted")

    def assigned(self, stream: DataFrame) -> DataFrame:
        return stream.select(*COORDINATES).join(self.starts, ["topic", "partition"]).where("offset >= start").select(*COORDINATES)

    def summary(self, recs: DataFrame, ledger: DataFrame) -> DataFrame:
        """Per partition, its present offset, the number of records and the offset after them."""
        counts = recs.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"), (F.max("offset") + 1).alias("next_off"))
        return counts.join(ledger, ["topic", "partition"]).select("topic", "partition", "off", "records", "next_off")


def _first_time(con, qid: str, batch_id: int, topic: str = "", part: int = -1) -> bool:
    """Note the batch in the open transaction, unless it is there from an earlier attempt."""
    key = (qid, topic, part)
    last = con.execute("SELECT batch_id FROM txn_batches WHERE query_id = ? AND topic = ? AND part = ?", key).fetchall()
    if last and last[0][0] >= batch_id:
        return False
    if last:
        con.execute("UPDATE txn_batches SET batch_id = ? WHERE query_id = ? AND topic = ? AND part = ?", (batch_id, *key))
    else:
        con.execute("INSERT INTO txn_batches VALUES (?, ?, ?, ?)", (*key, batch_id))
    return True


def _commit(con, rows: list[tuple[str, int, int, int, int]], repeats: bool = False) -> None:
    """Apply (topic, part, old_off, records, next_off) rows in the open transaction. Offsets never move
    back. Only with ``repeats`` may a partition have several equal ledger rows."""
    per_topic: dict[str, int] = {}
    for topic, part, old, records, nxt in rows:
        cur = con.execute("UPDATE txn_offsets SET off = ? WHERE topic = ? AND part = ? AND off = ?",
                          (max(old, nxt), topic, part, old))
        if cur.rowcount != 1 and not (repeats and cur.rowcount > 1):
            raise TransactionError(f"offset of {topic}/{part} changed under us")
        per_topic[topic] = per_topic.get(topic, 0) + records
    for topic, n in per_topic.items():
        cur = con.execute("UPDATE txn_data SET metric = metric + ? WHERE topic = ?", (n, topic))
        if cur.rowcount != 1:
            raise TransactionError(f"metric of {topic} did not hit exactly one row")


def txn_batch_job(stream: DataFrame, connect: Callable, topics: Iterable[str], checkpoint: str,
                  trigger: str | None = None):
    """Count records per topic and advance offsets in one transaction per micro-batch."""
    topics = list(topics)
    ledger = read_ledger(connect, topics)
    check_ledger(ledger, metric_row_counts(connect), topics)
    counted = _Counted(stream.sparkSession, checkpoint, ledger)

    def process(batch: DataFrame, batch_id: int) -> None:
        qid = query_id(batch)
        current = read_ledger(connect, topics)
        check_ledger(current, metric_row_counts(connect), topics)
        recs = counted.progress.new_records(batch, qid, batch_id).persist()
        rows = [tuple(r) for r in counted.summary(recs, ledger_frame(batch.sparkSession, current)).collect()]
        con = connect()
        try:
            if rows and _first_time(con, qid, batch_id):
                _commit(con, rows)
            con.commit()
        except Exception:
            con.rollback()
            raise
        finally:
            con.close()
        counted.progress.record(recs, qid, batch_id)
        recs.unpersist()

    return run(counted.assigned(stream), process, checkpoint, trigger)


def _commit_partitions(connect: Callable, qid: str, batch_id: int):
    def commit(rows) -> None:
        con, errors = connect(), []
        try:
            for r in rows:
                try:
                    if _first_time(con, qid, batch_id, r.topic, r.partition):
                        _commit(con, [(r.topic, r.partition, r.off, r.records, r.next_off)], repeats=True)
                    con.commit()
                except Exception as exc:
                    con.rollback()
                    errors.append(f"{r.topic}/{r.partition}: {exc}")
        finally:
            con.close()
        if errors:
            raise TransactionError("; ".join(errors))

    return commit


def _refuse(connect: Callable, partitions: list[tuple[str, int]], metric_rows: dict[str, int]) -> None:
    """Record the partitions whose topic has not exactly one counter as failed for good."""
    known = set(_fetch(connect, "SELECT topic, part FROM txn_failures"))
    bad = [(t, p, f"topic has {metric_rows.get(t, 0)} metric rows") for t, p in partitions
           if metric_rows.get(t, 0) != 1 and (t, p) not in known]
    con = connect()
    try:
        con.executemany("INSERT INTO txn_failures VALUES (?, ?, ?)", bad)
        con.commit()
    finally:
        con.close()


def txn_partition_job(stream: DataFrame, connect: Callable, checkpoint: str, trigger: str | None = None):
    """Count records per topic with one transaction per log partition, on the executors.

    Repeated rows of a partition in the ledger are one partition. The commit function and connection factory are shipped by value, so the executors need
    no installed copy of this module.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    counted = _Counted(stream.sparkSession, checkpoint, read_ledger(connect))

    def process(batch: DataFrame, batch_id: int) -> None:
        qid, spark = query_id(batch), batch.sparkSession
        current = read_ledger(connect)
        _refuse(connect, sorted({(t, p) for t, p, _ in current}), metric_row_counts(connect))
        failed = spark.createDataFrame(sorted(set(_fetch(connect, "SELECT topic, part FROM txn_failures"))), "topic string, partition int")
        recs = counted.progress.new_records(batch, qid, batch_id).persist()
        summary = counted.summary(recs, ledger_frame(spark, current)).join(failed, ["topic", "partition"], "left_anti")
        summary.repartition("topic", "partition").foreachPartition(_commit_partitions(connect, qid, batch_id))
        counted.progress.record(recs, qid, batch_id)
        recs.unpersist()

    return run(counted.assigned(stream), process, checkpoint, trigger)


def batch_result(spark: SparkSession, connect: Callable, topics: Iterable[str]) -> DataFrame:
    """Ledger rows of the listed topics with their topic's counter."""
    topics = list(topics)
    metrics = dict(_fetch(connect, "SELECT topic, metric FROM txn_data WHERE topic IS NOT NULL"))
    rows = [(t, p, o, metrics.get(t)) for t, p, o in read_ledger(connect, topics)]
    return spark.createDataFrame(rows, "topic string, part int, off long, metric long")


def partition_result(spark: SparkSession, connect: Callable) -> DataFrame:
    """Every ledger row with whether its partition committed and its topic's counter."""
    counts = metric_row_counts(connect)
    metrics = dict(_fetch(connect, "SELECT topic, metric FROM txn_data WHERE topic IS NOT NULL"))
    failed = {(t, p) for t, p, _ in _fetch(connect, "SELECT topic, part, reason FROM txn_failures")}
    rows = [(t, p, o, (t, p) not in failed and counts.get(t, 0) == 1,
             metrics.get(t) if counts.get(t, 0) == 1 else None)
            for t, p, o in sorted(set(read_ledger(connect)))]
    return spark.createDataFrame(rows, "topic string, part int, off long, committed boolean, metric long")


# Messages sent to the database at once, each such group in a transaction of its own.
INSERT_ROWS = 1_000


def _insert_absent(connect: Callable):
    def insert(rows) -> None:
        con = connect()
        try:
            while group := [(r.msg,) for r in islice(rows, INSERT_ROWS)]:
                con.executemany("INSERT INTO messages (msg) VALUES (?) ON CONFLICT DO NOTHING", group)
                con.commit()
        finally:
            con.close()

    return insert


def message_table_job(stream: DataFrame, connect: Callable, quarantine: str, checkpoint: str, trigger: str | None = None):
    """Add each decoded message to the database table ``messages`` unless it is there.

    The table's primary key decides, so replays, copies and several streams that write at once leave each message
    once, and no batch reads the store. Executors insert in groups, in the order of the text, so that two
    writers do not wait for each other in turn. Null values and messages too long for the key go to ``quarantine``.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def process(batch: DataFrame, batch_id: int) -> None:
        good = split_messages(batch, quarantine, batch_id)
        good.repartition("msg").sortWithinPartitions("msg").foreachPartition(_insert_absent(connect))

    return run(stream.select(*COORDINATES, "value"), process, checkpoint, trigger)
