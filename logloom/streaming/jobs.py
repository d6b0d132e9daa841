"""Streaming jobs over a log stream in the log schema.

Each ``*_job`` starts a query on ``stream`` writing under ``target`` with its
checkpoint at ``checkpoint``; without a trigger it consumes everything
available and returns. The matching ``*_result`` reads the job's final
answer from ``target``. Results do not depend on how the stream is cut into
micro-batches, and a restart (or a replayed batch) counts nothing twice.
"""

from __future__ import annotations

from math import gcd
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.text import byte_length, decode_utf8, epoch_hour, utc_date
from logloom.operators.sketches import HLL_LG_K, sketched_key
from logloom.session import join_lookup
from logloom.sources.log import COORDINATES
from logloom.streaming.batches import BatchTable, Progress, RecordStore, child_dirs, query_id, run, stored_files

# ---------------------------------------------------------------- partition reports


def partition_report_job(stream: DataFrame, target: str, checkpoint: str, trigger: str | None = None):
    """Per micro-batch, per partition: records read and the offsets they cover.

    Writes ``report`` (keyed by batch id) and ``progress`` under ``target``.
    """
    report, progress = BatchTable(f"{target}/report"), Progress(f"{target}/progress")

    def process(batch: DataFrame, batch_id: int) -> None:
        qid = query_id(batch)
        recs = progress.new_records(batch, qid, batch_id).persist()
        rows = recs.groupBy("topic", "partition").agg(
            F.count(F.lit(1)).alias("records"), F.min("offset").alias("from_offset"),
            (F.max("offset") + 1).alias("until_offset"))
        report.write(rows, qid, batch_id)
        progress.record(recs, qid, batch_id)
        recs.unpersist()

    return run(stream.select(*COORDINATES), process, checkpoint, trigger)


def partition_report_result(spark: SparkSession, target: str) -> DataFrame:
    """Per partition over all batches: records and the half-open offset range."""
    rows = BatchTable(f"{target}/report").read(spark, Progress(f"{target}/progress"))
    schema = "topic string, partition int, records long, from_offset long, until_offset long"
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.groupBy("topic", "partition").agg(
        F.sum("records").alias("records"), F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"))


def batch_reports(spark: SparkSession, target: str) -> DataFrame:
    """The per-micro-batch report rows, keyed by query and batch id."""
    rows = BatchTable(f"{target}/report").read(spark, Progress(f"{target}/progress"))
    if rows is None:
        return spark.createDataFrame([], "query_id string, batch_id int, topic string, partition int, records long, "
                                         "from_offset long, until_offset long")
    return rows


# ---------------------------------------------------------------- throughput


def throughput_job(stream: DataFrame, target: str, checkpoint: str, trigger: str | None = None):
    """Per micro-batch: records and raw value bytes (side output keyed by batch id)."""
    report, progress = BatchTable(f"{target}/throughput"), Progress(f"{target}/progress")

    def process(batch: DataFrame, batch_id: int) -> None:
        qid = query_id(batch)
        recs = progress.new_records(batch, qid, batch_id, byte_length("value").alias("size")).persist()
        totals = recs.agg(F.count(F.lit(1)).alias("records"),
                          F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("value_bytes"))
        report.write(totals, qid, batch_id)
        progress.record(recs, qid, batch_id)
        recs.unpersist()

    return run(stream.select(*COORDINATES, "value"), process, checkpoint, trigger)


def batch_throughput(spark: SparkSession, target: str) -> DataFrame:
    """Records and value bytes of each micro-batch, keyed by query and batch id."""
    rows = BatchTable(f"{target}/throughput").read(spark, Progress(f"{target}/progress"))
    if rows is None:
        return spark.createDataFrame([], "query_id string, batch_id int, records long, value_bytes long")
    return rows.select("query_id", "batch_id", "records", "value_bytes")


def throughput_result(spark: SparkSession, target: str) -> DataFrame:
    rows = BatchTable(f"{target}/throughput").read(spark, Progress(f"{target}/progress"))
    if rows is None:
        rows = spark.createDataFrame([], "records long, value_bytes long")
    return rows.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
                    F.coalesce(F.sum("value_bytes"), F.lit(0)).cast("long").alias("value_bytes"))


# ---------------------------------------------------------------- commit after output


def commit_after_output_job(stream: DataFrame, target: str, checkpoint: str, group: str = "report-group",
                            trigger: str | None = None):
    """Write each batch's per-partition report, and only then the group's progress.

    A crash between the two replays the batch (at least once); progress
    never runs ahead of written output. A restart resumes from the progress.
    """
    report = BatchTable(f"{target}/report")
    committed = BatchTable(f"{target}/committed")
    progress = Progress(f"{target}/progress/{quote(group, safe='')}")

    def process(batch: DataFrame, batch_id: int) -> None:
        qid = query_id(batch)
        recs = progress.new_records(batch, qid, batch_id).persist()
        rows = recs.groupBy("topic", "partition").agg(
            F.count(F.lit(1)).alias("records"), F.min("offset").alias("from_offset"),
            (F.max("offset") + 1).alias("until_offset")).persist()
        report.write(rows, qid, batch_id)
        committed.write(rows.select(F.lit(group).alias("consumer_group"), "topic", "partition",
                                    F.col("until_offset").alias("committed_offset")), qid, batch_id)
        progress.record(recs, qid, batch_id)
        rows.unpersist()
        recs.unpersist()

    return run(stream.select(*COORDINATES), process, checkpoint, trigger)


def commit_after_output_result(spark: SparkSession, target: str) -> DataFrame:
    groups = [Progress(f"{target}/progress/{name}") for name in child_dirs(spark, f"{target}/progress")]
    rows = BatchTable(f"{target}/committed").read(spark, *groups) if groups else None
    if rows is None:
        return spark.createDataFrame([], "consumer_group string, topic string, partition int, "
                                         "committed_offset long")
    return rows.groupBy("consumer_group", "topic", "partition").agg(
        F.max("committed_offset").alias("committed_offset"))


# ---------------------------------------------------------------- record store with coordinates


RECORDS = "topic string, partition int, offset long, key string, value string"


def record_progress_job(stream: DataFrame, target: str, checkpoint: str, trigger: str | None = None):
    """Store each record with its coordinates, decoded. The stored coordinates are the progress:
    replays, restarts and copies add nothing, and records may arrive in any order."""
    store = RecordStore(f"{target}/records")

    def process(batch: DataFrame, batch_id: int) -> None:
        store.add(batch.distinct().select(*COORDINATES, decode_utf8("key").alias("key"), decode_utf8("value").alias("value")))

    return run(stream.select(*COORDINATES, "key", "value"), process, checkpoint, trigger)


def record_progress_result(spark: SparkSession, target: str) -> DataFrame:
    return RecordStore(f"{target}/records").read(spark, RECORDS)


# ---------------------------------------------------------------- idempotent message store

MAX_MESSAGE_CHARS = 255
# Hash buckets of the message store: a micro-batch reads only the buckets its messages fall in.
STORE_BUCKETS = 64


def store_bucket(msg) -> F.Column:
    return F.pmod(F.xxhash64(msg), F.lit(STORE_BUCKETS)).cast("int")


def init_message_store(messages: DataFrame, store: str) -> None:
    """Create the message store at ``store`` from existing messages (column ``msg``),
    laid out in hash buckets of the message text."""
    (messages.select("msg").distinct().withColumn("bucket", store_bucket(F.col("msg")))
     .hint("rebalance", "bucket").write.partitionBy("bucket").parquet(store))


def read_message_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select("msg")


def split_messages(batch: DataFrame, quarantine: str, batch_id: int, max_chars: int = MAX_MESSAGE_CHARS) -> DataFrame:
    """The distinct decoded messages of a batch (``msg``). Null values and messages longer than ``max_chars``
    are written to ``quarantine`` instead."""
    msgs = batch.select(*COORDINATES, decode_utf8("value").alias("msg"))
    reason = F.when(F.col("msg").isNull(), "null value").when(F.length("msg") > max_chars, "too long")
    BatchTable(quarantine).write(msgs.withColumn("reason", reason).where(F.col("reason").isNotNull()), query_id(batch), batch_id)
    return msgs.where(F.length("msg") <= max_chars).select("msg").distinct()


def idempotent_messages_job(stream: DataFrame, store: str, quarantine: str, checkpoint: str,
                            trigger: str | None = None, max_chars: int = MAX_MESSAGE_CHARS):
    """Add each decoded message to the store at ``store`` unless it is already there.

    The message text is the key (exact comparison). Null values and messages
    longer than ``max_chars`` characters go to ``quarantine`` with their
    coordinates. The store is partitioned by a hash bucket of the text, so a
    batch is compared only with the buckets its messages fall in, and each
    batch adds one file per bucket it touches. The store's
    files are listed when the batch is planned and new files only appear when
    the append commits, so the comparison never sees the rows being added;
    existing rows are never touched.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        good = split_messages(batch, quarantine, batch_id, max_chars).withColumn("bucket", store_bucket(F.col("msg"))).persist()
        buckets = sorted(r.bucket for r in good.select("bucket").distinct().collect())
        fresh = good
        if buckets:
            existing = set(child_dirs(spark, store))
            folders = [f"{store}/bucket={b}" for b in buckets if f"bucket={b}" in existing]
            if folders:
                stored = spark.read.option("basePath", store).parquet(*folders).select("bucket", "msg")
                fresh = good.join(stored, ["bucket", "msg"], "left_anti")
            (fresh.select("msg", "bucket").hint("rebalance", "bucket")
             .write.mode("append").partitionBy("bucket").parquet(store))
        good.unpersist()

    return run(stream.select(*COORDINATES, "value"), process, checkpoint, trigger)


# ---------------------------------------------------------------- archive table


ARCHIVE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int, event_date date"


def archive_job(stream: DataFrame, target: str, checkpoint: str, trigger: str | None = None):
    """Archive raw records into a table partitioned by topic and UTC event date, each once.

    A batch's records are anti-joined with the archive on (topic, event_date,
    partition, offset). Only the archive folders of the topics and dates the
    batch touches (a small set) are listed and read.
    Copies in later batches and replayed batches add nothing. Rows are
    rebalanced by (topic, event_date) before the write, so each archive
    partition gets few, evenly sized files even when one topic dominates.
    """
    keys = ["topic", "event_date", "partition", "offset"]

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cached = batch.withColumn("event_date", utc_date("timestamp")).distinct().persist()
        recs = cached
        touched = recs.select("topic", "event_date").distinct().collect()
        folders = []
        for topic in sorted({r.topic for r in touched}):
            dates = set(child_dirs(spark, f"{target}/topic={topic}"))
            folders += [f"{target}/topic={topic}/event_date={r.event_date}" for r in touched
                        if r.topic == topic and f"event_date={r.event_date}" in dates]
        if folders:
            existing = spark.read.schema(ARCHIVE).option("basePath", target).parquet(*folders).select(*keys)
            recs = recs.join(existing, keys, "left_anti")
        (recs.select("partition", "offset", "key", "value", "timestamp", "timestampType", "topic", "event_date")
         .hint("rebalance", "topic", "event_date")
         .write.mode("append").partitionBy("topic", "event_date").parquet(target))
        cached.unpersist()

    return run(stream, process, checkpoint, trigger)


def archive_result(spark: SparkSession, target: str) -> DataFrame:
    rows = spark.read.schema(ARCHIVE).parquet(target) if child_dirs(spark, target) else spark.createDataFrame([], ARCHIVE)
    return rows.select(*COORDINATES, "key", "value", "timestamp", "timestampType", "event_date")


# ---------------------------------------------------------------- filtered reads


def from_offsets(stream: DataFrame, starts: DataFrame, assigned_only: bool) -> DataFrame:
    """The stream from given start offsets on (``starts``: ``topic, partition, start``).

    With ``assigned_only`` only those partitions are read; otherwise every other partition is
    read from its earliest offset. The start table is a stream-static lookup.
    """
    joined = join_lookup(stream, starts, ["topic", "partition"], "inner" if assigned_only else "left")
    return joined.where(F.col("start").isNull() | (F.col("offset") >= F.col("start"))).drop("start")


def offsets_read_job(stream: DataFrame, target: str, checkpoint: str, starts: DataFrame,
                     assigned_only: bool, trigger: str | None = None):
    """Read from given start offsets (:func:`from_offsets`) and store the coordinates of what was read."""
    out = RecordStore(f"{target}/read")
    kept = from_offsets(stream.select(*COORDINATES), starts, assigned_only)

    return run(kept, lambda batch, batch_id: out.add(batch.distinct()), checkpoint, trigger)


def offsets_read_result(spark: SparkSession, target: str) -> DataFrame:
    return RecordStore(f"{target}/read").read(spark, "topic string, partition int, offset long")


def latest_positions(log: DataFrame, checkpoint: str) -> DataFrame:
    """The end of each partition of ``log`` when the query with this ``checkpoint`` was first started
    (``topic, partition, start``). They are kept beside the checkpoint, so a restart does not move them."""
    spark, kept = log.sparkSession, f"{checkpoint}-starts"
    if not stored_files(spark, kept):
        log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("start")).coalesce(1).write.mode("append").parquet(kept)
    return spark.read.schema("topic string, partition int, start long").parquet(kept)


FOLLOWED = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"


def follow_job(stream: DataFrame, log: DataFrame, target: str, checkpoint: str, trigger: str | None = None):
    """Store the records that arrive after the first start, each once.

    ``log`` is the same log read in batch. A log table has no latest position of its own, so the ends of its partitions are
    noted first and older records are filtered out, also copies that arrive later. A partition that was
    empty is read from its first record.
    """
    out = RecordStore(f"{target}/followed")
    columns = [field.split()[0] for field in FOLLOWED.split(", ")]
    new = from_offsets(stream.select(*columns), latest_positions(log, checkpoint), False)
    return run(new, lambda batch, batch_id: out.add(batch.select(*columns).distinct()), checkpoint, trigger)


def follow_result(spark: SparkSession, target: str) -> DataFrame:
    return RecordStore(f"{target}/followed").read(spark, FOLLOWED)


# ---------------------------------------------------------------- event-time windows


def sliding_window_records_job(stream: DataFrame, target: str, checkpoint: str,
                               length: str = "6 seconds", slide: str = "2 seconds",
                               trigger: str | None = None):
    """Every record in each window of ``length`` sliding by ``slide`` that contains its own
    timestamp (epoch-aligned, UTC). Stateless: late records are never dropped."""
    out = RecordStore(f"{target}/windows")

    def process(batch: DataFrame, batch_id: int) -> None:
        w = F.window("timestamp", length, slide)
        out.add(batch.distinct().select(w.start.alias("window_start"), w.end.alias("window_end"), *COORDINATES, "timestamp"),
                "window_start")

    return run(stream.select(*COORDINATES, "timestamp"), process, checkpoint, trigger)


def sliding_window_records_result(spark: SparkSession, target: str) -> DataFrame:
    return RecordStore(f"{target}/windows").read(spark, "window_start timestamp, window_end timestamp, topic string, "
                                                        "partition int, offset long, timestamp timestamp")


def micros(spark: SparkSession, *intervals: str) -> list[int]:
    """Intervals such as ``6 seconds`` in microseconds."""
    epoch = F.timestamp_micros(F.lit(0))
    return list(spark.range(1).select(*[F.unix_micros(epoch + F.expr(f"interval {x}")) for x in intervals]).first())


def window_totals(panes: DataFrame, *group: str) -> DataFrame:
    """Panes of all batches, merged and then combined into every window that they lie in."""
    merge = [F.sum("records").alias("records"), F.min("lo").alias("lo"), F.max("hi").alias("hi")]
    last = F.floor(F.col("pane") / F.col("slide")) * F.col("slide")
    first = (F.floor((F.col("pane") - F.col("length")) / F.col("slide")) + 1) * F.col("slide")
    return (panes.groupBy("pane", "length", "slide", *group).agg(*merge)
            .withColumn("start", F.explode(F.sequence(first, last, F.col("slide"))))
            .groupBy(F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(F.col("start") + F.col("length")).alias("window_end"), *group)
            .agg(*merge))


def window_partials_job(stream: DataFrame, target: str, checkpoint: str, by_partition: bool,
                        length: str = "6 seconds", slide: str = "2 seconds", trigger: str | None = None):
    """Per batch, partial aggregates (count, lowest and highest offset) by pane and topic (and
    partition); the result functions combine panes into windows. A pane is the longest stretch of time
    that lies in the same windows from end to end, so each record is counted once, in however many
    windows it is. Panes follow the record's own timestamp and no record is dropped for lateness, so
    the answer does not depend on batch boundaries or restarts."""
    length_us, slide_us = micros(stream.sparkSession, length, slide)
    pane = gcd(length_us, slide_us)
    out, progress = BatchTable(f"{target}/partials"), Progress(f"{target}/progress")
    group = ["topic", "partition"] if by_partition else ["topic"]

    def process(batch: DataFrame, batch_id: int) -> None:
        qid = query_id(batch)
        recs = progress.new_records(batch, qid, batch_id, "timestamp").persist()
        part = (recs.where("timestamp is not null").groupBy((F.floor(F.unix_micros("timestamp") / pane) * pane).alias("pane"), *group)
                .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("lo"), F.max("offset").alias("hi"))
                .select("pane", F.lit(length_us).cast("long").alias("length"), F.lit(slide_us).cast("long").alias("slide"), *group, "records", "lo", "hi"))
        out.write(part, qid, batch_id)
        progress.record(recs, qid, batch_id)
        recs.unpersist()

    return run(stream.select(*COORDINATES, "timestamp"), process, checkpoint, trigger)


def window_offset_ranges_result(spark: SparkSession, target: str) -> DataFrame:
    rows = BatchTable(f"{target}/partials").read(spark, Progress(f"{target}/progress"))
    if rows is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, topic string, "
                                         "partition int, records long, from_offset long, until_offset long")
    return window_totals(rows, "topic", "partition").select(
        "window_start", "window_end", "topic", "partition", "records", F.col("lo").alias("from_offset"), (F.col("hi") + 1).alias("until_offset"))


def event_time_window_counts_result(spark: SparkSession, target: str) -> DataFrame:
    rows = BatchTable(f"{target}/partials").read(spark, Progress(f"{target}/progress"))
    if rows is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, topic string, "
                                         "records long")
    return window_totals(rows, "topic").select("window_start", "window_end", "topic", "records")


def stateful_window_counts_job(stream: DataFrame, target: str, checkpoint: str, length: str = "6 seconds",
                               slide: str = "2 seconds", delay: str = "7 hours", trigger: str | None = None):
    """Records per topic in sliding event-time windows, kept in Spark's own state store.

    The watermark trails the greatest timestamp seen by ``delay``: copies are
    dropped with state that expires behind it, window counts are updated in
    place, and state older than the watermark is released, so state stays
    bounded on an endless stream. Records later than the watermark when they
    arrive are dropped; :func:`window_partials_job` keeps every record instead,
    at the cost of merging partial counts when read.
    """
    updates = BatchTable(f"{target}/updates")
    counts = (stream.select(*COORDINATES, "timestamp").withWatermark("timestamp", delay)
              .dropDuplicates([*COORDINATES, "timestamp"])
              .groupBy(F.window("timestamp", length, slide).alias("w"), "topic")
              .agg(F.count(F.lit(1)).alias("records")))

    def process(batch: DataFrame, batch_id: int) -> None:
        updates.write(batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                   "topic", "records"), query_id(batch), batch_id)

    return run(counts, process, checkpoint, trigger, output_mode="update")


def stateful_window_counts_result(spark: SparkSession, target: str) -> DataFrame:
    """The latest count of every window and topic."""
    rows = BatchTable(f"{target}/updates").read(spark)
    if rows is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, topic string, "
                                         "records long")
    return (rows.groupBy("window_start", "window_end", "topic")
            .agg(F.max_by("records", F.struct("attempt", "batch_id")).alias("records")))


# ---------------------------------------------------------------- distinct keys per hour


def hourly_key_sketches_job(stream: DataFrame, target: str, checkpoint: str, trigger: str | None = None,
                            lg_k: int = HLL_LG_K):
    """Per batch, a mergeable HLL sketch of the non-null keys per topic and UTC hour.

    Copies and replays carry keys already sketched, so no de-duplication is
    needed; a replayed batch supersedes its own earlier sketches.
    """
    out = BatchTable(f"{target}/sketches")

    def process(batch: DataFrame, batch_id: int) -> None:
        sketches = (batch.select("topic", epoch_hour("timestamp").alias("hour_start"), "key")
                    .groupBy("topic", "hour_start").agg(F.hll_sketch_agg(sketched_key(), lg_k).alias("sketch")))
        out.write(sketches, query_id(batch), batch_id)

    return run(stream.select("topic", "timestamp", "key"), process, checkpoint, trigger)


def hourly_key_sketches_result(spark: SparkSession, target: str) -> DataFrame:
    rows = BatchTable(f"{target}/sketches").read(spark)
    if rows is None:
        return spark.createDataFrame([], "topic string, hour_start timestamp, distinct_keys double")
    return (rows.groupBy("topic", "hour_start").agg(F.hll_union_agg("sketch", True).alias("s"))
            .select("topic", "hour_start",
                    F.coalesce(F.hll_sketch_estimate("s").cast("double"), F.lit(0.0)).alias("distinct_keys")))


# ---------------------------------------------------------------- sessions of activity


def activity_job(stream: DataFrame, target: str, checkpoint: str, topic: str = "user.activity",
                 idle_seconds: int = 1800, trigger: str | None = None):
    """Per batch, each user's records by slot of ``idle_seconds``: their number, first and last time.

    Records of one slot always belong to one session, so slots hold all that sessions need, however
    many records a user has. :func:`activity_sessions_result` joins them, with the same idle time.
    """
    out, progress = BatchTable(f"{target}/slots"), Progress(f"{target}/progress")

    def process(batch: DataFrame, batch_id: int) -> None:
        qid = query_id(batch)
        recs = progress.new_records(batch, qid, batch_id, "timestamp", "user").persist()
        slot = F.floor(F.unix_micros("timestamp") / F.lit(idle_seconds * 1_000_000))
        out.write(recs.where("user is not null").groupBy("user", slot.alias("slot"))
                  .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("records")),
                  qid, batch_id)
        progress.record(recs, qid, batch_id)
        recs.unpersist()

    users = stream.where(F.col("topic") == topic).select(*COORDINATES, "timestamp", decode_utf8("key").alias("user"))
    return run(users, process, checkpoint, trigger)


def activity_sessions_result(spark: SparkSession, target: str, idle_seconds: int = 1800) -> DataFrame:
    """Sessions over all batches: a user's activity with no pause longer than ``idle_seconds``."""
    rows = BatchTable(f"{target}/slots").read(spark, Progress(f"{target}/progress"))
    if rows is None:
        return spark.createDataFrame([], "user string, session_start timestamp, session_end timestamp, records long")
    slots = rows.groupBy("user", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("records").alias("records"))
    by_time = Window.partitionBy("user").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    opens = F.when(pause <= idle_seconds * 1_000_000, 0).otherwise(1)
    return (slots.withColumn("opens", opens).withColumn("session", F.sum("opens").over(by_time)).groupBy("user", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("records").alias("records"))
            .drop("session"))
