"""Batch operators over a log in the log schema (Kafka batch read or log table).

A record is one coordinate (topic, partition, offset). An archive may hold a
record more than once; copies agree in every column, so ``distinct`` over the
needed columns (a hash aggregation with map-side combining) keeps each record
once, and only those columns are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import byte_length, decode_utf8, epoch_hour, is_valid_utf8, record_line
from logloom.operators.sequences import MAX_GROUP_ROWS, block_carry, largest_group, ordered_blocks
from logloom.sources.ledger import usable_ledger
from logloom.sources.log import COORDINATES


def distinct_records(log: DataFrame, *columns) -> DataFrame:
    """Each record once, with its coordinates and the given columns or expressions."""
    extra = [c for c in columns if not (isinstance(c, str) and c in COORDINATES)]
    return log.select(*COORDINATES, *extra).distinct()


def decode_records(log: DataFrame) -> DataFrame:
    """Keys and values as UTF-8 text (invalid sequences become U+FFFD) with coordinates."""
    recs = distinct_records(log, "key", "value")
    return recs.select(*COORDINATES, decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))


def format_record_lines(log: DataFrame) -> DataFrame:
    """``key --> value`` per record, null written as ``null``."""
    recs = distinct_records(log, "key", "value")
    return recs.select(*COORDINATES, record_line("key", "value").alias("line"))


def topic_counts(log: DataFrame) -> DataFrame:
    """Records per topic."""
    return distinct_records(log).groupBy("topic").agg(F.count(F.lit(1)).alias("records"))


def offset_ranges(log: DataFrame) -> DataFrame:
    """Per partition: half-open ``[from_offset, until_offset)`` and the record count."""
    return (distinct_records(log).groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"),
                 (F.max("offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("records")))


def partition_counts(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Records per partition, with 0 for ledger partitions that hold none."""
    counts = distinct_records(log).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"))
    known = usable_ledger(ledger).select("topic", F.col("part").alias("partition")).distinct()
    return (counts.join(known, ["topic", "partition"], "full_outer")
            .select("topic", "partition", F.coalesce("records", F.lit(0)).cast("long").alias("records")))


def payload_bytes(log: DataFrame) -> DataFrame:
    """Per topic: records, records with a null value, and bytes of the non-null values."""
    recs = distinct_records(log, byte_length("value").alias("size"))
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("size").isNull()).alias("null_values"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("value_bytes"))


def topic_positions(log: DataFrame, start: str = "latest") -> DataFrame:
    """Per partition: earliest and latest position, and where a new reader would start."""
    if start not in ("latest", "earliest"):
        raise ValueError("start must be 'latest' or 'earliest'")
    r = offset_ranges(log)
    return r.select("topic", "partition", F.col("from_offset").alias("earliest_offset"),
                    F.col("until_offset").alias("latest_offset"),
                    F.col("until_offset" if start == "latest" else "from_offset").alias("start_offset"))


def sorted_partition_report(log: DataFrame) -> DataFrame:
    """``topic partition count`` lines sorted as text, with their 1-based position.

    The report has one line per partition, a small table, so a global window is cheap.
    """
    counts = distinct_records(log).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    lines = counts.select(F.concat_ws(" ", "topic", F.col("partition").cast("string"),
                                      F.col("n").cast("string")).alias("line"))
    return lines.select(F.row_number().over(Window.orderBy("line")).alias("position"), "line")


def redelivered_records(log: DataFrame) -> DataFrame:
    """Coordinates stored more than once, with their number of copies."""
    return (log.groupBy(*COORDINATES).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def hourly_topic_volume(log: DataFrame) -> DataFrame:
    """Records and value bytes per topic and UTC hour of the record's own timestamp."""
    recs = distinct_records(log, epoch_hour("timestamp").alias("hour_start"),
                            byte_length("value").alias("size"))
    return recs.groupBy("topic", "hour_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("value_bytes"))


def key_counts(log: DataFrame) -> DataFrame:
    """Records per (topic, key), keys as raw bytes; null keys included as one group."""
    return distinct_records(log, "key").groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))


def key_counts_with_totals(log: DataFrame) -> DataFrame:
    """Per (topic, key) counts with the topic's total records beside them; null keys count
    in the total. The totals add up the counts, so records are counted once."""
    keys = key_counts(log)
    return keys.join(keys.groupBy("topic").agg(F.sum("records").alias("total")), "topic")


def hot_keys_per_topic(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most records per topic and their share of the topic's records.

    Counts are aggregated first (map-side combined, so a hot key costs one row
    per task), together with the topic totals in the same aggregation;
    ``row_number() <= k`` then lets Spark keep k rows per task before the
    final per-topic ranking. The null key sorts last, so it never takes a place.
    """
    counts = key_counts_with_totals(log)
    w = Window.partitionBy("topic").orderBy(F.col("key").isNull().asc(), F.col("records").desc(),
                                            F.col("key").asc())
    top = (counts.withColumn("position", F.row_number().over(w))
           .where((F.col("position") <= k) & F.col("key").isNotNull()))
    return top.select("topic", "position", decode_utf8("key").alias("key"), "records",
                      (F.col("records") / F.col("total")).alias("share"))


def latest_value_per_key(log: DataFrame) -> DataFrame:
    """The compacted view: per topic, partition and key, the value at the greatest offset;
    keys whose latest record is a tombstone (null value) are dropped."""
    latest = (log.where(F.col("key").isNotNull())
              .groupBy("topic", "partition", "key")
              .agg(F.max(F.struct("offset", "value", "timestamp")).alias("r")))
    return (latest.where(F.col("r.value").isNotNull())
            .select("topic", "partition", decode_utf8("key").alias("key"),
                    decode_utf8("r.value").alias("value"),
                    F.col("r.offset").alias("offset"), F.col("r.timestamp").alias("timestamp")))


def invalid_text_records(log: DataFrame) -> DataFrame:
    """Records whose non-null key or value is not well-formed UTF-8."""
    recs = distinct_records(log, (~is_valid_utf8("key")).alias("bad_key"),
                            (~is_valid_utf8("value")).alias("bad_value"))
    return (recs.where(F.coalesce("bad_key", F.lit(False)) | F.coalesce("bad_value", F.lit(False)))
            .select(*COORDINATES, F.coalesce("bad_key", F.lit(False)).alias("bad_key"),
                    F.coalesce("bad_value", F.lit(False)).alias("bad_value")))


def new_messages(log: DataFrame, stored: DataFrame, column: str = "msg") -> DataFrame:
    """Decoded non-null values of the log not yet in ``stored``, each once."""
    msgs = (log.where(F.col("value").isNotNull())
            .select(decode_utf8("value").alias("msg")).distinct())
    return msgs.join(stored.select(F.col(column).alias("msg")), "msg", "left_anti")


def late_records(log: DataFrame, delay_seconds: float = 0.0, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Records whose timestamp is more than ``delay_seconds`` behind the greatest timestamp
    of a lower offset in the same partition.

    The running maximum is a prefix scan over each partition's offsets. When a
    log partition is larger than one task should sort, the scan runs over
    range-partitioned blocks with a carry from earlier blocks, so a very large
    partition is spread over many tasks.
    """
    part = ["topic", "partition"]
    recs = log.select(*COORDINATES, "timestamp")
    if largest_group(recs, part) <= max_group_rows:
        w = Window.partitionBy(*part).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
        scanned = recs.withColumn("_earlier", F.max("timestamp").over(w))
    else:
        blocks = ordered_blocks(recs, part, [F.col("offset")])
        inner = (Window.partitionBy("_blk", *part).orderBy("offset")
                 .rowsBetween(Window.unboundedPreceding, -1))
        carry = block_carry(blocks, part, F.col("timestamp"), F.max, "_carry")
        scanned = (blocks.withColumn("_prev", F.max("timestamp").over(inner))
                   .join(carry, ["_blk", *part])
                   .withColumn("_earlier", F.greatest("_prev", "_carry")))
    micros = F.unix_micros("_earlier") - F.unix_micros("timestamp")
    return (scanned.where(micros > F.lit(int(round(delay_seconds * 1_000_000))))
            .select(*COORDINATES, "timestamp", F.col("_earlier").alias("max_earlier_timestamp"),
                    (micros / F.lit(1_000_000.0)).alias("lateness_seconds"))
            .distinct())


def offset_holes(log: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Runs of missing offsets between each partition's first and last record.

    The previous offset comes from a window per log partition, or, for a
    partition larger than one task should sort, from range-partitioned blocks
    with the last offset of the earlier blocks carried in.
    """
    part = ["topic", "partition"]
    recs = log.select(*COORDINATES)
    if largest_group(recs, part) <= max_group_rows:
        scanned = recs.withColumn("_p", F.lag("offset").over(Window.partitionBy(*part).orderBy("offset")))
    else:
        blocks = ordered_blocks(recs, part, [F.col("offset")])
        inner = Window.partitionBy("_blk", *part).orderBy("offset")
        carry = block_carry(blocks, part, F.col("offset"), F.max, "_carry")
        scanned = (blocks.withColumn("_prev", F.lag("offset").over(inner))
                   .join(carry, ["_blk", *part])
                   .withColumn("_p", F.coalesce("_prev", "_carry")))
    prev = F.col("_p")
    return (scanned.where(F.col("offset") - prev > 1)
            .select("topic", "partition", (prev + 1).alias("hole_from"),
                    F.col("offset").alias("hole_until"),
                    (F.col("offset") - prev - 1).alias("missing"))
            .distinct())


def key_churn_hourly(log: DataFrame) -> DataFrame:
    """Per topic and UTC hour: active non-null keys, those seen for the first time in that
    hour, and those seen in an earlier hour (keys as raw bytes).

    Built from one row per (topic, key, hour), aggregated map-side, so a hot
    key costs one row per hour and task.
    """
    active = (log.where(F.col("key").isNotNull())
              .select("topic", "key", epoch_hour("timestamp").alias("hour_start")).distinct())
    first = active.groupBy("topic", "key").agg(F.min("hour_start").alias("first_hour"))
    return (active.join(first, ["topic", "key"])
            .groupBy("topic", "hour_start")
            .agg(F.count(F.lit(1)).alias("active_keys"),
                 F.count_if(F.col("hour_start") == F.col("first_hour")).alias("new_keys"),
                 F.count_if(F.col("hour_start") > F.col("first_hour")).alias("returning_keys")))


def partition_skew_report(log: DataFrame) -> DataFrame:
    """Per topic: partitions with records, records, the busiest partition's records, its
    share of the topic, and its size over the mean partition size."""
    per = distinct_records(log).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    return (per.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("partitions"), F.sum("n").alias("records"),
                 F.max("n").alias("max_partition_records"))
            .select("topic", "partitions", "records", "max_partition_records",
                    (F.col("max_partition_records") / F.col("records")).alias("max_share"),
                    (F.col("max_partition_records") * F.col("partitions") / F.col("records"))
                    .alias("max_over_mean")))
