"""Jobs over the archived log table ``log_records`` (and the message store)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import log_metrics as lm
from logloom.operators import payments, repartition, sketches
from logloom.session import new_work_dir
from logloom.sources.log import KafkaLog, LogTable, log_table
from logloom.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_table(data_dir).read(spark)


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records as UTF-8 text key and value pairs with their coordinates."""
    return lm.decode_records(_log(spark, data_dir))


def format_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record rendered as ``key --> value``."""
    return lm.format_record_lines(_log(spark, data_dir))


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic."""
    return lm.topic_counts(_log(spark, data_dir))


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic and partition, 0 for ledger partitions without records."""
    return lm.partition_counts(_log(spark, data_dir), read_table(spark, data_dir, "offset_ledger"))


def payload_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value bytes per topic, keys excluded."""
    return lm.payload_bytes(_log(spark, data_dir))


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-open offset range and record count per partition."""
    return lm.offset_ranges(_log(spark, data_dir))


def topic_positions(spark: SparkSession, data_dir: str, start: str = "latest") -> DataFrame:
    """Where a new reader of each partition would start."""
    return lm.topic_positions(_log(spark, data_dir), start)


def sorted_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-partition counts as text lines in text order."""
    return lm.sorted_partition_report(_log(spark, data_dir))


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records archived more than once, with their number of copies."""
    return lm.redelivered_records(_log(spark, data_dir))


def hourly_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and value bytes per topic and event-time hour."""
    return lm.hourly_topic_volume(_log(spark, data_dir))


def hot_keys_per_topic(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten busiest keys of each topic and their share of its records."""
    return lm.hot_keys_per_topic(_log(spark, data_dir), k)


def latest_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted log: each key's latest value, tombstoned keys removed."""
    return lm.latest_value_per_key(_log(spark, data_dir))


def invalid_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key or value is not valid UTF-8."""
    return lm.invalid_text_records(_log(spark, data_dir))


def new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log messages the message store does not hold yet."""
    return lm.new_messages(_log(spark, data_dir), read_table(spark, data_dir, "stored_messages"))


def late_records(spark: SparkSession, data_dir: str, delay_seconds: float = 0.0) -> DataFrame:
    """Records behind a timestamp already seen at a lower offset of their partition."""
    return lm.late_records(_log(spark, data_dir), delay_seconds)


def offset_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing offsets inside each partition."""
    return lm.offset_holes(_log(spark, data_dir))


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: how unevenly records are spread over its partitions."""
    return lm.partition_skew_report(_log(spark, data_dir))


def key_churn_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and hour: active keys, keys new in that hour and returning keys."""
    return lm.key_churn_hourly(_log(spark, data_dir))


def daily_payment_totals(spark: SparkSession, data_dir: str, topic: str = "payments", quarantine: str | None = None) -> DataFrame:
    """Payments per day, currency and status, exact to the cent. Unreadable messages are written to the
    folder ``quarantine`` with their coordinates (by default a new one under the working folder)."""
    parsed = payments.parse_payments(_log(spark, data_dir), topic)
    payments.unreadable_payments(parsed).write.parquet(quarantine or new_work_dir(spark, "payment-quarantine"))
    return payments.daily_payment_totals(parsed)


def repartition_topics(spark: SparkSession, data_dir: str, partitions: int = 64, sink: LogTable | KafkaLog | None = None) -> DataFrame:
    """Republish every topic with ``partitions`` partitions to ``sink``, a table or a message broker
    (by default a new table under the working folder)."""
    sink = sink or LogTable(new_work_dir(spark, "republished"))
    return sink.publish(repartition.repartition_topics(_log(spark, data_dir), partitions))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per topic."""
    return sketches.approx_distinct_keys(_log(spark, data_dir))


def approx_value_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 95th and 99th percentile payload size per topic."""
    return sketches.approx_value_size_quantiles(_log(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Keys carrying at least 1% of their topic's records."""
    return sketches.approx_heavy_keys(_log(spark, data_dir), share)


# DuckDB statements over a view ``log_records``.
_COORDS = 'SELECT DISTINCT topic, "partition", "offset" FROM log_records'

TOPIC_COUNTS_SQL = f"SELECT topic, count(*) AS records FROM ({_COORDS}) GROUP BY topic"

OFFSET_RANGES_SQL = f"""
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS records
FROM ({_COORDS}) GROUP BY topic, "partition"
"""

PARTITION_COUNTS_SQL = f"""
WITH c AS (SELECT topic, "partition", count(*) AS n FROM ({_COORDS}) GROUP BY ALL),
     l AS (SELECT DISTINCT topic, part AS "partition" FROM offset_ledger
           WHERE topic IS NOT NULL AND part IS NOT NULL AND off IS NOT NULL)
SELECT coalesce(c.topic, l.topic) AS topic, coalesce(c."partition", l."partition") AS "partition",
       coalesce(c.n, 0) AS records
FROM c FULL OUTER JOIN l ON c.topic = l.topic AND c."partition" = l."partition"
"""

PAYLOAD_BYTES_SQL = """
SELECT topic, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM log_records) GROUP BY topic
"""

TOPIC_POSITIONS_SQL = f"""
SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") + 1 AS latest_offset,
       max("offset") + 1 AS start_offset
FROM ({_COORDS}) GROUP BY topic, "partition"
"""

SORTED_PARTITION_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY line) AS INTEGER) AS position, line FROM (
  SELECT topic || ' ' || CAST("partition" AS VARCHAR) || ' ' || CAST(count(*) AS VARCHAR) AS line
  FROM ({_COORDS}) GROUP BY topic, "partition")
"""

REDELIVERED_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM log_records
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

HOURLY_TOPIC_VOLUME_SQL = """
SELECT topic, date_trunc('hour', "timestamp") AS hour_start, count(*) AS records,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM log_records)
GROUP BY ALL
"""

LATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", "timestamp", prev AS max_earlier_timestamp,
       (epoch_us(prev) - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records))
WHERE prev > "timestamp"
"""

OFFSET_HOLES_SQL = f"""
SELECT topic, "partition", prev + 1 AS hole_from, "offset" AS hole_until, "offset" - prev - 1 AS missing
FROM (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM ({_COORDS}))
WHERE "offset" - prev > 1
"""

KEY_CHURN_HOURLY_SQL = """
WITH a AS (SELECT DISTINCT topic, key, date_trunc('hour', "timestamp") AS hour_start
           FROM log_records WHERE key IS NOT NULL),
f AS (SELECT topic, key, min(hour_start) AS first_hour FROM a GROUP BY ALL)
SELECT a.topic, a.hour_start, count(*) AS active_keys,
       count(*) FILTER (WHERE a.hour_start = f.first_hour) AS new_keys,
       count(*) FILTER (WHERE a.hour_start > f.first_hour) AS returning_keys
FROM a JOIN f ON a.topic = f.topic AND a.key = f.key GROUP BY a.topic, a.hour_start
"""

PARTITION_SKEW_REPORT_SQL = f"""
WITH p AS (SELECT topic, "partition", count(*) AS n FROM ({_COORDS}) GROUP BY ALL)
SELECT topic, count(*) AS partitions, CAST(sum(n) AS BIGINT) AS records, max(n) AS max_partition_records,
       max(n) / sum(n) AS max_share, max(n) * count(*) / sum(n) AS max_over_mean
FROM p GROUP BY topic
"""

DAILY_PAYMENT_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM log_records
           WHERE topic = 'payments' AND value IS NOT NULL),
j AS (SELECT "timestamp", TRY(decode(value)) AS v FROM r),
p AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, upper(v ->> '$.currency') AS currency, v ->> '$.status' AS status,
             TRY_CAST(v ->> '$.amount' AS DECIMAL(38, 2)) AS amount
      FROM j WHERE json_valid(v))
SELECT day, currency, status, count(*) AS payments, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount
FROM p WHERE currency IS NOT NULL AND status IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
"""
