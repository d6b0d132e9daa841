"""Streaming jobs over the log table, run to completion, returning their final answer.

Each job reads ``log_records`` as a file stream, writes under a fresh folder
below the shared working folder (``spark.checkpoint.dir``) and returns what
its sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import new_work_dir
from logloom.sources.ledger import usable_ledger
from logloom.sources.log import KafkaLog, LogTable, log_table
from logloom.sources.tables import read_table
from logloom.streaming import jobs, transactional


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_table(data_dir).read_stream(spark)


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_partition_report(spark: SparkSession, data_dir: str, source: LogTable | KafkaLog | None = None) -> DataFrame:
    """Per partition: records read and the offsets covered, from a stream read from earliest.
    Reads ``source`` if given, else the log table of the folder."""
    target, ckpt = _dirs(spark, "partition-report")
    stream = source.read_stream(spark) if source else _stream(spark, data_dir)
    jobs.partition_report_job(stream, target, ckpt)
    return jobs.partition_report_result(spark, target)


def stream_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partition report's side output: one row per micro-batch and partition with the
    records read and offsets covered, keyed by query and batch id."""
    target, ckpt = _dirs(spark, "batch-reports")
    jobs.partition_report_job(_stream(spark, data_dir), target, ckpt)
    return jobs.batch_reports(spark, target).select("query_id", "batch_id", "topic", "partition", "records",
                                                    "from_offset", "until_offset")


def stream_batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and value bytes per micro-batch, keyed by query and batch id."""
    target, ckpt = _dirs(spark, "batch-throughput")
    jobs.throughput_job(_stream(spark, data_dir), target, ckpt)
    return jobs.batch_throughput(spark, target)


def secure_stream_partition_report(spark: SparkSession, data_dir: str, source: LogTable | KafkaLog | None = None) -> DataFrame:
    """The partition report over an encrypted connection: ``source`` is a :class:`KafkaLog` whose
    :class:`logloom.sources.log.TlsSettings` name the caller's trust and key stores."""
    if isinstance(source, KafkaLog) and source.tls is None:
        raise ValueError("a secure report needs trust and key stores")
    return stream_partition_report(spark, data_dir, source)


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total records and value bytes over everything read."""
    target, ckpt = _dirs(spark, "throughput")
    jobs.throughput_job(_stream(spark, data_dir), target, ckpt)
    return jobs.throughput_result(spark, target)


def commit_after_output(spark: SparkSession, data_dir: str, group: str = "report-group") -> DataFrame:
    """The consumer group's recorded progress after the whole log was reported."""
    target, ckpt = _dirs(spark, "commit-after-output")
    jobs.commit_after_output_job(_stream(spark, data_dir), target, ckpt, group)
    return jobs.commit_after_output_result(spark, target)


def record_progress_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record stored once with its coordinates."""
    target, ckpt = _dirs(spark, "record-progress")
    jobs.record_progress_job(_stream(spark, data_dir), target, ckpt)
    return jobs.record_progress_result(spark, target)


def archive_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log archived once per record, partitioned by topic and event date."""
    target, ckpt = _dirs(spark, "archive")
    jobs.archive_job(_stream(spark, data_dir), target, ckpt)
    return jobs.archive_result(spark, target)


def _starts(spark: SparkSession, data_dir: str, topic: str | None) -> DataFrame:
    led = usable_ledger(read_table(spark, data_dir, "offset_ledger"))
    if topic is not None:
        led = led.where(F.col("topic") == topic)
    return led.select("topic", F.col("part").alias("partition"), F.col("off").alias("start"))


def seek_stream_read(spark: SparkSession, data_dir: str, topic: str = "web.access") -> DataFrame:
    """All partitions read; those of ``topic`` with a ledger row start at its offset."""
    target, ckpt = _dirs(spark, "seek-read")
    jobs.offsets_read_job(_stream(spark, data_dir), target, ckpt, _starts(spark, data_dir, topic), False)
    return jobs.offsets_read_result(spark, target)


def assigned_stream_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the ledger's partitions, each from its stored offset."""
    target, ckpt = _dirs(spark, "assigned-read")
    jobs.offsets_read_job(_stream(spark, data_dir), target, ckpt, _starts(spark, data_dir, None), True)
    return jobs.offsets_read_result(spark, target)


def sliding_window_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record in each of its three 6-second windows sliding by 2 seconds."""
    target, ckpt = _dirs(spark, "sliding-windows")
    jobs.sliding_window_records_job(_stream(spark, data_dir), target, ckpt)
    return jobs.sliding_window_records_result(spark, target)


def window_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sliding window, topic and partition: records and offsets covered."""
    target, ckpt = _dirs(spark, "window-offsets")
    jobs.window_partials_job(_stream(spark, data_dir), target, ckpt, by_partition=True)
    return jobs.window_offset_ranges_result(spark, target)


def event_time_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic in sliding event-time windows."""
    target, ckpt = _dirs(spark, "event-windows")
    jobs.window_partials_job(_stream(spark, data_dir), target, ckpt, by_partition=False)
    return jobs.event_time_window_counts_result(spark, target)


def approx_distinct_keys_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per topic and event-time hour, from the stream."""
    target, ckpt = _dirs(spark, "hourly-keys")
    jobs.hourly_key_sketches_job(_stream(spark, data_dir), target, ckpt)
    return jobs.hourly_key_sketches_result(spark, target)


def activity_sessions(spark: SparkSession, data_dir: str, topic: str = "user.activity", idle_seconds: int = 1800) -> DataFrame:
    """Each user's activity in sessions that end after half an hour without any."""
    target, ckpt = _dirs(spark, "activity")
    jobs.activity_job(_stream(spark, data_dir), target, ckpt, topic, idle_seconds)
    return jobs.activity_sessions_result(spark, target, idle_seconds)


def follow_new_records(spark: SparkSession, log: LogTable, target: str, checkpoint: str) -> DataFrame:
    """Records that arrived in ``log`` after the job with this ``checkpoint`` was first started."""
    jobs.follow_job(log.read_stream(spark), log.read(spark), target, checkpoint)
    return jobs.follow_result(spark, target)


def idempotent_message_sink(spark: SparkSession, data_dir: str, store: str, quarantine: str,
                            checkpoint: str | None = None) -> DataFrame:
    """Add the log's messages to the message store at ``store`` (created with
    :func:`logloom.streaming.jobs.init_message_store`) unless already stored; returns the
    store afterwards."""
    ckpt = checkpoint or _dirs(spark, "idempotent-store")[1]
    jobs.idempotent_messages_job(_stream(spark, data_dir), store, quarantine, ckpt)
    return jobs.read_message_store(spark, store)


DEFAULT_TOPICS = ("web.access", "user.activity", "metrics.host")


def txn_batch_topic_counts(spark: SparkSession, data_dir: str, connect, topics=DEFAULT_TOPICS,
                           checkpoint: str | None = None) -> DataFrame:
    """Per-topic counts and offsets committed in one transaction per micro-batch; returns
    the ledger rows of the listed topics with their counters afterwards."""
    ckpt = checkpoint or _dirs(spark, "txn-batch")[1]
    transactional.txn_batch_job(_stream(spark, data_dir), connect, topics, ckpt)
    return transactional.batch_result(spark, connect, topics)


def txn_partition_topic_counts(spark: SparkSession, data_dir: str, connect,
                               checkpoint: str | None = None) -> DataFrame:
    """Per-topic counts with one transaction per log partition; returns every ledger row
    with whether it committed and its topic's counter."""
    ckpt = checkpoint or _dirs(spark, "txn-partition")[1]
    transactional.txn_partition_job(_stream(spark, data_dir), connect, ckpt)
    return transactional.partition_result(spark, connect)


_COORDS = 'SELECT DISTINCT topic, "partition", "offset" FROM log_records'

STREAM_PARTITION_REPORT_SQL = f"""
SELECT topic, "partition", count(*) AS records, min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM ({_COORDS}) GROUP BY ALL
"""

SECURE_STREAM_PARTITION_REPORT_SQL = STREAM_PARTITION_REPORT_SQL

STREAM_THROUGHPUT_SQL = """
SELECT count(*) AS records, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM log_records)
"""

COMMIT_AFTER_OUTPUT_SQL = f"""
SELECT 'report-group' AS consumer_group, topic, "partition", max("offset") + 1 AS committed_offset
FROM ({_COORDS}) GROUP BY ALL
"""

ARCHIVE_LOG_TABLE_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", timestampType,
       CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM log_records
"""

_LEDGER = """(SELECT DISTINCT topic, part, off FROM offset_ledger
              WHERE topic IS NOT NULL AND part IS NOT NULL AND off IS NOT NULL)"""

SEEK_STREAM_READ_SQL = f"""
SELECT r.topic, r."partition", r."offset" FROM ({_COORDS}) r
LEFT JOIN (SELECT * FROM {_LEDGER} WHERE topic = 'web.access') l ON r.topic = l.topic AND r."partition" = l.part
WHERE l.off IS NULL OR r."offset" >= l.off
"""

ASSIGNED_STREAM_READ_SQL = f"""
SELECT r.topic, r."partition", r."offset" FROM ({_COORDS}) r
JOIN {_LEDGER} l ON r.topic = l.topic AND r."partition" = l.part
WHERE r."offset" >= l.off
"""

_WINDOWED = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records),
k AS (SELECT r.*, unnest([0, 1, 2]) AS k FROM r),
w AS (SELECT topic, "partition", "offset", "timestamp",
             to_timestamp(floor(epoch_us("timestamp") / 2000000) * 2 - k * 2) AS window_start FROM k)
"""

SLIDING_WINDOW_RECORDS_SQL = _WINDOWED + """
SELECT window_start, window_start + INTERVAL 6 SECOND AS window_end, topic, "partition", "offset", "timestamp"
FROM w
"""

WINDOW_OFFSET_RANGES_SQL = _WINDOWED + """
SELECT window_start, window_start + INTERVAL 6 SECOND AS window_end, topic, "partition",
       count(*) AS records, min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM w GROUP BY ALL
"""

EVENT_TIME_WINDOW_COUNTS_SQL = _WINDOWED + """
SELECT window_start, window_start + INTERVAL 6 SECOND AS window_end, topic, count(*) AS records
FROM w GROUP BY ALL
"""

_TXN_LEDGER = """(SELECT topic, part, off FROM offset_ledger
                  WHERE topic IS NOT NULL AND part IS NOT NULL AND off IS NOT NULL)"""

TXN_BATCH_TOPIC_COUNTS_SQL = f"""
WITH l AS (SELECT * FROM {_TXN_LEDGER} WHERE topic IN ('web.access', 'user.activity', 'metrics.host')),
r AS (SELECT r.topic, r."partition", r."offset" FROM ({_COORDS}) r
      JOIN l ON r.topic = l.topic AND r."partition" = l.part AND r."offset" >= l.off),
c AS (SELECT topic, count(*) AS n FROM r GROUP BY topic),
m AS (SELECT topic, metric FROM topic_metrics WHERE topic IS NOT NULL)
SELECT l.topic, l.part,
       coalesce((SELECT max("offset") + 1 FROM r WHERE r.topic = l.topic AND r."partition" = l.part), l.off) AS off,
       m.metric + coalesce(c.n, 0) AS metric
FROM l LEFT JOIN m ON l.topic = m.topic LEFT JOIN c ON l.topic = c.topic
"""

TXN_PARTITION_TOPIC_COUNTS_SQL = f"""
WITH l AS {_TXN_LEDGER},
mc AS (SELECT topic, count(*) AS k, sum(metric) AS metric FROM topic_metrics WHERE topic IS NOT NULL GROUP BY topic),
r AS (SELECT r.topic, r."partition", r."offset" FROM ({_COORDS}) r
      JOIN l ON r.topic = l.topic AND r."partition" = l.part AND r."offset" >= l.off),
lc AS (SELECT topic, part, count(*) AS copies FROM l GROUP BY ALL),
ok AS (SELECT l.*, coalesce(mc.k, 0) = 1 AND lc.copies = 1 AS committed
       FROM l LEFT JOIN mc ON l.topic = mc.topic JOIN lc ON l.topic = lc.topic AND l.part = lc.part),
c AS (SELECT r.topic, count(*) AS n FROM r JOIN ok ON r.topic = ok.topic AND r."partition" = ok.part
      WHERE ok.committed GROUP BY r.topic)
SELECT ok.topic, ok.part,
       CASE WHEN ok.committed THEN coalesce((SELECT max("offset") + 1 FROM r
                                             WHERE r.topic = ok.topic AND r."partition" = ok.part), ok.off)
            ELSE ok.off END AS off,
       ok.committed,
       CASE WHEN mc.k = 1 THEN CAST(mc.metric + coalesce(c.n, 0) AS BIGINT) END AS metric
FROM ok LEFT JOIN mc ON ok.topic = mc.topic LEFT JOIN c ON ok.topic = c.topic
"""

ACTIVITY_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", decode(key) AS "user", "timestamp" AS t FROM log_records
           WHERE topic = 'user.activity' AND key IS NOT NULL),
s AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM r
      WINDOW w AS (PARTITION BY "user" ORDER BY t, "partition", "offset")),
n AS (SELECT *, sum(opens) OVER (PARTITION BY "user" ORDER BY t, "partition", "offset") AS session FROM s)
SELECT "user", min(t) AS session_start, max(t) AS session_end, count(*) AS records FROM n GROUP BY "user", session
"""
