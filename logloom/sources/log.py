"""Partitioned message logs: Kafka topics or archived log tables.

Every log operator takes a DataFrame in the *log schema*, the leading columns
of Spark's Kafka source. It comes either from Kafka (``spark.read`` /
``spark.readStream`` with ``format("kafka")``) or from a log table, the same
columns archived as Parquet. This module builds both.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.session import checkpointed, join_lookup

LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A record's coordinate: copies of a record agree on these and on every other column.
COORDINATES = ["topic", "partition", "offset"]

# Kafka's special offsets in a startingOffsets document.
EARLIEST = -2
LATEST = -1


@dataclass(frozen=True)
class LogTable:
    """A log archived as Parquet: a folder (optionally narrowed by a file-name glob) or a
    single file."""

    path: str
    glob: str | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(LOG_SCHEMA)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        return reader.parquet(self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The log as a file stream. A file source watches a folder, so a single file is
        streamed from its folder with its name as the glob."""
        path, glob = self.path, self.glob
        if glob is None and not _is_dir(spark, path):
            path, _, glob = path.rstrip("/").rpartition("/")
        reader = spark.readStream.schema(LOG_SCHEMA)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(path)

    def publish(self, records: DataFrame) -> DataFrame:
        """Append records, in the log schema or with more columns, and read the table back."""
        records.write.mode("append").parquet(self.path)
        return records.sparkSession.read.schema(records.schema).parquet(self.path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def log_table(data_dir: str, name: str = "log_records", **kw) -> LogTable:
    """The log table ``<data_dir>/<name>.parquet`` (a file or a folder of files), readable
    in batch and as a stream."""
    return LogTable(path=f"{data_dir.rstrip('/')}/{name}.parquet", **kw)


@dataclass(frozen=True)
class TlsSettings:
    """Trust store and key store for an encrypted, mutually authenticated connection.

    Passwords are kept out of ``repr`` so they never reach logs or outputs.
    """

    truststore_location: str
    keystore_location: str
    truststore_password: str = field(default="", repr=False)
    keystore_password: str = field(default="", repr=False)
    key_password: str = field(default="", repr=False)
    store_type: str = "JKS"

    def options(self) -> dict[str, str]:
        opts = {
            "kafka.security.protocol": "SSL",
            "kafka.ssl.truststore.location": self.truststore_location,
            "kafka.ssl.truststore.type": self.store_type,
            "kafka.ssl.keystore.location": self.keystore_location,
            "kafka.ssl.keystore.type": self.store_type,
        }
        if self.truststore_password:
            opts["kafka.ssl.truststore.password"] = self.truststore_password
        if self.keystore_password:
            opts["kafka.ssl.keystore.password"] = self.keystore_password
        if self.key_password:
            opts["kafka.ssl.key.password"] = self.key_password
        return opts


def offsets_document(offsets: dict[tuple[str, int], int]) -> str:
    """A Kafka ``startingOffsets``/``endingOffsets`` JSON document."""
    doc: dict[str, dict[str, int]] = {}
    for (topic, partition), off in sorted(offsets.items()):
        doc.setdefault(topic, {})[str(partition)] = int(off)
    return json.dumps(doc, sort_keys=True)


def assign_document(partitions) -> str:
    doc: dict[str, list[int]] = {}
    for topic, partition in sorted(set(partitions)):
        doc.setdefault(topic, []).append(int(partition))
    return json.dumps(doc, sort_keys=True)


@dataclass(frozen=True)
class KafkaLog:
    """Kafka topics read with Spark's Kafka source.

    ``subscribe`` reads every partition of the topics; ``assign`` only the
    listed partitions. ``start`` is ``earliest``, ``latest`` or a mapping of
    ``(topic, partition)`` to offset. For a seek over subscribed topics the
    mapping must name every partition; :func:`seek_offsets` fills unlisted
    ones with the earliest offset.
    """

    brokers: str
    topics: tuple[str, ...] = ()
    assign: tuple[tuple[str, int], ...] = ()
    start: object = "earliest"
    end: object = None
    tls: TlsSettings | None = None
    max_offsets_per_trigger: int | None = None
    extra: tuple[tuple[str, str], ...] = ()

    def options(self, streaming: bool = True) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.brokers, "failOnDataLoss": "true"}
        if self.assign:
            opts["assign"] = assign_document(self.assign)
        else:
            opts["subscribe"] = ",".join(self.topics)
        opts["startingOffsets"] = (self.start if isinstance(self.start, str)
                                   else offsets_document(self.start))
        if self.end is not None and not streaming:
            opts["endingOffsets"] = (self.end if isinstance(self.end, str)
                                     else offsets_document(self.end))
        if self.max_offsets_per_trigger and streaming:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        if self.tls:
            opts.update(self.tls.options())
        opts.update(dict(self.extra))
        return opts

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("kafka").options(**self.options(False)).load()

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.format("kafka").options(**self.options(True)).load()

    def publish_options(self) -> dict[str, str]:
        """Options of a write that waits for all replicas and keeps retried records in order."""
        return {"kafka.bootstrap.servers": self.brokers, "kafka.acks": "all", "kafka.enable.idempotence": "true",
                **(self.tls.options() if self.tls else {}), **dict(self.extra)}

    def publish(self, records: DataFrame) -> DataFrame:
        """Send records to their topics and partitions in the order of ``offset``; returns what was sent.

        One task sends all records of a partition, because the broker appends them as they come.
        """
        sent = checkpointed(records)
        (sent.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "offset")
         .select("topic", "partition", "key", "value").write.format("kafka").options(**self.publish_options()).save())
        return sent


def seek_offsets(partitions, listed: dict[tuple[str, int], int]) -> dict[tuple[str, int], int]:
    """Start offsets naming every partition: listed ones at their offset, others at earliest."""
    out = {tp: EARLIEST for tp in partitions}
    out.update(listed)
    return out


def offset_range_filter(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records of ``log`` inside the half-open ``[from_offset, until_offset)`` of a listed partition.

    ``ranges`` has ``topic, partition, from_offset, until_offset``. Coarse
    bounds (topics, lowest start, highest end) are added as plain filters so
    they reach the Parquet scan; the exact match is a join on the partition.
    """
    bounds = ranges.agg(F.collect_set("topic").alias("topics"),
                        F.min("from_offset").alias("lo"),
                        F.max("until_offset").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return log.limit(0)
    pruned = log.where(F.col("topic").isin(list(bounds["topics"]))
                       & (F.col("offset") >= bounds["lo"]) & (F.col("offset") < bounds["hi"]))
    joined = join_lookup(pruned, ranges.select("topic", "partition", "from_offset", "until_offset"),
                         ["topic", "partition"])
    return (joined.where((F.col("offset") >= F.col("from_offset"))
                         & (F.col("offset") < F.col("until_offset")))
            .drop("from_offset", "until_offset"))
