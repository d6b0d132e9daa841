"""Command-line entry point for the streaming jobs, configured from a JSON file.

Example configuration::

    {"brokers": "broker1:9093", "topics": ["web.access"], "checkpoint": "s3://bucket/ckpt/report",
     "target": "s3://bucket/out/report", "trigger": "5 seconds",
     "tls": {"truststore_location": "/etc/kafka/trust.jks", "keystore_location": "/etc/kafka/key.jks",
             "password_env": "KAFKA_STORE_PASSWORD"}}

Without ``brokers`` the log is read from ``log_table`` (a Parquet folder,
optionally with ``log_glob``). ``max_per_trigger`` caps a micro-batch: offsets
per trigger over Kafka, files per trigger over a log table. Store passwords are read from the environment
variable named by ``password_env`` and never written to outputs or
checkpoints.

``start`` may name offsets, as in ``{"web.access": {"0": 1200}}``. All other partitions are read from
their earliest offset; over Kafka, ``partitions`` must then give the number of partitions of each
topic. With ``assigned_only`` nothing but the named partitions is read. ``committed_only`` hides
records of open and aborted transactions.

Run with ``spark-submit -m logloom.streaming.app JOB CONFIG``; JOB is one of
``partition-report``, ``throughput``, ``commit-after-output``,
``record-progress``, ``archive``, ``event-windows``, ``window-offsets``, ``sliding-windows`` (with
``window`` and ``slide``), ``activity``, ``hourly-keys``, ``message-store`` (needs ``store`` and
``quarantine``), ``txn-batch`` and ``txn-partition`` (need ``connect``: a
``module:function`` returning a DB-API connection, or ``{"sqlite": path}``).
"""

from __future__ import annotations

import importlib
import json
import os
import sys
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from logloom.sources.log import KafkaLog, LogTable, TlsSettings, seek_offsets
from logloom.streaming import jobs, transactional
from logloom.streaming.transactional import SqliteConnect


@dataclass(frozen=True)
class StreamSettings:
    checkpoint: str
    target: str
    brokers: str | None = None
    topics: tuple[str, ...] = ()
    log_table: str | None = None
    log_glob: str | None = None
    trigger: str | None = "5 seconds"
    start: str | dict = "earliest"
    partitions: dict = field(default_factory=dict)
    assigned_only: bool = False
    committed_only: bool = False
    window: str = "6 seconds"
    slide: str = "2 seconds"
    tls: TlsSettings | None = None
    group: str = "report-group"
    store: str | None = None
    quarantine: str | None = None
    max_per_trigger: int | None = None
    connect: object = field(default=None, repr=False)

    @classmethod
    def from_mapping(cls, conf: dict) -> StreamSettings:
        tls = None
        if conf.get("tls"):
            t = dict(conf["tls"])
            secret = os.environ.get(t.pop("password_env", ""), "")
            tls = TlsSettings(truststore_location=t["truststore_location"],
                              keystore_location=t["keystore_location"],
                              truststore_password=secret, keystore_password=secret, key_password=secret,
                              store_type=t.get("store_type", "JKS"))
        return cls(checkpoint=conf["checkpoint"], target=conf["target"], brokers=conf.get("brokers"),
                   topics=tuple(conf.get("topics", ())), log_table=conf.get("log_table"),
                   log_glob=conf.get("log_glob"), trigger=conf.get("trigger", "5 seconds"),
                   start=conf.get("start", "earliest"), partitions=conf.get("partitions", {}),
                   assigned_only=conf.get("assigned_only", False), committed_only=conf.get("committed_only", False),
                   window=conf.get("window", "6 seconds"), slide=conf.get("slide", "2 seconds"), tls=tls,
                   group=conf.get("group", "report-group"),
                   store=conf.get("store"), quarantine=conf.get("quarantine"),
                   max_per_trigger=conf.get("max_per_trigger"),
                   connect=conf.get("connect"))

    def connection_factory(self):
        """The configured DB-API connection factory."""
        if isinstance(self.connect, dict) and "sqlite" in self.connect:
            return SqliteConnect(self.connect["sqlite"])
        if isinstance(self.connect, str) and ":" in self.connect:
            module, name = self.connect.split(":", 1)
            return getattr(importlib.import_module(module), name)
        raise ValueError("configure connect as module:function or {\"sqlite\": path}")

    def start_offsets(self) -> dict[tuple[str, int], int]:
        """The offsets named by ``start``."""
        named = self.start if isinstance(self.start, dict) else {}
        return {(topic, int(p)): offset for topic, offsets in named.items() for p, offset in offsets.items()}

    def read_stream(self, spark: SparkSession, ledger: list[tuple[str, int, int]] | None = None) -> DataFrame:
        """The log as a stream from its configured start. A log table has no positions of its own, so
        records before the start are filtered out."""
        source, listed = self.source(ledger), self.start_offsets()
        stream = source.read_stream(spark)
        if self.start == "latest" and not self.brokers:
            return jobs.from_offsets(stream, jobs.latest_positions(source.read(spark), self.checkpoint), False)
        if self.brokers or not (listed or self.assigned_only):
            return stream
        starts = spark.createDataFrame([(t, p, o) for (t, p), o in listed.items()], "topic string, partition int, start long")
        return jobs.from_offsets(stream, starts, self.assigned_only)

    def source(self, ledger: list[tuple[str, int, int]] | None = None):
        """The log source; with ``ledger`` rows over Kafka, only those partitions are
        assigned, each starting at its stored offset."""
        if self.brokers:
            listed = {(t, p): o for t, p, o in ledger} if ledger else self.start_offsets()
            common = dict(brokers=self.brokers, tls=self.tls, max_offsets_per_trigger=self.max_per_trigger,
                          extra=(("kafka.isolation.level", "read_committed"),) if self.committed_only else ())
            if ledger or self.assigned_only:
                return KafkaLog(assign=tuple(listed), start=listed, **common)
            every = [(topic, p) for topic in self.topics for p in range(self.partitions.get(topic, 0))]
            return KafkaLog(topics=self.topics, start=seek_offsets(every, listed) if listed else self.start, **common)
        if not self.log_table:
            raise ValueError("configure either brokers or log_table")
        return LogTable(self.log_table, self.log_glob, max_files_per_trigger=self.max_per_trigger)


JOBS = {
    "partition-report": lambda s, st: jobs.partition_report_job(st, s.target, s.checkpoint, s.trigger),
    "throughput": lambda s, st: jobs.throughput_job(st, s.target, s.checkpoint, s.trigger),
    "commit-after-output": lambda s, st: jobs.commit_after_output_job(st, s.target, s.checkpoint, s.group,
                                                                      s.trigger),
    "record-progress": lambda s, st: jobs.record_progress_job(st, s.target, s.checkpoint, s.trigger),
    "archive": lambda s, st: jobs.archive_job(st, s.target, s.checkpoint, s.trigger),
    "event-windows": lambda s, st: jobs.window_partials_job(st, s.target, s.checkpoint, False, s.window, s.slide, s.trigger),
    "window-offsets": lambda s, st: jobs.window_partials_job(st, s.target, s.checkpoint, True, s.window, s.slide, s.trigger),
    "sliding-windows": lambda s, st: jobs.sliding_window_records_job(st, s.target, s.checkpoint, s.window, s.slide, s.trigger),
    "activity": lambda s, st: jobs.activity_job(st, s.target, s.checkpoint, trigger=s.trigger),
    "hourly-keys": lambda s, st: jobs.hourly_key_sketches_job(st, s.target, s.checkpoint, s.trigger),
    "message-store": lambda s, st: jobs.idempotent_messages_job(st, s.store, s.quarantine, s.checkpoint,
                                                                s.trigger),
    "message-table": lambda s, st: transactional.message_table_job(st, s.connection_factory(), s.quarantine, s.checkpoint, s.trigger),
    "follow": lambda s, st: jobs.follow_job(st, s.source().read(st.sparkSession), s.target, s.checkpoint, s.trigger),
    "txn-batch": lambda s, st: transactional.txn_batch_job(st, s.connection_factory(), s.topics, s.checkpoint,
                                                           s.trigger),
    "txn-partition": lambda s, st: transactional.txn_partition_job(st, s.connection_factory(), s.checkpoint,
                                                                   s.trigger),
}


def main(argv: list[str]) -> None:
    job, path = argv[0], argv[1]
    with open(path, encoding="utf-8") as fh:
        settings = StreamSettings.from_mapping(json.load(fh))
    spark = SparkSession.builder.appName(f"logloom-{job}").getOrCreate()
    ledger = None
    if job.startswith("txn-"):
        topics = settings.topics if job == "txn-batch" else None
        ledger = sorted(set(transactional.read_ledger(settings.connection_factory(), topics)))
    stream = settings.read_stream(spark, ledger)
    query = JOBS[job](settings, stream)
    if settings.trigger:
        query.awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1:])
