"""Per-micro-batch outputs that survive replays, restarts and copies in the log.

Every job here runs ``foreachBatch``. Its outputs are written as partitions
keyed by (query id, batch id, attempt): Spark may deliver a batch again after
a crash, and readers take only the latest attempt of each batch, so a replay
supersedes the earlier output and nothing counts twice.

Each job also records which offsets it consumed, as bitmaps, and marks the batch as done once
its outputs are written. A later batch keeps only records that no finished batch has consumed, in whatever
order they arrive, and readers count only finished batches. This drops copies of records
archived twice, makes a restart with a new checkpoint continue instead of recounting,
and leaves out what a crashed batch wrote if it is never delivered again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.session import join_lookup
from logloom.sources.log import COORDINATES

QUERY_ID_PROPERTY = "sql.streaming.queryId"


def query_id(batch: DataFrame) -> str:
    """The id of the streaming query running this micro-batch (stable across restarts
    from the same checkpoint)."""
    qid = batch.sparkSession.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
    return qid or "batch"


class BatchTable:
    """A Parquet table partitioned by ``query_id``, ``batch_id`` and ``attempt``.

    Every write appends a new attempt folder; readers take the latest attempt of
    each batch. A replayed batch therefore supersedes its earlier, possibly
    partial, output without anything being deleted or overwritten.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, df: DataFrame, qid: str, batch_id: int) -> None:
        attempt = f"a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
        (df.withColumn("query_id", F.lit(qid)).withColumn("batch_id", F.lit(int(batch_id)))
         .withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("query_id", "batch_id", "attempt").parquet(self.path))

    def read(self, spark: SparkSession, *progress: Progress) -> DataFrame | None:
        """The latest attempt of every batch, or of those that are finished by one ``progress``."""
        pairs = set().union(*(p.finished(spark) for p in progress)) if progress else [(q, b) for q in self.query_ids(spark) for b in self.batch_ids(spark, q)]
        return self.read_batches(spark, pairs)

    # Directory-level lookups: they list or probe folders, never every file of the table.

    def _batch_dir(self, qid: str, batch_id: int) -> str:
        return f"{self.path}/query_id={qid}/batch_id={int(batch_id)}"

    def query_ids(self, spark: SparkSession) -> list[str]:
        return [n.split("=", 1)[1] for n in child_dirs(spark, self.path) if n.startswith("query_id=")]

    def batch_ids(self, spark: SparkSession, qid: str) -> list[int]:
        return [int(n.split("=", 1)[1]) for n in child_dirs(spark, f"{self.path}/query_id={qid}")
                if n.startswith("batch_id=")]

    def _latest_attempt(self, spark: SparkSession, qid: str, batch_id: int) -> str | None:
        folder = self._batch_dir(qid, batch_id)
        attempts = [n for n in child_dirs(spark, folder) if n.startswith("attempt=")]
        return f"{folder}/{max(attempts)}" if attempts else None

    def read_batches(self, spark: SparkSession, pairs) -> DataFrame | None:
        """Only the given (query id, batch id) partitions, each at its latest attempt."""
        leaves = [leaf for q, b in sorted(set(pairs)) if (leaf := self._latest_attempt(spark, q, b))]
        if not leaves:
            return None
        return spark.read.option("basePath", self.path).parquet(*leaves)


def _hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (none when it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def has_child_dirs(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` has a sub-folder. Stops at the first one, however many there are."""
    fs, p = _hadoop_path(spark, path)
    found = fs.listStatusIterator(p) if fs.exists(p) else None
    while found and found.hasNext():
        if found.next().isDirectory():
            return True
    return False


def stored_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished data files in the folder ``path`` (none when it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return [n for n in names if not n.startswith(("_", "."))]


BITMAPS = "topic string, partition int, bucket long, bits binary"
# Bitmaps of 4 KiB that are sent to every executor.
MAX_BITMAPS = 5_000

# Offsets of one topic that share a folder. A batch looks up only the folders that it touches.
BLOCK_OFFSETS = 1_000_000


def offset_block() -> Column:
    """The folder of a record: its topic's hash and the stretch that its offset lies in."""
    return F.concat(F.lit("b"), F.lower(F.hex(F.xxhash64("topic"))), F.lit("-"), F.floor(F.col("offset") / BLOCK_OFFSETS))


class RecordStore:
    """Rows about log records, each stored once, in folders by topic and stretch of offsets."""

    def __init__(self, path: str):
        self.path = path

    def near(self, recs: DataFrame) -> DataFrame | None:
        """What is stored in the folders that ``recs`` belong to. While nothing is stored, ``recs`` are not read."""
        spark, found = recs.sparkSession, []
        if not has_child_dirs(spark, self.path):
            return None
        for row in recs.select(offset_block().alias("block")).distinct().collect():
            fs, folder = _hadoop_path(spark, f"{self.path}/block={row.block}")
            if fs.exists(folder):
                found.append(folder.toString())
        return spark.read.option("basePath", self.path).parquet(*sorted(found)) if found else None

    def append(self, rows: DataFrame) -> None:
        rows.withColumn("block", offset_block()).hint("rebalance", "block").write.mode("append").partitionBy("block").parquet(self.path)

    def add(self, rows: DataFrame, *more_keys: str) -> None:
        """Append the rows whose coordinates (and ``more_keys``) are not stored yet. A batch that
        is delivered again adds only what is missing."""
        keys = [*COORDINATES, *more_keys]
        stored = self.near(rows)
        self.append(rows if stored is None else rows.join(stored.select(*keys), keys, "left_anti"))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All rows with the columns of ``schema``; none if nothing was stored."""
        if not child_dirs(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(f"{schema}, block string").parquet(self.path).drop("block")


class Progress:
    """Which offsets the finished batches have consumed.

    Offsets are bits: a row has the 32,768 offsets of one bucket of a log partition. Rows lie in folders by topic and
    stretch of offsets, and each batch writes the whole state of the folders that it touches, so the next one
    reads one version of each, however many batches came before. Folders and files are only added.

    A batch counts once its marker exists. One that is delivered again does not see its own earlier
    attempt, so it consumes the same records as before. One query at a time may write to a path.
    """

    BUCKET = ["topic", "partition", "bucket"]

    def __init__(self, path: str):
        self.states, self.done = f"{path}/offsets", f"{path}/done"

    def _batch(self, qid: str, batch_id: int) -> str:
        return f"{qid}.{int(batch_id)}"

    def finished(self, spark: SparkSession) -> set[tuple[str, int]]:
        """All finished batches, as query and batch ids."""
        fs, folder = _hadoop_path(spark, self.done)
        names = [st.getPath().getName() for st in fs.listStatus(folder)] if fs.exists(folder) else []
        return {(qid, int(batch)) for qid, _, batch in (name.rpartition(".") for name in names) if qid}

    def _versions(self, spark: SparkSession, block: str, own: str) -> tuple[str | None, int]:
        """The folder's latest state by another finished batch, and the number of the next one."""
        names = sorted((n for n in child_dirs(spark, f"{self.states}/block={block}") if not n.endswith(f"-{own}")), reverse=True)
        for name in names:
            fs, marker = _hadoop_path(spark, f"{self.done}/{name.split('-', 1)[1]}")
            if fs.exists(marker):
                return f"{self.states}/block={block}/{name}", int(names[0].split("=")[1].split("-")[0]) + 1
        return None, int(names[0].split("=")[1].split("-")[0]) + 1 if names else 0

    def _consumed(self, recs: DataFrame, own: str) -> tuple[DataFrame | None, int]:
        """The bitmaps of the folders that ``recs`` belong to, and a number above those of their versions."""
        spark = recs.sparkSession
        found = [self._versions(spark, r.block, own) for r in recs.select(offset_block().alias("block")).distinct().collect()]
        paths = sorted(path for path, _ in found if path)
        stored = spark.read.schema(f"{BITMAPS}, block string").option("basePath", self.states).parquet(*paths) if paths else None
        return stored, max((number for _, number in found), default=0)

    def new_records(self, batch: DataFrame, qid: str, batch_id: int, *columns) -> DataFrame:
        """The batch's records that no other finished batch has consumed, each once."""
        extra = [c for c in columns if not (isinstance(c, str) and c in COORDINATES)]
        recs = batch.select(*COORDINATES, *extra).distinct()
        stored, _ = self._consumed(batch, self._batch(qid, batch_id))
        if stored is None:
            return recs
        place = F.bitmap_bit_position("offset")
        byte = F.conv(F.hex(F.substring(F.col("bits"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        consumed = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
        return (join_lookup(recs.withColumn("bucket", F.bitmap_bucket_number("offset")), stored.select(*self.BUCKET, "bits"), self.BUCKET, "left", MAX_BITMAPS)
                .where(~consumed).drop("bucket", "bits"))

    def record(self, recs: DataFrame, qid: str, batch_id: int) -> None:
        """Add the offsets of ``recs`` and mark the batch as finished. Its outputs must be written before."""
        own = self._batch(qid, batch_id)
        stored, number = self._consumed(recs, own)
        bits = (recs.select(*self.BUCKET[:2], F.bitmap_bucket_number("offset").alias("bucket"), F.bitmap_bit_position("offset").alias("place"), offset_block().alias("block"))
                .groupBy(*self.BUCKET, "block").agg(F.bitmap_construct_agg("place").alias("bits")))
        if stored is not None:
            bits = bits.unionByName(stored.select(*bits.columns)).groupBy(*self.BUCKET, "block").agg(F.bitmap_or_agg("bits").alias("bits"))
        (bits.withColumn("version", F.lit(f"{number:012d}-{own}")).hint("rebalance", "block")
         .write.mode("append").partitionBy("block", "version").parquet(self.states))
        fs, marker = _hadoop_path(recs.sparkSession, f"{self.done}/{own}")
        fs.create(marker, True).close()


def run(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
        trigger: str | None = None, name: str | None = None, output_mode: str | None = None) -> StreamingQuery:
    """Start ``process`` on every micro-batch with checkpointed progress.

    Without ``trigger`` the query processes everything available and returns
    when done (``availableNow``); with an interval such as ``"5 seconds"`` it
    keeps running and the query handle is returned.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if output_mode:
        writer = writer.outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        return query
    return writer.trigger(processingTime=trigger).start()
