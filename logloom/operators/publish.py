"""Publishing numbered lines as log records, in chunks visible wholly or not at all.

A chunked load writes its rows tagged ``(load_id, chunk, attempt)`` and then
appends one manifest row per chunk. A committed reader sees a chunk's rows
only through a committed manifest row, so rows of a failed or unfinished
attempt stay invisible, and a rerun writes only chunks the manifest does not
hold as committed, under a new attempt number. One failing chunk does not keep the others from being committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_KEY = ["load_id", "chunk", "attempt"]


class PublishError(RuntimeError):
    """A chunk could not be written; its rows stay invisible until a rerun."""


def committed_attempts(manifest: DataFrame) -> DataFrame:
    """Per (load_id, chunk): the highest committed attempt."""
    return (manifest.where(F.col("state") == "committed").select(*MANIFEST_KEY).distinct()
            .groupBy("load_id", "chunk").agg(F.max("attempt").alias("attempt")))


def read_committed(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows a committed reader sees: those of each chunk's highest committed attempt."""
    return rows.join(committed_attempts(manifest), MANIFEST_KEY, "left_semi")


def load_status(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per load: chunk counts by outcome, visible rows, and whether every chunk from 0 to
    the highest seen is committed."""
    m = manifest.select(*MANIFEST_KEY, "state").distinct()
    row_attempts = rows.select(*MANIFEST_KEY).distinct()
    attempts = row_attempts.union(m.select(*MANIFEST_KEY)).distinct()
    per_chunk = attempts.groupBy("load_id", "chunk").agg(F.max("attempt").alias("latest"))
    committed = committed_attempts(m).select("load_id", "chunk", F.lit(True).alias("is_committed"))
    with_rows = row_attempts.select("load_id", "chunk").distinct().withColumn("has_rows", F.lit(True))
    in_manifest = m.select("load_id", "chunk", F.col("attempt").alias("latest"),
                           F.lit(True).alias("latest_recorded")).distinct()
    chunks = (per_chunk.join(committed, ["load_id", "chunk"], "left")
              .join(with_rows, ["load_id", "chunk"], "left")
              .join(in_manifest, ["load_id", "chunk", "latest"], "left"))
    unfinished = (F.coalesce("has_rows", F.lit(False)) & F.col("is_committed").isNull()
                  & F.col("latest_recorded").isNull())
    summary = chunks.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.count_if(F.col("is_committed").isNotNull()).alias("committed_chunks"),
        F.count_if(unfinished).alias("unfinished_chunks"),
        F.max("chunk").alias("max_chunk"))
    aborted = (m.where(F.col("state") == "aborted").groupBy("load_id")
               .agg(F.count(F.lit(1)).alias("aborted_attempts")))
    visible = read_committed(rows, m).groupBy("load_id").agg(F.count(F.lit(1)).alias("visible_rows"))
    out = summary.join(aborted, "load_id", "left").join(visible, "load_id", "left")
    return out.select(
        "load_id", "chunks", "committed_chunks",
        F.coalesce("aborted_attempts", F.lit(0)).cast("long").alias("aborted_attempts"),
        "unfinished_chunks",
        F.coalesce("visible_rows", F.lit(0)).cast("long").alias("visible_rows"),
        (F.col("committed_chunks") == F.col("max_chunk") + 1).alias("complete"))


def chunk_integrity(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Committed manifest rows whose stored rows disagree with what was recorded: a different
    number of distinct keys, or keys outside the recorded index range."""
    m = (manifest.where(F.col("state") == "committed")
         .select(*MANIFEST_KEY, "first_index", "last_index", "line_count").distinct())
    keys = rows.select(*MANIFEST_KEY, "key").distinct()
    idx = F.col("key").try_cast("bigint")
    outside = idx.isNull() | (idx < F.col("first_index")) | (idx > F.col("last_index"))
    found = (keys.join(m, MANIFEST_KEY)
             .groupBy(*MANIFEST_KEY).agg(F.count(F.lit(1)).alias("rows_found"),
                                         F.count_if(outside).alias("out_of_range")))
    out = m.join(found, MANIFEST_KEY, "left").select(
        *MANIFEST_KEY, "line_count",
        F.coalesce("rows_found", F.lit(0)).cast("long").alias("rows_found"),
        F.coalesce("out_of_range", F.lit(0)).cast("long").alias("out_of_range"))
    return out.where((F.col("rows_found") != F.col("line_count")) | (F.col("out_of_range") > 0))


def as_records(numbered: DataFrame, topic: str, index: str = "line_no") -> DataFrame:
    """Numbered lines as log records: key is the line number as decimal text."""
    return numbered.select(F.lit(topic).alias("topic"), F.col(index).cast("string").alias("key"),
                           F.col("value"))


def publish_lines(numbered: DataFrame, target: str, topic: str = "test-topic") -> DataFrame:
    """Append each line as a record to the table at ``target`` and read the topic back.

    Publishing is at least once (a retried write may store a record twice),
    so the read-back keeps each key once.
    """
    as_records(numbered, topic).write.mode("append").parquet(target)
    spark = numbered.sparkSession
    return spark.read.parquet(target).where(F.col("topic") == topic).select("topic", "key", "value").distinct()


def _table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _write_chunks(chunks: DataFrame, target: str, load_id: int, attempt: int) -> None:
    """Write the rows of chunks, and then one committed manifest row for each."""
    chunks.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{target}/rows")
    written = chunks.sparkSession.read.parquet(f"{target}/rows").where((F.col("attempt") == attempt) & (F.col("load_id") == load_id))
    _record(written, target, attempt, "committed")


def _record(chunks: DataFrame, target: str, attempt: int, state: str) -> None:
    index = F.col("key").cast("long")
    (chunks.groupBy("load_id", "chunk").agg(F.min(index).alias("first_index"), F.max(index).alias("last_index"), F.count(F.lit(1)).alias("line_count"))
     .select("load_id", "chunk", F.lit(attempt).alias("attempt"), "first_index", "last_index", "line_count",
             F.lit(state).alias("state"), F.current_timestamp().alias("closed_at"))
     .write.mode("append").parquet(f"{target}/manifest"))


def publish_chunks(numbered: DataFrame, target: str, load_id: int, topic: str = "test-topic",
                   size: int = 1000, index: str = "line_no", max_failed: int = 10) -> DataFrame:
    """Publish numbered lines in chunks of ``size`` under ``target`` (``rows`` and ``manifest``).

    Chunks already committed for ``load_id`` are skipped. All others are written by one job and then recorded in
    the manifest. If that job fails, each half of its chunks is tried on its own, and so on, until the
    chunks that fail are found. They are recorded as aborted, their rows stay invisible, and all other chunks are
    committed. Then :class:`PublishError` names the failed chunks; a rerun writes only these. After ``max_failed``
    failed chunks no further ones are tried. Returns what a committed reader of the load sees: ``chunk, key, value``.
    """
    spark = numbered.sparkSession
    manifest, rows = _table(spark, f"{target}/manifest"), _table(spark, f"{target}/rows")
    todo = numbered.select(F.lit(load_id).cast("long").alias("load_id"), (F.col(index) / size).cast("int").alias("chunk"),
                           F.lit(topic).alias("topic"), F.col(index).cast("string").alias("key"), "value")
    earlier = [t.where(F.col("load_id") == load_id).agg(F.max("attempt")).first()[0] or 0 for t in (manifest, rows) if t is not None]
    attempt = max(earlier, default=0)
    if manifest is not None:
        done = committed_attempts(manifest.where(F.col("load_id") == load_id)).select("chunk")
        todo = todo.join(done, "chunk", "left_anti")
    bounds = todo.agg(F.min("chunk"), F.max("chunk")).first()
    ranges, failed, cause = [tuple(bounds)] if bounds[0] is not None else [], [], None
    while ranges and len(failed) < max_failed:
        first, last = ranges.pop()
        chunks, attempt = todo.where(F.col("chunk").between(first, last)), attempt + 1
        try:
            _write_chunks(chunks, target, load_id, attempt)
        except Exception as error:
            if first < last:
                middle = (first + last) // 2
                ranges += [(middle + 1, last), (first, middle)]
            else:
                cause = error
                failed.append(first)
                _record(chunks, target, attempt, "aborted")
    if failed:
        left = f"; chunks {sorted(ranges)} were not tried" if ranges else ""
        raise PublishError(f"load {load_id}: chunks {failed} failed{left}") from cause
    if _table(spark, f"{target}/rows") is None:
        return spark.createDataFrame([], "chunk long, key string, value string")
    visible = read_committed(spark.read.parquet(f"{target}/rows"), spark.read.parquet(f"{target}/manifest"))
    return (visible.where(F.col("load_id") == load_id)
            .select(F.col("chunk").cast("long").alias("chunk"), "key", "value"))
