"""Text files read as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, with the file it came from and the byte offset of the line's block.

    ``value`` is the line without its newline. ``file_name`` and
    ``block_start`` locate the split the line was read from, so lines can be
    numbered in file order without moving them to one task.
    """
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block_start"),
                    F.monotonically_increasing_id().alias("scan_position"),
                    "value"))
