"""Ordered numbering, runs, chunks and heads over whole inputs.

Numbering in a total order is a prefix sum. Doing it with an unpartitioned
``row_number`` moves all rows to one task, and a window partitioned by a hot
group does the same for that group. Here rows are range-partitioned on
(group, order) so a large group spreads over many tasks; each task numbers
its contiguous block locally, and a small table of block sizes supplies each
block's starting number. The tagged blocks are written once as a table in
the shared working folder, so the block sizes and the rows they number come
from the same materialized data, also after an executor is lost.

The largest group is measured first (a partial aggregation over the group
columns). When it fits one task (``MAX_GROUP_ROWS``), a plain window is the
cheaper plan and is used instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import checkpointed, join_lookup


# Rows a single task may sort for one window group; larger groups are split into blocks.
MAX_GROUP_ROWS = 1_000_000


def largest_group(df: DataFrame, partition_by: Sequence[str]) -> int:
    """Rows in the largest ``partition_by`` group (all rows when there is no group)."""
    group = list(partition_by)
    if not group:
        return df.count()
    return df.groupBy(*group).count().agg(F.max("count")).first()[0] or 0


def number_rows(df: DataFrame, order: Sequence, partition_by: Sequence[str] = (),
                name: str = "row_index", max_group_rows: int = MAX_GROUP_ROWS,
                largest: int | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in ``order`` within each ``partition_by`` group.

    ``order`` must be a total order within a group (ties broken), so the
    numbering does not depend on how the input is split. Null group values
    form their own group. ``largest`` is the size of the largest group when
    already known.
    """
    group = list(partition_by)
    if (largest if largest is not None else largest_group(df, group)) <= max_group_rows:
        w = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn(name, (F.row_number().over(w) - 1).cast("long"))
    keys = [*group, *order]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = (ranged.withColumn("_blk", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .transform(checkpointed))
    blocks = tagged.groupBy("_blk", *group).agg(F.min("_pos").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy("_blk")
    blocks = blocks.select(F.col("_blk").alias("_b_blk"),
                           *[F.col(g).alias(f"_b_{i}") for i, g in enumerate(group)],
                           F.col("_first").alias("_b_first"),
                           (F.sum("_n").over(w) - F.col("_n")).alias("_b_base"))
    cond = [F.col("_blk") == F.col("_b_blk")] + \
        [F.col(g).eqNullSafe(F.col(f"_b_{i}")) for i, g in enumerate(group)]
    out = tagged.join(blocks, cond, "inner")
    return (out.withColumn(name, F.col("_pos") - F.col("_b_first") + F.col("_b_base"))
            .drop("_blk", "_pos", "_b_blk", "_b_first", "_b_base",
                  *[f"_b_{i}" for i in range(len(group))]))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Shipped lines with copies (same file and byte offset) kept once.

    Copies agree in every column, so a hash-aggregated ``distinct`` suffices.
    """
    return lines.select("file_name", "byte_offset", "value").distinct()


# File order: file name compared as UTF-8 bytes (Spark's string order), then byte offset.
def file_order() -> list[Column]:
    return [F.col("file_name").asc(), F.col("byte_offset").asc()]


def number_lines(lines: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """``line_no`` 0, 1, 2, ... over all distinct lines in file order."""
    # The raw row count bounds the distinct count and, on Parquet, comes from file metadata.
    numbered = number_rows(distinct_lines(lines), file_order(), (), "line_no", max_group_rows,
                           largest=lines.count())
    return numbered.select("line_no", "file_name", "byte_offset", "value")


def head_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines in file order, numbered from 0.

    The places of the first lines are found without their texts; each task keeps ``n`` of them
    and only those are merged. Texts are then read for these places alone.
    """
    place = ["file_name", "byte_offset"]
    first = lines.select(*place).distinct().orderBy(*file_order()).limit(n)
    head = distinct_lines(join_lookup(lines, first, place, "left_semi"))
    w = Window.orderBy(*file_order())
    return head.select((F.row_number().over(w) - 1).cast("long").alias("line_no"),
                       "file_name", "value")


def chunk_bounds(line_count: int, spark, size: int = 1000) -> DataFrame:
    """Chunks of ``size`` consecutive line numbers over ``line_count`` lines.

    Chunk c covers c*size to min((c+1)*size, line_count) - 1; only the last
    may be short. The rows are generated in parallel by ``spark.range``.
    """
    chunks = (line_count + size - 1) // size
    c = F.col("id")
    first = c * F.lit(size)
    last = F.least((c + 1) * F.lit(size), F.lit(line_count)) - 1
    return spark.range(chunks).select(c.alias("chunk"), first.alias("first_index"),
                                      last.alias("last_index"), (last - first + 1).alias("lines"))


def sliding_runs(numbered: DataFrame, row_count: int, size: int = 2, index: str = "line_no",
                 value: str = "value") -> DataFrame:
    """Every run of ``size`` consecutive rows, stepping by one, as ``run_start, lines``.

    Each row is copied to the (at most ``size``) runs it belongs to and the
    runs are assembled by a group-by on the run start, so no group exceeds
    ``size`` rows. Fewer than ``size`` rows give one short run from 0.
    """
    last_start = max(row_count - size, 0)
    i = F.col(index)
    starts = F.sequence(F.greatest(i - (size - 1), F.lit(0)), F.least(i, F.lit(last_start)))
    exploded = numbered.select(F.explode(starts).alias("run_start"), i.alias("_i"),
                               F.col(value).alias("_v"))
    return (exploded.groupBy("run_start")
            .agg(F.sort_array(F.collect_list(F.struct("_i", "_v"))).alias("_rows"))
            .select("run_start", F.transform("_rows", lambda r: r["_v"]).alias("lines")))


def ordered_concat(lines: DataFrame, by: str = "file_name", order: str = "byte_offset",
                   value: str = "value") -> DataFrame:
    """One row per group: its values joined in order with no separator, and their count."""
    return (lines.groupBy(by)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.expr(f"listagg(`{value}`, '') WITHIN GROUP (ORDER BY `{order}`)").alias("text")))


def ordered_blocks(df: DataFrame, partition_by: Sequence[str], order: Sequence) -> DataFrame:
    """Range-partition ``df`` on (group, order), sort each task's rows and tag them with
    their block (task) id ``_blk``; checkpointed so every later use sees the same blocks.

    A group's rows lie in one or more consecutive blocks, in order. Scans that
    need "everything earlier in the group" combine a window inside each block
    with a carry from the group's earlier blocks, so no group is ever moved
    whole into one task.
    """
    keys = [*partition_by, *order]
    return (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .withColumn("_blk", F.spark_partition_id())
            .transform(checkpointed))


def block_carry(blocks: DataFrame, partition_by: Sequence[str], value: Column, agg, name: str) -> DataFrame:
    """Per (block, group): ``agg`` of ``value`` over the group's earlier blocks (null for the first)."""
    per_block = blocks.groupBy("_blk", *partition_by).agg(agg(value).alias("_v"))
    w = Window.partitionBy(*partition_by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    return per_block.select("_blk", *partition_by, agg(F.col("_v")).over(w).alias(name))


def number_text_lines(spark, path: str, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Read text files at ``path`` and number their lines 0, 1, 2, ... in file order.

    File order is the file path, then the line's position in the file: the
    split it was read from (``block_start``) and its position in that split.
    """
    from logloom.sources.text import text_scan

    lines = text_scan(spark, path)
    order = [F.col("file_name").asc(), F.col("block_start").asc(), F.col("scan_position").asc()]
    return number_rows(lines, order, (), "line_no", max_group_rows).select("line_no", "file_name", "value")
