"""Uniform shuffle of documents into shards of exact sizes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import checkpointed

#: Rows that one task sorts; a shard of more rows is built from several bins.
BIN_ROWS = 1_000_000


#: Numpy draws hypergeometric numbers for fewer good and bad items than this.
NUMPY_ITEMS = 10 ** 9


def hypergeometric(random: np.random.Generator, good: int, bad: int, drawn: int, limit: int = NUMPY_ITEMS) -> int:
    """How many good items are among ``drawn`` ones taken at random, for tables of any size.

    Think of items with random keys from 0 to 1, of which those with the smallest keys are drawn. The key of
    the good item in place k follows a beta distribution and the number of bad ones below it a
    binomial one. That settles all items on one side of the key, and few draws remain on the other.
    """
    found, sign = 0, 1
    while good and drawn:
        if not bad:
            return found + sign * drawn
        if good < limit and bad < limit:
            return found + sign * int(random.hypergeometric(good, bad, drawn))
        if 2 * drawn > good + bad:  # draw the items that are left over instead
            found, sign, drawn = found + sign * good, -sign, good + bad - drawn
            continue
        k = min(max(drawn * good // (good + bad), 1), good)
        below = int(random.binomial(bad, random.beta(k, good - k + 1)))
        if k + below <= drawn:
            found, good, bad, drawn = found + sign * k, good - k, bad - below, drawn - k - below
        else:
            good, bad = k - 1, below
    return found


def communication_matrix(sources: list[int], bins: list[int], seed: int) -> np.ndarray:
    """How many rows go from each source partition to each bin, distributed as in a uniform
    random permutation of all rows. Row sums are ``sources``, column sums are ``bins``."""
    random, left = np.random.default_rng(seed), np.array(bins, np.int64)
    matrix = np.zeros((len(sources), len(bins)), np.int64)
    for row, rows in zip(matrix, sources):
        room = int(left.sum())
        for b in range(len(bins)):
            others = room - int(left[b])
            row[b] = hypergeometric(random, int(left[b]), others, rows)
            rows, room = rows - int(row[b]), others
        left -= row
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 42, bin_rows: int = BIN_ROWS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard) in uniformly random order.

    Shard sizes differ by one row at most. Every row gets its own place, also repeated rows and
    rows of nulls; existing columns ``shard`` and ``slot`` are replaced. An empty table stays empty.

    The rows of each source partition are counted, the exact numbers that go from each of them to
    each bin are drawn, each partition is permuted and cut by these numbers, the bins are
    exchanged and permuted again. Bins are consecutive slots of one shard, so a shard may
    exceed what one task can sort. Rows are written once first with their partition
    and their place in it, so that a lost executor cannot change any draw.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    stored = checkpointed(rows.select(F.struct(*columns).alias("row"), F.spark_partition_id().alias("source"),
                                      F.monotonically_increasing_id().alias("place")))
    counts = {r.source: r["count"] for r in stored.groupBy("source").count().collect()}
    total, sources = sum(counts.values()), sorted(counts)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    per_shard = max(1, -(-total // (shards * bin_rows)))
    bins = [(s, k * size // per_shard, (k + 1) * size // per_shard) for s, size in enumerate(sizes) for k in range(per_shard)]
    matrix = communication_matrix([counts[s] for s in sources], [b - a for _, a, b in bins], seed)

    spark = rows.sparkSession
    upto = spark.createDataFrame([(s, row.tolist()) for s, row in zip(sources, matrix.cumsum(axis=1))], "source int, upto array<long>")
    starts = spark.createDataFrame([(k, *b[:2]) for k, b in enumerate(bins)], "bin int, shard int, first long")
    first, second = (F.row_number().over(Window.partitionBy(by).orderBy(F.xxhash64(F.lit(f"{seed} {by}"), "place"), "place")) for by in ("source", "bin"))
    return (stored.withColumn("n", first).join(upto, "source")
            .withColumn("bin", _first_reaching("upto", "n", len(bins))).drop("upto")
            .withColumn("n", second).join(F.broadcast(starts), "bin")
            .select("row.*", "shard", (F.col("first") + F.col("n") - 1).alias("slot")))


def _first_reaching(upto: str, n: str, size: int) -> Column:
    """By halving steps, how many of the ascending numbers in ``upto`` are smaller than ``n``."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(size.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= size) & (F.get(upto, at + step - 1) < F.col(n)), at + step).otherwise(at))
