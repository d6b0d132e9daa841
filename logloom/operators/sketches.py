"""Approximate summaries of a log: distinct keys, payload-size quantiles, heavy keys.

All of them aggregate partially on each task and merge small summaries, so
their shuffles carry sketch buffers or per-key counts, never raw records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import byte_length, decode_utf8
from logloom.operators.log_metrics import distinct_records, key_counts_with_totals

# Rank accuracy of percentile_approx: error at most 1/ACCURACY of the rank.
QUANTILE_ACCURACY = 10_000
# HLL sketch size: 2^14 buckets, about 0.8% relative standard error, so a 5% bound is
# six deviations; small cardinalities are counted exactly.
HLL_LG_K = 14


def sketched_key() -> Column:
    """The record key with a byte in front, because sketches leave out values of length zero."""
    return F.concat(F.lit(b"\0"), F.col("key"))


def approx_distinct_keys(log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null keys per topic, from a mergeable HLL sketch per task.

    Copies and repeats carry the same key, so no de-duplication is needed.
    """
    return (log.select("topic", "key").groupBy("topic")
            .agg(F.hll_sketch_agg(sketched_key(), lg_k).alias("s"))
            .select("topic", F.coalesce(F.hll_sketch_estimate("s").cast("double"), F.lit(0.0))
                    .alias("distinct_keys")))


def approx_value_size_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per topic: number of non-null values and estimated 50th, 95th and 99th percentile size."""
    sizes = (distinct_records(log, byte_length("value").alias("size"))
             .where(F.col("size").isNotNull()))
    q = F.percentile_approx("size", [0.5, 0.95, 0.99], accuracy)
    return (sizes.groupBy("topic").agg(F.count(F.lit(1)).alias("sizes"), q.alias("q"))
            .select("topic", "sizes", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p95"), F.col("q")[2].cast("double").alias("p99")))


def approx_heavy_keys(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their topic's records (null keys count in the total).

    Per-key counts are combined on each task before the shuffle, so a hot key
    costs one row per task; the topic totals come from the same aggregation,
    and the reported counts are exact.
    """
    counts = key_counts_with_totals(log)
    return (counts.where(F.col("key").isNotNull() & (F.col("records") >= F.lit(share) * F.col("total")))
            .select("topic", decode_utf8("key").alias("key"),
                    F.col("records").cast("double").alias("est_records")))
