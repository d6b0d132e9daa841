"""Topics republished with another number of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.murmur import murmur2
from logloom.operators.log_metrics import distinct_records
from logloom.operators.sequences import MAX_GROUP_ROWS, number_rows


def repartition_topics(log: DataFrame, partitions: int = 64, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Every record once, at the partition (of ``partitions`` per topic) where producers put its key,
    with new offsets 0, 1, 2, ... and its old coordinates.

    Records of one old partition keep their order within each new one. Records without a key are
    spread by their old coordinates.
    """
    hashed = F.coalesce(murmur2(F.col("key")).bitwiseAND(F.lit(0x7FFFFFFF)),
                        F.xxhash64("source_partition", "source_offset"))
    moved = (distinct_records(log, "key", "value", "timestamp")
             .withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"})
             .withColumn("partition", F.pmod(hashed, F.lit(partitions)).cast("int")))
    numbered = number_rows(moved, [F.col("source_partition"), F.col("source_offset")], ["topic", "partition"], "offset", max_group_rows)
    return numbered.select("topic", "source_partition", "source_offset", "partition", "offset", "key", "value", "timestamp")
