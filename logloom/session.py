"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bound under which a lookup table (ledger, progress, ranges) is broadcast.
BROADCAST_MAX_ROWS = 200_000


# Target bytes per shuffle partition before adaptive coalescing.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = SHUFFLE_PARTITION_BYTES) -> int:
    """Shuffle partitions so each holds about ``partition_bytes`` of input (at least 8);
    adaptive execution then coalesces small ones and splits skewed ones."""
    return int(max(8, -(-input_bytes // partition_bytes)))


def build_session(app: str = "logloom", master: str | None = None,
                  shuffle_partitions: int | None = None, input_bytes: int | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time.

    ``input_bytes`` (the size of the largest table a job reads) sizes the
    shuffle partitions when ``shuffle_partitions`` is not given.
    """
    if shuffle_partitions is None and input_bytes:
        shuffle_partitions = shuffle_partitions_for(input_bytes)
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(128 * 1024 * 1024))
               .config("spark.sql.files.maxPartitionBytes", str(128 * 1024 * 1024))
               # Redact store passwords and other secrets in source options wherever Spark
               # prints a plan or writes an event log.
               .config("spark.sql.redaction.options.regex", "(?i)url|password|secret|token|credential")
               .config("spark.redaction.regex", "(?i)secret|password|token|credential")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without the setting, a private folder is created and
    registered; on a cluster the setting is required, because a machine-local
    folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="logloom-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared working folder and read it back.

    This cuts the lineage: every later use sees the same materialized rows,
    also after an executor is lost, and readers get column pruning and
    vectorized scans of the stored table.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "materialized")
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared working folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path, for libraries that open files themselves."""
    return path[len("file:"):] if path.startswith("file:") else path


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a lookup table, broadcasting it only when its row count is checked small.

    Above the bound the join is left to the planner (shuffle join, with
    adaptive execution splitting skewed partitions).
    """
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def join_weighed(big: DataFrame, small: DataFrame, on, how: str, weight: int,
                 max_weight: int = BROADCAST_MAX_ROWS * 10) -> DataFrame:
    """Join a side whose measured ``weight`` (rows, or array elements it carries) decides
    the strategy: broadcast within the bound, otherwise a shuffle sort-merge join."""
    side = F.broadcast(small) if weight <= max_weight else small.hint("merge")
    return big.join(side, on, how)
