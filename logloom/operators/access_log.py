"""Web-server access log lines as a typed request table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import utc_date
from logloom.operators.sequences import distinct_lines

REQUESTS = ("file_name string, byte_offset long, client string, user string, time timestamp, method string, path string, "
            "protocol string, status int, bytes long, referer string, agent string, event_date date")

# A quoted field ends at the first quote without a backslash before it.
_QUOTED = r'"([^"\n]*+(?:(?<=\\)"[^"\n]*+)*+)(?<!\\)"'
# client identity user [time] "request" status bytes "referer" "agent"
LINE_PATTERN = (r'^([^ \n]+) [^ \n]+ ([^ \n]+) \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}(?::[0-9]{2}){3} [+-][0-9]{4})\] '
                + _QUOTED + r' ([0-9]{3}) ([0-9]+|-) ' + _QUOTED + " " + _QUOTED + r'\z')
FIELDS = ["client", "user", "time", "request", "status", "bytes", "referer", "agent"]


def _or_null(field: Column) -> Column:
    return F.when(field != "-", field)


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Each shipped line once, as the columns of a request and ``reason``, which is null for readable lines.

    The pattern runs once per line and writes its groups on lines of their own, which are then split.
    Empty lines are left out. A request needs a method, a path and a protocol, and its time must exist.
    """
    text = F.regexp_replace("value", r"\r\z", "")
    groups = "\n".join(f"${i + 1}" for i in range(len(FIELDS)))
    split = (distinct_lines(lines).select("file_name", "byte_offset", text.alias("text")).where("text != ''")
             .withColumn("groups", F.regexp_replace("text", LINE_PATTERN, groups)).withColumn("parts", F.split("groups", "\n")))
    fields = split.select("file_name", "byte_offset", "text", (F.col("groups") != F.col("text")).alias("matched"),
                          *[F.get("parts", F.lit(i)).alias(name) for i, name in enumerate(FIELDS)])
    words = F.split("request", " ")
    method, protocol = F.get(words, F.lit(0)), F.element_at(words, -1)
    path = F.array_join(F.slice(words, 2, F.greatest(F.size(words) - 2, F.lit(0))), " ")
    time = F.try_to_timestamp("time", F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    size = F.col("bytes").try_cast("long")
    reason = (F.when(~F.col("matched"), "not an access log line")
              .when(F.size(words) < 3, "request without method, path and protocol")
              .when(time.isNull(), "time does not exist")
              .when((F.col("bytes") != "-") & size.isNull(), "size out of range"))
    return fields.select("file_name", "byte_offset", "text", reason.alias("reason"), "client", _or_null(F.col("user")).alias("user"),
                         time.alias("time"), method.alias("method"), path.alias("path"), protocol.alias("protocol"),
                         F.col("status").try_cast("int").alias("status"), size.alias("bytes"),
                         _or_null(F.col("referer")).alias("referer"), _or_null(F.col("agent")).alias("agent"),
                         utc_date(time).alias("event_date"))


def write_access_log(lines: DataFrame, table: str, quarantine: str) -> None:
    """Write the readable requests to ``table``, partitioned by UTC date, and other lines with a reason to ``quarantine``."""
    parsed = parse_access_lines(lines)
    columns = [column.split(" ")[0] for column in REQUESTS.split(", ")]
    (parsed.where("reason is null").select(*columns).hint("rebalance", "event_date")
     .write.partitionBy("event_date").parquet(table))
    parsed.where("reason is not null").select("file_name", "byte_offset", "text", "reason").write.parquet(quarantine)


def read_access_log(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(REQUESTS).parquet(table)


def request_error_rates(lines: DataFrame) -> DataFrame:
    """Per UTC day and path (without its query string): requests, those with a status of 400 or above, and their share.

    Lines that are no requests count nowhere; a size too large for a number does not matter here.
    """
    requests = parse_access_lines(lines).where("reason is null or reason = 'size out of range'")
    path = F.substring_index("path", "?", 1)
    return (requests.groupBy(F.col("event_date").alias("day"), path.alias("path"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 400).alias("failed"))
            .withColumn("error_rate", F.col("failed") / F.col("requests")))
