"""Jobs over shipped web-server log lines ``access_lines`` and chunked loads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import access_log, publish, sequences
from logloom.session import new_work_dir
from logloom.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive 0-based line numbers in file order over all files."""
    return sequences.number_lines(_lines(spark, data_dir))


def head_lines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ten lines in file order."""
    return sequences.head_lines(_lines(spark, data_dir), n)


def chunk_bounds(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """First and last line number of each chunk of 1000 lines."""
    count = sequences.distinct_lines(_lines(spark, data_dir)).count()
    return sequences.chunk_bounds(count, spark, size)


def sliding_pairs(spark: SparkSession, data_dir: str, size: int = 2) -> DataFrame:
    """Every run of two consecutive lines, stepping by one."""
    numbered = sequences.number_lines(_lines(spark, data_dir))
    return sequences.sliding_runs(numbered, numbered.count(), size)


def ordered_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's lines joined in order with no separator."""
    return sequences.ordered_concat(sequences.distinct_lines(_lines(spark, data_dir)))


def access_log_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The requests in the shipped lines as a typed table partitioned by day.

    ``folder`` (by default a new one under the working folder) receives ``requests`` and
    ``quarantine``, the lines that cannot be read with the reason.
    """
    folder = folder or new_work_dir(spark, "access-log")
    access_log.write_access_log(_lines(spark, data_dir), f"{folder}/requests", f"{folder}/quarantine")
    return access_log.read_access_log(spark, f"{folder}/requests")


def request_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and path, the share of web requests that failed."""
    return access_log.request_error_rates(read_table(spark, data_dir, "access_lines"))


def publish_lines(spark: SparkSession, data_dir: str, topic: str = "test-topic") -> DataFrame:
    """Publish every line as a record keyed by its line number; returns the records read back."""
    numbered = sequences.number_lines(_lines(spark, data_dir))
    return publish.publish_lines(numbered, new_work_dir(spark, "published-lines"), topic)


def publish_chunks(spark: SparkSession, data_dir: str, topic: str = "test-topic",
                   size: int = 1000) -> DataFrame:
    """Publish the lines in all-or-nothing chunks of 1000 with a manifest."""
    numbered = sequences.number_lines(_lines(spark, data_dir))
    load_id = uuid.uuid4().int % (1 << 62)
    return publish.publish_chunks(numbered, new_work_dir(spark, "published-chunks"), load_id, topic, size)


def read_committed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk rows visible to a committed reader."""
    rows = read_table(spark, data_dir, "chunk_rows")
    visible = publish.read_committed(rows, read_table(spark, data_dir, "load_manifest"))
    return visible.select("load_id", "chunk", "attempt", "key", "value")


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk outcomes and completeness per load."""
    return publish.load_status(read_table(spark, data_dir, "chunk_rows"),
                               read_table(spark, data_dir, "load_manifest"))


def chunk_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed chunks whose rows disagree with the manifest."""
    return publish.chunk_integrity(read_table(spark, data_dir, "chunk_rows"),
                                   read_table(spark, data_dir, "load_manifest"))


# DuckDB statements over views ``access_lines``, ``chunk_rows`` and ``load_manifest``.
_NUMBERED = """
WITH n AS (SELECT row_number() OVER (ORDER BY encode(file_name), byte_offset) - 1 AS line_no,
                  file_name, byte_offset, value
           FROM (SELECT DISTINCT file_name, byte_offset, value FROM access_lines))
"""

NUMBER_LINES_SQL = _NUMBERED + "SELECT line_no, file_name, byte_offset, value FROM n"

HEAD_LINES_SQL = _NUMBERED + "SELECT line_no, file_name, value FROM n WHERE line_no < 10"

CHUNK_BOUNDS_SQL = _NUMBERED + """
SELECT line_no // 1000 AS chunk, min(line_no) AS first_index, max(line_no) AS last_index, count(*) AS lines
FROM n GROUP BY 1
"""

SLIDING_PAIRS_SQL = _NUMBERED + """
SELECT a.line_no AS run_start, [a.value, b.value] AS lines
FROM n a JOIN n b ON b.line_no = a.line_no + 1
UNION ALL
SELECT 0, [value] FROM n WHERE (SELECT count(*) FROM n) = 1
"""

ORDERED_CONCAT_SQL = """
SELECT file_name, count(*) AS lines, string_agg(value, '' ORDER BY byte_offset) AS text
FROM (SELECT DISTINCT file_name, byte_offset, value FROM access_lines) GROUP BY file_name
"""

PUBLISH_LINES_SQL = _NUMBERED + "SELECT 'test-topic' AS topic, CAST(line_no AS VARCHAR) AS key, value FROM n"

PUBLISH_CHUNKS_SQL = _NUMBERED + "SELECT line_no // 1000 AS chunk, CAST(line_no AS VARCHAR) AS key, value FROM n"

_COMMITTED = """
(SELECT load_id, chunk, max(attempt) AS attempt FROM (SELECT DISTINCT * FROM load_manifest)
 WHERE state = 'committed' GROUP BY load_id, chunk)
"""

READ_COMMITTED_LINES_SQL = f"""
SELECT r.load_id, r.chunk, r.attempt, r.key, r.value
FROM chunk_rows r JOIN {_COMMITTED} c ON r.load_id = c.load_id AND r.chunk = c.chunk AND r.attempt = c.attempt
"""

CHUNK_INTEGRITY_SQL = """
WITH m AS (SELECT DISTINCT load_id, chunk, attempt, first_index, last_index, line_count
           FROM load_manifest WHERE state = 'committed'),
k AS (SELECT DISTINCT load_id, chunk, attempt, key FROM chunk_rows),
f AS (SELECT m.load_id, m.chunk, m.attempt, m.line_count, count(k.key) AS rows_found,
             count(k.key) FILTER (WHERE TRY_CAST(k.key AS BIGINT) IS NULL
                                  OR TRY_CAST(k.key AS BIGINT) < m.first_index
                                  OR TRY_CAST(k.key AS BIGINT) > m.last_index) AS out_of_range
      FROM m LEFT JOIN k ON m.load_id = k.load_id AND m.chunk = k.chunk AND m.attempt = k.attempt
      GROUP BY ALL)
SELECT * FROM f WHERE rows_found <> line_count OR out_of_range > 0
"""

LOAD_STATUS_SQL = f"""
WITH m AS (SELECT DISTINCT load_id, chunk, attempt, state FROM load_manifest),
ra AS (SELECT DISTINCT load_id, chunk, attempt FROM chunk_rows),
att AS (SELECT load_id, chunk, attempt FROM ra UNION SELECT load_id, chunk, attempt FROM m),
ch AS (SELECT load_id, chunk, max(attempt) AS latest FROM att GROUP BY ALL),
c AS {_COMMITTED},
per AS (
  SELECT ch.load_id, ch.chunk,
         c.chunk IS NOT NULL AS is_committed,
         (EXISTS (SELECT 1 FROM ra WHERE ra.load_id = ch.load_id AND ra.chunk = ch.chunk)
          AND c.chunk IS NULL
          AND NOT EXISTS (SELECT 1 FROM m WHERE m.load_id = ch.load_id AND m.chunk = ch.chunk
                          AND m.attempt = ch.latest)) AS unfinished
  FROM ch LEFT JOIN c ON ch.load_id = c.load_id AND ch.chunk = c.chunk),
vis AS (SELECT r.load_id, count(*) AS visible_rows FROM chunk_rows r JOIN c
        ON r.load_id = c.load_id AND r.chunk = c.chunk AND r.attempt = c.attempt GROUP BY r.load_id),
ab AS (SELECT load_id, count(*) AS aborted_attempts FROM m WHERE state = 'aborted' GROUP BY load_id)
SELECT per.load_id, count(*) AS chunks, count(*) FILTER (WHERE is_committed) AS committed_chunks,
       coalesce(any_value(ab.aborted_attempts), 0) AS aborted_attempts,
       count(*) FILTER (WHERE unfinished) AS unfinished_chunks,
       coalesce(any_value(vis.visible_rows), 0) AS visible_rows,
       count(*) FILTER (WHERE is_committed) = max(per.chunk) + 1 AS complete
FROM per LEFT JOIN ab ON per.load_id = ab.load_id LEFT JOIN vis ON per.load_id = vis.load_id
GROUP BY per.load_id
"""

ACCESS_LOG_TABLE_SQL = r"""
WITH l AS (SELECT DISTINCT file_name, byte_offset, regexp_replace(value, '\r$', '') AS v FROM access_lines),
p AS (SELECT file_name, byte_offset, unnest(regexp_extract(v,
        '^([^ ]+) [^ ]+ ([^ ]+) \[([^\]]+)\] "([^ "]*) ((?:[^"\\]|\\.)*) ([^ "]*)" ([0-9]{3}) ([0-9]+|-) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"$',
        ['client', 'user', 't', 'method', 'path', 'protocol', 'status', 'bytes', 'referer', 'agent'])) FROM l),
r AS (SELECT *, try_strptime(t, '%d/%b/%Y:%H:%M:%S %z') AS "time" FROM p WHERE client <> '')
SELECT file_name, byte_offset, client, nullif("user", '-') AS "user", "time", method, path, protocol,
       CAST(status AS INTEGER) AS status, TRY_CAST(bytes AS BIGINT) AS bytes, nullif(referer, '-') AS referer,
       nullif(agent, '-') AS agent, CAST(timezone('UTC', "time") AS DATE) AS event_date
FROM r WHERE "time" IS NOT NULL
"""

REQUEST_ERROR_RATES_SQL = r"""
WITH l AS (SELECT DISTINCT file_name, byte_offset, regexp_replace(value, '\r$', '') AS v FROM access_lines),
p AS (SELECT unnest(regexp_extract(v,
        '^([^ ]+) [^ ]+ [^ ]+ \[([^\]]+)\] "[^ "]* ((?:[^"\\]|\\.)*) [^ "]*" ([0-9]{3}) (?:[0-9]+|-) "(?:[^"\\]|\\.)*" "(?:[^"\\]|\\.)*"$',
        ['client', 't', 'path', 'status'])) FROM l),
r AS (SELECT *, try_strptime(t, '%d/%b/%Y:%H:%M:%S %z') AS "time" FROM p WHERE client <> '')
SELECT CAST(timezone('UTC', "time") AS DATE) AS "day", split_part(path, '?', 1) AS path, count(*) AS requests,
       count(*) FILTER (WHERE CAST(status AS INTEGER) >= 400) AS failed,
       count(*) FILTER (WHERE CAST(status AS INTEGER) >= 400) / count(*) AS error_rate
FROM r WHERE "time" IS NOT NULL GROUP BY ALL
"""
