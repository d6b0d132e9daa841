"""Jobs over the raw adjacency lines ``friend_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import graph
from logloom.session import checkpointed, new_work_dir
from logloom.sources.tables import read_table


def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.parse_friend_lines(read_table(spark, data_dir, "friend_lines")).lists


def parse_friend_lists(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """User id and friend ids of every readable line.

    Two tables go to the folder ``quarantine`` (by default a new one under the working folder):
    ``rejected`` has the other lines with a reason, ``report`` counts lines and dropped friend tokens.
    """
    parsed = graph.parse_friend_lines(read_table(spark, data_dir, "friend_lines"))
    folder = quarantine or new_work_dir(spark, "friend-quarantine")
    parsed.rejected.write.parquet(f"{folder}/rejected")
    parsed.report().write.parquet(f"{folder}/report")
    return parsed.lists


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed edges from each user to each friend they list."""
    return graph.friend_edges(_lists(spark, data_dir))


def common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common-friend counts for every pair of users sharing at least one friend."""
    return graph.common_friends(checkpointed(graph.friend_edges(_lists(spark, data_dir))))


def connected_common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common-friend counts for pairs where one user lists the other."""
    return graph.connected_common_friends(_lists(spark, data_dir))


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five suggested new friends per user, by most shared friends."""
    return graph.friend_suggestions(_lists(spark, data_dir), k)


def friend_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users list each friend id."""
    return graph.friend_in_degree(graph.friend_edges(_lists(spark, data_dir)))


def friend_influence(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """How influential each user is, given how influential the users are who list them."""
    return graph.friend_influence(_lists(spark, data_dir), damping)


# DuckDB statements over a view ``friend_lines``.
_PARSED = r"""
WITH l AS (SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS line FROM friend_lines),
p AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(split_part(line, ',', 1), '^[ \t]+|[ \t]+$', '', 'g'),
                                     '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(split_part(line, ',', 1), '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT)
         END AS uid,
         list_transform(
           list_filter(string_split_regex(substr(line, strpos(line, ',') + 1), '[ \t]+'),
                       lambda t: regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL),
           lambda t: CAST(t AS BIGINT)) AS friends
  FROM l WHERE strpos(line, ',') > 0
),
lists AS (SELECT uid, friends FROM p WHERE uid IS NOT NULL),
edges AS (SELECT DISTINCT uid, unnest(friends) AS friend FROM lists),
e AS (SELECT uid, friend FROM edges WHERE uid <> friend),
u AS (SELECT DISTINCT uid FROM lists)
"""

PARSE_FRIEND_LISTS_SQL = _PARSED + "SELECT uid, friends FROM lists"

FRIEND_EDGES_SQL = _PARSED + "SELECT uid, friend FROM e"

COMMON_FRIENDS_SQL = _PARSED + """
SELECT x.uid AS a, y.uid AS b, count(*) AS shared
FROM e x JOIN e y ON x.friend = y.friend AND x.uid < y.uid GROUP BY x.uid, y.uid
"""

CONNECTED_COMMON_FRIENDS_SQL = _PARSED + """,
pairs AS (SELECT DISTINCT least(e.uid, e.friend) AS a, greatest(e.uid, e.friend) AS b
          FROM e JOIN u ON e.friend = u.uid)
SELECT p.a, p.b, (SELECT count(*) FROM e x JOIN e y ON x.friend = y.friend
                  WHERE x.uid = p.a AND y.uid = p.b) AS shared
FROM pairs p
"""

FRIEND_SUGGESTIONS_SQL = _PARSED + """,
pairs AS (SELECT DISTINCT least(e.uid, e.friend) AS a, greatest(e.uid, e.friend) AS b
          FROM e JOIN u ON e.friend = u.uid),
cf AS (SELECT x.uid AS a, y.uid AS b, count(*) AS shared
       FROM e x JOIN e y ON x.friend = y.friend AND x.uid < y.uid GROUP BY x.uid, y.uid),
cand AS (SELECT a AS uid, b AS suggested, shared FROM cf WHERE (a, b) NOT IN (SELECT (a, b) FROM pairs)
         UNION ALL
         SELECT b, a, shared FROM cf WHERE (a, b) NOT IN (SELECT (a, b) FROM pairs))
SELECT uid, position, suggested, shared FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY uid ORDER BY shared DESC, suggested) AS INTEGER) AS position
  FROM cand) WHERE position <= 5
"""

FRIEND_IN_DEGREE_SQL = _PARSED + """
SELECT friend, count(*) AS listed_by, CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS pairs
FROM e GROUP BY friend
"""
