"""Friend lists as a graph: parsing, edges, common friends, suggestions.

Common friends are counted by a self-join of the edge table on the friend:
a friend listed by d users yields d(d-1)/2 pairs, so a popular friend is a
hot join key. Its users are spread over B buckets (B grows with d) and the
pairs are produced cell by cell of a B x B grid, by a task for each two buckets;
every pair of users is produced in exactly one cell. There are many more pairs
than edges, so the number of tasks follows the pairs.

Users are dealt into blocks, and one task counts all pairs of two blocks. T tasks
need about the square root of 2T blocks, and a user's pairs lie in no more tasks
than there are blocks. So few rows are left once each task keeps a user's best.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.adjacency import as_long, friend_tokens, stripped_line, uid_text
from logloom.session import checkpointed, join_lookup, join_weighed

# Users per bucket of a popular friend: a grid cell yields at most this squared pairs.
BUCKET_USERS = 2_000
# Pairs of users that one task counts, and the most tasks.
TASK_PAIRS, MAX_TASKS = 250_000, 20_000


@dataclass
class FriendParse:
    """Parsed adjacency lines: the readable ``lists``, the ``rejected`` lines with a reason,
    and per-line counts of friend tokens dropped as empty or not integers."""

    parsed: DataFrame

    @property
    def lists(self) -> DataFrame:
        return self.parsed.where(F.col("valid")).select("uid", "friends")

    @property
    def rejected(self) -> DataFrame:
        return self.parsed.where(~F.col("valid")).select(F.col("value").alias("line"), "reason")

    def report(self) -> DataFrame:
        """One row: lines read, valid and rejected lines, and dropped friend tokens."""
        return self.parsed.agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("valid").alias("valid_lines"),
            F.count_if(~F.col("valid")).alias("rejected_lines"),
            F.coalesce(F.sum(F.when(F.col("valid"), F.col("dropped_tokens"))), F.lit(0))
            .cast("long").alias("dropped_tokens"))


def parse_friend_lines(lines: DataFrame, column: str = "value") -> FriendParse:
    """Split ``uid, friend friend ...`` lines.

    A line is valid if it has a comma and the text before the first comma,
    trimmed of spaces and tabs, is a decimal integer. Friend tokens split on
    runs of spaces or tabs; empty and non-integer tokens are dropped. The
    line's outer white space does not matter.
    """
    line = stripped_line(column)
    tokens = friend_tokens(line)
    friends = F.filter(F.transform(tokens, as_long), lambda x: x.isNotNull())
    uid = as_long(uid_text(line))
    has_comma = F.instr(line, ",") > 0
    reason = (F.when(line == "", "blank line").when(~has_comma, "no comma")
              .when(uid.isNull(), "user id is not an integer"))
    parsed = lines.select(
        F.col(column).alias("value"), uid.alias("uid"), friends.alias("friends"),
        (F.size(tokens) - F.size(friends)).alias("dropped_tokens"), reason.alias("reason"))
    return FriendParse(parsed.withColumn("valid", F.col("reason").isNull()))


def users(lists: DataFrame) -> DataFrame:
    """Distinct users: uids with at least one valid line."""
    return lists.select("uid").distinct()


def friend_edges(lists: DataFrame) -> DataFrame:
    """Distinct directed edges (uid, friend); self-mentions left out."""
    return (lists.select("uid", F.explode("friends").alias("friend"))
            .where(F.col("uid") != F.col("friend")).distinct())


def friend_in_degree(edges: DataFrame) -> DataFrame:
    """Per friend id: how many users list it, and how many user pairs it makes common."""
    deg = edges.groupBy("friend").agg(F.count(F.lit(1)).alias("listed_by"))
    return deg.withColumn("pairs", (F.col("listed_by") * (F.col("listed_by") - 1) / 2).cast("long"))


def by_blocks(pairs: DataFrame, tasks: int) -> DataFrame:
    """Pairs of users dealt to at least ``tasks`` tasks, each to the ``task`` of its two blocks of users."""
    blocks = ceil(sqrt(2 * tasks))
    block_a, block_b = (F.pmod(F.xxhash64(user), F.lit(blocks)) for user in ("a", "b"))
    low, high = F.least(block_a, block_b), F.greatest(block_a, block_b)
    task = F.shiftright(high * (high + 1), 1) + low
    return pairs.withColumn("task", task.cast("int")).repartitionById(blocks * (blocks + 1) // 2, "task")


def common_friends(edges: DataFrame, bucket_users: int = BUCKET_USERS, without: DataFrame | None = None) -> DataFrame:
    """Pairs of users a < b with the number of friends both list (pairs with none left out, and those of ``without``)."""
    degrees = checkpointed(friend_in_degree(edges))
    pairs = degrees.agg(F.sum("pairs")).first()[0] or 0
    tasks = max(1, min(MAX_TASKS, -(-pairs // TASK_PAIRS)))
    # Few friends need more than one bucket, so the edges rarely have to move to learn their number.
    popular = (degrees.where(F.col("listed_by") > bucket_users)
               .select("friend", F.ceil(F.col("listed_by") / F.lit(bucket_users)).cast("int").alias("_n")))
    buckets = F.coalesce("_n", F.lit(1))
    e = (join_lookup(edges, popular, "friend", "left")
         .select("uid", "friend", F.pmod(F.xxhash64("uid"), buckets).cast("int").alias("_own"),
                 F.explode(F.sequence(F.lit(0), buckets - 1)).alias("_other")))
    # Cells (i, j) and (j, i) share a task, so both sides of the join read the same shuffled edges.
    cell = F.xxhash64("friend", F.least("_own", "_other"), F.greatest("_own", "_other"))
    e = e.withColumn("_task", F.pmod(cell, F.lit(tasks)).cast("int")).repartitionById(tasks, "_task")
    left = e.withColumnsRenamed({"uid": "a", "_own": "_i", "_other": "_j"})
    right = e.withColumnsRenamed({"uid": "b", "_other": "_i", "_own": "_j"})
    common = left.join(right, ["_task", "friend", "_i", "_j"]).where(F.col("a") < F.col("b")).select("a", "b")
    counted = by_blocks(common, tasks).groupBy("task", "a", "b").agg(F.count(F.lit(1)).alias("shared"))
    if without is not None:
        counted = counted.join(by_blocks(without, tasks), ["task", "a", "b"], "left_anti")
    return counted.drop("task")


def connected_pairs(edges: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Pairs a < b of users where one lists the other."""
    to_user = edges.join(user_ids.withColumnRenamed("uid", "friend"), "friend", "left_semi")
    return to_user.select(F.least("uid", "friend").alias("a"),
                          F.greatest("uid", "friend").alias("b")).distinct()


def by_list_length(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Pairs with ``shorter``, the user of the two who lists fewer friends (ties: ``a``), and ``longer``, the other."""
    listed = edges.groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
    sized = (pairs.join(listed.select(F.col("uid").alias("a"), F.col("n").alias("n_a")), "a", "left")
             .join(listed.select(F.col("uid").alias("b"), F.col("n").alias("n_b")), "b", "left"))
    first = F.coalesce("n_a", F.lit(0)) <= F.coalesce("n_b", F.lit(0))
    return sized.select("a", "b", F.when(first, F.col("a")).otherwise(F.col("b")).alias("shorter"),
                        F.when(first, F.col("b")).otherwise(F.col("a")).alias("longer"))


def connected_common_friends(lists: DataFrame) -> DataFrame:
    """Pairs a < b of users where one lists the other, with their common friends (0 included).

    The friends of the user who lists fewer are looked up among the edges of the other. So no row carries a
    whole list, and the list of a user with many connections is not copied for each of them.
    """
    edges = checkpointed(friend_edges(lists))
    pairs = checkpointed(by_list_length(connected_pairs(edges, users(lists)), edges))
    shared = (pairs.join(edges.withColumnRenamed("uid", "shorter"), "shorter")
              .join(edges.withColumnRenamed("uid", "longer"), ["longer", "friend"], "left_semi")
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))
    return pairs.join(shared, ["a", "b"], "left").select("a", "b", F.coalesce("shared", F.lit(0)).cast("long").alias("shared"))


def friend_suggestions(lists: DataFrame, k: int = 5, bucket_users: int = BUCKET_USERS) -> DataFrame:
    """For each user, the ``k`` unconnected users sharing most friends (ties by lower id)."""
    edges = checkpointed(friend_edges(lists))
    pairs = common_friends(edges, bucket_users, without=connected_pairs(edges, users(lists)))
    sides = F.array(F.struct(F.col("a").alias("uid"), F.col("b").alias("suggested")),
                    F.struct(F.col("b").alias("uid"), F.col("a").alias("suggested")))
    both = pairs.select(F.inline(sides), "shared")
    w = Window.partitionBy("uid").orderBy(F.col("shared").desc(), F.col("suggested").asc())
    return (both.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .select("uid", "position", "suggested", "shared"))


def friend_influence(lists: DataFrame, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """Each user's influence: a share of ``1 - damping`` spread evenly, the rest passed on in equal parts
    by the users who list them. Users who list nobody pass theirs on to everyone. Influences sum to 1.

    Starts from equal influences and repeats the passing. After k rounds no influence is further from
    the exact one, in proportion, than (k + 1) / (1 - damping) times the greatest change of the last
    round, so the rounds end once that product is within ``tolerance``.
    """
    edges = friend_edges(lists)
    listed = edges.groupBy("uid").agg(F.count(F.lit(1)).alias("lists"))
    everyone = checkpointed(users(lists).union(edges.select("friend")).distinct().join(listed, "uid", "left"))
    n = everyone.count()
    links = checkpointed(edges)
    state = everyone.withColumn("influence", F.lit(1.0 / max(n, 1)))
    idle, change, rounds = everyone.where("lists is null").count() / max(n, 1), float("inf"), 0
    while n and change > tolerance * (1 - damping) / (rounds + 1):
        passing = state.where("lists is not null").select("uid", (F.col("influence") / F.col("lists")).alias("part"))
        received = (join_weighed(links, passing, "uid", "inner", n).groupBy(F.col("friend").alias("uid"))
                    .agg(F.sum("part").alias("received")))
        influence = (1 - damping + damping * idle) / n + damping * F.coalesce("received", F.lit(0.0))
        state = checkpointed(state.withColumnRenamed("influence", "before").join(received, "uid", "left")
                             .select("uid", "lists", influence.alias("influence"), "before"))
        idle, change = state.agg(F.coalesce(F.sum(F.when(F.col("lists").isNull(), F.col("influence"))), F.lit(0.0)),
                                 F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()
        rounds += 1
        state = state.drop("before")
    return state.select("uid", "influence")
