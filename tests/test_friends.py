import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.operators import graph
from logloom.plans import friends as plans
from logloom.session import checkpointed
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

CASES = [
    (plans.parse_friend_lists, plans.PARSE_FRIEND_LISTS_SQL),
    (plans.friend_edges, plans.FRIEND_EDGES_SQL),
    (plans.common_friends, plans.COMMON_FRIENDS_SQL),
    (plans.connected_common_friends, plans.CONNECTED_COMMON_FRIENDS_SQL),
    (plans.friend_suggestions, plans.FRIEND_SUGGESTIONS_SQL),
    (plans.friend_in_degree, plans.FRIEND_IN_DEGREE_SQL),
]


@pytest.mark.parametrize("which", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, job, sql, which):
    d = sf_dir(which) if which != "odd" else sf_dir("0.01").replace("sf0.01", "odd")
    assert_same(job(spark, d), duck(d), sql)


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "value string")


# Made-up users: 12 lists 11, 15 lists 13, and 14 shares nobody.
LISTS = ["11, 21 22 23 24", "12, 22 23 11", "13, 30 24", "14, 31", "15, 13 23"]


def test_pairs_worked_out_by_hand(spark):
    lists = graph.parse_friend_lines(lines_df(spark, LISTS)).lists
    got = {(r.a, r.b): r.shared for r in graph.common_friends(graph.friend_edges(lists)).collect()}
    assert got == {(11, 12): 2, (11, 13): 1, (11, 15): 1, (12, 15): 1}
    conn = {(r.a, r.b): r.shared for r in graph.connected_common_friends(lists).collect()}
    assert conn == {(11, 12): 2, (13, 15): 0}


def test_shorter_list_of_a_pair_is_looked_up(spark):
    # A made-up hub lists 500 users, each of whom lists the hub and one more.
    lines = ["1, " + " ".join(str(k) for k in range(2, 502))] + [f"{k}, 1 {k % 500 + 2}" for k in range(2, 502)]
    lists = graph.parse_friend_lines(lines_df(spark, lines)).lists
    edges = graph.friend_edges(lists)
    pairs = graph.by_list_length(graph.connected_pairs(edges, graph.users(lists)), edges)
    assert pairs.where("shorter = 1").count() == 0 and pairs.where("longer = 1").count() == 500
    got = {(r.a, r.b): r.shared for r in graph.connected_common_friends(lists).collect()}
    assert len(got) == 1000 and all(shared == 1 for shared in got.values())


def test_unreadable_lines_go_to_quarantine(spark, scratch):
    lists = plans.parse_friend_lists(spark, sf_dir("0.01"), f"{scratch}/q")
    report = spark.read.parquet(f"{scratch}/q/report").first()
    rejected = spark.read.parquet(f"{scratch}/q/rejected")
    assert rejected.where("reason is null").count() == 0 and rejected.count() == report.rejected_lines > 0
    assert report.lines == lists.count() + report.rejected_lines and report.dropped_tokens > 0


def test_dirty_lines_and_report(spark):
    # Invented adjacency lines covering the malformed forms.
    raw = ["7,1 2\t 2  x 7 ", "  8 , ", "9", "", "   ", "abc, 1", "10,n/a 123x 3", "7,1 2\t 2  x 7 "]
    p = graph.parse_friend_lines(lines_df(spark, raw))
    lists = sorted((r.uid, tuple(r.friends)) for r in p.lists.collect())
    assert lists == [(7, (1, 2, 2, 7)), (7, (1, 2, 2, 7)), (8, ()), (10, (3,))]
    reasons = sorted(r.reason for r in p.rejected.collect())
    assert reasons == ["blank line", "blank line", "no comma", "user id is not an integer"]
    rep = p.report().first()
    assert (rep.lines, rep.valid_lines, rep.rejected_lines, rep.dropped_tokens) == (8, 4, 4, 4)
    edges = sorted(tuple(r) for r in graph.friend_edges(p.lists).collect())
    assert edges == [(7, 1), (7, 2), (10, 3)]


def test_salted_pairs_equal_plain_intersection(spark):
    # A popular friend 99 listed by everyone forces several buckets per side.
    sets = {u: {99} | {f for f in range(5) if (u * f) % 3 == 0} for u in range(100, 160)}
    raw = [f"{u}, " + " ".join(map(str, sorted(fs))) for u, fs in sets.items()]
    lists = graph.parse_friend_lines(lines_df(spark, raw)).lists
    got = {(r.a, r.b): r.shared
           for r in graph.common_friends(graph.friend_edges(lists), bucket_users=7).collect()}
    exp = {(a, b): len(sets[a] & sets[b]) for a, b in itertools.combinations(sorted(sets), 2)
           if sets[a] & sets[b]}
    assert got == exp


def exact_influence(edges, damping=0.85):
    """The linear equations of influence, solved directly."""
    ids = sorted({u for edge in edges for u in edge})
    at = {u: i for i, u in enumerate(ids)}
    passed = np.zeros((len(ids), len(ids)))
    for u, v in edges:
        passed[at[v], at[u]] = 1
    lists = passed.sum(axis=0)
    passed = np.where(lists > 0, passed / np.maximum(lists, 1), 1 / len(ids))
    solved = np.linalg.solve(np.eye(len(ids)) - damping * passed, np.full(len(ids), (1 - damping) / len(ids)))
    return dict(zip(ids, solved))


def check_influence(lists, damping=0.85):
    exp = exact_influence([tuple(r) for r in graph.friend_edges(lists).collect()], damping)
    got = {r.uid: r.influence for r in graph.friend_influence(lists, damping).collect()}
    assert got.keys() == exp.keys() and sum(got.values()) == pytest.approx(1, abs=1e-9)
    assert all(abs(got[u] - exp[u]) <= 0.001 * exp[u] for u in exp)


def test_influence_solves_its_equations(spark):
    check_influence(graph.parse_friend_lines(lines_df(spark, LISTS)).lists)


def test_influence_in_slow_rings(spark):
    # Made-up rings that pass influence on to each other , fed by one outsider.
    ring = ["1, 2", "2, 1", "3, 4", "4, 5", "5, 3", "6, 1"]
    check_influence(graph.parse_friend_lines(lines_df(spark, ring)).lists, 0.5)


def test_influence_of_a_site(spark):
    check_influence(plans._lists(spark, sf_dir("0.01")))


def test_influence_of_nobody_and_of_a_loner(spark):
    assert graph.friend_influence(graph.parse_friend_lines(lines_df(spark, ["no list"])).lists).count() == 0
    alone = graph.friend_influence(graph.parse_friend_lines(lines_df(spark, ["7, 7"])).lists).collect()
    assert [tuple(r) for r in alone] == [(7, pytest.approx(1.0))]


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    # Sixty users who all list one friend make 1,770 pairs.
    monkeypatch.setattr(graph, "TASK_PAIRS", 100)
    edges = spark.range(60).select(F.col("id").alias("uid"), F.lit(1000).cast("long").alias("friend"))
    dealt = [r["count"] for r in graph.common_friends(edges).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(dealt) == 1770 and max(dealt) <= 400


def test_pairs_of_a_user_lie_in_few_tasks(spark, monkeypatch):
    # Sixty users who all list one friend make 1,770 pairs: 89 tasks, of 14 blocks of users.
    monkeypatch.setattr(graph, "TASK_PAIRS", 20)
    edges = spark.range(60).select(F.col("id").alias("uid"), F.lit(1000).cast("long").alias("friend"))
    pairs = graph.common_friends(edges).withColumn("task", F.spark_partition_id())
    sides = pairs.select(F.explode(F.array("a", "b")).alias("uid"), "task")
    tasks = [r.tasks for r in sides.groupBy("uid").agg(F.count_distinct("task").alias("tasks")).collect()]
    assert len(tasks) == 60 and max(tasks) <= 14


def test_edges_are_shuffled_once_to_be_paired(spark):
    edges = graph.friend_edges(graph.parse_friend_lines(lines_df(spark, LISTS)).lists)
    pairs = graph.common_friends(checkpointed(edges))
    pairs.collect()
    final = pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    shuffles = [line for line in final.splitlines() if "- Exchange " in line]
    assert len(shuffles) == 2 and final.count("ReusedExchange") == 1


@pytest.mark.parametrize("task_pairs", [5, 250_000])
def test_suggestions_equal_a_plain_search(spark, monkeypatch, task_pairs):
    # Made-up lists with repeated lines and ids, a user who lists themselves, one without friends and unreadable lines.
    monkeypatch.setattr(graph, "TASK_PAIRS", task_pairs)
    sets = {u: {f for f in range(24) if f != u and (u * f + u + f) % 5 < 2} for u in range(8, 40)} | {50: set()}
    raw = [f"{u}, {u} " + " ".join(map(str, [*fs, *fs])) for u, fs in sets.items()]
    lists = graph.parse_friend_lines(lines_df(spark, [*raw, *raw[:9], "", None, "x, 1 2"])).lists
    expected = set()
    for u, own in sets.items():
        found = sorted((-len(own & fs), v) for v, fs in sets.items() if v != u and own & fs and v not in own and u not in fs)
        expected |= {(u, place, v, -shared) for place, (shared, v) in enumerate(found[:3], 1)}
    got = [tuple(r) for r in graph.friend_suggestions(lists, 3, bucket_users=6).collect()]
    assert len(got) == len(expected) and set(got) == expected
