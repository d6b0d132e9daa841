import random
from math import comb

import numpy as np
import pytest

from logloom.llm.shuffle import communication_matrix, hypergeometric, shuffle_into_shards
from logloom.llm.top_k import exact_top_k, usable_vectors


def test_top_k_matches_all_products(spark):
    pick = random.Random(2)
    rows = [(i, [pick.uniform(-1, 1) for _ in range(40)]) for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(9)]  # ties
    odd = [(2000, None), (2001, [None] * 40), (2002, [float("nan")] * 40), (2003, [float("inf")] * 40), (2050, [0.5, 0.5]), (2051, [0.1, 0.2]), rows[0]]
    table = usable_vectors(spark.createDataFrame(rows + odd, "id long, v array<double>"), "id", "v", 256)
    got = exact_top_k(table, table.where("id % 50 = 0"), block_rows=100, query_rows=4).collect()
    ids, vectors = np.array([r[0] for r in rows]), np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    expected = set()
    for q in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected |= {(ids[q], k + 1, ids[i], scores[i]) for k, i in enumerate(best)}
    expected.add((2050, 1, 2051, 25 * 128 + 51 * 128))
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert exact_top_k(table.where("false"), table.where("false")).count() == 0


def test_matrix_has_the_sums_and_means_of_a_random_permutation():
    draws = np.array([communication_matrix([30, 0, 70], [50, 25, 25], seed) for seed in range(2000)])
    assert (draws.sum(axis=2) == [30, 0, 70]).all() and (draws.sum(axis=1) == [50, 25, 25]).all()
    assert np.allclose(draws.mean(axis=0)[0], [15, 7.5, 7.5], atol=0.2)
    assert np.isclose(draws[:, 0, 0].var(), 30 * 0.5 * 0.5 * 70 / 99, rtol=0.15)  # hypergeometric


@pytest.mark.parametrize("good,bad,drawn", [(6, 9, 5), (3, 40, 30), (12, 2, 7), (1, 1, 1), (5, 5, 10), (4, 0, 3), (0, 4, 3)])
def test_draws_for_large_tables_have_the_right_distribution(good, bad, drawn):
    random, n = np.random.default_rng(5), 20_000
    got = np.bincount([hypergeometric(random, good, bad, drawn, limit=0) for _ in range(n)], minlength=good + 1) / n
    right = [comb(good, k) * comb(bad, drawn - k) / comb(good + bad, drawn) if k <= drawn else 0 for k in range(good + 1)]
    assert np.allclose(got, right, atol=0.015)


def test_matrix_over_billions_of_rows():
    sources, bins = [3 * 10 ** 9, 0, 10 ** 9 + 7, 5], [2 * 10 ** 9, 2 * 10 ** 9, 12]
    matrix = communication_matrix(sources, bins, 1)
    assert matrix.sum(axis=1).tolist() == sources and matrix.sum(axis=0).tolist() == bins and (matrix >= 0).all()
    assert abs(matrix[0, 0] - 1.5 * 10 ** 9) < 10 ** 6


def test_every_row_has_its_own_slot(spark, odd_docs, no_docs):
    rows = spark.range(1003).selectExpr("id", "id % 2 as shard").repartition(7, "id")
    for bin_rows in (1_000_000, 40):
        got = [r.asDict() for r in shuffle_into_shards(rows, bin_rows=bin_rows).collect()]
        assert sorted(r["id"] for r in got) == list(range(1003))
        for shard in range(8):
            slots = sorted(r["slot"] for r in got if r["shard"] == shard)
            assert slots == list(range(len(slots))) and len(slots) in (125, 126)
    place = np.array([r["slot"] for r in sorted(got, key=lambda r: r["id"])])
    assert abs(np.corrcoef(np.arange(1003), place)[0, 1]) < 0.15
    assert shuffle_into_shards(odd_docs).count() == odd_docs.count() and shuffle_into_shards(no_docs).count() == 0
