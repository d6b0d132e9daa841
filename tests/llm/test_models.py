import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from logloom.llm.language_model import score_texts, token_hashes, token_pieces
from logloom.llm.quality import KEEP_FROM, held_out, quality_score
from tests.conftest import sf_dir
from tests.llm.conftest import sentence


def test_quality_on_held_out_documents(spark, odd_docs, no_docs):
    docs, labels = (spark.read.parquet(os.path.join(sf_dir("0.1"), f"{t}.parquet")) for t in ("documents", "labels"))
    score = quality_score(docs, labels)
    rows = docs.where(held_out(F.col("doc_id"))).join(labels, "doc_id").select("quality", score(F.col("text")).alias("score")).collect()
    kept = {q: np.mean([r.score >= KEEP_FROM for r in rows if r.quality == q]) for q in (0, 1)}
    assert kept[1] > 0.99 and kept[0] < 0.05
    assert all(0 <= r[0] <= 1 for r in odd_docs.select(score(F.col("text"))).collect())
    untrained = quality_score(docs, labels.where("false"))
    assert {r[0] for r in odd_docs.select(untrained(F.col("text"))).collect()} == {0.5}
    assert no_docs.select(score(F.col("text"))).count() == 0


def test_counts_and_base_scores_match_plain_sums(spark, odd_docs, no_docs):
    docs = odd_docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(99)))
    texts = [(r.doc_id, [*(r.text or "").encode().lower().split(), None]) for r in docs.collect()]
    count = Counter(w for i, t in texts if i % 2 for w in t)
    total = sum(count.values()) + len(count) + 1
    expected = sorted((i, len(t), sum(count[w] > 0 for w in t), round(sum(math.log10((count[w] + 1) / total) for w in t), 6)) for i, t in texts)
    got = score_texts(docs, F.col("doc_id") % 2 == 1).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == expected
    assert score_texts(no_docs, F.lit(True)).count() == 0


def test_scores_match_a_plain_model_whose_states_sum_to_one(spark):
    pick = np.random.default_rng(1)
    texts = [(i, " ".join(pick.choice(list("abcdefgh"[:6 + i % 3]), 12))) for i in range(60)]
    texts += [(i, " ".join(pick.choice(list("abcdefgh"), 300_000))) for i in (60, 62)]  # read in several pieces
    tokens = {i: (*t.split(), None) for i, t in texts}
    grams = lambda ids, n: (tokens[i][k:k + n] for i in ids for k in range(len(tokens[i]) - n + 1))
    learnt = [i for i in tokens if i % 3 != 2]  # the others alone have the word "h"
    count = Counter(g for n in (1, 2, 3) for g in grams(learnt, n))
    words = [g for g in count if len(g) == 1]
    total = sum(count[w] for w in words) + len(words) + 1
    theta = {}
    for n in (1, 2):  # fitted so that reading each training token by the others fails as often as it does
        states = [count[g] for g in count if len(g) == n and g[-1] is not None and count[g] > 1]
        classes = [[c for c in states if int(math.log2(c)) == k] for k in range(1, 40)]
        new = sum(count[g] == 1 and count[g[:-1]] > 1 for g in count if len(g) == n + 1)
        fails = lambda t: sum(sum(c) * t / (t + sum(c) / len(c) - 1) for c in classes if c)
        grid = np.geomspace(1e-3, 1e6, 200_001)
        theta[n] = grid[np.searchsorted([fails(t) for t in grid], new)]

    def p(g):
        if len(g) == 1:
            return (count[g] + 1) / total
        if not count[g[:-1]]:
            return p(g[1:])
        weight = theta[len(g) - 1] / (count[g[:-1]] + theta[len(g) - 1])
        return (1 - weight) * count[g] / count[g[:-1]] + weight * p(g[1:])

    for state in {g[:-1] for n in (1, 2, 3) for g in grams(tokens, n)}:
        assert math.isclose(sum(p((*state, *w)) for w in [*words, ("unseen",)]), 1)
    got = score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 3 != 2).collect()
    for r in got:
        t = tokens[r.doc_id]
        assert math.isclose(r.score, sum(math.log10(p(t[max(0, k - 2):k + 1])) for k in range(len(t))), rel_tol=1e-4)
    assert len(got) == len(texts)


def test_pieces_of_a_long_text_lead_into_each_other():
    texts = pa.array(["a b", None, "one two  three four\tfive six ", "x" * 40 + " y", "c"])
    whole, bounds = token_hashes(texts)
    joined = {k: [] for k in range(len(texts))}
    for at, tokens, sizes, lead in token_pieces(texts, order=3, size=8):
        for k, part in enumerate(np.split(tokens, np.cumsum(sizes)[:-1]), at):
            assert joined[k][len(joined[k]) - lead:] == part[:lead].tolist()
            joined[k] += part[lead:].tolist()
    assert [joined[k] for k in joined] == [x.tolist() for x in np.split(whole, bounds[1:-1])]


def test_rare_ngrams_count_in_a_large_corpus(spark):
    learnt = sentence(3, 40)
    rows = [(1, "x " * 20_000)] * 40 + [(1, learnt)] * 2 + [(2, learnt), (4, " ".join(sorted(learnt.split())))]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 1).collect()}
    assert got[2].score > got[2].base_score + 100 and got[2].score > got[4].score + 20


def test_context_improves_the_score(spark):
    learnt, mixed = sentence(3, 40), " ".join(sorted(sentence(3, 40).split()))
    rows = [(1, learnt)] * 20 + [(2, learnt), (4, mixed)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 1).collect()}
    assert math.isclose(got[2].base_score, got[4].base_score) and got[2].score > got[4].score + 20
