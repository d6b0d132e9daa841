import numpy as np
import pytest
import xxhash

from logloom.llm.components import connected_components
from logloom.llm.simhash import _flood, drop_near_duplicates, fingerprint, simhash_groups
from tests.llm.conftest import ODD_TEXTS, sentence


def plain_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=4):
    group = dict.fromkeys(prints)
    for start in sorted(prints):
        reached = [start] if group[start] is None else []
        while reached:
            x = reached.pop()
            if group[x] is None:
                group[x] = start
                reached += [y for y in prints if group[y] is None and (prints[x] ^ prints[y]).bit_count() <= bits]
    return group


def test_fingerprint_matches_plain_version():
    for text in ODD_TEXTS:
        assert fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("bucket_rows", [100_000, 8])
def test_groups_match_comparing_all_pairs(spark, bucket_rows):
    texts = {}
    for i in range(40):
        words = sentence(i, 400).split()
        for copy in range(4):  # copies that differ in up to three words
            texts[4 * i + copy] = " ".join(words[:copy] + ["other"] * copy + words[2 * copy:])
    texts |= {500 + i: t for i, t in enumerate(ODD_TEXTS)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in simhash_groups(docs, bucket_rows=bucket_rows).collect()}
    assert got == plain_groups({i: plain_fingerprint(t) for i, t in texts.items()})
    assert len(set(got.values())) < len(texts) - 40


def test_flood_joins_chains():
    values = np.array([0, 0b1111, 0b11111111, 2**63 - 1], np.uint64)
    assert _flood(values, 4).tolist() == [0, 0, 0, 3]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7), (1, 0)]
    found = connected_components(spark.createDataFrame(edges, "u long, v long"))
    assert {r.node: r.root for r in found.collect()} == {i: 0 for i in range(1, 31)} | {100 + i: 100 for i in range(1, 9)}


def test_one_row_of_each_group_stays(odd_docs, no_docs):
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    prints = [plain_fingerprint(r.text) for r in kept.collect()]
    assert len(set(prints)) == len(prints) == len({plain_fingerprint(r.text) for r in odd_docs.collect()})
    assert drop_near_duplicates(no_docs).count() == simhash_groups(no_docs).count() == 0
