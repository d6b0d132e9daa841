"""The prefix trie against one built from plain dictionaries. All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm.conversation_trie import ZFastTrie, conversation_trie, fattest

COLUMNS = "conv_id long, turn long, role string, text string"


def expected(rows, more=()):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    convs = {c: tuple(t[2:] for t in sorted(found[c])) for c in {*found, *more}}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    return sorted((min(of), len(node), min(members[node[:-1]]) if node else None, len(of), len(children[node]), sum(not children[n] for n in below(node)),
                   sum((len(members[n]) - 1) * len(n[-1][1]) for n in below(node) if n),
                   hashlib.sha256(",".join(map(str, sorted(c for c in of if len(convs[c]) == len(node)))).encode()).hexdigest()) for node, of in list(members.items()))


def conversations(seed, count, length):
    """Conversations over few different turns, so that many begin alike."""
    pick = random.Random(seed)
    return [(conv, turn, "user" if turn % 2 == 0 else "assistant", pick.choice(("a", "bb"))) for conv in range(count) for turn in range(pick.randint(1, length))]


ODD = [(-3, 0, "user", "a"), (-3, 0, "user", "a"), (7, None, None, None), (7, 1, "user", "x" * 100_000), (None, 0, "user", "a"), (8, 1, "b", "a"), (8, 1, "a", "b")]


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_all_beginnings(spark, part_turns):
    rows, more = conversations(1, 300, 9) + conversations(2, 6, 40) + [(r[0] + 1000, *r[1:]) for r in conversations(1, 40, 9)] + ODD, [5000, 5001, 7]
    turns = spark.createDataFrame([(*r, "x") for r in rows], f"{COLUMNS}, depth string").repartition(6)
    got = conversation_trie(turns, spark.createDataFrame([(c,) for c in more] + [(r[0],) for r in rows], "conv_id long"), part_turns).collect()
    assert sorted(map(tuple, got)) == expected(rows, more)


def test_only_odd_rows_and_none(spark):
    turns = spark.createDataFrame(ODD, COLUMNS)
    assert sorted(map(tuple, conversation_trie(turns).collect())) == expected(ODD)
    assert conversation_trie(turns.where("false")).count() == 0


def test_handles_have_the_highest_power_of_two():
    for high in range(1, 70):
        for low in range(high):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab", max_size=20), max_size=30))
def test_trie_finds_where_each_string_leaves(strings):
    """Keys here are the prefixes themselves. After each insertion every earlier string ends at a node of its own depth."""
    trie, seen = ZFastTrie(), []
    for number, string in enumerate(strings):
        keys = [string[:n] for n in range(len(string) + 1)]
        trie.insert(0, keys, [1] * len(keys), number, 1, 0)
        seen.append(keys)
        for old in seen:
            assert len(old) == 1 or trie.exit_node(0, old).high == len(old) - 1
