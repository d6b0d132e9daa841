"""Chat formatting. All conversations are made up for the tests."""

from collections import defaultdict

from pyspark.sql import functions as F

from logloom.llm.chat import format_conversations, read_back

TURNS = [(1, 0, "system", "Be kind."), (1, 1, "user", "a\\</turn> \\\\<turn x>"), (1, 2, "assistant", "\n</turn>\n"), (1, 2, "assistant", "\n</turn>\n"),
         (2, 1, "assistant", "first"), (2, 0, "user", "\\"), (3, 0, "user", None), (3, 1, None, "x"), (None, None, "odd role>\n", ""), (4, 0, "user", "a"), (4, 1, "user", "b")]


def test_texts_and_roles_read_back_whole(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit(1))
    expected = defaultdict(list)
    for conv, turn, role, text in TURNS:
        expected[conv].append((-1 if turn is None else turn, role or "", text or ""))
    got = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    assert {k: [tuple(t) for t in r.turns] for k, r in got.items()} == {k: [t[1:] for t in sorted(v)] for k, v in expected.items()}
    assert got[2].learnt == "first" and got[1].learnt == "\n</turn>\n" * 2
    assert {k for k, r in got.items() if r.valid} == {2}
    assert all(r.formatted.count("\n</turn>\n") == len(r.turns) for r in got.values())
    assert format_conversations(turns.where("false")).count() == 0
