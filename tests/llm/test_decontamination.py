import re

import pytest
from pyspark.sql import functions as F

from logloom.llm.decontamination import decontaminate, find_passages
from tests.llm.conftest import sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(name or "")
    return len(own), len(hit), sorted(found)


ITEMS = [("10", sentence(1, 40)), ("9", sentence(2, 13)), ("short", "Seven words, which stand here only once"), ("one", "zebra"),
         ("overlap", " ".join(sentence(1, 40).split()[10:30]) + " and more"), ("", ""), ("nothing", None), (None, sentence(5, 20)), ("loop", "ab " * 15)]


@pytest.mark.parametrize("block_bytes", [8_000_000, 150])
def test_passages_match_plain_search(spark, odd_docs, block_bytes):
    one = sentence(1, 40).split()
    texts = [sentence(9, 50) + " " + " ".join(one[5:25]).upper() + ". " + sentence(8, 20), " ".join(one[:12]), sentence(2, 13), "ab " * 40,
             "x seven WORDS which-stand here only once more", "a zebra é", sentence(5, 20), " ".join(one[10:30]) + " and more", "seven words which stand"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    for r in find_passages(docs, benchmark, block_bytes=block_bytes).collect():
        assert (r.passages.n_words, r.passages.n_hit, r.passages["items"]) == plain(r.text, ITEMS), r.text


def test_contaminated_documents_go_and_long_stretches_are_cut(spark, odd_docs, no_docs):
    passage, around = sentence(1, 20), sentence(3, 600)
    docs = spark.createDataFrame([(1, f"é {around} {passage} end"), (2, f"{passage} few words"), (3, around)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    kept = {r.doc_id: r.text for r in decontaminate(docs, benchmark).collect()}
    assert kept == {1: f"é {around} {passage} end", 3: around}
    cut = {r.doc_id: r.text for r in decontaminate(docs, benchmark, cut_words=13).collect()}
    assert cut == {1: f"é {around}  end", 3: around}
    same = decontaminate(odd_docs, benchmark.where(F.lit(False)))
    assert sorted(map(str, same.collect())) == sorted(map(str, odd_docs.collect()))
    assert decontaminate(no_docs, benchmark).count() == 0
