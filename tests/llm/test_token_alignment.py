"""Token alignment against the libraries' tokens of whole texts and all pairs of overlapping bytes."""

import os
import random
from collections import Counter

import numpy as np
import sentencepiece
import tokenizers

from logloom.llm.token_alignment import Fragment, align_tokenizers, aligner, byte_letters, link_counts
from tests.llm.conftest import ODD_TEXTS, sentence

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
PICK = random.Random(7)
MIXED = ["".join(PICK.choices("ab  's!,\n\0　—éß漢字😀<|endoftext|>0\t", k=PICK.randint(1, 60))) for _ in range(200)]
TEXTS = [*ODD_TEXTS, *MIXED, "ends in spaces   ", "\n leads", " ", "x▁y", sentence(4, 2000), "漢字" * 700]


def expected(texts):
    a, b = tokenizers.Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens, letters = True, byte_letters()
    spans, rows = lambda parts: list(zip(np.cumsum([0, *map(len, parts)]).tolist(), np.cumsum([*map(len, parts)]).tolist())), []
    for text in texts:
        own, theirs = (a.encode(f" {text}", add_special_tokens=False), b.encode(text)) if text else (None, [])
        own = own.ids if own else []
        a_parts = [bytes(letters[c] for c in a.id_to_token(i)) for i in own]
        b_parts = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(theirs, map(b.id_to_piece, theirs))]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == f" {text}".encode():
            rows.append(([0] * 4, "", Counter()))
            continue
        links = Counter((i, j) for i, (s, e) in zip(own, spans(a_parts)) for j, (t, f) in zip(theirs, spans(b_parts)) if s < f and t < e) \
            if len(own) < 3000 else None
        ends = sorted({e for _, e in spans(a_parts)} & {e for _, e in spans(b_parts)})
        inside = lambda ids, parts, lo, hi: ",".join(str(i) for i, (_, e) in zip(ids, spans(parts)) if lo < e <= hi)
        groups = ";".join(f"{inside(own, a_parts, lo, hi)}|{inside(theirs, b_parts, lo, hi)}" for lo, hi in zip([0, *ends], ends)) if len(ends) < 300 else None
        rows.append(([len(own), len(theirs), len(ends), links and sum(links.values())], groups, links))
    return rows


def check(spark, texts, range_bytes):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(4)
    aligned, rows = align_tokenizers(docs, A, B, range_bytes=range_bytes), expected(texts)
    got = {r.key: r for r in aligned.collect()}
    assert len(got) == len(texts) and len({r.row for r in got.values()}) == len(texts)
    for i, (counts, groups, links) in enumerate(rows):
        r = got[i]
        assert [x for x, y in zip((r.n_a, r.n_b, r.n_groups, r.n_links), counts) if y is not None] == [y for y in counts if y is not None], texts[i]
        assert groups is None or r.groups == groups
        assert links is None or Counter({(p >> 32, p & 0xFFFFFFFF): t for p, t in zip(r.pairs, r.times)}) == links
    return aligned, got


def test_alignment_equals_all_overlaps_and_shared_counts(spark):
    aligned, got = check(spark, TEXTS, 1 << 20)
    texts = Counter(p for r in got.values() for p in r.pairs)
    most = {}
    for p, n in texts.items():
        most[p >> 32] = max(most.get(p >> 32, 0), n)
    sums = {r.row: (sum(t for p, t in zip(r.pairs, r.times) if texts[p] == most[p >> 32]), sum(t * texts[p] for p, t in zip(r.pairs, r.times)))
            for r in got.values() if r.pairs}
    for common_pairs in (1_000_000, 40, 0):
        assert {r.row: (r.n_best, r.count_sum) for r in link_counts(aligned, common_pairs).collect()} == sums


def test_ranges_of_long_texts_join_to_the_same_alignment(spark):
    check(spark, TEXTS[:40] + TEXTS[-6:], 37)


def test_joining_ranges_is_associative():
    with open(A, encoding="utf-8") as a, open(B, "rb") as b:
        tokens = aligner(a.read(), b.read())
    text = f" {sentence(9, 12)} 漢字— é  x\n\n y's".encode()
    for _ in range(60):
        x, y = sorted(PICK.sample(range(len(text) + 1), 2))
        one, two, three = (Fragment.of(part, tokens) for part in (text[:x], text[x:y], text[y:]))
        left, right = one.join(two, tokens).join(three, tokens).whole(tokens), one.join(two.join(three, tokens), tokens).whole(tokens)
        assert left.groups == right.groups == tokens.one(text).groups
        assert left.counts.tolist() == right.counts.tolist() and left.times.tolist() == right.times.tolist()


def test_no_texts(no_docs):
    aligned = align_tokenizers(no_docs, A, B)
    assert aligned.count() == 0 and link_counts(aligned).count() == 0
