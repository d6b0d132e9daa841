"""Token files: whole round trips, single documents and damaged files."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
import zstandard

from logloom.llm.token_files import WordTokenizer, read_token_files, word_encoder, write_token_files
from tests.llm.conftest import ODD_TEXTS, sentence

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
END = 1


def expected(rows):
    """Ids by the library alone, documents in the order of their keys and texts, nulls first."""
    library, found, start = tokenizers.Tokenizer.from_file(MODEL), [], 0
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, END]
        found.append((key, start, ids))
        start += len(ids)
    return found


def read(files, keys=None):
    rows = sorted(read_token_files(files, keys).collect(), key=lambda r: r.start)
    return [(r.key, r.start, np.frombuffer(r.tokens, "<u4").tolist()) for r in rows]


def test_documents_read_back_as_the_library_encodes_them(spark, scratch):
    pick = random.Random(5)
    mixed = ["".join(pick.choices("ab  'sT\n\0 　éÉß漢字😀́Σς<|endoftext|>0\t", k=pick.randint(0, 40))) for _ in range(300)]
    texts = [*ODD_TEXTS, *mixed, "<|endoftext|> a<|startoftext|>", "ΑΣ ΑΣ", sentence(4, 3000), "a" * 3000]
    rows = [(3 * i, t) for i, t in enumerate(texts)] + [(None, "no id"), (0, "same id"), (0, "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    files = write_token_files(docs, f"{scratch}/tokens", word_encoder(MODEL), END)
    assert read(files) == expected(rows)
    assert read(files, [0, 9, 7]) == [r for r in expected(rows) if r[0] in (0, 9)]


def test_parts_of_words_are_encoded_as_in_whole_texts():
    """Made-up strings in which letters, digits, signs, apostrophes and special tokens meet in every way."""
    pick, library = random.Random(6), tokenizers.Tokenizer.from_file(MODEL)
    parts = ["a", "J", "s", "Ll", "'", "'", "!", "_", "7", "é", "\u0301", "\u030c", "²", "\u3000", "\x1c", " ", "<|endoftext|>", "<|ENDOFTEXT|>", "|>"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 9))) for _ in range(3000)]
    encode = word_encoder(MODEL)
    ids, at = encode(pa.array(texts))
    for text, a, b in zip(texts, at, at[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_words_that_differ_in_signs_and_digits_share_their_parts():
    with open(MODEL, encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    tokenizer.encode(pa.array([f"word{i}, (word) word. {i}word" for i in range(1000)]))
    assert len(tokenizer.known.strings) < 20


def test_no_documents_give_no_files(no_docs, scratch):
    files = write_token_files(no_docs, f"{scratch}/tokens", word_encoder(MODEL))
    assert files.count() == 0 and read(files) == []


def test_other_programs_unpack_files_and_damage_is_found(spark, scratch):
    docs = spark.createDataFrame([(i, sentence(i)) for i in range(20)], "doc_id long, text string").coalesce(1)
    files = write_token_files(docs, f"{scratch}/tokens", word_encoder(MODEL), END)
    found = b""
    for r in files.orderBy("number").collect():
        with open(r.path, "rb") as file:
            found += zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert np.frombuffer(found, "<u4").tolist() == [i for _, _, ids in expected([(i, sentence(i)) for i in range(20)]) for i in ids]
    path = files.first().path
    with open(path, "r+b") as file:
        damaged = bytearray(file.read(60))
        damaged[40] ^= 1
        file.seek(0)
        file.write(damaged)
    with pytest.raises(Exception, match="checksum|decompress|Data corruption"):
        read(files)
