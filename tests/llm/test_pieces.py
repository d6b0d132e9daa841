import os
import random

import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from corpus_pipeline import to_pieces
from logloom.llm.queries import piece_model
from logloom.llm.sentencepiece_bpe import PieceVocabulary, decoder, encoder, round_trip
from tests.llm.conftest import ODD_TEXTS, sentence


def test_ids_and_texts_match_the_library(spark, no_docs):
    library, pick = sentencepiece.SentencePieceProcessor(model_file=piece_model()), random.Random(3)
    mixed = ["".join(pick.choices("ab  ▁\n\0éß漢字😀<s>0\t", k=pick.randint(0, 60))) for _ in range(300)]
    texts = [*ODD_TEXTS, *mixed, sentence(4, 3000), "a" * 3000, " " * 100]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("ids", encoder(piece_model())(F.col("text")))
    for r in docs.withColumn("decoded", decoder(piece_model())(F.col("ids"))).collect():
        assert r.ids == library.encode(r.text or "") and r.decoded == library.decode(r.ids)
    assert no_docs.select(encoder(piece_model())(F.col("text"))).count() == 0


def test_one_worker_encodes_and_decodes(spark, odd_docs, no_docs, capsys):
    both = to_pieces(spark, odd_docs, "")
    apart = odd_docs.withColumn("piece_ids", encoder(piece_model())(F.col("text"))).withColumn("decoded", decoder(piece_model())(F.col("piece_ids")))
    assert both.columns == apart.columns and sorted(map(str, both.collect())) == sorted(map(str, apart.collect()))
    assert no_docs.select(round_trip(piece_model())(F.col("text"))).count() == 0
    capsys.readouterr()
    both.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_merges_do_not_depend_on_what_is_remembered():
    with open(os.path.join(piece_model()), "rb") as file:
        pieces = PieceVocabulary(file.read())
    texts = [pa.array([sentence(i, 200), " hello  world", "é漢" * i]) for i in range(40)]
    first = [pieces.encode(t) for t in texts]
    pieces.known.size = 10
    assert [pieces.encode(t) for t in texts] == first == [pieces.encode(t) for t in texts]


def test_segments_merge_together_as_they_do_alone():
    with open(os.path.join(piece_model()), "rb") as file:
        pieces, pick = PieceVocabulary(file.read()), random.Random(8)
    segments = ["▁" + "".join(pick.choices("aabeinrstt▁éß漢😀\n", k=pick.randint(0, 39))) for _ in range(3000)]
    assert pieces.merge_short(segments).to_pylist() == [pieces.encode_segment(s) for s in segments]
