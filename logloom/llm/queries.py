"""Jobs over the tables of a folder: each applies one operator to a whole table."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import secret_scan
from logloom.llm.decontamination import contaminated, find_passages
from logloom.llm.language_model import score_texts
from logloom.llm.personal_data import KINDS, personal_spans, span_classifier
from logloom.llm.quality import KEEP_FROM, held_out, quality_score
from logloom.llm.sentencepiece_bpe import round_trip
from logloom.llm.shuffle import shuffle_into_shards
from logloom.llm.simhash import simhash_groups
from logloom.llm.token_alignment import COUNTS, align_tokenizers, link_counts
from logloom.llm.token_files import read_token_files, word_encoder, write_token_files
from logloom.llm.top_k import exact_top_k, usable_vectors
from logloom.session import checkpointed, new_work_dir
from logloom.sources.tables import read_table

PIECES, BYTE_PAIRS, WORD_PAIRS = "piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"
#: The id that closes each document in token files.
END_ID = 1


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model() -> str:
    """The sentencepiece model in the folder named by the environment variable TOKENIZER_DIR."""
    return tokenizer_file(PIECES)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document id of its near-duplicate group."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = F.col("passages")
    return find_passages(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id", found.n_words.alias("n_words"), found.n_hit.alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids and decoded text, as counts and digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", round_trip(piece_model())(F.col("text")).alias("pieces"))
    ids = F.col("pieces.ids")
    return docs.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(docs, read_table(spark, data_dir, "labels"))(F.col("text").cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours, among all vectors, of every vector whose id is divisible by 50."""
    vectors = checkpointed(usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 256))
    return exact_top_k(vectors, vectors.where("id % 50 = 0"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in uniformly random order over eight shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                                            F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document under an n-gram model of those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    remainder = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7, F.lit(0))
    scored = score_texts(docs, remainder != 2)
    return scored.select("doc_id", (remainder == 2).alias("held_out"), *scored.columns[1:])


def span_digest(spans: Column) -> Column:
    """Spans in order as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """All personal data in every document: counts and a digest of the sure spans, and the whole list."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans = docs.select("doc_id", personal_spans(F.col("text"), span_classifier(docs)).alias("s"))
    return _digests(spans, KINDS)


def _digests(found: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Counts by kind and a digest of the sure spans in ``s``, and all spans as text."""
    sure = found.withColumn("sure", F.filter("s", lambda s: s["sure"]))
    count = lambda kind: F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return sure.select("doc_id", *[count(kind) for kind in kinds], F.sha2(span_digest(F.col("sure")), 256).alias("base_sha256"),
                       span_digest(F.col("s")).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """All secrets in every document: counts and a digest of the sure spans, and the whole list."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans = docs.select("doc_id", secret_scan.secret_spans(docs)(F.col("text")).alias("s"))
    return _digests(spans, secret_scan.KINDS)


def token_file_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to token files, and read back where each document lies and what it holds."""
    docs = read_table(spark, data_dir, "documents")
    files = write_token_files(docs, new_work_dir(spark, "tokens"), word_encoder(tokenizer_file(WORD_PAIRS)), END_ID)
    key_type = docs.schema["doc_id"].dataType.simpleString()
    return read_token_files(files, key_type=key_type).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how widely its token pairs are shared."""
    aligned = align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_PAIRS), piece_model())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return (aligned.select("row", F.col("key").alias("doc_id"), *COUNTS, digest).join(link_counts(aligned), "row", "left")
            .select("doc_id", *COUNTS, zero("n_best"), zero("count_sum"), "groups_sha256"))
