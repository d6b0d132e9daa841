"""Prepare a document table for language-model training, stage by stage.

Each stage reads what the one before it kept and returns the same columns; the last adds piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.decontamination import decontaminate
from logloom.llm.personal_data import mask_personal_data
from logloom.llm.quality import KEEP_FROM, quality_score
from logloom.llm.queries import piece_model
from logloom.llm.sentencepiece_bpe import round_trip
from logloom.llm.simhash import drop_near_duplicates
from logloom.session import checkpointed
from logloom.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    score = quality_score(docs, read_table(spark, data_dir, "labels"))
    return docs.where(score(F.col("text").cast("string")) >= KEEP_FROM)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked by at most four bits."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mask_persons(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    masked = mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``piece_ids`` and the text that they decode to, ``decoded``."""
    encoded = docs.withColumn("piece_ids", round_trip(piece_model())(F.col("text").cast("string")))
    return encoded.withColumns({"decoded": F.col("piece_ids.decoded"), "piece_ids": F.col("piece_ids.ids")})


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_copy), ("benchmark", keep_uncontaminated),
          ("personal_data", mask_persons), ("pieces", to_pieces)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each result is written to the shared folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, data_dir))
    return docs
