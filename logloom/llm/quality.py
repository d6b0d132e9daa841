"""Quality scores from logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.words import WHITE_SPACE, Words, hash_words, mix, split_words, text_bytes, text_function, word_table

#: The weight vector has 2**BUCKET_BITS hash buckets.
BUCKET_BITS = 18
#: At most so many labelled documents are learnt from, chosen by a hash of their ids.
SAMPLE_ROWS = 3_000
#: A document is kept if its score reaches this.
KEEP_FROM = 0.3
WORDS = word_table(WHITE_SPACE)
#: The form of a byte: one class each for capitals, other letters and digits; the rest stand for themselves.
FORMS = np.array([ord("A") if chr(b).isupper() and b < 128 else ord("a") if b >= 128 or chr(b).isalpha()
                  else ord("0") if chr(b).isdigit() else b for b in range(256)], np.uint8)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of four n-grams at each word, and the word bounds of each text.

    They are the word, its pair with the word before, the word's form and the pair of forms. A
    form keeps the order of capitals, small letters, digits and punctuation without repeats,
    and says whether the word equals the one before.
    """
    words, (data, _) = split_words(texts, WORDS), text_bytes(texts)
    own = hash_words(words)
    forms = FORMS[data]
    new = np.r_[True, forms[1:] != forms[:-1]][:len(forms)]
    new[words.starts] = True
    count = np.r_[0, np.cumsum(new)]
    form = hash_words(Words(forms[new], count[words.starts], count[words.ends], words.bounds))
    first = words.bounds[:-1][np.diff(words.bounds) > 0]
    repeated = np.r_[False, own[1:] == own[:-1]][:len(own)]
    repeated[first] = False
    form = mix(form + repeated.astype(np.uint64))

    def paired(values: np.ndarray) -> np.ndarray:
        before = np.r_[np.zeros(1, np.uint64), values[:-1]][:len(values)]
        before[first] = 0
        return mix(before * np.uint64(3) + values + np.uint64(1))

    return np.stack([own, paired(own), form, paired(form)], axis=1) >> np.uint64(64 - BUCKET_BITS), words.bounds


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 4, alpha: float = 2.0, beta: float = 1.0,
          l1: float = 0.001, l2: float = 0.01) -> np.ndarray:
    """Weights for labels 0 and 1, the bias last, learnt row by row with follow-the-regularised-leader
    updates. Without rows of both labels all weights are zero."""
    size = (1 << BUCKET_BITS) + 1
    total, squares, weights = np.zeros(size), np.zeros(size), np.zeros(size)
    if len(np.unique(labels)) < 2:
        return weights
    rows = []
    for k in range(len(texts)):
        buckets, _ = ngrams(texts.slice(k, 1))
        at, counts = np.unique(buckets, return_counts=True)
        rows.append((np.r_[at, size - 1].astype(np.int32), np.r_[counts / max(len(buckets), 1), 1.0].astype(np.float32)))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at, value = rows[k]
            step = (1 / (1 + np.exp(-np.clip(weights[at] @ value, -30, 30))) - labels[k]) * value
            root = np.sqrt(squares[at])
            squares[at] += step * step
            rate = np.sqrt(squares[at])
            total[at] += step - (rate - root) / alpha * weights[at]
            over = np.sign(total[at]) * np.maximum(np.abs(total[at]) - l1, 0)
            weights[at] = -over / ((beta + rate) / alpha + l2)
    return weights


def score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probabilities of label 1. A text without words has the bias alone."""
    buckets, bounds = ngrams(texts)
    sums = np.r_[0, np.cumsum(weights[buckets].sum(axis=1))]
    mean = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
    return 1 / (1 + np.exp(-np.clip(mean + weights[-1], -30, 30)))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their ids, that the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_score(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Callable[[Column], Column]:
    """A column function from texts to quality scores between 0 and 1.

    It learns ``labels.quality`` (0 or 1) of at most ``sample_rows`` documents that are not held
    out. Labels that are null, contradict each other for one id or belong to no document are
    left out. Only texts enter a score; null counts as empty.
    """
    sample = (labels.where("doc_id is not null and quality in (0, 1)").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("most")).where("label = most")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
            .dropDuplicates(["doc_id"]).orderBy("doc_id").select("text", "label").toArrow().combine_chunks())
    texts = rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string())
    weights = docs.sparkSession.sparkContext.broadcast(train(texts, rows["label"].to_numpy()).astype(np.float32))
    return text_function(lambda texts: pa.array(score(texts, weights.value).astype(np.float64)), "double")
