"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.components import connected_components
from logloom.llm.words import text_function
from logloom.session import checkpointed

SEED = 42
#: Fingerprints that one task compares with each other at once.
BUCKET_ROWS = 100_000
#: In buckets up to this size all pairs are compared in one vectorised pass.
SMALL_BUCKET = 32


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included, as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 values. A text with
    fewer words has its whole sequence as one shingle; one without words (or null) has 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[:len(words) - last].tolist(), stops[last:].tolist())])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    set_bits = sum(np.unpackbits(rows[i:i + 65536], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(rows), 65536))
    return int(np.packbits(2 * set_bits > len(rows)).view(">i8")[0])


def add_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4) -> DataFrame:
    """``key`` and ``fingerprint`` (long) of every row."""
    prints = text_function(lambda texts: pa.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64()), "long")
    return docs.select(F.col(key).cast("long").alias("key"), prints(F.col(text).cast("string")).alias("fingerprint"))


def _segments(max_bits: int) -> list[int]:
    """Segment number of each bit. With one segment more than half of ``max_bits``, two
    fingerprints that link differ in at most one bit of some segment."""
    count = max_bits // 2 + 1
    return [bit * count // 64 for bit in range(64)]


def _mask(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def _picked(name: str, values: list[int]) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col(name) + 1)


def _variants(prints: DataFrame, max_bits: int, bucket_rows: int) -> DataFrame:
    """Every fingerprint under each of its 64 variants with one wildcard bit: ``wild``, ``rest``
    (the other bits of that segment) and the ``cell`` of the bucket.

    A bucket of more than ``bucket_rows`` fingerprints is dealt out over cells: its rows fall
    into chunks, and each pair of chunks meets in one cell, so no comparison is lost.
    """
    of = _segments(max_bits)
    segments = [[b for b in range(64) if of[b] == s] for s in range(of[-1] + 1)]
    masks = [_mask([b for b in segments[of[w]] if b != w]) for w in range(64)]
    rows = (prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("wild"))
            .withColumn("rest", F.col("fingerprint").bitwiseAND(_picked("wild", masks))))
    values = (prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(len(segments) - 1))).alias("segment"))
              .select("segment", F.col("fingerprint").bitwiseAND(_picked("segment", [_mask(s) for s in segments])).alias("value"))
              .groupBy("segment", "value").count().where(F.col("count") > bucket_rows // 2))
    values = checkpointed(values)
    if values.isEmpty():
        return rows.withColumn("cell", F.lit(0))
    wilds = F.element_at(F.array(*[F.array(*[F.lit(b) for b in s]) for s in segments]), F.col("segment") + 1)
    hot = (values.select("value", "count", F.explode(wilds).alias("wild"))
           .select("wild", F.col("value").bitwiseAND(_picked("wild", masks)).alias("rest"), "count")
           .groupBy("wild", "rest").agg(F.ceil(2 * F.sum("count") / bucket_rows).cast("int").alias("chunks")))
    chunk, other = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")), F.col("other")
    return (rows.join(hot, ["wild", "rest"], "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .select("fingerprint", "wild", "rest", (F.least(chunk, other) * F.col("chunks") + F.greatest(chunk, other)).cast("int").alias("cell")))


def _flood(values: np.ndarray, max_bits: int) -> np.ndarray:
    """The root of each value's component. A value that is reached leaves the rest, so a dense
    bucket costs about one comparison for each value."""
    roots, left = np.arange(len(values)), np.arange(len(values))
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count(values[left] ^ values[reached.pop()]) <= max_bits
            roots[left[near]] = root
            reached.extend(left[near])
            left = left[~near]
    return roots


def _linked(bucket: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the members of each bucket's components: each member with its root.
    ``bucket`` holds equal numbers next to each other."""
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[starts, len(bucket)])
    roots = np.arange(len(bucket))
    for i in np.flatnonzero(sizes > SMALL_BUCKET):
        part = slice(starts[i], starts[i] + sizes[i])
        roots[part] = starts[i] + _flood(values[part], max_bits)
    left = np.repeat(sizes, sizes)
    room = np.repeat(starts + sizes, sizes) - np.arange(len(bucket))
    room[left > SMALL_BUCKET] = 0
    a, b = [], []
    for step in range(1, SMALL_BUCKET):
        i = np.flatnonzero(room > step)
        if not len(i):
            break
        i = i[np.bitwise_count(values[i] ^ values[i + step]) <= max_bits]
        a.append(i)
        b.append(i + step)
    if a and len(a := np.concatenate(a)):
        b = np.concatenate(b)
        while (roots[a] != roots[b]).any():
            low = np.minimum(roots[a], roots[b])
            np.minimum.at(roots, a, low)
            np.minimum.at(roots, b, low)
            roots = roots[roots]
    members = np.flatnonzero(roots != np.arange(len(bucket)))
    return values[members], values[roots[members]]


def _links(prints: DataFrame, max_bits: int, bucket_rows: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # the last bucket, which may go on in the next batch
        for batch in _with_end(batches):
            part = None if batch is None else [np.asarray(batch.column(i)) for i in range(4)]
            rows = part if kept is None else kept if part is None else [np.concatenate(x) for x in zip(kept, part)]
            if rows is None or not len(rows[0]):
                continue
            new = np.r_[False, np.any([c[1:] != c[:-1] for c in rows[1:]], axis=0)]
            cut = len(new) if part is None else int(np.flatnonzero(new)[-1]) if new.any() else 0
            kept = [c[cut:] for c in rows]
            if cut:
                links = _linked(np.cumsum(new[:cut]), rows[0][:cut].view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links], ["u", "v"])

    variants = _variants(prints, max_bits, bucket_rows)
    keys = ["wild", "rest", "cell"]
    return variants.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "u long, v long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                   max_bits: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row for each document: ``key``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest key that can be reached, its own included. Null and empty
    texts have the fingerprint zero and link like any other. Rows with equal keys stay apart
    as rows and share their results; a null key is never a component's id unless all of its
    keys are null. An empty table gives an empty result.

    Equal fingerprints are one node, so exact copies cost nothing here. Fingerprints are cut
    into so few segments that linked ones differ by at most one bit in some segment. Each is
    indexed under its segments' variants with one wildcard bit, an equality of variants brings
    candidates together, and the full bit distance decides.
    """
    prints = checkpointed(add_fingerprints(docs, key, text, shingle_words))
    nodes = prints.groupBy("fingerprint").agg(F.min("key").alias("least"))
    roots = connected_components(_links(nodes.select("fingerprint"), max_bits, bucket_rows))
    nodes = (nodes.join(roots, nodes.fingerprint == roots.node, "left")
             .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    least = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = checkpointed(nodes.join(least, "root").select("fingerprint", "component_id"))
    return prints.join(classes, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one row of each near-duplicate group, as it is.

    Rows are numbered and stored first, so that repeated rows and null or repeated ids are told
    apart and every later step sees the same numbers.
    """
    stored = checkpointed(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")))
    groups = simhash_groups(stored.select("row", F.col("doc")[text].alias("text")), "row", "text", shingle_words, max_bits)
    return stored.join(groups.where("row = component_id"), "row", "left_semi").select("doc.*")
