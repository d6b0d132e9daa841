"""Align the tokens that two tokenizers give one text, and count which tokens share bytes.

Both tokenizers end a token wherever a space follows a character that is no white space, so text between two
such places, a stretch, is aligned on its own. Any range of a text's bytes therefore has an open prefix before its
first such place, closed groups, and an open suffix after the last. Joining two neighbours closes what lies between
them. The join is associative, so the ranges of a very long text are read by many tasks and
joined as a tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.segments import ManyStrings, Remembered, flat, stretches
from logloom.llm.words import slices, text_bytes
from logloom.session import checkpointed

SPACE = "▁"
#: Texts with more bytes are cut into ranges of so many bytes, and so many neighbours are joined at once.
RANGE_BYTES, FAN = 262_144, 16
#: Id pairs that are sent to every executor with their counts; the others are joined by a shuffle.
COMMON_PAIRS = 500_000
#: Distinct stretches that a Python worker remembers.
REMEMBERED = 150_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>, broken boolean"

STRETCH = pa.struct([*((name, pa.int64()) for name in COUNTS), ("groups", pa.string()), ("links", pa.large_list(pa.int64())), ("broken", pa.bool_())])


def byte_letters() -> dict[str, int]:
    """The bytes that the letters of a byte-level vocabulary stand for: printable ones for themselves,
    the others in order for the letters from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def stretch_starts(data: np.ndarray) -> np.ndarray:
    """Where a space follows a character that is no white space, but for the first three bytes, whose
    predecessors may be missing. General punctuation counts as white space here, since it shares its first bytes."""
    white = data <= 0x20
    pair = data[:-1].astype(np.uint16) << 8 | data[1:]
    white[1:] |= (pair == 0xC285) | (pair == 0xC2A0)
    white[2:] |= np.isin(pair[:-1], (0xE19A, 0xE280, 0xE281, 0xE380))
    first = np.flatnonzero((data[1:] == 0x20) & ~white[:-1]) + 1
    return first[first >= 3]


class Aligned(NamedTuple):
    """Counts, groups as text, and the distinct pairs of ids that share bytes with their number. A broken
    text is one whose tokens do not spell its bytes."""

    counts: np.ndarray
    groups: str
    pairs: np.ndarray
    times: np.ndarray
    broken: bool

    def __add__(self, other: Aligned) -> Aligned:
        pairs, at = np.unique(np.r_[self.pairs, other.pairs], return_inverse=True)
        times = np.bincount(at, np.r_[self.times, other.times], len(pairs)).astype(np.int64)
        return Aligned(self.counts + other.counts, ";".join(filter(None, (self.groups, other.groups))), pairs, times, self.broken or other.broken)


NOTHING = Aligned(np.zeros(4, np.int64), "", np.zeros(0, np.int64), np.zeros(0, np.int64), False)


class Aligner:
    """Tokenizer A is byte-level, B a merge-type sentencepiece model that puts a space before each text."""

    def __init__(self, a: str, b: bytes):
        tokenizer, self.b = tokenizers.Tokenizer.from_str(a), sentencepiece.SentencePieceProcessor(model_proto=b)
        self.a = ManyStrings(tokenizer, plain=True)
        letters = byte_letters()
        a_bytes = {i: bytes(letters.get(c, 0) for c in token) for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        b_bytes = [bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
                   for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_bytes, self.b_bytes = (pa.array(x, pa.large_binary()) for x in ([a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)], b_bytes))
        self.names = pa.array(map(str, range(max(len(self.a_bytes), len(self.b_bytes)))), pa.string())
        self.known = Remembered(self._align, STRETCH, REMEMBERED)

    def _align(self, texts: pa.Array) -> pa.Array:
        """Align distinct stretches. Those that one tokenizer does not spell out byte by byte are set apart."""
        strings = texts.to_pylist()
        a, b = self.a(strings), flat([ids or [self.b.piece_to_id(SPACE)] for ids in self.b.encode([s[1:] for s in strings], num_threads=1)])
        whole, at = text_bytes(texts)
        broken = np.zeros(len(strings), bool)
        for (ids, bounds), parts in ((a, self.a_bytes), (b, self.b_bytes)):
            spelt, ends = text_bytes(parts.take(pa.array(ids)))
            if not np.array_equal(spelt, whole):
                ends = ends[bounds]
                broken |= [spelt[i:j].tobytes() != whole[k:m].tobytes() for i, j, k, m in zip(ends, ends[1:], at, at[1:])]
        if broken.any():
            a, b = ((ids[~np.repeat(broken, np.diff(bounds))], np.r_[0, np.cumsum(np.diff(bounds) * ~broken)]) for ids, bounds in (a, b))
        return self._groups(*a, *b, broken)

    def _groups(self, a: np.ndarray, a_at: np.ndarray, b: np.ndarray, b_at: np.ndarray, broken: np.ndarray) -> pa.Array:
        """Both sides' tokens end at certain bytes. Between two neighbouring ends lies one link, and a common end closes a group."""
        a_ends, b_ends = (np.cumsum(pc.binary_length(parts).to_numpy()[ids]) for ids, parts in ((a, self.a_bytes), (b, self.b_bytes)))
        ends, common = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends, assume_unique=True)
        links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
        text_ends = np.r_[0, a_ends][a_at]
        link_at, group_at = (np.searchsorted(x, text_ends, "right").astype(np.int64) for x in (ends, common))
        join = lambda bounds, strings, mark: pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), strings), mark)
        group = lambda ids, own: join(np.r_[0, np.searchsorted(own, common, "right")], self.names.take(pa.array(ids)), ",")
        groups = pc.binary_join_element_wise(group(a, a_ends), group(b, b_ends), "|")
        return pa.StructArray.from_arrays([
            *(pa.array(np.diff(at)) for at in (a_at, b_at, group_at, link_at)), join(group_at, groups, ";"),
            pa.LargeListArray.from_arrays(link_at, links), pa.array(broken)], fields=list(STRETCH))

    def align(self, data: np.ndarray, at: np.ndarray) -> pa.StructArray:
        """Align texts, given as bytes and n + 1 bounds. Each but the empty ones begins with a space."""
        starts = np.union1d(stretch_starts(data), at[:-1][np.diff(at) > 0]).astype(np.int64)
        *counts, groups, links, broken = self.known(stretches(data, starts)).flatten()
        bounds = np.searchsorted(starts, at)
        sums = [np.diff(np.r_[0, np.cumsum(x.cast(pa.int64()).to_numpy())][bounds]) for x in (*counts, broken)]
        every, codes = np.unique(links.flatten().to_numpy(), return_inverse=True)
        text = np.repeat(np.arange(len(at) - 1), sums[3])
        keys, times = np.unique(text << 32 | codes, return_counts=True)
        own = pa.array(np.searchsorted(keys >> 32, np.arange(len(at))), pa.int32())
        return pa.StructArray.from_arrays([
            *map(pa.array, sums[:4]), pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), groups), ";"),
            pa.ListArray.from_arrays(own, pa.array(every[keys & 0xFFFFFFFF] if len(keys) else keys)),
            pa.ListArray.from_arrays(own, pa.array(times, pa.int32())), pa.array(sums[4] > 0)], names=[part.split()[0] for part in ALIGNED.split(", ")])

    def one(self, text: bytes) -> Aligned:
        """Align one text or a part of it that begins and ends where a stretch does."""
        if not text:
            return NOTHING
        row = self.align(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0]
        return Aligned(np.array([row[c].as_py() for c in COUNTS]), row["groups"].as_py(), row["pairs"].values.to_numpy(), row["times"].values.to_numpy().astype(np.int64), row["broken"].as_py())


@lru_cache(1)
def aligner(a: str, b: bytes) -> Aligner:
    return Aligner(a, b)


class Fragment(NamedTuple):
    """A range of a text: bytes up to the first start of a stretch, what lies between the first and the last, and
    the bytes after that. Without any start all bytes are in ``prefix``, and ``closed`` is None."""

    prefix: bytes
    closed: Aligned | None
    suffix: bytes

    @staticmethod
    def of(data: bytes, tokens: Aligner) -> Fragment:
        starts = stretch_starts(np.frombuffer(data, np.uint8)).tolist()
        return Fragment(data[:starts[0]], tokens.one(data[starts[0]:starts[-1]]), data[starts[-1]:]) if starts else Fragment(data, None, b"")

    def join(self, after: Fragment, tokens: Aligner) -> Fragment:
        """This range and the next one as one. Where they meet, a stretch may begin that neither could see."""
        if self.closed is None and after.closed is None:
            return Fragment.of(self.prefix + after.prefix, tokens)
        if after.closed is None:
            end = Fragment.of(self.suffix + after.prefix, tokens)
            return self._replace(suffix=end.prefix) if end.closed is None else Fragment(self.prefix, self.closed + tokens.one(end.prefix) + end.closed, end.suffix)
        if self.closed is None:
            start = Fragment.of(self.prefix + after.prefix, tokens)
            return after._replace(prefix=start.prefix) if start.closed is None else Fragment(start.prefix, start.closed + tokens.one(start.suffix) + after.closed, after.suffix)
        return Fragment(self.prefix, self.closed + tokens.one(self.suffix + after.prefix) + after.closed, after.suffix)

    def whole(self, tokens: Aligner) -> Aligned:
        return tokens.one(self.prefix) + (self.closed or NOTHING) + tokens.one(self.suffix)


def _rows(found: list[tuple[tuple, Aligned]], names: list[str], kinds: list[pa.DataType]) -> pa.Table:
    """Own columns and alignments as a table."""
    columns = [*zip(*(own for own, _ in found))] or [()] * len(names)
    aligned = [x for _, x in found]
    return pa.table({
        **{name: pa.array(column, kind) for name, kind, column in zip(names, kinds, columns)}, **{c: pa.array([int(x.counts[i]) for x in aligned], pa.int64()) for i, c in enumerate(COUNTS)},
        "groups": pa.array([x.groups for x in aligned], pa.string()), "pairs": pa.array([x.pairs for x in aligned], pa.list_(pa.int64())),
        "times": pa.array([x.times for x in aligned], pa.list_(pa.int32())), "broken": pa.array([x.broken for x in aligned], pa.bool_())})


def _fragments(table: pa.Table | pa.RecordBatch) -> Iterator[Fragment]:
    for row in range(table.num_rows):
        value = lambda name: table[name][row]
        closed = Aligned(np.array([value(c).as_py() for c in COUNTS]), value("groups").as_py(), value("pairs").values.to_numpy(),
                         value("times").values.to_numpy().astype(np.int64), value("broken").as_py())
        yield Fragment(value("prefix").as_py(), closed if value("closed").as_py() else None, value("suffix").as_py())


def _align_long(texts: DataFrame, tokens: tuple[str, bytes], kind: str, range_bytes: int) -> DataFrame:
    """Align texts range by range, and join the ranges of each text as a tree."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i in range(len(batch)):
                data = b" " + batch.column(1)[i].as_py().encode()
                for place, start in enumerate(range(0, len(data), range_bytes)):
                    yield pa.RecordBatch.from_pydict({"row": pa.array([number]), "key": batch.column(0).slice(i, 1), "place": pa.array([place]),
                                                      "data": pa.array([data[start:start + range_bytes]])})
                number += 1

    own = f"row long, key {kind}, place long, prefix binary, closed boolean, suffix binary, "
    names = ["row", "key", "place", "prefix", "closed", "suffix"]

    def packed(found: Iterable[tuple[tuple, Fragment]], key: pa.DataType) -> pa.Table:
        return _rows([((*place, f.prefix, f.closed is not None, f.suffix), f.closed or NOTHING) for place, f in found], names,
                     [pa.int64(), key, pa.int64(), pa.binary(), pa.bool_(), pa.binary()])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from packed([((row["row"], row["key"], row["place"]), Fragment.of(row["data"], aligner(*tokens)))], batch.schema.field("key").type).to_batches()

    def joined(table: pa.Table) -> pa.Table:
        table, found = table.sort_by("place"), None
        for fragment in _fragments(table):
            found = fragment if found is None else found.join(fragment, aligner(*tokens))
        return packed([((table["row"][0].as_py(), table["key"][0].as_py(), table["place"][0].as_py() // FAN), found)], table.schema.field("key").type)

    def closed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rows([((key,), f.whole(aligner(*tokens))) for key, f in zip(batch["key"].to_pylist(), _fragments(batch))], ["key"], [batch.schema.field("key").type]).to_batches()

    ranges = checkpointed(texts.mapInArrow(cut, f"row long, key {kind}, place long, data binary"))
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    level = ranges.repartition(tasks, "row", "place").mapInArrow(read, own + ALIGNED)
    last = ranges.agg(F.coalesce(F.max("place"), F.lit(0))).first()[0]
    while last:
        level = level.groupBy("row", F.floor(F.col("place") / FAN)).applyInArrow(joined, own + ALIGNED)
        last //= FAN
    return level.mapInArrow(closed, f"key {kind}, {ALIGNED}")


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str, key: str = "doc_id", text: str = "text", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (a file of the tokenizers library) with those of a
    sentencepiece model, for each text with a space put before it.

    Returns a stored table: ``row`` (a number of its own for each text), ``key``, the numbers of tokens, groups and links,
    ``groups`` as ``a1,a2|b1;a3|b2,b3``, and the distinct linked ids as ``pairs`` (id of A times 2**32, plus id of B) with their
    ``times``. Null and empty texts, and texts that one of the tokenizers does not spell out byte by byte, have no
    tokens. Texts above ``range_bytes`` are cut into ranges for many tasks. Rows with repeated or null keys are kept.
    """
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        tokens = a.read(), b.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                texts = texts.fill_null("")
                spaced = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
                found = aligner(*tokens).align(*text_bytes(spaced))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *found.flatten()], ["key", *(f.name for f in found.type)])
                at += len(texts)
                pa.default_memory_pool().release_unused()

    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    long = F.coalesce(F.octet_length("text"), F.lit(0)) > range_bytes
    found = texts.where(~long).mapInArrow(run, f"key {kind}, {ALIGNED}").union(_align_long(texts.where(long), tokens, kind, range_bytes))
    empty = {"groups": F.lit(""), "pairs": F.array().cast("array<long>"), "times": F.array().cast("array<int>")}
    return checkpointed(found.select(F.monotonically_increasing_id().alias("row"), "key", *[
        F.when(F.col("broken"), empty.get(c, F.lit(0).cast("long"))).otherwise(F.col(c)).alias(c) for c in (*COUNTS, *empty)]), compression="zstd")


def link_counts(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How widely the links of each text are shared. A link's count is the number of texts with its pair of ids.

    Returns ``row``, ``count_sum`` (over all links) and ``n_best`` (links whose count is the highest of their id of A).
    The most common pairs, at most ``common_pairs``, are looked up in memory; links with rarer ones meet their counts in a shuffle.
    """
    shared = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("texts"))
    shared = checkpointed(shared.withColumn("a", F.shiftright("pair", 32)))
    best = shared.groupBy("a").agg(F.max("texts").alias("most"))
    counts = checkpointed(shared.join(best, "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("best")))
    size = F.length(F.bin("texts"))
    least, held = 1, 0
    for r in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        held += r["count"]
        if held > common_pairs:
            least = 1 << r["size"]
            break
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    common = F.broadcast(counts.where(F.col("texts") >= least))
    found = links.join(common, "pair")
    if least > 1:
        rare = links.join(common, "pair", "left_anti").join(counts.where(F.col("texts") < least).hint("merge"), "pair")
        found = found.unionByName(rare)
    return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("times") * F.col("texts")).alias("count_sum"))
