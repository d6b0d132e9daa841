"""Find benchmark passages in training documents with a generalised suffix automaton."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.words import Words, hash_words, mix, split_words, text_bytes, text_function, word_table
from logloom.session import checkpointed

#: Words of a window, and the share of a text's words inside windows that makes it contaminated.
WINDOW, MIN_SHARE = 13, 0.05
#: ASCII characters outside 0-9, A-Z and a-z separate words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Benchmark bytes per automaton, which bounds what is broadcast. A larger benchmark takes several passes.
BLOCK_BYTES = 8_000_000
#: A stretch of words inside passages: its first word and number of words, and its code points.
HIT = "struct<word:long,words:long,start:long,end:long>"
FOUND = f"struct<n_words:long,hits:array<{HIT}>,items:array<string>>"


class SuffixAutomaton:
    """All word sequences that occur in some item, for matching a stream of words.

    ``follow`` keeps the longest suffix of the words read so far that occurs in an item.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Items by the state that holds one of their windows; short items are one window each.
        self.full: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for name, words in items:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= window:
                    self.full.setdefault(self._holder(state), set()).add(name)
            if 0 < len(words) < window:
                self.short.setdefault(state, []).append((len(words), name))
        self.shorter = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.shorter[state] = state if state in self.short else self.shorter[self.link[state]]

    def _add(self, length: int, link: int, arcs: dict[bytes, int]) -> int:
        self.next.append(arcs)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state that ends in ``state`` + ``word`` exactly, cut off ``target`` if need be."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def _holder(self, state: int) -> int:
        """The state that holds the last ``window`` words of what ``state`` stands for."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def follow(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges inside occurrences of windows, merged, and the items they come from."""
        ranges: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = 0
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            start = i
            if matched >= self.window:
                items |= self.full[self._holder(state)]
                start = i - matched
            else:
                at = self.shorter[state]
                while at:
                    for size, name in self.short[at]:
                        if size <= matched:
                            items.add(name)
                            start = min(start, i - size)
                    at = self.shorter[self.link[at]]
            if matched >= self.window and self.shorter[state]:
                at = self.shorter[state]
                while at:
                    items |= {name for size, name in self.short[at] if size <= matched}
                    at = self.shorter[self.link[at]]
            if start < i:
                while ranges and ranges[-1][1] >= start:
                    start = min(start, ranges.pop()[0])
                ranges.append((start, i))
        return ranges, items


class Screen:
    """Bit tables of the benchmark's words and word pairs. They pass every stretch of text that
    could hold a window, and so few others that following the automaton costs little."""

    def __init__(self, words: Words, window: int):
        hashes, sizes = hash_words(words), np.diff(words.bounds)
        self.least = int(min(window, sizes[sizes > 0].min(initial=window)))
        bits = max(16, int(16 * len(hashes)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.word, self.pair = np.zeros(1 << bits, bool), np.zeros(1 << bits, bool)
        self.word[hashes >> self.shift] = True
        pairs = self._pairs(hashes)
        pairs = np.delete(pairs, np.unique(words.bounds[(words.bounds > 0) & (words.bounds < len(hashes))]) - 1)
        self.pair[pairs >> self.shift] = True

    @staticmethod
    def _pairs(hashes: np.ndarray) -> np.ndarray:
        return mix(hashes[:-1] * np.uint64(3) + hashes[1:])

    def stretches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        hashes = hash_words(words)
        known = self.word[hashes >> self.shift]
        joined = np.zeros(len(hashes) + 1, bool)
        if len(hashes) > 1:
            joined[1:-1] = known[1:] & known[:-1] & self.pair[self._pairs(hashes) >> self.shift]
        joined[words.bounds] = False
        starts = np.flatnonzero(known & ~joined[:-1])
        ends = np.flatnonzero(known & ~joined[1:]) + 1
        long = ends - starts >= self.least
        return starts[long], ends[long]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The distinct items in blocks of about ``block_bytes``."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-2 * size // block_bytes) if size > block_bytes else 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [tuple(row) for row in rows.collect()]


def _matcher(spark: SparkSession, items: list[tuple[str, str]], window: int) -> Callable[[Column], Column]:
    """A column function from texts to ``FOUND``: what the texts hold of these items."""
    table = word_table(SEPARATORS)
    words = split_words(pa.array([text for _, text in items], pa.string()), table)
    lists = [[words.word(i) for i in range(a, b)] for a, b in pairwise(words.bounds)]
    automaton = SuffixAutomaton([(name, own) for (name, _), own in zip(items, lists)], window)
    shared = spark.sparkContext.broadcast((automaton, Screen(words, window)))

    def run(texts: pa.Array) -> pa.Array:
        automaton, screen = shared.value
        text, (_, offsets) = split_words(texts, table), text_bytes(texts)
        hits: list[list[dict]] = [[] for _ in range(len(texts))]
        items: list[set[str]] = [set() for _ in range(len(texts))]
        starts, ends = screen.stretches(text)
        for a, b, doc in zip(starts, ends, np.searchsorted(text.bounds, starts, "right") - 1):
            ranges, matched = automaton.follow([text.word(i) for i in range(a, b)])
            items[doc] |= matched
            for x, y in ranges:
                edges = [offsets[doc], text.starts[a + x], text.ends[a + y - 1]]
                before, inside = (int(np.count_nonzero(text.low[p:q] & 0xC0 != 0x80)) for p, q in pairwise(edges))
                hits[doc].append({"word": int(a + x - text.bounds[doc]), "words": y - x, "start": before, "end": before + inside})
        hit = pa.struct([(name, pa.int64()) for name in ("word", "words", "start", "end")])
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(text.bounds), pa.int64()), pa.array(hits, pa.list_(hit)),
             pa.array([sorted(x) for x in items], pa.list_(pa.string()))], ["n_words", "hits", "items"])

    return text_function(run, FOUND)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add the column ``passages``: what each text shares with the items of ``benchmark``
    (``item_id``, ``text``).

    Texts and items are lower-cased and cut into words of ASCII letters, digits and all
    non-ASCII characters. A window is ``window`` consecutive words of an item; an item of
    fewer words is one window, one without words is none. ``n_words`` counts the text's words,
    ``n_hit`` those inside any occurrence of a window, ``items`` lists the items with occurring
    windows (sorted as strings; a null id is an empty string) and ``hits`` the merged stretches.
    A null or empty text has no words. Repeated rows and other columns stay as they are; an
    existing column ``passages`` is replaced.
    """
    whole = F.col(text).cast("string")
    for block, items in enumerate(_blocks(benchmark, block_bytes)):
        found = _matcher(docs.sparkSession, items, window)(whole)
        docs = docs.withColumn("passages" if not block else "_more", found)
        if block:
            both, more = F.col("passages"), F.col("_more")
            docs = docs.withColumn("passages", F.struct(
                both.n_words.alias("n_words"), F.array_sort(F.concat(both.hits, more.hits)).alias("hits"),
                F.array_sort(F.array_union(both["items"], more["items"])).alias("items"))).drop("_more")
            docs = checkpointed(docs)
    n_hit = F.aggregate("passages.hits", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")), lambda s, h: F.struct(
        (s.n + F.greatest(F.lit(0), h.word + h.words - F.greatest(s.upto, h.word))).alias("n"),
        F.greatest(s.upto, h.word + h.words).alias("upto"))).n
    return docs.withColumn("passages", F.col("passages").withField("n_hit", n_hit))


def contaminated(min_share: float = MIN_SHARE) -> Column:
    """Whether passages hold at least ``min_share`` of a text's words (and one word at all)."""
    found = F.col("passages")
    return (found.n_hit > 0) & (found.n_hit >= min_share * found.n_words)


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", min_share: float = MIN_SHARE,
                  cut_words: int | None = None) -> DataFrame:
    """Remove contaminated documents, and from the others, if ``cut_words`` is given, each
    stretch of at least so many words that lies inside passages. All other texts stay as they are."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text).cast("string").alias("text"))
    rows = find_passages(rows, benchmark).where(~contaminated(min_share))
    if cut_words is not None:
        cut = without(F.col("text"), F.filter("passages.hits", lambda h: h.words >= cut_words))
        rows = rows.withColumn("doc", F.col("doc").withField(text, cut))
    return rows.select("doc.*")


def without(text: Column, spans: Column) -> Column:
    """``text`` without the code points of disjoint, ordered spans."""
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda h: h.end))
    starts = F.concat(F.transform(spans, lambda h: h.start), F.array(F.length(text).cast("long")))
    pieces = F.zip_with(ends, starts, lambda a, b: F.substring(text, a.cast("int") + 1, (b - a).cast("int")))
    return F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(text)
