"""Vectorised word splitting and hashing of whole Arrow text columns.

Texts are handled as UTF-8 bytes. Every separator used in this package is an ASCII
character, so a byte table decides which bytes belong to words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: A-Z to a-z, every other byte as it is.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Bytes of text that are handled at once, which bounds the memory of temporary arrays.
SLICE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Lower-cased bytes of all texts; word i is ``low[starts[i]:ends[i]]``; text k has the
    words ``bounds[k]`` to ``bounds[k + 1]``."""

    low: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def word(self, i: int) -> bytes:
        return self.low[self.starts[i]:self.ends[i]].tobytes()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, one text after the other, and the n + 1 text bounds.
    A null counts as an empty text. Large binary columns without nulls are read as they are."""
    if not pa.types.is_large_binary(texts.type):
        texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a string column so that each part holds about ``size`` bytes, or one longer text."""
    _, at = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(at, at[start] + size, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield texts.slice(start, end - start)
        start = end


def text_function(run: Callable[[pa.Array], pa.Array], returns: str, size: int = SLICE_BYTES) -> Callable[[Column], Column]:
    """A column function from ``run``, which maps a string array of about ``size`` bytes to one of ``returns``.

    It is marked as nondeterministic only so that Spark never runs it twice for one row.
    """
    @F.arrow_udf(returns)
    def whole(texts: pa.Array) -> pa.Array:
        parts = [run(part) for part in slices(texts, size)]
        whole = pa.concat_arrays(parts or [run(texts)])
        pa.default_memory_pool().release_unused()
        return whole

    return whole.asNondeterministic()


def word_table(separators: bytes) -> np.ndarray:
    """Which of the 256 bytes belong to words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def split_words(texts: pa.Array, table: np.ndarray) -> Words:
    data, at = text_bytes(texts)
    low = LOWER[data]
    inside = table[low]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return Words(low, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at))


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit polynomial hash of each word, the same in every batch and on every machine."""
    out = np.empty(len(words.starts), np.uint64)
    begin = 0
    while begin < len(out):
        origin = words.starts[begin]
        end = max(int(np.searchsorted(words.ends, origin + SLICE_BYTES, "right")), begin + 1)
        starts, ends = words.starts[begin:end] - origin, words.ends[begin:end] - origin
        up, down = _grown(int(ends[-1]) + 1)
        sums = np.zeros(int(ends[-1]) + 1, np.uint64)
        piece = words.low[origin:origin + ends[-1]].astype(np.uint64) + np.uint64(1)
        np.cumsum(piece * up[:len(piece)], out=sums[1:])
        out[begin:end] = mix((sums[ends] - sums[starts]) * down[starts])
        begin = end
    return out
