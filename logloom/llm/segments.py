"""Results for stretches of text that occur again and again, computed once for each distinct stretch."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers


class Remembered:
    """``make`` maps distinct strings to their results, of the type ``returns``. Once more than ``size`` are held, only
    those that several calls needed are kept."""

    def __init__(self, make: Callable[[pa.Array], pa.Array], returns: pa.DataType, size: int):
        self.make, self.size = make, size
        self.strings, self.results, self.calls = pa.array([], pa.large_string()), pa.array([], returns), np.zeros(0, np.int64)

    def __call__(self, strings: pa.Array) -> pa.Array:
        """The result of each string."""
        coded = strings.dictionary_encode()
        if len(self.strings) > self.size:
            kept = pa.array(self.calls > max(1, np.partition(self.calls, -self.size // 2)[-self.size // 2]))
            self.strings, self.results, self.calls = self.strings.filter(kept), self.results.filter(kept), self.calls[kept] // 2
        # A hash table of the few strings of this call is much faster to build than one of all that are held.
        found = pc.index_in(self.strings, value_set=coded.dictionary)
        held = np.flatnonzero(found.is_valid())
        at = np.full(len(coded.dictionary), -1)
        at[found.drop_null().to_numpy()] = held
        unknown = at < 0
        if unknown.any():
            new = coded.dictionary.filter(pa.array(unknown))
            at[unknown] = len(self.strings) + np.arange(len(new))
            self.strings, self.results = pa.concat_arrays([self.strings, new]), pa.concat_arrays([self.results, self.make(new).cast(self.results.type)])
            self.calls = np.r_[self.calls, np.zeros(len(new), np.int64)]
        self.calls[at] += 1
        return self.results.take(pa.array(at[coded.indices.to_numpy()]))


def stretches(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """UTF-8 bytes cut at ``starts``."""
    bounds = np.r_[starts, len(data)].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def flat(lists: list[list[int]], kind: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists in a row, and the n + 1 bounds between the lists."""
    bounds = np.cumsum([0, *map(len, lists)])
    return np.fromiter(chain.from_iterable(lists), kind, int(bounds[-1])), bounds


class ManyStrings:
    """Encodes many short strings as a few long texts with a special token between them, which takes a
    fraction of the time of a text for each string. ``plain`` reads special tokens inside strings as ordinary text."""

    TOGETHER = 100

    def __init__(self, tokenizer: tokenizers.Tokenizer, plain: bool):
        # Spark runs a task on each core, so the library should not start threads for every core in each of them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.plain = tokenizer, plain
        self.special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
        if not self.special:
            raise ValueError("needs a tokenizer with a special token")
        self.mark, self.mark_id = next(iter(self.special.items()))

    def __call__(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all strings in a row, and the n + 1 bounds between the strings."""
        everything = "\n".join(strings)
        marks = [mark for mark in self.special if mark in everything]
        alone = [i for i, s in enumerate(strings) if any(mark in s for mark in marks)] if marks else []
        joined = strings.copy()
        for i in alone:
            joined[i] = ""
        texts = [self.mark.join([*joined[i:i + self.TOGETHER], ""]) for i in range(0, len(joined), self.TOGETHER)]
        self.tokenizer.encode_special_tokens = False
        ids = flat([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])[0]
        ends = np.flatnonzero(ids == self.mark_id)
        ids, bounds = np.delete(ids, ends), np.r_[0, ends - np.arange(len(ends))]
        if alone:
            self.tokenizer.encode_special_tokens = self.plain
            own = [e.ids for e in self.tokenizer.encode_batch([strings[i] for i in alone], add_special_tokens=False)]
            sizes = np.zeros(len(strings), np.int64)
            sizes[alone] = [len(x) for x in own]
            ids, bounds = np.insert(ids, np.repeat(bounds[alone], sizes[alone]), flat(own)[0]), bounds + np.r_[0, np.cumsum(sizes)]
        return ids, bounds
