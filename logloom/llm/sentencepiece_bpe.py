"""Encode and decode texts with a merge-type SentencePiece vocabulary."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.llm.segments import Remembered, flat, stretches
from logloom.llm.words import text_bytes, text_function

SPACE = "▁"
#: Distinct segments whose ids a Python worker remembers, and bytes of text whose segments it looks up at once.
REMEMBERED, LOOKUP_BYTES = 200_000, 1_000_000
#: Segments of up to so many characters are merged together.
SHORT = 40
#: The rank of a pair that forms no piece, and bits for the number of a symbol.
NEVER, BITS = 1 << 30, 22


class PieceVocabulary:
    """Pieces and scores of a merge-type model without text normalisation.

    An agenda holds the adjacent symbol pairs that form a piece. The pair with the best score merges first, the
    leftmost of equals; its new neighbours join the agenda. ``merge_short`` runs the agendas of many segments
    in step, one merge of each at a time; ``encode_segment`` has one for a long segment.
    """

    def __init__(self, model_proto: bytes):
        self.library = model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.ids, self.scores, self.bytes = {}, {}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece] = i
                self.scores[piece] = model.get_score(i)
        if len(self.bytes) != 256 or any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("needs a vocabulary with byte fallback whose pieces never end one word and begin the next")
        self.known = Remembered(self._encode_new, pa.large_list(pa.int32()), REMEMBERED)
        self._number_symbols()
        plain = [bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                 else piece.replace(SPACE, " ").encode() for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
        self.pieces = pa.array(plain, pa.large_binary())

    def encode_segment(self, text: str) -> list[int]:
        """The ids of a stretch of text that no piece leaves."""
        symbols: list[str | None] = list(text)
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        scores = self.scores
        agenda = [(-scores[pair], i, pair) for i, pair in enumerate(map(str.__add__, text, text[1:])) if pair in scores]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            left = symbols[i]
            if left is None or len(left) >= len(pair) or (j := after[i]) == len(text) or left + symbols[j] != pair:
                continue  # one of the two has merged with another symbol since
            symbols[i], symbols[j] = pair, None
            after[i] = k = after[j]
            if k < len(text):
                before[k] = i
                if (new := pair + symbols[k]) in scores:
                    heappush(agenda, (-scores[new], i, new))
            if (k := before[i]) >= 0 and (new := symbols[k] + pair) in scores:
                heappush(agenda, (-scores[new], k, new))
        ids: list[int] = []
        for symbol in symbols:
            if symbol is not None:
                found = self.ids.get(symbol)
                ids += [found] if found is not None else [self.bytes[b] for b in symbol.encode()]
        return ids

    def _number_symbols(self) -> None:
        """Number all pieces and their characters, and list for each pair of symbols that forms a piece its rank by score."""
        self.symbols = {s: i for i, s in enumerate(dict.fromkeys([*self.scores, *(c for piece in self.scores for c in piece)]))}
        ranks = {score: i for i, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        pairs = sorted((self.symbols[piece[:i]] << BITS | self.symbols[piece[i:]], ranks[score], self.symbols[piece])
                       for piece, score in self.scores.items() for i in range(1, len(piece)) if piece[:i] in self.symbols and piece[i:] in self.symbols)
        self.pairs, self.ranks, self.merged = np.array([*pairs, (1 << 62, NEVER, 0)], np.int64).T.copy()
        self.names = list(self.symbols)

    def _ids_of(self, symbol: str) -> list[int]:
        found = self.ids.get(symbol)
        return [found] if found is not None else [self.bytes[b] for b in symbol.encode()]

    def merge_short(self, segments: list[str]) -> pa.Array:
        """The ids of many segments, none of them empty."""
        letters, at = np.unique(np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32), return_inverse=True)
        other = len(self.symbols)  # characters of no piece follow the symbols
        symbols = np.array([self.symbols.get(chr(c), other + c) for c in letters.tolist()], np.int64)[at]
        owner = np.repeat(np.arange(len(segments)), [len(s) for s in segments])

        def pair(i: np.ndarray) -> np.ndarray:
            """Where the pairs of the symbols at ``i`` and after them stand in the list; its end stands for no pair."""
            after = np.minimum(i + 1, len(symbols) - 1)
            code = symbols[i] << BITS | symbols[after]
            found = np.searchsorted(self.pairs, code)
            return np.where((self.pairs[found] == code) & (owner[i] == owner[after]) & (after > i), found, len(self.pairs) - 1)

        pairs = pair(np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(self.ranks[pairs] << 32 | np.arange(len(symbols)), starts)
            chosen = best[best >> 32 < NEVER] & 0xFFFFFFFF
            if not len(chosen):
                break
            symbols[chosen] = self.merged[pairs[chosen]]
            kept = np.ones(len(symbols), bool)
            kept[chosen + 1] = False
            symbols, owner, pairs = symbols[kept], owner[kept], pairs[kept]
            chosen -= np.arange(len(chosen))
            changed = np.r_[chosen, chosen[chosen > 0] - 1]
            pairs[changed] = pair(changed)
        kinds, at = np.unique(symbols, return_inverse=True)
        ids = pa.array([self._ids_of(self.names[k] if k < other else chr(k - other)) for k in kinds.tolist()], pa.large_list(pa.int32())).take(pa.array(at))
        return pa.LargeListArray.from_arrays(np.asarray(ids.offsets)[np.searchsorted(owner, np.arange(len(segments) + 1))], ids.flatten())

    def _encode_new(self, segments: pa.Array) -> pa.Array:
        """The ids of distinct segments, compared with the library's in one call. It puts the first space before
        each text by itself."""
        strings = segments.to_pylist()
        marked = [s.replace(" ", SPACE) for s in strings]
        ids = self.merge_short([s if len(s) <= SHORT else SPACE for s in marked])
        if long := [i for i, s in enumerate(marked) if len(s) > SHORT]:
            order = np.arange(len(marked))
            order[long] = len(marked) + np.arange(len(long))
            ids = pa.concat_arrays([ids, pa.array([self.encode_segment(marked[i]) for i in long], ids.type)]).take(pa.array(order))
        theirs = self.library.encode([s[1:] for s in strings], num_threads=1)
        alone = [i for i, s in enumerate(strings) if s == " "]  # for the library an empty text
        for i in alone:
            theirs[i] = ids[i].as_py()
        flat_ids, bounds = flat(theirs)
        if not (np.array_equal(flat_ids, ids.flatten().to_numpy()) and np.array_equal(np.diff(bounds), pc.list_value_length(ids).to_numpy())):
            raise ValueError(f"ids differ from the library's for {next(s for s, own, other in zip(strings, ids.to_pylist(), theirs) if own != other)!r}")
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of whole texts. They are cut before each run of spaces, which no piece crosses,
        so that each distinct segment is encoded once."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
        data, at = text_bytes(texts)
        space = data == 0x20
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[at[:-1][at[:-1] < len(data)]] = True
        starts = np.flatnonzero(first)
        ids = self.known(stretches(data, starts))
        ends = np.asarray(ids.offsets)[np.searchsorted(starts, at)] if len(starts) else np.zeros(len(at), np.int64)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.flatten())

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts of id lists. Bytes that form no character become U+FFFD."""
        flat = self.pieces.take(ids.flatten())
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.asarray(np.frombuffer(flat.buffers()[1], np.int64))[np.r_[0, np.cumsum(lengths)]] if len(flat) else np.zeros(len(ids) + 1, np.int64)
        data = memoryview(flat.buffers()[2]) if len(flat) else b""
        texts = [bytes(data[a:b]).decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
        return pa.array([t.removeprefix(" ") for t in texts], pa.string())


@lru_cache(1)
def vocabulary(model_proto: bytes) -> PieceVocabulary:
    return PieceVocabulary(model_proto)


def encoder(model_file: str) -> Callable[[Column], Column]:
    """A column function from texts to ids, as the sentencepiece library encodes them without
    begin and end ids. ``model_file`` is read here, so executors need no copy. Null and empty
    texts have no ids."""
    model = _read(model_file)
    return text_function(lambda texts: vocabulary(model).encode(texts), "array<int>", LOOKUP_BYTES)


def decoder(model_file: str) -> Callable[[Column], Column]:
    """A column function from id arrays back to texts; null becomes an empty text."""
    model = _read(model_file)

    @F.arrow_udf("string")
    def run(ids: pa.Array) -> pa.Array:
        return vocabulary(model).decode(ids)

    return run.asNondeterministic()


def round_trip(model_file: str) -> Callable[[Column], Column]:
    """A column function from texts to their ``ids`` and the text that these decode to, ``decoded``, as
    :func:`encoder` and :func:`decoder` give them. One Python worker does both, so that the vocabulary is held
    once and a slice of text is decoded before the next is encoded."""
    model = _read(model_file)

    def run(texts: pa.Array) -> pa.Array:
        ids = vocabulary(model).encode(texts)
        return pa.StructArray.from_arrays([ids, vocabulary(model).decode(ids)], ["ids", "decoded"])

    return text_function(run, "struct<ids:array<int>,decoded:string>", LOOKUP_BYTES)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
