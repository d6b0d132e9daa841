"""Log-probabilities of texts under a smoothed n-gram model, walked as a weighted backoff automaton.

A state is a context of up to ``ORDER - 1`` words that training has seen. Its arcs are the n-grams that
follow it; its failure arc leads to the context one word shorter and costs the state's failure weight.
All n-grams of the training texts have arcs, however rare they are, so the automaton grows with the
corpus and no machine holds all of it. Texts are handled in chunks of bounded size, and each chunk
fetches the counts of just the arcs that it may pass. A text longer than a slice is spread over several
pieces, each led by the last words of the one before, and the pieces' scores are added up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.words import SLICE_BYTES, WHITE_SPACE, hash_words, mix, slices, split_words, text_bytes, word_table
from logloom.session import checkpointed

ORDER = 3
#: Stands for the end of a text, counted as a token.
END = np.uint64(0)
CHUNK_TOKENS = 400_000
#: N-grams of each order are dealt by their hash to at least so many buckets, and to more once these would hold
#: more than ``BUCKET_TOKENS`` tokens each. A common context has its arcs in all of them.
BUCKETS, BUCKET_TOKENS = 256, 1_000_000
#: The hash of an n-gram has so many bits more than it takes to number all n-grams: at any size of the
#: corpus about one n-gram in a million shares its hash. Single words keep all 64 bits.
SPARE_BITS = 20
#: Tokens that one walk through the automaton scores; longer texts are walked from several places at once.
WALK_TOKENS = 512
WORDS = word_table(WHITE_SPACE)
SPACE = re.compile(b"[" + re.escape(WHITE_SPACE) + b"]")
ONE = np.uint64(1)
END_KEY = mix(np.array([END + ONE]))[0]


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's words and one end, and the token bounds of the texts."""
    words = split_words(texts, WORDS)
    return np.insert(hash_words(words), words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def token_pieces(texts: pa.Array, order: int, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Tokens of about ``size`` bytes of text at a time: the first text's place, the tokens, how many each
    text has, and how many of them only lead in because an earlier piece of the text ended with them."""
    at = 0
    for part in slices(texts, size):
        data, _ = text_bytes(part)
        if len(data) <= size:
            tokens, bounds = token_hashes(part)
            yield at, tokens, np.diff(bounds), 0
        else:
            lead, start = np.zeros(0, np.uint64), 0
            while start < len(data):
                gap = SPACE.search(data, start + size)
                end = gap.start() if gap else len(data)
                tokens, _ = token_hashes(pa.array([data[start:end].tobytes()], pa.large_binary()))
                tokens = np.r_[lead, tokens if end == len(data) else tokens[:-1]]
                yield at, tokens, np.array([len(tokens)]), len(lead)
                lead, start = tokens[max(len(tokens) - order + 1, 0):], end
        at += len(part)


def packed(values: np.ndarray) -> bytes:
    """Whole numbers below 2**64, compressed by the places of their bytes."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], decompressed_size=8 * size, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, size).T.copy().view("<u8").reshape(size)


def _steps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=np.uint64(0))


def packed_hashes(ascending: np.ndarray, unit: int) -> bytes:
    """Ascending multiples of ``2**unit`` as their steps: the low bits as they are, the few high ones compressed."""
    steps = _steps(ascending) >> np.uint64(unit)
    low = max(int(steps.mean()).bit_length() - 1, 0)
    bits = np.unpackbits(steps.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :low]
    return bytes([unit, low]) + len(steps).to_bytes(8, "little") + np.packbits(bits).tobytes() + packed(steps >> np.uint64(low))


def unpacked_hashes(data: bytes) -> np.ndarray:
    unit, low, size = data[0], data[1], int.from_bytes(data[2:10], "little")
    end, bits = 10 + -(-size * low // 8), np.zeros((size, 64), np.uint8)
    bits[:, :low] = np.unpackbits(np.frombuffer(data[10:end], np.uint8), count=size * low).reshape(size, low)
    steps = np.packbits(bits, axis=1, bitorder="little").view("<u8").reshape(size) | unpacked(data[end:]) << np.uint64(low)
    return np.cumsum(steps << np.uint64(unit), dtype=np.uint64)


class Chunk:
    """The tokens of some texts and the n-grams that end at each of them."""

    def __init__(self, row: dict, order: int, bits: int):
        self.sizes, self.leads = (unpacked(row[name]).astype(np.int64) for name in ("sizes", "leads"))
        self.starts = np.cumsum(self.sizes) - self.sizes
        tokens = np.cumsum(unpacked(row["words"]), dtype=np.uint64)[unpacked(row["codes"]).astype(np.int64)]
        place = np.arange(len(tokens)) - np.repeat(self.starts, self.sizes)
        #: Tokens that count here, not in an earlier piece of their text, and those of training texts.
        self.scored = place >= np.repeat(self.leads, self.sizes)
        self.learnt = self.scored & np.repeat(unpacked(row["learnt"]) > 0, self.sizes)
        #: Where n-grams of each order end: not before the n-th token of a text.
        self.ends = [np.flatnonzero(place >= n) for n in range(order)]
        words = grams = mix(tokens + ONE)
        #: Hashes of the distinct n-grams of each order. Beyond single words they are multiples of ``2**unit``,
        #: odd ones for n-grams that end their text.
        self.unit, self.keys, self.grams = 64 - bits, [], []
        for n, ends in enumerate(self.ends):
            keys = words
            if n:
                grams = mix(np.r_[END, grams[:-1]] * np.uint64(3) + words)
                keys = grams[ends] >> np.uint64(self.unit + 1) << ONE | (tokens[ends] == END)
                keys <<= np.uint64(self.unit)
            keys, at = np.unique(keys, return_inverse=True)
            #: The n-grams by order, as places among the distinct ones of all orders.
            self.grams.append(at + sum(map(len, self.keys)))
            self.keys.append(keys)

    def own_counts(self) -> np.ndarray:
        """How often each n-gram occurs in the training texts of the chunk."""
        return sum(np.bincount(grams, self.learnt[ends], sum(map(len, self.keys))) for grams, ends in zip(self.grams, self.ends)).astype(np.uint64)

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each order from 2: where its n-grams end, the n-grams, their contexts (without the last
        word) and their shorter forms (without the first)."""
        for n in range(1, len(self.ends)):
            before = np.zeros(len(self.scored), np.int64)
            before[self.ends[n - 1]] = self.grams[n - 1]
            yield self.ends[n], self.grams[n], before[self.ends[n] - 1], before[self.ends[n]]

    def text_sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(self.scored, values, 0), self.starts)


class Automaton:
    """The part of the model that a chunk may pass. States and arcs are places among the chunk's distinct
    n-grams. A state of length n that training has seen c times fails with the weight ``thetas[n] / (c + thetas[n])``."""

    def __init__(self, chunk: Chunk, counts: np.ndarray, total: float, thetas: list[float]):
        weight = lambda n, states: thetas[n] / (counts[states] + thetas[n])
        self.root = root = len(counts)
        words = chunk.grams[0]
        p = (counts + 1) / total
        self.fail, self.fail_score = np.full(root + 1, root), np.zeros(root + 1)
        self.target = np.where(counts > 0, np.arange(root), root)
        arcs, reached = [root * (root + 1) + words], [words]
        self.fail_score[words] = np.log10(weight(1, words)) if len(thetas) > 1 else 0
        for n, (ends, grams, states, shorter) in enumerate(chunk.links(), 1):
            seen = counts[grams] > 0
            ends, grams, states, shorter = ends[seen], grams[seen], states[seen], shorter[seen]
            failing = weight(n, states)
            p[grams] = (1 - failing) * counts[grams] / counts[states] + failing * p[shorter]
            arcs.append(states * (root + 1) + words[ends])
            reached.append(grams)
            if n + 1 < len(thetas):
                self.fail[grams], self.fail_score[grams] = shorter, np.log10(weight(n + 1, grams))
            else:
                self.target[grams] = shorter
        if len(thetas) == 1:
            self.target[:] = root
        self.arcs, first = np.unique(np.concatenate(arcs), return_index=True)
        self.reached, self.score = np.concatenate(reached)[first], np.log10(p)

    def step(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word in each state: the next states and the log10 probabilities of the words."""
        following, scores, waiting = np.empty_like(states), np.zeros(len(states)), np.arange(len(states))
        while len(waiting):
            wanted = states * (self.root + 1) + words
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[arc] == wanted
            grams, done = self.reached[arc[found]], waiting[found]
            scores[done] += self.score[grams]
            following[done] = self.target[grams]
            waiting, states, words = waiting[~found], states[~found], words[~found]
            scores[waiting] += self.fail_score[states]
            states = self.fail[states]
        return following, scores

    def scores(self, chunk: Chunk, order: int) -> np.ndarray:
        """The log10 probability of each text. All texts are read at once, one word of each at a time.

        A long text is entered at several places, each time ``order - 1`` words early: after these the state is
        the same as if the text had been read from its start.
        """
        walks = -(-chunk.sizes // WALK_TOKENS)
        text = np.repeat(np.arange(len(walks)), walks)
        begin, end = chunk.starts[text], (chunk.starts + chunk.sizes)[text]
        first = begin + WALK_TOKENS * (np.arange(len(text)) - np.repeat(np.cumsum(walks) - walks, walks))
        end, enter = np.minimum(first + WALK_TOKENS, end), np.maximum(first - order + 1, begin)
        first = np.maximum(first, begin + chunk.leads[text])
        longest = np.argsort(enter - end, kind="stable")
        text, first, enter, length = text[longest], first[longest], enter[longest], (end - enter)[longest]
        states, sums = np.full(len(text), self.root), np.zeros(len(text))
        for k in range(int(length[0])):
            reading = int(np.searchsorted(-length, -k))
            at = enter[:reading] + k
            states, scores = self.step(states[:reading], chunk.grams[0][at])
            sums[:reading] += np.where(at >= first[:reading], scores, 0)
        return np.bincount(text, sums, len(walks))


PACKED = ("learnt", "sizes", "leads", "numbers", "words", "codes")


def _chunks(docs: DataFrame, key: str, order: int) -> DataFrame:
    """The texts' tokens in chunks: a table of distinct words and a number into it for each token."""
    kind = docs.schema[key].dataType.simpleString()

    def whole(chunk: int, parts: list[tuple]) -> pa.RecordBatch:
        ids, learnt, sizes, leads, numbers, tokens = zip(*parts)
        words, codes = np.unique(np.concatenate(tokens), return_inverse=True)
        learnt, sizes, leads, numbers = (np.concatenate(x) for x in (learnt, sizes, leads, numbers))
        ids, own = pa.concat_arrays(ids), sizes - leads
        columns = (learnt, sizes, leads, numbers, _steps(words), codes)
        return pa.RecordBatch.from_pydict({
            "chunk": pa.array([chunk]), "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            "n_tokens": pa.array([int(own.sum())]), "n_learnt": pa.array([int(own[learnt].sum())]),
            **{name: pa.array([packed(x)]) for name, x in zip(PACKED, columns)}})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, parts, held, read = TaskContext.get().partitionId() << 32, [], 0, 0
        number = chunk
        for batch in batches:
            for at, tokens, sizes, lead in token_pieces(batch.column(2), order):
                ids, learnt = (batch.column(k).slice(at, len(sizes)) for k in (0, 1))
                numbers = number + read + at + np.arange(len(sizes))
                parts.append((ids, learnt.to_numpy(zero_copy_only=False).astype(bool), sizes, np.full(len(sizes), lead), numbers, tokens))
                held += len(tokens)
                if held >= CHUNK_TOKENS:
                    yield whole(chunk, parts)
                    chunk, parts, held = chunk + 1, [], 0
            read += len(batch)
        if parts:
            yield whole(chunk, parts)

    return docs.mapInArrow(run, f"chunk long, ids array<{kind}>, n_tokens long, n_learnt long, " + ", ".join(f"{name} binary" for name in PACKED))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, so that a worker holds one chunk."""
    for batch in batches:
        for k in range(len(batch)):
            yield batch.slice(k, 1).to_pylist()[0]


def _counts(chunks: DataFrame, buckets: int, order: int, bits: int) -> DataFrame:
    """For each chunk, order and bucket, how often the chunk's n-grams there occur in all training texts.

    A bucket is a range of hashes, and counts stand in the order of the hashes. ``found`` describes all
    n-grams of a bucket once: how many that do not end a text occur 2**class times or more, but less than
    twice as often, and how often in all. Class -1 has the number of n-grams seen once and of all n-grams.
    """
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row, order, bits)
            counts = np.split(chunk.own_counts(), np.cumsum([len(keys) for keys in chunk.keys])[:-1])
            for n, keys in enumerate(chunk.keys):
                at = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                full = [(b, slice(*ends)) for b, ends in enumerate(pairwise(at)) if ends[0] < ends[1]]
                yield pa.RecordBatch.from_pydict({
                    "n": pa.array([n] * len(full), pa.int64()), "bucket": pa.array([b for b, _ in full], pa.int64()),
                    "chunk": pa.array([row["chunk"]] * len(full), pa.int64()),
                    "grams": pa.array([packed_hashes(keys[part], chunk.unit if n else 0) for _, part in full], pa.binary()),
                    "counts": pa.array([packed(counts[n][part]) for _, part in full], pa.binary())})

    def summed(table: pa.Table) -> pa.Table:
        keys, n = [unpacked_hashes(x.as_py()) for x in table["grams"]], table["n"][0].as_py()
        every, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, np.concatenate([unpacked(x.as_py()) for x in table["counts"]])).astype(np.int64)
        states = totals[(totals > 0) & ((every >> np.uint64(64 - bits) & ONE == 0) if n else (every != END_KEY))]
        classes = np.log2(states).astype(np.int64)
        sizes, tokens = np.bincount(classes), np.bincount(classes, states)
        found = [{"class": -1, "states": int((totals == 1).sum()), "tokens": int((totals > 0).sum())}]
        found += [{"class": k, "states": int(sizes[k]), "tokens": int(tokens[k])} for k in np.flatnonzero(sizes).tolist()]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("class", "states", "tokens")]))
        parts = np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"chunk": table["chunk"], "n": table["n"], "bucket": table["bucket"], "found": pa.array([found] + [None] * (len(keys) - 1), kind),
                         "counts": pa.array([packed(part) for part in parts])})

    return (chunks.select("chunk", "learnt", "sizes", "leads", "words", "codes").mapInArrow(asked, "n long, bucket long, chunk long, grams binary, counts binary")
            .groupBy("n", "bucket").applyInArrow(summed, "chunk long, n long, bucket long, found array<struct<class: long, states: long, tokens: long>>, counts binary"))


def _theta(states: dict[int, tuple[int, int]], new: int) -> float:
    """The theta with which states, given as numbers of states and tokens by class, fail ``new`` times in
    all if each training token is read by a model of all the others."""
    low, high = 1e-3, 1e6
    for _ in range(60):
        theta = (low * high) ** 0.5
        failures = sum(tokens * theta / (theta + tokens / size - 1) for k, (size, tokens) in states.items() if k > 0)
        low, high = (theta, high) if failures < new else (low, theta)
    return theta


def _fit(counts: DataFrame, order: int) -> tuple[int, list[float]]:
    """The number of distinct training words and the theta of each length of states, from all n-grams."""
    found = [{} for _ in range(order)]
    rows = counts.select("n", F.inline("found")).groupBy("n", "class").agg(F.sum("states").alias("states"), F.sum("tokens").alias("tokens"))
    for r in rows.collect():
        found[r["n"]][r["class"]] = r["states"], r["tokens"]
    once = lambda n, k: found[n].get(k, (0, 0))[0]
    # What follows a state seen once is an n-gram seen once, and says nothing about other states.
    return found[0].get(-1, (0, 0))[1], [0.0] + [_theta({k: x for k, x in found[n - 1].items() if k > 0}, once(n, -1) - once(n - 1, 0)) for n in range(1, order)]


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """Score every text with a model of the rows for which ``training`` holds.

    Tokens are the lower-cased (A-Z) words between white space and one end for each text. Returns
    ``key``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-one unigrams) and ``score``, both as log10 probabilities of the whole text. Null and empty
    texts are one end token. Repeated rows and null keys are scored one by one. Texts of any length are
    read whole. Without training rows every token has the probability one.

    In a state that training has seen, a token has its share of the arcs' counts and its probability in
    the next shorter state, mixed by the failure weight (Dirichlet smoothing, fitted by leaving one token
    out at a time). In other states it has the latter alone.
    """
    learnt = F.coalesce(training, F.lit(False))
    chunks = checkpointed(_chunks(docs.select(F.col(key), learnt.alias("learnt"), F.col(text).cast("string").alias("text")), key, order))
    every, tokens = chunks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_learnt"), F.lit(0))).first()
    bits = min((order * every).bit_length() + SPARE_BITS, 64)
    counts = checkpointed(_counts(chunks, max(BUCKETS, every // BUCKET_TOKENS), order, bits))
    words, thetas = _fit(counts, order)
    total = tokens + words + 1.0

    def run(table: pa.Table, counts: pa.Table) -> pa.Table:
        chunk = Chunk(table.drop_columns("ids").to_pylist()[0], order, bits)
        counts = counts.sort_by([("n", "ascending"), ("bucket", "ascending")])["counts"]
        counts = np.concatenate([unpacked(x.as_py()) for x in counts]).astype(np.int64)
        words = counts[chunk.grams[0]]
        return pa.table({
            "number": pa.array(unpacked(table["numbers"][0].as_py()).astype(np.int64)), "key": table["ids"].combine_chunks().flatten(),
            "n_tokens": pa.array(chunk.sizes - chunk.leads), "n_known": pa.array(chunk.text_sums((words > 0).astype(np.int64))),
            "base_score": pa.array(chunk.text_sums(np.log10((words + 1) / total))),
            "score": pa.array(Automaton(chunk, counts, total, thetas).scores(chunk, order))})

    kind = docs.schema[key].dataType.simpleString()
    pieces = (chunks.drop("n_tokens", "n_learnt").groupBy("chunk").cogroup(counts.drop("found").groupBy("chunk"))
              .applyInArrow(run, f"number long, key {kind}, n_tokens long, n_known long, base_score double, score double"))
    sums = {name: F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score", "score")}
    return (pieces.groupBy("number", F.col("key").alias(key)).agg(*sums.values())
            .select(key, "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"))
