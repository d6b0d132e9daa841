"""Find credentials in texts with strict patterns and a small character network."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.words import text_function
from logloom.session import checkpointed

#: Kinds of the strict patterns in order, with the length a match needs (of its value, for assignments).
KINDS = ("assign", "access", "hex")
ASSIGNED = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
PATTERNS = {
    "assign": (re.compile(ASSIGNED + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
#: Candidates for the network are runs of characters that keys are written in, of at least 16.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
OTHER = "other"
#: What a text must hold to have a match of each kind, or a candidate. Arrow searches whole columns for
#: these, many times faster than the patterns above read them.
NEEDED = {"assign": f"(?i){ASSIGNED}", "access": "AKIA[A-Z0-9]{16}", "hex": "[0-9a-f]{24}", OTHER: "[A-Za-z0-9+/_=-]{16}"}
#: Characters before, of and after a candidate that the network reads at once. It reads longer
#: candidates in windows that begin ``STEP`` characters apart, so that one holds any key of 32 whole.
BEFORE, OWN, AFTER, STEP = 20, 48, 8, 16
#: Findings that one network learns from in a round, the most networks, and the rounds over all findings.
PART_FINDINGS, MAX_PARTS, ROUNDS = 20_000, 64, 12
#: The share of known secrets that the threshold must let through.
RECALL = 0.98


class Span(NamedTuple):
    start: int
    kind: str
    end: int


#: Start and end, and the same with the surroundings for each window.
Candidate = tuple[int, int, list[tuple[int, int, bytes]]]


def sure_spans(text: str, kinds: Iterable[str] = KINDS) -> list[Span]:
    """Matches of the strict patterns of ``kinds`` that are long enough, by start and then by kind."""
    found = [Span(m.start(), kind, m.end()) for kind, (pattern, least) in ((kind, PATTERNS[kind]) for kind in kinds)
             for m in pattern.finditer(text) if m.end(1) - m.start(1) >= least]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def candidates(text: str) -> list[Candidate]:
    """Start and end of each candidate, and the same with the surroundings for each of its windows.
    Characters outside ASCII read as one."""
    def window(a: int, b: int) -> tuple[int, int, bytes]:
        parts = text[max(0, a - BEFORE):a].rjust(BEFORE, "\0"), text[a:b].ljust(OWN, "\0"), text[b:b + AFTER].ljust(AFTER, "\0")
        return a, b, "".join(parts).encode("ascii", "replace").replace(b"?", b"\x7f")

    return [(a, b, [window(i, min(b, i + OWN)) for i in range(a, max(a, b - OWN + STEP - 1) + 1, STEP)])
            for a, b in (m.span() for m in CANDIDATE.finditer(text))]


def spans_and_candidates(texts: pa.Array) -> Iterator[tuple[list[Span], list[Candidate]]]:
    """The sure spans and the candidates of each text. Patterns run only over texts that hold what they need."""
    texts = texts.fill_null("")
    holds = {kind: pc.match_substring_regex(texts, needed).to_pylist() for kind, needed in NEEDED.items()}
    for k, text in enumerate(texts.to_pylist()):
        yield sure_spans(text, [kind for kind in KINDS if holds[kind][k]]), candidates(text) if holds[OTHER][k] else []


class CharacterNetwork:
    """One layer of character filters, the maximum of each over all places, and a logistic output.

    ``filters[j]`` holds what each character adds to each filter at place ``j`` of its width, so
    a convolution is a sum of table rows.
    """

    def __init__(self, width: int = 5, count: int = 24, seed: int = 3):
        random = np.random.default_rng(seed)
        self.parameters = [random.normal(0, 0.1, (width, 128, count)), np.zeros(count), random.normal(0, 0.3, count), np.zeros(1)]
        self.moments, self.steps = [np.zeros_like(p) for p in self.parameters * 2], 0.0
        self.scale, self.threshold = (1.0, 0.0), 1.0

    def state(self) -> np.ndarray:
        """All that training changes, in one row of numbers."""
        return np.concatenate([*(a.ravel() for a in (*self.parameters, *self.moments)), [self.steps]])

    def restore(self, state: np.ndarray) -> None:
        *parts, steps = np.split(state, np.cumsum([a.size for a in (*self.parameters, *self.moments)]))
        arrays = [part.reshape(a.shape).copy() for part, a in zip(parts, (*self.parameters, *self.moments))]
        self.parameters, self.moments, self.steps = arrays[:len(self.parameters)], arrays[len(self.parameters):], float(steps[0])

    def _forward(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        filters, bias, output, offset = self.parameters
        places = rows.shape[1] - len(filters) + 1
        sums = sum(table[rows[:, j:j + places]] for j, table in enumerate(filters)) + bias
        at = sums.argmax(axis=1)
        best = np.maximum(np.take_along_axis(sums, at[:, None], 1)[:, 0], 0)
        return best @ output + offset, best, at

    def train(self, rows: np.ndarray, labels: np.ndarray, size: int = 64, rate: float = 0.01) -> None:
        """Gradient steps with running moments over shuffled batches, once through all rows."""
        random, half = np.random.default_rng([5, int(self.steps)]), len(self.parameters)
        for batch in np.array_split(random.permutation(len(rows)), -(-len(rows) // size)):
            self.steps += 1
            x = rows[batch].astype(np.intp)
            logits, best, at = self._forward(x)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[batch]) / len(batch)
            back = error[:, None] * self.parameters[2] * (best > 0)
            filters = np.zeros_like(self.parameters[0])
            for j in range(len(filters)):
                np.add.at(filters[j], (np.take_along_axis(x, at + j, 1), np.arange(at.shape[1])), back)
            for p, m, v, slope in zip(self.parameters, self.moments[:half], self.moments[half:], (filters, back.sum(axis=0), best.T @ error, error.sum(keepdims=True))):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                p -= rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(v / (1 - 0.99 ** self.steps)) + 1e-8)

    def calibrate(self, rows: np.ndarray, labels: np.ndarray, recall: float = RECALL) -> None:
        """Fit probabilities to findings that were not trained on; see :meth:`fit_scale`."""
        self.fit_scale(self.logits(rows), labels, np.ones(len(rows)), recall)

    def fit_scale(self, logits: np.ndarray, labels: np.ndarray, counts: np.ndarray, recall: float = RECALL) -> None:
        """Fit probabilities to the outputs for findings that were not trained on, given how many findings have each.
        The threshold lies above 99 of 100 ordinary candidates among them (some may be secrets that no pattern
        knows), and at a half at least, unless it would then miss more secrets than ``recall`` allows."""
        def ranked(label: int, share: float) -> float:
            own = np.flatnonzero(labels == label)
            own = own[np.argsort(p[own])]
            upto = np.cumsum(counts[own])
            return p[own[min(np.searchsorted(upto, int(share * upto[-1]), "right"), len(own) - 1)]]

        (a, b), shares = self.scale, counts / counts.sum()
        for _ in range(500):
            error = (1 / (1 + np.exp(-np.clip(a * logits + b, -30, 30))) - labels) * shares
            a, b = a - 0.05 * (error * logits).sum() - 0.0005 * a, b - 0.05 * error.sum()
        self.scale = (a, b)
        p = self._scaled(logits)
        self.threshold = min(ranked(1, 1 - recall), max(0.5, ranked(0, 0.99)))

    def _scaled(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * logits + self.scale[1], -30, 30)))

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([self._forward(rows[i:i + 512].astype(np.intp))[0] for i in range(0, len(rows), 512)] or [np.zeros(0)])

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return self._scaled(self.logits(rows))


def _rows(windows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, BEFORE + OWN + AFTER)


def findings(docs: DataFrame, text: str = "text") -> DataFrame:
    """Labelled findings: each ``window`` of the candidates and whether a strict pattern confirms it.
    Windows of long candidates that hold only the edge of a secret are left out."""
    def labelled(sure: list[Span], found: list[Candidate]) -> Iterator[dict]:
        for *_, windows in found:
            for a, b, w in windows:
                shared = max((min(s.end, b) - max(s.start, a) for s in sure), default=0)
                if len(windows) == 1 or not 0 < shared < STEP:
                    yield {"window": w, "label": shared > 0}

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([list(labelled(*both)) for both in spans_and_candidates(texts)], pa.list_(pa.struct([("window", pa.binary()), ("label", pa.bool_())])))

    found = text_function(run, "array<struct<window:binary,label:boolean>>")
    return docs.select(found(F.col(text).cast("string")).alias("f")).select(F.inline("f"))


def _shown(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Rows and labels of some findings. Each secret is also shown in the surroundings of an ordinary candidate,
    every other one in capitals, so that the network learns what keys look like and not only their keywords."""
    windows, labels = batch.column(0).to_pylist(), batch.column(1).to_pylist()
    secrets, plain = ([w for w, label in zip(windows, labels) if label == kind] for kind in (True, False))
    moved = []
    for i, own in enumerate(s[BEFORE:BEFORE + OWN] for s in secrets if plain):
        p = plain[i % len(plain)]
        moved.append(p[:BEFORE] + (own.upper() if i % 2 else own) + p[BEFORE + OWN:])
    return _rows([*secrets, *moved, *plain]), np.r_[np.ones(len(secrets) + len(moved)), np.zeros(len(plain))]


def _learn(network: CharacterNetwork, findings: DataFrame) -> None:
    """One round over all findings: the network is trained on each part by itself, and the results are averaged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in (b for b in batches if len(b)):
            network.train(*_shown(batch))
            seen += len(batch)
        if seen:
            yield pa.RecordBatch.from_pydict({"seen": pa.array([seen]), "state": pa.array([network.state().tobytes()], pa.binary())})

    parts = sorted((r.seen, bytes(r.state)) for r in findings.groupBy("part").applyInArrow(run, "seen long, state binary").collect())
    network.restore(np.average([np.frombuffer(state) for _, state in parts], axis=0, weights=[seen for seen, _ in parts]))


def _outputs(network: CharacterNetwork, findings: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The network's outputs for all findings to two places, with labels and how many findings have each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, labels in (_shown(b) for b in batches if len(b)):
            yield pa.RecordBatch.from_pydict({"output": np.round(np.clip(network.logits(rows), -100, 100), 2), "label": labels})

    counted = findings.groupBy("part").applyInArrow(run, "output double, label double").groupBy("output", "label").count().orderBy("output", "label").collect()
    return tuple(np.array(counted, float).T)


def train_network(labelled: DataFrame) -> CharacterNetwork | None:
    """A network trained on all distinct findings, or None if either label has fewer than eight.

    A fourth of them is kept for calibration. Findings of a rare label are repeated until there is one for
    four of the other. Their number alone decides into how many parts they are dealt, so the driver averages
    the same few networks however many partitions there are.
    """
    labelled = checkpointed(labelled.distinct().withColumn("place", F.xxhash64("window")))
    found = {r.label: r for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("place", 0.25).alias("kept")).collect()}
    if len(found) < 2 or min(r.n for r in found.values()) < 8:
        return None
    by_label = lambda value: F.when(F.col("label"), F.lit(value(True))).otherwise(F.lit(value(False)))
    repeats = {label: max(1, found[not label].n // (4 * found[label].n)) for label in found}
    parts = min(MAX_PARTS, -(-sum(found[label].n * repeats[label] for label in found) // PART_FINDINGS))
    dealt = (labelled.withColumn("kept", F.col("place") <= by_label(lambda label: found[label].kept))
             .withColumn("again", F.explode(F.sequence(F.lit(1), by_label(repeats.get))))
             .withColumn("order", F.xxhash64("place", "again")).withColumn("part", F.pmod("order", F.lit(parts))))
    # More partitions than parts, so that few of them hold two.
    dealt_out = lambda rows: rows.repartition(4 * parts, "part").sortWithinPartitions("part", "order", "window").select("window", "label", "part")
    network = CharacterNetwork()
    for _ in range(ROUNDS):
        _learn(network, dealt_out(dealt.where("not kept")))
    outputs, labels, counts = _outputs(network, dealt_out(dealt.where("kept")))
    network.fit_scale(outputs, labels, counts)
    return network


def secret_spans(docs: DataFrame, text: str = "text") -> Callable[[Column], Column]:
    """A column function from texts to all spans of secrets: ``start``, ``end``, ``kind``, ``sure``.

    Spans that a strict pattern confirms are sure and always stay. Every other candidate is judged
    by a network trained on findings in all of ``docs``, and joins as ``other`` above its
    threshold. Null and empty texts have no spans.
    """
    network = train_network(findings(docs, text))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(texts: pa.Array) -> pa.Array:
        network, spans, rest = shared.value, [], []
        for k, (sure, found) in enumerate(spans_and_candidates(texts)):
            spans.append([(*s, True) for s in sure])
            if network:
                rest += [(k, a, b, w) for a, b, w in found if not any(s[0] < b and a < s[2] for s in spans[k])]
        if rest:
            p = network.probabilities(_rows([w for *_, windows in rest for *_, w in windows]))
            firsts = np.cumsum([0, *(len(windows) for *_, windows in rest[:-1])])
            for (k, a, b, _), p in zip(rest, np.maximum.reduceat(p, firsts)):
                if p >= network.threshold:
                    spans[k].append((a, OTHER, b, False))
        order = (*KINDS, OTHER)
        return pa.array([[dict(zip(("start", "kind", "end", "sure"), s)) for s in sorted(own, key=lambda s: (s[0], order.index(s[1])))] for own in spans],
                        pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("sure", pa.bool_())])))

    return text_function(run, "array<struct<start:int,end:int,kind:string,sure:boolean>>")
