"""Find and mask personal data with DataFrame functions alone.

Strict patterns give the sure spans. Looser candidates are judged by several labelers, each
of which may abstain. Expectation-maximisation weighs their votes by how they agree over the
whole corpus, and its estimates train a classifier that decides on the candidates.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Private-use characters that mark the edges of matches, and stand in for them in a text.
EDGE, STAND_IN = "", ""
#: The strict patterns. Possessive repeats and the look at the character before a match keep long
#: runs linear without changing what matches: a match starts at the start of a run or after the last match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: Candidates for the classifier: 7 to 15 digits with or without separators, other groups of digits, and
#: e-mail addresses with "at" in brackets.
LOOSE = (r"(?<![A-Za-z0-9.+])\(?[0-9](?:\)?[\x20./-]{0,2}\(?[0-9]){6,14}(?![A-Za-z0-9]|\)?[\x20./-]{1,2}\(?[0-9])"
         r"|(?<![A-Za-z0-9.+])\(?[0-9]{2,5}\)?(?:[\x20./-]{1,2}[0-9]{2,5}){1,5}(?![A-Za-z0-9])"
         r"|[A-Za-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,64}(?:\.[A-Za-z0-9-]{1,64}){1,5}")
#: What a text must hold for a pattern to match at all, for a quick look first.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
LOOSE_HINT = r"[0-9][)\x20./-]|[0-9]{7}|at[\])]"
CHUNK = 256
MATCHES = "array<struct<start:int,end:int,text:string,before:string,after:string>>"
#: Words before personal data, and before other numbers.
CUES = "tel|telephone|phone|call|fax|mobile|cell|contact|mail|e-mail|card|whatsapp"
OTHER_CUES = "page|pages|pp|order|version|isbn|issn|total|item|vol|no|id|ref|invoice|date|year"
#: Country calling codes of one and two digits, as a number may begin after 00.
CALLING_CODES = "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98"
DOMAINS = "com org net edu gov info io co uk de fr es it nl eu us ca au jp"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _starts(lengths: Column) -> Column:
    """Sums of all earlier lengths. Chunks keep the cost near linear for very long arrays."""
    def running(values: Column) -> Column:
        first = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(values, first, lambda s, n: F.struct(
            (s["sum"] + n).alias("sum"), F.array_append(s["before"], s["sum"]).alias("before")))

    chunks = F.transform(F.sequence(F.lit(1), F.size(lengths), F.lit(CHUNK)), lambda i: running(F.slice(lengths, i, F.lit(CHUNK))))
    return _let(chunks, lambda chunks: F.flatten(F.zip_with(
        chunks, running(F.transform(chunks, lambda c: c["sum"]))["before"], lambda c, at: F.transform(c["before"], lambda n: n + at))))


def matches(text: Column, pattern: str, hint: str) -> Column:
    """All leftmost matches that do not overlap: ``start`` and ``end`` in code points, the ``text`` and up to
    30 characters on both sides. Only texts in which ``hint`` is found are searched."""
    parts = F.split(F.regexp_replace(F.translate(text, EDGE, STAND_IN), pattern, f"{EDGE}$0{EDGE}"), EDGE)

    def match(parts: Column, at: Column, i: Column) -> Column:
        return F.struct(F.get(at, i).alias("start"), F.get(at, i + 1).alias("end"), F.get(parts, i).alias("text"),
                        F.right(F.get(parts, i - 1), F.lit(30)).alias("before"), F.left(F.get(parts, i + 1), F.lit(30)).alias("after"))

    def every(parts: Column) -> Column:
        odd = F.sequence(F.lit(1), F.greatest(F.size(parts) - 2, F.lit(1)), F.lit(2))
        return F.when(F.size(parts) > 1, _let(_starts(F.transform(parts, F.length)), lambda at: F.transform(odd, lambda i: match(parts, at, i))))

    return F.coalesce(F.when(text.rlike(hint), _let(parts, every)), F.array().cast(MATCHES))


def _luhn(digits: Column) -> Column:
    doubled = "0246813579"
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + F.when(
        i % 2 == 0, F.substring(F.lit(doubled), F.substring(digits, -i, F.lit(1)).cast("int") + 1, F.lit(1)).cast("int")).otherwise(
        F.substring(digits, -i, F.lit(1)).cast("int")))
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}"),
        "card": F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def sure_spans(text: Column) -> Column:
    """Spans of the strict patterns that pass their checks, by start and then by kind."""
    def of(number: int, kind: str) -> Column:
        return F.transform(F.filter(matches(text, PATTERNS[kind], HINTS[kind]), lambda m: _valid(kind, m["text"])), lambda m: F.struct(
            m["start"].alias("start"), F.lit(number).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.array_sort(F.concat(*[of(i, kind) for i, kind in enumerate(KINDS)]))


def _overlaps(spans: Column, start: Column, end: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < end) & (s["end"] > start))


def _votes(m: Column, sure: Column) -> Column:
    """One character for each labeler: 1 for personal data, 0 against it, "-" for no vote."""
    vote = lambda yes, no: F.when(yes, "1").when(no, "0").otherwise("-")
    digits, before = F.regexp_replace(m["text"], "[^0-9]", ""), F.lower(m["before"])
    either = lambda words: words.replace(" ", "|")
    return F.concat(
        vote(_overlaps(sure, m["start"], m["end"]), F.lit(False)),
        vote(m["text"].rlike(r"^\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}$|[\[(]at[\])]"),
             m["text"].rlike(r"^[0-9]{4}[./-][0-9]{2}[./-][0-9]{2}$|^[0-9]{1,3}(\.[0-9]{3})+$") | (F.length(digits) < 7)),
        vote(m["text"].rlike(rf"\.(?:{either(DOMAINS)})$") | digits.rlike(rf"^00(?:{either(CALLING_CODES)})"), F.lit(False)),
        vote(before.rlike(rf"\b(?:{CUES})\W{{0,3}}$"), before.rlike(rf"\b(?:{OTHER_CUES})\W{{0,3}}$")))


def _features(m: Column) -> Column:
    """What the classifier sees of a candidate, as few different strings."""
    digits, before = F.length(F.regexp_replace(m["text"], "[^0-9]", "")), F.lower(m["before"])
    return F.array(
        F.concat(F.lit("digits "), F.least(digits, F.lit(17)).cast("string")),
        F.concat(F.lit("separators "), F.left(F.regexp_replace(m["text"], "[^\\x20./()-]", ""), F.lit(4))),
        F.concat(F.lit("cue "), before.rlike(rf"\b(?:{CUES})\W{{0,3}}$").cast("string")),
        F.concat(F.lit("other cue "), before.rlike(rf"\b(?:{OTHER_CUES})\W{{0,3}}$").cast("string")),
        F.concat(F.lit("at "), m["text"].rlike(r"[\[(]at[\])]").cast("string")))


def agreement(votes: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each pattern of votes means personal data.

    Expectation-maximisation over two classes: how often each labeler votes 1, 0 or not at all in
    either class follows from the probabilities, and they follow from these frequencies. The
    share of votes for 1 starts it.
    """
    hot = np.array([[[c == v for v in "10-"] for c in pattern] for pattern in votes], float)
    given = hot[:, :, :2].sum(axis=(1, 2))
    p = np.where(given > 0, (hot[:, :, 0].sum(axis=1) + 0.25) / (given + 0.5), 0.25)
    for _ in range(rounds):
        logs = []
        for share in (p, 1 - p):
            weight = counts * share
            rates = np.tensordot(weight, hot, 1) + 0.5
            rates /= rates.sum(axis=1, keepdims=True)
            logs.append(np.log(weight.sum() + 1) + (hot * np.log(rates)).sum(axis=(1, 2)))
        p = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
    return p


def fit(rows: list[tuple[list[str], float, float]], rounds: int = 300) -> dict[str, float]:
    """Weights of a logistic regression on feature lists with a probability and a count each; the bias is ""."""
    names = {name: i for i, name in enumerate(sorted({f for features, *_ in rows for f in features} | {""}))}
    table, weights = np.zeros((len(rows), len(names))), np.zeros(len(names))
    for row, (features, *_) in zip(table, rows):
        row[[names[f] for f in features] + [names[""]]] = 1
    target, counts = (np.array([r[k] for r in rows]) for k in (1, 2))
    for _ in range(rounds if rows else 0):
        error = 1 / (1 + np.exp(-table @ weights)) - target
        weights -= (table.T @ (error * counts) / counts.sum() + 0.0005 * weights) * 2
    return {name: float(weights[i]) for name, i in names.items()}


def span_classifier(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Feature weights learnt from the candidates in all texts. Only counts of vote and feature
    patterns reach the driver; their number does not grow with the corpus."""
    content = F.col(text).cast("string")
    judged = _let(sure_spans(content), lambda sure: F.transform(matches(content, LOOSE, LOOSE_HINT), lambda m: F.struct(
        _votes(m, sure).alias("votes"), _features(m).alias("features"))))
    # An outer explode, because Spark would otherwise compute the array twice to skip empty ones.
    rows = docs.select(F.explode_outer(judged).alias("m")).where("m is not null").groupBy("m.votes", "m.features").count().collect()
    patterns = sorted({r.votes for r in rows})
    counts = np.array([sum(r["count"] for r in rows if r.votes == v) for v in patterns], float)
    likely = dict(zip(patterns, agreement(patterns, counts))) if rows else {}
    return fit([(r.features, likely[r.votes], r["count"]) for r in rows])


def personal_spans(text: Column, weights: dict[str, float], threshold: float = 0.5) -> Column:
    """All spans of personal data in a text (null: none), ordered by ``start`` and ``order`` (the kind's
    place in ``KINDS``), with ``end``, ``kind`` and ``sure``, which tells the strict patterns' spans.

    Candidates that the classifier accepts join as ``phone`` or ``email`` unless they overlap a sure span.
    """
    known = F.create_map(*[F.lit(x) for item in weights.items() for x in item])
    text = F.coalesce(text, F.lit(""))

    def accepted(m: Column) -> Column:
        total = F.aggregate(_features(m), F.lit(weights[""]), lambda s, f: s + F.coalesce(F.try_element_at(known, f), F.lit(0.0)))
        return total >= float(np.log(threshold / (1 - threshold)))

    def with_candidates(sure: Column) -> Column:
        more = F.filter(matches(text, LOOSE, LOOSE_HINT), lambda m: accepted(m) & ~_overlaps(sure, m["start"], m["end"]))
        kind = lambda m: F.when(m["text"].rlike("at"), F.lit("email")).otherwise(F.lit("phone"))
        span = lambda s, order, kind, sure: F.struct(s["start"].alias("start"), order.alias("order"), s["end"].alias("end"),
                                                     kind.alias("kind"), F.lit(sure).alias("sure"))
        return F.array_sort(F.concat(F.transform(sure, lambda s: span(s, s["order"], s["kind"], True)), F.transform(
            more, lambda m: span(m, F.when(kind(m) == "email", 0).otherwise(len(KINDS) - 1), kind(m), False))))

    return _let(sure_spans(text), with_candidates)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets. Of overlapping spans the first names the whole."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    done = F.aggregate(spans, start, lambda s, x: F.when(x["start"] >= s["at"], F.struct(
        F.concat(s["text"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit("["), F.upper(x["kind"]), F.lit("]")).alias("text"),
        x["end"].alias("at"))).otherwise(F.struct(s["text"].alias("text"), F.greatest(s["at"], x["end"]).alias("at"))))
    return F.when(F.size(spans) > 0, _let(done, lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.length(text))))).otherwise(text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace all personal data in ``text``. Rows, other columns and null texts stay as they are."""
    weights = span_classifier(docs, text)
    content = F.col(text).cast("string")
    return docs.withColumn(text, _let(personal_spans(content, weights), lambda spans: masked(content, spans)))
