"""Personal data in texts: exact patterns, and a semi-Markov conditional random field for what they miss.

The patterns find e-mail and IP addresses, payment cards and international
phone numbers; all of their spans are kept.  The model then reads what they
leave of every region of a text that has digits or an @.  It scores whole
candidate spans, and dynamic programming over spans of bounded length chooses
boundaries and kinds together.  It learns from the patterns' own finds, half of
them without their leading plus sign or country code, so it also finds numbers
written in a national style.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_analytics.llm.common import read_table, slices

KINDS = ["email", "ip", "card", "phone"]
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
PLUS = re.compile(r"\+")
COUNTRY = re.compile(r"\+(?:[0-9]{1,3}[ .-]+)?")
# Neighbouring words that have a digit or an @; spans never leave such a region.
REGION = re.compile(r"[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+")
ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
# Atoms (numbers, words, signs) that a span has at most.
SPAN_ATOMS = 16
# Atoms whose candidate spans are scored together, which bounds memory on text without spaces.
BLOCK_ATOMS = 512
# Regions that the model learns from, and the characters that each of them has at most.
SAMPLE_REGIONS = 600
SAMPLE_CHARACTERS = 99
MIN_ODDS = 3.0

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from each @ outwards, which takes linear time on any text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by kind and then by start."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = digits_of(match[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


def span_features(text: str, start: int, end: int) -> list[bool]:
    """What a whole span looks like; none of this is seen from a single word or sign."""
    span, digits = text[start:end], digits_of(text[start:end])
    cut = (start > 0 and text[start - 1].isalnum()) or text[end : end + 1].isalnum()
    groups = re.findall("[0-9]+", span)
    plain = not re.search(r"[^ ().0-9+-]", span)
    return [
        True,
        cut,
        bool(re.fullmatch(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", span)),
        bool(re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", span)) and all(int(g) < 256 for g in groups),
        plain and 13 <= len(digits) <= 19 and luhn(digits),
        plain and 13 <= len(digits) <= 19 and not luhn(digits),
        plain and 9 <= len(digits) <= 12 and len(groups) >= 3,
        plain and len(digits) < 9,
        plain and len(digits) > 15,
        plain and "(" in span and ")" in span,
        span[:1] == "+",
        not plain,
        not (span[:1].isalnum() or span[:1] in "+(") or not span[-1:].isalnum(),
        start > 0 and text[start - 1] in "+(.-",
        len(groups) > 1 and len({len(g) for g in groups}) == 1,
    ]


FEATURES = len(span_features("", 0, 0))


class Lattice:
    """Candidate spans between the ``cuts`` of ``text`` into atoms, and their features; ``first`` limits where they start."""

    def __init__(self, text: str, cuts: list[int], first: int | None = None):
        self.cuts, self.size = cuts, len(cuts) - 1
        self.spans = [
            (left, right)
            for left in range(self.size if first is None else min(first, self.size))
            if text[cuts[left]].isalnum() or text[cuts[left]] in "+("
            for right in range(left + 1, min(self.size, left + SPAN_ATOMS) + 1)
            if text[cuts[right] - 1].isalnum()
        ]
        rows = [span_features(text, cuts[left], cuts[right]) for left, right in self.spans]
        self.features = np.array(rows, float).reshape(-1, FEATURES)

    def sums(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-sums over all ways to label the atoms before and after each cut; atoms outside spans score 0."""
        ahead, behind = np.full(self.size + 1, -np.inf), np.full(self.size + 1, -np.inf)
        ahead[0] = behind[-1] = 0
        whole = np.logaddexp.reduce(scores, axis=1) if len(scores) else []
        ending, starting = {}, {}
        for (left, right), score in zip(self.spans, whole, strict=True):
            ending.setdefault(right, []).append((left, score))
            starting.setdefault(left, []).append((right, score))
        for cut in range(1, self.size + 1):
            ahead[cut] = np.logaddexp.reduce([ahead[cut - 1], *(ahead[left] + s for left, s in ending.get(cut, ()))])
        for cut in range(self.size - 1, -1, -1):
            behind[cut] = np.logaddexp.reduce([behind[cut + 1], *(behind[right] + s for right, s in starting.get(cut, ()))])
        return ahead, behind

    def chances(self, weights: np.ndarray) -> np.ndarray:
        """The chance of each span and kind."""
        scores = self.features @ weights
        ahead, behind = self.sums(scores)
        ends = np.array(self.spans).reshape(-1, 2)
        return np.exp(ahead[ends[:, 0]][:, None] + scores + behind[ends[:, 1]][:, None] - ahead[-1])


def worthwhile(text: str, start: int, end: int, weights: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """Candidate spans of ``text`` from ``start`` to ``end`` that score more than being left out: end, start, kind, score."""
    while start < end:
        cuts = [m.start() for m in islice(ATOM.finditer(text, start, end), BLOCK_ATOMS + SPAN_ATOMS + 1)]
        if len(cuts) <= BLOCK_ATOMS + SPAN_ATOMS:
            cuts.append(end)
        lattice = Lattice(text, cuts, BLOCK_ATOMS)
        for (left, right), row in zip(lattice.spans, lattice.features @ weights, strict=True):
            if row.max() > 0:
                yield cuts[right], cuts[left], int(row.argmax()), float(row.max())
        start = cuts[min(BLOCK_ATOMS, lattice.size)]


def best_spans(text: str, start: int, end: int, weights: np.ndarray) -> list[Span]:
    """The spans of the best segmentation whose score is well above that of leaving them out.

    What is left out scores 0, so the dynamic programming only needs to stop
    where a worthwhile span ends.
    """
    ends, values, back = [start], [0.0], [None]
    for stop, at, kind, score in sorted(worthwhile(text, start, end, weights)):
        before = bisect_right(ends, at) - 1
        if values[before] + score > values[-1]:
            ends.append(stop)
            values.append(values[before] + score)
            back.append((before, kind, at, score))
    found, step = [], len(ends) - 1
    while step:
        before, kind, at, score = back[step]
        if score > MIN_ODDS:
            found.append((KINDS[kind], at, ends[step]))
        step = before
    return found


def learn_spans(docs: DataFrame, regions: int = SAMPLE_REGIONS, steps: int = 60) -> np.ndarray:
    """Maximum-likelihood weights (features x kinds), from at most ``regions`` short regions of ``docs`` with a digit or @."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [m[0] for text in batch.column(0).to_pylist() for m in REGION.finditer(text) if len(m[0]) <= SAMPLE_CHARACTERS]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["region"])

    rows = docs.where("text rlike '[0-9@]'").select("text").mapInArrow(draw, "region string").distinct()
    texts = [r["region"] for r in rows.orderBy(F.xxhash64("region"), "region").limit(regions).collect()]
    examples = []
    for number, text in enumerate(texts):
        spans = pattern_spans(text)
        if number % 2 and [kind for kind, _, _ in spans] == ["phone"] and spans[0][1] == text.find("+"):
            start = spans[0][1]
            size = (COUNTRY if number % 4 == 3 else PLUS).match(text, start).end() - start
            text, spans = text[:start] + text[start + size :], [("phone", start, spans[0][2] - size)]
        lattice = Lattice(text, [m.start() for m in ATOM.finditer(text)] + [len(text)])
        truth = np.zeros((len(lattice.spans), len(KINDS)))
        where = {(lattice.cuts[left], lattice.cuts[right]): i for i, (left, right) in enumerate(lattice.spans)}
        for kind, start, end in spans:
            if (start, end) in where:
                truth[where[start, end], KINDS.index(kind)] = 1
        if lattice.spans:
            examples.append((lattice, truth))
    weights, spread = np.zeros((FEATURES, len(KINDS))), np.full((FEATURES, len(KINDS)), 1e-8)
    weights[0] = -2
    for _ in range(steps if examples else 0):
        slope = sum(x.features.T @ (truth - x.chances(weights)) for x, truth in examples) / len(examples) - 1e-4 * weights
        spread += slope**2
        weights += 0.8 * slope / np.sqrt(spread)
    return weights


def open_parts(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Start and end of what the ``known`` spans leave of each region; some parts are empty."""
    fixed, at, taken = sorted(span[1:] for span in known), 0, 0
    for region in REGION.finditer(text):
        start, end = region.span()
        while at < len(fixed) and fixed[at][0] < end:
            yield max(start, taken), fixed[at][0]
            taken = max(taken, fixed[at][1])
            at += 1
        yield max(start, taken), end


def find_spans(text: str | None, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The patterns' spans and those that the model adds, which never overlap them."""
    if not text:
        return [], []
    known, added = pattern_spans(text), []
    for start, end in open_parts(text, known):
        part = text[start:end]
        if "@" in part or len(digits_of(part)) >= 9:
            added += best_spans(text, start, end, weights)
    return known, added


def personal_spans(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, known, added)`` for every row of ``docs``: spans as ``kind:start:end`` in code points, end exclusive.

    ``known`` are the patterns' spans, ``added`` the model's; null and empty
    texts have none.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [find_spans(text, weights) for text in batch.column(1).to_pylist()]
            lists = [pa.array([[f"{k}:{s}:{e}" for k, s, e in pair[i]] for pair in found], pa.list_(pa.string())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["doc_id", "known", "added"])

    schema = f"doc_id {doc_type}, known array<string>, added array<string>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    parts, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda span: span[1:]):
        if start >= end:
            parts += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def masked(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; all other columns and rows stay."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t and mask(t, sum(find_spans(t, weights), [])) for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """The personal data of every document: the patterns' spans by count and digest, and all spans."""
    docs = read_table(spark, base_dir, "documents")
    found = personal_spans(docs, learn_spans(docs))
    every = F.concat("known", "added")

    # By kind in the fixed order, then by start.
    def place(span):
        parts = F.split(span, ":")
        return F.struct(F.array_position(F.array(*map(F.lit, KINDS)), parts[0]), parts[1].cast("long"), span.alias("span"))

    ordered = F.transform(F.array_sort(F.transform(every, place)), lambda entry: entry["span"])
    def count(kind):
        return F.size(F.filter("known", lambda span: span.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(F.array_join("known", ","), 256).alias("base_sha256"), F.array_join(ordered, ",").alias("spans")
    )
