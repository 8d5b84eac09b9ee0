"""Credentials in texts: by pattern, and by a small character network where the patterns miss.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  What they find in the corpus are the labelled examples
from which the network learns how a secret and its surroundings look; it then
judges every other long run of token characters with a digit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_analytics.llm.common import read_table, slices

KINDS = ("assign", "access", "hex")
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
# Keys and hexadecimal strings lie inside long runs of token characters, so only those are searched for them.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
DIGIT = re.compile("[0-9]")

# Characters before and after a candidate that the network sees, and the length of its windows and filters.
CONTEXT, WINDOW, WIDTH, FILTERS = 16, 64, 5, 16
# Codes: 0 for no character, then ASCII and one for all others, each once for the context and once for the candidate.
CODES = 129


@dataclass
class SecretModel:
    """Filters by place, code and filter, their offsets, the weights and offsets of each kind, and what each score means."""

    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    base: np.ndarray
    curves: np.ndarray  # slope and offset that turn a kind's score into a probability
    least: np.ndarray  # probability from which a kind is reported; above 1 for a kind without examples


def pattern_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the patterns' matches, by start, then kind; ``runs`` are the long runs of token characters."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in WORDS):
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    for start, end in runs:
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            found += [(kind, *m.span()) for m in pattern.finditer(text, start, end)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def scan(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[int, int, int]]]:
    """The patterns' spans, and ``(start, end, kinds)`` of every candidate with the kinds that overlap it as bits."""
    runs = [m.span() for m in RUN.finditer(text)]
    known = pattern_spans(text, runs)
    candidates, first = [], 0
    for start, end in runs:
        if DIGIT.search(text, start, end):
            while first < len(known) and known[first][2] <= start and known[first][1] <= start:
                first += 1
            over = [kind for kind, s, e in known[first : first + 64] if s < end and start < e]
            candidates.append((start, end, sum(1 << KINDS.index(kind) for kind in set(over))))
    return known, candidates


def windows(text: str, start: int, end: int) -> np.ndarray:
    """The codes of a candidate and its context, in overlapping windows that cover all of it."""
    left = max(0, start - CONTEXT)
    codes = np.frombuffer(text[left : end + CONTEXT].encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.minimum(codes, 127).astype(np.int64) + 1
    codes[start - left : end - left] += CODES - 1
    count = max(1, -(-(len(codes) - WIDTH + 1) // (WINDOW - WIDTH + 1)))
    padded = np.zeros(count * (WINDOW - WIDTH + 1) + WIDTH - 1, np.int64)
    padded[: len(codes)] = codes
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[:: WINDOW - WIDTH + 1]


def responses(model: SecretModel, codes: np.ndarray) -> np.ndarray:
    """The filters' answers at each place of each window."""
    places = WINDOW - WIDTH + 1
    return sum(model.filters[k][codes[:, k : k + places]] for k in range(WIDTH)) + model.offsets


def scores(model: SecretModel, codes: np.ndarray) -> np.ndarray:
    """The score of each window for each kind, from the strongest answer of each filter."""
    parts = [np.maximum(responses(model, codes[i : i + 1024]).max(1), 0) @ model.weights + model.base for i in range(0, len(codes), 1024)]
    return np.concatenate(parts)


def fit_network(codes: np.ndarray, kinds: np.ndarray, known: np.ndarray, epochs: int = 12, seed: int = 0) -> SecretModel:
    """Filters and weights by Adam on windows whose labels are ``kinds``, where ``known``."""
    rng = np.random.default_rng(seed)
    values = [
        rng.normal(0, 0.1, (WIDTH, 2 * CODES, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, (FILTERS, len(KINDS))), np.zeros(len(KINDS))
    ]
    mean, spread = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(codes))
        for at in range(0, len(order), 128):
            some, step = order[at : at + 128], step + 1
            model = SecretModel(*values, None, None)
            answers = responses(model, codes[some])
            place, top = answers.argmax(1), np.maximum(answers.max(1), 0)
            error = (1 / (1 + np.exp(-np.clip(top @ values[2] + values[3], -30, 30))) - kinds[some]) * known[some] / len(some)
            back = (error @ values[2].T) * (top > 0)
            slope = [np.zeros_like(values[0]), back.sum(0), top.T @ error, error.sum(0)]
            for k in range(WIDTH):
                np.add.at(slope[0][k], (np.take_along_axis(codes[some], place + k, 1), np.arange(FILTERS)), back)
            for i, value in enumerate(values):
                mean[i] = 0.9 * mean[i] + 0.1 * slope[i]
                spread[i] = 0.99 * spread[i] + 0.01 * slope[i] ** 2
                value -= 0.01 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-8)
    return SecretModel(*values, None, None)


def calibrated(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from scores to the chance of a secret."""
    design, curve = np.stack([score, np.ones_like(score)], 1), np.zeros(2)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        hessian = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        curve += np.linalg.solve(hessian, design.T @ (label - chance) - 1e-3 * curve)
    return float(curve[0]), float(curve[1])


def chances(curves: np.ndarray, score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score * curves[:, 0] + curves[:, 1], -30, 30)))


def learn_secrets(docs: DataFrame, sample: int = 3000, recall: float = 0.95) -> SecretModel | None:
    """Train the network on what the patterns find in ``docs`` (text), or return None where they find nothing.

    At most ``sample`` windows with findings and as many without are drawn, by
    their hash, from all documents.  Characters of the context are blanked at
    random, in some windows all of them, so that the look of a secret counts
    without a telling word before it.  A quarter of the windows is held out: on it each kind's scores
    are calibrated, and its threshold is the highest probability, from one
    half up, that still finds the share ``recall`` of the findings.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = {}
            for text in batch.column(0).to_pylist():
                for start, end, kinds in scan(text or "")[1]:
                    for window in windows(text, start, end):
                        rows[window.astype("<u2").tobytes()] = kinds
            yield pa.RecordBatch.from_arrays([pa.array(rows.keys(), pa.binary()), pa.array(rows.values(), pa.int32())], ["codes", "kinds"])

    labelled = docs.select("text").mapInArrow(label, "codes binary, kinds int")
    drawn = [labelled.where(which).orderBy(F.xxhash64("codes"), "codes").limit(sample) for which in ("kinds > 0", "kinds = 0")]
    table = drawn[0].unionByName(drawn[1]).dropDuplicates(["codes"]).toArrow().sort_by("codes")
    bits = table["kinds"].to_numpy()
    if not bits.any():
        return None
    codes = np.stack([np.frombuffer(c, "<u2") for c in table["codes"].to_pylist()]).astype(np.int64)
    kinds = (bits[:, None] >> np.arange(len(KINDS)) & 1).astype(float)
    known = (kinds > 0) | (bits == 0)[:, None]
    rng = np.random.default_rng(1)
    blanked = rng.random(codes.shape) < rng.choice([0, 0.3, 0.7, 1], len(codes))[:, None]
    bare = np.where(blanked & (codes < CODES), 0, codes)
    held = rng.random(len(codes)) < 0.25
    model = fit_network(bare[~held], kinds[~held], known[~held])
    model.curves, model.least = np.tile([1.0, 0.0], (len(KINDS), 1)), np.full(len(KINDS), 2.0)
    found = scores(model, bare[held])
    for k in range(len(KINDS)):
        use = known[held][:, k]
        if kinds[held][use, k].any():
            model.curves[k] = calibrated(found[use, k], kinds[held][use, k])
            chance = np.sort(chances(model.curves, found)[use, k][kinds[held][use, k] > 0])
            model.least[k] = max(0.5, chance[int((1 - recall) * len(chance))])
    return model


def find_secrets(text: str | None, model: SecretModel | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The patterns' spans in a text, and those that the network adds beside them; a null text counts as empty."""
    known, candidates = scan(text or "")
    others = [(start, end) for start, end, kinds in candidates if not kinds]
    added = []
    for start, end in others if model else ():
        chance = chances(model.curves, scores(model, windows(text, start, end)).max(0))
        if (chance >= model.least).any():
            added.append((KINDS[int(np.argmax(np.where(chance >= model.least, chance, -1)))], start, end))
    return known, added


def secret_spans(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """``(doc_id, known, added)`` for every row of ``docs`` (doc_id, text), from its whole text.

    Both list spans as ``kind:start:end``, in code points with the end
    excluded, by start and then kind.  Other columns are ignored; repeated
    rows are reported each; an empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [find_secrets(text, model) for text in batch.column(1).to_pylist()]
            lists = [pa.array([[f"{k}:{s}:{e}" for k, s, e in spans[i]] for spans in found], pa.list_(pa.string())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["doc_id", "known", "added"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, known array<string>, added array<string>")


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of every document: the patterns' spans by count and digest, and all spans."""
    docs = read_table(spark, base_dir, "documents")
    found = secret_spans(docs, learn_secrets(docs))

    def place(span):
        parts = F.split(span, ":")
        return F.struct(parts[1].cast("long"), F.array_position(F.array(*map(F.lit, KINDS)), parts[0]), span.alias("span"))

    def count(kind):
        return F.size(F.filter("known", lambda span: span.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    ordered = F.transform(F.array_sort(F.transform(F.concat("known", "added"), place)), lambda entry: entry["span"])
    return found.select("doc_id", *map(count, KINDS), F.sha2(F.array_join("known", ","), 256).alias("base_sha256"),
                        F.array_join(ordered, ",").alias("spans"))
