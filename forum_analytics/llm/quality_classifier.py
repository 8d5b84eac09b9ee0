"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  The model scores a line by its own features and
those of its neighbours, and by whether quality changes from one line to the
next.  Forward-backward marginals, averaged by line length, give the share of
a document that is good, and a calibrated curve turns it into a score.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_analytics.llm.common import fold, read_table, slices

# Labelled documents that the model learns from; about as many are drawn by a hash of doc_id.
SAMPLE_DOCS = 6000
KEEP_SCORE = 0.3
SYMBOLS = b"#$%&*+<=>@[\\]^_`{|}~"
UPPER, DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
FEATURES = 12


@dataclass
class QualityModel:
    weights: np.ndarray  # of a line's features and its neighbours', for the good label
    change: np.ndarray  # 2 x 2: score of going from one label to the next
    curve: tuple[float, float]  # from the good share's log-odds to those of the document


def line_features(text: str | None) -> np.ndarray:
    """One row per line; the last column is the line's length, by which it counts."""
    rows, seen = [], set()
    for line in (text or "").encode().split(b"\n"):
        words, size = line.split(), len(line) or 1
        count = len(words) or 1
        symbols = 1 - len(line.translate(None, SYMBOLS)) / size if line else 0.0
        repeats = 1 - len(set(words)) / count if words else 0.0
        rows.append(
            (
                1.0,
                symbols**0.5,
                (1 - len(line.translate(None, UPPER)) / size if line else 0.0) ** 0.5,
                (1 - len(line.translate(None, DIGITS)) / size if line else 0.0) ** 0.5,
                (line.count(b"!") / size) ** 0.5,
                (line.count(b" | ") / count) ** 0.5,
                sum(map(operator.eq, words, words[1:])) / count,
                repeats,
                repeats * repeats * min(count, 50) / 10,
                float(line in seen and bool(words)),
                float(not words),
                min(size / count, 20) / 10,
                float(len(line)),
            )
        )
        seen.add(line)
    return np.array(rows)


def with_neighbours(lines: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The features of each line, of the one before and of the one after it in its document (zeros at its ends)."""
    own = lines[:, :FEATURES]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[starts], after[np.r_[starts[1:], len(own)] - 1] = 0, 0
    return np.hstack([own, before, after])


def marginals(scores: np.ndarray, starts: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line the chance of (bad, good), and the expected changes between labels, of all documents at once."""
    sizes = np.diff(np.r_[starts, len(scores)])
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]))  # documents that have a line of each number
    emit = np.exp(np.clip(np.stack([np.zeros_like(scores), scores], 1), -30, 30))
    moves = np.exp(change)
    ahead, behind = emit.copy(), np.ones_like(emit)
    for step, many in enumerate(active):
        at = starts[:many] + step
        if step:
            ahead[at] *= ahead[at - 1] @ moves
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    for step in range(len(active) - 2, -1, -1):
        at = starts[: active[step + 1]] + step
        behind[at] = (emit[at + 1] * behind[at + 1]) @ moves.T
        behind[at] /= behind[at].sum(1, keepdims=True)
    chance = ahead * behind
    chance /= chance.sum(1, keepdims=True)
    inner = np.ones(len(scores), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] * moves * (emit[at] * behind[at])[:, None, :]
    return chance, (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def fit_lines(features: np.ndarray, starts: np.ndarray, good: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights and label changes for lines whose labels are ``good``, by Adam."""
    inner = np.ones(len(good), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[at - 1].astype(int), good[at].astype(int)), 1)
    values = np.zeros(features.shape[1] + 4)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        chance, pairs = marginals(features @ values[:-4], starts, values[-4:].reshape(2, 2))
        slope = np.r_[features.T @ (good - chance[:, 1]), (seen - pairs).ravel()] / len(good) - 1e-4 * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return values[:-4], values[-4:].reshape(2, 2)


def good_shares(lines: np.ndarray, starts: np.ndarray, weights: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Log-odds of the length-weighted share of good lines of each document."""
    chance = marginals(with_neighbours(lines, starts) @ weights, starts, change)[0][:, 1]
    length = lines[:, -1] + 1
    share = np.add.reduceat(chance * length, starts) / np.add.reduceat(length, starts)
    share = np.clip(share, 1e-3, 1 - 1e-3)
    return np.log(share / (1 - share))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Fit the model on documents (doc_id, text) with a ``quality`` of 0 or 1 in ``labels`` (doc_id, quality).

    Only document labels are known.  Lines first take their document's label;
    then those lines of bad documents that look good are relabelled and the
    model is fitted again.  Without both labels every score is the share of 1.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    share = min(1.0, sample_docs / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["doc_id"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [line_features(text).astype(np.float32).tobytes() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["lines", "quality"])

    rows = docs.select("doc_id", "text").join(drawn, "doc_id").select("text", "quality")
    table = rows.mapInArrow(describe, "lines binary, quality int").toArrow().sort_by("lines")
    quality = table["quality"].to_numpy().astype(float)
    if len(set(quality)) < 2:
        rate = float(np.clip(quality.mean(), 0.01, 0.99)) if len(quality) else 0.5
        return QualityModel(np.zeros(3 * FEATURES), np.zeros((2, 2)), (float(np.log(rate / (1 - rate))), 0.0))
    parts = [np.frombuffer(x, np.float32).reshape(-1, FEATURES + 1).astype(float) for x in table["lines"].to_pylist()]
    sizes = np.array([len(p) for p in parts])
    lines, starts = np.vstack(parts), np.r_[0, np.cumsum(sizes)[:-1]]
    features, whole = with_neighbours(lines, starts), np.repeat(quality, sizes)
    weights, change = fit_lines(features, starts, whole)
    look = features @ weights
    worst = np.repeat(np.minimum.reduceat(look, starts), sizes)
    weights, change = fit_lines(features, starts, np.where((whole == 0) & (look > 0) & (look > worst), 1.0, whole))
    odds = good_shares(lines, starts, weights, change)
    design, curve = np.stack([np.ones_like(odds), odds], 1), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        hessian = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-2 * np.eye(2)
        curve += np.linalg.solve(hessian, design.T @ (quality - chance) - 1e-2 * curve)
    return QualityModel(weights, change, (float(curve[0]), float(curve[1])))


def text_scores(texts: list[str | None], model: QualityModel) -> np.ndarray:
    """The quality of each text, 0 to 1."""
    parts = [line_features(text) for text in texts]
    starts = np.r_[0, np.cumsum([len(p) for p in parts])[:-1]].astype(np.int64)
    odds = good_shares(np.vstack(parts), starts, model.weights, model.change)
    return 1 / (1 + np.exp(-np.clip(model.curve[0] + model.curve[1] * odds, -30, 30)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``, from its whole text alone; higher is better.

    A null text counts as an empty one, which is a document of one empty line.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = text_scores(batch.column(1).to_pylist(), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_type}, score double")


def good_documents(docs: DataFrame, model: QualityModel, least: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(text_scores(batch.column(place).to_pylist(), model) >= least))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = fold("doc_id", 5) == 0
    found = score_quality(docs, learn_quality(docs, labels.where(~held_out)))
    return found.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= KEEP_SCORE, 1).otherwise(0).alias("predicted")
    )
