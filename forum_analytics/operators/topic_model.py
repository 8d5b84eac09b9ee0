"""Latent Dirichlet topics of term counts, learned in steps from random parts of the documents.

This is online variational Bayes (Hoffman, Blei and Bach, 2010) with the
update rules of MLlib's ``LDA``.  A task weighs thousands of documents at
once instead of one after another, so a pass costs far less time.  Spark sums
what the tasks find per term; only topics times terms reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A document's topics are settled once a round changes their weights by less than this on average.
TOLERANCE = 1e-3
# Rounds between two looks at which documents are settled.
ROUNDS = 8
# Terms weighed at once, over all documents of a block, and documents that are sorted into blocks together.
BLOCK_TERMS, BATCH_DOCS = 20_000, 100_000


@dataclass
class TopicModel:
    """``weights`` of each term in each topic (topics x terms) and ``prior``, the weight of each topic in any document."""

    weights: np.ndarray
    prior: np.ndarray

    def top_terms(self, n: int) -> list[list[tuple[int, float]]]:
        """The ``n`` heaviest terms of each topic with their shares of it."""
        shares = self.weights / self.weights.sum(axis=1, keepdims=True)
        return [[(int(t), float(row[t])) for t in np.argsort(-row, kind="stable")[:n]] for row in shares]


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the log gamma function for positive ``x``: its series at ``x + 6``, less six reciprocals in pairs."""
    z, y = x + 6.0, x * (x + 5.0)
    r = 1.0 / (z * z)
    series = np.log(z) - 0.5 / z - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r / 240)))
    return series - (2.0 * x + 5.0) * (1.0 / y + 1.0 / (y + 4.0) + 1.0 / (y + 6.0))


def trigamma(x: np.ndarray) -> np.ndarray:
    """Derivative of ``digamma`` for positive ``x``."""
    z = x + 6.0
    r = 1.0 / (z * z)
    series = 1.0 / z + r / 2 + r / z * (1 / 6 - r * (1 / 30 - r * (1 / 42 - r / 30)))
    return series + sum(1.0 / (x + i) ** 2 for i in range(6))


def expected_logs(weights: np.ndarray) -> np.ndarray:
    """Expected logarithms of shares that follow Dirichlet distributions, one per row of ``weights``."""
    return digamma(weights) - digamma(weights.sum(axis=-1, keepdims=True))


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """``exp(digamma(x))`` for positive ``x`` without a logarithm: its series at ``x + 6``, scaled down by six reciprocals."""
    y, r = x * (x + 5.0), 1.0 / (x + 5.5)
    r2 = r * r
    series = x + 5.5 + r * (1 / 24 - r2 * (37 / 5760 - r2 * (10313 / 2903040)))
    return series * np.exp((2.0 * x + 5.0) * ((3.0 * y + 20.0) * y + 24.0) / (-y * (y + 4.0) * (y + 6.0)))


def large_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_DOCS``."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BATCH_DOCS:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def document_blocks(batch: pa.RecordBatch, chosen: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(rows, terms, counts)`` of documents with similar numbers of terms, at least one; the last two are terms x documents.

    Shorter documents of a block are filled up with counts of 0.
    """
    terms, counts = batch.column("terms"), batch.column("counts")
    starts = terms.offsets.to_numpy()
    terms, counts = terms.values.to_numpy(), counts.values.to_numpy()
    sizes = np.diff(starts)
    chosen = np.flatnonzero(sizes) if chosen is None else chosen
    order = chosen[np.argsort(sizes[chosen], kind="stable")]
    while len(order):
        least = sizes[order[0]]
        # Few documents are better weighed together than in blocks that fit them closely.
        widest = least + least // 8 if len(order) > 5000 else 2 * least
        rows = order[:min(max(1, BLOCK_TERMS // least), np.searchsorted(sizes[order], widest, side="right"))]
        order = order[len(rows):]
        place = np.arange(sizes[rows[-1]])[:, None]
        held = place < sizes[rows]
        at = np.where(held, starts[rows] + place, starts[rows])
        yield rows, terms[at], np.where(held, counts[at], 0.0)


def document_topics(batch: pa.RecordBatch, likely: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Weight of each topic in each document (topics x documents), given how ``likely`` topics make terms."""
    found = np.ones((len(prior), batch.num_rows))
    unsettled = None
    while unsettled is None or len(unsettled):
        later = [np.empty(0, int)]
        for rows, terms, counts in document_blocks(batch, unsettled):
            beta, weights = np.take(likely, terms, axis=1), np.take(found, rows, axis=1)
            for _ in range(ROUNDS):
                before, theta = weights, exp_digamma(weights)
                ratio = counts / (np.einsum("klb,kb->lb", beta, theta) + 1e-100)
                weights = prior[:, None] + theta * np.einsum("klb,lb->kb", beta, ratio)
            found[:, rows] = weights
            later.append(rows[np.abs(weights - before).mean(axis=0) > TOLERANCE])
        unsettled = np.concatenate(later)
    return found


def _step_sums(docs: DataFrame, likely: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sums over ``docs``: how often each topic made each term, the expected logs of the topics' shares, and documents."""
    names = [f"t{k}" for k in range(len(prior))]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, logs, n = np.zeros_like(likely), np.zeros(len(prior)), 0
        for batch in large_batches(batches):
            found = document_topics(batch, likely, prior)
            for rows, terms, counts in document_blocks(batch):
                logs += expected_logs(found[:, rows].T).sum(axis=0)
                n += len(rows)
                theta = exp_digamma(found[:, rows])
                ratio = counts / (np.einsum("klb,kb->lb", np.take(likely, terms, axis=1), theta) + 1e-100)
                for k, row in enumerate(theta):
                    made[k] += np.bincount(terms.ravel(), (ratio * row).ravel(), made.shape[1])
        held = np.flatnonzero(made.any(axis=0))
        # The row without a term holds the sums over whole documents.
        columns = [pa.array([None, *held], pa.int32()), pa.array([n] + [0] * len(held), pa.int64())]
        columns += [pa.array(np.append(logs[k], made[k, held])) for k in range(len(prior))]
        yield pa.RecordBatch.from_arrays(columns, ["term", "docs", *names])

    parts = docs.select("terms", "counts").mapInArrow(sums, "term int, docs long, " + ", ".join(f"{c} double" for c in names))
    made, logs, n = np.zeros_like(likely), np.zeros(len(prior)), 0
    # One row per term of the vocabulary.
    for term, docs_, *values in parts.groupBy("term").agg(F.sum("docs"), *[F.sum(c) for c in names]).collect():
        if term is None:
            logs, n = np.array(values), docs_
        else:
            made[:, term] = values
    return made * likely, logs, n


def fit_topics(docs: DataFrame, n_terms: int, topics: int, steps: int, share: float, prior: float, term_prior: float,
               seed: int, offset: float = 10.0, decay: float = 0.51) -> TopicModel:
    """Topics of ``docs`` (terms, counts), where ``terms`` are positions in a vocabulary of ``n_terms``.

    Each of the ``steps`` draws ``share`` of the documents, with replacement,
    and moves the topics towards what it finds there, later steps by less.
    The topics' prior weights in a document are learned as well.
    """
    model = TopicModel(np.random.default_rng(seed).gamma(100.0, 0.01, (topics, n_terms)), np.full(topics, prior))
    total = docs.count()
    for step in range(1, steps + 1):
        made, logs, n = _step_sums(docs.sample(True, share, seed + step), np.exp(expected_logs(model.weights)), model.prior)
        if not n:
            continue
        pace = (offset + step) ** -decay
        model.weights = (1 - pace) * model.weights + pace * (made * (total / np.ceil(share * total)) + term_prior)
        # A Newton step for the prior, left out where it would reach zero.
        slope, bend = logs / n - expected_logs(model.prior), -trigamma(model.prior)
        shift = (slope / bend).sum() / (1 / trigamma(model.prior.sum()) + (1 / bend).sum())
        moved = model.prior - pace * (slope - shift) / bend
        if (moved > 0).all():
            model.prior = moved
    return model


def topic_shares(docs: DataFrame, model: TopicModel) -> DataFrame:
    """``(id, shares)``: each topic's share of every document; all are alike where a document has no known term."""
    likely, prior = np.exp(expected_logs(model.weights)), model.prior

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in large_batches(batches):
            found = document_topics(batch, likely, prior)
            found = (found / found.sum(axis=0)).T
            ends = pa.array(np.arange(batch.num_rows + 1) * len(prior), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))],
                                             ["id", "shares"])

    return docs.select("id", "terms", "counts").mapInArrow(shares, "id string, shares array<double>")
