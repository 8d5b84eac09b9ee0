"""Language of a text by error-correcting output codes over byte n-grams.

Every language has a codeword.  One binary classifier per bit, a naive Bayes
model over hashed n-grams, tells the languages with a 1 from those with a 0.
The language whose codeword costs the least loss, with each bit weighted by
how reliable its classifier is, is predicted, so that a few wrong bits do no
harm; a second codeword almost as near marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_analytics.llm.common import fold, read_table, slices

# Documents of each language that the classifiers learn from; about as many are drawn by a hash of doc_id.
SAMPLE_DOCS = 2000
NGRAM_BYTES = 4
BUCKET_BITS = 16
# Bytes looked up at once, which bounds the memory for a very long text.
BYTES_AT_ONCE = 1 << 20
UNDETERMINED = "und"
AMBIGUOUS_MARGIN = 0.2
# N-grams of one word say much the same, so that a text counts as at most so many independent ones.
EVIDENCE = 12
SPACES = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # buckets x bits, log-odds of an n-gram
    trust: np.ndarray  # of each bit, summing to 1


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of the lower-cased text's n-grams, in parts; everything but letters is a space."""
    data = np.frombuffer(b" " + text.lower().encode().translate(SPACES) + b" ", np.uint8).astype(np.uint32)
    for at in range(0, len(data) - NGRAM_BYTES + 1, BYTES_AT_ONCE):
        part = data[at : at + BYTES_AT_ONCE + NGRAM_BYTES - 1]
        size = len(part) - NGRAM_BYTES + 1
        grams = sum(part[i : i + size] << np.uint32(8 * i) for i in range(NGRAM_BYTES))
        grams = grams[(part[1 : size + 1] != 32) | (part[:size] != 32)]
        yield (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def has_letter(text: str | None) -> bool:
    return text is not None and (any(map(str.isalpha, text[:200])) or any(map(str.isalpha, text)))


def codewords(count: int) -> np.ndarray:
    """A codeword of -1 and 1 for each of ``count`` classes: every split for up to 7, else the best of random ones."""
    if count <= 7:
        splits = np.arange(1, max(2, 2 ** (count - 1)))
        return np.where(splits[None] >> np.arange(count)[:, None] & 1, 1, -1)
    rng, bits = np.random.default_rng(0), int(np.ceil(10 * np.log2(count)))
    found = [rng.choice([-1, 1], (count, bits)) for _ in range(50)]
    return max(found, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(count)))


def learn_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit the classifiers on ``docs`` (doc_id, text, lang); rows without a text or language are left out.

    Only n-gram counts per language leave the executors.
    """
    docs = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    totals = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    share = F.coalesce(*(F.when(F.col("lang") == k, F.lit(min(1.0, sample_docs / n))) for k, n in totals.items()), F.lit(1.0))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                for grams in ngrams(text):
                    own += np.bincount(grams, minlength=1 << BUCKET_BITS)
        for lang, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(own[at])], ["lang", "bucket", "n"])

    rows = drawn.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
    table = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((1 << BUCKET_BITS, 1), np.float32), np.ones(1))
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    known = {k: i for i, k in enumerate(languages)}
    np.add.at(counts, ([known[k] for k in table["lang"].to_pylist()], table["bucket"].to_numpy()), table["n"].to_numpy())
    rates = (counts + 0.02) / (counts + 0.02).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [np.where(codes == sign, 1.0, 0.0).T @ rates / np.maximum(1, (codes == sign).sum(axis=0))[:, None] for sign in (1, -1)]
    weights = np.log(np.maximum(sides[0], 1e-12) / np.maximum(sides[1], 1e-12)).T
    # How far apart a bit's two sides lie for the languages on them.
    trust = np.maximum((codes * (rates @ weights)).min(axis=0), 1e-3)
    return LanguageModel(languages, codes, weights.astype(np.float32), trust / trust.sum())


def decode(model: LanguageModel, text: str | None) -> tuple[str, float, bool]:
    """The predicted language, its share of the belief, and whether another is almost as likely."""
    if not model.languages or not has_letter(text):
        return UNDETERMINED, 0.0, True
    total, count = np.zeros(model.weights.shape[1]), 0
    for grams in ngrams(text):
        total += model.weights.take(grams, axis=0).sum(axis=0, dtype=np.float64)
        count += len(grams)
    # A text too short for an n-gram tells nothing: all languages are alike.
    odds = total / max(count, 1) * min(count, EVIDENCE)
    losses = np.logaddexp(0, -model.codes * odds) @ model.trust
    belief = np.exp(losses.min() - losses)
    belief /= belief.sum()
    best = int(np.argmax(belief))
    rest = np.delete(belief, best)
    return model.languages[best], float(belief[best]), bool(len(rest) and belief[best] - rest.max() < AMBIGUOUS_MARGIN)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` for every row of ``docs``, from its whole text alone.

    A null text, one without letters or one too short for an n-gram is ``und``
    with score 0.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [decode(model, text) for text in batch.column(1).to_pylist()]
            langs, scores, unsure = zip(*found, strict=True)
            columns = [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(unsure, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "ambiguous"])

    schema = f"doc_id {doc_type}, lang_pred string, score double, ambiguous boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
