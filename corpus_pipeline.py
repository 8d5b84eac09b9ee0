"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists them in order.  Each takes the documents that the one before
it left, written as Parquet and read again, and returns them with the same
columns; the last returns the pieces of the training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_analytics.llm import decontamination, packing, personal_data, quality_classifier, simhash
from forum_analytics.llm.common import read_table, stage


def without_rows(docs: DataFrame, job: str, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``rejected`` returns as ``doc_id``.

    It gets each row's number as ``doc_id``, so rows whose own ids are null or
    repeated are told apart.
    """
    number = "_row"
    while number in docs.columns:
        number += "_"
    numbered = stage(docs.withColumn(number, F.monotonically_increasing_id()), job)
    bad = rejected(numbered.select(F.col(number).alias("doc_id"), "text")).select(F.col("doc_id").alias(number))
    return numbered.join(bad, number, "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on all labelled documents, rejects."""
    model = quality_classifier.learn_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality_classifier.good_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return without_rows(docs, "deduplicated", lambda rows: simhash.near_duplicate_groups(rows).where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    bad = decontamination.contaminated(F.col("n_hit"), F.col("n_words"))
    return without_rows(docs, "decontaminated", lambda rows: decontamination.benchmark_hits(rows, benchmark).where(bad))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` stays that of the original text."""
    return personal_data.masked(docs, personal_data.learn_spans(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences, one row per piece with its 16-bit token ids."""
    cut = packing.cut_documents(docs, packing.tokenizer_path(), id_bytes=2).withColumn("piece", F.monotonically_increasing_id())
    pieces = stage(cut, "packed-pieces")
    # Places are found from the lengths alone; the token ids are shuffled once, to meet them.
    placed = packing.pack_pieces(pieces.select("doc_id", "start", "length", "piece"))
    return pieces.join(placed.select("piece", "sequence_id", "offset"), "piece").drop("piece")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
