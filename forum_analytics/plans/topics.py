"""Subjects of the topical comments, found from their words alone."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_analytics.functions.text import JUNK_TOKENS, WHITESPACE_CLASS, english_stop_words
from forum_analytics.operators import classify, terms
from forum_analytics.operators.topic_model import TopicModel, fit_topics, topic_shares
from forum_analytics.plans import inputs
from forum_analytics.session import run_folder
from forum_analytics.sources import write_stage

log = logging.getLogger(__name__)

TOPICS, TOP_TERMS = 10, 10
VOCAB_SIZE, MIN_DF = 10_000, 5
SEED = 7


def learn_topics(docs: DataFrame, topics: int = TOPICS, passes: int = 40) -> tuple[TopicModel, list[str], DataFrame]:
    """Latent Dirichlet topics of ``docs`` (id, tokens), the vocabulary, and the documents' term counts.

    Small priors make documents hold few topics and topics hold few terms,
    which suits short comments.
    """
    doc_terms = docs.select(F.inline(terms.counted_terms(F.col("tokens"))))
    vocab = classify.collect_vocabulary(terms.vocabulary(doc_terms, VOCAB_SIZE, MIN_DF), VOCAB_SIZE)
    vectors = classify.count_vectors(docs, "tokens", vocab).select("id", F.unwrap_udt("features").alias("v"))
    # Every pass reads the counts again: dealt out by id, they keep all cores busy.
    parts = 3 * docs.sparkSession.sparkContext.defaultParallelism
    counts = inputs.staged(vectors.select("id", F.col("v.indices").alias("terms"), F.col("v.values").alias("counts")).repartition(parts, "id"))
    model = fit_topics(counts, len(vocab), topics, passes, share=0.2, prior=0.05, term_prior=0.01, seed=SEED)
    return model, vocab, counts


def topic_tokens(text: str) -> Column:
    """Lowercased tokens of a text without stop words and separator junk."""
    # Empty pieces are junk, wherever they stand, so one look at each piece is enough.
    left_out = sorted({*JUNK_TOKENS, *(w.lower() for w in english_stop_words())})
    return F.filter(F.split(F.lower(text), WHITESPACE_CLASS, -1), lambda x: ~x.isin(left_out))


def discover_discussion_topics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten heaviest terms of each of ten topics; every comment's share of each topic is written as a table."""
    docs = inputs.staged(inputs.clean_comments(spark, base_dir).select("id", topic_tokens("body").alias("tokens")))
    model, vocab, counts = learn_topics(docs)
    shares = topic_shares(counts, model).select("id", F.posexplode("shares").alias("topic", "share"))
    path = out_dir or run_folder(spark, "comment_topics")
    write_stage(shares.withColumn("topic", F.col("topic") + 1), path)
    log.info("topic shares of every comment written to %s", path)
    # Topics times terms: a table of fixed size.
    rows = [(topic, rank, vocab[t], weight) for topic, heaviest in enumerate(model.top_terms(TOP_TERMS), 1)
            for rank, (t, weight) in enumerate(heaviest, 1)]
    return spark.createDataFrame(rows, "topic int, rank int, term string, weight double")
