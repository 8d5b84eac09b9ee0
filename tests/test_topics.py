"""Learned topics hold together, and the stored activity report can be brought up to date."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forum_analytics.functions import text
from forum_analytics.operators import topic_model
from forum_analytics.operators.refresh import ActivityReport
from forum_analytics.plans import inputs, topics
from forum_analytics.sources import read_table
from tests.compare import assert_same_rows


def test_topics_are_more_coherent_than_common_terms(spark, sf_small, tmp_path):
    found = topics.discover_discussion_topics(spark, sf_small, str(tmp_path / "shares")).collect()
    lists = {t: [r for r in sorted(found, key=lambda r: r["rank"]) if r["topic"] == t] for t in range(1, 11)}
    for rows in lists.values():
        weights = [r["weight"] for r in rows]
        assert len({r["term"] for r in rows}) == 10 and weights == sorted(weights, reverse=True)
        assert min(weights) > 0 and sum(weights) <= 1 + 1e-9
    docs = [set(r[0]) for r in inputs.clean_comments(spark, sf_small).select(topics.topic_tokens("body")).collect()]
    held = {}
    for i, words in enumerate(docs):
        for word in words:
            held.setdefault(word, set()).add(i)

    def coherence(words):
        pairs = [(held[a], held[b]) for a, b in combinations(words, 2)]
        return sum(len(a & b) for a, b in pairs) / sum(len(a) * len(b) / len(docs) for a, b in pairs)

    common = coherence(sorted(held, key=lambda w: (-len(held[w]), w))[:10])
    assert sum(coherence([r["term"] for r in rows]) >= 1.5 * common for rows in lists.values()) >= 3
    shares = spark.read.parquet(str(tmp_path / "shares")).groupBy("id").agg(F.sum("share").alias("s"), F.count("*").alias("n"))
    assert shares.count() == len(docs) and shares.filter("n != 10 or abs(s - 1) > 1e-6").count() == 0


@pytest.mark.parametrize("cutoff", [0, 1630000000, 1648771200])
def test_updated_report_equals_one_built_at_once(spark, sf_small, cutoff):
    rows = read_table(spark, sf_small, "submissions")
    before = ActivityReport.build(rows.filter(F.col("retrieved_on") < cutoff))
    delivery = rows.filter(F.col("retrieved_on") >= cutoff)
    after = before.take_in(delivery)
    again = after.take_in(delivery)
    whole = ActivityReport.build(rows)
    assert after.changes(whole).count() == after.changes(again).count() == 0
    assert_same_rows([tuple(r) for r in again.figures.collect()], [tuple(r) for r in whole.figures.collect()])


def test_an_id_that_moves_leaves_its_old_place(spark):
    # Made-up versions of three submissions.
    columns = "id string, retrieved_on long, created_utc long, subreddit string, num_comments long"
    old = spark.createDataFrame([("a", 1, 0, "Glimmon", 5), ("b", 1, 0, "Glimmon", 1), ("c", 5, 90000, "Glimmon", 2)], columns)
    new = spark.createDataFrame([("a", 2, 0, "GlimmonGO", 4), ("b", 2, 0, "other", 1), ("c", 4, 90000, "Glimmon", 9)], columns)
    before = ActivityReport.build(old)
    found = {(str(r["day"]), r["subreddit"]): tuple(r)[2:] for r in before.changes(before.take_in(new)).collect()}
    assert found == {("1970-01-01", "Glimmon"): (2, None, 6, None), ("1970-01-01", "GlimmonGO"): (None, 1, None, 4)}


def test_documents_weighed_together_get_the_topics_of_each_alone():
    rng = np.random.default_rng(3)
    likely, prior = rng.gamma(1.0, 1.0, (4, 50)), np.full(4, 0.1)
    docs = [rng.choice(50, size, replace=False) for size in (0, 1, 2, 3, 9, 10, 11, 40) * 5]
    counts = [rng.integers(1, 4, len(d)).astype(float) for d in docs]

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array([docs[i] for i in rows], pa.list_(pa.int32())),
                                           pa.array([counts[i] for i in rows], pa.list_(pa.float64()))], ["terms", "counts"])

    together = topic_model.document_topics(batch(range(len(docs))), likely, prior)
    for i, d in enumerate(docs):
        assert np.allclose(together[:, i], topic_model.document_topics(batch([i]), likely, prior)[:, 0])
        if len(d):
            # At rest: another round changes next to nothing, and every word is shared out.
            made = likely[:, d] * np.exp(topic_model.digamma(together[:, i]))[:, None]
            assert np.allclose(prior + (made / made.sum(axis=0)) @ counts[i], together[:, i], atol=0.02)
            assert np.isclose(together[:, i].sum(), prior.sum() + counts[i].sum())


def test_topics_with_words_of_their_own_are_told_apart(spark):
    # Made-up documents: each draws its terms from one of three sets of ten.
    rng = np.random.default_rng(5)
    rows = [(str(i), sorted(int(t) for t in rng.choice(10, 5, replace=False) + 10 * (i % 3)), [1.0] * 5) for i in range(600)]
    docs = spark.createDataFrame([*rows, ("none", [], [])], "id string, terms array<int>, counts array<double>")
    model = topic_model.fit_topics(docs, 30, 3, 20, share=0.2, prior=0.05, term_prior=0.01, seed=7)
    assert sorted(sorted(t for t, _ in top) for top in model.top_terms(10)) == [[*range(k, k + 10)] for k in (0, 10, 20)]
    shares = {r["id"]: r["shares"] for r in topic_model.topic_shares(docs, model).collect()}
    assert len(shares) == 601 and np.allclose(shares["none"], 1 / 3)
    assert all(max(s) > 0.9 for i, s in shares.items() if i != "none")


def test_topic_tokens_equal_tokens_without_stop_words_and_junk(spark):
    rows = [("",), (" ",), ("The  Trade\tis - GOOD * ",), ("a b\n\n",), ("\u0130stanbul THE",)]
    df = spark.createDataFrame(rows, "body string")
    kept = F.filter(text.remove_stop_words(text.whitespace_tokens("body")), lambda x: ~x.isin(list(text.JUNK_TOKENS)))
    assert all(r["a"] == r["b"] for r in df.select(topics.topic_tokens("body").alias("a"), kept.alias("b")).collect())
