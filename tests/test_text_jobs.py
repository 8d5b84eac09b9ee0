"""Text jobs against MLlib transformers and plain-Python recomputation on the collected rows."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.feature import IDF, CountVectorizer, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from forum_analytics.plans import inputs, sentiment_reports, text_jobs
from forum_analytics.sources import read_table


@pytest.fixture(scope="module")
def clean(spark, sf_small):
    return inputs.clean_comments(spark, sf_small).select("id", "body", "subreddit", "author", "created_utc").cache()


def test_tfidf_matches_mllib(spark, sf_small, clean):
    ours = {(r.id, r.term): r.weight for r in text_jobs.tfidf_term_weights(spark, sf_small).collect()}
    tok = Tokenizer(inputCol="body", outputCol="tokens").transform(clean)
    cv = CountVectorizer(inputCol="tokens", outputCol="tf", minDF=5, vocabSize=10_000).fit(tok)
    tf = cv.transform(tok)
    idf = IDF(inputCol="tf", outputCol="w").fit(tf).transform(tf)
    vocab = cv.vocabulary
    theirs = {}
    for r in idf.select("id", "w").collect():
        for i, v in zip(r.w.indices, r.w.values):
            theirs[(r.id, vocab[i])] = v
    assert len(vocab) < 10_000
    assert ours.keys() == theirs.keys()
    for k, v in theirs.items():
        assert ours[k] == pytest.approx(v, rel=1e-9)


def test_clean_word_counts_match_mllib(spark, sf_small, clean):
    ours = {r.token: r.occurrences for r in text_jobs.clean_word_counts(spark, sf_small).collect()}
    tok = Tokenizer(inputCol="body", outputCol="t").transform(clean)
    kept = StopWordsRemover(inputCol="t", outputCol="k").transform(tok)
    words = kept.select(F.explode("k").alias("w")).filter(~F.col("w").isin("", " ", "-", "*"))
    theirs = {r.w: r["count"] for r in words.groupBy("w").count().collect()}
    assert ours == theirs
    assert not any(w != w.lower() for w in ours)


def test_annotation_chain_matches_python(spark, sf_small):
    norm = {r.id: r.tokens for r in text_jobs.normalized_tokens(spark, sf_small).collect()}
    lemmas = {}
    for r in read_table(spark, sf_small, "lemmas").collect():
        lemmas[r.form] = min(lemmas.get(r.form, r.lemma), r.lemma)
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    expected = {i: [lemmas.get(t.lower(), t) for t in toks if t.lower() not in stop] for i, toks in norm.items()}
    got = {r.id: r.lemmas for r in text_jobs.lemmatized_tokens(spark, sf_small).collect()}
    assert got == expected

    lex = {r.word: Decimal(str(r.weight)) for r in read_table(spark, sf_small, "sentiment_lexicon").collect()}
    scores = {r.id: (r.score, r.sentiment) for r in text_jobs.lexicon_sentiment(spark, sf_small).collect()}
    for i, toks in expected.items():
        s = float(sum(lex.get(t.lower(), Decimal(0)) for t in toks))
        assert scores[i][0] == pytest.approx(s, abs=1e-9)
        assert scores[i][1] == ("positive" if s > 0 else "negative" if s < 0 else "neutral")
    labels = Counter(v[1] for v in scores.values())
    assert set(labels) == {"positive", "negative", "neutral"}

    vec = {r.word: r.vector for r in read_table(spark, sf_small, "word_vectors").collect()}
    emb = {r.id: r for r in text_jobs.document_embeddings(spark, sf_small).collect()}
    for i, toks in list(expected.items())[:500]:
        found = [vec[t.lower()] for t in toks if vec.get(t.lower()) is not None]
        assert emb[i].found == len(found)
        if found:
            assert np.allclose(emb[i].embedding, np.mean(np.array(found, dtype=float), axis=0))
        else:
            assert emb[i].embedding is None
    lookups = text_jobs.token_vector_lookup(spark, sf_small)
    assert lookups.count() == sum(len(t) for t in expected.values())


def test_approximate_distinct_authors(spark, sf_small):
    comm = inputs.topical_comments(spark, sf_small)
    exact = {(r.day, r.subreddit): r.n for r in comm.groupBy(
        F.date_from_unix_date(F.floor(F.col("created_utc") / 86400).cast("int")).alias("day"), "subreddit").agg(
        F.count_distinct("author").alias("n")).collect()}
    approx = {(r.day, r.subreddit): r.authors for r in text_jobs.approx_distinct_authors_daily(spark, sf_small).collect()}
    assert approx.keys() == exact.keys()
    close = sum(1 for k, n in exact.items() if abs(approx[k] - n) <= 0.05 * max(n, 1))
    assert close >= 0.95 * len(exact)


def test_approximate_length_quantiles(spark, sf_small):
    comm = inputs.topical_comments(spark, sf_small).filter(F.col("body").isNotNull())
    lengths = {}
    for r in comm.select("subreddit", F.length("body").alias("n")).collect():
        lengths.setdefault(r.subreddit, []).append(r.n)
    for r in text_jobs.approx_comment_length_quantiles(spark, sf_small).collect():
        vals = sorted(lengths[r.subreddit])
        n = len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters(spark, sf_small):
    comm = inputs.topical_comments(spark, sf_small)
    tok = Tokenizer(inputCol="body", outputCol="t").transform(comm.filter(F.col("body").isNotNull()))
    kept = StopWordsRemover(inputCol="t", outputCol="k").transform(tok)
    words = kept.select("subreddit", F.explode("k").alias("w")).filter(F.col("w") != "")
    exact = {}
    for r in words.groupBy("subreddit", "w").count().collect():
        exact.setdefault(r.subreddit, {})[r.w] = r["count"]
    got = {(r.subreddit, r.term): r.occurrences for r in text_jobs.approx_frequent_terms(spark, sf_small).collect()}
    for s, counts in exact.items():
        total = sum(counts.values())
        for w, c in counts.items():
            if c > 0.01 * total:
                assert (s, w) in got
            if c <= 0.005 * total:
                assert (s, w) not in got
            if (s, w) in got:
                assert abs(got[(s, w)] - c) <= 0.001 * total


def test_word_weights_match_python(spark, sf_small):
    lab = inputs.labelled_comments(spark, sf_small).select("sentiment", "id", "score", "body").collect()
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    import re
    expected = {}
    for s in ("positive", "negative", "neutral"):
        rows = sorted((r for r in lab if r.sentiment == s),
                      key=lambda r: (r.score is None, -(r.score or 0), r.id))[:10_000]
        c = Counter(w for r in rows for w in re.split(r"[^A-Za-z0-9_]", r.body.lower()) if w and w not in stop)
        top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:200]
        for w, n in top:
            expected[(s, w)] = (n, n / top[0][1])
    got = {(r.sentiment, r.word): (r.occurrences, r.weight)
           for r in sentiment_reports.sentiment_word_weights(spark, sf_small).collect()}
    assert got.keys() == expected.keys()
    for k, (n, w) in expected.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(w)


def test_sentences_and_their_scores(spark, sf_small):
    # Made-up comments.
    texts = [("a", "v1.2 is great!! Why ... no"), ("b", " ? great.  awful. great."), ("c", ""), ("d", "great awful!great")]
    lexicon = spark.createDataFrame([("great", 1.5), ("awful", -2.0)], "word string, weight double")
    lemmas = spark.createDataFrame([("greatest", "great")], "form string, lemma string")
    records = text_jobs.sentence_records(spark.createDataFrame(texts, "id string, body_clean string"), lemmas, lexicon)
    found = {r["id"]: [tuple(s) for s in r["sentences"]] for r in records.collect()}
    assert found == {
        "a": [(1, "v1.2 is great!!", 1.5, "positive"), (2, "Why ...", 0.0, "neutral"), (3, "no", 0.0, "neutral")],
        "b": [(1, "?", 0.0, "neutral"), (2, "great.", 1.5, "positive"), (3, "awful.", -2.0, "negative"), (4, "great.", 1.5, "positive")],
        "d": [(1, "great awful!great", 1.5, "positive")],
    }
    per_comment = text_jobs.sentence_sentiment(spark, sf_small).groupBy("id").agg(F.sum("score").alias("total"))
    whole = text_jobs.lexicon_sentiment(spark, sf_small).join(per_comment, "id", "left")
    assert whole.filter("abs(score - coalesce(total, 0)) > 1e-9").count() == 0


def test_label_audit_matches_python(spark, sf_small):
    lexicon = {r.id: r.sentiment for r in text_jobs.lexicon_sentiment(spark, sf_small).collect()}
    labelled = inputs.labelled_comments(spark, sf_small).select("id", "subreddit", "sentiment").collect()
    confidence = {r.comment_id: r.confidence for r in read_table(spark, sf_small, "comment_labels").collect()}
    pairs, given = {}, Counter()
    for r in labelled:
        pairs.setdefault((r.subreddit, r.sentiment, lexicon[r.id]), []).append(confidence[r.id])
        given[r.subreddit, r.sentiment] += 1
    found = text_jobs.sentiment_label_audit(spark, sf_small).collect()
    assert len(found) == 9 * len({r.subreddit for r in labelled}) and sum(r.comments for r in found) == len(labelled)
    for r in found:
        here, of = pairs.get((r.subreddit, r.annotated, r.lexicon), []), given[r.subreddit, r.annotated]
        assert r.comments == len(here)
        assert r.share == (pytest.approx(len(here) / of) if of else None)
        assert r.mean_confidence == (pytest.approx(sum(here) / len(here)) if here else None)
