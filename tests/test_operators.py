"""Operators on small hand-made tables with the edge cases they must get right."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from forum_analytics.operators import corpus, evaluation, keywords, terms
from forum_analytics.operators.classify import NaiveBayesModel, label_index, md5_bucket
from forum_analytics.operators.ranking import top_n_per_group
from forum_analytics.plans.sentiment_reports import positive_ratio
from forum_analytics.sources import read_csv, write_csv, write_stage
from forum_analytics.sources.tables import COMMENT_SCHEMA


def test_keyword_flags_substring_and_whole_word(spark):
    df = spark.createDataFrame([("Cat cat",), ("concat",), ("dog",), (None,)], "t string")
    sub = [r[0] for r in df.select(keywords.mention_flag("t", ["cat"])).collect()]
    whole = [r[0] for r in df.select(keywords.mention_flag("t", ["cat"], whole_word=True)).collect()]
    nulls = [r[0] for r in df.select(keywords.mention_flag("t", ["cat"], null_as_zero=False)).collect()]
    assert sub == [1, 1, 0, 0]
    assert whole == [1, 0, 0, 0]
    assert nulls == [1, 1, 0, None]


def test_keywords_are_literal_and_unicode_caseless(spark):
    df = spark.createDataFrame([("got ember+ now",), ("emberx",), ("ÉCLAIR time",), ("lov!",), ("love",)], "t string")
    assert [r[0] for r in df.select(keywords.mention_flag("t", ["Ember+"])).collect()] == [1, 0, 0, 0, 0]
    assert [r[0] for r in df.select(keywords.mention_flag("t", ["éclair"])).collect()] == [0, 0, 1, 0, 0]
    assert [r[0] for r in df.select(keywords.mention_flag("t", ["LoV"], whole_word=True)).collect()] == [0, 0, 0, 1, 0]
    assert [r[0] for r in df.select(keywords.mention_flag("t", ["LoV"])).collect()] == [0, 0, 0, 1, 1]


def test_plain_texts_are_searched_without_a_pattern(spark):
    texts = ["the SHARD arena", "\u017fhard arena", "shard  arena", "", None, "lo\u212a", "LOK", "\u0130 lov", "caf\u00e9 LOV"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    flags = {k: df.select(keywords.mention_flag("t", [k])) for k in ("Shard Arena", "lok", "LoV")}
    assert {k: [r[0] for r in d.collect()] for k, d in flags.items()} == {
        "Shard Arena": [1, 1, 0, 0, 0, 0, 0, 0, 0], "lok": [0, 0, 0, 0, 0, 1, 1, 0, 0], "LoV": [0, 0, 0, 0, 0, 0, 0, 1, 1]}
    assert all("Contains(lower(" in d._jdf.queryExecution().optimizedPlan().toString() for d in flags.values())


def test_current_versions_keep_latest_and_collapse_copies(spark):
    rows = [("a", 1, "old"), ("a", 3, "new"), ("a", 3, "new"), ("b", 2, "only"), ("b", 2, "only")]
    df = spark.createDataFrame(rows, "id string, retrieved_on long, body string")
    got = sorted(tuple(r) for r in corpus.current_versions(df).collect())
    assert got == [("a", 3, "new"), ("b", 2, "only")]


def test_topical_filter_ignores_ascii_case_only(spark):
    names = ["Glimmon", "GLMNfans", "quillCOtalk", "Glımmon", "Glimon", "theGLIMMONcircle", "GlimmonRaidCall",
             "GlimmonGOFriends", "chess"]
    df = spark.createDataFrame([(n,) for n in names], "subreddit string")
    kept = [r[0] for r in df.filter(corpus.is_topical("subreddit")).collect()]
    assert kept == ["Glimmon", "GLMNfans", "quillCOtalk", "theGLIMMONcircle"]


def test_share_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1,), (63,)], "c long")
    out = df.select(F.bround(F.col("c") * 100.0 / 64, 3).alias("p")).collect()
    assert [r.p for r in out] == [1.562, 98.438]


def test_positive_ratio_drops_one_sided_days(spark):
    rows = [("d1", "positive")] * 3 + [("d1", "negative")] + [("d1", "neutral")] * 5 + [("d2", "positive")] * 2
    df = spark.createDataFrame(rows, "day string, sentiment string")
    got = [tuple(r) for r in positive_ratio(df, ["day"]).collect()]
    assert got == [("d1", 3, 1, 0.75)]


def test_top_weighted_terms_are_found_within_rows(spark):
    docs = spark.createDataFrame([("1", ["b", "a", "b", "x", "rare"]), ("2", ["x", "c", "a", "b"]), ("3", ["x"]), ("4", [])],
                                 "id string, tokens array<string>")
    df = {"a": 2, "b": 2, "c": 1, "x": 4}
    vocab = spark.createDataFrame(list(df.items()), "term string, df long")
    top = terms.top_weighted(docs, vocab, 4, 3)
    idf = {t: math.log(5 / (n + 1)) for t, n in df.items()}
    expected = [("1", 1, "b", 2 * idf["b"]), ("1", 2, "a", idf["a"]), ("1", 3, "x", 0.0),
                ("2", 1, "c", idf["c"]), ("2", 2, "a", idf["a"]), ("2", 3, "b", idf["b"]), ("3", 1, "x", 0.0)]
    got = sorted(tuple(r) for r in top.collect())
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in expected])
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Sort " not in plan and "Window" not in plan
    assert terms.top_weighted(docs, vocab.limit(0), 4, 3).collect() == []


def test_tfidf_formula(spark):
    docs = spark.createDataFrame([("1", ["x", "x", "y"]), ("2", ["x", "z"]), ("3", ["w"])], "id string, t array<string>")
    dt = terms.document_term_counts(docs, "id", F.col("t"))
    vocab = terms.vocabulary(dt, 10, 1)
    rows = {(r.id, r.term): r.weight for r in terms.tfidf(dt, vocab, 3).collect()}
    assert rows[("1", "x")] == pytest.approx(2 * math.log(4 / 3))
    assert rows[("3", "w")] == pytest.approx(math.log(4 / 2))


def test_top_terms_keep_only_present_terms(spark):
    df = spark.createDataFrame([("a", "t1", 2.0), ("b", "t1", 1.0), ("b", "t2", 1.0), ("b", "t3", 3.0), ("b", "t4", 0.5)],
                               "id string, term string, weight double")
    top = top_n_per_group(df, ["id"], [F.col("weight").desc(), F.col("term").asc()], 3, rank_col="r")
    got = sorted((r.id, r.r, r.term) for r in top.collect())
    assert got == [("a", 1, "t1"), ("b", 1, "t3"), ("b", 2, "t1"), ("b", 3, "t2")]


def test_salted_top_n_equals_plain_window(spark):
    rows = [("hot" if i % 3 else f"k{i % 7}", i, (i * 37) % 101) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id long, score long")
    order = [F.col("score").desc(), F.col("id").asc()]
    salted = top_n_per_group(df, ["g"], order, 50, salt_key="id", salt_buckets=16)
    plain = top_n_per_group(df, ["g"], order, 50)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_evaluation_on_fixed_predictions(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 2), (2, 1), (2, 0)]
    df = spark.createDataFrame([(str(a), str(p)) for a, p in pairs], "label string, predicted string")
    classes = ["0", "1", "2"]
    report = {r.row_name: r for r in evaluation.classification_report(df, classes).collect()}
    assert report["accuracy"].precision == pytest.approx(3 / 7)
    assert report["weighted avg"].precision == pytest.approx(8 / 21)
    assert report["weighted avg"].f1 == pytest.approx(0.4)
    index = spark.createDataFrame([(c, i) for i, c in enumerate(classes)], "label string, label_index int")
    assert evaluation.class_zero_auc(df, index).first().auc == pytest.approx(0.75)
    cm = {(r.actual, r.predicted): r.rows for r in evaluation.confusion_matrix(spark, df, classes).collect()}
    assert len(cm) == 9 and cm[("2", "2")] == 0 and sum(cm.values()) == 7


def test_auc_is_null_without_negatives(spark):
    df = spark.createDataFrame([("1", "1")], "label string, predicted string")
    index = spark.createDataFrame([("0", 0), ("1", 1)], "label string, label_index int")
    assert evaluation.class_zero_auc(df, index).first().auc is None


def test_naive_bayes_closed_form(spark):
    train = spark.createDataFrame([("d1", "a"), ("d2", "a"), ("d3", "b")], "id string, label string")
    tt = spark.createDataFrame([("d1", "x", 2), ("d2", "y", 1), ("d3", "y", 4)], "id string, term string, term_count long")
    vocab = spark.createDataFrame([("x",), ("y",)], "term string")
    model = NaiveBayesModel.fit(tt, train, vocab)
    test_terms = spark.createDataFrame([("q", "y", 1), ("r", "x", 1)], "id string, term string, term_count long")
    docs = spark.createDataFrame([("q", "b"), ("r", "a"), ("s", "a")], "id string, label string")
    pred = {r.id: r.predicted for r in model.predict(test_terms, docs).collect()}
    # q: a = ln(2/3) + ln(2/5) = ln(4/15); b = ln(1/3) + ln(5/6) = ln(5/18): b wins.  s has no terms: the larger prior wins.
    assert pred == {"q": "b", "r": "a", "s": "a"}


def test_md5_bucket_depends_on_key_only(spark):
    df = spark.createDataFrame([("a0000up",), ("h0002b5",)], "id string")
    one = [r[0] for r in df.select(md5_bucket("id", 100)).collect()]
    two = [r[0] for r in df.repartition(5).orderBy("id").select(md5_bucket("id", 100)).collect()]
    import hashlib
    assert one == two == [int(hashlib.md5(s.encode()).hexdigest()[:8], 16) % 100 for s in ("a0000up", "h0002b5")]


def test_label_index_orders_by_count_then_label(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "label string")
    got = sorted((r.label_index, r.label) for r in label_index(df).collect())
    assert got == [(0, "c"), (1, "a"), (2, "b")]


def test_csv_round_trip_is_exact(spark, tmp_path):
    # Made-up bodies with every character class that trips CSV writers.
    bodies = ['a,b', 'say "hi"', "line\nbreak", "cr\rlf\r\n", "\ttab", "  lead and trail  ", "", None,
              "back\\slash \\\"", "naïve 日本 🙂", '"', ","]
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "id string, body string")
    path = str(tmp_path / "csv")
    write_csv(df, path, header=False)
    back = read_csv(spark, path, df.schema, header=False)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_stage_writer_refuses_its_own_input(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.createDataFrame([("1", "x")], "id string, body string").write.parquet(src)
    df = spark.read.parquet(src).filter(F.col("body").isNotNull())
    with pytest.raises(ValueError):
        write_stage(df, src, mode="overwrite")
    assert spark.read.parquet(src).count() == 1
    assert os.path.exists(src)


def test_comment_schema_is_declared():
    assert [f.name for f in COMMENT_SCHEMA] == ["id", "link_id", "parent_id", "author", "created_utc",
                                                "retrieved_on", "subreddit", "body", "score", "controversiality"]


def test_keyed_split_is_disjoint_and_complete(spark):
    from forum_analytics.operators.classify import split_train_test

    df = spark.createDataFrame([(f"id{i}",) for i in range(500)], "id string")
    train, test = split_train_test(df, (0.7, 0.3), key="id")
    assert train.count() + test.count() == 500
    assert train.join(test, "id").count() == 0
    again, _ = split_train_test(df.repartition(7), (0.7, 0.3), key="id")
    assert again.exceptAll(train).count() == 0


def test_holdout_tail_marks_last_rows(spark):
    from forum_analytics.operators.series import holdout_tail

    df = spark.createDataFrame([("a", t) for t in range(5)] + [("b", t) for t in range(2)], "k string, t int")
    got = {(r.k, r.t): r.split for r in holdout_tail(df, ["k"], "t", 2).collect()}
    assert [got[("a", t)] for t in range(5)] == ["train"] * 3 + ["test"] * 2
    assert [got[("b", t)] for t in range(2)] == ["test", "test"]


def test_one_vs_rest_auc_on_probabilities(spark):
    from pyspark.ml.linalg import Vectors

    rows = [(0.0, Vectors.dense([0.9, 0.1])), (0.0, Vectors.dense([0.6, 0.4])),
            (1.0, Vectors.dense([0.3, 0.7])), (1.0, Vectors.dense([0.65, 0.35]))]
    df = spark.createDataFrame(rows, ["label_index", "probability"])
    # Scores of class 1: positives 0.7 and 0.35, negatives 0.1 and 0.4: three of four pairs ordered.
    assert evaluation.one_vs_rest_auc(df, "label_index", "probability", 1) == pytest.approx(0.75)


def test_regex_topics_and_custom_token_pattern(spark):
    from forum_analytics.functions.text import word_tokens

    df = spark.createDataFrame([("Dynamax time",), ("max",)], "t string")
    assert [r[0] for r in df.select(keywords.mention_flag("t", ["(?i)dyna?max"], regex=True)).collect()] == [1, 0]
    one = spark.createDataFrame([("Café au lait",)], "t string")
    assert one.select(word_tokens("t", r"[^\p{L}\p{Nd}_]")).first()[0] == ["café", "au", "lait"]


def test_one_hot_drops_the_last_category(spark):
    from forum_analytics.operators.classify import one_hot

    df = spark.createDataFrame([(0,), (1,), (2,), (None,), (7,)], "i int")
    assert [r["v"].toArray().tolist() for r in one_hot(df, "i", 3, "v").collect()] == [[1, 0], [0, 1], [0, 0], [0, 0], [0, 0]]
    assert {r["v"].toArray().sum() for size in (0, 1) for r in one_hot(df, "i", size, "v").collect()} == {0}


def test_current_versions_and_top_n_ignore_partitioning(spark, sf_small):
    from forum_analytics.sources import read_table

    raw = read_table(spark, sf_small, "post_comments")
    a = corpus.current_versions(raw.coalesce(1))
    b = corpus.current_versions(raw.repartition(17, "subreddit"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    x = top_n_per_group(a, ["subreddit"], order, 5, salt_key="id")
    y = top_n_per_group(b.repartition(3), ["subreddit"], order, 5, salt_key="id")
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def _toy_encoder():
    # A made-up, deterministic stand-in for a sentence encoder: letter counts of a, b and c.
    import numpy as np

    def encode(texts):
        return np.array([[t.count("a"), t.count("b"), t.count("c")] for t in texts], dtype=float)

    return encode


def test_encoder_runs_in_arrow_batches(spark):
    from forum_analytics.operators.tokens import encode_documents

    df = spark.createDataFrame([("1", "aab"), ("2", "ccc"), ("3", None)], "id string, t string")
    got = {r.id: r.embedding for r in encode_documents(df, "t", _toy_encoder, 3, batch_size=2).collect()}
    assert got == {"1": [2.0, 1.0, 0.0], "2": [0.0, 0.0, 3.0], "3": [0.0, 0.0, 0.0]}


def test_terms_are_counted_within_the_row(spark):
    docs = spark.createDataFrame([("a", ["b", "a", "", "b", "b"]), ("c", ["x"]), ("d", [])], "id string, t array<string>")
    counted = docs.select("id", F.inline(terms.counted_terms(F.col("t"))))
    assert sorted(map(tuple, counted.collect())) == [("a", "", 1), ("a", "a", 1), ("a", "b", 3), ("c", "x", 1)]
    assert sorted(map(tuple, terms.document_term_counts(docs, "id", F.col("t")).collect())) == sorted(map(tuple, counted.collect()))
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()
