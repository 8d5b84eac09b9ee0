"""Classifier jobs: held-out accuracy, determinism, reload laws and report consistency."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forum_analytics.operators import classify
from forum_analytics.plans import classification as cl


def _accuracy_and_majority(rows):
    acc = sum(r.label == r.predicted for r in rows) / len(rows)
    majority = Counter(r.label for r in rows).most_common(1)[0][1] / len(rows)
    return acc, majority


@pytest.fixture(scope="module")
def titles(spark, sf_small):
    return cl.prepare_titles(spark, sf_small)


def test_title_logistic_beats_majority_by_a_margin(titles):
    acc, majority = _accuracy_and_majority(cl.logistic_predictions(titles).collect())
    assert acc >= majority + 0.10


def test_title_forest_beats_majority_and_repeats(titles):
    first = sorted(tuple(r) for r in cl.forest_predictions(titles, trees=40, depth=8).collect())
    second = sorted(tuple(r) for r in cl.forest_predictions(titles, trees=40, depth=8).collect())
    assert first == second
    rows = cl.forest_predictions(titles).collect()
    acc, majority = _accuracy_and_majority(rows)
    assert acc >= majority


def test_predictions_use_training_labels(titles):
    labels = {r.label for r in titles.index.collect()}
    assert {r.predicted for r in cl.logistic_predictions(titles).collect()} <= labels


def test_saved_model_predicts_the_same(spark, sf_small, titles):
    rows = cl.title_model_save_and_rescore(spark, sf_small).collect()
    nb = {r.id: r.predicted for r in cl.naive_bayes_predictions(titles).collect()}
    assert len(rows) == len(nb)
    assert all(r.predicted_before == r.predicted_after == nb[r.id] for r in rows)


def test_naive_bayes_takes_any_number_of_classes(spark):
    # Made-up titles: every class has its own word, and one word is shared; classes differ in size.
    train = [(f"{c}-{i}", f"class{c:04}", {f"own{c}": 1, "shared": 1 + c % 3}) for c in range(1_100) for i in range(1 + c % 2)]
    test = [("a", {"own7": 2, "shared": 1}), ("b", {"shared": 3}), ("c", {"unknown": 1}), ("d", {"own7": 1, "own9": 1, "own10": 1})]
    terms = "id string, term string, term_count long"
    train_terms = spark.createDataFrame([(i, t, n) for i, _, bag in train for t, n in bag.items()], terms)
    vocab = train_terms.select("term").distinct()
    model = classify.NaiveBayesModel.fit(train_terms, spark.createDataFrame([r[:2] for r in train], "id string, label string"), vocab)
    found = model.predict(spark.createDataFrame([(i, t, n) for i, bag in test for t, n in bag.items()], terms),
                          spark.createDataFrame([(i,) for i, _ in test], "id string"))

    rows, counts = Counter(label for _, label, _ in train), {}
    for _, label, bag in train:
        counts.setdefault(label, Counter()).update(bag)
    known = {t for bag in counts.values() for t in bag}

    def score(label, bag):
        seen = counts[label]
        chances = (n * math.log((seen[t] + 1) / (seen.total() + len(known))) for t, n in bag.items() if t in known)
        return math.log(rows[label] / len(train)) + sum(chances)

    predicted = {r["id"]: r["predicted"] for r in found.collect()}
    assert found.columns == ["id", "predicted"] and set(predicted) == set("abcd")
    for i, bag in test:
        assert score(predicted[i], bag) == pytest.approx(max(score(label, bag) for label in counts))


def test_reports_agree(spark, sf_small, titles):
    cm = cl.title_confusion_matrix(spark, sf_small).collect()
    nb = cl.naive_bayes_predictions(titles).collect()
    assert sum(r.rows for r in cm) == len(nb)
    report = {r.row_name: r for r in cl.title_classification_report(spark, sf_small).collect()}
    acc, _ = _accuracy_and_majority(nb)
    assert report["accuracy"].f1 == pytest.approx(acc)
    comparison = {r.model: r for r in cl.title_model_comparison(spark, sf_small).collect()}
    assert comparison["naive_bayes"].accuracy == pytest.approx(acc)
    assert comparison["naive_bayes"].f1 == pytest.approx(report["weighted avg"].f1)
    auc = cl.title_roc_auc_class_zero(spark, sf_small).first().auc
    assert comparison["naive_bayes"].auc == pytest.approx(auc)


def test_mention_models_reach_the_majority_share(spark, sf_small):
    d = cl.prepare_mentions(spark, sf_small)
    for kind in ("forest", "ridge", "lasso"):
        acc, majority = _accuracy_and_majority(cl._mention_model(d, kind).collect())
        assert acc >= majority - 0.02, kind
    again = sorted(tuple(r) for r in cl._mention_model(d, "forest").collect())
    assert again == sorted(tuple(r) for r in cl._mention_model(d, "forest").collect())


def test_saved_logistic_model_scores_titles_alone(spark, sf_small):
    rows = cl.title_logistic_save_and_rescore(spark, sf_small).collect()
    direct = {r["id"]: r["predicted"] for r in cl.title_classifier_logistic(spark, sf_small).collect()}
    assert {r["id"]: r["predicted_before"] for r in rows} == direct == {r["id"]: r["predicted_after"] for r in rows}


def test_cross_validation_matches_direct_fits(titles):
    folds, points = 3, [(0.1, 0.0, 5), (0.5, 0.2, 8)]
    train = cl._title_vectors(titles)[0].withColumn("fold", classify.md5_bucket("id", folds)).cache()
    found = classify.cross_validate(train, points, "fold", folds)
    for (reg, mixing, steps), mean in zip(points, found):
        scores = []
        for fold in range(folds):
            model = classify.fit_logistic(train.filter(F.col("fold") != fold), steps, reg, mixing)
            rows = model.transform(train.filter(F.col("fold") == fold)).select("label_index", "prediction").collect()
            pairs = [(r[0], r[1]) for r in rows]
            right, given, said = Counter(a for a, b in pairs if a == b), Counter(a for a, _ in pairs), Counter(b for _, b in pairs)
            scores.append(sum(n * 2 * right[c] / (n + said[c]) for c, n in given.items()) / len(pairs))
        assert mean == pytest.approx(sum(scores) / folds, abs=1e-6)


def test_mention_models_read_the_archive_once(spark, sf_small):
    d = cl.prepare_mentions(spark, sf_small)
    assert not [f for df in (d.train, d.test, d.index) for f in df.inputFiles() if "post_comments" in f]


def test_compared_models_score_each_title_once(spark, sf_tiny, monkeypatch):
    def scored(d):
        return d.rows.filter("split = 'test'").select("id", "label", F.upper("label").alias("predicted"))

    plans = []

    def summary(pred, index, classes, name):
        plans.append(pred._jdf.queryExecution().executedPlan().toString())
        return spark.createDataFrame([(name,)], "model string")

    for name in ("logistic_predictions", "naive_bayes_predictions", "forest_predictions"):
        monkeypatch.setattr(cl, name, scored)
    monkeypatch.setattr(cl, "model_summary", summary)
    assert cl.title_model_comparison(spark, sf_tiny).count() == 3
    # The summaries read written predictions; none of them scores the titles again.
    assert all("FileScan parquet [id" in plan and "upper(" not in plan for plan in plans)
