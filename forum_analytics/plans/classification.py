"""Classifier jobs: community from title, and sentiment from community, score and mentions."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_analytics.operators import classify
from forum_analytics.operators.corpus import top_groups
from forum_analytics.operators.evaluation import (
    class_zero_auc,
    classification_report,
    confusion_matrix,
    model_summary,
)
from forum_analytics.operators.keywords import load_dictionary, tag_topics
from forum_analytics.operators.terms import vocabulary
from forum_analytics.plans import inputs
from forum_analytics.session import run_folder

log = logging.getLogger(__name__)

TITLE_CLASSES = 5
TITLE_TEST_PERCENT = 30
VOCAB_SIZE = 10_000
MIN_DF = 5
MENTION_TEST_PERCENT = 20
# Column order of the featured-creature flags in the mention features.
FEATURED_ORDER = ("zapkit", "kitsel", "aethernox", "mossbun", "cindrake", "ember_plus")
SEED = 100


@dataclass
class TitleData:
    """Title rows with their split and terms, the term counts, the label index and the vocabulary."""

    rows: DataFrame        # id, label, title, split, terms
    doc_terms: DataFrame   # id, split, term, term_count
    index: DataFrame       # label, train_rows, label_index
    vocab: DataFrame       # term, df, total, rank


def title_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topical submissions of the five largest topical communities, labelled by community and split by key."""
    subs = inputs.topical_submission_stage(spark, base_dir, ["id", "subreddit", "title"])
    top = top_groups(subs, "subreddit", TITLE_CLASSES).drop("rows", "rank")
    rows = subs.join(F.broadcast(top), "subreddit").select("id", F.col("subreddit").alias("label"), "title")
    return classify.keyed_split(rows, "id", TITLE_TEST_PERCENT)


def prepare_titles(spark: SparkSession, base_dir: str) -> TitleData:
    """Title rows, their term counts, and the label index and vocabulary fitted on training rows only."""
    rows = title_rows(spark, base_dir).withColumn("terms", classify.title_terms("title"))
    doc_terms = rows.select("id", "split", F.explode("terms").alias("term")).groupBy("id", "split", "term").agg(
        F.count(F.lit(1)).alias("term_count"))
    train_terms = doc_terms.filter(F.col("split") == "train").select("id", "term", "term_count")
    vocab = vocabulary(train_terms, VOCAB_SIZE, MIN_DF)
    index = classify.label_index(rows.filter(F.col("split") == "train"))
    return TitleData(rows, doc_terms, index, vocab)


def keyed_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train or test for every title row, from an MD5 bucket of its id."""
    return title_rows(spark, base_dir).select("id", "label", "split")


def title_label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title classes numbered by falling training frequency."""
    return prepare_titles(spark, base_dir).index.select("label", "label_index", "train_rows")


def fit_title_naive_bayes(d: TitleData) -> classify.NaiveBayesModel:
    """Naive Bayes (smoothing 1) fitted on the training titles."""
    train_terms = d.doc_terms.filter(F.col("split") == "train").select("id", "term", "term_count")
    train_rows = d.rows.filter(F.col("split") == "train").select("id", "label")
    return classify.NaiveBayesModel.fit(train_terms, train_rows, d.vocab, smoothing=1.0)


def naive_bayes_predictions(d: TitleData) -> DataFrame:
    """Naive Bayes predictions for the test titles."""
    model = fit_title_naive_bayes(d)
    test_terms = d.doc_terms.filter(F.col("split") == "test").select("id", "term", "term_count")
    test_rows = d.rows.filter(F.col("split") == "test").select("id", "label")
    return model.predict(test_terms, test_rows).select("id", "label", "predicted")


def title_classifier_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Community predicted from the title by multinomial naive Bayes (smoothing 1), on test titles."""
    return naive_bayes_predictions(prepare_titles(spark, base_dir))


def _title_vectors(d: TitleData) -> tuple[DataFrame, DataFrame]:
    terms = classify.collect_vocabulary(d.vocab, VOCAB_SIZE)
    feats = classify.count_vectors(d.rows, "terms", terms)
    idx = F.broadcast(d.index.select("label", F.col("label_index").cast("double")))
    train = feats.filter(F.col("split") == "train").join(idx, "label")
    test = feats.filter(F.col("split") == "test")
    return train, test


def _mllib_predictions(model, test: DataFrame, index: DataFrame) -> DataFrame:
    pred = classify.predicted_labels(model.transform(test), index)
    return pred.select("id", "label", "predicted")


def logistic_predictions(d: TitleData) -> DataFrame:
    """Ridge logistic-regression predictions for the test titles."""
    train, test = _title_vectors(d)
    train = train.persist()
    try:
        model = classify.fit_logistic(train, max_iter=20, reg=0.3, elastic_net=0.0)
    finally:
        train.unpersist()
    return _mllib_predictions(model, test, d.index)


def forest_predictions(d: TitleData, trees: int = 200, depth: int = 10) -> DataFrame:
    """Random-forest predictions for the test titles."""
    train, test = _title_vectors(d)
    train = train.persist()
    try:
        model = classify.fit_forest(train, trees=trees, depth=depth, seed=SEED)
    finally:
        train.unpersist()
    return _mllib_predictions(model, test, d.index)


def title_classifier_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Community predicted from the title by multinomial ridge logistic regression."""
    return logistic_predictions(prepare_titles(spark, base_dir))


def title_classifier_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Community predicted from the title by a seeded random forest of 200 trees of depth 10."""
    return forest_predictions(prepare_titles(spark, base_dir))


# Grid of the logistic-regression search, in ascending order so that the first best point wins ties.
CV_REG = (0.1, 0.3, 0.5)
CV_ELASTIC_NET = (0.0, 0.1, 0.2)
CV_MAX_ITER = (10, 20)


def title_classifier_cross_validation(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold search over the logistic-regression grid, scored by support-weighted F1.

    Folds come from an MD5 bucket of the id.  The best point is refitted on
    all training rows and reported.
    """
    d = prepare_titles(spark, base_dir)
    train, _ = _title_vectors(d)
    train = train.withColumn("fold", classify.md5_bucket("id", folds)).persist()
    points = [(r, e, i) for r in CV_REG for e in CV_ELASTIC_NET for i in CV_MAX_ITER]
    try:
        metrics = classify.cross_validate(train, points, "fold", folds, SEED)
    finally:
        train.unpersist()
    best = max(range(len(points)), key=lambda k: (metrics[k], -k))
    log.info("chosen point: reg_param=%s elastic_net=%s max_iter=%s (refitted on all training rows)", *points[best])
    rows = [(float(r), float(e), int(i), float(m), k == best) for k, ((r, e, i), m) in enumerate(zip(points, metrics))]
    return spark.createDataFrame(rows, "reg_param double, elastic_net double, max_iter int, mean_f1 double, chosen boolean")


def title_model_save_and_rescore(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the whole naive Bayes title model, save it, reload it in a fresh session and rescore."""
    d = prepare_titles(spark, base_dir)
    model = fit_title_naive_bayes(d)
    path = model_dir or run_folder(spark, "title_model")
    model.save(path, overwrite=True)
    test = d.rows.filter(F.col("split") == "test").select("id", "label", "title")
    before = model.predict_titles(test).select("id", "label", F.col("predicted").alias("predicted_before"))
    # A fresh session reads the test titles and the model from storage and scores them without refitting.
    fresh = spark.newSession()
    reloaded = classify.NaiveBayesModel.load(fresh, path)
    fresh_test = title_rows(fresh, base_dir).filter(F.col("split") == "test").select("id", "title")
    scored_path = f"{path}_rescored"
    reloaded.predict_titles(fresh_test).select("id", F.col("predicted").alias("predicted_after")) \
        .write.mode("overwrite").parquet(scored_path)
    after = spark.read.parquet(scored_path)
    return before.join(after, "id").select("id", "label", "predicted_before", "predicted_after")


def title_logistic_save_and_rescore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the whole logistic title model, save it, load it from storage and score the test titles with both."""
    d = prepare_titles(spark, base_dir)
    train = d.rows.filter(F.col("split") == "train").join(
        F.broadcast(d.index.select("label", F.col("label_index").cast("double"))), "label")
    model = classify.title_model(train, classify.collect_vocabulary(d.vocab, VOCAB_SIZE), classify.collect_classes(d.index),
                                 max_iter=20, reg=0.3, elastic_net=0.0)
    path = run_folder(spark, "title_logistic")
    # Saving again replaces the earlier copy, as a scheduled refit does.
    for _ in range(2):
        model.write().overwrite().save(path)
    test = d.rows.filter(F.col("split") == "test").select("id", "label", "title")
    before = model.transform(test).select("id", "label", "title", F.col("predicted").alias("predicted_before"))
    after = PipelineModel.load(path).transform(before)
    return after.select("id", "label", "predicted_before", F.col("predicted").alias("predicted_after"))


def title_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of the naive Bayes title classifier over all class pairs."""
    d = prepare_titles(spark, base_dir)
    classes = classify.collect_classes(d.index)
    cm = confusion_matrix(spark, naive_bayes_predictions(d), classes)
    return cm


def title_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the naive Bayes title classifier."""
    d = prepare_titles(spark, base_dir)
    return classification_report(naive_bayes_predictions(d), classify.collect_classes(d.index))


def title_roc_auc_class_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-zero-against-rest AUC of the naive Bayes title classifier, scored by predicted index."""
    d = prepare_titles(spark, base_dir)
    return class_zero_auc(naive_bayes_predictions(d), d.index)


def title_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression, naive Bayes and random forest on the same test titles."""
    d = prepare_titles(spark, base_dir)
    # All three models read these, so each is computed once.
    d = replace(d, doc_terms=inputs.staged(d.doc_terms), index=inputs.staged(d.index), vocab=inputs.staged(d.vocab))
    classes = classify.collect_classes(d.index)
    preds = {
        "logistic": logistic_predictions(d),
        "naive_bayes": naive_bayes_predictions(d),
        "forest": forest_predictions(d),
    }
    out = None
    for name, p in preds.items():
        # A summary reads the predictions twice; written, each title is scored once.
        row = model_summary(inputs.staged(p), d.index, classes, name)
        out = row if out is None else out.unionByName(row)
    return out


# Sentiment from community, score and featured-creature mentions.

def _featured_topics(spark: SparkSession, base_dir: str) -> tuple[dict[str, list[str]], list[str]]:
    topics = load_dictionary(inputs.keywords(spark, base_dir), "featured")
    order = [t for t in FEATURED_ORDER if t in topics] + sorted(t for t in topics if t not in FEATURED_ORDER)
    return topics, order


def _mention_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    """``(id, subreddit, score, sentiment, flags)`` of the labelled comments, written once for all later steps."""
    topics, order = _featured_topics(spark, base_dir)
    lab = inputs.labelled_comments(spark, base_dir).select("id", "subreddit", "score", "body", "sentiment")
    return inputs.staged(tag_topics(lab, "body", {t: topics[t] for t in order}, prefix="f_").drop("body")), order


def _index_by_count(df: DataFrame, col: str, out: str) -> DataFrame:
    idx = classify.label_index(df.select(F.col(col).alias("label")))
    return idx.select(F.col("label").alias(col), F.col("label_index").alias(out))


def mention_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tabular features for predicting sentiment: community index, score and six mention flags."""
    rows, order = _mention_rows(spark, base_dir)
    comm = _index_by_count(rows, "subreddit", "community_index")
    lab = F.broadcast(_index_by_count(rows, "sentiment", "label_index"))
    out = rows.join(comm, "subreddit").join(lab, "sentiment")
    return out.select("id", F.col("community_index").cast("int"), "score",
                      *[F.col("f_" + t).cast("int") for t in order], F.col("label_index").cast("int"))


@dataclass
class MentionData:
    """Assembled training and test rows of the mention features, with the label index."""

    train: DataFrame
    test: DataFrame
    index: DataFrame
    classes: list[str]


def prepare_mentions(spark: SparkSession, base_dir: str) -> MentionData:
    """Labelled comments as community indicators, score and mention flags, split by key."""
    rows, order = _mention_rows(spark, base_dir)
    rows = classify.keyed_split(rows.filter(F.col("score").isNotNull()), "id", MENTION_TEST_PERCENT)
    train_rows = rows.filter(F.col("split") == "train")
    comm_index = inputs.staged(_index_by_count(train_rows, "subreddit", "community_index"))
    index = classify.label_index(train_rows.select(F.col("sentiment").alias("label")))
    rows = classify.one_hot(rows.join(comm_index, "subreddit", "left"), "community_index", comm_index.count(), "community")
    rows = rows.select("id", "split", F.col("sentiment").alias("label"), "community",
                       F.col("score").cast("double").alias("score_d"),
                       *[F.col("f_" + t).cast("double") for t in order])
    feats = classify.assemble(rows, ["community", "score_d", *["f_" + t for t in order]])
    idx = F.broadcast(index.select("label", F.col("label_index").cast("double")))
    train = feats.filter(F.col("split") == "train").join(idx, "label")
    test = feats.filter(F.col("split") == "test")
    return MentionData(train, test, index, classify.collect_classes(index))


def _mention_model(d: MentionData, kind: str) -> DataFrame:
    train = d.train.persist()
    try:
        if kind == "forest":
            model = classify.fit_forest(train, trees=150, depth=6, seed=SEED)
        elif kind == "ridge":
            model = classify.fit_logistic(train, max_iter=20, reg=0.3, elastic_net=0.0)
        elif kind == "lasso":
            model = classify.fit_logistic(train, max_iter=50, reg=0.3, elastic_net=1.0)
        else:
            raise ValueError(kind)
    finally:
        train.unpersist()
    return _mllib_predictions(model, d.test, d.index)


def mention_sentiment_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment predicted by a seeded random forest of 150 trees of depth 6."""
    return _mention_model(prepare_mentions(spark, base_dir), "forest")


def mention_sentiment_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment predicted by ridge logistic regression (20 iterations, penalty 0.3)."""
    return _mention_model(prepare_mentions(spark, base_dir), "ridge")


def mention_sentiment_lasso(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment predicted by lasso logistic regression (50 iterations, penalty 0.3)."""
    return _mention_model(prepare_mentions(spark, base_dir), "lasso")


def sentiment_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three sentiment classifiers on the same test rows."""
    d = prepare_mentions(spark, base_dir)
    out = None
    for name in ("forest", "ridge", "lasso"):
        row = model_summary(_mention_model(d, name), d.index, d.classes, name)
        out = row if out is None else out.unionByName(row)
    return out
