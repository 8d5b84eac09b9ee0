"""Text and tabular classifiers: keyed splits, a closed-form naive Bayes and MLlib models.

Naive Bayes has a closed form, so it is fitted with aggregates and stored as
tables; scoring is a join of document terms to per-class log counts.
Logistic regression and random forests use MLlib on assembled vectors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (
    CountVectorizerModel,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forum_analytics.functions.text import ASCII_NON_WORD, word_tokens
from forum_analytics.operators.terms import document_term_counts
from forum_analytics.sources.stages import stage_table

# Words left out of title terms: link fragments and the commonest article.
TITLE_STOP_WORDS = ("http", "https", "amp", "rt", "t", "c", "the")
# Most classes that a logistic model may have: it keeps a coefficient per class and term on the driver.
MAX_CLASSES = 1_000


def md5_bucket(key: str | Column, buckets: int) -> Column:
    """First 8 hex digits of MD5(UTF-8 key) as an integer, modulo ``buckets``.

    The bucket depends only on the key, never on partitioning or run.
    """
    k = F.col(key) if isinstance(key, str) else key
    return (F.conv(F.substring(F.md5(k), 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def keyed_split(df: DataFrame, key: str, test_percent: int) -> DataFrame:
    """Adds ``split``: 'test' when the key's MD5 bucket (of 100) is below ``test_percent``."""
    return df.withColumn("split", F.when(md5_bucket(key, 100) < test_percent, "test").otherwise("train"))


def split_train_test(df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int = 100,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Train and test rows.

    With ``key`` the split comes from an MD5 bucket of the key, so it does not
    depend on partitioning or on the run; without it, a seeded ``randomSplit``.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    test_percent = int(round(100 * weights[1] / sum(weights)))
    marked = keyed_split(df, key, test_percent)
    return (marked.filter(F.col("split") == "train").drop("split"),
            marked.filter(F.col("split") == "test").drop("split"))


def title_terms(title: str | Column) -> Column:
    """Lowercased ASCII word pieces of a title without the title stop words."""
    return F.filter(word_tokens(title), lambda x: ~x.isin(list(TITLE_STOP_WORDS)))


def label_index(train: DataFrame, label: str = "label") -> DataFrame:
    """Classes numbered from 0 by falling training frequency, ties by label ascending."""
    counts = train.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("train_rows"))
    w = Window.orderBy(F.col("train_rows").desc(), F.col("label").asc())
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("int"))


def collect_classes(index: DataFrame) -> list[str]:
    """Class names in index order; the class table is checked to be small first."""
    rows = index.orderBy("label_index").limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes")
    return [r["label"] for r in rows]


@dataclass
class NaiveBayesModel:
    """Multinomial naive Bayes with additive smoothing, held as three small tables.

    ``classes``: ``(label, label_index, train_rows, log_prior, log_denominator)``;
    ``weights``: ``(term, label, log_count)`` for the terms a class has seen;
    ``vocab``: ``(term)``.  Scores are ``log_prior + sum_t x_t (log_count_t - log_denominator)``,
    where an unseen term's log count is ``ln(smoothing)``.
    """

    classes: DataFrame
    weights: DataFrame
    vocab: DataFrame
    smoothing: float = 1.0
    stop_words: tuple[str, ...] = TITLE_STOP_WORDS
    vocab_size: int | None = None

    def predict_titles(self, docs: DataFrame, id_col: str = "id", text_col: str = "title") -> DataFrame:
        """Tokenise ``text_col`` as in training and predict; the whole model travels with the tables."""
        stop = list(self.stop_words)
        terms = F.filter(word_tokens(text_col), lambda x: ~x.isin(stop))
        doc_terms = document_term_counts(docs.select(id_col, text_col), id_col, terms)
        return self.predict(doc_terms, docs, id_col)

    @staticmethod
    def fit(train_terms: DataFrame, train_rows: DataFrame, vocab: DataFrame, smoothing: float = 1.0,
            stop_words: tuple[str, ...] = TITLE_STOP_WORDS) -> "NaiveBayesModel":
        """``train_terms``: ``(id, term, term_count)``; ``train_rows``: ``(id, label)``; ``vocab``: ``(term, ...)``."""
        index = label_index(train_rows)
        n_train = train_rows.count()
        v = vocab.count()
        terms = train_terms.join(F.broadcast(vocab.select("term")), "term").join(train_rows.select("id", "label"), "id")
        n_ct = terms.groupBy("label", "term").agg(F.sum("term_count").alias("n_ct"))
        n_c = n_ct.groupBy("label").agg(F.sum("n_ct").alias("n_c"))
        classes = index.join(n_c, "label", "left").select(
            "label", "label_index", "train_rows",
            F.log(F.col("train_rows") / F.lit(float(n_train))).alias("log_prior"),
            F.log(F.coalesce("n_c", F.lit(0)) + F.lit(smoothing * v)).alias("log_denominator"),
        )
        weights = n_ct.select("term", "label", F.log(F.col("n_ct") + F.lit(smoothing)).alias("log_count"))
        return NaiveBayesModel(classes, stage_table(weights, "naive_bayes_weights"), vocab.select("term"), smoothing, stop_words, v)

    def predict(self, doc_terms: DataFrame, docs: DataFrame, id_col: str = "id") -> DataFrame:
        """``docs`` with a ``predicted`` label; ties go to the smaller label index.

        A class that has seen none of a document's terms scores by its prior and the
        document's length alone, so the best of those is found once per length.
        Rows are made only for the classes that share a term with the document.
        """
        floor = F.lit(math.log(self.smoothing))
        classes = self.classes.select("label", "label_index", "log_prior", "log_denominator")

        def best(seen: Column) -> Column:
            score = F.col("log_prior") + seen + F.col("_x") * (floor - F.col("log_denominator"))
            return F.max(F.struct(score.alias("score"), (-F.col("label_index")).alias("order"), "label"))

        in_vocab = doc_terms.join(F.broadcast(self.vocab), "term")
        sizes = in_vocab.groupBy(id_col).agg(F.sum("term_count").alias("_x"))
        # Terms a class has seen add (log_count - ln(smoothing)) on top of the floor.
        # The weights are a written table, so Spark chooses the join by their size.
        seen = in_vocab.join(self.weights, "term").groupBy(id_col, "label").agg(
            F.sum(F.col("term_count") * (F.col("log_count") - floor)).alias("_s"))
        seen = seen.join(sizes, id_col).join(classes, "label").groupBy(id_col).agg(best(F.col("_s")).alias("_seen"))
        none = docs.sparkSession.range(1).select(F.col("id").alias("_x"))
        lengths = sizes.select("_x").union(none).distinct()
        unseen = lengths.crossJoin(classes).groupBy("_x").agg(best(F.lit(0.0)).alias("_unseen"))
        scored = docs.join(sizes, id_col, "left").withColumn("_x", F.coalesce("_x", F.lit(0)))
        scored = scored.join(seen, id_col, "left").join(unseen, "_x", "left")
        return scored.withColumn("predicted", F.greatest("_seen", "_unseen")["label"]).drop("_x", "_seen", "_unseen")

    def save(self, path: str, overwrite: bool = True) -> None:
        mode = "overwrite" if overwrite else "error"
        self.classes.write.mode(mode).parquet(f"{path}/classes")
        self.weights.write.mode(mode).parquet(f"{path}/weights")
        self.vocab.write.mode(mode).parquet(f"{path}/vocab")
        spark = self.classes.sparkSession
        meta = json.dumps({"kind": "multinomial_naive_bayes", "smoothing": self.smoothing,
                           "stop_words": list(self.stop_words), "vocab_size": self.vocab_size})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode(mode).json(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NaiveBayesModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        return NaiveBayesModel(spark.read.parquet(f"{path}/classes"), spark.read.parquet(f"{path}/weights"),
                               spark.read.parquet(f"{path}/vocab"), float(meta["smoothing"]),
                               tuple(meta["stop_words"]), meta.get("vocab_size"))


def title_model(train: DataFrame, vocab: Sequence[str], classes: Sequence[str], **settings) -> PipelineModel:
    """One model from raw titles to class names, fitted on ``train`` (title, label_index).

    It holds the tokeniser, the stop words, the vocabulary, the logistic
    regression (``settings`` as for ``fit_logistic``) and the names of the
    classes in index order, so a saved copy needs nothing else to score titles.
    """
    steps = [
        RegexTokenizer(inputCol="title", outputCol="words", pattern=ASCII_NON_WORD, toLowercase=True),
        StopWordsRemover(inputCol="words", outputCol="terms", stopWords=list(TITLE_STOP_WORDS)),
        CountVectorizerModel.from_vocabulary(list(vocab), inputCol="terms", outputCol="features"),
    ]
    features = PipelineModel(steps).transform(train.select("title", "label_index")).select("features", "label_index").persist()
    try:
        fitted = fit_logistic(features, **settings)
    finally:
        features.unpersist()
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(classes))
    return PipelineModel([*steps, fitted, names])


def collect_vocabulary(vocab: DataFrame, limit: int) -> list[str]:
    """The vocabulary terms in rank order; ``vocab`` has at most ``limit`` rows by construction."""
    rows = vocab.orderBy("rank").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError("vocabulary larger than its limit")
    return [r["term"] for r in rows]


def count_vectors(df: DataFrame, tokens_col: str, terms: Sequence[str], out_col: str = "features") -> DataFrame:
    """Sparse term-count vectors over a fixed vocabulary."""
    cv = CountVectorizerModel.from_vocabulary(list(terms), inputCol=tokens_col, outputCol=out_col)
    return cv.transform(df)


def fit_logistic(train: DataFrame, max_iter: int = 20, reg: float = 0.3, elastic_net: float = 0.0,
                 features: str = "features", label: str = "label_index"):
    """Multinomial logistic regression (ridge with ``elastic_net=0``, lasso with 1)."""
    lr = LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg,
                            elasticNetParam=elastic_net, family="multinomial")
    return lr.fit(train)


def fit_forest(train: DataFrame, trees: int, depth: int, seed: int = 100, features: str = "features",
               label: str = "label_index"):
    """Seeded random forest classifier."""
    rf = RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees, maxDepth=depth, seed=seed)
    return rf.fit(train)


def predicted_labels(predictions: DataFrame, index: DataFrame, out_col: str = "predicted") -> DataFrame:
    """Map MLlib's numeric prediction back to class names through the label index."""
    idx = F.broadcast(index.select(F.col("label_index").cast("double").alias("prediction"),
                                   F.col("label").alias(out_col)))
    return predictions.join(idx, "prediction", "left")


def one_hot(df: DataFrame, index_col: str, size: int, out_col: str) -> DataFrame:
    """A sparse vector with a 1 at each index in ``0..size-2``; the last category, unknown ones and null are all 0.

    The plan holds one column whatever the number of categories.
    """
    width = max(size, 2)
    known = F.when(F.col(index_col) < size - 1, F.col(index_col)).otherwise(width - 1).cast("double")
    categories = df.sparkSession.range(width).select(F.col("id").cast("double").alias("_index"))
    encoder = OneHotEncoder(inputCol="_index", outputCol=out_col, dropLast=True).fit(categories)
    return encoder.transform(df.withColumn("_index", known)).drop("_index")


def cross_validate(train: DataFrame, points: Sequence[tuple[float, float, int]], fold_col: str, folds: int,
                   seed: int = 100) -> list[float]:
    """Mean support-weighted F1 of the logistic regression at each (penalty, mixing, iterations) over keyed folds."""
    lr = LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial")
    maps = [{lr.regParam: r, lr.elasticNetParam: e, lr.maxIter: i} for r, e, i in points]
    evaluator = MulticlassClassificationEvaluator(labelCol="label_index", predictionCol="prediction",
                                                  metricName="weightedFMeasure")
    cv = CrossValidator(estimator=lr, estimatorParamMaps=maps, evaluator=evaluator, foldCol=fold_col,
                        numFolds=folds, parallelism=8, seed=seed)
    return list(cv.fit(train).avgMetrics)


def assemble(df: DataFrame, inputs: Sequence[str], out_col: str = "features") -> DataFrame:
    """Concatenate numeric columns into one feature vector."""
    return VectorAssembler(inputCols=list(inputs), outputCol=out_col, handleInvalid="keep").transform(df)


