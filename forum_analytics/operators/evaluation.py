"""Classifier evaluation computed from prediction rows with aggregates.

Only class-by-class counts are aggregated; no prediction leaves the cluster.
Every measure is recomputable from the ``(label, predicted)`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _safe_div(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), F.nullif(b, F.lit(0)).cast("double")), F.lit(0.0))


def confusion_matrix(spark: SparkSession, pred: DataFrame, classes: Sequence[str], label: str = "label",
                     predicted: str = "predicted") -> DataFrame:
    """Counts by actual and predicted class over the full class grid, empty cells as 0."""
    counts = pred.groupBy(F.col(label).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual string, predicted string")
    out = grid.join(counts, ["actual", "predicted"], "left")
    return out.select("actual", "predicted", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def per_class_counts(pred: DataFrame, classes: Sequence[str], label: str = "label",
                     predicted: str = "predicted") -> DataFrame:
    """One row: total rows, correct rows, and per class true positives, predicted and actual counts."""
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == F.col(predicted)).alias("correct")]
    for i, c in enumerate(classes):
        aggs += [
            F.count_if((F.col(label) == c) & (F.col(predicted) == c)).alias(f"tp{i}"),
            F.count_if(F.col(predicted) == c).alias(f"pp{i}"),
            F.count_if(F.col(label) == c).alias(f"ap{i}"),
        ]
    return pred.agg(*aggs)


def classification_report(pred: DataFrame, classes: Sequence[str], label: str = "label",
                          predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy and macro and weighted averages.

    A zero denominator gives 0.
    """
    counts = per_class_counts(pred, classes, label, predicted)
    rows = []
    precisions, recalls, f1s, supports = [], [], [], []
    for i, c in enumerate(classes):
        p = _safe_div(F.col(f"tp{i}"), F.col(f"pp{i}"))
        r = _safe_div(F.col(f"tp{i}"), F.col(f"ap{i}"))
        f = _safe_div(2 * p * r, p + r)
        precisions.append(p)
        recalls.append(r)
        f1s.append(f)
        supports.append(F.col(f"ap{i}"))
        rows.append(F.struct(F.lit(c).alias("row_name"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                             F.col(f"ap{i}").cast("bigint").alias("support")))
    acc = _safe_div(F.col("correct"), F.col("n"))
    rows.append(F.struct(F.lit("accuracy").alias("row_name"), acc.alias("precision"), acc.alias("recall"),
                         acc.alias("f1"), F.col("n").cast("bigint").alias("support")))
    k = float(len(classes))

    def macro(xs):
        total = F.lit(0.0)
        for x in xs:
            total = total + x
        return total / k

    def weighted(xs):
        total = F.lit(0.0)
        for x, s in zip(xs, supports):
            total = total + x * s
        return _safe_div(total, F.col("n"))

    rows.append(F.struct(F.lit("macro avg").alias("row_name"), macro(precisions).alias("precision"),
                         macro(recalls).alias("recall"), macro(f1s).alias("f1"),
                         F.col("n").cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("row_name"), weighted(precisions).alias("precision"),
                         weighted(recalls).alias("recall"), weighted(f1s).alias("f1"),
                         F.col("n").cast("bigint").alias("support")))
    return counts.select(F.inline(F.array(*rows)))


def class_zero_auc(pred: DataFrame, index: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """ROC AUC of class index 0 against the rest, scored by the predicted class index.

    Rows are negative when the actual class has index 0.  Ties count one
    half; null when either side is empty.  Scores take at most one value per
    class, so the ranking runs over a class-sized table.
    """
    idx = F.broadcast(index.select(F.col("label").alias("_l"), F.col("label_index").alias("_i")))
    scored = pred.join(idx.select(F.col("_l").alias(label), F.col("_i").alias("_actual")), label, "left")
    scored = scored.join(idx.select(F.col("_l").alias(predicted), F.col("_i").alias("score")), predicted, "left")
    is_neg = F.coalesce(F.col("_actual"), F.lit(-1)) == 0
    by_score = scored.groupBy("score").agg(F.count_if(~is_neg).alias("pos"), F.count_if(is_neg).alias("neg"))
    below = F.coalesce(F.sum("neg").over(Window.orderBy(F.col("score").asc_nulls_first())
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pairs = by_score.withColumn("_wins", F.col("pos") * (below + 0.5 * F.col("neg")))
    totals = pairs.agg(F.sum("_wins").alias("w"), F.sum("pos").alias("p"), F.sum("neg").alias("q"))
    return totals.select(F.try_divide(F.col("w"), (F.col("p") * F.col("q")).cast("double")).alias("auc"))


def model_summary(pred: DataFrame, index: DataFrame, classes: Sequence[str], model: str,
                  label: str = "label", predicted: str = "predicted") -> DataFrame:
    """One row: accuracy, support-weighted precision, recall and F1, and the class-zero AUC."""
    report = classification_report(pred, classes, label, predicted)
    measures = report.select(
        F.inline(F.array(
            F.struct(F.lit("accuracy").alias("m"), F.when(F.col("row_name") == "accuracy", F.col("f1")).alias("v")),
            F.struct(F.lit("precision").alias("m"), F.when(F.col("row_name") == "weighted avg", F.col("precision")).alias("v")),
            F.struct(F.lit("recall").alias("m"), F.when(F.col("row_name") == "weighted avg", F.col("recall")).alias("v")),
            F.struct(F.lit("f1").alias("m"), F.when(F.col("row_name") == "weighted avg", F.col("f1")).alias("v")),
        ))
    )
    auc = class_zero_auc(pred, index, label, predicted).select(F.lit("auc").alias("m"), F.col("auc").alias("v"))
    both = measures.unionByName(auc)
    return both.groupBy().agg(
        F.lit(model).alias("model"),
        *[F.max(F.when(F.col("m") == m, F.col("v"))).alias(m) for m in ("accuracy", "precision", "recall", "f1", "auc")]
    )


def one_vs_rest_auc(predictions: DataFrame, label_index: str, probability: str, positive: int) -> float:
    """ROC AUC of class ``positive`` against the rest, ranked by its predicted probability.

    MLlib's evaluator sorts the scores in a distributed job (no binning with
    ``numBins=0``); only the area comes back.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    scored = predictions.select(
        (F.col(label_index) == positive).cast("double").alias("_y"),
        vector_to_array(probability)[positive].alias("_s"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y", metricName="areaUnderROC",
                                              numBins=0)
    return float(evaluator.evaluate(scored))
