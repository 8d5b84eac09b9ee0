"""Report operators on small tables with nulls, NaN and gaps."""

from __future__ import annotations

from pyspark.sql import functions as F

from forum_analytics.operators import reports


def test_missing_counts_test_nan_only_in_float_columns(spark):
    # The string 'nan' is a value (an author can be named that); only float NaN is missing.
    df = spark.createDataFrame([("abc", 1.0), ("nan", float("nan")), (None, None)], "s string, d double")
    row = reports.missing_counts(df, ["s", "d"]).first()
    assert (row.s, row.d) == (1, 2)
    assert reports.missing_rows(df, ["s", "d"]).count() == 2
    assert [r.s for r in reports.drop_missing(df, ["s", "d"]).collect()] == ["abc"]


def test_pivot_by_key_keeps_gaps_as_null(spark):
    df = spark.createDataFrame([("d1", "a", 1), ("d1", "b", 2), ("d2", "a", 3)], "day string, c string, v long")
    got = {r.day: (r.a, r.b) for r in reports.pivot_series(df, "day", "c", "v", ["a", "b"]).collect()}
    assert got == {"d1": (1, 2), "d2": (3, None)}
    filled = {r.day: r.b for r in reports.pivot_series(df, "day", "c", "v", ["a", "b"], fill=0).collect()}
    assert filled == {"d1": 2, "d2": 0}


def test_align_series_keeps_both_sides(spark):
    a = spark.createDataFrame([(1, 10.0), (2, 20.0)], "day int, x double")
    b = spark.createDataFrame([(2, 5.0), (3, 6.0)], "day int, y double")
    got = sorted(tuple(r) for r in reports.align_series([a, b], "day").collect())
    assert got == [(1, 10.0, None), (2, 20.0, 5.0), (3, None, 6.0)]


def test_filters(spark):
    df = spark.createDataFrame([("Glimmon",), ("GLIMMONX",), ("chess",), (None,)], "s string")
    assert reports.filter_keywords(df, "s", ["glimmon"]).count() == 2
    assert reports.exclude_values(df, "s", ["chess"]).count() == 2
    assert reports.filter_values(df, {"s": ["chess", "Glimmon"]}).count() == 2


def test_shares_and_crosstab(spark):
    df = spark.createDataFrame([("x", "positive")] * 1 + [("y", "negative")] * 63, "g string, sentiment string")
    counts = reports.count_by(df, ["g"])
    shares = {r.g: r.share for r in reports.share_of_total(counts, "count").collect()}
    assert shares == {"x": 1.562, "y": 98.438}
    tab = {r.g: (r.positive, r.negative) for r in
           reports.label_crosstab(df, "g", "sentiment", ["positive", "negative"]).collect()}
    assert tab == {"x": (1, 0), "y": (0, 63)}


def test_top_contributors_skip_ranks(spark):
    df = spark.createDataFrame([(f"a{i}", i) for i in range(10)] + [("[deleted]", 100)], "author string, n long")
    got = [r.author for r in reports.top_contributors(df, "author", "n", 3, exclude=["[deleted]"], offset=2)
           .orderBy("rank").collect()]
    assert got == ["a7", "a6", "a5"]


def test_topic_counts_include_empty_topics(spark):
    df = spark.createDataFrame([("a cat",), ("dog",), (None,)], "t string")
    got = {r.topic: r["count"] for r in reports.topic_totals(df, "t", {"cat": ["cat"], "owl": ["owl"]}).collect()}
    assert got == {"cat": 1, "owl": 0}
    wide = reports.topic_counts_by(df, "t", {"cat": ["cat"]}, [F.lit(1).alias("k")], long=False).first()
    assert wide.cat == 1
