"""Reports over labelled comments: shares, cross-tabs, timelines, ratios and word weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forum_analytics.functions.text import clean_text, letters_only_tokens, remove_stop_words, word_tokens
from forum_analytics.functions.time import utc_day
from forum_analytics.operators.corpus import SENTIMENTS, top_groups
from forum_analytics.operators.keywords import load_dictionary, tag_topics, topic_long
from forum_analytics.operators.phrases import repeated_lines
from forum_analytics.operators.ranking import top_n_per_group
from forum_analytics.operators.reports import (
    count_by,
    label_crosstab,
    label_ratio,
    label_timeline,
    pivot_series,
    share_of_total,
    topic_label_timeline,
)
from forum_analytics.plans import inputs


def _label_counts(label: str = "sentiment", where: F.Column | None = None) -> list[F.Column]:
    out = []
    for s in SENTIMENTS:
        cond = F.col(label) == s
        if where is not None:
            cond = cond & where
        out.append(F.count_if(cond).alias(s))
    return out


def _label_grid(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s,) for s in SENTIMENTS], "sentiment string")


def overall_sentiment_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each sentiment label among labelled topical comments, in percent (3 places, half to even)."""
    counts = count_by(inputs.labelled_comments(spark, base_dir), ["sentiment"], out="comments")
    full = _label_grid(spark).join(counts, "sentiment", "left").withColumn(
        "comments", F.coalesce("comments", F.lit(0)).cast("bigint"))
    return share_of_total(full, "comments", out="percent")


def sentiment_by_community(spark: SparkSession, base_dir: str) -> DataFrame:
    """Community by sentiment counts, ranked by the positive count."""
    counts = label_crosstab(inputs.labelled_comments(spark, base_dir), "subreddit", "sentiment", SENTIMENTS)
    # One row per community: ranking an aggregate, not the comments.
    w = Window.orderBy(F.col("positive").desc(), F.col("subreddit").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def sentiment_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each sentiment label per UTC month."""
    return label_timeline(inputs.labelled_comments(spark, base_dir), "created_utc", "sentiment", SENTIMENTS,
                          grain="month", period="month")


def positive_ratio(df: DataFrame, keys: list) -> DataFrame:
    """positive / (positive + negative) per key; neutral ignored, keys lacking either side dropped."""
    return label_ratio(df, keys, "sentiment", "positive", "negative")


def daily_positive_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily positive ratio per community."""
    lab = inputs.labelled_comments(spark, base_dir).select("created_utc", "subreddit", "sentiment")
    return positive_ratio(lab, [utc_day("created_utc").alias("day"), "subreddit"])


def daily_positive_ratio_wide(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Daily positive ratio of the ``n`` most labelled communities, one column per community rank."""
    lab = inputs.labelled_comments(spark, base_dir).select("created_utc", "subreddit", "sentiment")
    lab = inputs.staged(lab)
    top = top_groups(lab, "subreddit", n).drop("rows")
    ranked = lab.join(F.broadcast(top), "subreddit")
    ratios = positive_ratio(ranked, [utc_day("created_utc").alias("day"), "rank"])
    return pivot_series(ratios, "day", "rank", "ratio", list(range(1, n + 1)),
                        names=[f"rank{r}_ratio" for r in range(1, n + 1)])


def score_by_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and mean comment score per sentiment label."""
    lab = inputs.labelled_comments(spark, base_dir)
    return lab.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("comments"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score"),
        F.try_divide(F.coalesce(F.sum("score"), F.lit(0)).cast("double"), F.count("score").cast("double")).alias("mean_score"),
    )


def featured_mentions_by_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled comments mentioning each featured creature, per sentiment label (all cells present)."""
    topics = load_dictionary(inputs.keywords(spark, base_dir), "featured")
    lab = inputs.labelled_comments(spark, base_dir).select("sentiment", "body")
    sums = tag_topics(lab, "body", topics, prefix="m_").groupBy("sentiment").agg(
        *[F.sum("m_" + t).alias("m_" + t) for t in topics])
    long = topic_long(sums, ["sentiment"], list(topics), prefix="m_", value_col="comments")
    grid = topic_long(_label_grid(spark).select("sentiment", *[F.lit(0).alias("m_" + t) for t in topics]),
                      ["sentiment"], list(topics), prefix="m_", value_col="zero")
    out = grid.join(long, ["sentiment", "topic"], "left")
    return out.select("topic", "sentiment", F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"))


def show_sentiment_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily labelled comments mentioning the animated show, per sentiment label."""
    topics = load_dictionary(inputs.keywords(spark, base_dir), "show")
    lab = inputs.labelled_comments(spark, base_dir).select("created_utc", "sentiment", "body")
    return topic_label_timeline(lab, "created_utc", "body", topics.get("show", []), "sentiment", SENTIMENTS,
                                grain="day", period="day")


def top_scored_by_label(lab: DataFrame, n: int = 10_000) -> DataFrame:
    """Each label's ``n`` best-scored comments: score descending, nulls last, ties by id."""
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    return top_n_per_group(lab, ["sentiment"], order, n, rank_col="rank", salt_key="id")


def top_scored_bodies(spark: SparkSession, base_dir: str, n: int) -> DataFrame:
    """``(sentiment, rank, id, score, body)`` of each label's best-scored comments.

    Only ids and scores are ranked; the bodies of the at most ``3 * n``
    comments left are then fetched from the archive.
    """
    top = inputs.staged(top_scored_by_label(inputs.labelled_scores(spark, base_dir), n))
    return inputs.comments_with_ids(spark, base_dir, top.select("id")).select("id", "body").join(top, "id")


def top_scored_comments_by_sentiment(spark: SparkSession, base_dir: str, n: int = 10_000) -> DataFrame:
    """The best-scored labelled comments of each sentiment label."""
    top = top_scored_bodies(spark, base_dir, n)
    return top.select("sentiment", F.col("rank").cast("int"), "id", "score", "body")


def sentiment_word_weights(spark: SparkSession, base_dir: str, n: int = 10_000, k: int = 200) -> DataFrame:
    """Word-cloud weights: frequent non-stop words in each label's best-scored comments."""
    top = top_scored_bodies(spark, base_dir, n)
    words = top.select("sentiment", F.explode(remove_stop_words(word_tokens("body"))).alias("word"))
    counts = words.groupBy("sentiment", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    kept = top_n_per_group(counts, ["sentiment"], [F.col("occurrences").desc(), F.col("word").asc()], k, rank_col="_r")
    largest = F.max("occurrences").over(Window.partitionBy("sentiment"))
    return kept.select("sentiment", "word", "occurrences", (F.col("occurrences") / largest).alias("weight"))


def line_moods(texts: DataFrame, labels: DataFrame, top: int = 100) -> DataFrame:
    """The most repeated lines of ``texts`` (id, author, words), with the positive share of ``labels`` (id, sentiment).

    The share is positive / (positive + negative) over the labelled texts that
    hold the line and over those that don't, and null where there are neither.
    """
    lines, holders = repeated_lines(texts, top)
    labels = inputs.staged(labels.filter(F.col("sentiment").isin("positive", "negative")).select(
        "id", (F.col("sentiment") == "positive").cast("bigint").alias("positive")))
    sums = [F.count(F.lit(1)), F.coalesce(F.sum("positive"), F.lit(0))]
    total = labels.agg(sums[0].alias("all"), sums[1].alias("all_positive"))
    held = holders.join(labels, "id").groupBy("rank").agg(sums[0].alias("with"), sums[1].alias("with_positive"))
    out = lines.join(held, "rank", "left").fillna(0, ["with", "with_positive"]).join(F.broadcast(total))
    share = [F.try_divide(a.cast("double"), b.cast("double")) for a, b in (
        (F.col("with_positive"), F.col("with")),
        (F.col("all_positive") - F.col("with_positive"), F.col("all") - F.col("with")))]
    return out.select("rank", "line", "words", "authors", "comments", share[0].alias("share_with"), share[1].alias("share_without"))


def quoted_lines_and_mood(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 lines that most people repeat word for word, and the mood of comments with and without them.

    Case and punctuation don't matter; deleted accounts are nobody.
    """
    words = F.transform(letters_only_tokens(clean_text("body")), F.lower)
    author = F.when(F.col("author") != "[deleted]", F.col("author"))
    texts = inputs.clean_comments(spark, base_dir).select("id", author.alias("author"), words.alias("words"))
    return line_moods(texts, inputs.labelled_scores(spark, base_dir).select("id", "sentiment"))
