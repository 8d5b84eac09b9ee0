"""Keyword-mention reports: games, creature families, legendary creatures and variant forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forum_analytics.functions.time import utc_day, utc_month, utc_year
from forum_analytics.operators.keywords import load_dictionary, tag_topics, topic_long
from forum_analytics.operators.reports import share_of_total, topic_counts_by
from forum_analytics.plans import inputs


def _dictionary(spark: SparkSession, base_dir: str, name: str) -> dict[str, list[str]]:
    return load_dictionary(inputs.keywords(spark, base_dir), name)


def game_mentions_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topical submissions per UTC day whose title mentions each game."""
    topics = _dictionary(spark, base_dir, "games")
    subs = inputs.topical_submissions(spark, base_dir).select("created_utc", "title")
    return topic_counts_by(subs, "title", topics, [utc_day("created_utc").alias("day")], out="submissions")


def topic_flags_whole_word(spark: SparkSession, base_dir: str) -> DataFrame:
    """One 0/1 whole-word mention flag per topical comment and games topic."""
    topics = _dictionary(spark, base_dir, "games")
    comm = inputs.topical_comments(spark, base_dir).select("id", "body")
    tagged = tag_topics(comm, "body", topics, prefix="m_", whole_word=True)
    out = topic_long(tagged, ["id"], list(topics), prefix="m_", value_col="flag")
    return out.select("id", "topic", F.col("flag").cast("int"))


def _ranked_totals(df: DataFrame, topics: dict[str, list[str]], count_col: str) -> DataFrame:
    long = topic_counts_by(df, "body", topics, [], out=count_col)
    # One row per topic: the window ranks a dictionary-sized table.
    w = Window.orderBy(F.col(count_col).desc(), F.col("topic").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def family_mention_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned topical comments mentioning each creature family, largest first."""
    topics = _dictionary(spark, base_dir, "families")
    ranked = _ranked_totals(inputs.clean_comments(spark, base_dir).select("body"), topics, "comments")
    return ranked.select("rank", "topic", "comments")


def family_mentions_by_community_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Family mentions in cleaned topical comments per community and UTC year."""
    topics = _dictionary(spark, base_dir, "families")
    clean = inputs.clean_comments(spark, base_dir).select("subreddit", "created_utc", "body")
    out = topic_counts_by(clean, "body", topics, ["subreddit", utc_year("created_utc").alias("year")], out="comments")
    return out.select("subreddit", F.col("year").cast("int"), "topic", "comments")


def legend_mentions_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topical comments per UTC month mentioning each legendary creature."""
    topics = _dictionary(spark, base_dir, "legends")
    comm = inputs.topical_comments(spark, base_dir).select("created_utc", "body")
    return topic_counts_by(comm, "body", topics, [utc_month("created_utc").alias("month")], out="comments")


def variant_mention_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each variant form's share of all variant mentions in topical comments, in percent."""
    topics = _dictionary(spark, base_dir, "variants")
    ranked = _ranked_totals(inputs.topical_comments(spark, base_dir).select("body"), topics, "comments")
    return share_of_total(ranked, "comments", out="proportion").select("rank", "topic", "comments", "proportion")
