"""The corpus stages shared by many jobs, built from the archive tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_analytics.operators import corpus
from forum_analytics.sources import read_table
from forum_analytics.sources.stages import stage_table


def submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw submissions table."""
    return read_table(spark, base_dir, "submissions")


def comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw comments table."""
    return read_table(spark, base_dir, "post_comments")


def topical_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current versions of topical submissions."""
    return corpus.topical_submissions(submissions(spark, base_dir))


def staged(df: DataFrame) -> DataFrame:
    """Materialise a stage that a job reads more than once, cutting its lineage.

    The rows are written once to the shared checkpoint folder, so a job that
    ranks communities and then filters by the ranking shuffles the archive
    once, and each later step reads only the columns it uses.
    """
    return stage_table(df, "stage")


def topical_submission_stage(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """The listed columns of the topical submissions, materialised for jobs that read them twice."""
    return staged(topical_submissions(spark, base_dir).select(*columns))


def topical_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The names of the topical communities, written once as a small table."""
    return stage_table(corpus.topical_communities(topical_submissions(spark, base_dir)), "topical_communities")


def topical_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current comment versions in topical communities."""
    return corpus.topical_comments(comments(spark, base_dir), topical_communities(spark, base_dir))


def clean_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topical comments with a body."""
    return corpus.clean_comments(topical_comments(spark, base_dir))


def labelled_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned topical comments with a known sentiment label."""
    labels = read_table(spark, base_dir, "comment_labels")
    return corpus.labelled_comments(clean_comments(spark, base_dir), labels)


def labelled_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(id, subreddit, score, sentiment)`` of the labelled comments; bodies are only checked, never moved."""
    narrow = comments(spark, base_dir).select("id", "retrieved_on", "subreddit", "score", F.col("body").isNotNull().alias("_has_body"))
    clean = corpus.topical_comments(narrow, topical_communities(spark, base_dir)).filter("_has_body")
    labels = read_table(spark, base_dir, "comment_labels")
    return corpus.labelled_comments(clean, labels).select("id", "subreddit", "score", "sentiment")


def comments_with_ids(spark: SparkSession, base_dir: str, ids: DataFrame) -> DataFrame:
    """Current versions of the comments listed in ``ids`` (id), few enough to be sent to every executor."""
    return corpus.current_versions(comments(spark, base_dir).join(F.broadcast(ids), "id", "left_semi"))


def keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic dictionaries."""
    return read_table(spark, base_dir, "topic_keywords")
