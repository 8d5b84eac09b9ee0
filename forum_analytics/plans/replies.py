"""Jobs over who answers whom: discussion trees and the influence of authors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_analytics.operators import corpus
from forum_analytics.operators.graphs import link_influence, tree_positions
from forum_analytics.plans import inputs
from forum_analytics.sources.stages import stage_table

# Prefixes by which a parent link names a comment and a submission.
COMMENT_PREFIX, SUBMISSION_PREFIX = "t1_", "t3_"
DELETED_AUTHOR = "[deleted]"


def rebuild_comment_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    """How deep each comment sits in its discussion, and the top comment it descends from.

    Only parent links count.  A comment that answers a submission, or a
    comment that the archive lacks, is a top comment at depth 1.
    """
    cur = corpus.current_versions(inputs.comments(spark, base_dir).select("id", "parent_id", "retrieved_on"))
    parent = F.when(F.col("parent_id").startswith(COMMENT_PREFIX), F.substr("parent_id", F.lit(len(COMMENT_PREFIX) + 1)))
    tree = tree_positions(cur.select("id", parent.alias("parent")), "comment_threads")
    return tree.select("id", F.col("top").alias("top_id"), "depth")


def _named(author: str) -> Column:
    return F.col(author) != DELETED_AUTHOR


def author_replies(comments: DataFrame, communities: DataFrame, submissions: DataFrame) -> DataFrame:
    """``(giver, receiver, weight)``: replies between each two different, known authors.

    ``comments`` and ``submissions`` hold current versions.  Only comments in
    ``communities`` count as replies; what they answer may lie anywhere.
    """
    answered = comments.select(F.concat(F.lit(COMMENT_PREFIX), "id").alias("parent_id"), F.col("author").alias("receiver")).unionByName(
        submissions.select(F.concat(F.lit(SUBMISSION_PREFIX), "id").alias("parent_id"), F.col("author").alias("receiver")))
    given = comments.join(communities, "subreddit", "left_semi").select("parent_id", F.col("author").alias("giver"))
    pairs = given.filter(_named("giver")).join(answered.filter(_named("receiver")), "parent_id")
    return pairs.filter("giver != receiver").groupBy("giver", "receiver").agg(F.count(F.lit(1)).alias("weight"))


def author_reply_influence(spark: SparkSession, base_dir: str, rounds: int = 20) -> DataFrame:
    """Authors by the replies they receive in topical communities, where replies of influential authors weigh more."""
    comments = stage_table(corpus.current_versions(inputs.comments(spark, base_dir).select(
        "id", "parent_id", "author", "subreddit", "retrieved_on")), "reply_comments")
    submissions = corpus.current_versions(inputs.submissions(spark, base_dir).select("id", "author", "retrieved_on"))
    links = stage_table(author_replies(comments, inputs.topical_communities(spark, base_dir), submissions), "author_replies")
    found = link_influence(links, rounds)
    return found.select(F.col("node").alias("author"), F.col("received").alias("replies"), "influence")
