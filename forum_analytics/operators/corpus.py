"""Current versions, topical corpus extraction and the labelled comment set.

The archive holds repeated fetches of the same post.  Every analysis works on
each id's current version: the row with the largest ``retrieved_on``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Substrings (compared ignoring ASCII case only) that mark a topical community.
TOPICAL_MARKERS = ("glimmon", "glmn", "quillco")
# Topical-looking communities left out: friend-code and raid-call boards.
EXCLUDED_COMMUNITIES = ("GlimmonGOFriends", "GlimmonRaidCall")
# Sentiment labels, in report order.
SENTIMENTS = ("positive", "negative", "neutral")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: str | Column) -> Column:
    """Lowercase ASCII letters only; every other character is left as it is."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, _UPPER, _LOWER)


def current_versions(df: DataFrame, key: str = "id", version: str = "retrieved_on") -> DataFrame:
    """Keep each key's row with the largest version; exact repeats collapse to one.

    A ``row_number() == 1`` window lets Spark insert a per-partition group
    limit before the shuffle, so only one candidate per key and input
    partition crosses the network.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


def first_versions(df: DataFrame, key: str = "id", version: str = "retrieved_on") -> DataFrame:
    """Keep each key's row with the smallest version (its first arrival)."""
    w = Window.partitionBy(key).orderBy(F.col(version).asc())
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


def is_topical(community: str | Column = "subreddit",
               markers: Sequence[str] = TOPICAL_MARKERS,
               excluded: Sequence[str] = EXCLUDED_COMMUNITIES) -> Column:
    """Predicate: the community name contains a marker (ASCII case ignored) and is not excluded."""
    c = F.col(community) if isinstance(community, str) else community
    lowered = ascii_lower(c)
    hit = F.lit(False)
    for m in markers:
        hit = hit | lowered.contains(m.lower())
    return hit & ~c.isin(list(excluded))


def topical_submissions(submissions: DataFrame) -> DataFrame:
    """Current versions of submissions in topical communities."""
    return current_versions(submissions).filter(is_topical("subreddit"))


def topical_communities(topical_subs: DataFrame) -> DataFrame:
    """Distinct community names of the topical submissions (one small row per community)."""
    return topical_subs.select("subreddit").distinct()


def topical_comments(comments: DataFrame, communities: DataFrame) -> DataFrame:
    """Current comment versions whose community is listed in ``communities``.

    Give the list as a written table (see ``topical_communities``): Spark then
    knows how small it is and filters the comments where they are, instead of
    shuffling them, bodies included, by community.
    """
    return current_versions(comments).join(communities, "subreddit", "left_semi").select(*comments.columns)


def clean_comments(topical_comments_df: DataFrame) -> DataFrame:
    """Topical comments with a body; empty, '[deleted]' and '[removed]' bodies stay."""
    return topical_comments_df.filter(F.col("body").isNotNull())


def labelled_comments(clean: DataFrame, labels: DataFrame, sentiments: Sequence[str] = SENTIMENTS) -> DataFrame:
    """Cleaned comments joined to their sentiment label; unlabelled or unknown labels drop out."""
    lab = labels.select(F.col("comment_id").alias("id"), "sentiment").filter(F.col("sentiment").isin(list(sentiments)))
    return clean.join(lab, "id", "inner")


def top_groups(df: DataFrame, key: str, n: int, rank_col: str = "rank") -> DataFrame:
    """The ``n`` keys with the most rows, ties by key ascending, numbered from 1.

    The limit is part of the plan (a top-k over the partial counts), so the
    result has at most ``n`` rows and is safe to broadcast.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    top = counts.orderBy(F.col("_rows").desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("_rows").desc(), F.col(key).asc())
    return top.withColumn(rank_col, F.row_number().over(w)).select(key, rank_col, F.col("_rows").alias("rows"))


def in_top_groups(df: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is among ``top`` (a bounded top-k), with the rank attached."""
    return df.join(F.broadcast(top.drop("rows")), key, "inner")
