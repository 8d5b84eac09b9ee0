"""Community activity: the flagship daily report and the influential-author reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forum_analytics.functions.time import utc_day
from forum_analytics.operators.classify import title_terms
from forum_analytics.operators.corpus import in_top_groups, top_groups
from forum_analytics.operators.ranking import ranked_top, top_n_per_group
from forum_analytics.operators.reports import align_series, count_by, pivot_series
from forum_analytics.plans import inputs
from forum_analytics.session import run_folder
from forum_analytics.sources import read_csv, write_csv

DAILY_ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("rank1_replies", T.LongType()),
        T.StructField("rank2_replies", T.LongType()),
        T.StructField("rank3_replies", T.LongType()),
    ]
)


def daily_replies_by_rank(topical_subs: DataFrame, n: int = 3) -> DataFrame:
    """Daily summed replies of the ``n`` largest communities, one column per rank.

    Replies count on the submission's UTC day.  A cell is null when that
    community posted nothing that day; null reply counts add nothing.
    """
    top = top_groups(topical_subs, "subreddit", n)
    rows = in_top_groups(topical_subs.select("subreddit", "created_utc", "num_comments"), top, "subreddit")
    rows = rows.select(utc_day("created_utc").alias("day"), "rank",
                       F.coalesce(F.col("num_comments"), F.lit(0)).alias("replies"))
    return pivot_series(rows, "day", "rank", "replies", list(range(1, n + 1)),
                        names=[f"rank{r}_replies" for r in range(1, n + 1)])


def daily_activity_top_communities(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily replies received by the three largest topical communities, written as a headed CSV report.

    The report is written newest day first and the rows are read back from it.
    """
    subs = inputs.topical_submission_stage(spark, base_dir, ["subreddit", "created_utc", "num_comments"])
    daily = daily_replies_by_rank(subs, 3)
    path = out_dir or run_folder(spark, "daily_activity")
    write_csv(daily.orderBy(F.col("day").desc()), path, header=True)
    return read_csv(spark, path, DAILY_ACTIVITY_SCHEMA, header=True)


def _author_replies(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    subs = inputs.topical_submission_stage(spark, base_dir, ["id", "author", "subreddit", "title", "num_comments"])
    top3 = top_groups(subs, "subreddit", 3)
    in_top = in_top_groups(subs, top3, "subreddit").drop("rank")
    per_author = in_top.groupBy("author").agg(F.sum("num_comments").alias("replies"))
    return in_top, per_author


def _ranked_authors(per_author: DataFrame, first_rank: int, last_rank: int) -> DataFrame:
    order = [F.col("replies").desc_nulls_last(), F.col("author").asc_nulls_last()]
    ranked = ranked_top(per_author, order, last_rank)
    return ranked.filter(F.col("rank") >= first_rank).select(
        F.col("rank").cast("int").alias("rank"), "author", F.col("replies").cast("bigint").alias("replies")
    )


def influential_authors(spark: SparkSession, base_dir: str, first_rank: int = 5, last_rank: int = 14) -> DataFrame:
    """Authors ranked by replies to their submissions in the three largest topical communities.

    Ranks ``first_rank`` to ``last_rank`` are kept: the first places go to
    deleted accounts and bots, which the analysis skips.
    """
    _, per_author = _author_replies(spark, base_dir)
    return _ranked_authors(per_author, first_rank, last_rank)


def influential_author_top_posts(spark: SparkSession, base_dir: str, posts: int = 10) -> DataFrame:
    """Each influential author's most answered submissions in the three largest topical communities."""
    in_top, per_author = _author_replies(spark, base_dir)
    authors = _ranked_authors(per_author, 5, 14).select(F.col("author").alias("_author"))
    # At most ten authors: broadcasting them is bounded by construction.
    theirs = in_top.join(F.broadcast(authors), in_top["author"].eqNullSafe(authors["_author"]), "left_semi")
    order = [F.col("num_comments").desc_nulls_last(), F.col("id").asc()]
    ranked = top_n_per_group(theirs, ["author"], order, posts, rank_col="post_rank")
    return ranked.select(
        "author", F.col("post_rank").cast("int").alias("post_rank"), "id", "subreddit", "title", "num_comments"
    )


def daily_posts_and_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """New submissions and new comments of every topical community per UTC day.

    The two series cover different days and are aligned by a full outer join:
    a kind that is absent on a day is null, not 0.
    """
    keys = [utc_day("created_utc").alias("day"), "subreddit"]
    submissions = count_by(inputs.topical_submissions(spark, base_dir), keys, "submissions")
    comments = count_by(inputs.topical_comments(spark, base_dir), keys, "comments")
    total = F.coalesce("submissions", F.lit(0)) + F.coalesce("comments", F.lit(0))
    return align_series([submissions, comments], ["day", "subreddit"]).select(
        "day", "subreddit", "submissions", "comments", total.alias("total"))


def peak_day_words(posts: DataFrame, peaks: int = 3, words: int = 10) -> DataFrame:
    """The ``peaks`` days with most replies and, for each, the ``words`` title words that set it apart.

    ``posts`` (created_utc, num_comments, title) is read twice, so give a
    written table.  A word's excess is the number of the day's titles that
    hold it beyond its share of all titles; words are ranked by the exact
    whole-number form of it.
    """
    dated = posts.withColumn("day", utc_day("created_utc"))
    daily = dated.groupBy("day").agg(F.coalesce(F.sum("num_comments"), F.lit(0)).alias("replies"),
                                     F.count(F.lit(1)).alias("_day_titles"))
    top = ranked_top(daily, [F.col("replies").desc(), F.col("day").asc()], peaks, rank_col="peak")
    all_titles = daily.agg(F.sum("_day_titles")).first()[0]
    # At most ``peaks`` rows are sent to every executor.
    held = dated.join(F.broadcast(top.select("day", "peak")), "day", "left").select(
        "peak", F.explode(F.array_distinct(title_terms("title"))).alias("word"))
    counts = held.groupBy("word").agg(F.count(F.lit(1)).alias("_all"), *[
        F.count_if(F.col("peak") == p).alias(f"_p{p}") for p in range(1, peaks + 1)])
    per_peak = counts.select("word", "_all", F.inline(F.array(*[
        F.struct(F.lit(p).alias("peak"), F.col(f"_p{p}").alias("titles")) for p in range(1, peaks + 1)]))).filter("titles > 0")
    scored = per_peak.join(F.broadcast(top), "peak").withColumn(
        "_order", F.col("titles") * F.lit(all_titles) - F.col("_all") * F.col("_day_titles"))
    best = top_n_per_group(scored, ["peak"], [F.col("_order").desc(), F.col("word").asc()], words)
    excess = F.col("titles") - F.col("_all") * F.col("_day_titles") / F.lit(all_titles)
    return best.select(F.col("peak").cast("int"), "day", "replies", F.col("rank").cast("int"), "word", "titles", excess.alias("excess"))


def explain_activity_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three busiest days of the three largest topical communities and the title words behind each."""
    subs = inputs.topical_submission_stage(spark, base_dir, ["subreddit", "created_utc", "num_comments", "title"])
    return peak_day_words(in_top_groups(subs, top_groups(subs, "subreddit", 3), "subreddit").drop("rank"))


# Accounts that are not people.
NOT_MEMBERS = ("[deleted]", "AutoModerator")


def cohort_activity(posts: DataFrame) -> DataFrame:
    """How many authors of each monthly cohort are active in each later month, from ``posts`` (subreddit, author, created_utc).

    An author's months in a community are few, so they are gathered in one
    shuffle; the first of them is the cohort.  Months without any active
    member of a cohort count 0, up to the last month that has an author at all.
    """
    day = utc_day("created_utc")
    posts = posts.filter(~F.col("author").isin(list(NOT_MEMBERS))).select("subreddit", "author", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
    members = posts.groupBy("subreddit", "author").agg(F.collect_set("month").alias("months")).withColumn("cohort", F.array_min("months"))
    active = inputs.staged(members.select("subreddit", "cohort", F.explode("months").alias("month")).groupBy("subreddit", "cohort", "month").agg(
        F.count(F.lit(1)).alias("active")))
    last = active.agg(F.max("month")).first()[0]
    cohorts = active.filter("month = cohort").select("subreddit", "cohort", F.col("active").alias("members"))
    grid = cohorts.select("*", F.explode(F.sequence("cohort", F.lit(last))).alias("month"))
    filled = grid.join(active, ["subreddit", "cohort", "month"], "left").withColumn("active", F.coalesce("active", F.lit(0)).cast("bigint"))
    name = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return filled.select("subreddit", name.alias("cohort"), (F.col("month") - F.col("cohort")).cast("int").alias("months_later"),
                         "members", "active", (F.col("active") / F.col("members")).alias("retention"))


def member_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of those who first took part in a topical community in a month are active in later months."""
    columns = ["subreddit", "author", "created_utc"]
    submissions = inputs.topical_submissions(spark, base_dir).select(*columns)
    return cohort_activity(submissions.unionByName(inputs.topical_comments(spark, base_dir).select(*columns)))
