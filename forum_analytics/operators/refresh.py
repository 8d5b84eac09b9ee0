"""Daily activity figures that are stored and brought up to date from each new delivery of the archive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forum_analytics.functions.time import utc_day
from forum_analytics.operators.corpus import current_versions, is_topical
from forum_analytics.sources.stages import stage_table

PAIR = ["day", "subreddit"]


def _narrow(submissions: DataFrame) -> DataFrame:
    """Each id's newest version with what the figures need; communities outside the topic stay, since an id may move."""
    rows = submissions.select("id", "retrieved_on", utc_day("created_utc").alias("day"), "subreddit",
                              F.coalesce("num_comments", F.lit(0)).alias("replies"))
    return current_versions(rows)


def _figures(rows: DataFrame, sign: int = 1) -> DataFrame:
    return rows.filter(is_topical("subreddit")).groupBy(*PAIR).agg(
        (F.count(F.lit(1)) * sign).alias("submissions"), (F.sum("replies") * sign).alias("replies"))


@dataclass
class ActivityReport:
    """Submissions and replies per UTC day and topical community, with the version of each id behind them.

    Both are written tables in the shared folder.  ``figures`` is the report:
    (day, subreddit, submissions, replies), without pairs that have no
    submissions.
    """

    versions: DataFrame
    figures: DataFrame

    @staticmethod
    def build(submissions: DataFrame) -> "ActivityReport":
        """The report of all ``submissions`` fetched so far."""
        versions = stage_table(_narrow(submissions), "activity_versions")
        return ActivityReport(versions, stage_table(_figures(versions), "activity_figures"))

    def take_in(self, delivery: DataFrame) -> "ActivityReport":
        """The report after ``delivery``, computed from its rows and the versions they replace.

        A row counts only if it is newer than the stored version of its id, so
        taking in the same delivery again changes nothing.
        """
        known = self.versions.select("id", F.col("retrieved_on").alias("_known"))
        newer = stage_table(_narrow(delivery).join(known, "id", "left").filter(
            F.col("_known").isNull() | (F.col("retrieved_on") > F.col("_known"))).drop("_known"), "newer_versions")
        replaced = self.versions.join(newer.select("id"), "id", "left_semi")
        kept = self.versions.join(newer.select("id"), "id", "left_anti")
        figures = self.figures.unionByName(_figures(newer)).unionByName(_figures(replaced, -1)).groupBy(*PAIR).agg(
            F.sum("submissions").alias("submissions"), F.sum("replies").alias("replies")).filter("submissions > 0")
        return ActivityReport(stage_table(kept.unionByName(newer), "activity_versions"), stage_table(figures, "activity_figures"))

    def changes(self, after: "ActivityReport") -> DataFrame:
        """``(day, subreddit, submissions_before, submissions_after, replies_before, replies_after)`` of every pair that differs."""
        names = ("submissions", "replies")
        before = self.figures.select(*PAIR, *[F.col(c).alias(f"{c}_before") for c in names])
        both = before.join(after.figures.select(*PAIR, *[F.col(c).alias(f"{c}_after") for c in names]), PAIR, "full")
        same = F.col("submissions_before").eqNullSafe(F.col("submissions_after")) & F.col("replies_before").eqNullSafe(F.col("replies_after"))
        return both.filter(~same).select(*PAIR, "submissions_before", "submissions_after", "replies_before", "replies_after")
