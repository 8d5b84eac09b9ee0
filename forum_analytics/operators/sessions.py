"""Sessionisation by inactivity gap without sorting any author's whole history in one task.

Times are cut into buckets of one gap.  Times in one bucket lie less than a
gap apart, so they always share a session, and only the first time of a
bucket can start one.  Each author-bucket is therefore reduced to its first
and last time, and a window over these summaries, whose length is bounded by
the time span and not by the author's activity, finds where sessions start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str, ts: str, event_id: str, gap_seconds: int) -> DataFrame:
    """Sessions of consecutive events of each key at most ``gap_seconds`` apart.

    ``ts`` is epoch seconds.  Returns ``(key, session_start, session_end,
    events)`` with start and end in epoch seconds and ``events`` counting
    distinct ``event_id`` values.
    """
    gap = int(gap_seconds)
    times = events.select(key, ts, event_id).withColumn("_b", F.floor(F.col(ts) / gap))
    buckets = times.groupBy(key, "_b").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    in_order = Window.partitionBy(key).orderBy("_b")
    quiet = F.col("_first") - F.lag("_last").over(in_order)
    starts = buckets.withColumn("_start", F.when(quiet.isNull() | (quiet > gap), F.col("_first")))
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sessions = starts.select(key, "_b", F.max("_start").over(running).alias("session_start"))
    return times.join(sessions, [key, "_b"]).groupBy(key, "session_start").agg(
        F.max(ts).alias("session_end"), F.count_distinct(event_id).alias("events"))
