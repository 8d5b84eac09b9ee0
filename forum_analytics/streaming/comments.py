"""Streaming jobs over arriving comment files: ingest, author sessions and watermarked daily counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_analytics.functions.time import utc_day, utc_timestamp
from forum_analytics.operators.keywords import load_dictionary
from forum_analytics.operators.sessions import sessionize
from forum_analytics.sources.tables import COMMENT_SCHEMA
from forum_analytics.streaming.versions import MaintainedView, VersionLog

NON_AUTHORS = ("[deleted]", "AutoModerator")
SESSION_GAP_SECONDS = 1800


def comment_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Comment files under ``source_dir`` as a stream, with the declared schema, oldest files first."""
    return (
        spark.readStream.schema(COMMENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def run_comment_stream(spark: SparkSession, source_dir: str, state_dir: str,
                       views: dict[str, Callable[[SparkSession, str], MaintainedView]] | None = None,
                       files_per_batch: int = 1, processing_time: str | None = None):
    """Process arriving comment files; a later call resumes from the checkpoint.

    ``state_dir`` holds the checkpoint, the version log and the views.  Each
    micro-batch first lands in the log, then every view recomputes the units
    the batch touched.  Without ``processing_time`` the stream handles every
    file that has arrived, stops and returns the log; with it (for example
    ``"1 minute"``) the query keeps running and is returned to the caller.
    """
    state_dir = state_dir.rstrip("/")
    log = VersionLog(spark, f"{state_dir}/log")
    maintained = {name: make(spark, f"{state_dir}/views/{name}") for name, make in (views or {}).items()}

    def each_batch(rows: DataFrame, batch_id: int) -> None:
        if rows.isEmpty():
            return
        log.write_batch(rows, batch_id)
        for view in maintained.values():
            view.update(log, batch_id)

    writer = (
        comment_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    if processing_time is not None:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return log


def ingested_comments(spark: SparkSession, state_dir: str) -> DataFrame:
    """The deduplicated comment table: each id's newest version seen by the stream."""
    return VersionLog(spark, f"{state_dir.rstrip('/')}/log").current()


def session_view() -> Callable[[SparkSession, str], MaintainedView]:
    """Each author's sessions: comments at most 30 minutes apart."""

    def compute(rows: DataFrame) -> DataFrame:
        people = rows.filter(F.col("author").isNotNull() & ~F.col("author").isin(list(NON_AUTHORS)))
        s = sessionize(people, "author", "created_utc", "id", SESSION_GAP_SECONDS)
        return s.select("author", utc_timestamp("session_start").alias("session_start"),
                        utc_timestamp("session_end").alias("session_end"), F.col("events").alias("comments"))

    return lambda spark, path: MaintainedView(spark, path, {"author": F.col("author")}, compute, ["id", "created_utc"])


def watermarked_daily_counts(spark: SparkSession, source_dir: str, out_dir: str, state_dir: str,
                             watermark: str = "2 days", files_per_batch: int = 1) -> DataFrame:
    """Daily comment counts per community, final once the watermark passes the day's end.

    Event time is ``created_utc``.  Repeated fetches of an id within the
    watermark count once; rows older than the watermark when they arrive are
    dropped, which is the point: each day is written once, after two days of
    event time, to an append-only Parquet sink.
    """
    events = comment_stream(spark, source_dir, files_per_batch).withColumn("event_time", utc_timestamp("created_utc"))
    counted = (
        events.withWatermark("event_time", watermark)
        .dropDuplicatesWithinWatermark(["id"])
        .groupBy(F.window("event_time", "1 day").alias("w"), "subreddit")
        .agg(F.count(F.lit(1)).alias("comments"))
        .select(utc_day(F.unix_seconds(F.col("w.start"))).alias("day"), "subreddit", "comments")
    )
    query = (
        counted.writeStream.outputMode("append").format("parquet")
        .option("path", out_dir).option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(out_dir)


def view_result(spark: SparkSession, state_dir: str, name: str, unit: dict[str, Column]) -> DataFrame:
    """Current rows of a maintained view of a stream's state folder."""
    return MaintainedView(spark, f"{state_dir.rstrip('/')}/views/{name}", unit, lambda rows: rows).read()


def game_topics(keywords: DataFrame) -> dict[str, list[str]]:
    """The games dictionary as topic -> keywords."""
    return load_dictionary(keywords, "games")
