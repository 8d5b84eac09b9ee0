"""Additive stream views kept as summed deltas over a log of each id's versions and units.

Every arriving comment carries the units it counts in (an hour and
community, or a day and topic), computed with native expressions.  A version
log keeps only ids, versions and units.  When a newer version of an id
arrives, the id leaves its old units (-1) and enters its new ones (+1); older
or equal versions change nothing.  Each micro-batch writes its own versions
and its net deltas, each into a folder of the batch, so a replayed batch
rewrites the same rows.  Late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forum_analytics.operators.corpus import current_versions
from forum_analytics.streaming.comments import comment_stream
from forum_analytics.streaming.versions import VersionLog

# Separator inside an encoded unit key; it cannot occur in community names or topics.
UNIT_SEPARATOR = "\u0001"


def unit_key(*parts: Column) -> Column:
    """One string key for a unit made of several values."""
    return F.concat_ws(UNIT_SEPARATOR, *[p.cast("string") for p in parts])


def unit_changes(log: VersionLog, batch: int) -> DataFrame:
    """``(unit, delta)``: how the batch's rows change the number of current ids in each unit."""
    versions = log.all_rows(before_batch=int(batch) + 1)
    arrived = versions.filter(F.col("batch") == int(batch)).drop("batch")
    earlier = versions.filter(F.col("batch") < int(batch)).drop("batch")
    new = arrived.select(log.key, F.col(log.version).alias("_version"), F.col("units").alias("_units"))
    known = current_versions(earlier.join(new, log.key), log.key, log.version)
    # A newer version replaces the known one; any other leaves again itself.
    leaving = F.when(F.col("_version") > F.col(log.version), F.col("units")).otherwise(F.col("_units"))
    changes = arrived.select(F.explode("units").alias("unit"), F.lit(1).alias("delta")).unionByName(
        known.select(F.explode(leaving).alias("unit"), F.lit(-1).alias("delta")))
    return changes.groupBy("unit").agg(F.sum("delta").alias("delta")).filter("delta != 0")


def run_delta_view(spark: SparkSession, source_dir: str, state_dir: str, units: Column,
                   static: DataFrame | None = None, static_on: str | None = None,
                   files_per_batch: int = 1) -> None:
    """Run an additive view over every arrived comment file, then stop; a later call resumes.

    ``units`` is an ``array<string>`` expression of unit keys over a comment
    row (joined first to ``static`` on ``static_on`` when given, a left join
    against a static table).
    """
    state_dir = state_dir.rstrip("/")
    events = comment_stream(spark, source_dir, files_per_batch)
    if static is not None:
        events = events.join(static, static_on, "left")
    log = VersionLog(spark, f"{state_dir}/versions")

    def each_batch(rows: DataFrame, batch_id: int) -> None:
        log.write_batch(rows, batch_id)
        unit_changes(log, batch_id).write.mode("overwrite").parquet(f"{state_dir}/deltas/batch={int(batch_id)}")

    query = (
        events.select("id", "retrieved_on", units.alias("units")).writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def view_counts(spark: SparkSession, state_dir: str, names: list[str], out: str) -> DataFrame:
    """The view: summed deltas per unit, units with a positive count, keys split back into ``names``."""
    deltas = spark.read.parquet(f"{state_dir.rstrip('/')}/deltas")
    totals = deltas.groupBy("unit").agg(F.sum("delta").alias(out)).filter(F.col(out) > 0)
    parts = F.split(F.col("unit"), UNIT_SEPARATOR)
    return totals.select(*[parts[i].alias(n) for i, n in enumerate(names)], F.col(out).cast("bigint").alias(out))


def hourly_units(topical_flag: str = "_topical") -> Column:
    """The (UTC hour, community) unit of a comment in a topical community, else none."""
    hour = F.col("created_utc") - F.pmod(F.col("created_utc"), F.lit(3600))
    return F.when(F.coalesce(F.col(topical_flag), F.lit(False)), F.array(unit_key(hour, F.col("subreddit")))).otherwise(
        F.array().cast("array<string>"))


def mention_units(topics: dict[str, list[str]]) -> Column:
    """One (UTC day, topic) unit per topic the body mentions."""
    from forum_analytics.functions.time import SECONDS_PER_DAY
    from forum_analytics.operators.keywords import mention_flag

    day = F.floor(F.col("created_utc") / SECONDS_PER_DAY)
    hits = F.array(*[F.when(mention_flag("body", kws) == 1, F.lit(t)) for t, kws in topics.items()])
    return F.transform(F.filter(hits, lambda x: x.isNotNull()), lambda t: unit_key(day, t))
