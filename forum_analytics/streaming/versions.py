"""An append-only version log of comments and incrementally maintained views over it.

The log is a Parquet folder partitioned by ``batch``.  The current table is
each id's row with the largest ``retrieved_on`` across all batches.  Writing
a batch replaces only that batch's folder, so replaying a micro-batch after a
failure leaves the same rows behind.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forum_analytics.operators.corpus import current_versions
from forum_analytics.sources.stages import drop_stages, stage_table


def _has_data(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(1).count()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


class VersionLog:
    """Rows keyed by ``key`` with a version column; later versions win on read."""

    def __init__(self, spark: SparkSession, path: str, key: str = "id", version: str = "retrieved_on"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.version = version

    def write_batch(self, rows: DataFrame, batch: int) -> None:
        """Store the batch's newest row per key in the folder of that batch, replacing a replayed batch."""
        newest = current_versions(rows, self.key, self.version)
        newest.write.mode("overwrite").parquet(f"{self.path}/batch={int(batch)}")

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Merge a batch: keep only rows that are new ids or newer than the table's current version.

        The comparison excludes the batch's own folder, so merging the same
        batch again rewrites the same rows and changes nothing.
        """
        newest = current_versions(rows, self.key, self.version)
        earlier = self.all_rows()
        if earlier is not None:
            earlier = earlier.filter(F.col("batch") != int(batch))
            known = earlier.join(newest.select(self.key), self.key, "left_semi").groupBy(self.key).agg(
                F.max(self.version).alias("_known"))
            newest = newest.join(known, self.key, "left").filter(
                F.col("_known").isNull() | (F.col(self.version) > F.col("_known"))).drop("_known")
        newest.write.mode("overwrite").parquet(f"{self.path}/batch={int(batch)}")

    def all_rows(self, before_batch: int | None = None) -> DataFrame | None:
        if not _has_data(self.spark, self.path):
            return None
        rows = self.spark.read.parquet(self.path)
        if before_batch is not None:
            rows = rows.filter(F.col("batch") < before_batch)
        return rows

    def current(self) -> DataFrame:
        """One row per key: its newest version in the log."""
        rows = self.all_rows()
        if rows is None:
            raise ValueError(f"no batches in {self.path}")
        return current_versions(rows, self.key, self.version).drop("batch")


class MaintainedView:
    """A result table kept current by recomputing the units a micro-batch touches.

    ``unit`` maps unit column names (an hour, a day, an author) to expressions
    over comment rows, and ``compute(rows)`` turns the current comments of
    some units (with the unit columns attached) into result rows carrying the
    unit columns.  ``columns`` names the comment columns that ``compute``
    reads; the others are left in the log.  Each batch writes the recomputed
    rows of its units plus one marker row per unit, so units that became empty
    are cleared.  Reading takes, per unit, the rows of the latest batch that
    touched it.
    """

    def __init__(self, spark: SparkSession, path: str, unit: dict[str, Column],
                 compute: Callable[[DataFrame], DataFrame], columns: Sequence[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.unit = dict(unit)
        self.compute = compute
        self.columns = columns

    def update(self, log: VersionLog, batch: int) -> None:
        """Recompute the units that any version of an id in ``batch`` belongs to; the batch is in the log."""
        names = list(self.unit)
        versions = log.all_rows(before_batch=int(batch) + 1).withColumns(self.unit)
        columns = self.columns if self.columns is not None else [c for c in versions.columns if c != "batch"]
        versions = versions.select(log.key, log.version, "batch", *[
            c for c in dict.fromkeys([*names, *columns]) if c not in (log.key, log.version)])
        of_key = Window.partitionBy(log.key).orderBy(F.col(log.version).desc())
        whole_key = of_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        # One shuffle tells each id's current version and whether the batch holds the id.
        versions = stage_table(versions.withColumn("_current", F.row_number().over(of_key) == 1).withColumn(
            "_arrived", F.max(F.col("batch") == int(batch)).over(whole_key)).drop("batch"), "view_versions")
        touched = versions.filter("_arrived").select(*names).distinct()
        rows = versions.filter("_current").drop("_current", "_arrived").join(touched, names, "left_semi")
        result = self.compute(rows).withColumn("_marker", F.lit(False))
        marker = touched.withColumn("_marker", F.lit(True))
        out = result.unionByName(marker, allowMissingColumns=True)
        out.write.mode("overwrite").parquet(f"{self.path}/batch={int(batch)}")
        drop_stages(versions)

    def read(self) -> DataFrame:
        names = list(self.unit)
        rows = self.spark.read.parquet(self.path)
        latest = rows.groupBy(*names).agg(F.max("batch").alias("batch"))
        kept = rows.join(latest, [*names, "batch"], "left_semi")
        return kept.filter(~F.col("_marker")).drop("_marker", "batch")
