"""Shared steps: stage tables, gapless positions, sized broadcasts and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forum_analytics.session import run_folder

# Bytes a written table may have and still be sent to every executor.
BROADCAST_MAX_BYTES = 8_000_000
# Where this process has written its stage tables.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the archive folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, count: int) -> Column:
    """The fold, 0 to ``count`` - 1, that a row belongs to by its key; a null key counts as an empty one."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % count


def stage(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    The table cuts the lineage, survives lost executors, and lets Spark plan
    the steps after it from a measured size.  The shuffle files it was made
    from are of no more use; Spark deletes them once the driver's garbage is
    collected, so that is asked for here instead of waiting for it.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the folders of tables that ``stage`` wrote in this run and that no later step reads."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def sized_broadcast(staged: DataFrame, limit: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """A broadcast of a staged table whose files are at most ``limit`` bytes; larger tables join by shuffle."""
    size = staged._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(staged) if int(str(size)) <= limit else staged


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The record batches in pieces of at most ``rows`` rows, which bounds the memory of a Python worker."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_position(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    A group may hold any share of the rows: it is numbered in sub-groups by a
    hash of ``order``, each starting where the ones before it end.  ``df``
    must be a written table, since it is read twice.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    keys = [*group, "_part"]
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = salted.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    ranked = salted.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    return ranked.join(bases, keys).withColumn(name, F.col("_base") + F.col("_rank")).select(*df.columns, name)


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """The smallest reachable node of every node in ``edges`` (columns ``a`` and ``b``), as ``(node, component)``.

    Alternates two contractions until nothing changes: every node's larger
    neighbours are attached to its smallest neighbour, then its smaller ones.
    The number of passes grows with the logarithm of the longest chain, and
    each pass writes its links to the shared folder.
    """

    def attach(links: DataFrame, larger: bool) -> DataFrame:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
        hubs = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("hub"))
        kept = both.where("b > a") if larger else both
        moved = kept.join(hubs, "a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
        if not larger:
            moved = moved.unionByName(hubs.select("a", F.col("hub").alias("b")))
        return moved.where("a != b").distinct()

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links = stage(links, job)
    seen = None
    while True:
        links = stage(attach(attach(links, larger=True), larger=False), job)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
