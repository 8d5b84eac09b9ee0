"""Writers for stage tables and CSV reports, and the matching CSV reader."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forum_analytics.sources.stages import files_read

# CSV settings that keep free text exact: RFC 4180 quote doubling, no
# whitespace trimming, and null kept apart from the empty string.  A null is
# written as an unquoted empty field and the empty string as "".  On read the
# unquoted empty field is mapped to a NUL marker that Spark turns back into
# null; a value of nothing but NUL characters is stored with one more of them.
_CSV_WRITE = {
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
    "encoding": "UTF-8",
}
_CSV_READ = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "\u0000",
    "mode": "FAILFAST",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def _normalise(path: str) -> str:
    path = path.rstrip("/")
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path if "://" in path else os.path.abspath(path)


def _reads_from(df: DataFrame, target: str) -> bool:
    """True when ``target`` holds, or lies inside, a file the plan of ``df`` reads."""
    target = _normalise(target)
    for f in files_read(df):
        src = _normalise(f)
        if src == target or src.startswith(target + "/") or target.startswith(src + "/"):
            return True
    return False


def write_stage(df: DataFrame, path: str, mode: str = "error", partition_by: tuple[str, ...] = ()) -> None:
    """Write a Parquet stage table, refusing a target the job itself reads.

    Overwriting a path while reading it deletes the source before the job has
    read it; the check runs before any data moves, on the plan's input files
    and on those behind the stage tables of the job.
    """
    if _reads_from(df, path):
        raise ValueError(f"refusing to write {path}: the job reads from it")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _map_strings(df: DataFrame, pattern: str, change: Callable[[Column], Column]) -> DataFrame:
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({n: F.when(F.col(f"`{n}`").rlike(pattern), change(F.col(f"`{n}`"))).otherwise(F.col(f"`{n}`")) for n in names})


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "error") -> None:
    """Write CSV that round-trips any text exactly (see ``read_csv``)."""
    if _reads_from(df, path):
        raise ValueError(f"refusing to write {path}: the job reads from it")
    df = _map_strings(df, r"\A\x00+\z", lambda c: F.concat(c, F.lit("\0")))
    df.write.mode(mode).options(**_CSV_WRITE).option("header", str(header).lower()).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, header: bool = True) -> DataFrame:
    """Read CSV written by ``write_csv``.

    Give a schema wherever one is known; without it a headed file gets
    inferred types and a headerless one string columns ``_c0, _c1, ...``.
    """
    reader = spark.read.options(**_CSV_READ).option("header", str(header).lower())
    if schema is not None:
        reader = reader.schema(schema)
    elif header:
        reader = reader.option("inferSchema", "true")
    return _map_strings(reader.csv(path), r"\A\x00{2,}\z", lambda c: F.substring(c, 2, 2**31 - 1))
