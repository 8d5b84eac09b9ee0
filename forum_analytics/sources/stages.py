"""Stage tables: steps of a job written once to the shared folder and read from there."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from forum_analytics.session import run_folder

# Where this process has written its stage tables, and the files that each was made from.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_made_from: dict[str, set[str]] = {}


def files_read(df: DataFrame) -> set[str]:
    """The files that ``df`` reads, with those behind the stage tables that it reads."""
    files = set(df.inputFiles())
    for folder in {f.rsplit("/", 1)[0].rsplit("/", 1)[-1] for f in files} & _made_from.keys():
        files |= _made_from[folder]
    return files


def stage_table(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared checkpoint folder, and read back.

    The table cuts the lineage and survives lost executors.  Spark knows its
    size from the files, so a join to a small one is planned as a broadcast
    and one to a large one as a shuffle, without a count beforehand.
    """
    path = run_folder(df.sparkSession, job)
    _made_from[path.rsplit("/", 1)[-1]] = files_read(df)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def drop_stages(*tables: DataFrame) -> None:
    """Delete the files of stage tables of this process that no later step reads."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
