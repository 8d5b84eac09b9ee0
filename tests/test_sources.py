"""Readers and writers: declared schemas, schema-less CSV and the plain Parquet reader."""

from __future__ import annotations

import pytest

from forum_analytics.sources import SUBMISSION_SCHEMA, read_csv, read_parquet, read_table, write_csv, write_stage
from forum_analytics.sources.stages import drop_stages, stage_table


def test_declared_schema_is_applied(spark, sf_small):
    subs = read_table(spark, sf_small, "submissions")
    assert subs.schema == SUBMISSION_SCHEMA
    again = read_parquet(spark, f"{sf_small}/submissions.parquet", SUBMISSION_SCHEMA)
    assert again.count() == subs.count()


def test_csv_without_schema(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, 2.5), ("b", 2, None)], "name string, n int, x double")
    headed = str(tmp_path / "headed")
    bare = str(tmp_path / "bare")
    write_csv(df, headed, header=True)
    write_csv(df, bare, header=False)
    inferred = read_csv(spark, headed, header=True)
    assert inferred.columns == ["name", "n", "x"]
    assert sorted(tuple(r) for r in inferred.collect()) == [("a", 1, 2.5), ("b", 2, None)]
    strings = read_csv(spark, bare, header=False)
    assert strings.columns == ["_c0", "_c1", "_c2"]
    assert sorted(tuple(r) for r in strings.collect()) == [("a", "1", "2.5"), ("b", "2", None)]


def test_csv_keeps_every_text(spark, tmp_path):
    texts = [None, "", "\0", "\0\0", "\0\0\0", "a\0", "\0a", ' " ', ",", "\n", "\r\n\t", "\\", '\\"', "é漢😀", "null"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, body string")
    write_csv(df, str(tmp_path / "texts"), header=False)
    assert sorted(tuple(r) for r in read_csv(spark, str(tmp_path / "texts"), df.schema, header=False).collect()) == list(enumerate(texts))


def test_a_job_may_not_overwrite_what_its_stage_tables_came_from(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.range(5).write.parquet(source)
    staged = stage_table(stage_table(spark.read.parquet(source), "first").filter("id > 1"), "second")
    for write in (write_stage, write_csv):
        with pytest.raises(ValueError, match="reads from it"):
            write(staged.select("id"), source, mode="overwrite")
    write_stage(staged, str(tmp_path / "other"))
    assert spark.read.parquet(source).count() == 5
    drop_stages(staged)
