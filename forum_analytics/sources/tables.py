"""Declared schemas of the archive tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("over_18", T.BooleanType()),
    ]
)

COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("controversiality", T.LongType()),
    ]
)

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

LABEL_SCHEMA = T.StructType(
    [
        T.StructField("comment_id", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
    ]
)

KEYWORD_SCHEMA = T.StructType(
    [
        T.StructField("dictionary", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("keyword", T.StringType()),
    ]
)

DECLARED = {
    "submissions": SUBMISSION_SCHEMA,
    "post_comments": COMMENT_SCHEMA,
    "daily_prices": PRICE_SCHEMA,
    "comment_labels": LABEL_SCHEMA,
    "topic_keywords": KEYWORD_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Path of a table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of the archive, with its declared schema when it has one.

    A declared schema avoids a footer-inference pass over every file and makes a
    drifted file fail loudly instead of silently changing types.
    """
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a Parquet file or folder at any path, optionally with a declared schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
