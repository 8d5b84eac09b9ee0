"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = (
    "submissions", "post_comments", "comment_labels", "daily_prices",
    "topic_keywords", "lemmas", "word_vectors", "sentiment_lexicon",
)


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], places: int = 6) -> None:
    a = sorted((tuple(_norm(v, places) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v, places) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"row {x} != expected {y}"
