"""Panels of regular time series: calendars, gap filling, differences and lags.

A panel is ``(keys..., ts, series_1, ..., series_k)`` with one row per key and
time step.  Lags and differences are built by shifting positions and
regrouping on ``(keys, position)``: one shuffle, no window that would pull a
whole series into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def calendar(spark, start: str, end: str, col: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    span = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias(col))
    return span


def day_position(day: str | Column, start: str) -> Column:
    """Whole days since ``start``: the row position in a complete daily calendar."""
    d = F.col(day) if isinstance(day, str) else day
    return F.datediff(d, F.to_date(F.lit(start)))


def lag_columns(df: DataFrame, keys: Sequence[str], pos: str, cols: Sequence[str], max_lag: int) -> DataFrame:
    """Values of ``cols`` at positions ``pos - j`` for j = 0..max_lag, as ``col__j`` columns.

    Each row is copied forward to the ``max_lag`` later positions and the
    copies are regrouped by ``(keys, pos)``; a position whose history is
    short gets nulls for the missing lags.
    """
    keys = list(keys)
    shifts = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("_j")
    copies = df.select(*keys, pos, shifts, *cols).withColumn("_at", F.col(pos) + F.col("_j"))
    aggs = [F.max(F.when(F.col("_j") == j, F.col(c))).alias(f"{c}__{j}") for j in range(max_lag + 1) for c in cols]
    aggs.append(F.max(F.when(F.col("_j") == 0, F.lit(1))).alias("_present"))
    out = copies.groupBy(*keys, F.col("_at").alias(pos)).agg(*aggs)
    return out.filter(F.col("_present") == 1).drop("_present")


def difference(df: DataFrame, keys: Sequence[str], pos: str, cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """First differences of ``cols``; rows with any null difference are dropped.

    ``extra`` columns of the current row (such as the date) are carried along.
    """
    lagged = lag_columns(df.select(*keys, pos, *extra, *cols), keys, pos, list(cols) + list(extra), 1)
    diffs = [(F.col(f"{c}__0") - F.col(f"{c}__1")).cast("double").alias(c) for c in cols]
    out = lagged.select(*keys, pos, *[F.col(f"{e}__0").alias(e) for e in extra], *diffs)
    return out.dropna(subset=list(cols))


def interpolate_linear(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                       edges: str = "backward") -> DataFrame:
    """Fill nulls linearly by row position between the nearest known values.

    ``edges`` says what happens outside the known values: 'backward' fills
    leading nulls with the first known value, 'forward' fills trailing nulls
    with the last, 'both' does both and 'none' leaves them.  Known values are
    unchanged.  The windows run per key over one series, using running frames
    in both directions so each row is visited once.
    """
    keys = list(keys)
    asc = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    run_asc = asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_desc = desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.withColumn("_pos", F.row_number().over(asc))
    for c in cols:
        known_pos = F.when(F.col(c).isNotNull(), F.col("_pos"))
        out = out.withColumn(f"_{c}_v0", F.last(c, True).over(run_asc)).withColumn(
            f"_{c}_i0", F.last(known_pos, True).over(run_asc))
        out = out.withColumn(f"_{c}_v1", F.last(c, True).over(run_desc)).withColumn(
            f"_{c}_i1", F.last(known_pos, True).over(run_desc))
    for c in cols:
        v0, i0, v1, i1 = (F.col(f"_{c}_{s}") for s in ("v0", "i0", "v1", "i1"))
        inner = v0 + (v1 - v0) * (F.col("_pos") - i0) / (i1 - i0)
        filled = F.when(F.col(c).isNotNull(), F.col(c).cast("double")).when(i0.isNotNull() & i1.isNotNull(), inner)
        if edges in ("backward", "both"):
            filled = filled.when(i0.isNull(), v1.cast("double"))
        if edges in ("forward", "both"):
            filled = filled.when(i1.isNull(), v0.cast("double"))
        out = out.withColumn(c, filled)
    return out.drop("_pos", *[f"_{c}_{s}" for c in cols for s in ("v0", "i0", "v1", "i1")])


def restore_levels(diffs: DataFrame, last_level: DataFrame, keys: Sequence[str], pos: str,
                   series_col: str = "series", value_col: str = "diff") -> DataFrame:
    """Levels from a run of differences: the last known level plus their running sum.

    ``diffs`` is long ``(keys, series, pos, diff)``; ``last_level`` is
    ``(keys, series, level0)``.  The running sum is a window per series over
    the forecast horizon only.
    """
    w = Window.partitionBy(*keys, series_col).orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = diffs.join(last_level, [*keys, series_col])
    return joined.withColumn("level", F.col("level0") + F.sum(value_col).over(w))


def holdout_tail(df: DataFrame, keys: Sequence[str], order: str, n: int = 10, out: str = "split") -> DataFrame:
    """Mark each series' last ``n`` rows 'test' and the rest 'train'.

    The descending row number is computed per key over one series, whose
    length is bounded by the time grid.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn(out, F.when(F.row_number().over(w) <= n, "test").otherwise("train"))
