"""General table operators for reports: filters, counts, shares, crosstabs, pivots and alignment.

Each returns a lazy DataFrame.  Grouped operators rely on partial
aggregation, so a hot key is combined on the map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forum_analytics.functions.time import time_bucket
from forum_analytics.operators.keywords import literal_pattern, mention_flag, tag_topics, topic_long


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_keywords(df: DataFrame, col: str, keywords: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` contains any keyword as a substring, ignoring case."""
    pattern = "(?iu)(?:" + "|".join(literal_pattern(k) for k in keywords) + ")"
    return df.filter(F.col(col).rlike(pattern))


def filter_values(df: DataFrame, allowed: Mapping[str, object]) -> DataFrame:
    """Case-sensitive equality, or membership for a list, ANDed across columns."""
    cond = F.lit(True)
    for col, value in allowed.items():
        cond = cond & (F.col(col).isin(list(value)) if isinstance(value, (list, tuple, set)) else (F.col(col) == value))
    return df.filter(cond)


def exclude_values(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    """Rows whose ``col`` is not among ``values``; nulls are dropped too, as with ``!=``."""
    return df.filter(~F.col(col).isin(list(values)))


def _missing(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.col(col).isNull() | F.isnan(col)
    return F.col(col).isNull()


def missing_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a null (or NaN, in float columns only) in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | _missing(df, c)
    return df.filter(cond)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no null (or float NaN) in ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~_missing(df, c)
    return df.filter(cond)


def missing_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the null (or float NaN) count of each column, in one pass."""
    return df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in cols])


def label_indicators(df: DataFrame, col: str, labels: Sequence[str], prefix: str = "") -> DataFrame:
    """A 0/1 column per label value."""
    return df.withColumns({prefix + v: (F.col(col) == v).cast("int") for v in labels})


def explode_words(df: DataFrame, col: str, out: str = "word") -> DataFrame:
    """One row per piece of ``col`` split on single spaces (empty pieces kept), or per array element."""
    dtype = df.schema[col].dataType
    pieces = F.col(col) if isinstance(dtype, T.ArrayType) else F.split(F.col(col), " ", -1)
    return df.withColumn(out, F.explode(pieces))


def explode_fields(df: DataFrame, col: str, fields: Sequence[str]) -> DataFrame:
    """One row per element of the struct array ``col``, with the named fields in its place; empty arrays vanish."""
    rest = [F.col(c) for c in df.columns if c != col]
    return df.select(*rest, F.explode(col).alias(col)).select(*[c for c in df.columns if c != col],
                                                              *[F.col(col)[f].alias(f) for f in fields])


def table_shape(df: DataFrame) -> DataFrame:
    """``(rows, columns)`` of a table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)))


def distinct_keys(df: DataFrame, col: str, count: bool = False) -> DataFrame:
    """The distinct values of ``col``, or their number."""
    if count:
        return df.agg(F.count_distinct(col).alias("distinct"))
    return df.select(col).distinct()


def count_by(df: DataFrame, keys: Sequence[str | Column], out: str = "count") -> DataFrame:
    """Rows per key (``count(*)``, so a null key is counted like any other)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def sum_by(df: DataFrame, keys: Sequence[str | Column], measure: str, out: str | None = None) -> DataFrame:
    """Summed ``measure`` per key."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(out or measure))


def activity_timeline(df: DataFrame, ts: str, group: str, measure: str, grain: str = "day") -> DataFrame:
    """Summed ``measure`` per UTC period and group; periods without rows are absent."""
    return df.groupBy(time_bucket(ts, grain).alias("period"), group).agg(F.sum(measure).alias(measure))


def share_of_total(df: DataFrame, value: str, out: str = "share", scale: int = 3) -> DataFrame:
    """``100 * value / total`` rounded half to even; null when the total is 0.

    The total is a window over the whole (report-sized) table.
    """
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(out, F.bround(F.try_divide(F.col(value) * 100.0, F.nullif(total, F.lit(0)).cast("double")), scale))


def label_crosstab(df: DataFrame, group: str, label: str, labels: Sequence[str]) -> DataFrame:
    """Counts per group with one column per label (0 when none)."""
    return df.groupBy(group).agg(*[F.count_if(F.col(label) == v).alias(v) for v in labels])


def label_timeline(df: DataFrame, ts: str, label: str, labels: Sequence[str], grain: str = "month",
                   period: str = "period") -> DataFrame:
    """Counts per UTC period with one column per label."""
    return df.groupBy(time_bucket(ts, grain).alias(period)).agg(*[F.count_if(F.col(label) == v).alias(v) for v in labels])


def label_daily_counts(df: DataFrame, ts: str, group: str, label: str, value: str) -> DataFrame:
    """Rows of one label per UTC day and group."""
    return count_by(df.filter(F.col(label) == value), [time_bucket(ts, "day").alias("day"), group])


def label_ratio(df: DataFrame, keys: Sequence[str | Column], label: str = "sentiment",
                pos: str = "positive", neg: str = "negative", both: bool = True) -> DataFrame:
    """``pos / (pos + neg)`` per key in one pass; keys lacking either side (or, without ``both``, each side) are dropped."""
    counts = df.groupBy(*keys).agg(F.count_if(F.col(label) == pos).alias(pos), F.count_if(F.col(label) == neg).alias(neg))
    counts = counts.filter((F.col(pos) > 0) & (F.col(neg) > 0) if both else (F.col(pos) + F.col(neg) > 0))
    return counts.withColumn("ratio", F.col(pos) / (F.col(pos) + F.col(neg)))


def topic_counts_by(df: DataFrame, text: str, topics: Mapping[str, Sequence[str]], keys: Sequence[str | Column],
                    long: bool = True, out: str = "count") -> DataFrame:
    """Rows mentioning each topic per key: one aggregate sums every topic flag."""
    tagged = tag_topics(df, text, topics, prefix="_m_")
    n_keys = len(keys)
    sums = tagged.groupBy(*keys).agg(*[F.coalesce(F.sum("_m_" + t), F.lit(0)).cast("bigint").alias("_m_" + t)
                                       for t in topics])
    if not long:
        return sums.select(*sums.columns[:n_keys], *[F.col("_m_" + t).alias(t) for t in topics])
    return topic_long(sums, sums.columns[:n_keys], list(topics), prefix="_m_", value_col=out)


def topic_totals(df: DataFrame, text: str, topics: Mapping[str, Sequence[str]], out: str = "count") -> DataFrame:
    """``(topic, count)`` over all rows, every topic present, largest first."""
    return topic_counts_by(df, text, topics, [], out=out).orderBy(F.col(out).desc(), F.col("topic").asc())


def topic_timeline(df: DataFrame, ts: str, text: str, topics: Mapping[str, Sequence[str]], grain: str = "day",
                   out: str = "count") -> DataFrame:
    """Rows mentioning each topic per UTC period."""
    return topic_counts_by(df, text, topics, [time_bucket(ts, grain).alias("period")], out=out)


def topic_by_label(df: DataFrame, text: str, topics: Mapping[str, Sequence[str]], label: str = "sentiment",
                   out: str = "count") -> DataFrame:
    """Rows mentioning each topic per label value."""
    return topic_counts_by(df, text, topics, [label], out=out)


def topic_label_timeline(df: DataFrame, ts: str, text: str, keywords: Sequence[str], label: str,
                         labels: Sequence[str], grain: str = "day", period: str = "period") -> DataFrame:
    """One topic's mentions per period with a column per label; periods with rows but no mention show 0."""
    hit = mention_flag(text, keywords) == 1
    return df.groupBy(time_bucket(ts, grain).alias(period)).agg(
        *[F.count_if(hit & (F.col(label) == v)).alias(v) for v in labels])


def pivot_series(df: DataFrame, index: str | Column, column: str, value: str, values: Sequence[object],
                 names: Sequence[str] | None = None, fill: object = None) -> DataFrame:
    """Long to wide by key: one column per listed value, null (or ``fill``) where a cell is missing.

    Passing the values avoids a discovery job and fixes the schema.
    """
    names = list(names) if names is not None else [str(v) for v in values]
    cells = [F.sum(F.when(F.col(column) == v, F.col(value))).alias(n) for v, n in zip(values, names)]
    out = df.groupBy(index).agg(*cells)
    if fill is not None:
        out = out.fillna(fill, subset=names)
    return out


def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str], name: str = "measure",
                     value: str = "value") -> DataFrame:
    """Wide to long: one row per id and measure."""
    return df.unpivot(list(ids), list(measures), name, value)


def align_series(frames: Sequence[DataFrame], on: str | Sequence[str]) -> DataFrame:
    """Full outer join of series that cover different keys; gaps stay null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, on, "full")
    return out


def join_external(panel: DataFrame, external: DataFrame, on: str, external_on: str,
                  columns: Sequence[str]) -> DataFrame:
    """Attach columns of an external daily series, keeping days present on either side."""
    ext = external.select(F.col(external_on).alias(on), *columns)
    return panel.join(ext, on, "full")


def join_measures(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner join of two aggregates on their keys."""
    return left.join(right, on, "inner")


def restrict_to_keys(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (a semi join, no collected key list)."""
    return df.join(other.select(*([on] if isinstance(on, str) else on)).distinct(), on, "left_semi")


def top_contributors(df: DataFrame, key: str, measure: str, n: int, exclude: Sequence[str] = (),
                     offset: int = 0) -> DataFrame:
    """Keys ranked by summed ``measure``, after skipping ``offset`` ranks; the limit stays in the plan."""
    from forum_analytics.operators.ranking import ranked_top

    totals = sum_by(exclude_values(df, key, exclude) if exclude else df, [key], measure)
    ranked = ranked_top(totals, [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()], offset + n)
    return ranked.filter(F.col("rank") > offset)


def top_rows(df: DataFrame, order: Sequence[Column], n: int, where: Column | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (a distributed top-k), optionally after a filter."""
    return (df.filter(where) if where is not None else df).orderBy(*order).limit(n)
