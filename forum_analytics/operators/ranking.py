"""Top-k helpers that keep every limit inside the plan and every sort distributed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_top(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its best ``n``); only those ``n`` rows are then numbered.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", salt_buckets: int = 64, salt_key: str | None = None) -> DataFrame:
    """The first ``n`` rows of every group by ``order``, numbered from 1.

    A hot group must not land in one task whole, so the rows are first cut
    down inside ``salt_buckets`` sub-groups per group (hashing ``salt_key``)
    and only the survivors, at most ``salt_buckets * n`` per group, meet in
    the final per-group ranking.  The result is exact.
    """
    cols = list(groups)
    if salt_key is not None and salt_buckets > 1:
        salt = F.pmod(F.hash(F.col(salt_key)), F.lit(salt_buckets))
        w1 = Window.partitionBy(*cols, salt).orderBy(*order)
        df = df.withColumn("_pre_rank", F.row_number().over(w1)).filter(F.col("_pre_rank") <= n).drop("_pre_rank")
    w = Window.partitionBy(*cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
