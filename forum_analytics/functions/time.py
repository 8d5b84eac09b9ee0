"""Calendar buckets of epoch-second instants, computed in UTC.

Bucketing through a timestamp would follow the session time zone; going from
whole days since the epoch keeps the buckets fixed whatever the session says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(epoch_seconds: str | Column) -> Column:
    """UTC calendar date of an epoch-second instant."""
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / SECONDS_PER_DAY).cast("int"))


def utc_month(epoch_seconds: str | Column) -> Column:
    """'yyyy-MM' label of the UTC month."""
    return F.substring(utc_day(epoch_seconds).cast("string"), 1, 7)


def utc_year(epoch_seconds: str | Column) -> Column:
    """UTC calendar year as an int."""
    return F.year(utc_day(epoch_seconds))


def utc_timestamp(epoch_seconds: str | Column) -> Column:
    """The instant as a timestamp (rendered in the session zone, stored as UTC)."""
    return F.timestamp_seconds(_col(epoch_seconds))


def time_bucket(epoch_seconds: str | Column, grain: str = "day") -> Column:
    """Bucket label: a date for 'day', 'yyyy-MM' for 'month', an int for 'year'."""
    if grain == "day":
        return utc_day(epoch_seconds)
    if grain == "month":
        return utc_month(epoch_seconds)
    if grain == "year":
        return utc_year(epoch_seconds)
    raise ValueError(f"unknown grain {grain!r}")
