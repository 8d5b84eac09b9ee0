"""Readers and writers for the archive tables, stage tables and reports."""

from forum_analytics.sources.tables import (
    COMMENT_SCHEMA,
    PRICE_SCHEMA,
    SUBMISSION_SCHEMA,
    read_parquet,
    read_table,
)
from forum_analytics.sources.sinks import (
    read_csv,
    write_csv,
    write_stage,
)

__all__ = [
    "COMMENT_SCHEMA",
    "PRICE_SCHEMA",
    "SUBMISSION_SCHEMA",
    "read_parquet",
    "read_table",
    "read_csv",
    "write_csv",
    "write_stage",
]
