"""Filters, projections and grouped counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.common import as_list, require_columns


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (case-sensitive; NULL matches NULL)."""
    require_columns(df, [column])
    return df.where(F.col(column).eqNullSafe(F.lit(value)))


def keep_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The named columns in the order given; repeated rows stay."""
    columns = as_list(columns)
    require_columns(df, columns)
    return df.select(*columns)


def count_by(df: DataFrame, keys: str | Sequence[str], count_col: str = "count") -> DataFrame:
    """``COUNT(*)`` per key combination; NULL keys form their own group.

    Spark plans this as a partial aggregate before the shuffle, so a hot key
    leaves each map task as a single row.
    """
    keys = as_list(keys)
    require_columns(df, keys)
    if count_col in keys:
        raise ValueError(f"count column {count_col!r} clashes with a key")
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def share_of(count_col: str, total_col: str):
    """``count / total`` as a double."""
    return F.col(count_col).cast("double") / F.col(total_col).cast("double")

