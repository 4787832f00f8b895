"""Small helpers shared by the operators: name checks and sort orders."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_list(names: str | Iterable[str] | None) -> list[str]:
    if names is None:
        return []
    if isinstance(names, str):
        return [names]
    return list(names)


def require_columns(df: DataFrame, names: Iterable[str], what: str = "column") -> None:
    """Fail at call time, not in a task, when a named column is missing."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"unknown {what}(s) {missing}; available: {df.columns}")


def require_absent(df: DataFrame, name: str) -> None:
    """Fail when an output column would hide an existing input column."""
    if name in df.columns:
        raise ValueError(f"output column {name!r} already exists in {df.columns}")


def maps_as_entries(df: DataFrame) -> DataFrame:
    """``df`` with each map column as its entries sorted by key, which can be compared and ordered.

    Maps with the same entries in any order become equal.
    """
    return df.select(*[F.array_sort(F.map_entries(f.name)).alias(f.name) if isinstance(f.dataType, T.MapType)
                       else F.col(f.name) for f in df.schema.fields])


def entries_as_maps(df: DataFrame, like: DataFrame) -> DataFrame:
    """Undo :func:`maps_as_entries` for the columns that are maps in ``like``."""
    maps = {f.name for f in like.schema.fields if isinstance(f.dataType, T.MapType)}
    return df.select(*[F.map_from_entries(c).alias(c) if c in maps else F.col(c) for c in df.columns])


def has_maps(df: DataFrame) -> bool:
    return any(isinstance(f.dataType, T.MapType) for f in df.schema.fields)


def _check_orderable(df: DataFrame, name: str) -> None:
    def walk(dt: T.DataType) -> bool:
        if isinstance(dt, T.MapType):
            return False
        if isinstance(dt, T.ArrayType):
            return walk(dt.elementType)
        if isinstance(dt, T.StructType):
            return all(walk(f.dataType) for f in dt.fields)
        return not isinstance(dt, T.VariantType) if hasattr(T, "VariantType") else True

    if not walk(df.schema[name].dataType):
        raise TypeError(f"column {name!r} of type {df.schema[name].dataType.simpleString()} "
                        "cannot be ordered or compared")


def sort_columns(df: DataFrame, names: Sequence[str], ascending: bool = True) -> list[Column]:
    """Sort expressions with NULLs last in both directions.

    Ascending puts the least value first; descending the greatest.  In both
    cases NULL sorts after every value, so NULL counts as "lowest" for a
    keep-greatest rule and "latest" for a keep-earliest rule.
    """
    out = []
    for n in names:
        _check_orderable(df, n)
        out.append(F.col(n).asc_nulls_last() if ascending else F.col(n).desc_nulls_last())
    return out


def tie_break_order(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                    ascending: bool) -> list[Column]:
    """The order that decides a winner per key.

    The caller's ``order_by`` columns come first, then every remaining column
    in table order, all in the same direction.  With every column in the
    order, only identical rows can tie, so the result never depends on how
    rows arrive.
    """
    rest = [c for c in df.columns if c not in set(keys) and c not in set(order_by)]
    cols = list(order_by) + rest
    if not cols:
        cols = list(keys)
    return sort_columns(df, cols, ascending)
