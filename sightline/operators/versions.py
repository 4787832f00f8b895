"""What differs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.common import require_columns


def changed_rows(old: DataFrame, new: DataFrame, key: str, show: str) -> DataFrame:
    """One row per key whose rows differ: ``change``, ``changed_columns``, and ``show`` before and after.

    ``change`` is ``added`` (only in ``new``), ``removed`` (only in ``old``) or
    ``changed``; only then ``changed_columns`` has names, in the order of ``old``.
    NULL equals NULL and differs from any value.  Both versions have one row per
    key and the same columns.
    """
    require_columns(new, old.columns)
    require_columns(old, [*new.columns, key, show])
    rest = [c for c in old.columns if c != key]
    before = old.select(F.col(key).alias("__old_key"), F.struct(*rest).alias("__old"))
    after = new.select(F.col(key).alias("__new_key"), F.struct(*rest).alias("__new"))
    both = before.join(after, F.col("__old_key") == F.col("__new_key"), "full")
    change = F.when(F.col("__old").isNull(), "added").when(F.col("__new").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"__old.{c}").eqNullSafe(F.col(f"__new.{c}")), F.lit(c)) for c in rest]))
    return (both.where(~F.col("__old").eqNullSafe(F.col("__new")))
                .select(F.coalesce("__old_key", "__new_key").alias(key), change.alias("change"),
                        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>"))
                         .alias("changed_columns"),
                        F.col(f"__old.{show}").alias("old_name"), F.col(f"__new.{show}").alias("new_name")))
