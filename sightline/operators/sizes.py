"""How large a table is, to decide whether a join may broadcast it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.session import broadcast_budget

ROWS_PER_TASK = 1_000_000

_FIXED_WIDTH = 8  # bytes charged for each non-text column of a row
_ROW_OVERHEAD = 16


def measured_size(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of a table, measured by one aggregation over it."""
    text_cols = [f.name for f in df.schema.fields
                 if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    other = len(df.columns) - len(text_cols)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)).alias(f"b{i}")
             for i, c in enumerate(text_cols)]
    row = df.agg(*aggs).first()
    rows = int(row["rows"])
    text_bytes = sum(int(row[f"b{i}"]) for i in range(len(text_cols)))
    return rows, text_bytes + rows * (other * _FIXED_WIDTH + _ROW_OVERHEAD)


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """True when the measured size of ``df`` is within the broadcast budget."""
    budget = broadcast_budget(df.sparkSession) if max_bytes is None else max_bytes
    if budget < 0:
        return False
    return measured_size(df)[1] <= budget


def dealt_by(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df`` ready to be partitioned by ``keys``, in more partitions than the session's if ``rows`` are many.

    Without this, the rows that one task sorts grow with the table.
    """
    needed = -(-rows // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(needed, *keys) if needed > usual else df
