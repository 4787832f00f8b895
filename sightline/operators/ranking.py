"""Global ranking, top-N and per-group top-N.

``add_rank`` numbers every row 1..n in a total order without moving the table
into one partition: the rows are range-partitioned and sorted, each row is
tagged with its partition and its position inside it, the result is
checkpointed to the shared checkpoint folder (range bounds come from a sample,
so positions and per-partition counts must come from the same materialized
data), and each row's rank is its partition's offset plus its position.  The
offsets table has one row per partition, so broadcasting it is bounded.

``top_n`` never ranks the whole table: it takes the first N rows in order
(Spark's top-k operator keeps N rows per task) and numbers only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.operators.common import as_list, require_absent, require_columns, sort_columns
from sightline.session import checkpoint_dir

def rank_order(df: DataFrame, by: str | Sequence[str], ascending: bool = False,
               then: Sequence[str] = ()) -> list[Column]:
    """``by`` in the chosen direction, then ``then`` ascending, NULLs last.

    The tie-breaking columns always ascend, whether ``by`` ascends or not, so
    equal counts are ranked by the group names alphabetically.
    """
    by, then = as_list(by), as_list(then)
    require_columns(df, by + then)
    return sort_columns(df, by, ascending) + sort_columns(df, then, True)


def add_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """All rows with a ``rank`` column numbering ``order`` 1..n (no shared ranks).

    ``order`` should be total (it should separate any two distinct rows);
    otherwise equal rows receive consecutive ranks in an arbitrary order.
    """
    require_absent(df, rank_col)
    checkpoint_dir(df.sparkSession)
    cols = df.columns
    tagged = (df.orderBy(*order)
                .select("*", F.spark_partition_id().alias("__part"),
                        F.monotonically_increasing_id().alias("__pos"))
                .checkpoint(eager=True))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("__part")
                     .agg(F.count(F.lit(1)).alias("__rows"), F.min("__pos").alias("__first"))
                     .select("__part", "__first",
                             F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset")))
    rank = F.col("__offset") + (F.col("__pos") - F.col("__first")) + 1
    return (tagged.join(F.broadcast(offsets), "__part")
                  .select(*[F.col(c) for c in cols], rank.cast("long").alias(rank_col)))


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank",
          rank_type: str = "int") -> DataFrame:
    """The first ``max(n, 0)`` rows of ``order``, numbered 1..n in ``rank_col``.

    Meant for reports: the N rows end in one task.  Use :func:`add_rank` to number
    a large part of a table.
    """
    require_absent(df, rank_col)
    n = max(int(n), 0)
    first = df.orderBy(*order).limit(n)
    number = F.row_number().over(Window.orderBy(*order))
    return first.withColumn(rank_col, number.cast(rank_type))


def top_n_per_group(df: DataFrame, group_by: str | Sequence[str], order: Sequence[Column],
                    n: int | None, rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """Rows numbered 1, 2, ... within each group; only ranks up to ``n`` kept.

    With a limit, Spark keeps at most ``n`` rows per group in each map task
    before the shuffle, so a large group does not reach one task whole.
    """
    group_by = as_list(group_by)
    require_columns(df, group_by)
    require_absent(df, rank_col)
    number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    out = df.withColumn(rank_col, number)
    if n is not None:
        out = out.where(F.col(rank_col) <= max(int(n), 0))
    return out.withColumn(rank_col, F.col(rank_col).cast(rank_type))
