"""Ordered sequences per group: previous row, sessions, gaps.

A window partitioned by the group alone would put every row of a hot group
(one camera with a third of all detections) into one task.  These operators
partition the window by (group, time bucket) instead, so a hot group is split
over many tasks, and patch the first row of each bucket with the last row of
the group's previous non-empty bucket.  That patch comes from a per-bucket
summary (one row per group and bucket, built by partial aggregation) whose
own window per group is bounded by the number of buckets in the time span,
not by the number of rows.  The summary is joined on the same (group, bucket)
keys the data is already partitioned by, so the large side is not shuffled
again.  Sessions and gaps need no such join: each bucket is reduced to runs of
rows first, and only the runs at its edges meet those of other buckets.

Group and order columns must be non-NULL; callers drop rows with a NULL
group or time first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sightline.functions import time as TM
from sightline.operators.common import as_list, require_columns
from sightline.operators.sizes import dealt_by

BUCKET = "__bucket"
DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(time_col: str, bucket_seconds: int):
    return TM.bucket(time_col, bucket_seconds)


def with_previous(df: DataFrame, group_by: str | Sequence[str], order_by: str | Sequence[str],
                  carry: str | Sequence[str] = (), prefix: str = "previous_",
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  has_previous: str = "has_previous", keep_bucket: bool = False) -> DataFrame:
    """Add ``previous_<c>`` for each order and carry column, and ``has_previous``.

    The previous row is the one just before in ``order_by`` within the group;
    the first row of a group has ``has_previous`` false and NULL values.  The
    first ``order_by`` column is a timestamp used for bucketing.  A carried
    value may itself be NULL, so ``has_previous`` tells "no previous row"
    apart from "previous value was NULL".  With ``keep_bucket`` the time bucket
    stays as a column, by which the rows are still partitioned.
    """
    group_by, order_by, carry = as_list(group_by), as_list(order_by), as_list(carry)
    require_columns(df, group_by + order_by + carry)
    values = order_by + [c for c in carry if c not in order_by]
    time_col = order_by[0]
    data = df.withColumn(BUCKET, time_bucket(time_col, bucket_seconds))
    keys = group_by + [BUCKET]

    # Within a bucket: the plain previous row.
    inner = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order_by])
    data = data.withColumn("__nth", F.row_number().over(inner))
    for c in values:
        data = data.withColumn(f"__lag_{c}", F.lag(c).over(inner))

    # Per bucket: its last row; per group, the last row of the bucket before.
    last = F.max(F.struct(*[F.col(c) for c in order_by],
                          *[F.col(c).alias(f"v_{c}") for c in values]))
    per_bucket = data.groupBy(*keys).agg(last.alias("__last"))
    across = Window.partitionBy(*group_by).orderBy(BUCKET)
    carry_in = per_bucket.select(*keys, F.lag("__last").over(across).alias("__carry"))

    joined = data.join(carry_in, keys, "left")
    first = F.col("__nth") == 1
    out = joined
    for c in values:
        out = out.withColumn(prefix + c, F.when(first, F.col(f"__carry.v_{c}"))
                                          .otherwise(F.col(f"__lag_{c}")))
    out = out.withColumn(has_previous, ~first | F.col("__carry").isNotNull())
    drop = ["__nth", "__carry"] + [f"__lag_{c}" for c in values] + [BUCKET] * (not keep_bucket)
    return out.drop(*drop)


def _gathered(rows: DataFrame, in_order: WindowSpec, start: str, count) -> DataFrame:
    """One row per run of ``rows``, which begins where ``__opens`` is true: its last row.

    It gets the run's ``session_start`` and ``detections``, and in ``__more`` whether
    the window's partition has a later run (true or NULL).  All of them are running
    values in one order, so a single sort serves them and no aggregation is needed.
    """
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.col("__opens")
    return (rows.withColumn("__more", F.lead(opens).over(in_order))
                .withColumn("__total", F.sum(count).over(so_far))
                .withColumn("session_start", F.last(F.when(opens, F.col(start)), ignorenulls=True).over(so_far))
                .withColumn("__earlier", F.last(F.when(opens, F.col("__total") - count), ignorenulls=True).over(so_far))
                .where(F.coalesce("__more", F.lit(True)))
                .withColumn("detections", F.col("__total") - F.col("__earlier")))


def _runs(df: DataFrame, group_by: list[str], time_col: str, gap_seconds: int, bucket_seconds: int,
          rows: int) -> DataFrame:
    """Runs of rows of one group and time bucket with no silence longer than the gap.

    Only the first and last run of a bucket can have neighbours in other buckets.
    These share the ``__part`` NULL in their group; every other run keeps the part
    of its bucket, so a window over parts stays small however busy a group is.
    ``__before`` is the end of the run before in the same bucket.
    """
    in_order = Window.partitionBy(*group_by, BUCKET).orderBy("__at")
    silence = F.col("__at") - F.lag("__at").over(in_order)
    data = (df.select(*group_by, F.col(time_col).alias("session_end"), TM.epoch_micros(time_col).alias("__at"))
              .withColumn(BUCKET, F.floor(F.col("__at") / F.lit(bucket_seconds * 1_000_000))))
    data = (dealt_by(data, [*group_by, BUCKET], rows)
              .withColumn("__opens", F.coalesce(silence > gap_seconds * 1_000_000, F.lit(True)))
              .withColumn("__last", F.when(F.col("__opens"), F.lag("session_end").over(in_order))))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = data.withColumn("__before", F.last("__last", ignorenulls=True).over(so_far))
    middle = F.col("__before").isNotNull() & F.col("__more").isNotNull()
    runs = _gathered(data, in_order, "session_end", F.lit(1)).select(
        *group_by, F.when(middle, F.col(BUCKET)).alias("__part"), "session_start", "session_end", "detections",
        "__before")
    return dealt_by(runs, [*group_by, "__part"], rows)


def sessions(df: DataFrame, group_by: str | Sequence[str], time_col: str, gap_seconds: int,
             bucket_seconds: int = DEFAULT_BUCKET_SECONDS, rows: int = 0) -> DataFrame:
    """One row per session: group, ``session_start``, ``session_end``, ``detections``.

    A session starts at a group's first row and whenever the time since the
    previous row exceeds ``gap_seconds``.  Rows are gathered into runs per time
    bucket, and only runs at the edges of buckets are joined into sessions.
    With ``rows``, about how many rows ``df`` has at most, a larger table is cut
    into more tasks, not into larger ones.
    """
    group_by = as_list(group_by)
    runs = _runs(df, group_by, time_col, gap_seconds, bucket_seconds, rows).select(
        *group_by, "__part", F.col("session_start").alias("__start"), "session_end", F.col("detections").alias("__n"))
    in_order = Window.partitionBy(*group_by, "__part").orderBy("__start")
    silence = TM.micros_between(F.lag("session_end").over(in_order), "__start")
    opens = F.col("__part").isNotNull() | F.coalesce(silence > gap_seconds * 1_000_000, F.lit(True))
    return _gathered(runs.withColumn("__opens", opens), in_order, "__start", F.col("__n")).select(
        *group_by, "session_start", "session_end", "detections")


def gaps(df: DataFrame, group_by: str | Sequence[str], time_col: str, threshold_seconds: int,
         bucket_seconds: int = DEFAULT_BUCKET_SECONDS, rows: int = 0) -> DataFrame:
    """Adjacent distinct times of a group more than ``threshold_seconds`` apart.

    Returns the group, ``gap_start``, ``gap_end`` and ``gap_seconds`` (whole
    seconds, rounded down).  ``rows`` is as in :func:`sessions`.
    """
    group_by = as_list(group_by)
    runs = _runs(df, group_by, time_col, threshold_seconds, bucket_seconds, rows).drop("detections")
    across = F.lag("session_end").over(Window.partitionBy(*group_by, "__part").orderBy("session_start"))
    micros = TM.micros_between("gap_start", "session_start")
    return (runs.withColumn("gap_start", F.coalesce("__before", across))
                .where(micros > threshold_seconds * 1_000_000)
                .select(*group_by, "gap_start", F.col("session_start").alias("gap_end"),
                        F.floor(micros / F.lit(1_000_000)).cast("long").alias("gap_seconds")))
