"""Joins and windows over time: overlaps, the latest row before, what follows, trailing counts.

All of them split a busy group (a location or camera with a large share of the
rows) by time buckets.  Rows that matter beyond their own bucket are copied to
the buckets concerned, or leave one summary row per bucket, so no task ever needs
a whole group.  Group and time columns must not be NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import time as TM
from sightline.operators.common import as_list, require_columns
from sightline.operators.sizes import dealt_by

_SECOND = 1_000_000


def overlapping_pairs(intervals: DataFrame, within: str | Sequence[str], name: str, start: str, end: str,
                      bucket_seconds: int = 6 * 3600, rows: int = 0) -> DataFrame:
    """Pairs of intervals of the same group but different ``name`` that share at least an instant.

    Returns the group, ``<name>_a`` < ``<name>_b``, ``overlap_start`` and
    ``overlap_end``, once per pair.  An interval is copied to each bucket it
    touches, and a pair is reported by the bucket in which its overlap starts.
    With ``rows``, about how many intervals there are at most, more of them are
    joined by more tasks, not by larger ones.
    """
    within = as_list(within)
    require_columns(intervals, [*within, name, start, end])
    buckets = F.sequence(TM.bucket(start, bucket_seconds), TM.bucket(end, bucket_seconds))
    copies = intervals.select(*within, name, start, end, F.explode(buckets).alias("__bucket"))
    copies = dealt_by(copies, [*within, "__bucket"], rows)
    a = copies.select(*within, "__bucket", *[F.col(c).alias(f"{c}_a") for c in (name, start, end)])
    b = copies.select(*within, "__bucket", *[F.col(c).alias(f"{c}_b") for c in (name, start, end)])
    overlap_start = F.greatest(f"{start}_a", f"{start}_b")
    return (a.join(b, [*within, "__bucket"])
             .where((F.col(f"{name}_a") < F.col(f"{name}_b"))
                    & (F.col(f"{start}_a") <= F.col(f"{end}_b")) & (F.col(f"{start}_b") <= F.col(f"{end}_a"))
                    & (F.col("__bucket") == TM.bucket(overlap_start, bucket_seconds)))
             .select(*within, f"{name}_a", f"{name}_b", overlap_start.alias("overlap_start"),
                     F.least(f"{end}_a", f"{end}_b").alias("overlap_end")))


def followed_by(rows: DataFrame, within: str | Sequence[str], time_col: str, id_col: str,
                first: Column, then: Column, never: Column, limit_seconds: int,
                bucket_seconds: int = 3600) -> DataFrame:
    """Rows that are ``first``, with the next row that is ``then`` and comes before any that is ``never``.

    Rows of a group are ordered by time and id.  Returns the group, ``first_oid``,
    ``first_at``, ``next_oid`` and ``next_at`` of those followed at most
    ``limit_seconds`` later.  Rows that are none of the three are left out before
    the shuffle, and those early in a bucket are copied to the one before, whose
    last rows they may follow.
    """
    within = as_list(within)
    width = max(bucket_seconds, limit_seconds) * _SECOND
    given = rows.select(*within, F.col(id_col).alias("id"), F.col(time_col).alias("at"),
                        TM.epoch_micros(time_col).alias("micros"),
                        first.alias("is_first"), then.alias("is_then"), never.alias("is_never"))
    given = given.fillna(False, ["is_first", "is_then", "is_never"]).where("is_first or is_then or is_never")
    own = F.floor(F.col("micros") / F.lit(width))
    stops = F.col("is_then") | F.col("is_never")
    before = F.when(stops & (F.col("micros") - own * width <= limit_seconds * _SECOND), own - 1)
    spread = given.withColumn("own", own).withColumn(
        "bucket", F.explode(F.array_compact(F.array(own, before))))
    # Latest first, so that what follows a row has been passed already when it is reached.
    latest_first = (Window.partitionBy(*within, "bucket").orderBy(F.desc("micros"), F.desc("id"))
                          .rowsBetween(Window.unboundedPreceding, -1))
    nearest = F.last(F.when(stops, F.struct("id", "at", "micros", "is_never")), ignorenulls=True).over(latest_first)
    return (spread.withColumn("next", nearest)
                  .where(F.col("is_first") & (F.col("bucket") == F.col("own")) & ~F.col("next.is_never")
                         & (F.col("next.micros") - F.col("micros") <= limit_seconds * _SECOND))
                  .select(*within, F.col("id").alias("first_oid"), F.col("at").alias("first_at"),
                          F.col("next.id").alias("next_oid"), F.col("next.at").alias("next_at")))


def latest_before(rows: DataFrame, others: DataFrame, by: str, time_col: str, other_time: str, other_id: str,
                  bucket_seconds: int = 3600) -> DataFrame:
    """``rows`` with ``previous_oid`` and ``previous_at``: the latest of ``others`` at or before their time.

    ``others`` match by ``by``; of several at the same time the greatest id
    counts.  Both tables may be large: they are sorted together per group and
    bucket, and the last of the others is carried on to later buckets through one
    summary row for each.  Rows whose ``by`` or time is NULL match nothing.
    """
    def bucket(at: str) -> Column:
        return TM.bucket(at, bucket_seconds).alias("__bucket")

    there = others.where(F.col(by).isNotNull() & F.col(other_time).isNotNull()).select(
        F.col(by).alias("__by"), bucket(other_time), F.col(other_time).alias("__at"),
        F.struct(F.col(other_time).alias("at"), F.col(other_id).alias("id")).alias("__other"))
    here = rows.select(F.col(by).alias("__by"), bucket(time_col), F.col(time_col).alias("__at"),
                       F.struct("*").alias("__row"))
    both = there.unionByName(here, allowMissingColumns=True)
    keys = ["__by", "__bucket"]
    # Of one instant, the others come first, the greatest id last.
    up_to_here = (Window.partitionBy(*keys).orderBy("__at", F.col("__row").isNotNull(), "__other.id")
                        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (both.withColumn("__inside", F.last("__other", ignorenulls=True).over(up_to_here))
                   .where(F.col("__row").isNotNull()))
    last = both.groupBy(*keys).agg(F.max("__other").alias("__last")).where(F.col("__by").isNotNull())
    earlier = Window.partitionBy("__by").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*keys, F.last("__last", ignorenulls=True).over(earlier).alias("__carried"))
    found = F.coalesce("__inside", "__carried")
    return (matched.join(carried, keys, "left")
                   .select("__row.*", F.when(F.col("__by").isNotNull(), found["id"]).alias("previous_oid"),
                           F.when(F.col("__by").isNotNull(), found["at"]).alias("previous_at")))


def trailing_counts(rows: DataFrame, by: str, time_col: str, item_col: str, length_seconds: int) -> DataFrame:
    """``rows`` with counts over the same group's rows less than ``length_seconds`` older, and as old.

    ``detections`` counts these rows, ``distinct_items`` their distinct items that
    are not NULL, ``same_item`` those with the row's own item (NULL equals NULL).
    All three include the row itself.

    A bucket is as long as the window, so a row counts for later rows of its own
    bucket and, until it is too old, for those of the next one.  It is copied there
    with the time at which it ends, and the counts are running sums over arrivals
    and ends.  That costs one sort, however many rows a window holds.
    """
    length = length_seconds * _SECOND
    rest = F.struct(*[c for c in rows.columns if c not in (by, item_col)])
    here = rows.select(rest.alias("row"), F.col(by).alias("by"), F.col(item_col).alias("item"),
                       TM.epoch_micros(time_col).alias("at")).withColumn("bucket", F.floor(F.col("at") / F.lit(length)))
    arrival = F.struct("row", "bucket", "at")
    end = F.struct(F.lit(None).cast(here.schema["row"].dataType).alias("row"),
                   (F.col("bucket") + 1).alias("bucket"), (F.col("at") + length).alias("at"))
    # Every window lies within a group's bucket, so one exchange serves them all.
    events = (here.select("by", "item", F.explode(F.array(arrival, end)).alias("event"))
                  .select("by", "item", "event.*").repartition("by", "bucket"))
    arrives = F.col("row").isNotNull()
    change = F.when(arrives, 1).otherwise(-1)

    def frames(*keys: str):
        """Up to a row's instant, up to the row itself, and everything: all in one order, for one sort."""
        by_time, first = Window.partitionBy(*keys).orderBy("at"), Window.unboundedPreceding
        return (by_time.rangeBetween(first, Window.currentRow), by_time.rowsBetween(first, Window.currentRow),
                by_time.rowsBetween(first, Window.unboundedFollowing))

    instant, so_far, in_item = frames("by", "bucket", "item")
    data = (events.withColumn("same_item", F.sum(change).over(instant) + F.count_if(~arrives).over(in_item))
                  .withColumn("first_arrival", F.min(F.when(arrives, F.col("at"))).over(in_item))
                  .withColumn("last_end", F.max(F.when(~arrives, F.col("at"))).over(in_item))
                  .withColumn("nth_arrival", F.count_if(arrives).over(so_far))
                  .withColumn("nth_end", F.count_if(~arrives).over(so_far))
                  .withColumn("n_ends", F.count_if(~arrives).over(in_item)))
    # An item seen in the bucket before stays, or ends and may come again; one row of it stands for each event.
    stays = F.coalesce(F.col("first_arrival") < F.col("last_end"), F.lit(False))
    known = F.col("item").isNotNull()
    comes = known & arrives & (F.col("nth_arrival") == 1) & ~stays
    last_copy = known & ~arrives & (F.col("nth_end") == F.col("n_ends"))
    data = data.select("row", "by", "item", "bucket", "at", "same_item", last_copy.alias("copy"),
                       F.when(comes, 1).when(last_copy & ~stays, -1).otherwise(0).alias("items"))
    instant, _, in_bucket = frames("by", "bucket")
    return (data.withColumn("detections", F.sum(change).over(instant) + F.count_if(~arrives).over(in_bucket))
                .withColumn("distinct_items", F.sum("items").over(instant) + F.count_if("copy").over(in_bucket))
                .where(arrives)
                .select(*[F.col({by: "by", item_col: "item"}.get(c, f"row.{c}")).alias(c) for c in rows.columns],
                        "detections", "distinct_items", "same_item"))
