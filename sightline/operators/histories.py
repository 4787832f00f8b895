"""What was valid when, as far as it was known at any time.

Changes of an entity take effect at one time and become known at another.  A
version ends with the change that follows it, so its end moves to an earlier time
whenever a change becomes known that belongs in between.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TIME = pa.timestamp("us")


def with_known_since(changes: DataFrame, arrival: str, at: str, name: str = "known_at",
                     block: int = 100_000) -> DataFrame:
    """Add the greatest ``at`` among the rows that arrived up to each row.

    ``arrival`` is the whole number of a row's place in the feed.  The feed is cut into
    blocks of numbers, and only one row per block is looked at in a single order.
    """
    data = changes.withColumn("__block", F.floor(F.col(arrival) / F.lit(block)))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    before = data.groupBy("__block").agg(F.max(at).alias("__top")).select(
        "__block", F.max("__top").over(earlier).alias("__before"))
    so_far = F.max(at).over(Window.partitionBy("__block").orderBy(arrival))
    return (data.withColumn("__so_far", so_far).join(before, "__block")
                .select(*changes.columns, F.greatest("__so_far", "__before").alias(name)))


def _known_ends(known: datetime | None, later: list[tuple[datetime, datetime]]
                ) -> list[tuple[datetime | None, datetime | None]]:
    """(end of a version, time from which it was known), in the order of becoming known."""
    ends = []
    for learned, at in reversed(later):
        ends.append((at, learned if known is None or learned > known else known))
        if known is not None and learned <= known:
            break
    else:
        ends.append((None, known))
    ends.reverse()
    return [end for i, end in enumerate(ends) if i == 0 or end[0] != ends[i - 1][0]]


def _periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The versions of entities whose changes come latest first.

    ``later`` has the changes after the present one that were an end at some time:
    the next one, the next that was known before it, and so on.
    """
    entity, later = None, []
    for batch in batches:
        rows, periods = [], []
        columns = (batch.column(n).to_pylist() for n in range(4))
        for i, (key, at, known, opens) in enumerate(zip(*columns)):
            if key != entity:
                entity, later = key, []
            if opens:
                ends = _known_ends(known, later)
                until = [since for _, since in ends[1:]] + [None]
                rows += [i] * len(ends)
                periods += [(*end, to) for end, to in zip(ends, until)]
            if at is not None:
                while later and later[-1][0] >= known:
                    later.pop()
                later.append((known, at))
        kept = batch.column(4).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [kept, *(pa.array([p[n] for p in periods], _TIME) for n in range(3))],
            names=["version", "valid_to", "known_from", "known_to"])


def known_versions(changes: DataFrame, key: str, at: str, tie: str, known: str, opens: str) -> DataFrame:
    """Every row that ``opens`` a version, once for each end that the version was known to have.

    ``valid_to`` is that end (NULL: none), known from ``known_from`` (NULL: always)
    until ``known_to`` (NULL: still).  Changes of a ``key`` take effect in the order of
    ``at`` and ``tie``.  Without ``at`` and ``known`` a row is the version that was there
    before all changes; a key has one at most.

    A key's changes are sorted by Spark and read once, one after another.  Only changes
    that arrived out of order are held in memory, so a key may have any number of them.
    """
    row = F.struct(*[F.col(c) for c in changes.columns if c not in (known, opens)])
    ordered = (changes.repartition(key)
                      .sortWithinPartitions(F.col(key), F.col(at).desc_nulls_last(), F.col(tie).desc_nulls_last())
                      .select(key, at, known, opens, row.alias("version")))
    kind = ordered.schema["version"].dataType.simpleString()
    return ordered.mapInArrow(_periods, f"version {kind}, valid_to timestamp_ntz, known_from timestamp_ntz, "
                                        "known_to timestamp_ntz").select("version.*", "valid_to", "known_from", "known_to")
