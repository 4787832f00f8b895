"""Shards of nearly equal size by sampled splitters.

Rows are put in order of a key and then of their id.  A sample in which large
rows are more likely gives boundaries that cut this order into many ranges of
about the same number of bytes; a key that fills several ranges by itself is
subdivided by id.  The ranges are measured, any that is still overfull is
sampled again and split, and consecutive ranges are dealt to the shards by
their exact sizes.  Rows are numbered inside their range, so no shard passes
through a single task.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.common import load, materialize

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 16
SEED = 29


def _sampled_points(rows: DataFrame, total: int, points: int, seed: int) -> list[tuple[int, int]]:
    """(key, id) of about ``points`` rows or fewer, each drawn with a chance that grows with its bytes.

    ``total`` is the bytes of all ``rows``.  Every row is drawn by its own hash,
    so a rerun draws the same ones and no task sends more than its share.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "key"), 11) + 1) / float(1 << 53)
    drawn = rows.where(-F.log(uniform) <= F.col("size") * (points / max(total, 1)))
    return sorted((r["key"], r["id"]) for r in drawn.select("key", "id").collect())


def _quantiles(points: list[tuple[int, int]], pieces: int) -> set[tuple[int, int]]:
    return {points[len(points) * i // pieces] for i in range(1, pieces)} if points else set()


def _range_of(splitters: list[tuple[int, int]]) -> Column:
    """Number of splitters at or below a row's (key, id), looked up in two steps."""
    if not splitters:
        return F.lit(0)
    step = max(int(len(splitters) ** 0.5), 1)
    blocks = [splitters[i:i + step] for i in range(0, len(splitters), step)]
    point = F.struct("key", "id")

    def table(value: list, kind: str) -> Column:
        return F.from_json(F.lit(json.dumps(value)), kind)

    one = "struct<key:bigint,id:bigint>"
    heads = table([{"key": b[0][0], "id": b[0][1]} for b in blocks], f"array<{one}>")
    rest = table([[{"key": k, "id": i} for k, i in b] for b in blocks], f"array<array<{one}>>")
    block = F.size(F.filter(heads, lambda s: s <= point)) - 1
    return F.when(block < 0, 0).otherwise(
        block * step + F.size(F.filter(F.get(rest, block), lambda s: s <= point)))


def shard_by_size(rows: DataFrame, n_shards: int, ranges_per_shard: int = RANGES_PER_SHARD,
                  samples_per_range: int = SAMPLES_PER_RANGE, seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` (0 to n_shards - 1) and ``slot`` (0, 1, ... within the shard).

    ``rows`` has a long ``key`` to order by, a long ``id`` that separates rows
    with equal keys, and ``size`` above 0; other columns are carried along, except
    that ``shard`` and ``slot`` are replaced.
    Shard sizes differ by about one range, a 128th of a shard, or by one row
    where rows are larger than that.  Rows with equal key and id keep one range.
    An empty table gives an empty result; with fewer rows than shards some
    shards stay empty.
    """
    rows = rows.drop("shard", "slot")
    n_ranges = n_shards * ranges_per_shard
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    splitters = _quantiles(_sampled_points(rows, total, n_ranges * samples_per_range, seed), n_ranges)
    while True:
        placed = rows.withColumn("__range", _range_of(sorted(splitters)))
        ranges = materialize(placed.groupBy("__range").agg(
            F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"),
            F.max("size").alias("largest")))
        # Overfull: more than three even shares, and not because of one large row.
        overfull = ranges.where(F.col("bytes") > 3 * total / n_ranges + F.col("largest"))
        held = overfull.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
        more = _quantiles(_sampled_points(placed.join(F.broadcast(overfull.select("__range")), "__range", "left_semi"),
                                          held, n_ranges, seed), ranges_per_shard) - splitters
        if not more:
            break
        splitters |= more
    before = F.sum("bytes").over(Window.orderBy("__range")) - F.col("bytes")
    shard = F.least(F.lit(n_shards - 1), F.floor((before + F.col("bytes") / 2) * n_shards / total))
    dealt = ranges.withColumn("shard", shard.cast("int"))
    dealt = dealt.select("__range", "shard", (F.sum("rows").over(Window.partitionBy("shard").orderBy("__range"))
                                            - F.col("rows")).alias("__first"))
    number = F.row_number().over(Window.partitionBy("__range").orderBy("key", "id")) - 1
    return (placed.withColumn("slot", number).join(F.broadcast(dealt), "__range")
                  .withColumn("slot", (F.col("slot") + F.col("__first")).cast("long")).drop("__range", "__first"))


def document_shards(spark: SparkSession, tables_dir: str, n_shards: int = 8) -> DataFrame:
    """A shard for every document, near equal in bytes; copies of a text lie side by side."""
    text = F.coalesce("text", F.lit(""))
    rows = materialize(load(spark, tables_dir, "documents").select(
        F.col("doc_id").alias("id"), F.xxhash64(text).alias("key"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")))
    return shard_by_size(rows, n_shards).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
