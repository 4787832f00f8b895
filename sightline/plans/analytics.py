"""Time-based analytics over the valid detections.

All of these start from the valid detections (one row per detection id) and
aggregate early: every report here is a partial aggregation or a window over
already-aggregated rows, except the per-camera sequences, which use the
bucketed sequence operators so that one busy camera does not end up in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline import columns as C
from sightline.functions import time as TM
from sightline.operators import sequences
from sightline.operators.associations import association_rules
from sightline.operators.relational import count_by
from sightline.plans.ods import VALID_DETECTIONS_CTE, valid_detections
from sightline.sources import tables


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_detections(tables.detections(spark, tables_dir))


def hourly_counts(valid_det: DataFrame) -> DataFrame:
    """Valid detections per location id and clock hour (hours with detections)."""
    timed = valid_det.where(F.col(C.DETECTED_AT).isNotNull())
    return count_by(timed.select(C.LOCATION_ID, TM.truncate(C.DETECTED_AT, "hour").alias("hour_start")),
                    [C.LOCATION_ID, "hour_start"])


def daily_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    timed = _valid(spark, tables_dir).where(F.col(C.DETECTED_AT).isNotNull())
    return count_by(timed.select(TM.day_of(C.DETECTED_AT).alias("day"), C.ITEM), ["day", C.ITEM])


def hourly_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_counts(_valid(spark, tables_dir))


def weekly_item_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly counts per item and the change from the same item's previous week."""
    det = _valid(spark, tables_dir).where(F.col(C.DETECTED_AT).isNotNull() & F.col(C.ITEM).isNotNull())
    weekly = count_by(det.select(C.ITEM, TM.week_start(C.DETECTED_AT).alias("week_start")),
                      [C.ITEM, "week_start"])
    # One row per item and week: the window is bounded by the number of weeks.
    prior = Window.partitionBy(C.ITEM).orderBy("week_start")
    previous = F.when(F.lag("week_start").over(prior) == F.date_sub("week_start", 7),
                      F.lag("count").over(prior)).otherwise(F.lit(0)).cast("long")
    return (weekly.withColumn("previous_count", previous)
                  .withColumn("change", F.col("count") - F.col("previous_count"))
                  .select(C.ITEM, "week_start", "count", "previous_count", "change"))


def distinct_items_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    det = _valid(spark, tables_dir)
    return det.groupBy(C.LOCATION_ID).agg(
        F.count_distinct(C.ITEM).alias("distinct_items"),
        F.count_distinct(C.CAMERA_ID).alias("distinct_cameras"),
        F.count(F.lit(1)).alias("detections"))


def camera_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    det = _valid(spark, tables_dir).where(F.col(C.CAMERA_ID).isNotNull())
    return det.groupBy(C.CAMERA_ID).agg(
        F.min(C.DETECTED_AT).alias("first_seen"),
        F.max(C.DETECTED_AT).alias("last_seen"),
        F.count(F.lit(1)).alias("detections"))


def _camera_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid(spark, tables_dir).where(
        F.col(C.CAMERA_ID).isNotNull() & F.col(C.DETECTED_AT).isNotNull())


def camera_activity_gaps(spark: SparkSession, tables_dir: str,
                         threshold_seconds: int = 6 * 3600) -> DataFrame:
    """Silent periods: adjacent detection times of a camera further apart than the threshold."""
    return sequences.gaps(_camera_times(spark, tables_dir), [C.CAMERA_ID], C.DETECTED_AT,
                          threshold_seconds, rows=tables.detections(spark, tables_dir).count())


def camera_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 30 * 60) -> DataFrame:
    """Runs of a camera's detections with no silence longer than the gap."""
    out = sequences.sessions(_camera_times(spark, tables_dir), [C.CAMERA_ID], C.DETECTED_AT,
                             gap_seconds, rows=tables.detections(spark, tables_dir).count())
    return out.select(C.CAMERA_ID, "session_start", "session_end", "detections")


def detection_rate_anomalies(spark: SparkSession, tables_dir: str, z_min: float = 3.0) -> DataFrame:
    """Hours whose count is at least ``z_min`` population deviations above the location's mean."""
    hourly = hourly_counts(_valid(spark, tables_dir)).where(F.col(C.LOCATION_ID).isNotNull())
    # One row per location and hour: the window is bounded by the hours observed.
    per_location = Window.partitionBy(C.LOCATION_ID)
    stats = (hourly.withColumn("mean", F.avg("count").over(per_location))
                   .withColumn("stddev", F.stddev_pop("count").over(per_location)))
    z = (F.col("count") - F.col("mean")) / F.col("stddev")
    return (stats.where(F.col("stddev") > 0)
                 .withColumn("z_score", z)
                 .where(F.col("z_score") >= F.lit(z_min))
                 .select(C.LOCATION_ID, "hour_start", "count", "mean", "stddev", "z_score"))


def item_association_rules(spark: SparkSession, tables_dir: str, one_in: int = 10_000) -> DataFrame:
    """Which items a camera tends to see in the same hour as certain others."""
    det = _camera_times(spark, tables_dir).where(F.col(C.ITEM).isNotNull())
    baskets = (det.groupBy(C.CAMERA_ID, TM.truncate(C.DETECTED_AT, "hour").alias("hour"))
                  .agg(F.collect_set(C.ITEM).alias("items")))
    return association_rules(baskets, "items", one_in)


def co_occurring_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different items seen by one camera within one minute, counted over baskets.

    Each (camera, minute) basket is reduced to its sorted set of distinct
    items, and baskets with the same set are counted together (a partial
    aggregation, so a common set collapses map-side).  Pairs are then
    generated once per distinct set with array functions and weighted by its
    basket count, so the pairing work grows with the distinct item sets, not
    with the rows or the baskets.
    """
    det = _camera_times(spark, tables_dir).where(F.col(C.ITEM).isNotNull())
    baskets = (det.groupBy(C.CAMERA_ID, TM.truncate(C.DETECTED_AT, "minute").alias("minute"))
                  .agg(F.array_sort(F.collect_set(C.ITEM)).alias("items")))
    sets = (baskets.where(F.size("items") >= 2)
                   .groupBy("items").agg(F.count(F.lit(1)).alias("weight")))
    # For each item, pair it with every later item of the sorted set.
    pairs = F.flatten(F.transform(
        "items", lambda a, i: F.transform(F.slice("items", i + 2, F.size("items")),
                                          lambda b: F.struct(a.alias("item_a"), b.alias("item_b")))))
    exploded = sets.select(F.explode(pairs).alias("p"), "weight")
    return (exploded.groupBy(F.col("p.item_a").alias("item_a"), F.col("p.item_b").alias("item_b"))
                    .agg(F.sum("weight").cast("long").alias("baskets")))


def item_transitions_per_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one item follows another in a camera's time-ordered detections."""
    det = _camera_times(spark, tables_dir)
    prev = sequences.with_previous(det, [C.CAMERA_ID], [C.DETECTED_AT, C.DETECTION_ID], [C.ITEM])
    moves = prev.where(F.col("has_previous")).select(
        F.col("previous_" + C.ITEM).alias("from_item"), F.col(C.ITEM).alias("to_item"))
    return moves.groupBy("from_item", "to_item").agg(F.count(F.lit(1)).alias("transitions"))


# --- Reference SQL (DuckDB) -------------------------------------------------

_VD = "WITH " + VALID_DETECTIONS_CTE

DAILY_ITEM_COUNTS_SQL = _VD + """
SELECT CAST(timestamp_detected AS DATE) AS day, item_name, count(*) AS "count"
FROM valid_detections WHERE timestamp_detected IS NOT NULL GROUP BY 1, 2"""

HOURLY_LOCATION_COUNTS_SQL = _VD + """
SELECT geographical_location_oid, date_trunc('hour', timestamp_detected) AS hour_start,
       count(*) AS "count"
FROM valid_detections WHERE timestamp_detected IS NOT NULL GROUP BY 1, 2"""

WEEKLY_ITEM_TREND_SQL = _VD + """,
w AS (SELECT item_name, CAST(date_trunc('week', timestamp_detected) AS DATE) AS week_start,
             count(*) AS "count"
      FROM valid_detections
      WHERE timestamp_detected IS NOT NULL AND item_name IS NOT NULL GROUP BY 1, 2)
SELECT a.item_name, a.week_start, a."count", coalesce(b."count", 0) AS previous_count,
       a."count" - coalesce(b."count", 0) AS change
FROM w a LEFT JOIN w b ON a.item_name = b.item_name AND b.week_start = a.week_start - 7"""

DISTINCT_ITEMS_PER_LOCATION_SQL = _VD + """
SELECT geographical_location_oid, count(DISTINCT item_name) AS distinct_items,
       count(DISTINCT video_camera_oid) AS distinct_cameras, count(*) AS detections
FROM valid_detections GROUP BY 1"""

CAMERA_FIRST_LAST_SEEN_SQL = _VD + """
SELECT video_camera_oid, min(timestamp_detected) AS first_seen,
       max(timestamp_detected) AS last_seen, count(*) AS detections
FROM valid_detections WHERE video_camera_oid IS NOT NULL GROUP BY 1"""

CAMERA_ACTIVITY_GAPS_SQL = _VD + """,
t AS (SELECT DISTINCT video_camera_oid, timestamp_detected AS ts FROM valid_detections
      WHERE video_camera_oid IS NOT NULL AND timestamp_detected IS NOT NULL),
p AS (SELECT video_camera_oid, lag(ts) OVER (PARTITION BY video_camera_oid ORDER BY ts) AS gap_start,
             ts AS gap_end FROM t)
SELECT video_camera_oid, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 21600000000"""

CAMERA_SESSIONS_SQL = _VD + """,
t AS (SELECT video_camera_oid, timestamp_detected AS ts,
             lag(timestamp_detected) OVER (PARTITION BY video_camera_oid
                                           ORDER BY timestamp_detected) AS prev
      FROM valid_detections
      WHERE video_camera_oid IS NOT NULL AND timestamp_detected IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000
                         THEN 1 ELSE 0 END)
                  OVER (PARTITION BY video_camera_oid ORDER BY ts
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM t)
SELECT video_camera_oid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS detections
FROM s GROUP BY video_camera_oid, sid"""

DETECTION_RATE_ANOMALIES_SQL = _VD + """,
h AS (SELECT geographical_location_oid, date_trunc('hour', timestamp_detected) AS hour_start,
             count(*) AS "count"
      FROM valid_detections
      WHERE timestamp_detected IS NOT NULL AND geographical_location_oid IS NOT NULL
      GROUP BY 1, 2),
s AS (SELECT *, avg("count") OVER (PARTITION BY geographical_location_oid) AS mean,
             stddev_pop("count") OVER (PARTITION BY geographical_location_oid) AS stddev
      FROM h)
SELECT geographical_location_oid, hour_start, "count", mean, stddev,
       ("count" - mean) / stddev AS z_score
FROM s WHERE stddev > 0 AND ("count" - mean) / stddev >= 3"""

CO_OCCURRING_ITEMS_SQL = _VD + """,
b AS (SELECT DISTINCT video_camera_oid, date_trunc('minute', timestamp_detected) AS m, item_name
      FROM valid_detections
      WHERE video_camera_oid IS NOT NULL AND timestamp_detected IS NOT NULL
        AND item_name IS NOT NULL)
SELECT x.item_name AS item_a, y.item_name AS item_b, count(*) AS baskets
FROM b x JOIN b y ON x.video_camera_oid = y.video_camera_oid AND x.m = y.m
                 AND x.item_name < y.item_name
GROUP BY 1, 2"""

# Every subset of every basket, grown in the order of names.
ITEM_ASSOCIATION_RULES_SQL = _VD.replace("WITH ", "WITH RECURSIVE ", 1) + """,
b AS (SELECT DISTINCT video_camera_oid AS cam, date_trunc('hour', timestamp_detected) AS h, item_name AS item
      FROM valid_detections
      WHERE video_camera_oid IS NOT NULL AND timestamp_detected IS NOT NULL AND item_name IS NOT NULL),
s AS (SELECT cam, h, [item] AS items, item AS last FROM b
      UNION ALL
      SELECT s.cam, s.h, list_append(s.items, b.item), b.item
      FROM s JOIN b ON s.cam = b.cam AND s.h = b.h AND b.item > s.last),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT cam, h FROM b)),
f AS (SELECT items, count(*) AS n FROM s GROUP BY items HAVING count(*) * 10000 >= (SELECT n FROM total)),
r AS (SELECT items, n, unnest(items) AS consequent FROM f WHERE len(items) > 1)
SELECT a.items AS antecedent, r.consequent, r.n AS baskets, r.n / a.n AS confidence,
       r.n / a.n / (c.n / (SELECT n FROM total)) AS lift
FROM r JOIN f a ON a.items = list_filter(r.items, lambda x: x <> r.consequent) JOIN f c ON c.items = [r.consequent]"""

ITEM_TRANSITIONS_PER_CAMERA_SQL = _VD + """,
s AS (SELECT item_name AS to_item,
             lag(item_name) OVER (PARTITION BY video_camera_oid
                                  ORDER BY timestamp_detected, detection_oid) AS from_item,
             row_number() OVER (PARTITION BY video_camera_oid
                                ORDER BY timestamp_detected, detection_oid) AS rn
      FROM valid_detections
      WHERE video_camera_oid IS NOT NULL AND timestamp_detected IS NOT NULL)
SELECT from_item, to_item, count(*) AS transitions FROM s WHERE rn > 1 GROUP BY 1, 2"""
