"""What cameras and locations saw around one another in time.

Each job starts from the valid detections and needs neighbours in time: cameras
that were active together, items that follow one another, the last sign of life
before a feed line, and what a camera saw in the day up to each detection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import columns as C
from sightline.functions import time as TM
from sightline.operators import nearby, sequences
from sightline.plans import landing
from sightline.plans.ods import VALID_DETECTIONS_CTE, valid_detections
from sightline.sources import tables


def _seen(spark: SparkSession, tables_dir: str, *known: str) -> DataFrame:
    """Valid detections where none of the named columns is NULL."""
    det = valid_detections(tables.detections(spark, tables_dir))
    return det.dropna(subset=list(known))


def overlapping_camera_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 30 * 60) -> DataFrame:
    """Sessions of different cameras at one location that overlap, so that the cameras can confirm each other."""
    det = _seen(spark, tables_dir, C.LOCATION_ID, C.CAMERA_ID, C.DETECTED_AT)
    rows = tables.detections(spark, tables_dir).count()
    sessions = sequences.sessions(det, [C.LOCATION_ID, C.CAMERA_ID], C.DETECTED_AT, gap_seconds, rows=rows)
    pairs = nearby.overlapping_pairs(sessions.withColumnRenamed(C.CAMERA_ID, "camera"), C.LOCATION_ID,
                                     "camera", "session_start", "session_end", rows=rows)
    return pairs.select(C.LOCATION_ID, "camera_a", "camera_b", "overlap_start", "overlap_end")


def item_sequence_matches(spark: SparkSession, tables_dir: str, first: str = "car", then: str = "person",
                          never: str = "truck", limit_seconds: int = 10 * 60) -> DataFrame:
    """Where one item is followed by another at the same location, soon and without a third between."""
    item = F.col(C.ITEM)
    return nearby.followed_by(_seen(spark, tables_dir, C.LOCATION_ID, C.DETECTED_AT), C.LOCATION_ID, C.DETECTED_AT,
                              C.DETECTION_ID, item == first, item == then, item == never, limit_seconds)


def feed_camera_silence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each accepted feed line, how long the detections table had not heard from its camera."""
    lines = landing.accepted_lines(landing.validate(tables.landing(spark, tables_dir)))
    lines = lines.select("source_file", "line_no", C.CAMERA_ID, C.DETECTED_AT)
    det = valid_detections(tables.detections(spark, tables_dir))
    return nearby.latest_before(lines, det, C.CAMERA_ID, C.DETECTED_AT, C.DETECTED_AT, C.DETECTION_ID).withColumn(
        "silent_seconds", TM.whole_seconds_between("previous_at", C.DETECTED_AT))


def detections_trailing_day(spark: SparkSession, tables_dir: str, length_seconds: int = TM.DAY) -> DataFrame:
    """Each detection with what its camera saw in the 24 hours up to it."""
    det = _seen(spark, tables_dir, C.CAMERA_ID, C.DETECTED_AT)
    return nearby.trailing_counts(det.select(C.DETECTION_ID, C.CAMERA_ID, C.ITEM, C.DETECTED_AT),
                                  C.CAMERA_ID, C.DETECTED_AT, C.ITEM, length_seconds)


# --- Reference SQL (DuckDB) -------------------------------------------------

_VD = "WITH " + VALID_DETECTIONS_CTE

OVERLAPPING_CAMERA_SESSIONS_SQL = _VD + """,
t AS (SELECT geographical_location_oid AS loc, video_camera_oid AS cam, timestamp_detected AS ts,
             lag(timestamp_detected) OVER (PARTITION BY geographical_location_oid, video_camera_oid
                                           ORDER BY timestamp_detected) AS prev
      FROM valid_detections
      WHERE geographical_location_oid IS NOT NULL AND video_camera_oid IS NOT NULL
        AND timestamp_detected IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY loc, cam ORDER BY ts) AS sid FROM t),
s AS (SELECT loc, cam, min(ts) AS a, max(ts) AS b FROM n GROUP BY loc, cam, sid)
SELECT x.loc AS geographical_location_oid, x.cam AS camera_a, y.cam AS camera_b,
       greatest(x.a, y.a) AS overlap_start, least(x.b, y.b) AS overlap_end
FROM s x JOIN s y ON x.loc = y.loc AND x.cam < y.cam AND x.a <= y.b AND y.a <= x.b"""

ITEM_SEQUENCE_MATCHES_SQL = _VD + """,
o AS (SELECT *, row_number() OVER (PARTITION BY geographical_location_oid
                                   ORDER BY timestamp_detected, detection_oid) AS n
      FROM valid_detections WHERE geographical_location_oid IS NOT NULL AND timestamp_detected IS NOT NULL),
f AS (SELECT *, min(CASE WHEN item_name = 'person' THEN n END) OVER w AS p,
                min(CASE WHEN item_name = 'truck' THEN n END) OVER w AS x
      FROM o WINDOW w AS (PARTITION BY geographical_location_oid ORDER BY n
                          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT f.geographical_location_oid, f.detection_oid AS first_oid, f.timestamp_detected AS first_at,
       o.detection_oid AS next_oid, o.timestamp_detected AS next_at
FROM f JOIN o ON o.geographical_location_oid = f.geographical_location_oid AND o.n = f.p
WHERE f.item_name = 'car' AND (f.x IS NULL OR f.p < f.x)
  AND o.timestamp_detected - f.timestamp_detected <= INTERVAL 10 MINUTE"""

FEED_CAMERA_SILENCE_SQL = ("WITH feed AS (" + landing.LANDING_INGEST_DETECTIONS_SQL + "),\n"
                           + VALID_DETECTIONS_CTE + """,
latest AS (SELECT video_camera_oid, timestamp_detected AS previous_at, max(detection_oid) AS previous_oid
           FROM valid_detections WHERE video_camera_oid IS NOT NULL AND timestamp_detected IS NOT NULL GROUP BY 1, 2)
SELECT f.source_file, f.line_no, f.video_camera_oid, f.timestamp_detected, l.previous_oid, l.previous_at,
       (epoch_us(f.timestamp_detected) - epoch_us(l.previous_at)) // 1000000 AS silent_seconds
FROM feed f ASOF LEFT JOIN latest l
  ON f.video_camera_oid = l.video_camera_oid AND f.timestamp_detected >= l.previous_at""")

DETECTIONS_TRAILING_DAY_SQL = _VD + """,
t AS (SELECT * FROM valid_detections WHERE video_camera_oid IS NOT NULL AND timestamp_detected IS NOT NULL)
SELECT a.detection_oid, a.video_camera_oid, a.item_name, a.timestamp_detected, count(*) AS detections,
       count(DISTINCT b.item_name) AS distinct_items,
       count(*) FILTER (WHERE b.item_name IS NOT DISTINCT FROM a.item_name) AS same_item
FROM t a JOIN t b ON a.video_camera_oid = b.video_camera_oid AND b.timestamp_detected <= a.timestamp_detected
                 AND b.timestamp_detected > a.timestamp_detected - INTERVAL 24 HOUR
GROUP BY 1, 2, 3, 4"""
