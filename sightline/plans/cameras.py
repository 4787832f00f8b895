"""Camera master jobs: the current camera row, enrichment and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline import columns as C
from sightline.operators.dedupe import deduplicate
from sightline.operators.graph import connected_components
from sightline.operators.lookup import fits_broadcast, lookup_join
from sightline.plans.ods import (CLEAN_ODS_CTE, VALID_DETECTIONS_CTE, VALID_LOCATIONS_CTE, load_ods,
                                 master_fits_broadcast, valid_detections, valid_locations, write_ods)
from sightline.session import work_dir
from sightline.sources import tables

CAMERA_LOCATION = "camera_location_oid"


def current_cameras(cameras: DataFrame) -> DataFrame:
    """One row per camera id: the latest install (NULL oldest), ties by the other columns."""
    return deduplicate(cameras, [C.CAMERA_ID], order_by=["installed_at"], keep="last")


def cameras_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_cameras(tables.cameras(spark, tables_dir))


def _camera_lookup(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, bool]:
    """The current camera rows, and whether they may be broadcast.

    The raw camera table bounds the current rows' size from above, so it is
    measured instead of the deduplicated rows (no shuffle for the check).
    """
    raw = tables.cameras(spark, tables_dir)
    cams = current_cameras(raw).select(C.CAMERA_ID, "camera_model", "status",
                                       F.col(C.LOCATION_ID).alias(CAMERA_LOCATION), "installed_at")
    return cams, fits_broadcast(raw)


def enrich_with_camera(ods: DataFrame, cams: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """The store plus camera model, status and registered location (NULL on a miss).

    A NULL camera id matches no camera.  The camera table is broadcast only
    when its measured size fits the session's budget.
    """
    right = cams.select(C.CAMERA_ID, "camera_model", "status", CAMERA_LOCATION)
    joined = lookup_join(ods, right, C.CAMERA_ID, C.CAMERA_ID, right_unique=True,
                         null_matches=False, broadcast=broadcast)
    return joined.select(*ods.columns, "camera_model", "status", CAMERA_LOCATION)


def ods_with_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    cams, small = _camera_lookup(spark, tables_dir)
    return enrich_with_camera(load_ods(spark, tables_dir), cams, small)


def camera_location_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid detections at a location other than their camera's registered one."""
    det = valid_detections(tables.detections(spark, tables_dir)).where(F.col(C.CAMERA_ID).isNotNull())
    cams, small = _camera_lookup(spark, tables_dir)
    cams = cams.where(F.col(CAMERA_LOCATION).isNotNull())
    joined = lookup_join(det, cams.select(C.CAMERA_ID, CAMERA_LOCATION), C.CAMERA_ID, C.CAMERA_ID,
                         right_unique=True, broadcast=small)
    differs = F.col(CAMERA_LOCATION).isNotNull() & \
        ~F.col(C.LOCATION_ID).eqNullSafe(F.col(CAMERA_LOCATION))
    return joined.where(differs).select(C.DETECTION_ID, C.CAMERA_ID, C.LOCATION_ID,
                                        CAMERA_LOCATION, C.DETECTED_AT)


def detections_by_camera_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = ods_with_camera(spark, tables_dir)
    return enriched.groupBy("status", "camera_model").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct(C.CAMERA_ID).alias("cameras"))


def clean_status(c):
    """Camera status trimmed and lower-cased; NULL and empty text read 'unknown'."""
    text = F.lower(F.trim(c))
    return F.when(c.isNull() | (text == ""), F.lit("unknown")).otherwise(text)


def camera_status_clean_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid detections per cleaned camera status.

    Unlike ``detections_by_camera_status``, stray case and spaces in the
    status text do not split groups, so the counts answer "how many
    detections came from retired cameras" directly.  Detections whose camera
    id has no camera row (or is NULL) read 'no camera'; a camera row with a
    NULL or empty status reads 'unknown'.
    """
    cams, small = _camera_lookup(spark, tables_dir)
    joined = lookup_join(load_ods(spark, tables_dir).select(C.DETECTION_ID, C.CAMERA_ID),
                         cams.select(C.CAMERA_ID, "status"), C.CAMERA_ID, C.CAMERA_ID,
                         label_cols=["status"], missing="no camera", right_unique=True,
                         null_matches=False, broadcast=small)
    hit = F.col(C.CAMERA_ID + "_joined").isNotNull()
    status = F.when(hit, clean_status(F.col("status"))).otherwise(F.lit("no camera"))
    return (joined.groupBy(status.alias("status"))
                  .agg(F.count(F.lit(1)).alias("detections"),
                       F.count_distinct(C.CAMERA_ID).alias("cameras")))


def location_quality(ods: DataFrame, cams: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Per location name: shares of detections whose camera is unknown, registered elsewhere or not yet installed.

    ``cams`` has one row per camera with its registered location and install
    time.  The shares are partial aggregations, so a location with very many
    detections leaves each task as one row.
    """
    joined = lookup_join(ods, cams.select(C.CAMERA_ID, CAMERA_LOCATION, "installed_at"), C.CAMERA_ID,
                         C.CAMERA_ID, right_unique=True, null_matches=False, broadcast=broadcast)
    registered = F.col(CAMERA_LOCATION)

    def share(condition):
        return F.count_if(condition) / F.count(F.lit(1))

    return joined.groupBy(C.LOCATION_NAME).agg(
        F.count(F.lit(1)).alias("detections"),
        share(F.col(C.CAMERA_ID + "_joined").isNull()).alias("unknown_camera_share"),
        share(registered.isNotNull() & ~registered.eqNullSafe(F.col(C.LOCATION_ID))).alias("elsewhere_share"),
        share(F.col("installed_at") > F.col(C.DETECTED_AT)).alias("before_install_share"))


def location_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the cameras behind each location's detections can be trusted."""
    cams, small = _camera_lookup(spark, tables_dir)
    return location_quality(load_ods(spark, tables_dir), cams, small)


def placement_as_of(det: DataFrame, cameras: DataFrame) -> DataFrame:
    """``det`` with the location and install time of its camera's placement at that time.

    Every row of ``cameras`` is a placement that lasts until the camera's next
    one; without an install time it comes first.  Of placements made at the same
    time the greatest location id counts.  A detection without a time takes the
    latest placement.  Placements of a camera do not overlap, so each detection
    matches at most one; the table is broadcast after a size check.
    """
    placements = cameras.groupBy(C.CAMERA_ID, "installed_at").agg(F.max(C.LOCATION_ID).alias(CAMERA_LOCATION))
    following = F.lead("installed_at").over(
        Window.partitionBy(C.CAMERA_ID).orderBy(F.col("installed_at").asc_nulls_first()))
    placements = placements.select(F.col(C.CAMERA_ID).alias("__camera"), CAMERA_LOCATION, "installed_at",
                                   following.alias("__until"))
    if fits_broadcast(cameras):
        placements = F.broadcast(placements)
    time, start, until = F.col(C.DETECTED_AT), F.col("installed_at"), F.col("__until")
    in_force = (start.isNull() | (start <= time)) & (until.isNull() | (time < until))
    latest = time.isNull() & until.isNull()
    return (det.join(placements, (F.col(C.CAMERA_ID) == F.col("__camera")) & (in_force | latest), "left")
               .select(*det.columns, CAMERA_LOCATION, "installed_at"))


def detections_camera_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid detections with the camera placement in force when they were made."""
    return placement_as_of(valid_detections(tables.detections(spark, tables_dir)),
                           tables.cameras(spark, tables_dir))


def repair_unknown_locations(det: DataFrame, master: DataFrame, cameras: DataFrame) -> DataFrame:
    """Named detections, those with an unknown location moved to where their camera stood.

    A location id that is NULL or not in ``master`` gives way to that of the camera's
    placement at the time, if the master knows that one.  All other rows keep theirs.
    ``original_location_oid`` is the id before, ``repaired`` whether it was replaced.
    Repairing the result again changes no location.
    """
    small, names = master_fits_broadcast(master), valid_locations(master)
    placed = lookup_join(placement_as_of(det, cameras).drop("installed_at"), names, C.LOCATION_ID, C.LOCATION_ID,
                         label_cols=[C.LOCATION_NAME], missing=C.NOT_FOUND, right_unique=True, broadcast=small)
    stands = names.select(F.col(C.LOCATION_ID).alias("__stands_at"), F.col(C.LOCATION_NAME).alias("__stands_in"))
    both = lookup_join(placed, stands, CAMERA_LOCATION, "__stands_at", right_unique=True, null_matches=False,
                       broadcast=small)
    moved = F.col(C.LOCATION_ID + "_joined").isNull() & F.col("__stands_at").isNotNull()
    new = {C.LOCATION_ID: F.when(moved, F.col("__stands_at")).otherwise(F.col(C.LOCATION_ID)).alias(C.LOCATION_ID)}
    return both.select(*[new.get(c, F.col(c)) for c in det.columns],
                       F.when(moved, F.col("__stands_in")).otherwise(F.col(C.LOCATION_NAME)).alias(C.LOCATION_NAME),
                       F.col(C.LOCATION_ID).alias("original_location_oid"), moved.alias("repaired"))


def ods_unknown_locations_repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean store with unknown locations repaired, and read it back."""
    path = work_dir(spark, "repaired-ods")
    write_ods(repair_unknown_locations(valid_detections(tables.detections(spark, tables_dir)),
                                       tables.locations(spark, tables_dir), tables.cameras(spark, tables_dir)), path)
    return spark.read.parquet(path)


def detections_before_install(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid detections timed before their camera's current install time."""
    det = valid_detections(tables.detections(spark, tables_dir)).where(
        F.col(C.CAMERA_ID).isNotNull() & F.col(C.DETECTED_AT).isNotNull())
    cams, small = _camera_lookup(spark, tables_dir)
    cams = cams.where(F.col("installed_at").isNotNull())
    joined = lookup_join(det, cams.select(C.CAMERA_ID, "installed_at"), C.CAMERA_ID, C.CAMERA_ID,
                         right_unique=True, broadcast=small)
    return (joined.where(F.col("installed_at") > F.col(C.DETECTED_AT))
                  .select(C.DETECTION_ID, C.CAMERA_ID, C.DETECTED_AT, "installed_at"))


def location_components_via_cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations linked through shared cameras, grouped into connected components.

    The graph is bipartite (cameras and locations); links come from every row
    of the camera master and of the raw detections, reduced to distinct pairs
    before any iteration.
    """
    pairs = (tables.cameras(spark, tables_dir).select(C.CAMERA_ID, C.LOCATION_ID)
             .unionByName(tables.detections(spark, tables_dir).select(C.CAMERA_ID, C.LOCATION_ID))
             .where(F.col(C.CAMERA_ID).isNotNull() & F.col(C.LOCATION_ID).isNotNull())
             .distinct())
    comps = connected_components(pairs, C.LOCATION_ID, C.CAMERA_ID)
    return comps.select(F.col("node").alias(C.LOCATION_ID), "component_oid", "component_size")


# --- Reference SQL (DuckDB) -------------------------------------------------

CURRENT_CAMERAS_CTE = """current_cameras AS (
  SELECT video_camera_oid, geographical_location_oid, camera_label, camera_model, installed_at,
         status FROM (
    SELECT *, row_number() OVER (PARTITION BY video_camera_oid
                                 ORDER BY installed_at DESC NULLS LAST,
                                          geographical_location_oid DESC NULLS LAST,
                                          camera_label DESC NULLS LAST,
                                          camera_model DESC NULLS LAST,
                                          status DESC NULLS LAST) AS rn
    FROM cameras) WHERE rn = 1)"""

LOCATION_QUALITY_SCORECARD_SQL = "WITH " + CLEAN_ODS_CTE + ",\n" + CURRENT_CAMERAS_CTE + """
SELECT o.geographical_location, count(*) AS detections,
       avg(CASE WHEN c.video_camera_oid IS NULL THEN 1.0 ELSE 0.0 END) AS unknown_camera_share,
       avg(CASE WHEN c.geographical_location_oid IS NOT NULL
                 AND c.geographical_location_oid IS DISTINCT FROM o.geographical_location_oid
                THEN 1.0 ELSE 0.0 END) AS elsewhere_share,
       avg(CASE WHEN c.installed_at > o.timestamp_detected THEN 1.0 ELSE 0.0 END) AS before_install_share
FROM clean_ods o LEFT JOIN current_cameras c ON o.video_camera_oid = c.video_camera_oid
GROUP BY o.geographical_location"""

DETECTIONS_CAMERA_AS_OF_SQL = "WITH " + VALID_DETECTIONS_CTE + """,
begun AS (
  SELECT d.detection_oid, c.geographical_location_oid AS camera_location_oid, c.installed_at,
         row_number() OVER (PARTITION BY d.detection_oid
                            ORDER BY c.installed_at DESC NULLS LAST,
                                     c.geographical_location_oid DESC NULLS LAST) AS rn
  FROM valid_detections d JOIN cameras c ON d.video_camera_oid = c.video_camera_oid
  WHERE c.installed_at IS NULL OR d.timestamp_detected IS NULL
     OR c.installed_at <= d.timestamp_detected)
SELECT d.*, b.camera_location_oid, b.installed_at
FROM valid_detections d LEFT JOIN begun b
  ON d.detection_oid IS NOT DISTINCT FROM b.detection_oid AND b.rn = 1"""

ODS_UNKNOWN_LOCATIONS_REPAIRED_SQL = "WITH " + VALID_LOCATIONS_CTE + """,
placed AS (""" + DETECTIONS_CAMERA_AS_OF_SQL + """),
judged AS (
  SELECT p.*, o.geographical_location AS own_name, s.geographical_location AS stands_in, o.hit AS known,
         o.hit IS NULL AND s.hit IS NOT NULL AS repaired
  FROM placed p
  LEFT JOIN (SELECT *, true AS hit FROM valid_locations) o USING (geographical_location_oid)
  LEFT JOIN (SELECT *, true AS hit FROM valid_locations) s ON p.camera_location_oid = s.geographical_location_oid)
SELECT CASE WHEN repaired THEN camera_location_oid ELSE geographical_location_oid END AS geographical_location_oid,
       video_camera_oid, detection_oid, item_name, timestamp_detected,
       CASE WHEN repaired THEN stands_in WHEN known THEN own_name ELSE 'not found' END AS geographical_location,
       geographical_location_oid AS original_location_oid, repaired
FROM judged"""

CAMERAS_DEDUPLICATED_SQL = "WITH " + CURRENT_CAMERAS_CTE + " SELECT * FROM current_cameras"

ODS_WITH_CAMERA_SQL = "WITH " + CLEAN_ODS_CTE + ",\n" + CURRENT_CAMERAS_CTE + """
SELECT o.*, c.camera_model, c.status, c.geographical_location_oid AS camera_location_oid
FROM clean_ods o LEFT JOIN current_cameras c ON o.video_camera_oid = c.video_camera_oid"""

CAMERA_LOCATION_MISMATCH_SQL = "WITH " + VALID_DETECTIONS_CTE + ",\n" + CURRENT_CAMERAS_CTE + """
SELECT d.detection_oid, d.video_camera_oid, d.geographical_location_oid,
       c.geographical_location_oid AS camera_location_oid, d.timestamp_detected
FROM valid_detections d JOIN current_cameras c ON d.video_camera_oid = c.video_camera_oid
WHERE c.geographical_location_oid IS NOT NULL
  AND d.geographical_location_oid IS DISTINCT FROM c.geographical_location_oid"""

DETECTIONS_BY_CAMERA_STATUS_SQL = "WITH " + CLEAN_ODS_CTE + ",\n" + CURRENT_CAMERAS_CTE + """
SELECT c.status, c.camera_model, count(*) AS detections,
       count(DISTINCT o.video_camera_oid) AS cameras
FROM clean_ods o LEFT JOIN current_cameras c ON o.video_camera_oid = c.video_camera_oid
GROUP BY 1, 2"""

DETECTIONS_BEFORE_INSTALL_SQL = "WITH " + VALID_DETECTIONS_CTE + ",\n" + CURRENT_CAMERAS_CTE + """
SELECT d.detection_oid, d.video_camera_oid, d.timestamp_detected, c.installed_at
FROM valid_detections d JOIN current_cameras c ON d.video_camera_oid = c.video_camera_oid
WHERE d.timestamp_detected IS NOT NULL AND c.installed_at IS NOT NULL
  AND c.installed_at > d.timestamp_detected"""

CAMERA_STATUS_CLEAN_COUNTS_SQL = "WITH " + CLEAN_ODS_CTE + ",\n" + CURRENT_CAMERAS_CTE + """
SELECT CASE WHEN c.video_camera_oid IS NULL THEN 'no camera'
            WHEN c.status IS NULL OR trim(c.status) = '' THEN 'unknown'
            ELSE lower(trim(c.status)) END AS status,
       count(*) AS detections, count(DISTINCT o.video_camera_oid) AS cameras
FROM clean_ods o LEFT JOIN current_cameras c ON o.video_camera_oid = c.video_camera_oid
GROUP BY 1"""

LOCATION_COMPONENTS_VIA_CAMERAS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT video_camera_oid AS cam, geographical_location_oid AS loc FROM (
    SELECT video_camera_oid, geographical_location_oid FROM cameras
    UNION ALL SELECT video_camera_oid, geographical_location_oid FROM camera_detections)
  WHERE video_camera_oid IS NOT NULL AND geographical_location_oid IS NOT NULL),
links AS (SELECT DISTINCT a.loc AS src, b.loc AS dst FROM pairs a JOIN pairs b ON a.cam = b.cam),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src),
comp AS (SELECT src AS node, min(dst) AS component_oid FROM reach GROUP BY src)
SELECT node AS geographical_location_oid, component_oid,
       count(*) OVER (PARTITION BY component_oid) AS component_size
FROM comp"""
