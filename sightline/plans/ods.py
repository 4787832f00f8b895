"""Cleaning both inputs and building the clean operational store (ODS).

The master table keeps its greatest row per location id (the "latest" master
row: greatest name, NULL lowest).  The detection table keeps its earliest row
per detection id (by time, then location id, camera id and item name, NULLs
last).  The ODS is every valid detection with the name of its valid location,
``'not found'`` when the master has no row for the id; it is meant to be
persisted by the caller and regrouped by other reports.

Each job is offered twice: as DataFrame functions for reuse, and as a
``(spark, tables_dir)`` function that reads the named tables.  Reference SQL
beside them states the same results for DuckDB over views of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import columns as C
from sightline.operators.common import require_columns
from sightline.operators.dedupe import deduplicate, duplicate_exceptions, flag_duplicates
from sightline.operators.lookup import fits_broadcast, lookup_join
from sightline.operators.relational import keep_columns
from sightline.session import work_dir
from sightline.sources import tables


# --- DataFrame functions ---------------------------------------------------

def flag_locations(master: DataFrame) -> DataFrame:
    return flag_duplicates(master, [C.LOCATION_ID], keep="last")


def flag_detections(det: DataFrame) -> DataFrame:
    return flag_duplicates(det, [C.DETECTION_ID], order_by=[C.DETECTED_AT], keep="first")


def valid_locations(master: DataFrame) -> DataFrame:
    """One row per location id: the greatest name, NULL lowest."""
    return deduplicate(master, [C.LOCATION_ID], keep="last")


def valid_detections(det: DataFrame) -> DataFrame:
    """One row per detection id: the earliest, ties by the other columns."""
    return deduplicate(det, [C.DETECTION_ID], order_by=[C.DETECTED_AT], keep="first")


def join_locations(valid_det: DataFrame, valid_loc: DataFrame,
                   broadcast: bool | None = None) -> DataFrame:
    """Valid detections with both location keys and the location name."""
    return lookup_join(valid_det, valid_loc, C.LOCATION_ID, C.LOCATION_ID,
                       label_cols=[C.LOCATION_NAME], missing=C.NOT_FOUND,
                       broadcast=broadcast, right_unique=True)


def master_fits_broadcast(master: DataFrame) -> bool:
    """Whether the valid master may be broadcast.

    The raw master's two columns bound the valid master's size from above, and
    measuring them needs only a scan and a partial aggregate, not the
    deduplication shuffle.
    """
    return fits_broadcast(master.select(*C.LOCATION_COLUMNS))


def build_ods(master: DataFrame, det: DataFrame, broadcast: bool | None = None,
              names: C.StoreColumns = C.DETECTION_STORE) -> DataFrame:
    """The clean store: one row per detection id plus its location name.

    ``names`` makes a store of the same kind from other tables; the result has
    the columns of the fact table and the labels.  Unknown names raise.
    """
    require_columns(master, [names.master_key, *names.labels], "master column")
    labels = master.select(names.master_key, *names.labels)
    if broadcast is None:
        # The raw columns bound the valid rows' size from above and need no shuffle to measure.
        broadcast = fits_broadcast(labels)
    facts = deduplicate(det, names.key, order_by=names.order_by, keep=names.keep)
    joined = lookup_join(facts, deduplicate(labels, [names.master_key], keep="last"),
                         names.lookup, names.master_key, label_cols=names.labels,
                         missing=C.NOT_FOUND, broadcast=broadcast, right_unique=True)
    return keep_columns(joined, [*det.columns, *names.labels])


def load_ods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_ods(tables.locations(spark, tables_dir), tables.detections(spark, tables_dir))


# --- Jobs over the named tables ---------------------------------------------

def locations_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every master row with Y (valid), X (identical duplicate) or N (conflict)."""
    return flag_locations(tables.locations(spark, tables_dir))


def detections_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detection row with Y (earliest), X (identical duplicate) or N."""
    return flag_detections(tables.detections(spark, tables_dir))


def locations_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_locations(tables.locations(spark, tables_dir))


def detections_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_detections(tables.detections(spark, tables_dir))


def location_duplicate_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows that lost deduplication (X and N), for investigation."""
    return duplicate_exceptions(locations_flagged(spark, tables_dir))


def detection_duplicate_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection rows that lost deduplication (X and N), for investigation."""
    return duplicate_exceptions(detections_flagged(spark, tables_dir))


def clean_ods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean store as a table in a new work folder and read it back."""
    path = work_dir(spark, "clean-ods")
    write_ods(load_ods(spark, tables_dir), path)
    return spark.read.parquet(path)


def detections_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid detections left-joined to valid locations, keeping both keys."""
    det = valid_detections(tables.detections(spark, tables_dir))
    master = tables.locations(spark, tables_dir)
    return join_locations(det, valid_locations(master), master_fits_broadcast(master))


def lineitem_duplicate_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keep-first flagging reused on order lines keyed by order and line."""
    lineitem = tables.load(spark, tables_dir, "lineitem")
    return flag_duplicates(lineitem, ["l_orderkey", "l_linenumber"], order_by=["l_shipdate"],
                           keep="first")


def write_ods(ods: DataFrame, path: str) -> None:
    """Persist the store as a Parquet table, replacing the previous version."""
    ods.write.mode("overwrite").parquet(path)


def unknown_location_detections(valid_det: DataFrame, master: DataFrame) -> DataFrame:
    """Valid detections whose location id has no master row (NULL equals NULL).

    The master's distinct ids are broadcast when their measured size allows,
    so the detections are not shuffled for the anti join.
    """
    raw_ids = master.select(C.LOCATION_ID)
    ids = raw_ids.distinct()
    if fits_broadcast(raw_ids):
        ids = F.broadcast(ids)
    return valid_det.join(ids, valid_det[C.LOCATION_ID].eqNullSafe(ids[C.LOCATION_ID]),
                          "left_anti")


def detections_unknown_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    det = valid_detections(tables.detections(spark, tables_dir))
    return unknown_location_detections(det, tables.locations(spark, tables_dir))


def locations_without_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid master rows that no valid detection refers to."""
    loc = valid_locations(tables.locations(spark, tables_dir))
    # Distinct ids first: a partial aggregation leaves about one row per location.
    used = valid_detections(tables.detections(spark, tables_dir)).select(C.LOCATION_ID).distinct()
    return loc.join(used, loc[C.LOCATION_ID].eqNullSafe(used[C.LOCATION_ID]), "left_anti")


# --- Reference SQL (DuckDB, over views named after the tables) --------------

VALID_LOCATIONS_CTE = """valid_locations AS (
  SELECT geographical_location_oid, geographical_location FROM (
    SELECT *, row_number() OVER (PARTITION BY geographical_location_oid
                                 ORDER BY geographical_location DESC NULLS LAST) AS rn
    FROM geo_locations) WHERE rn = 1)"""

VALID_DETECTIONS_CTE = """valid_detections AS (
  SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name,
         timestamp_detected FROM (
    SELECT *, row_number() OVER (PARTITION BY detection_oid
                                 ORDER BY timestamp_detected ASC NULLS LAST,
                                          geographical_location_oid ASC NULLS LAST,
                                          video_camera_oid ASC NULLS LAST,
                                          item_name ASC NULLS LAST) AS rn
    FROM camera_detections) WHERE rn = 1)"""

CLEAN_ODS_CTE = VALID_LOCATIONS_CTE + ",\n" + VALID_DETECTIONS_CTE + """,
clean_ods AS (
  SELECT d.*, CASE WHEN l.hit IS NULL THEN 'not found' ELSE l.geographical_location END
              AS geographical_location
  FROM valid_detections d
  LEFT JOIN (SELECT *, true AS hit FROM valid_locations) l
    ON d.geographical_location_oid IS NOT DISTINCT FROM l.geographical_location_oid)"""

LOCATIONS_FLAGGED_SQL = """
SELECT geographical_location_oid, geographical_location,
  CASE WHEN row_number() OVER (PARTITION BY geographical_location_oid
                               ORDER BY geographical_location DESC NULLS LAST) = 1 THEN 'Y'
       WHEN count(*) OVER (PARTITION BY geographical_location_oid, geographical_location) > 1
         THEN 'X'
       ELSE 'N' END AS valid_flag
FROM geo_locations"""

DETECTIONS_FLAGGED_SQL = """
SELECT *, CASE
  WHEN row_number() OVER (PARTITION BY detection_oid
                          ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST,
                                   video_camera_oid NULLS LAST, item_name NULLS LAST) = 1 THEN 'Y'
  WHEN count(*) OVER (PARTITION BY detection_oid, timestamp_detected, geographical_location_oid,
                                   video_camera_oid, item_name) > 1 THEN 'X'
  ELSE 'N' END AS valid_flag
FROM camera_detections"""

LOCATIONS_DEDUPLICATED_SQL = "WITH " + VALID_LOCATIONS_CTE + " SELECT * FROM valid_locations"

DETECTIONS_DEDUPLICATED_SQL = "WITH " + VALID_DETECTIONS_CTE + " SELECT * FROM valid_detections"

LOCATION_DUPLICATE_EXCEPTIONS_SQL = (
    "SELECT * FROM (" + LOCATIONS_FLAGGED_SQL + ") WHERE valid_flag IN ('X', 'N')")

DETECTION_DUPLICATE_EXCEPTIONS_SQL = (
    "SELECT * FROM (" + DETECTIONS_FLAGGED_SQL + ") WHERE valid_flag IN ('X', 'N')")

CLEAN_ODS_SQL = "WITH " + CLEAN_ODS_CTE + " SELECT * FROM clean_ods"

DETECTIONS_LOOKUP_JOIN_SQL = "WITH " + VALID_LOCATIONS_CTE + ",\n" + VALID_DETECTIONS_CTE + """
SELECT d.*, l.geographical_location_oid AS geographical_location_oid_joined,
       CASE WHEN l.hit IS NULL THEN 'not found' ELSE l.geographical_location END
         AS geographical_location
FROM valid_detections d
LEFT JOIN (SELECT *, true AS hit FROM valid_locations) l
  ON d.geographical_location_oid IS NOT DISTINCT FROM l.geographical_location_oid"""

LINEITEM_DUPLICATE_FLAGS_SQL = """
SELECT *, CASE
  WHEN row_number() OVER (PARTITION BY l_orderkey, l_linenumber
                          ORDER BY l_shipdate NULLS LAST, l_partkey NULLS LAST, l_suppkey NULLS LAST,
                                   l_quantity NULLS LAST, l_extendedprice NULLS LAST,
                                   l_discount NULLS LAST, l_tax NULLS LAST,
                                   l_returnflag NULLS LAST, l_linestatus NULLS LAST) = 1 THEN 'Y'
  WHEN count(*) OVER (PARTITION BY l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity,
                                   l_extendedprice, l_discount, l_tax, l_returnflag,
                                   l_linestatus, l_shipdate) > 1 THEN 'X'
  ELSE 'N' END AS valid_flag
FROM lineitem"""

DETECTIONS_UNKNOWN_LOCATION_SQL = "WITH " + VALID_DETECTIONS_CTE + """
SELECT d.* FROM valid_detections d
WHERE NOT EXISTS (SELECT 1 FROM geo_locations g
                  WHERE g.geographical_location_oid IS NOT DISTINCT FROM d.geographical_location_oid)"""

LOCATIONS_WITHOUT_DETECTIONS_SQL = "WITH " + VALID_LOCATIONS_CTE + ",\n" + VALID_DETECTIONS_CTE + """
SELECT l.* FROM valid_locations l
WHERE NOT EXISTS (SELECT 1 FROM valid_detections d
                  WHERE d.geographical_location_oid IS NOT DISTINCT FROM l.geographical_location_oid)"""
