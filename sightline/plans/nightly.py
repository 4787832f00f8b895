"""The nightly run: from new deliveries to the report, in one call.

The tables of a run live in one folder:

* ``detections``: accepted lines of the raw feed, appended to from night to night,
* ``quarantine``: rejected lines with the reason,
* ``master``: the location master with all changes applied,
* ``store``: the clean store, every valid detection with its current location name,
* ``report``: the first N (location name, item) pairs, as one file.

Feed lines are known by file and line number, and the other tables are replaced,
so a second run on the same deliveries adds no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline import columns as C
from sightline.operators.versions import changed_rows
from sightline.plans.landing import LANDING_INGEST_DETECTIONS_SQL, accepted_lines, ingest_landing, validate
from sightline.plans.master import (CURRENT_NAMES_CTE, REPORT_OF_NAMED_SQL, apply_changes, current_names,
                                    with_current_names, write_master)
from sightline.plans.ods import CLEAN_ODS_SQL, VALID_DETECTIONS_CTE, build_ods, valid_detections, write_ods
from sightline.plans.reports import top_report
from sightline.session import work_dir
from sightline.sources import tables
from sightline.sources.parquet import write_table


def run_nightly(master: DataFrame, changes: DataFrame, detections: DataFrame, feed: DataFrame,
                folder: str, n: int = 10) -> None:
    """Ingest the feed, apply the master changes, rebuild the store and write the report.

    ``detections`` are those recorded before the feed; ids may repeat within
    them, within the feed and across the two.
    """
    spark = master.sparkSession
    ingest_landing(spark, feed, f"{folder}/detections", f"{folder}/quarantine")
    write_master(apply_changes(master, changes), f"{folder}/master")
    delivered = spark.read.parquet(f"{folder}/detections")
    everything = detections.select(*C.DETECTION_COLUMNS).union(delivered.select(*C.DETECTION_COLUMNS))
    write_ods(with_current_names(valid_detections(everything), current_names(master, changes)), f"{folder}/store")
    report = top_report(spark.read.parquet(f"{folder}/store"), n, keep_count=True)
    write_table(report, f"{folder}/report", single_file=True)


def nightly_report_run(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A whole nightly run into a new folder; returns its report."""
    folder = work_dir(spark, "nightly")
    run_nightly(tables.locations(spark, tables_dir), tables.location_changes(spark, tables_dir),
                tables.detections(spark, tables_dir), tables.landing(spark, tables_dir), folder, n)
    return spark.read.parquet(f"{folder}/report")


def nightly_store_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a nightly run would change in the clean store, to be checked before its report is used."""
    master, changes = tables.locations(spark, tables_dir), tables.location_changes(spark, tables_dir)
    det = tables.detections(spark, tables_dir)
    lines = accepted_lines(validate(tables.landing(spark, tables_dir)))
    everything = det.select(*C.DETECTION_COLUMNS).union(lines.select(*C.DETECTION_COLUMNS))
    new = with_current_names(valid_detections(everything), current_names(master, changes))
    return changed_rows(build_ods(master, det), new, C.DETECTION_ID, C.LOCATION_NAME)


# --- Reference SQL (DuckDB) -------------------------------------------------

_NEW_STORE_CTE = ("WITH RECURSIVE accepted AS (" + LANDING_INGEST_DETECTIONS_SQL + """),
all_detections AS (
  SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
  FROM camera_detections
  UNION ALL
  SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
  FROM accepted),
""" + VALID_DETECTIONS_CTE.replace("FROM camera_detections", "FROM all_detections") + ",\n"
                  + CURRENT_NAMES_CTE)

NIGHTLY_REPORT_RUN_SQL = _NEW_STORE_CTE + REPORT_OF_NAMED_SQL

NIGHTLY_STORE_CHANGES_SQL = _NEW_STORE_CTE + ",\nold_store AS (" + CLEAN_ODS_SQL + """),
b AS (SELECT o, n, coalesce(o.detection_oid, n.detection_oid) AS detection_oid,
             CASE WHEN o.detection_oid IS NULL THEN 'added' WHEN n.detection_oid IS NULL THEN 'removed'
                  ELSE 'changed' END AS change
      FROM old_store o FULL JOIN named n ON o.detection_oid = n.detection_oid),
c AS (SELECT *, CASE WHEN change <> 'changed' THEN [] ELSE list_filter([
        CASE WHEN o.geographical_location_oid IS DISTINCT FROM n.geographical_location_oid
             THEN 'geographical_location_oid' END,
        CASE WHEN o.video_camera_oid IS DISTINCT FROM n.video_camera_oid THEN 'video_camera_oid' END,
        CASE WHEN o.item_name IS DISTINCT FROM n.item_name THEN 'item_name' END,
        CASE WHEN o.timestamp_detected IS DISTINCT FROM n.timestamp_detected THEN 'timestamp_detected' END,
        CASE WHEN o.geographical_location IS DISTINCT FROM n.geographical_location
             THEN 'geographical_location' END], lambda x: x IS NOT NULL) END AS changed_columns FROM b)
SELECT detection_oid, change, changed_columns, o.geographical_location AS old_name,
       n.geographical_location AS new_name
FROM c WHERE change <> 'changed' OR len(changed_columns) > 0"""
