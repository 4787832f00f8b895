"""Data-quality reports on the master and the detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import columns as C
from sightline.functions.text import normalized
from sightline.operators.dedupe import flag_counts
from sightline.operators.ranking import rank_order, top_n
from sightline.operators.relational import count_by
from sightline.plans.ods import (DETECTIONS_FLAGGED_SQL, LOCATIONS_FLAGGED_SQL, VALID_LOCATIONS_CTE,
                                 valid_detections, valid_locations)
from sightline.sources import tables


def location_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location ids whose master rows carry two or more distinct names (NULL counts)."""
    master = tables.locations(spark, tables_dir)
    # Distinct (id, name) pairs first, so the per-id lists hold names, not rows.
    names = count_by(master, [C.LOCATION_ID, C.LOCATION_NAME], "__rows")
    per_id = names.groupBy(C.LOCATION_ID).agg(
        F.sum("__rows").cast("long").alias("rows"),
        F.array_sort(F.collect_list(C.LOCATION_NAME)).alias("names"),
        F.max(F.col(C.LOCATION_NAME).isNull()).alias("has_null"),
        F.max(C.LOCATION_NAME).alias("chosen"),
        F.count(F.lit(1)).alias("__distinct"))
    return (per_id.where(F.col("__distinct") >= 2)
                  .select(C.LOCATION_ID, "rows", "names", "has_null", "chosen"))


def duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and keys per validity flag for both tables; all six rows, zeros included."""
    loc = flag_counts(tables.locations(spark, tables_dir), [C.LOCATION_ID], keep="last")
    det = flag_counts(tables.detections(spark, tables_dir), [C.DETECTION_ID],
                      order_by=[C.DETECTED_AT], keep="first")
    counts = (loc.withColumn("table_name", F.lit("geo_locations"))
                 .unionByName(det.withColumn("table_name", F.lit("camera_detections"))))
    # The frame of all (table, flag) pairs is six fixed rows.
    frame = spark.createDataFrame(
        [(t, f) for t in ("geo_locations", "camera_detections") for f in ("Y", "X", "N")],
        "table_name string, valid_flag string")
    joined = frame.join(F.broadcast(counts), ["table_name", C.FLAG], "left")
    return joined.select("table_name", C.FLAG,
                         F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                         F.coalesce("keys", F.lit(0)).cast("long").alias("keys"))


def location_ids_sharing_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names carried by two or more location ids, which the report merges."""
    loc = valid_locations(tables.locations(spark, tables_dir)).where(
        F.col(C.LOCATION_NAME).isNotNull())
    grouped = loc.groupBy(C.LOCATION_NAME).agg(
        F.count(F.lit(1)).alias("id_count"),
        F.array_sort(F.collect_list(C.LOCATION_ID)).alias("ids"))
    return grouped.where(F.col("id_count") >= 2).select(C.LOCATION_NAME, "id_count", "ids")


def location_name_normalized_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid names that become equal after NFKC, case folding and white-space clean-up."""
    loc = valid_locations(tables.locations(spark, tables_dir)).where(
        F.col(C.LOCATION_NAME).isNotNull())
    keyed = loc.withColumn("normalized_name", normalized(C.LOCATION_NAME, full_case_fold=True))
    grouped = keyed.groupBy("normalized_name").agg(
        F.array_sort(F.collect_set(C.LOCATION_NAME)).alias("variants"),
        F.array_sort(F.collect_list(C.LOCATION_ID)).alias("ids"))
    return grouped.where(F.size("variants") >= 2).select("normalized_name", "variants", "ids")


def item_name_normalized_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid detections per item after folding case, white space and Unicode variants.

    Rows are counted per raw name first; the Python normalization then runs
    once per distinct raw name.
    """
    det = valid_detections(tables.detections(spark, tables_dir))
    raw = count_by(det, [C.ITEM], "__rows")
    keyed = raw.withColumn("normalized_item", normalized(C.ITEM, full_case_fold=False))
    grouped = keyed.groupBy("normalized_item").agg(
        F.sum("__rows").cast("long").alias("count"),
        F.array_sort(F.collect_list(C.ITEM)).alias("variants"))
    return grouped.select("normalized_item", "count", "variants")


def location_key_skew_report(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The N location ids with the most raw detection rows and their share of all rows."""
    det = tables.detections(spark, tables_dir)
    total = det.count()
    counted = count_by(det, [C.LOCATION_ID], "rows")
    top = top_n(counted, rank_order(counted, "rows", False, [C.LOCATION_ID]), n)
    share = F.col("rows").cast("double") / F.lit(float(max(total, 1)))
    return top.select(C.LOCATION_ID, "rows", share.alias("share"), "rank")


# --- Reference SQL (DuckDB) -------------------------------------------------

LOCATION_NAME_CONFLICTS_SQL = """
SELECT geographical_location_oid, count(*) AS rows,
       list_sort(list_distinct(list(geographical_location))) AS names,
       bool_or(geographical_location IS NULL) AS has_null,
       max(geographical_location) AS chosen
FROM geo_locations GROUP BY 1
HAVING count(DISTINCT geographical_location)
       + max(CASE WHEN geographical_location IS NULL THEN 1 ELSE 0 END) >= 2"""

DUPLICATE_SUMMARY_SQL = """
WITH f AS (
  SELECT 'geo_locations' AS table_name, valid_flag, geographical_location_oid AS k
  FROM (""" + LOCATIONS_FLAGGED_SQL + """)
  UNION ALL
  SELECT 'camera_detections', valid_flag, detection_oid FROM (""" + DETECTIONS_FLAGGED_SQL + """)),
frame AS (SELECT * FROM (VALUES ('geo_locations'), ('camera_detections')) t(table_name),
                        (VALUES ('Y'), ('X'), ('N')) g(valid_flag))
SELECT frame.table_name, frame.valid_flag, count(f.k) AS rows, count(DISTINCT f.k) AS keys
FROM frame LEFT JOIN f ON frame.table_name = f.table_name AND frame.valid_flag = f.valid_flag
GROUP BY 1, 2"""

LOCATION_IDS_SHARING_NAME_SQL = "WITH " + VALID_LOCATIONS_CTE + """
SELECT geographical_location, count(*) AS id_count,
       list_sort(list(geographical_location_oid)) AS ids
FROM valid_locations WHERE geographical_location IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2"""

LOCATION_KEY_SKEW_REPORT_SQL = """
SELECT geographical_location_oid, rows, rows / total AS share, "rank" FROM (
  SELECT geographical_location_oid, count(*) AS rows,
         CAST(row_number() OVER (ORDER BY count(*) DESC, geographical_location_oid ASC NULLS LAST)
              AS INTEGER) AS "rank",
         sum(count(*)) OVER () AS total
  FROM camera_detections GROUP BY 1)
WHERE "rank" <= 20"""
