"""Counted and ranked reports over the clean store.

Groups are compared as stored: case, white space and Unicode form all
distinguish names, and NULL forms its own group.  Rankings are one global
ordinal without shared ranks; ties on the count are broken by the group
columns ascending, NULLs last, in both directions, so results never depend on
how rows arrive.  Location names group the report, so ids sharing a name merge.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline import columns as C
from sightline.functions import time as TM
from sightline.operators.common import as_list, sort_columns
from sightline.operators.ranking import add_rank, rank_order, top_n, top_n_per_group
from sightline.operators.relational import count_by, filter_equals, share_of
from sightline.plans.ods import CLEAN_ODS_CTE, VALID_DETECTIONS_CTE, build_ods, load_ods, valid_detections
from sightline.session import work_dir
from sightline.sources import tables
from sightline.sources.parquet import read_table, write_table
from sightline.sources.tables import table_path

REPORT_GROUP = [C.LOCATION_NAME, C.ITEM]


# --- DataFrame functions ---------------------------------------------------

def ranked_counts(df: DataFrame, group_by: Sequence[str], ascending: bool = False,
                  rank_col: str = "rank") -> DataFrame:
    """Every group with its count and a global rank (count, then group names)."""
    group_by = as_list(group_by)
    counted = count_by(df, group_by)
    return add_rank(counted, rank_order(counted, "count", ascending, group_by), rank_col)


def top_report(ods: DataFrame, n: int, group_by: Sequence[str] = REPORT_GROUP,
               ascending: bool = False, keep_count: bool = False) -> DataFrame:
    """The first N groups by count (descending for top, ascending for bottom).

    The count is computed with a partial aggregate and only N groups survive
    the per-task top-k, so nothing but N rows is ever sorted in one place.
    """
    group_by = as_list(group_by)
    counted = count_by(ods, group_by)
    ranked = top_n(counted, rank_order(counted, "count", ascending, group_by), n)
    cols = group_by + (["count"] if keep_count else []) + ["rank"]
    return ranked.select(*cols)


def run_report(spark: SparkSession, master_path: str, detection_path: str, output_path: str,
               n: int = 10, ascending: bool = False, *,
               names: C.StoreColumns = C.DETECTION_STORE, group_by: Sequence[str] = REPORT_GROUP,
               only: Mapping[str, object] | None = None, keep_count: bool = False,
               master_schema: T.StructType | None = C.LOCATION_SCHEMA,
               detection_schema: T.StructType | None = C.DETECTION_SCHEMA,
               target_schema: T.StructType | None = None) -> DataFrame:
    """The whole report job: clean, join, count, rank and write the first N pairs.

    The report is written as one Parquet file, replacing the target; a rerun
    replaces the previous output.  A missing input raises.

    The keyword arguments run the same job on other tables: ``names`` and
    ``group_by`` are their columns, ``only`` keeps the valid rows whose columns
    have the given values, and the report is written in ``target_schema``.
    Unknown column names raise before anything is written.
    """
    master = read_table(spark, master_path, master_schema)
    det = read_table(spark, detection_path, detection_schema)
    store = build_ods(master, det, names=names)
    for column, value in (only or {}).items():
        store = filter_equals(store, column, value)
    report = top_report(store, n, group_by, ascending, keep_count)
    write_table(report, output_path, single_file=True, schema=target_schema)
    return report


def main(argv: Sequence[str] | None = None) -> int:
    """``python -m sightline.plans.reports MASTER DETECTIONS OUTPUT N [--bottom]``."""
    args = list(sys.argv[1:] if argv is None else argv)
    ascending = "--bottom" in args
    args = [a for a in args if a != "--bottom"]
    if len(args) < 4:
        raise SystemExit("usage: reports MASTER_PATH DETECTION_PATH OUTPUT_PATH N [--bottom]")
    try:
        n = int(args[3])
    except ValueError:
        raise SystemExit(f"N must be an integer, not {args[3]!r}")
    spark = SparkSession.builder.getOrCreate()
    run_report(spark, args[0], args[1], args[2], n, ascending)
    return 0


# --- Jobs over the named tables ---------------------------------------------

def _written_report(spark: SparkSession, tables_dir: str, n: int, ascending: bool = False) -> DataFrame:
    """Write the report as one Parquet file in a new work folder and read it back."""
    path = work_dir(spark, "report")
    run_report(spark, table_path(tables_dir, "geo_locations"), table_path(tables_dir, "camera_detections"),
               path, n, ascending)
    return spark.read.parquet(path)


def top_items_report(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The N most frequent (location name, item) pairs among valid detections."""
    return _written_report(spark, tables_dir, n)


def bottom_items_report(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The N least frequent (location name, item) pairs among valid detections."""
    return _written_report(spark, tables_dir, n, ascending=True)


RETURNED_PARTS_SCHEMA = T.StructType([
    T.StructField("p_brand", T.StringType()), T.StructField("p_type", T.StringType()),
    T.StructField("count", T.LongType()), T.StructField("rank", T.IntegerType())])


def returned_parts_report(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The N (brand, type) pairs of parts with the most returned order lines.

    The report job of the detections, run on order lines and their parts.  A
    line counts when its earliest shipment is marked as returned.
    """
    path = work_dir(spark, "returned-parts")
    run_report(spark, table_path(tables_dir, "part"), table_path(tables_dir, "lineitem"), path, n,
               names=C.StoreColumns(key=("l_orderkey", "l_linenumber"), order_by=("l_shipdate",),
                                    lookup="l_partkey", master_key="p_partkey", labels=("p_brand", "p_type")),
               group_by=["p_brand", "p_type"], only={"l_returnflag": "R"}, keep_count=True,
               master_schema=None, detection_schema=None, target_schema=RETURNED_PARTS_SCHEMA)
    return spark.read.schema(RETURNED_PARTS_SCHEMA).parquet(path)


def count_by_location_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by(load_ods(spark, tables_dir), REPORT_GROUP)


def ranked_location_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (location name, item) pair with its count and global rank."""
    return ranked_counts(load_ods(spark, tables_dir), REPORT_GROUP)


def ods_count_by_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean store regrouped by camera and item, ranked by count."""
    return ranked_counts(load_ods(spark, tables_dir), [C.CAMERA_ID, C.ITEM])


def top_items_per_location(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per location name, its N most frequent items (ranked within the location)."""
    counted = count_by(load_ods(spark, tables_dir), REPORT_GROUP)
    order = sort_columns(counted, ["count"], False) + sort_columns(counted, [C.ITEM], True)
    ranked = top_n_per_group(counted, [C.LOCATION_NAME], order, n)
    return ranked.select(C.LOCATION_NAME, C.ITEM, "count", "rank")


def top_locations_by_detections(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return top_report(load_ods(spark, tables_dir), n, [C.LOCATION_NAME], keep_count=True)


def top_cameras_by_detections(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    det = valid_detections(tables.detections(spark, tables_dir)).where(F.col(C.CAMERA_ID).isNotNull())
    return top_report(det, n, [C.CAMERA_ID], keep_count=True)


def item_share_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's share of its location's valid detections."""
    counted = count_by(load_ods(spark, tables_dir), REPORT_GROUP)
    # The window runs over the aggregated counts: one row per item of a location.
    total = F.sum("count").over(Window.partitionBy(C.LOCATION_NAME))
    return (counted.withColumn("location_total", total)
                   .select(C.LOCATION_NAME, C.ITEM, "count", "location_total",
                           share_of("count", "location_total").alias("share")))


def location_item_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per (location, item), per location and overall, in one rollup."""
    ods = load_ods(spark, tables_dir)
    rolled = (ods.rollup(C.LOCATION_NAME, C.ITEM)
                 .agg(F.count(F.lit(1)).alias("count"),
                      F.grouping_id().alias("__gid")))
    level = (F.when(F.col("__gid") == 0, 2).when(F.col("__gid") == 1, 1).otherwise(0)).cast("int")
    return rolled.select(level.alias("level"), C.LOCATION_NAME, C.ITEM, "count")


def counts_by_location_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid detection counts per location id and item; ids are not merged by name."""
    ods = load_ods(spark, tables_dir)
    return count_by(ods, [C.LOCATION_ID, C.LOCATION_NAME, C.ITEM]).select(
        C.LOCATION_ID, C.LOCATION_NAME, C.ITEM, "count")


def daily_top_items_report(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per detection day, the N most frequent (location name, item) pairs.

    The same report as ``top_items_report`` for each calendar day of the
    clean store (detections without a time are left out), for trend views.
    Counts are a partial aggregation per (day, location, item); the per-day
    ranking keeps at most N rows per day in each task before the shuffle.
    """
    ods = load_ods(spark, tables_dir).where(F.col(C.DETECTED_AT).isNotNull())
    counted = count_by(ods.withColumn("day", TM.day_of(C.DETECTED_AT)), ["day"] + REPORT_GROUP)
    order = (sort_columns(counted, ["count"], False)
             + sort_columns(counted, REPORT_GROUP, True))
    return top_n_per_group(counted, ["day"], order, n).select("day", *REPORT_GROUP, "count", "rank")


# --- Reference SQL (DuckDB) -------------------------------------------------

COUNT_BY_LOCATION_ITEM_SQL = "WITH " + CLEAN_ODS_CTE + """
SELECT geographical_location, item_name, count(*) AS "count"
FROM clean_ods GROUP BY geographical_location, item_name"""

RANKED_LOCATION_ITEMS_SQL = "WITH " + CLEAN_ODS_CTE + """
SELECT geographical_location, item_name, count(*) AS "count",
       row_number() OVER (ORDER BY count(*) DESC, geographical_location ASC NULLS LAST,
                                   item_name ASC NULLS LAST) AS "rank"
FROM clean_ods GROUP BY geographical_location, item_name"""

TOP_ITEMS_REPORT_SQL = """
SELECT geographical_location, item_name, CAST("rank" AS INTEGER) AS "rank"
FROM (""" + RANKED_LOCATION_ITEMS_SQL + """) WHERE "rank" <= 10"""

BOTTOM_ITEMS_REPORT_SQL = "WITH " + CLEAN_ODS_CTE + """
SELECT geographical_location, item_name, CAST("rank" AS INTEGER) AS "rank" FROM (
  SELECT geographical_location, item_name,
         row_number() OVER (ORDER BY count(*) ASC, geographical_location ASC NULLS LAST,
                                     item_name ASC NULLS LAST) AS "rank"
  FROM clean_ods GROUP BY geographical_location, item_name) WHERE "rank" <= 10"""

ODS_COUNT_BY_CAMERA_SQL = "WITH " + CLEAN_ODS_CTE + """
SELECT video_camera_oid, item_name, count(*) AS "count",
       row_number() OVER (ORDER BY count(*) DESC, video_camera_oid ASC NULLS LAST,
                                   item_name ASC NULLS LAST) AS "rank"
FROM clean_ods GROUP BY video_camera_oid, item_name"""

TOP_ITEMS_PER_LOCATION_SQL = "WITH " + CLEAN_ODS_CTE + """
SELECT * FROM (
  SELECT geographical_location, item_name, count(*) AS "count",
         CAST(row_number() OVER (PARTITION BY geographical_location
                                 ORDER BY count(*) DESC, item_name ASC NULLS LAST) AS INTEGER) AS "rank"
  FROM clean_ods GROUP BY geographical_location, item_name) WHERE "rank" <= 3"""

TOP_LOCATIONS_BY_DETECTIONS_SQL = "WITH " + CLEAN_ODS_CTE + """
SELECT * FROM (
  SELECT geographical_location, count(*) AS "count",
         CAST(row_number() OVER (ORDER BY count(*) DESC, geographical_location ASC NULLS LAST)
              AS INTEGER) AS "rank"
  FROM clean_ods GROUP BY geographical_location) WHERE "rank" <= 10"""

TOP_CAMERAS_BY_DETECTIONS_SQL = "WITH " + VALID_DETECTIONS_CTE + """
SELECT * FROM (
  SELECT video_camera_oid, count(*) AS "count",
         CAST(row_number() OVER (ORDER BY count(*) DESC, video_camera_oid ASC) AS INTEGER) AS "rank"
  FROM valid_detections WHERE video_camera_oid IS NOT NULL GROUP BY video_camera_oid)
WHERE "rank" <= 10"""

ITEM_SHARE_PER_LOCATION_SQL = "WITH " + CLEAN_ODS_CTE + """,
counted AS (SELECT geographical_location, item_name, count(*) AS "count"
            FROM clean_ods GROUP BY geographical_location, item_name)
SELECT geographical_location, item_name, "count",
       sum("count") OVER (PARTITION BY geographical_location) AS location_total,
       "count" / sum("count") OVER (PARTITION BY geographical_location) AS share
FROM counted"""

LOCATION_ITEM_ROLLUP_SQL = "WITH " + CLEAN_ODS_CTE + """
SELECT CAST(CASE grouping(geographical_location, item_name) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END
            AS INTEGER) AS level,
       geographical_location, item_name, count(*) AS "count"
FROM clean_ods GROUP BY ROLLUP (geographical_location, item_name)"""

DAILY_TOP_ITEMS_REPORT_SQL = "WITH " + CLEAN_ODS_CTE + """
SELECT * FROM (
  SELECT CAST(timestamp_detected AS DATE) AS day, geographical_location, item_name,
         count(*) AS "count",
         CAST(row_number() OVER (PARTITION BY CAST(timestamp_detected AS DATE)
                                 ORDER BY count(*) DESC, geographical_location ASC NULLS LAST,
                                          item_name ASC NULLS LAST) AS INTEGER) AS "rank"
  FROM clean_ods WHERE timestamp_detected IS NOT NULL GROUP BY 1, 2, 3) WHERE "rank" <= 10"""

RETURNED_PARTS_REPORT_SQL = """
WITH lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY l_orderkey, l_linenumber
                                 ORDER BY l_shipdate NULLS LAST, l_partkey NULLS LAST,
                                          l_suppkey NULLS LAST, l_quantity NULLS LAST,
                                          l_extendedprice NULLS LAST, l_discount NULLS LAST,
                                          l_tax NULLS LAST, l_returnflag NULLS LAST,
                                          l_linestatus NULLS LAST) AS rn
    FROM lineitem) WHERE rn = 1 AND l_returnflag = 'R'),
parts AS (
  SELECT *, true AS hit FROM (
    SELECT p_partkey, p_brand, p_type,
           row_number() OVER (PARTITION BY p_partkey
                              ORDER BY p_brand DESC NULLS LAST, p_type DESC NULLS LAST) AS rn
    FROM part) WHERE rn = 1),
named AS (
  SELECT CASE WHEN hit THEN p_brand ELSE 'not found' END AS p_brand,
         CASE WHEN hit THEN p_type ELSE 'not found' END AS p_type
  FROM lines LEFT JOIN parts ON l_partkey IS NOT DISTINCT FROM p_partkey)
SELECT * FROM (
  SELECT p_brand, p_type, count(*) AS "count",
         CAST(row_number() OVER (ORDER BY count(*) DESC, p_brand ASC NULLS LAST,
                                          p_type ASC NULLS LAST) AS INTEGER) AS "rank"
  FROM named GROUP BY p_brand, p_type) WHERE "rank" <= 10"""

COUNTS_BY_LOCATION_ID_SQL = "WITH " + CLEAN_ODS_CTE + """
SELECT geographical_location_oid, geographical_location, item_name, count(*) AS "count"
FROM clean_ods GROUP BY geographical_location_oid, geographical_location, item_name"""


if __name__ == "__main__":
    raise SystemExit(main())
