"""Reports described by a JSON file, so that a new one needs no new code.

The file names the fact table and its master, the columns that a clean store is
made from, whether the first or last row of a key is valid, and the reports: each
has a ``name``, the columns to ``group_by``, an ``order`` (``most`` or ``least``
frequent first) and how many groups (``n``) it shows.  ``reports.json`` beside this
module is an example, and the default.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.columns import StoreColumns
from sightline.operators.common import require_columns
from sightline.plans.ods import CLEAN_ODS_CTE, build_ods
from sightline.plans.reports import top_report
from sightline.session import work_dir
from sightline.sources import tables
from sightline.sources.parquet import write_table

DEFAULT_CONFIG = Path(__file__).with_name("reports.json")
_ORDERS = {"most": False, "least": True}


def run_reports(spark: SparkSession, tables_dir: str, config: Mapping, out_dir: str) -> list[str]:
    """Write each report to its own folder of ``out_dir`` as one Parquet file; returns the folders.

    A report that was there before is replaced.  All names and orders are checked
    first, so a mistake in one report raises before anything is written.  The clean
    store is made once for all reports.
    """
    names = StoreColumns(key=tuple(config["key"]), order_by=tuple(config["order_by"]), lookup=config["lookup"],
                         master_key=config["master_key"], labels=tuple(config["labels"]), keep=config["keep"])
    store = build_ods(tables.load(spark, tables_dir, config["master"]),
                      tables.load(spark, tables_dir, config["facts"]), names=names)
    for report in config["reports"]:
        require_columns(store, report["group_by"], f"column in report {report['name']!r}:")
        if report["order"] not in _ORDERS:
            raise ValueError(f"order of report {report['name']!r} must be 'most' or 'least', not {report['order']!r}")
    used = {c for report in config["reports"] for c in report["group_by"]}
    path = work_dir(spark, "report-store")
    store.select(*sorted(used)).write.parquet(path)
    store = spark.read.parquet(path)
    written = []
    for report in config["reports"]:
        groups = top_report(store, report["n"], report["group_by"], _ORDERS[report["order"]], keep_count=True)
        written.append(f"{out_dir}/{report['name']}")
        write_table(groups.select(F.lit(report["name"]).alias("report"), "rank",
                                  F.array(*[F.col(c).cast("string") for c in report["group_by"]]).alias("group_values"),
                                  "count"), written[-1], single_file=True)
    return written


def configured_reports_run(spark: SparkSession, tables_dir: str, config_file: str | Path = DEFAULT_CONFIG) -> DataFrame:
    """All reports of a configuration file, written and read back."""
    config = json.loads(Path(config_file).read_text(encoding="utf-8"))
    paths = run_reports(spark, tables_dir, config, work_dir(spark, "reports"))
    return reduce(DataFrame.unionAll, map(spark.read.parquet, paths))


# --- Reference SQL (DuckDB): the reports of reports.json --------------------

CONFIGURED_REPORTS_RUN_SQL = "WITH " + CLEAN_ODS_CTE + """,
ranked AS (
  SELECT 'top_items' AS report, 10 AS n, [geographical_location, item_name] AS group_values, count(*) AS "count",
         row_number() OVER (ORDER BY count(*) DESC, geographical_location NULLS LAST, item_name NULLS LAST) AS "rank"
  FROM clean_ods GROUP BY geographical_location, item_name
  UNION ALL
  SELECT 'top_placements', 20, [geographical_location, CAST(video_camera_oid AS VARCHAR)], count(*),
         row_number() OVER (ORDER BY count(*) DESC, geographical_location NULLS LAST, video_camera_oid NULLS LAST)
  FROM clean_ods GROUP BY geographical_location, video_camera_oid
  UNION ALL
  SELECT 'rare_items', 5, [item_name], count(*), row_number() OVER (ORDER BY count(*), item_name NULLS LAST)
  FROM clean_ods GROUP BY item_name)
SELECT report, CAST("rank" AS INTEGER) AS "rank", group_values, "count" FROM ranked WHERE "rank" <= n"""
