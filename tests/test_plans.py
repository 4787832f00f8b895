"""The physical plans have the shape the jobs are designed for."""

import contextlib
import io

from pyspark.sql import functions as F

from sightline.plans import analytics, ods, reports
from sightline.operators.relational import count_by
from tests.conftest import data_dir

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                    "MapInPandas", "PythonUDF")


def plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_report_plan(spark):
    text = plan(reports.top_report(ods.load_ods(spark, data_dir("sf0.01")), 10))
    assert "TakeOrderedAndProject" in text
    assert "BroadcastHashJoin" in text
    # The dedupe windows keep one row per key before and after the shuffle.
    assert text.count("WindowGroupLimit") >= 4 and "Partial" in text
    assert "HashAggregate" in text
    assert not any(p in text for p in PYTHON_OPERATORS)


def test_store_plan_has_no_python_and_no_shuffle_of_the_fact_table_for_the_join(spark):
    text = plan(ods.load_ods(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert not any(p in text for p in PYTHON_OPERATORS)


def test_scans_read_only_the_columns_used(spark):
    det = spark.read.parquet(f"{data_dir('sf0.01')}/camera_detections.parquet")
    text = plan(count_by(det, ["video_camera_oid"]))
    assert "ReadSchema: struct<video_camera_oid:bigint>" in text


def test_filters_reach_the_scan(spark):
    det = spark.read.parquet(f"{data_dir('sf0.01')}/camera_detections.parquet")
    text = plan(det.where(F.col("timestamp_detected") < F.lit("2026-04-01").cast("timestamp_ntz")))
    assert "PushedFilters: [IsNotNull(timestamp_detected), LessThan(timestamp_detected" in text


def test_camera_sequences_are_split_by_time_bucket(spark):
    import re
    text = plan(analytics.item_transitions_per_camera(spark, data_dir("sf0.01")))
    # "Arguments: [functions], [partition columns], [order]" of each Window.
    specs = re.findall(r"^Arguments: \[.*windowspecdefinition.*\], \[(.*?)\], \[(.*?)\]$",
                       text, re.M)
    by_camera = [(part, order) for part, order in specs if "video_camera_oid" in part]
    assert any("__bucket" in part for part, _ in by_camera)
    # A window by camera alone runs over one summary row per bucket.
    assert all("__bucket" in part or order.startswith("__bucket") for part, order in by_camera)


def test_flags_use_one_window_without_hot_keys(spark):
    text = plan(ods.detections_flagged(spark, data_dir("sf0.01")))
    assert "SortMergeJoin" not in text and "Window" in text
    assert not any(p in text for p in PYTHON_OPERATORS)


def test_anti_joins_broadcast_the_small_id_side(spark):
    for job in (ods.locations_without_detections, ods.detections_unknown_location):
        text = plan(job(spark, data_dir("sf0.01")))
        assert "BroadcastHashJoin" in text and "LeftAnti" in text
        assert "SortMergeJoin" not in text
