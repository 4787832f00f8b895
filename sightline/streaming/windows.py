"""Hourly windows of distinct detections per location, from the detection stream.

The stream is reduced to distinct (location id, hour window, detection id)
triples by Spark's streaming deduplication, then counted per (location id,
window) by a streaming aggregation in update mode: each micro-batch emits
only the windows whose count changed, with their new total.  Those rows are
appended to a change log partitioned by batch, and the result is the newest
logged total per window; a replayed batch rewrites its own partition.

No watermark is set, because late rows must still be counted however late
they are; the deduplication and aggregation state therefore grows with the
number of distinct triples and windows.  At large scale run it with the
RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps that state on
local disk and in the checkpoint instead of in the executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import columns as C
from sightline.session import work_dir
from sightline.streaming.changelog import append_epoch, latest
from sightline.streaming.runner import run_to_end, start_batches, stream_table, table_source

KEYS = [C.LOCATION_ID, "window_start"]


def hourly_distinct(stream: DataFrame) -> DataFrame:
    """A streaming count of distinct detection ids per location and clock hour."""
    hours = (stream.where(F.col(C.DETECTED_AT).isNotNull())
                   .select(C.LOCATION_ID, C.DETECTION_ID,
                           F.window(C.DETECTED_AT, "1 hour").alias("w"))
                   .select(C.LOCATION_ID, C.DETECTION_ID,
                           F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end")))
    distinct = hours.dropDuplicates([C.LOCATION_ID, "window_start", C.DETECTION_ID])
    return distinct.groupBy(C.LOCATION_ID, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("detections"))


def start_hourly_counts(spark: SparkSession, source_dir: str, out_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    stream = stream_table(spark, source_dir, "camera_detections",
                          max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        append_epoch(batch, f"{out_dir}/windows", epoch)

    return start_batches(hourly_distinct(stream), handle, f"{out_dir}/checkpoint",
                         available_now, output_mode="update")


def hourly_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = latest(spark, f"{out_dir}/windows", KEYS)
    if rows is None:
        return spark.createDataFrame([], f"{C.LOCATION_ID} long, window_start timestamp_ntz, "
                                         "window_end timestamp_ntz, detections long")
    return rows.select(C.LOCATION_ID, "window_start", "window_end", "detections")


def stream_hourly_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = work_dir(spark, "stream-hourly")
    run_to_end(start_hourly_counts(spark, table_source(tables_dir, "camera_detections"), out_dir))
    return hourly_windows(spark, out_dir)


STREAM_HOURLY_LOCATION_COUNTS_SQL = """
SELECT geographical_location_oid, date_trunc('hour', timestamp_detected) AS window_start,
       date_trunc('hour', timestamp_detected) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT detection_oid) AS detections
FROM camera_detections WHERE timestamp_detected IS NOT NULL GROUP BY 1, 2, 3"""
