"""Feed lines matched with the detection stream as both arrive.

Two streams run side by side.  One ingests the feed, so that each accepted line is
a row of one table.  The other joins both streams: a line and a detection of the
same camera and item match if their times are close.  Spark keeps the rows of both
sides in its state store, so it does not matter which of them comes first.  Times
are cut into slots that the join compares as well, which shares out a busy camera
over all tasks.

Rows count however late they come, so no watermark is set and the state grows with
both streams.  It is therefore kept in RocksDB on the executors' disks, unless the
session names another provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import columns as C
from sightline.functions import time as TM
from sightline.plans.landing import LANDING_INGEST_DETECTIONS_SQL, accepted_lines, with_reason
from sightline.session import work_dir
from sightline.streaming.changelog import append_epoch, read_log
from sightline.streaming.feeds import LINE_ID, ingested, start_landing_ingest
from sightline.streaming.runner import run_to_end, start_batches, state_on_disk, stream_table, table_source

TOLERANCE = 30 * TM.MINUTE
SIGHT = [C.CAMERA_ID, C.ITEM, C.DETECTED_AT]      # what a line says, and a detection can confirm


def matching_detections(lines: DataFrame, det: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Identity and sight of each line with the id of every detection that confirms it (inner join)."""
    reach, width = tolerance_seconds * 1_000_000, max(tolerance_seconds, 1) * 1_000_000

    def slot(micros):
        return F.floor(micros / F.lit(width))

    at = F.col("line_at")
    left = (lines.select(*LINE_ID, *SIGHT, TM.epoch_micros(C.DETECTED_AT).alias("line_at"))
                 .where(F.col(C.CAMERA_ID).isNotNull() & F.col(C.ITEM).isNotNull())
                 .withColumn("slot", F.explode(F.sequence(slot(at - reach), slot(at + reach)))))
    seen = TM.epoch_micros(C.DETECTED_AT)
    right = det.select(F.col(C.CAMERA_ID).alias("camera"), F.col(C.ITEM).alias("item"), seen.alias("seen_at"),
                       slot(seen).alias("seen_slot"), F.col(C.DETECTION_ID).alias("confirmed_by"))
    same = ((F.col(C.CAMERA_ID) == F.col("camera")) & (F.col(C.ITEM) == F.col("item"))
            & (F.col("slot") == F.col("seen_slot")) & (F.abs(at - F.col("seen_at")) <= reach))
    return left.join(right, same).select(*LINE_ID, *SIGHT, "confirmed_by")


def start_confirmations(spark: SparkSession, feed_dir: str, detections_dir: str, out_dir: str,
                        tolerance_seconds: int = TOLERANCE, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Start both streams; returns their queries."""
    feed, det = (stream_table(spark, source, name, max_files_per_trigger=max_files_per_trigger)
                 for source, name in ((feed_dir, "detection_landing"), (detections_dir, "camera_detections")))
    matches = matching_detections(accepted_lines(with_reason(feed)), det, tolerance_seconds)

    def handle(batch: DataFrame, epoch: int) -> None:
        append_epoch(batch.distinct(), f"{out_dir}/matches", epoch)

    with state_on_disk(spark):
        return (start_landing_ingest(spark, feed_dir, f"{out_dir}/feed", available_now, max_files_per_trigger),
                start_batches(matches, handle, f"{out_dir}/checkpoint", available_now))


def confirmed_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every accepted line with the number of detections that confirm it.

    Matches are stored for every copy of a line.  Those count that fit what the
    line's valid copy says.
    """
    lines = ingested(spark, f"{out_dir}/feed").select(*LINE_ID, C.DETECTION_ID, *SIGHT)
    matches = read_log(spark, f"{out_dir}/matches")
    if matches is None:
        return lines.select(*LINE_ID, C.DETECTION_ID, F.lit(0).cast("long").alias("confirmations"))
    counts = (matches.select(*LINE_ID, *SIGHT, "confirmed_by").distinct()
                     .groupBy(*LINE_ID, *SIGHT).agg(F.count(F.lit(1)).alias("n")))
    return lines.join(counts, [*LINE_ID, *SIGHT], "left").select(
        *LINE_ID, C.DETECTION_ID, F.coalesce("n", F.lit(0)).cast("long").alias("confirmations"))


def stream_feed_confirmations(spark: SparkSession, tables_dir: str, tolerance_seconds: int = TOLERANCE) -> DataFrame:
    """For each accepted feed line, how many detections of its camera confirm it."""
    out_dir = work_dir(spark, "stream-confirmations")
    for query in start_confirmations(spark, table_source(tables_dir, "detection_landing"),
                                     table_source(tables_dir, "camera_detections"), out_dir, tolerance_seconds):
        run_to_end(query)
    return confirmed_lines(spark, out_dir)


# --- Reference SQL (DuckDB): once every file is processed --------------------

STREAM_FEED_CONFIRMATIONS_SQL = "WITH feed AS (" + LANDING_INGEST_DETECTIONS_SQL + """)
SELECT f.source_file, f.line_no, f.detection_oid, count(DISTINCT d.detection_oid) AS confirmations
FROM feed f LEFT JOIN camera_detections d
  ON d.video_camera_oid = f.video_camera_oid AND d.item_name = f.item_name
 AND d.timestamp_detected BETWEEN f.timestamp_detected - INTERVAL 30 MINUTE
                              AND f.timestamp_detected + INTERVAL 30 MINUTE
GROUP BY 1, 2, 3"""
