"""Streams of the raw landing feed and the location change feed.

**Landing lines.**  The copy of each line identity ``(source_file, line_no)``
received first is kept in Spark's state store by a streaming aggregation; a
batch emits the identities it touched.  Accepted lines go, typed, to the
``detections`` table and rejected ones, with a reason, to ``quarantine``.  Both
hold each line once: a redelivered line adds nothing, and should an earlier copy
arrive late, its row takes the place of the one before, in either table.

**Lateness alerts.**  The same state judges every line on its first copy.  Only
alerts go to the ``alerts`` table, and none is raised twice: lines that came
before are compared with the alerts that exist.  In the rare case that an
earlier copy shows a line was not late, its identity goes to ``withdrawn``.

**Change feed.**  The deciding change per location id (latest ``changed_at``,
then ``change_id``) is kept in stream state, so a late change never wins over a
newer one and a redelivered change is a no-op.  Each batch is merged into the
``master`` table by id: names are set, and deleted or merged ids removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import columns as C
from sightline.functions import time as TM
from sightline.functions.parsing import parse_timestamp
from sightline.plans.landing import (LANDING_INGEST_DETECTIONS_SQL, LATE_ARRIVALS_LANDING_SQL,
                                     accepted_lines, rejected_lines, with_reason)
from sightline.plans.master import CHANGE_ORDER, MASTER_UPSERT_FROM_CHANGES_SQL
from sightline.plans.ods import valid_locations
from sightline.session import work_dir
from sightline.sources import tables
from sightline.sources.keyed import read_keyed, upsert
from sightline.streaming.changelog import EPOCH, FOLDED_EPOCH, append_epoch, keyed_winners, newest, read_log
from sightline.streaming.runner import run_to_end, start_batches, stream_table, table_source

LINE_ID = ["source_file", "line_no"]
ALERT_COLUMNS = [*LINE_ID, "received_at", C.DETECTED_AT, "lag_seconds"]
COPIES = "copies_seen"    # copies of a line that the stream has read so far


# --- Landing lines ------------------------------------------------------------

def first_copies(stream: DataFrame, count_col: str | None = None) -> DataFrame:
    """Per line identity, the copy received first (kept in stream state)."""
    return keyed_winners(stream, LINE_ID, ["received_at"], keep="first", count_col=count_col)


def start_landing_ingest(spark: SparkSession, source_dir: str, out_dir: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    stream = stream_table(spark, source_dir, "detection_landing",
                          max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        lines = with_reason(batch).persist()
        try:
            again = lines.where(F.col(COPIES) > 1)
            accepted, rejected = again.where("reason IS NULL"), again.where("reason IS NOT NULL")
            upsert(accepted_lines(lines), f"{out_dir}/detections", LINE_ID, epoch, EPOCH, accepted, gone=rejected)
            upsert(rejected_lines(lines), f"{out_dir}/quarantine", LINE_ID, epoch, EPOCH, rejected, gone=accepted)
        finally:
            lines.unpersist()

    return start_batches(first_copies(stream, COPIES), handle, f"{out_dir}/checkpoint", available_now,
                         output_mode="update")


def _no_lines(spark: SparkSession) -> DataFrame:
    return with_reason(spark.createDataFrame([], C.LANDING_SCHEMA))


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted lines, typed: the detections table of the stream."""
    return read_keyed(spark, f"{out_dir}/detections", accepted_lines(_no_lines(spark)).schema)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines with the first failing column as reason."""
    return read_keyed(spark, f"{out_dir}/quarantine", rejected_lines(_no_lines(spark)).schema)


# --- Lateness alerts ------------------------------------------------------------

def lateness_of(lines: DataFrame, allowance_seconds: int) -> DataFrame:
    """The alert columns of every line, and whether it ``is_alert``."""
    lag = TM.micros_between(C.DETECTED_AT, "received_at")
    return (lines.withColumn(C.DETECTED_AT, parse_timestamp(C.DETECTED_AT))
                 .withColumn("lag_seconds", TM.whole_seconds_between(C.DETECTED_AT, "received_at"))
                 .withColumn("is_alert", F.col(C.DETECTED_AT).isNotNull()
                             & (lag > F.lit(allowance_seconds * 1_000_000))))


def _matching(rows: DataFrame, known: DataFrame, cols: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``cols``, where NULL equals NULL."""
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in cols]
    return rows.alias("r").join(known.alias("k"), same, how)


class AlertBatches:
    """The ``foreachBatch`` handler: new alerts, and alerts that an earlier copy takes back."""

    def __init__(self, out_dir: str, allowance_seconds: int):
        self.alerts, self.withdrawn = f"{out_dir}/alerts", f"{out_dir}/withdrawn"
        self.allowance_seconds = allowance_seconds

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        judged = lateness_of(batch, self.allowance_seconds).persist()
        try:
            late = judged.where("is_alert").select(*ALERT_COLUMNS)
            again = judged.where(F.col(COPIES) > 1)
            # Lines that come for the first time have no alert; without others the table is not read.
            raised = None if again.isEmpty() else read_log(batch.sparkSession, self.alerts)
            if raised is not None:
                raised = raised.where(F.col(EPOCH) < epoch)
                late = _matching(late, raised, [*LINE_ID, "received_at", C.DETECTED_AT], "left_anti")
                over = again.where(~F.col("is_alert")).select(*LINE_ID)
                append_epoch(_matching(over, raised, LINE_ID, "left_semi"), self.withdrawn, epoch)
            append_epoch(late, self.alerts, epoch)
        finally:
            judged.unpersist()


def start_late_alerts(spark: SparkSession, source_dir: str, out_dir: str,
                      allowance_seconds: int = 24 * 3600, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    stream = stream_table(spark, source_dir, "detection_landing",
                          max_files_per_trigger=max_files_per_trigger)

    return start_batches(first_copies(stream, COPIES), AlertBatches(out_dir, allowance_seconds),
                         f"{out_dir}/checkpoint", available_now, output_mode="update")


def alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One alert per late line."""
    raised, withdrawn = read_log(spark, f"{out_dir}/alerts"), read_log(spark, f"{out_dir}/withdrawn")
    if raised is None:
        return lateness_of(spark.createDataFrame([], C.LANDING_SCHEMA), 0).select(*ALERT_COLUMNS)
    mine = raised.withColumn("__raised", F.lit(True))
    if withdrawn is not None:
        mine = mine.unionByName(withdrawn.select(*LINE_ID, EPOCH), allowMissingColumns=True)
    return newest(mine, LINE_ID).where(F.col("__raised")).select(*ALERT_COLUMNS)


# --- Change feed ------------------------------------------------------------

def deciding_changes(stream: DataFrame) -> DataFrame:
    """Per location id, its latest change by (changed_at, change_id), kept in stream state."""
    return keyed_winners(stream, [C.LOCATION_ID], CHANGE_ORDER, keep="last")


def start_master_changes(spark: SparkSession, source_dir: str, master: DataFrame, out_dir: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep ``out_dir/master`` current; a new one starts from the valid rows of ``master``."""
    table = f"{out_dir}/master"
    if read_log(spark, table) is None:
        append_epoch(valid_locations(master).select(*C.LOCATION_COLUMNS), table, FOLDED_EPOCH)
    stream = stream_table(spark, source_dir, "location_changes",
                          max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        named, gone = batch.where("change_type = 'upsert'"), batch.where("change_type != 'upsert'")
        upsert(named.select(*C.LOCATION_COLUMNS), table, C.LOCATION_ID, epoch, EPOCH, gone=gone)

    return start_batches(deciding_changes(stream), handle, f"{out_dir}/checkpoint",
                         available_now, output_mode="update")


def current_master(spark: SparkSession, out_dir: str) -> DataFrame:
    """The location master with every change read so far."""
    return read_keyed(spark, f"{out_dir}/master", C.LOCATION_SCHEMA)


# --- Jobs over the named tables ---------------------------------------------

def stream_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = work_dir(spark, "stream-landing")
    run_to_end(start_landing_ingest(spark, table_source(tables_dir, "detection_landing"), out_dir))
    return ingested(spark, out_dir)


def stream_late_detection_alerts(spark: SparkSession, tables_dir: str,
                                 allowance_seconds: int = 24 * 3600) -> DataFrame:
    out_dir = work_dir(spark, "stream-alerts")
    run_to_end(start_late_alerts(spark, table_source(tables_dir, "detection_landing"), out_dir, allowance_seconds))
    return alerts(spark, out_dir)


def stream_master_changes_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = work_dir(spark, "stream-master")
    run_to_end(start_master_changes(spark, table_source(tables_dir, "location_changes"),
                                    tables.locations(spark, tables_dir), out_dir))
    return current_master(spark, out_dir)


# --- Reference SQL (DuckDB): once every file is processed --------------------

STREAM_LANDING_INGEST_SQL = LANDING_INGEST_DETECTIONS_SQL
STREAM_MASTER_CHANGES_APPLY_SQL = MASTER_UPSERT_FROM_CHANGES_SQL
STREAM_LATE_DETECTION_ALERTS_SQL = LATE_ARRIVALS_LANDING_SQL.replace("3600000000", "86400000000")
