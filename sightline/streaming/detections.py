"""Streaming the detections into the clean store, running counts and the report.

**Store.**  The valid row per detection id is kept in Spark's state store by
a streaming aggregation (:func:`keyed_winners`): each micro-batch emits the
ids it touched with their current valid row, which are named against the
static location master and merged by id into the table ``store``.  It holds every
id once; a repeated detection adds nothing.

**Running counts.**  A count per (location name, item) moves when an id's
valid row moves to another group, so each batch also looks up the previous
group of every id it touched that it had seen before.  Groups are logged per id
and batch (``counts/log/epoch=<batch>``), and the lookup reads the newest from
*earlier* epochs (partition pruning on the epoch, a broadcast semi join on the
touched ids).  The batch's +1 (new row) and -1 (previous row) per group are the
deltas; the snapshot of the counts is the previous one plus those deltas.  As only
earlier epochs are read, a replayed batch writes the same deltas and snapshot
again.  Two snapshots are kept, in turn: the newest, and the one before it,
which a replay starts from.  The report, when asked for, is rewritten as one Parquet file from the
snapshot after every batch.  No Python runs per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline import columns as C
from sightline.operators.lookup import fits_broadcast, lookup_join
from sightline.operators.ranking import add_rank, rank_order, top_n
from sightline.plans.ods import CLEAN_ODS_SQL, valid_locations
from sightline.plans.reports import RANKED_LOCATION_ITEMS_SQL, REPORT_GROUP, TOP_ITEMS_REPORT_SQL
from sightline.session import work_dir
from sightline.sources import tables
from sightline.sources.keyed import read_keyed, upsert
from sightline.sources.parquet import read_if_written, write_table
from sightline.streaming.changelog import EPOCH, append_epoch, keyed_winners, read_log
from sightline.streaming.runner import run_to_end, start_batches, stream_table, table_source


class LocationNames:
    """The static location lookup, measured once for broadcasting."""

    def __init__(self, master: DataFrame):
        self.valid = valid_locations(master)
        self.broadcast = fits_broadcast(self.valid)

    def name(self, df: DataFrame) -> DataFrame:
        """``df`` (with a location id) plus the valid name or 'not found'."""
        joined = lookup_join(df, self.valid, C.LOCATION_ID, C.LOCATION_ID,
                             label_cols=[C.LOCATION_NAME], broadcast=self.broadcast,
                             right_unique=True)
        return joined.drop(C.LOCATION_ID + "_joined")


SEEN = "rows_seen"    # rows of an id that the stream has read so far


# --- Store, counts and report ------------------------------------------------

def _snapshots(counts_dir: str) -> str:
    return f"{counts_dir}/snapshots"


def _groups(counts_dir: str) -> str:
    return f"{counts_dir}/log"


def _no_counts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], f"{C.LOCATION_NAME} string, {C.ITEM} string, count long")


def latest_snapshot(spark: SparkSession, counts_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest count snapshot (optionally the newest older than ``before``)."""
    snaps = read_if_written(spark, _snapshots(counts_dir))    # of two batches at most
    if snaps is None:
        return None
    if before is not None:
        snaps = snaps.where(F.col(EPOCH) < before)
    newest = snaps.agg(F.max(EPOCH)).first()[0]
    if newest is None:
        return None
    return snaps.where(F.col(EPOCH) == newest).select(*REPORT_GROUP, "count")


def previous_rows(spark: SparkSession, groups_log: str, ids: DataFrame, epoch: int) -> DataFrame | None:
    """Per touched id, its newest logged row from epochs before ``epoch``."""
    log = read_log(spark, groups_log)
    if log is None:
        return None
    earlier = log.where(F.col(EPOCH) < epoch).select(C.DETECTION_ID, *REPORT_GROUP, EPOCH)
    touched = F.broadcast(ids) if fits_broadcast(ids) else ids
    mine = earlier.join(touched, C.DETECTION_ID, "left_semi")
    newest = F.row_number().over(Window.partitionBy(C.DETECTION_ID).orderBy(F.col(EPOCH).desc()))
    return mine.withColumn("__newest", newest).where(F.col("__newest") == 1).drop("__newest", EPOCH)


class DetectionBatches:
    """The ``foreachBatch`` handler: the store, counts and report, as far as they are asked for."""

    def __init__(self, master: DataFrame, out_dir: str, counts: bool = False,
                 report_path: str | None = None, n: int = 10, store: bool = True):
        self.names = LocationNames(master)
        self.store = f"{out_dir}/store" if store else None
        self.counts_dir = f"{out_dir}/counts" if counts or report_path else None
        self.report_path = report_path
        self.n = n

    def __call__(self, winners: DataFrame, epoch: int) -> None:
        spark = winners.sparkSession
        # The batch is read several times (lookup, deltas, log); keep it once.
        named = self.names.name(winners).select(*C.ODS_COLUMNS, SEEN).persist()
        try:
            if self.counts_dir:
                self._count(spark, named, epoch)
                append_epoch(named.select(C.DETECTION_ID, *REPORT_GROUP), _groups(self.counts_dir), epoch)
            if self.store:
                upsert(named.drop(SEEN), self.store, C.DETECTION_ID, epoch, EPOCH, known=named.where(F.col(SEEN) > 1))
        finally:
            named.unpersist()
        if self.report_path:
            snapshot = latest_snapshot(spark, self.counts_dir)
            if snapshot is None:
                snapshot = _no_counts(spark)
            order = rank_order(snapshot, "count", False, REPORT_GROUP)
            report = top_n(snapshot, order, self.n).select(*REPORT_GROUP, "rank")
            write_table(report, self.report_path, single_file=True)

    def _count(self, spark: SparkSession, named: DataFrame, epoch: int) -> None:
        plus = named.select(*REPORT_GROUP, F.lit(1).alias("delta"))
        # An id seen once has no earlier row; without others the log is not read.
        again = named.where(F.col(SEEN) > 1).select(C.DETECTION_ID)
        old = None if again.isEmpty() else previous_rows(spark, _groups(self.counts_dir), again, epoch)
        moves = plus if old is None else plus.unionByName(
            old.select(*REPORT_GROUP, F.lit(-1).alias("delta")))
        deltas = moves.groupBy(*REPORT_GROUP).agg(F.sum("delta").cast("long").alias("count"))
        previous = latest_snapshot(spark, self.counts_dir, before=epoch)
        base = deltas if previous is None else previous.unionByName(deltas)
        counts = (base.groupBy(*REPORT_GROUP).agg(F.sum("count").cast("long").alias("count"))
                      .where(F.col("count") > 0))
        write_table(counts.withColumn(EPOCH, F.lit(epoch).cast("long")).withColumn("turn", F.lit(epoch % 2)),
                    _snapshots(self.counts_dir), partition_by=["turn"], replace_partitions_only=True)


def start_detections_to_store(spark: SparkSession, source_dir: str, master: DataFrame,
                              out_dir: str, counts: bool = False, report_path: str | None = None,
                              n: int = 10, available_now: bool = True,
                              max_files_per_trigger: int | None = None, store: bool = True):
    """Keep ``out_dir/store`` (and optionally counts and a report) current from ``source_dir``."""
    stream = stream_table(spark, source_dir, "camera_detections",
                          max_files_per_trigger=max_files_per_trigger)
    winners = keyed_winners(stream, [C.DETECTION_ID], [C.DETECTED_AT], keep="first", count_col=SEEN)
    handler = DetectionBatches(master, out_dir, counts, report_path, n, store)
    return start_batches(winners, handler, f"{out_dir}/checkpoint", available_now,
                         output_mode="update")


def start_running_counts(spark: SparkSession, source_dir: str, master: DataFrame, out_dir: str,
                         report_path: str | None = None, n: int = 10,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep ranked counts (and optionally the top-N report file) current."""
    return start_detections_to_store(spark, source_dir, master, out_dir, counts=True,
                                     report_path=report_path, n=n, available_now=available_now,
                                     max_files_per_trigger=max_files_per_trigger, store=False)


def read_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean store that the stream keeps."""
    return read_keyed(spark, f"{out_dir}/store", C.ODS_SCHEMA)


def ranked_from_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running ranking: the newest snapshot, ranked by count then names."""
    snap = latest_snapshot(spark, f"{out_dir}/counts")
    if snap is None:
        snap = _no_counts(spark)
    return add_rank(snap, rank_order(snap, "count", False, REPORT_GROUP))


# --- Jobs over the named tables ---------------------------------------------

def stream_detections_to_ods(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = work_dir(spark, "stream-ods")
    master = tables.locations(spark, tables_dir)
    run_to_end(start_detections_to_store(spark, table_source(tables_dir, "camera_detections"), master, out_dir))
    return read_store(spark, out_dir)


def stream_running_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = work_dir(spark, "stream-counts")
    master = tables.locations(spark, tables_dir)
    run_to_end(start_running_counts(spark, table_source(tables_dir, "camera_detections"), master, out_dir))
    return ranked_from_counts(spark, out_dir)


def stream_top_items_report_refresh(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    out_dir = work_dir(spark, "stream-report")
    master = tables.locations(spark, tables_dir)
    report = f"{out_dir}/report"
    run_to_end(start_running_counts(spark, table_source(tables_dir, "camera_detections"), master, out_dir,
                                    report_path=report, n=n))
    return spark.read.parquet(report)


# --- Reference SQL (DuckDB): once every row is processed ---------------------

STREAM_DETECTIONS_TO_ODS_SQL = CLEAN_ODS_SQL
STREAM_RUNNING_ITEM_COUNTS_SQL = RANKED_LOCATION_ITEMS_SQL
STREAM_TOP_ITEMS_REPORT_REFRESH_SQL = TOP_ITEMS_REPORT_SQL
