"""Writing and maintaining the clean store as tables.

``export_by_day`` writes the store partitioned into one folder per detection
day, replacing only the days present in the data.

A **stored clean store** is a table with one row per detection id.  Each merge adds
the batch's new ids in a ``batch=<id>`` partition and replaces a stored row only where
the batch brings an earlier one.  Keep-first is associative, so the table equals a full
rebuild however the rows were split into batches, and merging the same batch again
changes nothing.  ``compact_store`` folds all batches into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline import columns as C
from sightline.functions import time as TM
from sightline.operators.dedupe import deduplicate
from sightline.operators.sizes import fits_broadcast
from sightline.operators.skew import salted_repartition
from sightline.plans.ods import CLEAN_ODS_CTE, CLEAN_ODS_SQL, build_ods, load_ods
from sightline.session import checkpoint_dir, work_dir
from sightline.sources import tables
from sightline.sources.keyed import read_keyed, upsert
from sightline.sources.parquet import read_if_written

DAY_COL = "day"
EXPORT_COLUMNS = C.ODS_COLUMNS + [DAY_COL]


def with_day(ods: DataFrame) -> DataFrame:
    return ods.withColumn(DAY_COL, TM.day_of(C.DETECTED_AT))


def export_by_day(ods: DataFrame, path: str) -> None:
    """Write the store as Parquet partitioned by ``day``, replacing only those days.

    Rows are range-partitioned on (day, detection id) first, so a large day is
    written by several tasks and each file holds a sorted run of ids.
    """
    out = with_day(ods)
    out = out.repartitionByRange(F.col(DAY_COL), F.col(C.DETECTION_ID))
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY_COL)
        .parquet(path))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    # The declared schema also reads a store without rows, which has no files.
    return spark.read.schema(T.StructType([*C.ODS_SCHEMA, T.StructField(DAY_COL, T.DateType())])).parquet(path)


BATCH_COL = "batch"
FOLDED_BATCH = -1


def merge_batch(store_path: str, batch_ods: DataFrame, batch_id: int) -> None:
    """Merge clean-store rows into the store at ``store_path`` as batch ``batch_id``."""
    rows = deduplicate(batch_ods.select(*C.ODS_COLUMNS), [C.DETECTION_ID], order_by=[C.DETECTED_AT], keep="first")
    stored = read_if_written(rows.sparkSession, store_path)
    if stored is not None:
        checkpoint_dir(rows.sparkSession)
        rows = rows.checkpoint(eager=True)
        ids = rows.select(C.DETECTION_ID)
        before = stored.where(F.col(BATCH_COL) != batch_id).select(*C.ODS_COLUMNS).join(
            F.broadcast(ids) if fits_broadcast(ids) else ids, C.DETECTION_ID, "left_semi").select(*C.ODS_COLUMNS)
        # Of equal rows the stored one wins, because False sorts before True.
        both = before.withColumn("__new", F.lit(False)).union(rows.withColumn("__new", F.lit(True)))
        rows = (deduplicate(both, [C.DETECTION_ID], order_by=[C.DETECTED_AT], keep="first")
                .where("__new").select(*C.ODS_COLUMNS).checkpoint(eager=True))
    upsert(rows, store_path, C.DETECTION_ID, batch_id, BATCH_COL)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The store, with one row per detection id."""
    return read_keyed(spark, store_path, C.ODS_SCHEMA)


def compact_store(spark: SparkSession, store_path: str, target: str) -> None:
    """Write the store at ``store_path`` as a single batch at ``target``.

    The batch is numbered -1, which no merge uses: merging any earlier batch
    again adds its rows beside the folded ones and replaces none of them.
    """
    merge_batch(target, read_store(spark, store_path), FOLDED_BATCH)


# --- Jobs over the named tables ---------------------------------------------

def export_ods_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean store by day into a new work folder and read it back."""
    path = work_dir(spark, "ods-by-day")
    export_by_day(load_ods(spark, tables_dir), path)
    return read_export(spark, path)


SPLIT_TIME = "2026-04-01 00:00:00"


def incremental_ods_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a store from detections before the split time, then merge all later rows.

    The result is read back from the store table after the merge.
    """
    master = tables.locations(spark, tables_dir)
    det = tables.detections(spark, tables_dir)
    split = F.lit(SPLIT_TIME).cast("timestamp_ntz")
    early = det.where(F.col(C.DETECTED_AT) < split)
    late = det.where(~(F.col(C.DETECTED_AT) < split) | F.col(C.DETECTED_AT).isNull())
    path = work_dir(spark, "ods-store")
    merge_batch(path, build_ods(master, early), 0)
    merge_batch(path, enrich_batch(master, late), 1)
    return read_store(spark, path)


def enrich_batch(master: DataFrame, det: DataFrame) -> DataFrame:
    """Batch detections named like the store: valid location name or 'not found'."""
    return build_ods(master, det)


def salted_repartition_detections(spark: SparkSession, tables_dir: str, buckets: int = 10,
                                  num_partitions: int | None = None) -> DataFrame:
    """The raw detections spread over partitions by location id and a reproducible salt."""
    return salted_repartition(tables.detections(spark, tables_dir), [C.LOCATION_ID], buckets,
                              num_partitions)



# --- Reference SQL (DuckDB) -------------------------------------------------

EXPORT_ODS_BY_DAY_SQL = ("WITH " + CLEAN_ODS_CTE
                         + " SELECT *, CAST(timestamp_detected AS DATE) AS day FROM clean_ods")

INCREMENTAL_ODS_MERGE_SQL = CLEAN_ODS_SQL

SALTED_REPARTITION_DETECTIONS_SQL = "SELECT * FROM camera_detections"
