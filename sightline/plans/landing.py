"""The raw text feed of detections: typing, validation, ingestion and reports.

Every field of the feed is text.  A line is identified by
``(source_file, line_no)``; files can be delivered again, so of a line's copies
only the one with the earliest ``received_at`` counts.  Parsing uses the fixed
grammars of :mod:`sightline.functions.parsing`.

Ingestion writes accepted lines as typed detections and rejected lines, with
the first failing column as reason, to a quarantine table.  Both writes append
only line identities the target does not hold yet, so a rerun over the same
files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline import columns as C
from sightline.functions import time as TM
from sightline.functions.parsing import (coerce, is_integer_text, parse_integer, parse_timestamp)
from sightline.operators.dedupe import deduplicate
from sightline.operators.medians import medians
from sightline.session import checkpoint_dir, work_dir
from sightline.sources import tables
from sightline.sources.parquet import read_if_written

LINE_ID = ["source_file", "line_no"]

TYPED_LANDING_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField(C.LOCATION_ID, T.LongType()),
    T.StructField(C.CAMERA_ID, T.LongType()),
    T.StructField(C.DETECTION_ID, T.LongType()),
    T.StructField(C.ITEM, T.StringType()),
    T.StructField(C.DETECTED_AT, T.TimestampNTZType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("verified", T.BooleanType()),
])

QUARANTINE_COLUMNS = ["source_file", "line_no", "received_at", "reason"]


# --- DataFrame functions ---------------------------------------------------

def first_deliveries(landing: DataFrame) -> DataFrame:
    """One row per line identity: the copy received first."""
    return deduplicate(landing, LINE_ID, order_by=["received_at"], keep="first")


def coerce_landing(landing: DataFrame) -> DataFrame:
    """The feed with typed columns; unparsable numbers and flags take defaults."""
    return coerce(landing, TYPED_LANDING_SCHEMA)


def _optional_id_fails(c: str):
    text = F.col(c)
    return text.isNotNull() & (text != "") & ~is_integer_text(text)


def rejection_reason(landing: DataFrame):
    """The first failing column of a line, or NULL when the line is accepted."""
    return (F.when(~F.coalesce(is_integer_text(C.DETECTION_ID), F.lit(False)), F.lit(C.DETECTION_ID))
             .when(parse_timestamp(C.DETECTED_AT).isNull(), F.lit(C.DETECTED_AT))
             .when(_optional_id_fails(C.LOCATION_ID), F.lit(C.LOCATION_ID))
             .when(_optional_id_fails(C.CAMERA_ID), F.lit(C.CAMERA_ID)))


def with_reason(lines: DataFrame) -> DataFrame:
    """Lines with a ``reason`` column: the first failing column, NULL if accepted."""
    return lines.withColumn("reason", rejection_reason(lines))


def validate(landing: DataFrame) -> DataFrame:
    """First deliveries with a ``reason`` column (NULL for accepted lines)."""
    return with_reason(first_deliveries(landing))


def accepted_lines(validated: DataFrame) -> DataFrame:
    def optional_id(c: str):
        return F.when(F.col(c) != "", parse_integer(c))
    return validated.where(F.col("reason").isNull()).select(
        "source_file", "line_no", "received_at",
        optional_id(C.LOCATION_ID).alias(C.LOCATION_ID),
        optional_id(C.CAMERA_ID).alias(C.CAMERA_ID),
        parse_integer(C.DETECTION_ID).alias(C.DETECTION_ID),
        C.ITEM,
        parse_timestamp(C.DETECTED_AT).alias(C.DETECTED_AT))


def rejected_lines(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def redeliveries(landing: DataFrame) -> DataFrame:
    """Files delivered more than once or holding copied lines."""
    # Copies are counted per (file, line, delivery) first: a partial aggregate.
    copies = landing.groupBy("source_file", "line_no", "received_at").agg(
        F.count(F.lit(1)).alias("__copies"))
    per_file = copies.groupBy("source_file").agg(
        F.count_distinct("received_at").alias("deliveries"),
        (F.sum("__copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.count_distinct("line_no").alias("lines"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    return (per_file.where((F.col("deliveries") > 1) | (F.col("repeated_rows") > 0))
                    .select("source_file", "deliveries", "repeated_rows", "lines",
                            "first_received_at", "last_received_at"))


def late_lines(landing: DataFrame, allowance_seconds: int) -> DataFrame:
    """First deliveries received more than the allowance after their event time."""
    first = first_deliveries(landing).select(
        "source_file", "line_no", "received_at", parse_timestamp(C.DETECTED_AT).alias(C.DETECTED_AT))
    lag = TM.micros_between(C.DETECTED_AT, "received_at")
    return (first.where(F.col(C.DETECTED_AT).isNotNull()
                        & (lag > F.lit(allowance_seconds * 1_000_000)))
                 .select("source_file", "line_no", "received_at", C.DETECTED_AT,
                         TM.whole_seconds_between(C.DETECTED_AT, "received_at").alias("lag_seconds")))


def _existing_ids(spark: SparkSession, path: str) -> DataFrame | None:
    table = read_if_written(spark, path)
    return None if table is None else table.select(*LINE_ID)


def append_new_lines(spark: SparkSession, rows: DataFrame, path: str) -> int:
    """Append rows whose line identity the table at ``path`` does not hold yet.

    Returns the number of rows appended.  The existing identities are read
    with column pruning (two columns) and removed with an anti join.
    """
    existing = _existing_ids(spark, path)
    new = rows if existing is None else rows.join(existing, LINE_ID, "left_anti")
    new = new.persist()
    try:
        count = new.count()
        if count or existing is None:
            new.write.mode("append").parquet(path)
        return count
    finally:
        new.unpersist()


def ingest_landing(spark: SparkSession, landing: DataFrame, detections_path: str,
                   quarantine_path: str) -> tuple[int, int]:
    """Validate the feed, append accepted lines and quarantine rejected ones.

    Returns (accepted rows appended, rejected rows appended).
    """
    validated = validate(landing).persist()
    try:
        accepted = append_new_lines(spark, accepted_lines(validated), detections_path)
        rejected = append_new_lines(spark, rejected_lines(validated), quarantine_path)
    finally:
        validated.unpersist()
    return accepted, rejected


# --- Jobs over the named tables ---------------------------------------------

def coerce_landing_with_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coerce_landing(tables.landing(spark, tables_dir))


def landing_ingest_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the feed into a new detections table and quarantine, and read the detections back."""
    out_dir = work_dir(spark, "landing")
    ingest_landing(spark, tables.landing(spark, tables_dir), f"{out_dir}/detections",
                   f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/detections")


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_lines(validate(tables.landing(spark, tables_dir)))


def landing_redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redeliveries(tables.landing(spark, tables_dir))


def late_arrivals_landing(spark: SparkSession, tables_dir: str,
                          allowance_seconds: int = 3600) -> DataFrame:
    return late_lines(tables.landing(spark, tables_dir), allowance_seconds)


def _typed_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coerce_landing(first_deliveries(tables.landing(spark, tables_dir)))


def verified_share_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = _typed_first(spark, tables_dir)
    return (typed.groupBy(C.LOCATION_ID)
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.count(F.when(F.col("verified"), 1)).alias("verified"))
                 .withColumn("share", F.col("verified") / F.col("lines")))


def _scored_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines whose detector score is a finite number."""
    conf = F.col("confidence")
    return _typed_first(spark, tables_dir).where(~F.isnan(conf) & (F.abs(conf) != F.lit(float("inf"))))


def confidence_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    conf = F.col("confidence")
    return (_scored_lines(spark, tables_dir)
                 .groupBy(C.ITEM)
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.avg(conf).alias("mean_confidence"),
                      F.avg(F.when(conf < 0.5, 1.0).otherwise(0.0)).alias("low_share")))


def camera_score_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera, its median score and the share of its lines that score below their item's median.

    Low values are a sign of a dirty lens or a bad position.  Lines without a
    readable camera id count towards the items' medians only.
    """
    checkpoint_dir(spark)
    # Equal scores are counted once for all that follows.
    scores = (_scored_lines(spark, tables_dir).groupBy(C.CAMERA_ID, C.ITEM, "confidence")
              .agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True))
    usual = medians(scores, C.ITEM, "confidence", "n").select(
        F.col(C.ITEM).alias("__item"), F.col("median").alias("usual"))
    known = scores.where(F.col(C.CAMERA_ID) != 0)
    below = F.sum(F.when(F.col("confidence") < F.col("usual"), F.col("n")).otherwise(0))
    shares = (known.join(usual, F.col(C.ITEM).eqNullSafe(F.col("__item"))).groupBy(C.CAMERA_ID)
                   .agg(F.sum("n").alias("lines"), (below / F.sum("n")).alias("below_share")))
    return shares.join(medians(known, C.CAMERA_ID, "confidence", "n"), C.CAMERA_ID).select(
        C.CAMERA_ID, "lines", F.col("median").alias("median_confidence"), "below_share")


# --- Reference SQL (DuckDB) -------------------------------------------------

_INT = r"'[+-]?[0-9]+'"
_TS = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?'"
_DBL = r"'\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*'"


def _sql_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_INT}) THEN try_cast({c} AS BIGINT) END"


def _sql_ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_TS}) THEN try_cast(replace({c}, 'T', ' ') AS TIMESTAMP) END"


COERCE_LANDING_WITH_DEFAULTS_SQL = f"""
SELECT source_file, line_no, received_at,
       coalesce({_sql_int('geographical_location_oid')}, 0) AS geographical_location_oid,
       coalesce({_sql_int('video_camera_oid')}, 0) AS video_camera_oid,
       coalesce({_sql_int('detection_oid')}, 0) AS detection_oid,
       item_name,
       {_sql_ts('timestamp_detected')} AS timestamp_detected,
       coalesce(CASE WHEN regexp_full_match(confidence, {_DBL})
                     THEN try_cast(trim(confidence) AS DOUBLE) END, 0.0) AS confidence,
       coalesce(lower(verified) = 'true', false) AS verified
FROM detection_landing"""

FIRST_DELIVERIES_CTE = """first_deliveries AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_no
                                 ORDER BY received_at, geographical_location_oid NULLS LAST,
                                          video_camera_oid NULLS LAST, detection_oid NULLS LAST,
                                          item_name NULLS LAST, timestamp_detected NULLS LAST,
                                          confidence NULLS LAST, verified NULLS LAST) AS rn
    FROM detection_landing) WHERE rn = 1)"""

VALIDATED_CTE = FIRST_DELIVERIES_CTE + f""",
validated AS (
  SELECT *, CASE
    WHEN {_sql_int('detection_oid')} IS NULL THEN 'detection_oid'
    WHEN {_sql_ts('timestamp_detected')} IS NULL THEN 'timestamp_detected'
    WHEN geographical_location_oid IS NOT NULL AND geographical_location_oid <> ''
         AND {_sql_int('geographical_location_oid')} IS NULL THEN 'geographical_location_oid'
    WHEN video_camera_oid IS NOT NULL AND video_camera_oid <> ''
         AND {_sql_int('video_camera_oid')} IS NULL THEN 'video_camera_oid'
  END AS reason
  FROM first_deliveries)"""

LANDING_INGEST_DETECTIONS_SQL = "WITH " + VALIDATED_CTE + f"""
SELECT source_file, line_no, received_at,
       CASE WHEN geographical_location_oid <> '' THEN {_sql_int('geographical_location_oid')} END
         AS geographical_location_oid,
       CASE WHEN video_camera_oid <> '' THEN {_sql_int('video_camera_oid')} END AS video_camera_oid,
       {_sql_int('detection_oid')} AS detection_oid, item_name,
       {_sql_ts('timestamp_detected')} AS timestamp_detected
FROM validated WHERE reason IS NULL"""

LANDING_QUARANTINE_SQL = "WITH " + VALIDATED_CTE + """
SELECT source_file, line_no, received_at, reason FROM validated WHERE reason IS NOT NULL"""

LANDING_REDELIVERY_REPORT_SQL = """
SELECT * FROM (
  SELECT source_file, count(DISTINCT received_at) AS deliveries,
         count(*) - count(DISTINCT (line_no, received_at)) AS repeated_rows,
         count(DISTINCT line_no) AS lines, min(received_at) AS first_received_at,
         max(received_at) AS last_received_at
  FROM detection_landing GROUP BY source_file)
WHERE deliveries > 1 OR repeated_rows > 0"""

LATE_ARRIVALS_LANDING_SQL = "WITH " + FIRST_DELIVERIES_CTE + f""",
parsed AS (SELECT source_file, line_no, received_at,
                  {_sql_ts('timestamp_detected')} AS ts FROM first_deliveries)
SELECT source_file, line_no, received_at, ts AS timestamp_detected,
       (epoch_us(received_at) - epoch_us(ts)) // 1000000 AS lag_seconds
FROM parsed WHERE ts IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) > 3600000000"""

_TYPED_FIRST_CTE = FIRST_DELIVERIES_CTE + ",\ntyped AS (" + COERCE_LANDING_WITH_DEFAULTS_SQL.replace(
    "FROM detection_landing", "FROM first_deliveries") + ")"

VERIFIED_SHARE_BY_LOCATION_SQL = "WITH " + _TYPED_FIRST_CTE + """
SELECT geographical_location_oid, count(*) AS lines, count(*) FILTER (WHERE verified) AS verified,
       count(*) FILTER (WHERE verified) / count(*) AS share
FROM typed GROUP BY 1"""

CONFIDENCE_BY_ITEM_SQL = "WITH " + _TYPED_FIRST_CTE + """
SELECT item_name, count(*) AS lines, avg(confidence) AS mean_confidence,
       avg(CASE WHEN confidence < 0.5 THEN 1.0 ELSE 0.0 END) AS low_share
FROM typed WHERE NOT isnan(confidence) AND NOT isinf(confidence) GROUP BY 1"""

CAMERA_SCORE_CHECK_SQL = "WITH " + _TYPED_FIRST_CTE + """,
s AS (SELECT * FROM typed WHERE NOT isnan(confidence) AND NOT isinf(confidence)),
m AS (SELECT item_name, median(confidence) AS usual FROM s GROUP BY 1)
SELECT video_camera_oid, count(*) AS lines, median(confidence) AS median_confidence,
       avg(CASE WHEN confidence < usual THEN 1.0 ELSE 0.0 END) AS below_share
FROM s JOIN m ON s.item_name IS NOT DISTINCT FROM m.item_name WHERE video_camera_oid <> 0 GROUP BY 1"""
