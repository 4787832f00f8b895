"""Applying the location change feed to the master.

The feed holds ``upsert``, ``delete`` and ``merge`` changes per location id.
Redelivered rows are exact copies and count once; changes per id are ordered
by ``changed_at`` then ``change_id``, so a row that arrives late never
overrides a change with a later time.  From it come the current master, a
validity history of names (type 2 slowly changing dimension), the surviving
id of each merge chain, and a store or report that uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import columns as C
from sightline.operators.dedupe import deduplicate
from sightline.operators.graph import follow_pointers
from sightline.operators.lookup import fits_broadcast, lookup_join
from sightline.operators.ranking import rank_order, top_n
from sightline.operators.relational import count_by, filter_equals
from sightline.operators.sequences import with_previous
from sightline.plans.ods import (VALID_DETECTIONS_CTE, VALID_LOCATIONS_CTE, load_ods, valid_detections,
                                 valid_locations, write_ods)
from sightline.session import checkpoint_dir, work_dir
from sightline.sources import tables

CHANGE_ORDER = ["changed_at", "change_id"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The feed with redelivered copies removed."""
    return changes.dropDuplicates()


def last_changes(changes: DataFrame) -> DataFrame:
    """The deciding change per id: greatest ``changed_at``, then ``change_id``."""
    return deduplicate(distinct_changes(changes), [C.LOCATION_ID], order_by=CHANGE_ORDER,
                       keep="last")


def apply_changes(master: DataFrame, changes: DataFrame, deciding: DataFrame | None = None) -> DataFrame:
    """The valid master with each id's last change applied.

    Upserts set the name (NULL allowed) and create new ids; deletes and
    merges remove the id.  Ids without changes keep their name.  Applying
    the same feed again gives the same rows.  ``deciding`` may pass the
    result of :func:`last_changes` when the caller already has it.
    """
    base = valid_locations(master).select(C.LOCATION_ID, F.col(C.LOCATION_NAME).alias("__old"))
    deciding = last_changes(changes) if deciding is None else deciding
    last = deciding.select(C.LOCATION_ID, "change_type", F.col(C.LOCATION_NAME).alias("__new"))
    merged = base.join(last, C.LOCATION_ID, "full")
    keep = F.col("change_type").isNull() | (F.col("change_type") == "upsert")
    name = F.when(F.col("change_type") == "upsert", F.col("__new")).otherwise(F.col("__old"))
    return merged.where(keep).select(C.LOCATION_ID, name.alias(C.LOCATION_NAME))


def name_history(master: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per name version: base versions from the master, one per upsert.

    Every change closes the version open before it; the previous change of an
    id is found with the bucketed sequence operator, so an id with very many
    changes is still split over several tasks.
    """
    feed = distinct_changes(changes)
    base = valid_locations(master).select(
        C.LOCATION_ID, F.lit(None).cast("long").alias("change_id"), C.LOCATION_NAME,
        F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    opened = filter_equals(feed, "change_type", "upsert").select(
        C.LOCATION_ID, "change_id", C.LOCATION_NAME, F.col("changed_at").alias("valid_from"))
    versions = base.unionByName(opened)
    prev = with_previous(feed.select(C.LOCATION_ID, *CHANGE_ORDER), [C.LOCATION_ID], CHANGE_ORDER)
    # A change closes the version opened by the previous change, or the base
    # version when it is the id's first change.
    closes = prev.select(C.LOCATION_ID,
                         F.col("previous_change_id").alias("__closed_id"),
                         F.col("changed_at").alias("valid_to"))
    cond = (versions[C.LOCATION_ID] == closes[C.LOCATION_ID]) & \
        versions["change_id"].eqNullSafe(closes["__closed_id"])
    return (versions.join(closes, cond, "left")
                    .select(versions[C.LOCATION_ID], "change_id", C.LOCATION_NAME,
                            "valid_from", "valid_to"))


def name_as_of(valid_det: DataFrame, history: DataFrame) -> DataFrame:
    """Each detection named by the version valid at its time ('not found' if none).

    A version matches when ``valid_from <= t < valid_to`` (NULL bounds are
    open); zero-length versions never match; a NULL time takes the version
    that was never closed.  Versions of one id do not overlap, so each
    detection matches at most one.  The history is a dimension: it is
    broadcast after a size check, so detections are not shuffled for it.
    """
    h = history.select(F.col(C.LOCATION_ID).alias("__hid"), F.col(C.LOCATION_NAME).alias("__name"),
                       "valid_from", "valid_to")
    if fits_broadcast(h):
        h = F.broadcast(h)
    t = F.col(C.DETECTED_AT)
    timed = (t.isNotNull()
             & (F.col("valid_from").isNull() | (F.col("valid_from") <= t))
             & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
             & ~(F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull()
                 & (F.col("valid_from") == F.col("valid_to"))))
    untimed = t.isNull() & F.col("valid_to").isNull()
    cond = (valid_det[C.LOCATION_ID] == F.col("__hid")) & (timed | untimed)
    joined = valid_det.join(h, cond, "left")
    name = F.when(F.col("__hid").isNull(), F.lit(C.NOT_FOUND)).otherwise(F.col("__name"))
    return joined.select(*[valid_det[c] for c in valid_det.columns], name.alias(C.LOCATION_NAME))


def merge_survivors(changes: DataFrame, deciding: DataFrame | None = None) -> DataFrame:
    """Per id whose last change is a merge: the id that finally survives."""
    deciding = last_changes(changes) if deciding is None else deciding
    last = filter_equals(deciding, "change_type", "merge")
    edges = last.select(C.LOCATION_ID, "merged_into_oid")
    out = follow_pointers(edges, C.LOCATION_ID, "merged_into_oid")
    return out.select(F.col("src").alias(C.LOCATION_ID), F.col("survivor").alias("surviving_oid"),
                      "in_cycle")


def current_names(master: DataFrame, changes: DataFrame) -> DataFrame:
    """The name that detections of a location id carry today, merged ids under their survivor's.

    One row per id that has one.  A merged id whose survivor has gone is
    ``'not found'``.  The result is a dimension and is cut from its lineage.
    """
    checkpoint_dir(master.sparkSession)
    # The deciding change per id serves both the merges and the names.
    deciding = last_changes(changes).checkpoint(eager=True)
    current = apply_changes(master, changes, deciding).checkpoint(eager=True)
    survivors = merge_survivors(changes, deciding).select(C.LOCATION_ID, "surviving_oid")
    merged = lookup_join(survivors, current, "surviving_oid", C.LOCATION_ID, right_unique=True,
                         label_cols=[C.LOCATION_NAME], missing=C.NOT_FOUND, null_matches=False)
    return current.union(merged.select(*C.LOCATION_COLUMNS)).checkpoint(eager=True)


def with_current_names(det: DataFrame, names: DataFrame) -> DataFrame:
    """``det`` with the location name of :func:`current_names`, ``'not found'`` without one."""
    named = lookup_join(det, names, C.LOCATION_ID, C.LOCATION_ID, label_cols=[C.LOCATION_NAME],
                        missing=C.NOT_FOUND, right_unique=True, null_matches=False)
    return named.select(*det.columns, C.LOCATION_NAME)


def refresh_names(store_path: str, names: DataFrame) -> None:
    """Give the rows of the stored clean store their current location names.

    The new version is complete in the shared folder (``sightline-refreshed-store-...``)
    before it replaces the old one; should the job be stopped while it does, restore
    the store from there.  Names depend on the detections' location ids, not on the names stored
    before, so another refresh with the same names changes nothing.
    """
    spark = names.sparkSession
    stored = spark.read.parquet(store_path).select(*C.DETECTION_COLUMNS)
    path = work_dir(spark, "refreshed-store")
    with_current_names(stored, names).write.parquet(path)
    write_ods(spark.read.parquet(path), store_path)


def change_impact(old: DataFrame, new: DataFrame, valid_det: DataFrame) -> DataFrame:
    """Ids that two masters differ in, both names, and how many valid detections each has.

    Each master has one row per id.  NULL equals NULL; names are compared exactly.
    """
    is_new = F.col("__new")
    versions = old.select(*C.LOCATION_COLUMNS, F.lit(False).alias("__new")).union(
        new.select(*C.LOCATION_COLUMNS, F.lit(True)))
    both = versions.groupBy(C.LOCATION_ID).agg(
        F.bool_and(is_new).alias("__added"), F.bool_and(~is_new).alias("__removed"),
        F.max(F.when(~is_new, F.col(C.LOCATION_NAME))).alias("old_name"),
        F.max(F.when(is_new, F.col(C.LOCATION_NAME))).alias("new_name"))
    change = (F.when(F.col("__added"), "added").when(F.col("__removed"), "removed")
               .when(~F.col("old_name").eqNullSafe(F.col("new_name")), "renamed"))
    differing = both.withColumn("change", change).where(F.col("change").isNotNull())
    counted = count_by(valid_det, [C.LOCATION_ID]).withColumnRenamed(C.LOCATION_ID, "__located")
    return (differing.join(counted, F.col(C.LOCATION_ID).eqNullSafe(F.col("__located")), "left")
                     .select(C.LOCATION_ID, "change", "old_name", "new_name",
                             F.coalesce("count", F.lit(0)).cast("long").alias("detections")))


# --- Jobs over the named tables ---------------------------------------------

def master_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the change feed would do to the master, to be reviewed before it is applied."""
    old = tables.locations(spark, tables_dir)
    return change_impact(valid_locations(old), apply_changes(old, tables.location_changes(spark, tables_dir)),
                         valid_detections(tables.detections(spark, tables_dir)))


def ods_refresh_location_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean store, bring it up to date with the change feed, and read it back."""
    path = work_dir(spark, "clean-ods")
    write_ods(load_ods(spark, tables_dir), path)
    refresh_names(path, current_names(tables.locations(spark, tables_dir),
                                      tables.location_changes(spark, tables_dir)))
    return spark.read.parquet(path)


def master_upsert_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the master with the change feed applied as a new version, and read it back."""
    path = work_dir(spark, "master")
    write_master(apply_changes(tables.locations(spark, tables_dir),
                               tables.location_changes(spark, tables_dir)), path)
    return spark.read.parquet(path)


def write_master(master: DataFrame, path: str) -> None:
    """Write a new master version, replacing the old one."""
    master.write.mode("overwrite").parquet(path)


def location_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_history(tables.locations(spark, tables_dir),
                        tables.location_changes(spark, tables_dir))


def ods_as_of_location_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    det = valid_detections(tables.detections(spark, tables_dir))
    return name_as_of(det, location_history_scd2(spark, tables_dir))


def resolve_location_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_survivors(tables.location_changes(spark, tables_dir))


def top_items_report_current_names(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The top-N report with current names; merged ids count under their survivor."""
    names = current_names(tables.locations(spark, tables_dir), tables.location_changes(spark, tables_dir))
    named = with_current_names(valid_detections(tables.detections(spark, tables_dir)), names)
    counted = count_by(named, [C.LOCATION_NAME, C.ITEM])
    ranked = top_n(counted, rank_order(counted, "count", False, [C.LOCATION_NAME, C.ITEM]), n)
    return ranked.select(C.LOCATION_NAME, C.ITEM, "count", "rank")


# --- Reference SQL (DuckDB) -------------------------------------------------

_FEED_CTE = """feed AS (SELECT DISTINCT * FROM location_changes),
last_change AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY geographical_location_oid
                                 ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM feed) WHERE rn = 1)"""

CURRENT_MASTER_CTE = VALID_LOCATIONS_CTE + ",\n" + _FEED_CTE + """,
current_master AS (
  SELECT coalesce(v.geographical_location_oid, c.geographical_location_oid)
           AS geographical_location_oid,
         CASE WHEN c.change_type = 'upsert' THEN c.geographical_location
              ELSE v.geographical_location END AS geographical_location
  FROM valid_locations v FULL JOIN last_change c
    ON v.geographical_location_oid = c.geographical_location_oid
  WHERE c.change_type IS NULL OR c.change_type = 'upsert')"""

MASTER_UPSERT_FROM_CHANGES_SQL = "WITH " + CURRENT_MASTER_CTE + " SELECT * FROM current_master"

HISTORY_CTE = VALID_LOCATIONS_CTE + ",\n" + _FEED_CTE + """,
ordered AS (
  SELECT *, lag(change_id) OVER (PARTITION BY geographical_location_oid
                                 ORDER BY changed_at, change_id) AS prev_change,
         row_number() OVER (PARTITION BY geographical_location_oid
                            ORDER BY changed_at, change_id) AS nth
  FROM feed),
versions AS (
  SELECT geographical_location_oid, CAST(NULL AS BIGINT) AS change_id, geographical_location,
         CAST(NULL AS TIMESTAMP) AS valid_from FROM valid_locations
  UNION ALL
  SELECT geographical_location_oid, change_id, geographical_location, changed_at
  FROM feed WHERE change_type = 'upsert'),
history AS (
  SELECT v.geographical_location_oid, v.change_id, v.geographical_location, v.valid_from,
         o.changed_at AS valid_to
  FROM versions v LEFT JOIN ordered o
    ON v.geographical_location_oid = o.geographical_location_oid
   AND ((v.change_id IS NULL AND o.nth = 1) OR v.change_id = o.prev_change))"""

LOCATION_HISTORY_SCD2_SQL = "WITH " + HISTORY_CTE + " SELECT * FROM history"

ODS_AS_OF_LOCATION_NAME_SQL = "WITH " + HISTORY_CTE + ",\n" + VALID_DETECTIONS_CTE + """,
matched AS (
  SELECT d.detection_oid, h.geographical_location FROM valid_detections d
  JOIN history h ON d.geographical_location_oid = h.geographical_location_oid
  WHERE (d.timestamp_detected IS NOT NULL
         AND (h.valid_from IS NULL OR h.valid_from <= d.timestamp_detected)
         AND (h.valid_to IS NULL OR h.valid_to > d.timestamp_detected)
         AND NOT (h.valid_from IS NOT NULL AND h.valid_to IS NOT NULL
                  AND h.valid_from = h.valid_to))
     OR (d.timestamp_detected IS NULL AND h.valid_to IS NULL))
SELECT d.*, CASE WHEN m.detection_oid IS NULL THEN 'not found' ELSE m.geographical_location END
              AS geographical_location
FROM valid_detections d LEFT JOIN matched m ON d.detection_oid = m.detection_oid"""

MERGE_WALK_CTE = _FEED_CTE + """,
edges AS (SELECT geographical_location_oid AS src, merged_into_oid AS dst
          FROM last_change WHERE change_type = 'merge'),
walk AS (
  SELECT src AS start, dst AS node, [src] AS seen, 1 AS steps FROM edges
  UNION ALL
  SELECT w.start, e.dst, list_append(w.seen, w.node), w.steps + 1
  FROM walk w JOIN edges e ON e.src = w.node
  WHERE NOT list_contains(w.seen, w.node)),
final AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY start ORDER BY steps DESC) AS rn
                 FROM walk) WHERE rn = 1),
resolved AS (
  SELECT start AS geographical_location_oid,
         CASE WHEN list_contains(seen, node)
              THEN list_min(list_slice(seen, list_position(seen, node), len(seen)))
              ELSE node END AS surviving_oid,
         list_contains(seen, node) AS in_cycle
  FROM final)"""

RESOLVE_LOCATION_MERGES_SQL = "WITH RECURSIVE " + MERGE_WALK_CTE + " SELECT * FROM resolved"

MASTER_CHANGE_IMPACT_SQL = "WITH " + CURRENT_MASTER_CTE + ",\n" + VALID_DETECTIONS_CTE + """,
both_masters AS (
  SELECT coalesce(o.geographical_location_oid, n.geographical_location_oid) AS geographical_location_oid,
         CASE WHEN o.hit IS NULL THEN 'added' WHEN n.hit IS NULL THEN 'removed'
              WHEN o.geographical_location IS DISTINCT FROM n.geographical_location THEN 'renamed'
              END AS change,
         o.geographical_location AS old_name, n.geographical_location AS new_name
  FROM (SELECT *, true AS hit FROM valid_locations) o
  FULL JOIN (SELECT *, true AS hit FROM current_master) n
    ON o.geographical_location_oid = n.geographical_location_oid)
SELECT b.*, (SELECT count(*) FROM valid_detections d
             WHERE d.geographical_location_oid = b.geographical_location_oid) AS detections
FROM both_masters b WHERE change IS NOT NULL"""

# Expects valid_detections; a merged location counts under its survivor.
CURRENT_NAMES_CTE = (MERGE_WALK_CTE + ",\n" + CURRENT_MASTER_CTE.replace(_FEED_CTE + ",\n", "") + """,
named AS (
  SELECT d.*, CASE WHEN c.hit IS NULL THEN 'not found' ELSE c.geographical_location END
                AS geographical_location
  FROM valid_detections d
  LEFT JOIN resolved r ON d.geographical_location_oid = r.geographical_location_oid
  LEFT JOIN (SELECT *, true AS hit FROM current_master) c
    ON (CASE WHEN r.geographical_location_oid IS NULL THEN d.geographical_location_oid
             ELSE r.surviving_oid END) = c.geographical_location_oid)""")

REPORT_OF_NAMED_SQL = """
SELECT * FROM (
  SELECT geographical_location, item_name, count(*) AS "count",
         CAST(row_number() OVER (ORDER BY count(*) DESC, geographical_location ASC NULLS LAST,
                                          item_name ASC NULLS LAST) AS INTEGER) AS "rank"
  FROM named GROUP BY 1, 2) WHERE "rank" <= 10"""

ODS_REFRESH_LOCATION_NAMES_SQL = ("WITH RECURSIVE " + VALID_DETECTIONS_CTE + ",\n" + CURRENT_NAMES_CTE
                                  + " SELECT * FROM named")

TOP_ITEMS_REPORT_CURRENT_NAMES_SQL = ("WITH RECURSIVE " + VALID_DETECTIONS_CTE + ",\n" + CURRENT_NAMES_CTE
                                      + REPORT_OF_NAMED_SQL)
