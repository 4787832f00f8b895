"""Location names as reports of past dates could know them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import columns as C
from sightline.operators.histories import known_versions, with_known_since
from sightline.plans.master import distinct_changes
from sightline.plans.ods import VALID_LOCATIONS_CTE, valid_locations
from sightline.sources import tables


def names_as_known(master: DataFrame, changes: DataFrame) -> DataFrame:
    """The name history of every location at every time, as the change feed showed it then.

    The rows known at a time (``known_from`` up to it, ``known_to`` after it) are the
    history made from the changes that had arrived by then.  A change has arrived once
    the feed has reached its own time and that of every change before it.
    """
    feed = with_known_since(distinct_changes(changes), "change_id", "changed_at")
    opened = feed.select(C.LOCATION_ID, "change_id", C.LOCATION_NAME, F.col("changed_at").alias("valid_from"),
                         "known_at", (F.col("change_type") == "upsert").alias("opens"))
    base = valid_locations(master).select(*C.LOCATION_COLUMNS, F.lit(True).alias("opens"))
    return known_versions(opened.unionByName(base, allowMissingColumns=True), C.LOCATION_ID, "valid_from",
                          "change_id", "known_at", "opens")


def location_history_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which name of a location a report printed on a past date could know."""
    return names_as_known(tables.locations(spark, tables_dir), tables.location_changes(spark, tables_dir))


# --- Reference SQL (DuckDB): every history is made anew, then equal neighbours are joined ---

LOCATION_HISTORY_AS_KNOWN_SQL = "WITH " + VALID_LOCATIONS_CTE + """,
feed AS (SELECT *, max(changed_at) OVER (ORDER BY change_id) AS known_at
         FROM (SELECT DISTINCT * FROM location_changes)),
versions AS (
  SELECT geographical_location_oid AS loc, CAST(NULL AS BIGINT) AS change_id, geographical_location AS name,
         CAST(NULL AS TIMESTAMP) AS valid_from, CAST(NULL AS TIMESTAMP) AS known_at FROM valid_locations
  UNION ALL
  SELECT geographical_location_oid, change_id, geographical_location, changed_at, known_at
  FROM feed WHERE change_type = 'upsert'),
moments AS (SELECT DISTINCT geographical_location_oid AS loc, known_at AS k FROM feed
            UNION SELECT geographical_location_oid, NULL FROM valid_locations),
shown AS (
  SELECT v.loc, v.change_id, v.name, v.valid_from, m.k, min(c.changed_at) AS valid_to
  FROM versions v JOIN moments m ON v.loc = m.loc AND (v.known_at IS NULL OR v.known_at <= m.k)
  LEFT JOIN feed c ON c.geographical_location_oid = v.loc AND c.known_at <= m.k
    AND (v.change_id IS NULL OR c.changed_at > v.valid_from
         OR (c.changed_at = v.valid_from AND c.change_id > v.change_id))
  GROUP BY ALL),
marked AS (
  SELECT *, row_number() OVER w = 1 OR valid_to IS DISTINCT FROM lag(valid_to) OVER w AS starts
  FROM shown WINDOW w AS (PARTITION BY loc, change_id ORDER BY k NULLS FIRST))
SELECT loc AS geographical_location_oid, change_id, name AS geographical_location, valid_from, valid_to,
       k AS known_from, lead(k) OVER (PARTITION BY loc, change_id ORDER BY k NULLS FIRST) AS known_to
FROM marked WHERE starts"""
