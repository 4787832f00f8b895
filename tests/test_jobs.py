"""Whole jobs that read paths and write tables."""

import glob

import pytest
from pyspark.sql.utils import AnalysisException

from sightline.plans import landing, reports
from tests.compare import as_bag, duckdb_result
from tests.conftest import data_dir


def paths(sf):
    d = data_dir(sf)
    return f"{d}/geo_locations.parquet", f"{d}/camera_detections.parquet"


def test_report_job_writes_one_file_and_replaces_it(spark, scratch):
    master, det = paths("sf0.01")
    out = f"{scratch}/report"
    reports.run_report(spark, master, det, out, 10)
    files = glob.glob(f"{out}/*.parquet")
    assert len(files) == 1
    want = duckdb_result(reports.TOP_ITEMS_REPORT_SQL, data_dir("sf0.01"))[1]
    assert as_bag(spark.read.parquet(out).collect()) == as_bag(want)
    reports.run_report(spark, master, det, out, 3)
    assert spark.read.parquet(out).count() == 3
    assert len(glob.glob(f"{out}/*.parquet")) == 1
    reports.run_report(spark, master, det, out, 0)
    assert spark.read.parquet(out).count() == 0


def test_report_job_fails_on_a_missing_input(spark, scratch):
    master, _ = paths("sf0.01")
    with pytest.raises(AnalysisException):
        reports.run_report(spark, master, f"{scratch}/nothing-here", f"{scratch}/out", 10)


@pytest.mark.parametrize("argv", [[], ["a", "b", "c"], ["a", "b", "c", "ten"]])
def test_command_line_rejects_bad_arguments(argv):
    with pytest.raises(SystemExit):
        reports.main(argv)


def test_command_line_runs_the_bottom_report(spark, scratch):
    master, det = paths("odd")
    out = f"{scratch}/bottom"
    assert reports.main([master, det, out, "5", "--bottom"]) == 0
    want = duckdb_result(reports.BOTTOM_ITEMS_REPORT_SQL.replace("<= 10", "<= 5"),
                         data_dir("odd"))[1]
    assert as_bag(spark.read.parquet(out).collect()) == as_bag(want)


def test_landing_ingest_appends_once(spark, scratch):
    tables_dir = data_dir("odd")
    feed = spark.read.parquet(f"{tables_dir}/detection_landing.parquet")
    accepted_path, quarantine_path = f"{scratch}/detections", f"{scratch}/quarantine"
    first = landing.ingest_landing(spark, feed, accepted_path, quarantine_path)
    assert first[0] > 0 and first[1] > 0
    assert landing.ingest_landing(spark, feed, accepted_path, quarantine_path) == (0, 0)
    assert as_bag(spark.read.parquet(accepted_path).collect()) == as_bag(
        duckdb_result(landing.LANDING_INGEST_DETECTIONS_SQL, tables_dir)[1])
    assert as_bag(spark.read.parquet(quarantine_path).collect()) == as_bag(
        duckdb_result(landing.LANDING_QUARANTINE_SQL, tables_dir)[1])


def test_accepted_and_quarantined_lines_partition_the_identities(spark):
    tables_dir = data_dir("sf0.01")
    ok = landing.landing_ingest_detections(spark, tables_dir).select("source_file", "line_no")
    bad = landing.landing_quarantine(spark, tables_dir).select("source_file", "line_no")
    assert ok.join(bad, ["source_file", "line_no"]).count() == 0
    distinct = duckdb_result("SELECT count(*) FROM (SELECT DISTINCT source_file, line_no "
                             "FROM detection_landing)", tables_dir)[1][0][0]
    assert ok.count() + bad.count() == distinct


def test_store_and_master_versions_replace_the_previous_ones(spark, scratch):
    from sightline.plans import master, ods
    tables_dir = data_dir("odd")
    store_path, master_path = f"{scratch}/store", f"{scratch}/master"
    full = ods.clean_ods(spark, tables_dir)
    ods.write_ods(full.limit(5), store_path)
    ods.write_ods(full, store_path)
    assert as_bag(spark.read.parquet(store_path).collect()) == \
        as_bag(duckdb_result(ods.CLEAN_ODS_SQL, tables_dir)[1])
    current = master.master_upsert_from_changes(spark, tables_dir)
    master.write_master(current.limit(3), master_path)
    master.write_master(current, master_path)
    assert as_bag(spark.read.parquet(master_path).collect()) == \
        as_bag(duckdb_result(master.MASTER_UPSERT_FROM_CHANGES_SQL, tables_dir)[1])


def test_change_feed_applied_twice_gives_the_same_master(spark):
    from sightline.plans import master
    tables_dir = data_dir("odd")
    changes = spark.read.parquet(f"{tables_dir}/location_changes.parquet")
    loc = spark.read.parquet(f"{tables_dir}/geo_locations.parquet")
    once = master.apply_changes(loc, changes)
    twice = master.apply_changes(loc, changes.unionByName(changes))
    assert as_bag(once.collect()) == as_bag(twice.collect())
    # Feeding the result back as the master with the same changes is stable too.
    again = master.apply_changes(once, changes)
    assert as_bag(again.collect()) == as_bag(once.collect())


def test_report_job_runs_on_other_tables(spark, scratch):
    from sightline.columns import StoreColumns
    # Made-up repairs: number 1 is stored twice, and shop 9 has no row.
    spark.createDataFrame([(1, 5, "2026-01-02", "paint"), (1, 6, "2026-01-01", "glass"), (2, 6, None, "glass"),
                           (3, 9, "2026-01-01", "glass"), (4, 6, "2026-01-01", "paint")],
                          "number int, shop int, day string, work string").write.parquet(f"{scratch}/repairs")
    spark.createDataFrame([(5, "North"), (6, "South")], "id int, town string").write.parquet(f"{scratch}/shops")
    names = StoreColumns(key=("number",), order_by=("day",), lookup="shop", master_key="id", labels=("town",))
    target = "town string, count int, rank long"

    def run(names):
        reports.run_report(spark, f"{scratch}/shops", f"{scratch}/repairs", f"{scratch}/out", 5, names=names,
                           group_by=["town"], only={"work": "glass"}, keep_count=True, master_schema=None,
                           detection_schema=None, target_schema=spark.createDataFrame([], target).schema)

    run(names)
    written = spark.read.parquet(f"{scratch}/out")
    assert written.schema.simpleString() == "struct<town:string,count:int,rank:bigint>"
    assert [tuple(r) for r in written.orderBy("rank").collect()] == [("South", 2, 1), ("not found", 1, 2)]
    with pytest.raises(ValueError):
        run(StoreColumns(key=("number",), order_by=("day",), lookup="garage", master_key="id", labels=("town",)))
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def test_second_nightly_run_on_the_same_deliveries_adds_nothing(spark, scratch):
    from sightline.plans import nightly
    from sightline.sources import tables
    d = data_dir("odd")
    inputs = [read(spark, d) for read in (tables.locations, tables.location_changes, tables.detections,
                                          tables.landing)]
    names = ["detections", "quarantine", "master", "store", "report"]

    def run():
        nightly.run_nightly(*inputs, scratch)
        return [as_bag(spark.read.parquet(f"{scratch}/{n}").collect()) for n in names]

    first = run()
    assert all(first) and run() == first
    assert len(glob.glob(f"{scratch}/report/*.parquet")) == 1


def test_refreshing_names_again_leaves_the_store_unchanged(spark, scratch):
    from sightline.plans import master
    # Made-up ids: 1 is renamed, 2 merged into 1, 3 deleted, 4 unknown until its change.
    rows = [(i, 7, 100 + i, "car", None, "old") for i in (1, 2, 3, 4)] + [(None, 7, 105, "car", None, "old")]
    spark.createDataFrame(rows, "geographical_location_oid long, video_camera_oid long, detection_oid long, "
                                "item_name string, timestamp_detected timestamp_ntz, geographical_location string"
                          ).write.parquet(f"{scratch}/store")
    loc = spark.createDataFrame([(1, "old"), (2, "old"), (3, "old")],
                                "geographical_location_oid long, geographical_location string")
    changes = spark.sql("""
        SELECT * FROM VALUES (1L, 1L, 'upsert', 'new', NULL), (2L, 2L, 'merge', NULL, 1L),
                             (3L, 3L, 'delete', NULL, NULL), (4L, 4L, 'upsert', NULL, NULL)
        AS t (change_id, geographical_location_oid, change_type, geographical_location, merged_into_oid)
        """).selectExpr("*", "TIMESTAMP_NTZ '2026-01-01 00:00:00' AS changed_at")
    for _ in range(2):
        master.refresh_names(f"{scratch}/store", master.current_names(loc, changes))
        stored = spark.read.parquet(f"{scratch}/store").collect()
        assert {r["detection_oid"]: r["geographical_location"] for r in stored} == {
            101: "new", 102: "new", 103: "not found", 104: None, 105: "not found"}
