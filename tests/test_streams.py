"""Streaming jobs: final results against the batch answers, and restarts."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from sightline import columns as C
from sightline.plans import landing, master, ods, reports
from sightline.streaming import confirmations, detections, feeds, windows
from sightline.streaming.runner import table_source
from tests.compare import as_bag, assert_same, duckdb_result
from tests.conftest import data_dir

CASES = [
    (detections.stream_detections_to_ods, detections.STREAM_DETECTIONS_TO_ODS_SQL),
    (detections.stream_running_item_counts, detections.STREAM_RUNNING_ITEM_COUNTS_SQL),
    (detections.stream_top_items_report_refresh, detections.STREAM_TOP_ITEMS_REPORT_REFRESH_SQL),
    (feeds.stream_landing_ingest, feeds.STREAM_LANDING_INGEST_SQL),
    (feeds.stream_master_changes_apply, feeds.STREAM_MASTER_CHANGES_APPLY_SQL),
    (feeds.stream_late_detection_alerts, feeds.STREAM_LATE_DETECTION_ALERTS_SQL),
    (windows.stream_hourly_location_counts, windows.STREAM_HOURLY_LOCATION_COUNTS_SQL),
    (confirmations.stream_feed_confirmations, confirmations.STREAM_FEED_CONFIRMATIONS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_ends_at_the_batch_answer(spark, job, sql, sf):
    tables_dir = data_dir(sf)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def split_table(tables_dir, name, parts, target, reverse=False):
    """Write ``name`` as several files, to land one after another."""
    table = pq.read_table(f"{tables_dir}/{name}.parquet")
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def land_in_two_runs(spark, name, start, tables_dir, reverse=False):
    """Land half the files, run to the end, land the rest, restart and run again."""
    staging = tempfile.mkdtemp(prefix="sightline-staging-")
    source = tempfile.mkdtemp(prefix="sightline-source-")
    out = tempfile.mkdtemp(prefix="sightline-out-")
    paths = split_table(tables_dir, name, 4, staging, reverse)
    for p in paths[:2]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    start(source, out).awaitTermination()
    for p in paths[2:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    query = start(source, out)
    query.awaitTermination()
    assert query.exception() is None
    return out


@pytest.mark.parametrize("reverse", [False, True])
def test_store_survives_a_restart(spark, reverse):
    tables_dir = data_dir("odd")
    loc = spark.read.parquet(f"{tables_dir}/geo_locations.parquet")
    out = land_in_two_runs(
        spark, "camera_detections",
        lambda src, o: detections.start_detections_to_store(spark, src, loc, o,
                                                            max_files_per_trigger=1),
        tables_dir, reverse)
    want = as_bag(duckdb_result(ods.CLEAN_ODS_SQL, tables_dir)[1])
    assert as_bag(detections.read_store(spark, out).collect()) == want
    assert as_bag(spark.read.parquet(f"{out}/store").drop("epoch").collect()) == want


@pytest.mark.parametrize("reverse", [False, True])
def test_counts_and_report_survive_a_restart(spark, reverse):
    tables_dir = data_dir("odd")
    loc = spark.read.parquet(f"{tables_dir}/geo_locations.parquet")
    out = land_in_two_runs(
        spark, "camera_detections",
        lambda src, o: detections.start_running_counts(
            spark, src, loc, o, report_path=f"{o}/report", max_files_per_trigger=1),
        tables_dir, reverse)
    assert as_bag(detections.ranked_from_counts(spark, out).collect()) == \
        as_bag(duckdb_result(reports.RANKED_LOCATION_ITEMS_SQL, tables_dir)[1])
    assert as_bag(spark.read.parquet(f"{out}/report").collect()) == \
        as_bag(duckdb_result(reports.TOP_ITEMS_REPORT_SQL, tables_dir)[1])


def test_replayed_count_batch_leaves_counts_unchanged(spark, scratch):
    loc = spark.createDataFrame([(1, "A"), (2, "B")], "geographical_location_oid long, "
                                                      "geographical_location string")
    schema = ("geographical_location_oid long, video_camera_oid long, detection_oid long, "
              "item_name string, timestamp_detected timestamp_ntz, rows_seen long")
    sink = detections.DetectionBatches(loc, scratch, counts=True)
    t = dt.datetime(2026, 1, 1)
    # Batch 0 names three ids; batch 1 brings an earlier row for id 11, moving it
    # from (A, car) to (B, car), and touches id 12 without changing it.
    first = spark.createDataFrame([(1, 5, 10, "car", t, 1), (2, 5, 11, "bus", t, 1),
                                   (9, 5, 12, "car", t, 1)], schema)
    second = spark.createDataFrame([(2, 5, 11, "car", t - dt.timedelta(hours=1), 2),
                                    (9, 5, 12, "car", t, 2)], schema)
    sink(first, 0)
    sink(second, 1)
    once = as_bag(detections.ranked_from_counts(spark, scratch).collect())
    sink(second, 1)
    assert as_bag(detections.ranked_from_counts(spark, scratch).collect()) == once
    assert once == as_bag([("A", "car", 1, 1), ("B", "car", 1, 2), ("not found", "car", 1, 3)])


@pytest.mark.parametrize("reverse", [False, True])
def test_landing_stream_is_exactly_once_across_restarts(spark, reverse):
    tables_dir = data_dir("odd")
    out = land_in_two_runs(
        spark, "detection_landing",
        lambda src, o: feeds.start_landing_ingest(spark, src, o, max_files_per_trigger=1),
        tables_dir, reverse)
    assert as_bag(feeds.ingested(spark, out).collect()) == \
        as_bag(duckdb_result(landing.LANDING_INGEST_DETECTIONS_SQL, tables_dir)[1])
    assert as_bag(feeds.quarantined(spark, out).collect()) == \
        as_bag(duckdb_result(landing.LANDING_QUARANTINE_SQL, tables_dir)[1])


@pytest.mark.parametrize("reverse", [False, True])
def test_late_alerts_use_the_first_copy_across_restarts(spark, reverse):
    tables_dir = data_dir("odd")
    out = land_in_two_runs(
        spark, "detection_landing",
        lambda src, o: feeds.start_late_alerts(spark, src, o, max_files_per_trigger=1),
        tables_dir, reverse)
    assert as_bag(feeds.alerts(spark, out).collect()) == \
        as_bag(duckdb_result(feeds.STREAM_LATE_DETECTION_ALERTS_SQL, tables_dir)[1])


@pytest.mark.parametrize("reverse", [False, True])
def test_change_feed_stream_ignores_order_and_redelivery(spark, reverse):
    tables_dir = data_dir("odd")
    loc = spark.read.parquet(f"{tables_dir}/geo_locations.parquet")
    out = land_in_two_runs(
        spark, "location_changes",
        lambda src, o: feeds.start_master_changes(spark, src, loc, o, max_files_per_trigger=1),
        tables_dir, reverse)
    assert as_bag(feeds.current_master(spark, out).collect()) == \
        as_bag(duckdb_result(master.MASTER_UPSERT_FROM_CHANGES_SQL, tables_dir)[1])


def test_hourly_windows_count_late_rows_across_restarts(spark):
    tables_dir = data_dir("odd")
    out = land_in_two_runs(
        spark, "camera_detections",
        lambda src, o: windows.start_hourly_counts(spark, src, o, max_files_per_trigger=1),
        tables_dir, reverse=True)
    assert as_bag(windows.hourly_windows(spark, out).collect()) == \
        as_bag(duckdb_result(windows.STREAM_HOURLY_LOCATION_COUNTS_SQL, tables_dir)[1])


def test_compacted_log_reads_the_same(spark, scratch):
    from sightline.streaming import changelog
    log, folded = f"{scratch}/log", f"{scratch}/folded"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    second = spark.createDataFrame([(2, "c"), (3, "d")], "k long, v string")
    changelog.append_epoch(first, log, 0)
    changelog.append_epoch(second, log, 1)
    changelog.append_epoch(second, log, 1)
    want = [(1, "a"), (2, "c"), (3, "d")]
    assert as_bag(changelog.latest(spark, log, ["k"]).collect()) == as_bag(want)
    changelog.compact(spark, log, ["k"], folded)
    assert as_bag(changelog.latest(spark, folded, ["k"]).collect()) == as_bag(want)
    assert {r[0] for r in spark.read.parquet(folded).select("epoch").distinct().collect()} == {-1, 1}
    # A stream that stopped before committing replays its newest batch.
    changelog.append_epoch(second, folded, 1)
    assert as_bag(changelog.latest(spark, folded, ["k"]).collect()) == as_bag(want)


LINE = ("source_file string, line_no int, received_at timestamp_ntz, geographical_location_oid string, "
        "video_camera_oid string, detection_oid string, item_name string, timestamp_detected string, "
        "confidence string, verified string")


def feed_line(number, received, detected, detection="1"):
    """A line of the raw feed, made up for these tests."""
    return ("f", number, received, "1", "2", detection, "car", detected, "0.5", "true")


def run_on_deliveries(spark, scratch, start, deliveries):
    """Deliver files one by one, with a restart of the stream after each."""
    for i, lines in enumerate(deliveries):
        spark.createDataFrame(lines, LINE).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        start(f"{scratch}/in", f"{scratch}/out").awaitTermination()
    return f"{scratch}/out"


def test_landing_stream_writes_detections_and_quarantine(spark, scratch):
    early, late = dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 3)
    good, bad = "2026-01-01 00:00:00", "yesterday"
    out = run_on_deliveries(spark, scratch, lambda i, o: feeds.start_landing_ingest(spark, i, o), [
        [feed_line(1, late, good), feed_line(2, late, bad), feed_line(3, late, good)],
        # An earlier copy of line 3 arrives late and is the one that counts.
        [feed_line(3, early, bad), feed_line(1, dt.datetime(2026, 1, 4), good)]])
    assert [r["line_no"] for r in feeds.ingested(spark, out).collect()] == [1]
    assert {(r["line_no"], r["reason"]) for r in feeds.quarantined(spark, out).collect()} == \
        {(2, "timestamp_detected"), (3, "timestamp_detected")}
    # The stored tables themselves hold each line once.
    assert [r["line_no"] for r in spark.read.parquet(f"{out}/detections").collect()] == [1]
    assert sorted(r["line_no"] for r in spark.read.parquet(f"{out}/quarantine").collect()) == [2, 3]
    assert "reason" in spark.read.parquet(f"{out}/quarantine").columns
    assert dict(spark.read.parquet(f"{out}/detections").dtypes)["detection_oid"] == "bigint"


def test_alert_table_holds_each_alert_once(spark, scratch):
    day = [dt.datetime(2026, 1, d) for d in range(1, 9)]
    out = run_on_deliveries(spark, scratch, lambda i, o: feeds.start_late_alerts(spark, i, o), [
        [feed_line(1, day[5], "2026-01-01 00:00:00"), feed_line(2, day[5], "2026-01-05 12:00:00"),
         feed_line(3, day[5], "2026-01-01 00:00:00")],
        # Line 1 again; and line 3 turns out to have been received in time.
        [feed_line(1, day[7], "2026-01-01 00:00:00"), feed_line(3, day[0], "2026-01-01 00:00:00")]])
    assert sorted(r["line_no"] for r in spark.read.parquet(f"{out}/alerts").collect()) == [1, 3]
    assert [(r["line_no"], r["lag_seconds"]) for r in feeds.alerts(spark, out).collect()] == [(1, 5 * 86400)]


def test_two_count_snapshots_are_kept(spark, scratch):
    loc = spark.createDataFrame([(1, "A")], "geographical_location_oid long, geographical_location string")
    sink = detections.DetectionBatches(loc, scratch, counts=True)
    for epoch in range(4):
        sink(spark.createDataFrame([(1, 5, epoch, "car", dt.datetime(2026, 1, 1), 1)],
                                   "geographical_location_oid long, video_camera_oid long, detection_oid long, "
                                   "item_name string, timestamp_detected timestamp_ntz, rows_seen long"), epoch)
    kept = spark.read.parquet(f"{scratch}/counts/snapshots").select("epoch", "count").collect()
    assert as_bag(kept) == as_bag([(2, 3), (3, 4)])


def test_work_folders_are_removed_on_request(spark, scratch):
    from sightline import session
    path = session.work_dir(spark, "kept-until-removed")
    spark.range(3).write.parquet(path)
    mine, session._made[:] = session._made[:], [path]    # other tests may still read theirs
    assert session.remove_work_dirs(spark) == 1
    session._made[:] = [p for p in mine if p != path]
    assert not os.path.exists(path.removeprefix("file:"))


@pytest.fixture(scope="module")
def part_file_tables(spark):
    """The tables with every stream source stored as a folder of part files."""
    tables_dir, out = data_dir("odd"), tempfile.mkdtemp(prefix="sightline-parts-")
    for name in ("camera_detections", "detection_landing", "location_changes", "geo_locations"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_streams_read_tables_of_part_files(spark, part_file_tables, job, sql):
    assert as_bag(job(spark, part_file_tables).collect()) == as_bag(duckdb_result(sql, data_dir("odd"))[1])


def test_report_stream_starts_with_an_empty_batch(spark, scratch):
    loc = spark.createDataFrame([(1, "A")], "geographical_location_oid long, geographical_location string")
    sink = detections.DetectionBatches(loc, scratch, report_path=f"{scratch}/report")
    sink(spark.createDataFrame([], "geographical_location_oid long, video_camera_oid long, "
                                   "detection_oid long, item_name string, "
                                   "timestamp_detected timestamp_ntz, rows_seen long"), 0)
    assert spark.read.parquet(f"{scratch}/report").count() == 0


def test_confirmations_keep_their_state_on_disk(spark, scratch):
    at = dt.datetime(2026, 1, 1)
    spark.createDataFrame([feed_line(1, at, "2026-01-01 00:00:00")], LINE).write.parquet(f"{scratch}/feed")
    spark.createDataFrame([(1, 2, 7, "car", at)], C.DETECTION_SCHEMA).write.parquet(f"{scratch}/seen")
    for query in confirmations.start_confirmations(spark, f"{scratch}/feed", f"{scratch}/seen", f"{scratch}/out"):
        query.awaitTermination()
        assert query.exception() is None
    assert [r["confirmations"] for r in confirmations.confirmed_lines(spark, f"{scratch}/out").collect()] == [1]
    for checkpoint in ("checkpoint", "feed/checkpoint"):
        with open(f"{scratch}/out/{checkpoint}/offsets/0") as offsets:
            assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
