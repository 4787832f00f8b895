"""Jobs whose results are checked by bounds, round trips or brute force."""

import glob
import random
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sightline.operators.medians import medians
from sightline.plans import ods, quality, store
from tests.compare import as_bag, duckdb_result
from tests.conftest import data_dir

SF = "sf0.01"


def exact(sql, sf=SF):
    return duckdb_result(sql, data_dir(sf))[1]


def exact_active_cameras(tables_dir):
    rows = duckdb_result("""
        WITH d AS (SELECT DISTINCT CAST(timestamp_detected AS DATE) AS day, video_camera_oid AS cam
                   FROM camera_detections WHERE timestamp_detected IS NOT NULL AND video_camera_oid IS NOT NULL)
        SELECT a.day, count(DISTINCT CASE WHEN b.day > a.day - 7 THEN b.cam END), count(DISTINCT b.cam)
        FROM (SELECT DISTINCT day FROM d) a JOIN d b ON b.day BETWEEN a.day - 27 AND a.day GROUP BY 1""", tables_dir)[1]
    return {r[0]: r[1:] for r in rows}


@pytest.mark.parametrize("step", [0.001, 0.3, 1e9])
def test_medians_are_exact_for_groups_of_any_size(spark, step):
    rng = random.Random(3)
    groups = {g: [round(rng.choice([rng.random(), 0.5, -rng.random() * 1e20]), 3) for _ in range(n)]
              for g, n in (("hot", 900), ("two", 2), ("one", 1), (None, 31), ("even", 40))}
    counts = Counter((g, v) for g, values in groups.items() for v in values)
    # Some values come in two rows.
    rows = [(g, v, k) for (g, v), n in counts.items() for k in ([n - 1, 1] if n > 1 else [n])]
    df = spark.createDataFrame(rows, "g string, v double, n long")
    got = {r["g"]: r["median"] for r in medians(df, "g", "v", "n", step).collect()}
    assert got == {g: pytest.approx(statistics.median(values)) for g, values in groups.items()}


def _normalize(text, fold):
    return " ".join(fold(unicodedata.normalize("NFKC", text)).split())


@pytest.mark.parametrize("sf", [SF, "odd", "sf0.1"])
def test_location_name_clusters_match_brute_force(spark, sf):
    names = exact(ods.LOCATIONS_DEDUPLICATED_SQL, sf)
    groups = defaultdict(lambda: (set(), []))
    for oid, name in names:
        if name is not None:
            variants, ids = groups[_normalize(name, str.casefold)]
            variants.add(name)
            ids.append(oid)
    want = {k: (sorted(v), sorted(i)) for k, (v, i) in groups.items() if len(v) >= 2}
    got = {r[0]: (list(r[1]), list(r[2]))
           for r in quality.location_name_normalized_clusters(spark, data_dir(sf)).collect()}
    assert got == want


@pytest.mark.parametrize("sf", [SF, "odd"])
def test_item_name_normalized_counts_match_brute_force(spark, sf):
    rows = exact(ods.DETECTIONS_DEDUPLICATED_SQL, sf)
    counts, variants = Counter(), defaultdict(set)
    for r in rows:
        item = r[3]
        key = None if item is None else _normalize(item, str.lower)
        counts[key] += 1
        if item is not None:
            variants[key].add(item)
    got = {r[0]: (r[1], list(r[2])) for r in
           quality.item_name_normalized_counts(spark, data_dir(sf)).collect()}
    assert got == {k: (n, sorted(variants[k])) for k, n in counts.items()}


def test_export_by_day_round_trip(spark):
    tables_dir = data_dir(SF)
    got = store.export_ods_by_day(spark, tables_dir)
    assert got.columns == store.EXPORT_COLUMNS
    want = [r + (None if r[4] is None else r[4].date(),) for r in exact(ods.CLEAN_ODS_SQL)]
    assert as_bag(got.collect()) == as_bag(want)


def test_export_by_day_replaces_only_days_present(spark, scratch):
    tables_dir = data_dir(SF)
    path = f"{scratch}/by_day"
    full = ods.clean_ods(spark, tables_dir)
    store.export_by_day(full, path)
    one_day = full.where(F.to_date("timestamp_detected") == F.lit("2026-02-01").cast("date"))
    store.export_by_day(one_day, path)
    store.export_by_day(one_day, path)
    assert as_bag(store.read_export(spark, path).drop("day").collect()) == as_bag(full.collect())


def test_incremental_merge_equals_full_rebuild(spark):
    got = store.incremental_ods_merge(spark, data_dir(SF))
    assert as_bag(got.collect()) == as_bag(exact(ods.CLEAN_ODS_SQL))


def test_reapplying_a_batch_changes_nothing(spark, scratch):
    tables_dir = data_dir("odd")
    path = f"{scratch}/store"
    master = spark.read.parquet(f"{tables_dir}/geo_locations.parquet")
    det = spark.read.parquet(f"{tables_dir}/camera_detections.parquet")
    first, second = det.randomSplit([0.5, 0.5], seed=1)
    store.merge_batch(path, ods.build_ods(master, first), 0)
    batch = ods.build_ods(master, second)
    store.merge_batch(path, batch, 1)
    once = as_bag(store.read_store(spark, path).collect())
    files = sorted(p for p in glob.glob(f"{path}/**/*.parquet", recursive=True))
    store.merge_batch(path, batch, 1)
    assert as_bag(store.read_store(spark, path).collect()) == once
    assert len(glob.glob(f"{path}/**/*.parquet", recursive=True)) == len(files)
    assert once == as_bag(exact(ods.CLEAN_ODS_SQL, "odd"))
    store.compact_store(spark, path, f"{scratch}/compact")
    assert as_bag(store.read_store(spark, f"{scratch}/compact").collect()) == once


def test_salted_repartition_keeps_rows_and_spreads_the_hot_key(spark):
    tables_dir = data_dir(SF)
    raw = spark.read.parquet(f"{tables_dir}/camera_detections.parquet")
    out = store.salted_repartition_detections(spark, tables_dir, num_partitions=8)
    assert out.columns == raw.columns and out.schema == raw.schema
    assert as_bag(out.collect()) == as_bag(raw.collect())
    hot = raw.groupBy("geographical_location_oid").count().orderBy(F.desc("count")).first()[0]
    placed = out.select("*", F.spark_partition_id().alias("p"))
    parts = placed.where(F.col("geographical_location_oid") == hot).select("p").distinct().count()
    assert parts > 1
    again = store.salted_repartition_detections(spark, tables_dir, num_partitions=8).select(
        "*", F.spark_partition_id().alias("p"))
    assert as_bag(placed.collect()) == as_bag(again.collect())


def test_normalization_folds_unicode_case_and_spaces(spark):
    from sightline.functions.text import normalized
    # Made-up names: composed and decomposed accents, a ligature, a sharp s,
    # a no-break space, tabs and padding.
    names = ["Caf\u00e9 Nord", "Cafe\u0301 Nord", "\ufb01eld  Gate", "FIELD gate",
             "Stra\u00dfe\u00a0West", "  strasse west\t", None, ""]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    folded = [r[0] for r in df.select(normalized("name", True)).collect()]
    lowered = [r[0] for r in df.select(normalized("name", False)).collect()]
    assert folded == ["caf\u00e9 nord", "caf\u00e9 nord", "field gate", "field gate",
                      "strasse west", "strasse west", None, ""]
    assert lowered[4] == "stra\u00dfe west" and lowered[5] == "strasse west"
