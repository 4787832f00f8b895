"""Reading, writing and spreading tables: what must raise, and what must survive a replay."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sightline import columns as C
from sightline.operators.skew import salted_repartition
from sightline.plans import reports, store
from sightline.sources.keyed import read_keyed, upsert
from sightline.sources.parquet import read_if_written
from tests.compare import as_bag
from tests.conftest import data_dir


def test_swapped_inputs_raise_and_leave_the_report(spark, scratch):
    master, det = (f"{data_dir('odd')}/{n}.parquet" for n in ("geo_locations", "camera_detections"))
    reports.run_report(spark, master, det, f"{scratch}/report")
    before = as_bag(spark.read.parquet(f"{scratch}/report").collect())
    with pytest.raises(ValueError, match="declared columns"):
        reports.run_report(spark, det, master, f"{scratch}/report")
    assert as_bag(spark.read.parquet(f"{scratch}/report").collect()) == before and sum(before.values()) == 10


def test_only_a_missing_table_counts_as_unwritten(spark, scratch):
    assert read_if_written(spark, f"{scratch}/nothing") is None
    spark.range(1).write.parquet(f"{scratch}/some")
    assert read_if_written(spark, f"{scratch}/some").count() == 1


def test_folded_store_survives_a_replayed_batch(spark, scratch):
    t = dt.datetime(2026, 1, 1)
    schema = ", ".join(f"{c} {'timestamp_ntz' if c == C.DETECTED_AT else 'string' if c in (C.ITEM, C.LOCATION_NAME) else 'long'}"
                       for c in C.ODS_COLUMNS)

    def batch(ids):
        values = {C.DETECTED_AT: t, C.ITEM: "car", C.LOCATION_NAME: "A"}
        return spark.createDataFrame([tuple(i if c == C.DETECTION_ID else values.get(c, 1) for c in C.ODS_COLUMNS)
                                      for i in ids], schema)

    store.merge_batch(f"{scratch}/store", batch([1, 2]), 0)
    store.merge_batch(f"{scratch}/store", batch([2, 3]), 1)
    assert sorted(r[C.DETECTION_ID] for r in spark.read.parquet(f"{scratch}/store").collect()) == [1, 2, 3]
    store.compact_store(spark, f"{scratch}/store", f"{scratch}/folded")
    store.merge_batch(f"{scratch}/folded", batch([2, 3]), 1)
    assert sorted(r[C.DETECTION_ID] for r in store.read_store(spark, f"{scratch}/folded").collect()) == [1, 2, 3]


@pytest.mark.parametrize("partitions", [2, 3, 8, 200])
def test_every_key_is_spread_over_as_many_partitions_as_it_has_salts(spark, partitions):
    rows = spark.range(6000).select((F.col("id") % 4).alias("k"), "id")
    spread = salted_repartition(rows, "k", buckets=10, num_partitions=partitions)
    assert spread.rdd.getNumPartitions() == partitions and spread.columns == ["k", "id"]
    placed = spread.select("k", F.spark_partition_id().alias("part"))
    used = placed.groupBy("k").agg(F.count_distinct("part").alias("n")).collect()
    assert all(r.n == min(10, partitions) for r in used)


def test_keyed_table_holds_each_key_once(spark, scratch):
    def put(batch, rows, gone=()):
        upsert(spark.createDataFrame(rows, "k long, v string"), f"{scratch}/t", "k", batch,
               gone=spark.createDataFrame([(k,) for k in gone], "k long"))
        return {r["k"]: r["v"] for r in spark.read.parquet(f"{scratch}/t").collect()}, spark.read.parquet(
            f"{scratch}/t").count()

    assert put(0, [(1, "a"), (2, None)]) == ({1: "a", 2: None}, 2)
    assert put(1, [(3, "c")]) == ({1: "a", 2: None, 3: "c"}, 3)
    # Key 2 is stored already, key 3 was the only row of its batch.
    assert put(2, [(2, None), (3, "d"), (4, "e")]) == ({1: "a", 2: None, 3: "d", 4: "e"}, 4)
    assert put(2, [(2, None), (3, "d"), (4, "e")]) == ({1: "a", 2: None, 3: "d", 4: "e"}, 4)
    assert put(3, [], gone=[1, 2, 9]) == ({3: "d", 4: "e"}, 2)
    assert put(4, [(1, "z")], gone=[3, 4]) == ({1: "z"}, 1)
    assert read_keyed(spark, f"{scratch}/none", spark.range(1).schema).count() == 0
