"""Operators on small tables built here, including awkward rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sightline.functions.parsing import coerce, coerce_column
from sightline.operators.dedupe import deduplicate, duplicate_exceptions, flag_counts, flag_duplicates
from sightline.operators.graph import connected_components, follow_pointers
from sightline.operators.lookup import lookup_join
from sightline.operators.ranking import add_rank, rank_order, top_n
from sightline.operators.relational import count_by, filter_equals, keep_columns
from sightline.operators.sequences import gaps, sessions, with_previous
from sightline.operators.sizes import ROWS_PER_TASK
from sightline.operators.skew import salted_repartition
from sightline.plans.ods import build_ods, flag_detections, flag_locations
from sightline.plans.reports import top_report
from tests.compare import as_bag

LOC = "geographical_location_oid long, geographical_location string"
DET = ("geographical_location_oid long, video_camera_oid long, detection_oid long, "
       "item_name string, timestamp_detected long")

# The hand-worked example: the last value of each row is the expected flag.
GOLDEN_LOCATIONS = [
    (1, "Harbour", "Y"), (1, "Harbour", "X"), (2, "Old Town", "Y"), (2, "Airport", "N"),
    (3, "Park", "Y"), (3, "Mall", "X"), (3, "Mall", "X"), (4, "Harbour", "Y"),
]
GOLDEN_DETECTIONS = [
    (1, 10, 100, "car", 1000, "Y"), (1, 10, 100, "car", 1000, "X"), (1, 11, 101, "bus", 1005, "N"),
    (1, 10, 101, "car", 1001, "Y"), (4, 40, 102, "car", 1002, "Y"), (2, 20, 103, "bike", 1003, "Y"),
    (2, 20, 104, "bike", 1004, "Y"), (3, 30, 105, "van", 1006, "Y"), (3, 30, 105, "bus", 1007, "X"),
    (3, 30, 105, "bus", 1007, "X"),
]


def golden(spark):
    loc = spark.createDataFrame([r[:-1] for r in GOLDEN_LOCATIONS], LOC)
    det = spark.createDataFrame([r[:-1] for r in GOLDEN_DETECTIONS], DET)
    return loc, det


def test_golden_flags(spark):
    loc, det = golden(spark)
    assert as_bag(flag_locations(loc).collect()) == as_bag(GOLDEN_LOCATIONS)
    assert as_bag(flag_detections(det).collect()) == as_bag(GOLDEN_DETECTIONS)


@pytest.mark.parametrize("n", [3, 10])
def test_golden_report(spark, n):
    loc, det = golden(spark)
    report = top_report(build_ods(loc, det), n)
    assert report.collect() == [("Harbour", "car", 1), ("Old Town", "bike", 2), ("Park", "van", 3)]
    assert report.schema["rank"].dataType == T.IntegerType()


def test_names_with_commas_and_empty_names_are_kept(spark):
    loc = spark.createDataFrame([(1, "Park, East"), (2, ""), (3, "Park"), (3, None)], LOC)
    assert as_bag(deduplicate(loc, ["geographical_location_oid"], keep="last").collect()) == \
        as_bag([(1, "Park, East"), (2, ""), (3, "Park")])


def test_greatest_master_row_wins_whatever_the_file_order(spark):
    loc = spark.createDataFrame([(1, "Zoo"), (1, "Airport")], LOC)
    assert deduplicate(loc, ["geographical_location_oid"], keep="last").collect() == [(1, "Zoo")]


def test_earliest_detection_wins_by_typed_order_then_item(spark):
    det = spark.createDataFrame([(1, 1, 7, "car", 1000), (1, 1, 7, "car", 999),
                                 (1, 1, 8, "car", 5), (1, 1, 8, "bus", 5)], DET)
    got = deduplicate(det, ["detection_oid"], order_by=["timestamp_detected"])
    assert as_bag(got.collect()) == as_bag([(1, 1, 7, "car", 999), (1, 1, 8, "bus", 5)])


def test_twins_of_losers_are_x_and_lone_losers_are_n(spark):
    rows = [(1, "A"), (1, "A"), (1, "B"), (1, "B"), (1, "C")]
    df = spark.createDataFrame(rows, "k long, v string")
    got = flag_duplicates(df, ["k"], order_by=["v"], keep="first").collect()
    assert Counter(got) == Counter([(1, "A", "Y"), (1, "A", "X"), (1, "B", "X"), (1, "B", "X"),
                                    (1, "C", "N")])


def test_null_values_never_win_and_null_keys_form_a_group(spark):
    det = spark.createDataFrame([(None, None, 1, None, None), (None, 3, 1, "car", 4),
                                 (2, 3, None, "bus", 1), (2, 3, None, "bus", 1)], DET)
    got = Counter(flag_detections(det).collect())
    assert got == Counter([(None, None, 1, None, None, "N"), (None, 3, 1, "car", 4, "Y"),
                           (2, 3, None, "bus", 1, "Y"), (2, 3, None, "bus", 1, "X")])


def test_join_keeps_misses_null_keys_and_never_fans_out(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (9, "c")], "k long, x string")
    right = spark.createDataFrame([(1, "one"), (1, "uno"), (None, "nothing"), (5, None)],
                                  "k long, name string")
    got = lookup_join(left, right, "k", "k", label_cols=["name"])
    assert got.columns == ["k", "x", "k_joined", "name"]
    assert as_bag(got.collect()) == as_bag([(1, "a", 1, "uno"), (None, "b", None, "nothing"),
                                            (9, "c", None, "not found")])


def test_matched_null_label_stays_null(spark):
    left = spark.createDataFrame([(5, "a")], "k long, x string")
    right = spark.createDataFrame([(5, None)], "k long, name string")
    assert lookup_join(left, right, "k", "k", label_cols=["name"]).collect() == [(5, "a", 5, None)]


def test_join_fails_at_call_time_on_bad_names(spark):
    left = spark.createDataFrame([(1, 2)], "k long, k_joined long")
    right = spark.createDataFrame([(1, "x")], "k long, name string")
    with pytest.raises(ValueError):
        lookup_join(left, right, "kk", "k")
    with pytest.raises(ValueError):
        lookup_join(left, right, "k", "k")


def test_join_broadcast_only_within_budget(spark):
    left = spark.createDataFrame([(1, "a")], "k long, x string")
    right = spark.createDataFrame([(1, "one")], "k long, name string")
    small = lookup_join(left, right, "k", "k", right_unique=True)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = lookup_join(left, right, "k", "k", right_unique=True)
        assert "BroadcastHashJoin" not in large._jdf.queryExecution().executedPlan().toString()
        assert large.collect() == small.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_counts_rank_numerically_with_name_tie_breaks(spark):
    rows = [("a", 1)] * 9 + [("b", 1)] * 100 + [("c", 1)] * 10 + [("d", 1)] * 10
    df = spark.createDataFrame(rows, "g string, one int")
    got = top_report(df, 10, ["g"], keep_count=True).collect()
    assert got == [("b", 100, 1), ("c", 10, 2), ("d", 10, 3), ("a", 9, 4)]
    bottom = top_report(df, 10, ["g"], ascending=True).collect()
    assert bottom == [("a", 1), ("c", 2), ("d", 3), ("b", 4)]


@pytest.mark.parametrize("n,rows", [(0, 0), (-1, 0), (99, 3)])
def test_top_n_limits(spark, n, rows):
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "g string")
    assert top_n(count_by(df, ["g"]), rank_order(count_by(df, ["g"]), "count", False, ["g"]),
                 n).count() == rows


def test_add_rank_is_distributed_and_exact(spark):
    # Without coalescing, tiny test data keeps the partitions a large table would get.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(7)
        ranked = add_rank(df, [F.col("v").desc()])
        assert sorted((r.v, r.rank) for r in ranked.collect()) == \
            [(v, 5000 - v) for v in range(5000)]
        # Only the offsets table (one row per partition) meets in one place; the
        # ranked rows stay spread over the sorted partitions.
        spread = ranked.select(F.spark_partition_id().alias("p")).distinct().count()
        assert spread > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_default_coercion_grammar(spark):
    df = spark.createDataFrame([("+7",), ("1.5",), ("abc",), ("2147483648",), (None,), (" 12 ",),
                                ("TRUE",), ("yes",), ("1",)], "raw string")
    got = df.select(coerce_column("raw", T.IntegerType()).alias("i"),
                    coerce_column("raw", T.BooleanType()).alias("b")).collect()
    assert [r.i for r in got] == [7, 0, 0, 0, 0, 0, 0, 0, 1]
    assert [r.b for r in got] == [False, False, False, False, False, False, True, False, False]


def test_coerce_matches_by_name_and_orders_by_schema(spark):
    df = spark.createDataFrame([("x", "2.5", "9223372036854775808")], "s string, d string, n string")
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("d", T.DoubleType()),
                           T.StructField("s", T.StringType())])
    assert coerce(df, schema).collect() == [(0, 2.5, "x")]


def test_filter_projection_and_exceptions(spark):
    df = spark.createDataFrame([(1, "Y"), (2, "N"), (3, "X"), (4, None)], "k long, valid_flag string")
    assert [r.k for r in filter_equals(df, "valid_flag", "Y").collect()] == [1]
    assert [r.k for r in filter_equals(df, "valid_flag", None).collect()] == [4]
    assert sorted(r.k for r in duplicate_exceptions(df).collect()) == [2, 3]
    assert keep_columns(df, ["valid_flag", "k"]).columns == ["valid_flag", "k"]
    with pytest.raises(ValueError):
        keep_columns(df, ["nope"])


def test_report_written_with_no_header_loss(spark, scratch):
    from sightline.sources.parquet import write_table
    df = spark.createDataFrame([("a", "x", 1), ("b", "y", 2), ("c", "z", 3)],
                               "geographical_location string, item_name string, rank int")
    write_table(df, f"{scratch}/r", single_file=True)
    assert spark.read.parquet(f"{scratch}/r").count() == 3


def test_missing_input_raises(spark, scratch):
    from sightline.sources.parquet import read_table
    with pytest.raises(AnalysisException):
        read_table(spark, f"{scratch}/absent")


def test_salted_repartition_spreads_a_hot_key(spark):
    rows = [(1, i) for i in range(3000)] + [(k, 0) for k in range(2, 50)]
    df = spark.createDataFrame(rows, "k long, v long")
    out = salted_repartition(df, ["k"], buckets=10, num_partitions=8)
    assert out.schema == df.schema
    assert as_bag(out.collect()) == as_bag(rows)
    parts = out.where("k = 1").select(F.spark_partition_id()).distinct().count()
    assert parts > 1


# --- Invariants on generated tables ------------------------------------------

def random_rows(seed, n=400, keys=40):
    rng = random.Random(seed)
    items = ["car", "Car", "bus", " bus", None, "van"]
    rows = []
    for _ in range(n):
        row = (rng.choice([1, 2, 3, None]), rng.choice([10, 11, None]), rng.randrange(keys),
               rng.choice(items), rng.choice([None, 1, 2, 3, 3]))
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(row)
    return rows


def brute_force_flags(rows):
    """Flags by the definition: NULLs last, first row wins, twins are X."""
    def key(r):
        return tuple((v is None, v) for v in (r[4], r[0], r[1], r[3]))
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append(r)
    out = []
    for group in groups.values():
        group = sorted(group, key=key)
        counts = Counter(group)
        out.append(group[0] + ("Y",))
        for r in group[1:]:
            out.append(r + ("X" if counts[r] > 1 else "N",))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("max_key_rows", [2_000_000, 100, None])
def test_flags_match_the_definition_and_keep_every_row(spark, seed, max_key_rows):
    # One key gets 150 extra rows, so a budget of 100 rows makes it hot while
    # the other keys stay on the window path; None sends all keys to aggregation.
    rows = random_rows(seed) + [(r[0], r[1], 7, r[3], r[4]) for r in random_rows(seed + 10, 150)]
    det = spark.createDataFrame(rows, DET)
    flagged = flag_duplicates(det, ["detection_oid"], ["timestamp_detected"],
                              max_key_rows=max_key_rows)
    assert as_bag(flagged.collect()) == as_bag(brute_force_flags(rows))
    # Input order and partitioning do not matter.
    again = flag_duplicates(det.repartition(5, "item_name").orderBy(F.rand(seed)),
                            ["detection_oid"], ["timestamp_detected"], max_key_rows=max_key_rows)
    assert as_bag(again.collect()) == as_bag(flagged.collect())
    winners = deduplicate(det, ["detection_oid"], order_by=["timestamp_detected"])
    assert as_bag(winners.collect()) == as_bag(
        r[:-1] for r in flagged.collect() if r[-1] == "Y")
    assert as_bag(deduplicate(winners, ["detection_oid"], order_by=["timestamp_detected"])
                  .collect()) == as_bag(winners.collect())
    counts = {r[0]: (r[1], r[2]) for r in flag_counts(
        det, ["detection_oid"], ["timestamp_detected"], max_key_rows=max_key_rows).collect()}
    by_flag = Counter(r[-1] for r in flagged.collect())
    keys_by_flag = defaultdict(set)
    for r in flagged.collect():
        keys_by_flag[r[-1]].add(r[2])
    assert counts == {f: (by_flag[f], len(keys_by_flag[f])) for f in by_flag}


def test_hot_keys_are_found_by_sampling(spark):
    from sightline.operators.dedupe import hot_keys
    rows = [(1, i) for i in range(5000)] + [(k, 0) for k in range(2, 2000)]
    df = spark.createDataFrame(rows, "k long, v long")
    hot = hot_keys(df, ["k"], max_key_rows=1000)
    assert [r.k for r in hot.collect()] == [1]
    assert hot_keys(df, ["k"], max_key_rows=100_000) is None


def test_copies_beyond_one_slice_are_expanded_exactly(spark, monkeypatch):
    from sightline.operators import dedupe
    monkeypatch.setattr(dedupe, "COPIES_PER_SLICE", 7)
    rows = [(1, "a")] * 30 + [(1, "b")] * 3 + [(2, "c")]
    df = spark.createDataFrame(rows, "k long, v string")
    got = Counter(dedupe.flag_duplicates(df, ["k"], keep="first", max_key_rows=None).collect())
    assert got == Counter({(1, "a", "Y"): 1, (1, "a", "X"): 29, (1, "b", "X"): 3, (2, "c", "Y"): 1})


def test_ods_invariants(spark):
    rows = random_rows(9)
    det = spark.createDataFrame(rows, DET)
    loc = spark.createDataFrame([(1, "A"), (1, "B"), (2, None), (None, "nullname")], LOC)
    ods = build_ods(loc, det)
    distinct_ids = len({r[2] for r in rows})
    assert ods.count() == distinct_ids
    counts = count_by(ods, ["geographical_location", "item_name"])
    assert counts.agg(F.sum("count")).first()[0] == distinct_ids
    names = {r.geographical_location_oid: r.geographical_location for r in ods.collect()}
    ids = {r[0] for r in rows}
    assert {i: names[i] for i in (1, 3, None) if i in names} == \
        {i: n for i, n in ((1, "B"), (3, "not found"), (None, "nullname")) if i in names}
    assert set(names) <= ids


# --- Ordered sequences against brute force ------------------------------------

def timed_rows(seed, cameras=3, n=300):
    rng = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(n):
        cam = 1 if rng.random() < 0.5 else rng.randrange(2, cameras + 2)
        rows.append((cam, base + dt.timedelta(minutes=rng.randrange(0, 5000)), i,
                     rng.choice(["a", "b", None])))
    return rows


@pytest.mark.parametrize("bucket", [60, 600, 3600, 86400])
def test_previous_row_across_buckets(spark, bucket):
    rows = timed_rows(5)
    df = spark.createDataFrame(rows, "cam long, ts timestamp_ntz, id long, item string")
    got = with_previous(df, ["cam"], ["ts", "id"], ["item"], bucket_seconds=bucket)
    want = []
    for cam in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == cam), key=lambda r: (r[1], r[2]))
        for prev, cur in zip([None] + seq, seq):
            want.append((cur[2], prev is not None, prev and prev[3], prev and prev[2]))
    assert as_bag(got.select("id", "has_previous", "previous_item", "previous_id").collect()) == \
        as_bag(want)


@pytest.mark.parametrize("bucket", [60, 3600])
def test_sessions_and_gaps_across_buckets(spark, bucket):
    rows = timed_rows(6)
    df = spark.createDataFrame(rows, "cam long, ts timestamp_ntz, id long, item string")
    got_sessions = sessions(df, ["cam"], "ts", 30 * 60, bucket_seconds=bucket)
    got_gaps = gaps(df, ["cam"], "ts", 2 * 3600, bucket_seconds=bucket)
    want_s, want_g = [], []
    for cam in {r[0] for r in rows}:
        times = sorted(r[1] for r in rows if r[0] == cam)
        start, last, n = times[0], times[0], 0
        for t in times:
            if (t - last).total_seconds() > 1800:
                want_s.append((cam, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        want_s.append((cam, start, last, n))
        distinct = sorted(set(times))
        for a, b in zip(distinct, distinct[1:]):
            if (b - a).total_seconds() > 7200:
                want_g.append((cam, a, b, int((b - a).total_seconds())))
    assert as_bag(got_sessions.collect()) == as_bag(want_s)
    assert as_bag(got_gaps.collect()) == as_bag(want_g)


# --- Graph operators against brute force --------------------------------------

def walk(edges, start):
    seen, node = [start], edges[start]
    while node is not None and node in edges and node not in seen:
        seen.append(node)
        node = edges[node]
    if node is not None and node in seen:
        cycle = seen[seen.index(node):]
        return min(cycle), True
    return node, False


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_follow_pointers_matches_walking(spark, seed):
    rng = random.Random(seed)
    nodes = list(range(1, 60))
    edges = {}
    for n in rng.sample(nodes, 45):
        edges[n] = rng.choice(nodes + [None, n])
    df = spark.createDataFrame(list(edges.items()), "src long, dst long")
    got = {r.src: (r.survivor, r.in_cycle) for r in follow_pointers(df, "src", "dst").collect()}
    assert got == {n: walk(edges, n) for n in edges}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    pairs = {(rng.randrange(30), rng.randrange(100)) for _ in range(80)}
    df = spark.createDataFrame(sorted(pairs), "link long, node long")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_link = defaultdict(list)
    for link, node in pairs:
        by_link[link].append(node)
        find(node)
    for nodes in by_link.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.node: (r.component_oid, r.component_size)
           for r in connected_components(df, "node", "link").collect()}
    assert got == want


def test_store_and_report_ignore_input_order_and_partitioning(spark):
    import os
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    loc = spark.read.parquet(f"{tables_dir}/geo_locations.parquet")
    det = spark.read.parquet(f"{tables_dir}/camera_detections.parquet")
    shuffled_loc = loc.repartition(3).orderBy(F.rand(5))
    shuffled_det = det.repartition(7, "item_name").orderBy(F.rand(6))
    assert as_bag(build_ods(shuffled_loc, shuffled_det).collect()) == \
        as_bag(build_ods(loc, det).collect())
    assert top_report(build_ods(shuffled_loc, shuffled_det), 10).collect() == \
        top_report(build_ods(loc, det), 10).collect()


def test_map_columns_are_compared_by_their_entries(spark):
    from sightline.operators.dedupe import deduplicate, flag_duplicates, valid_with_duplicate_counts
    df = spark.sql("""
        SELECT * FROM VALUES (1, map('b', 'x', 'a', 'y')), (1, map('a', 'y', 'b', 'x')), (1, map('a', 'z')),
                             (2, map('a', 'y', 'b', 'x')), (2, map('a', 'y')), (3, NULL) AS t (id, m)""")
    assert {r["id"]: r["m"] for r in deduplicate(df, "id").collect()} == {
        1: {"a": "y", "b": "x"}, 2: {"a": "y"}, 3: None}
    flagged = flag_duplicates(df, "id").collect()
    assert sorted((r["id"], r["valid_flag"]) for r in flagged) == [
        (1, "N"), (1, "X"), (1, "Y"), (2, "N"), (2, "Y"), (3, "Y")]
    counted = valid_with_duplicate_counts(df, "id", {"a": F.col("m")["a"]})
    assert sorted(tuple(r) for r in counted.collect()) == [(1, "y", 1, 1), (2, "y", 0, 1), (3, None, 0, 0)]


def test_a_detection_takes_the_placement_in_force_at_its_time(spark):
    from sightline.plans.cameras import placement_as_of
    cams = spark.sql("""
        SELECT c AS video_camera_oid, l AS geographical_location_oid, CAST(t AS TIMESTAMP_NTZ) AS installed_at
        FROM VALUES (1, 10, NULL), (1, 11, '2026-01-02'), (1, 12, '2026-01-02'), (1, 12, '2026-01-02'),
                    (1, 13, '2026-01-05'), (2, 20, '2026-01-03') AS t (c, l, t)""")
    det = spark.sql("""
        SELECT d AS detection_oid, c AS video_camera_oid, CAST(t AS TIMESTAMP_NTZ) AS timestamp_detected
        FROM VALUES (1, 1, '2026-01-01'), (2, 1, '2026-01-02'), (3, 1, '2026-01-04'), (4, 1, '2026-01-05'),
                    (5, 1, NULL), (6, 2, '2026-01-01'), (7, 3, '2026-01-09'), (8, NULL, NULL) AS t (d, c, t)""")
    found = placement_as_of(det, cams).orderBy("detection_oid").collect()
    assert [r["camera_location_oid"] for r in found] == [10, 12, 12, 13, 13, None, None, None]


@pytest.mark.parametrize("group", [["cam"], ["site", "cam"]])
@pytest.mark.parametrize("operator", [sessions, gaps])
def test_sessions_and_gaps_hold_one_copy_of_their_rows(spark, operator, group):
    df = operator(spark.createDataFrame([], "site long, cam long, ts timestamp_ntz"), group, "ts", 60)
    executed = df._jdf.queryExecution().executedPlan().toString()
    # One sort per exchange and no hash table of runs beside it.
    assert executed.count("Exchange hashpartitioning") == executed.count("Sort [") == 2
    assert "HashAggregate" not in executed


@pytest.mark.parametrize("operator", [sessions, gaps])
def test_sessions_and_gaps_of_more_rows_take_more_tasks(spark, operator):
    df = spark.createDataFrame(timed_rows(6), "cam long, ts timestamp_ntz, id long, item string")
    many = operator(df, "cam", "ts", 1800, rows=20 * ROWS_PER_TASK)
    executed = many._jdf.queryExecution().executedPlan().toString()
    assert executed.count("Exchange hashpartitioning") == executed.count(", 20), REPARTITION_BY_NUM") == 2
    assert as_bag(many.collect()) == as_bag(operator(df, "cam", "ts", 1800).collect())
