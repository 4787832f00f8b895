"""Known histories, item rules, column profiles, configured reports and confirmations on small made-up rows."""

import datetime as dt
import itertools
import json
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sightline.operators.associations import association_rules
from sightline.operators.histories import with_known_since
from sightline.operators.profiles import profile
from sightline.plans import configured, history
from sightline.streaming import confirmations
from tests.compare import as_bag, duckdb_result
from tests.conftest import data_dir
from tests.test_streams import split_table

START = dt.datetime(2026, 1, 1)
CHANGES = ("change_id long, geographical_location_oid long, change_type string, geographical_location string, "
           "merged_into_oid long, changed_at timestamp_ntz")


def versions_at(master, changes, moment):
    """The plain history made from the changes that had arrived by ``moment``."""
    reached, known = None, []
    for change in sorted(set(changes)):
        reached = max(filter(None, (reached, change[5])))
        if moment is not None and reached <= moment:
            known.append(change)
    out = Counter()
    for loc in {*master, *(c[1] for c in known)}:
        own = sorted((c for c in known if c[1] == loc), key=lambda c: (c[5], c[0]))
        ends = [c[5] for c in own] + [None]
        if loc in master:
            out[loc, None, master[loc], None, ends[0]] += 1
        for change, end in zip(own, ends[1:]):
            if change[2] == "upsert":
                out[loc, change[0], change[3], change[5], end] += 1
    return out


def test_history_as_known_gives_each_past_history(spark):
    """One location has most of the changes, many arrive late, and some take effect at the same time."""
    rng = random.Random(5)
    changes = []
    for i in range(300):
        at = START + dt.timedelta(hours=i - rng.choice([0, 0, 0, 3, 40]), minutes=rng.choice([0, 30]))
        kind = rng.choice(["upsert", "upsert", "delete", "merge"])
        changes.append((i * 997, 1 if i % 3 else rng.randint(2, 9), kind,
                        rng.choice(["a", "b", None]) if kind == "upsert" else None, None, at))
    master = {1: "one", 2: None, 77: "unchanged"}
    rows = history.names_as_known(
        spark.createDataFrame(list(master.items()), "geographical_location_oid long, geographical_location string"),
        spark.createDataFrame(changes + changes[:20], CHANGES)).collect()
    for moment in [None, *sorted({c[5] for c in changes})[::7], START + dt.timedelta(days=99)]:
        def known(row):
            if moment is None:
                return row.known_from is None
            return ((row.known_from is None or row.known_from <= moment)
                    and (row.known_to is None or row.known_to > moment))
        assert Counter(tuple(r[:5]) for r in rows if known(r)) == versions_at(master, changes, moment)
    # No period could be joined with the one after it.
    keys = {(r[0], r[1], r.known_from): r for r in rows}
    assert len(keys) == len(rows)
    assert all(keys[r[0], r[1], r.known_to].valid_to != r.valid_to for r in rows if r.known_to)


def test_known_since_does_not_depend_on_blocks(spark):
    rng = random.Random(1)
    rows = [(i * 3, START + dt.timedelta(minutes=rng.randint(0, 500))) for i in range(200)]
    want = dict(zip([r[0] for r in rows], itertools.accumulate([r[1] for r in rows], max)))
    df = spark.createDataFrame(rows, "n long, at timestamp_ntz")
    for block in (7, 1_000_000):
        assert {r.n: r.known_at for r in with_known_since(df, "n", "at", block=block).collect()} == want


def test_association_rules_of_large_sets(spark):
    """Rules against counting every subset; a set of five items is frequent, rare sets are left out."""
    rng = random.Random(3)
    baskets = [set("abcde")] * 40 + [set(rng.sample("abcdefgh", rng.randint(1, 4))) for _ in range(160)]
    held = Counter(s for b in baskets for n in range(1, 9) for s in itertools.combinations(sorted(b), n))
    least = len(baskets) / 20
    want = {}
    for items, n in held.items():
        for c in items if len(items) > 1 and n >= least else ():
            rest = tuple(i for i in items if i != c)
            want[rest, c] = (n, n / held[rest], n / held[rest] / (held[(c,)] / len(baskets)))
    df = spark.createDataFrame([(sorted(b),) for b in baskets], "items array<string>")
    got = {(tuple(r.antecedent), r.consequent): tuple(r[2:]) for r in association_rules(df, "items", 20).collect()}
    assert got.keys() == want.keys() and any(len(rest) == 4 for rest, _ in want)
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert association_rules(df.limit(0), "items", 20).count() == 0


def test_profile_of_odd_columns(spark):
    at = dt.datetime(2026, 3, 29, 2, 30)      # an hour that many zones skip
    df = spark.createDataFrame([(1, "b", None, at), (2, "a", None, at), (10, "", None, None)],
                               "id long, name string, nothing string, at timestamp_ntz")
    got = {r.column_name: tuple(r[1:]) for r in profile(df).collect()}
    time = "2026-03-29 02:30:00.000000"
    assert got == {"id": (3, 0, 3, "1", "10", "1", 1, True), "name": (3, 0, 3, "", "b", "", 1, True),
                   "nothing": (3, 3, 0, None, None, None, 0, False), "at": (3, 1, 1, time, time, time, 2, False)}
    assert [tuple(r[1:]) for r in profile(df.select("id").limit(0)).collect()] == [(0, 0, 0, None, None, None, 0, True)]


def test_configured_reports_follow_their_file(spark, scratch):
    config = json.loads(configured.DEFAULT_CONFIG.read_text())
    config["reports"] = [{"name": "items", "group_by": ["item_name"], "order": "most", "n": 50},
                         {"name": "none", "group_by": ["item_name"], "order": "least", "n": -1}]
    first = configured.run_reports(spark, data_dir("odd"), config, scratch)
    kept_first = spark.read.parquet(first[0]).collect()
    assert spark.read.parquet(first[1]).count() == 0
    again = configured.run_reports(spark, data_dir("odd"), config | {"keep": "last"}, scratch)
    assert again == first and spark.read.parquet(again[0]).collect() != kept_first
    assert all(sum(f.endswith(".parquet") for f in os.listdir(path)) == 1 for path in again)


@pytest.mark.parametrize("change", [{"group_by": ["no_such_column"]}, {"order": "upwards"}])
def test_a_mistake_in_one_report_raises_before_any_is_written(spark, scratch, change):
    config = json.loads(configured.DEFAULT_CONFIG.read_text())
    config["reports"][-1] |= change
    with pytest.raises(ValueError, match="rare_items"):
        configured.run_reports(spark, data_dir("odd"), config, scratch)
    assert not os.listdir(scratch)


@pytest.mark.parametrize("feed_first", [True, False])
def test_confirmations_survive_a_restart_in_any_order(spark, feed_first):
    """One stream lands whole before the other, which lands half before a stop and half after it."""
    tables_dir = data_dir("odd")
    feed, det, out, staging = (tempfile.mkdtemp(prefix="sightline-confirm-") for _ in range(4))
    lines = [(p, feed) for p in split_table(tables_dir, "detection_landing", 2, staging, reverse=True)]
    seen = [(p, det) for p in split_table(tables_dir, "camera_detections", 2, staging)]
    files = lines + seen if feed_first else seen + lines
    for part in (files[:3], files[3:]):
        for path, folder in part:
            os.link(path, os.path.join(folder, os.path.basename(path)))
        for query in confirmations.start_confirmations(spark, feed, det, out):
            query.awaitTermination()
            assert query.exception() is None
    want = duckdb_result(confirmations.STREAM_FEED_CONFIRMATIONS_SQL, tables_dir)[1]
    assert as_bag(confirmations.confirmed_lines(spark, out).collect()) == as_bag(want)


def test_a_busy_camera_is_matched_in_slots(spark):
    """All rows have one camera and item; times lie exactly on and just beyond the tolerance."""
    at = "timestamp_ntz'2026-01-01 00:00:00'"
    lines = spark.range(50).selectExpr("'f' AS source_file", "int(id) AS line_no", "1L AS video_camera_oid",
                                       "'car' AS item_name", f"{at} + make_dt_interval(0, 0, id) AS timestamp_detected")
    det = spark.range(50 * 60).selectExpr("1L AS video_camera_oid", "'car' AS item_name", "id AS detection_oid",
                                          f"{at} + make_dt_interval(0, 0, 0, id) AS timestamp_detected")
    got = confirmations.matching_detections(lines, det, 120).groupBy("line_no").agg(F.count("*").alias("n")).collect()
    assert {r.line_no: r.n for r in got} == {
        i: min(i * 60 + 120, 2999) - max(i * 60 - 120, 0) + 1 for i in range(50)}
