"""Operators on neighbours in time against brute force, with one group that holds most rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sightline.operators import nearby
from sightline.operators.sizes import ROWS_PER_TASK
from tests.compare import as_bag

START = dt.datetime(2026, 1, 1)
SCHEMA = "cam long, at timestamp_ntz, id long, item string"


def busy_rows(seed, n=250, minutes=3000):
    """Made-up detections: camera 1 has two thirds of them, and many fall on the same minute."""
    rng = random.Random(seed)
    return [(rng.choice([1, 1, 2]) if rng.random() < 0.9 else 3,
             START + dt.timedelta(minutes=rng.randrange(minutes)), i,
             rng.choice(["car", "person", "truck", "dog", None])) for i in range(n)]


def minutes(a, b):
    return (b - a).total_seconds() / 60


@pytest.mark.parametrize("bucket", [60, 3600, 10 ** 7])
def test_overlapping_pairs(spark, bucket):
    rows = [(c % 2, c, at, at + dt.timedelta(minutes=random.Random(i).choice([0, 0, 7, 90])))
            for c, at, i, _ in busy_rows(1, 120, 900)]
    df = spark.createDataFrame(rows, "site long, cam long, a timestamp_ntz, b timestamp_ntz")
    got = nearby.overlapping_pairs(df, "site", "cam", "a", "b", bucket)
    want = [(x[0], x[1], y[1], max(x[2], y[2]), min(x[3], y[3])) for x in rows for y in rows
            if x[0] == y[0] and x[1] < y[1] and x[2] <= y[3] and y[2] <= x[3]]
    assert want and as_bag(got.collect()) == as_bag(want)
    assert nearby.overlapping_pairs(df.limit(0), "site", "cam", "a", "b").count() == 0


def test_overlaps_of_more_intervals_take_more_tasks(spark):
    df = spark.createDataFrame([(1, c, at, at + dt.timedelta(minutes=9)) for c, at, *_ in busy_rows(7, 50, 300)],
                               "site long, cam long, a timestamp_ntz, b timestamp_ntz")
    many = nearby.overlapping_pairs(df, "site", "cam", "a", "b", rows=20 * ROWS_PER_TASK)
    executed = many._jdf.queryExecution().executedPlan().toString()
    assert executed.count("Exchange hashpartitioning") == executed.count(", 20), REPARTITION_BY_NUM") == 2
    assert as_bag(many.collect()) == as_bag(nearby.overlapping_pairs(df, "site", "cam", "a", "b").collect())


@pytest.mark.parametrize("bucket,limit", [(60, 10), (600, 10), (3600, 90)])
def test_followed_by(spark, bucket, limit):
    rows = busy_rows(2)
    item = F.col("item")
    got = nearby.followed_by(spark.createDataFrame(rows, SCHEMA), "cam", "at", "id", item == "car", item == "person",
                             item == "truck", limit * 60, bucket)
    want = []
    for x in rows:
        later = sorted((y for y in rows if y[0] == x[0] and (y[1], y[2]) > (x[1], x[2])
                        and y[3] in ("person", "truck")), key=lambda y: (y[1], y[2]))
        if x[3] == "car" and later and later[0][3] == "person" and minutes(x[1], later[0][1]) <= limit:
            want.append((x[0], x[2], x[1], later[0][2], later[0][1]))
    assert want and as_bag(got.collect()) == as_bag(want)


@pytest.mark.parametrize("bucket", [60, 3600, 10 ** 7])
def test_latest_before(spark, bucket):
    others = busy_rows(3, 60)
    others += [(None, START, 900, None), (1, None, 901, None)]
    rows = busy_rows(4) + [(None, START, 902, None), (1, None, 903, None), (7, START, 904, None)]
    got = nearby.latest_before(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(others, SCHEMA),
                               "cam", "at", "at", "id", bucket)
    want = []
    for cam, at, i, item in rows:
        found = [(o[1], o[2]) for o in others if cam is not None and o[0] == cam and at and o[1] and o[1] <= at]
        want.append((cam, at, i, item, *(max(found)[::-1] if found else (None, None))))
    assert as_bag(got.collect()) == as_bag(want)


@pytest.mark.parametrize("length", [1, 45, 1440])
def test_trailing_counts(spark, length):
    rows = busy_rows(5)
    got = nearby.trailing_counts(spark.createDataFrame(rows, SCHEMA), "cam", "at", "item", length * 60)
    want = []
    for x in rows:
        near = [y[3] for y in rows if y[0] == x[0] and y[1] <= x[1] and minutes(y[1], x[1]) < length]
        want.append((*x, len(near), len(set(near) - {None}), near.count(x[3])))
    assert as_bag(got.collect()) == as_bag(want)


def test_trailing_counts_deal_out_their_rows_once(spark):
    got = nearby.trailing_counts(spark.createDataFrame(busy_rows(5), SCHEMA), "cam", "at", "item", 3600)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 2)
