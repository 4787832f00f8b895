"""Wrappers of made-up pages, in memory and over many partitions."""

import random
from functools import reduce
from itertools import combinations

import pytest

from sightline.llm.wrappers import Wrapper, align, in_order, infer_wrappers


def page(*texts):
    return Wrapper(1, len(texts), {text: (1, 1) for text in texts})


def counts(wrapper):
    return [(text, count) for text, (count, _) in wrapper.texts.items()]


def test_texts_in_order_are_as_many_as_brute_force_finds():
    rng = random.Random(3)
    for _ in range(200):
        fixed = rng.sample(range(9), rng.randrange(8))
        texts = rng.choices(range(9), k=rng.randrange(9))
        runs = {run for n in range(len(texts) + 1) for run in combinations(texts, n)}
        best = max(len(run) for n in range(len(fixed) + 1) for run in combinations(fixed, n) if run in runs)
        found = in_order(fixed, texts)
        assert len(found) == best and tuple(t for t in fixed if t in found) in runs


def test_mismatches_become_optional_texts_and_moved_texts_become_slots():
    wrapper = align(page(1, 10, 2, 3), page(1, 20, 2, 4, 3))
    assert counts(wrapper) == [(1, 2), (10, 1), (20, 1), (2, 2), (4, 1), (3, 2)]
    assert counts(align(page(1, 2, 3), page(3, 1, 2))) == [(1, 2), (2, 2), (3, 1)]


def test_texts_of_few_pages_leave_the_wrapper():
    wrapper = reduce(align, [page(1, 100 + i, 2, *([3] if i % 5 else []), 200 + i) for i in range(40)])
    assert counts(wrapper) == [(1, 40), (2, 40), (3, 32)] and wrapper.pages == 40 and wrapper.chars == 4 * 40 + 32


@pytest.mark.parametrize("partitions", [1, 7])
def test_a_busy_host_gets_one_wrapper_from_all_its_pages(spark, partitions):
    rows = [("busy", f"1 {100 + i} 2 2 {900 + i} 3") for i in range(300)] * 2        # every page twice
    rows += [("small", "7 8"), ("small", "8 7 7"), (None, "5"), ("none", ""), ("none", None)]
    pages = spark.createDataFrame(rows, "host string, html string").repartition(partitions)
    found = {r.host: r for r in infer_wrappers(pages, lambda html: [(int(t), len(t)) for t in html.split()]).collect()}
    assert set(found) == {"busy", "small", None}
    busy = found["busy"]
    assert (busy.pages, busy.texts, busy.counts, busy.sizes) == (300, [1, 2, 3], [300] * 3, [300, 600, 300])
    assert found["small"].pages == 2 and sorted(found["small"].counts) == [1, 2]
    assert found[None].texts == [5]
