"""Sources compared by their terms, against plain counting; the texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from sightline.llm import divergence


def plain_comparison(rows, min_docs, top):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    groups = defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang].add(source)
        docs[lang].update(set(found))
        counts[lang, source].update(found)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        used = {s: {t: counts[lang, s][t] for t in kept} for s in sources}
        used[None] = {t: sum(used[s][t] for s in sources) for t in kept}
        p = {s: {t: 1 + 10 ** 9 * (n + 5) // (sum(c.values()) + 5 * len(kept)) for t, n in c.items()}
             for s, c in used.items()}
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(p[None][t] - p[s][t], t.encode()) for t in kept if used[s][t] and p[s][t] > p[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(items, 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(8)
    sizes = [1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 40]
    words = ["".join(rng.choices("abcdé你", k=rng.choice(sizes))) for _ in range(150)]
    rows = [(" ".join(rng.choices(words[:rng.choice([20, 150])], k=rng.randrange(60)))
             + rng.choice([" A1b", "\0x", "_Ab"]), rng.choice(["en", "en", "en", "de", None, ""]),
             rng.choice(["s1", "s2", "Z", None, "é"])) for _ in range(250)]
    odd = [(None, "fr", "only"), ("", "it", "a"), ("x y", "it", "b"), (words[0] * 3000, "en", "s1")]
    return rows + odd + rows[:9] * 5


@pytest.mark.parametrize("filter_bits", [1 << 15, 1 << 26])
def test_comparison_equals_plain_counting(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(divergence, "FILTER_BITS", filter_bits)
    monkeypatch.setattr(divergence, "HELD", 50)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows],
                                 "text string, lang string, source string, place int, prefix string, n int")
    got = divergence.compare_sources(docs.repartition(4), min_docs=12, top_terms=7)
    assert sorted(map(tuple, got.collect())) == plain_comparison(rows, 12, 7)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.compare_sources(docs).count() == 0


def test_rare_prefixes_are_not_extended(spark):
    rows = [("commonword rareprefix%d" % i if i < 3 else "commonword", "en") for i in range(10)]
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("lang", "cast(text as binary) text")
    survivors = spark.sparkContext.broadcast(divergence.hash_filter(
        spark.createDataFrame([("en", b"comm")], "lang string, prefix binary")))
    assert [tuple(r) for r in divergence._prefix_counts(docs, 8, 4, survivors).collect()] == [("en", b"commonwo", 10)]
    assert [r.prefix for r in divergence.frequent_terms(docs, 5).collect()] == [b"commonword\0"]


def test_terms_of_many_texts_at_once():
    texts = ["left out", "", "Ab", "cd é1é", " ", "ab ab_x\0", "", "你 b", ""]
    text, place, terms = divergence.terms_of(pa.array([t.encode() for t in texts], pa.binary())[1:])
    found = [(int(i), terms[int(k)].as_py().decode()) for i, k in zip(text, place)]
    assert found == [(1, "ab"), (2, "cd"), (2, "é"), (2, "é"), (4, "ab"), (4, "ab"), (4, "x"), (6, "你"), (6, "b")]
    assert len(terms) == len(set(terms.to_pylist())) == 6
    assert [len(x) for x in divergence.terms_of(pa.array([], pa.binary()))] == [0, 0, 0]


def test_pieces_do_not_change_the_comparison(spark, monkeypatch):
    monkeypatch.setattr(divergence, "PIECE_BYTES", 500)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(map(tuple, divergence.compare_sources(docs, min_docs=12, top_terms=7).collect())) == \
        plain_comparison(rows, 12, 7)
