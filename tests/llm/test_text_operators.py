"""Corpus operators on texts, against brute-force versions on small invented tables."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from sightline.llm import (components, idfiles, lexicon, mixing, quality, sharding, simhash,
                           substrings, vocabulary)

SCHEMA = "doc_id long, text string, source string, n_chars long, shard string, id long, row string"
WORDS = [f"w{i}" for i in range(300)]


def invented_texts():
    """Made-up texts: random words, shared passages, copies, near copies, and odd cases."""
    rng = random.Random(5)
    passage = " ".join(rng.choices(WORDS, k=60))
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(1, 400))) for _ in range(40)]
    texts += [f"{t}\n{passage} {rng.choice(WORDS)}" for t in texts[:8]]
    texts += texts[:3] * 4 + [texts[20] + " end", texts[20] + " stop"]
    texts += [None, None, "", " \t\n ", "one", "a b", "A B", "x " * 5000, (passage + "\n") * 30,
              "a\x1cb c d", "Straße İ # $ <|endoftext|> it's I'LL 42 你好 é"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 101, t, [None, "a", "b", "hot", "hot", "hot"][i % 6], 0, "x", 1, "y")
            for i, t in enumerate(invented_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def tokenizer():
    return vocabulary.load_vocabulary(vocabulary.read_vocabulary(vocabulary.vocabulary_path()))


def reachable(ids, linked):
    """The smallest id that each id reaches over ``linked(a, b)``."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            low = min([label[b] for b in ids if linked(a, b)] + [label[a]])
            changed |= low < label[a]
            label[a] = low
    return label


def test_components_of_chains_stars_and_loops(spark):
    edges = ([(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(139, 90)]
             + [(200, 200), (None, 3), (201, 202), (202, 201)])
    got = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect())
    assert got == {**{i: 0 for i in range(31)}, 90: 90, **{i: 90 for i in range(100, 140)}, 201: 201, 202: 201}


def test_rows_without_an_id_stay_when_near_copies_go(spark):
    rows = [(3, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "only here in this table"), (None, None), (4, "")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows[1:], key=str)


@pytest.mark.parametrize("bucket_limit", [0, 200])
def test_near_duplicates_link_all_fingerprints_within_two_bits(docs, texts, bucket_limit):
    def expected(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: expected(t) for i, t in texts.items()}
    label = reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.id: (r.fingerprint % 2 ** 64, r.component)
           for r in simhash.near_duplicates(docs, bucket_limit=bucket_limit).collect()}
    assert got == {i: (prints[i], label[i]) for i in prints}


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_bit_groups_find_every_pair_within_the_distance(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for c in centres for _ in range(25)}
    plan = simhash.plan_groups(np.array(sorted(prints), np.uint64), len(prints), distance)
    assert sum(t + 1 for _, t in plan) == distance + 1
    signed = {p - (p >> 63 << 64): i for i, p in enumerate(sorted(prints))}
    table = spark.createDataFrame(list(signed.items()), "fingerprint long, node long")
    back = {i: p % 2 ** 64 for p, i in signed.items()}
    want = reachable(list(back), lambda a, b: (back[a] ^ back[b]).bit_count() <= distance)
    for limit in (0, 1000):
        found = components.connected_components(simhash.near_links(table, distance, limit), "a", "b")
        assert {i: i for i in back} | dict(found.collect()) == want


def test_repeated_passages_are_cut_where_they_come_again(docs, texts):
    seen, want = set(), {}
    for doc in sorted(texts):
        words = split(texts[doc])
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            run = tuple(words[i:i + 20])
            if run in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(run)
        want[doc] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    rows = substrings.remove_repeats(docs, carry=["id", "row"]).collect()
    assert {r.id: (r.n_words, r.n_removed, split(r.text)) for r in rows} == want
    assert all(r.text == texts[r.id] for r in rows if not r.n_removed) and {tuple(r.row) for r in rows} == {(1, "y")}


def test_repeats_with_missing_and_repeated_ids_do_not_fail(spark):
    long = " ".join(WORDS[:50])
    rows = [(None, long), (1, long), (1, long), (1, "short"), (2, long)]
    got = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.id), r.n_removed) for r in got) == \
        [("1", 0), ("1", 0), ("1", 0), ("2", 50), ("None", 0)]


def test_measures_and_host_verdicts(docs, texts):
    want = {}
    for doc, text in texts.items():
        words, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
        want[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                     len(lines) - len(set(lines)), len(covered))
    rows = quality.judge_documents(docs, max_failures=1.0).collect()
    assert {r.id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == want
    assert all(r.kept != r.base_failed for r in rows)
    assert quality.good_documents(docs, max_failures=1.0).count() == sum(r.kept for r in rows)


def test_a_host_is_rejected_for_many_failures_but_not_for_bad_luck(spark):
    rows = ([("bad", i < 95) for i in range(100)] + [("tiny", True)]
            + [(f"h{h}", i < h) for h in range(9) for i in range(100)])
    hosts = quality.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean"), "host", "failed")
    assert [r.host for r in hosts.where("rejected").collect()] == ["bad"]


def test_mix_meets_its_targets_and_repeats_itself(docs, texts):
    sized = mixing.sized_documents(docs, "doc_id", "text", "source")
    plan = mixing.mixing_plan(sized, mixing.repeating_weights(sized.select("source").distinct()))
    rows = {r.source: r for r in plan.collect()}
    assert {s: r.weight for s, r in rows.items()} == {"a": 5, "b": 2, "hot": 1, None: 5}
    total = sum(r.source_size for r in rows.values())
    assert sum(r.target for r in rows.values()) == pytest.approx(total)
    open_sources = [r for r in rows.values() if r.target < 3 * r.source_size]
    assert len({round(r.target / r.weight, 6) for r in open_sources}) == 1
    once, again = (Counter(r.doc_id for r in mixing.mix(docs).collect()) for _ in range(2))
    assert once == again and max(once.values()) <= 3
    size = {i: len(split(t)) for i, t in texts.items()}
    source = {r.doc_id: r.source for r in docs.collect()}
    draw = {r.id: r.draw for r in sized.collect()}
    for name, r in rows.items():
        own = [i for i in size if source[i] == name]
        assert {i: once[i] for i in own} == plain_choice({i: (draw[i], size[i]) for i in own}, r.target, r.source_size)


def plain_choice(rows, target, total):
    """How often each document of a source is taken, for (draw, size) by id."""
    whole, missing, extra = int(target // total), target % total, set()
    for i in sorted(rows, key=rows.get):
        if rows[i][1] > missing:
            break
        extra, missing = extra | {i}, missing - rows[i][1]
    for left in (3, 2, 1, 0):
        best = min(((abs(n - missing), d, i) for i, (d, n) in rows.items() if i not in extra and n
                    and (n <= missing if left else abs(n - missing) < missing)), default=None)
        if best:
            extra, missing = extra | {best[2]}, missing - rows[best[2]][1]
    return {i: whole + (i in extra) for i in rows}


def test_small_sources_come_near_their_targets(spark):
    """A source with few and long documents, beside ones with many."""
    rng = random.Random(9)
    sizes = [(n, "few") for n in (900, 850, 30, 20, 10, 5, 2, 1)]
    sizes += [(rng.randrange(1, 60), f"s{i % 5}") for i in range(600)]
    rows = [(i, "w " * n, source) for i, (n, source) in enumerate(sizes)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(4):
        sized = mixing.sized_documents(frame, "doc_id", "text", "source", seed=seed)
        plan = {r.source: r for r in mixing.mixing_plan(
            sized, mixing.repeating_weights(sized.select("source").distinct())).collect()}
        taken = Counter()
        for r in mixing.mix(frame, seed=seed).collect():
            taken[r.source] += len(split(r.text))
        assert all(abs(taken[s] - r.target) <= 0.02 * r.target + 1 for s, r in plan.items() if s != "few")
        assert abs(taken["few"] - plan["few"].target) <= 25


def test_shards_are_equal_in_size_and_gapless(spark):
    rows = [(i % 3 and i, i, 1 + i % 50) for i in range(4000)]      # key 0 holds a third of the rows
    table = spark.createDataFrame(rows, "key long, id long, size long")
    got = sharding.shard_by_size(table, 8).toPandas()
    assert len(got) == 4000
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    named = table.selectExpr("*", "id first", "id range", "'x' shard", "id bytes")
    again = sharding.shard_by_size(named, 8).toPandas()
    assert (again["first"] == again["id"]).all() and (again["range"] == again["id"]).all()
    assert sorted(zip(again["id"], again["shard"], again["slot"])) == sorted(zip(got["id"], got["shard"], got["slot"]))


def test_word_encoder_equals_the_library(tokenizer):
    encoder, rng = vocabulary.WordEncoder(tokenizer), random.Random(3)
    odd = ["".join(chr(rng.choice([rng.randrange(1, 0x250), rng.randrange(0x250, 0xD800), 32, 39, 115]))
                   for _ in range(15)) for _ in range(3000)]
    for text in [t or "" for t in invented_texts()] + odd:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == \
            tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_lexicon_holds_its_words_and_no_others():
    rng = random.Random(1)
    words = {bytes(rng.choices(b"abc", k=rng.randrange(1, 8))): rng.randbytes(4 * rng.randrange(1, 4))
             for _ in range(500)}
    held = lexicon.Lexicon.mapped(lexicon.compile_lexicon(words))
    assert all(held.get(w) == ids for w, ids in words.items())
    assert all(held.get(w + b"d") is None and (w[:-1] in words or held.get(w[:-1]) is None) for w in words)
    assert lexicon.Lexicon(lexicon.compile_lexicon({})).get(b"a") is None


def test_codes_and_files_equal_the_library(spark, docs, texts, tokenizer, scratch):
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    coded = lexicon.encode_and_decode(docs, vocabulary.vocabulary_path(), lexicon_words=50).collect()
    assert {r.id: (np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in coded} == \
        {i: (x, tokenizer.decode(x, skip_special_tokens=False)) for i, x in ids.items()}
    for task_bytes in (idfiles.TASK_BYTES, 5_000):      # the files do not depend on how many tasks write them
        path, start = os.path.join(scratch, f"ids-{task_bytes}"), 0
        idfiles.write_ids(docs, path, vocabulary.vocabulary_path(), task_bytes=task_bytes)
        for r in sorted(idfiles.read_ids(spark, path).collect()):
            assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids[r.id] + [1])
            start += len(ids[r.id]) + 1


def test_planes_give_back_their_ids():
    ids = np.random.default_rng(0).integers(0, 2 ** 32, 1000, dtype=np.uint64).astype("<u4").tobytes()
    assert idfiles.unpack_ids(idfiles.pack_ids(ids, block=64)) == ids and idfiles.unpack_ids([]) == b""


def test_empty_tables_give_empty_results(spark, docs, scratch):
    none = docs.limit(0)
    path = os.path.join(scratch, "ids")
    idfiles.write_ids(none, path, vocabulary.vocabulary_path())
    for result in (simhash.near_duplicates(none), substrings.remove_repeats(none), quality.judge_documents(none),
                   quality.good_documents(none), mixing.mix(none), idfiles.read_ids(spark, path),
                   sharding.shard_by_size(none.selectExpr("id key", "id", "1L size"), 8),
                   lexicon.encode_and_decode(none, vocabulary.vocabulary_path())):
        assert result.count() == 0
