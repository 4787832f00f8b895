"""The jobs over stored corpus tables, every column against plain Python; all texts are made up for the tests."""

import os
import random
import re
import tempfile
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash
from sightline.llm import (divergence, embeddings, idfiles, infill, lexicon, mixing, quality, sharding, simhash,
                           substrings, urls, webtext)
from tests.llm.test_divergence import plain_comparison
from tests.llm.test_infill import expected as expected_cut
from tests.llm.test_text_operators import invented_texts, reachable, split, tokenizer  # the fixture, too

URLS = [None, "", "no scheme", "http://net", "x#y://net/", "HTTP://A.Example.NET/en/x?q#f", "http://example.net/fr/",
        "https://www.example.com/de/1", "https://www.example.com/fr/1", "http://a.org/fr/", "http://a.org/de",
        "http://botnet/", "http://example.com.net:80/en/", "a://b://net/", "http://ünet.org/fr/é"]
HTML = [None, "", "<p>a &amp; b", "<nav>x</nav><article><h1>Été</h1><p>one\n two</article>"]


@pytest.fixture(scope="module")
def documents():
    """(doc_id, text, lang, source) rows with hot, missing and unusual values."""
    common = " ".join(f"term{i}" for i in range(25))
    texts = invented_texts() + [f"{common} w{i} w{i * i}" for i in range(90)]
    return [(i * 7 % 251, t, ["en", "en", None, "de"][i % 4], [None, "a", "b", "hot", "hot", "hot"][i % 6])
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    near = [(centres[i % 12] + rng.normal(size=8) * 0.15).tolist() for i in range(150)]
    return dict(enumerate([*near, None, [0.0] * 8, [float("nan")] * 8, [1.0] * 7 + [None], near[0], near[0]]))


@pytest.fixture(scope="module")
def tables(spark, documents, vectors):
    """A folder with the tables; each has further columns that could clash with the jobs' own names."""
    folder = tempfile.mkdtemp(prefix="sightline-corpus-")

    def save(name, rows, schema):
        more = ("id", "row", "size", "first", "host", "shard", "action", "key", "component")
        frame = spark.createDataFrame(rows, schema).selectExpr("*", *[f"'x' AS {c}" for c in more])
        frame.repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))

    save("documents", documents, "doc_id long, text string, lang string, source string")
    save("pages", [(i, u, HTML[i % 4]) for i, u in enumerate(URLS)], "page_id long, url string, html string")
    save("embeddings", list(vectors.items()), "vec_id long, embedding array<double>")
    return folder


def rows_of(frame):
    """The columns' names, and the rows by their first column."""
    rows = frame.collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return frame.columns, found


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_shards(spark, tables, documents):
    columns, got = rows_of(sharding.document_shards(spark, tables))
    assert columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    raw = {i: (t or "").encode() for i, t, *_ in documents}
    assert {i: (r[0], r[1], r[2], r[5]) for i, r in got.items()} == {
        i: (len(t) + 1, crc32(t), "bytes", None) for i, t in raw.items()}
    shards = defaultdict(list)
    for size, _, _, shard, slot, _ in got.values():
        shards[shard].append((slot, size))
    assert set(shards) <= set(range(8)) and all(sorted(s for s, _ in x) == list(range(len(x))) for x in shards.values())
    totals = [sum(n for _, n in shards[s]) for s in range(8)]
    assert max(totals) - min(totals) <= 2 * max(map(len, raw.values()))


def test_page_texts(spark, tables):
    columns, got = rows_of(webtext.page_texts(spark, tables))
    text = ["", "", "a & b", "Été\none two"]
    assert columns == ["page_id", "url", "text", "n_chars"]
    assert got == {i: (u, text[i % 4], len(text[i % 4])) for i, u in enumerate(URLS)}


def test_quality(spark, tables, documents):
    columns, got = rows_of(quality.document_quality(spark, tables))
    assert columns == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept"]
    want, failures = {}, defaultdict(list)
    for doc, text, _, source in documents:
        words, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        want[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                     len(lines) - len(set(lines)), len(again), failed)
        failures[source].append(failed)
    assert all(sum(f) < 0.4 * len(f) for f in failures.values())         # so no source is rejected as a whole
    assert got == {i: (*r, not r[5]) for i, r in want.items()}


def test_mix(spark, tables, documents):
    columns, got = rows_of(mixing.document_mix(spark, tables))
    assert columns == ["doc_id", "size", "source_size", "target", "taken"]
    size = {i: len(split(t)) for i, t, *_ in documents}
    held = Counter()
    for i, _, _, source in documents:
        held[source] += size[i]
    weight = dict(zip(["a", "b", "hot", None], (5, 2, 1, 5)))
    target, left = {}, set(weight)
    while True:
        rest = sum(held.values()) - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        full = {s for s in left if share[s] > 3 * held[s]}
        if not full:
            break
        target |= {s: 3.0 * held[s] for s in full}
        left -= full
    target |= share
    taken = Counter()
    for i, _, _, source in documents:
        assert got[i][:2] == (size[i], held[source]) and got[i][2] == pytest.approx(target[source])
        assert got[i][3] in {k * size[i] for k in range(4)}
        taken[source] += got[i][3]
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)
    assert rows_of(mixing.document_mix(spark, tables))[1] == got


def test_url_verdicts(spark, tables):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

    def judged(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1], found[2]) if found else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [r for r in rules if f".{host}".endswith("." + r.split("/")[0])
                   and path.startswith(r[r.index("/"):])]
        rule = max(fitting, key=len, default=None)
        return host, path, rule, rules.get(rule, "allow")

    columns, got = rows_of(urls.page_verdicts(spark, tables))
    assert columns == ["page_id", "host", "path", "rule", "verdict"]
    assert got == {i: judged(u) for i, u in enumerate(URLS)}


def test_simhash_groups(spark, tables, documents):
    prints = {}
    for doc, text, *_ in documents:
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(len(words) - 2, 1)) if words]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    columns, got = rows_of(simhash.document_groups(spark, tables))
    assert columns == ["doc_id", "fingerprint", "component_id"]
    assert got == {i: (f"{p:016x}", label[i]) for i, p in prints.items()}


def without_repeats(texts):
    """(words, number removed, words left) by document, windows taken in the order of ids."""
    seen, found = set(), {}
    for doc in sorted(texts):
        words, gone = split(texts[doc]), set()
        for i in range(len(words) - 19):
            run = tuple(words[i:i + 20])
            gone |= set(range(i, i + 20)) if run in seen else set()
            seen.add(run)
        found[doc] = len(words), len(gone), [w for i, w in enumerate(words) if i not in gone]
    return found


def test_documents_without_repeats(spark, tables, documents):
    columns, got = rows_of(substrings.documents_without_repeats(spark, tables))
    assert columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    want = without_repeats({i: t for i, t, *_ in documents})
    assert got == {i: (n, gone, digest(" ".join(kept))) for i, (n, gone, kept) in want.items()}


def test_codes_and_token_files(spark, tables, documents, tokenizer):
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t, *_ in documents}
    columns, got = rows_of(lexicon.document_codes(spark, tables))
    assert columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert got == {i: (len(x), sha256(np.array(x, "<u4").tobytes()).hexdigest(),
                       digest(tokenizer.decode(x, skip_special_tokens=False))) for i, x in ids.items()}
    columns, got = rows_of(idfiles.document_ids(spark, tables))
    assert columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    start = 0
    for i in sorted(ids):
        assert got.pop(i) == (start, len(ids[i]) + 1, crc32(np.array([*ids[i], 1], "<u4").tobytes()))
        start += len(ids[i]) + 1
    assert not got


def test_embedding_groups(spark, tables, vectors):
    unit = {}
    for i, v in vectors.items():
        if v and None not in v and np.isfinite(v).all() and any(v):
            unit[i] = np.array(v) / np.linalg.norm(v)
    near = {(a, b) for a in unit for b in unit if a != b and unit[a] @ unit[b] >= 0.9}
    label = reachable(list(vectors), lambda a, b: (a, b) in near)
    links = Counter(a for a, _ in near)
    columns, got = rows_of(embeddings.embedding_groups(spark, tables))
    assert columns == ["vec_id", "n_links", "component_id", "kept"]
    assert got == {i: (links[i], label[i], label[i] == i) for i in vectors}


def test_source_divergence(spark, tables, documents):
    found = divergence.source_divergence(spark, tables)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    want = plain_comparison([row[1:] for row in documents], 30, 50)
    assert sorted(map(tuple, found.collect())) == want and {r[2] for r in want} == {"pair", "term"}


def test_infill(spark, tables, documents):
    columns, got = rows_of(infill.infill_documents(spark, tables))
    assert columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    want = {i: (expected_cut(i, t, "line"), t or "") for i, t, *_ in documents}
    assert got == {i: (*cut[:4], digest(cut[4]), digest(text)) for i, (cut, text) in want.items()}
