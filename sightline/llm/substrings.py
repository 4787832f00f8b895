"""Removal of passages that repeat across or within documents.

A repeat is a node of the corpus's suffix tree that lies ``window`` words deep and
has more than one leaf (a leaf is a word position).  The tree is never built as a
whole: suffixes are grouped by a short prefix first, and only groups that can hold
a repeat are followed down to the full depth, without the nodes between:

1. Anchors.  Every window of ``window`` words has one anchor, the ``prefix``
   consecutive words in it with the smallest hash, so equal windows have equal
   anchors.  An anchor that occurs once in the corpus leads to a single leaf;
   the suffixes below it are dropped.
2. Deep nodes.  The windows around the anchors that are left are extended to
   the full ``window`` words.  A tree node at that depth, named by a 128-bit
   fingerprint of its words, with more than one leaf is a repeat; its first
   leaf in document order is kept.
3. Every word that a later leaf covers is cut from its document.

Groups are formed by Spark aggregations that keep one row per node and task, so
a passage shared by very many documents is never gathered in one place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import load, words, written

WINDOW = 20
PREFIX = 6
# Odd multipliers of the polynomial fingerprints, and of the mixer that orders anchors.
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_WORD_BYTES = re.compile(rb"[^\x20\x09-\x0D]+")


def _word_hashes(text: bytes) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(w) for w in text.split()], dtype=np.uint64)


def _runs(hashes: np.ndarray, length: int, base: np.uint64) -> np.ndarray:
    """A fingerprint of every run of ``length`` consecutive words (at least one run)."""
    n = len(hashes) - length + 1
    out = hashes[:n].copy()
    for i in range(1, length):
        out *= base
        out += hashes[i:i + n]
    return out


def _anchors(hashes: np.ndarray, window: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor position of every window, fingerprint of every prefix); leftmost on ties."""
    prefixes = _runs(hashes, prefix, _BASES[0])
    order = (prefixes ^ (prefixes >> np.uint64(32))) * _MIX
    span, n = window - prefix + 1, len(hashes) - window + 1
    best, at = order[:n].copy(), np.arange(n)
    for i in range(1, span):
        lower = order[i:i + n] < best
        best[lower] = order[i:i + n][lower]
        at[lower] = np.flatnonzero(lower) + i
    return at, prefixes


def _encoded(value: pa.Scalar) -> bytes:
    return (value.as_py() or "").encode("utf-8", "surrogatepass")


def _anchor_rows(window: int, prefix: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = _word_hashes(_encoded(text))
                if doc is None or len(hashes) < window:
                    continue
                at, prefixes = _anchors(hashes, window, prefix)
                places = at[np.flatnonzero(np.diff(at, prepend=-1))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prefixes[places].view(np.int64)),
                     pa.array(np.full(len(places), doc, np.int64)),
                     pa.array(places.astype(np.int32))], names=["prefix", "id", "place"])
    return run


def _grouped(batches: Iterator[pa.RecordBatch], rows: int = 200_000) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer, larger batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
    if held and sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _candidates(hashes: np.ndarray, places: np.ndarray, window: int, prefix: int) -> np.ndarray:
    """Starts of the windows whose anchor is one of ``places``."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    at, _ = _anchors(hashes, window, prefix)
    shared = np.zeros(len(hashes), bool)
    shared[places[places < len(hashes)]] = True
    return np.flatnonzero(shared[at])


def _node_rows(window: int, prefix: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if not places.is_valid:
                    continue
                hashes = _word_hashes(_encoded(text))
                starts = _candidates(hashes, places.values.to_numpy(), window, prefix)
                if not len(starts):
                    continue
                high, low = (_runs(hashes, window, b)[starts].view(np.int64) for b in _BASES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(high), pa.array(low), pa.array(np.full(len(starts), doc, np.int64)),
                     pa.array(starts.astype(np.int32))], names=["high", "low", "id", "start"])
    return run


def _cut(text: bytes, removed: np.ndarray) -> str:
    """The text without the marked words and the white space after them."""
    starts = [m.start() for m in _WORD_BYTES.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(removed.astype(np.int8), prepend=0, append=0))
    kept, last = [], 0
    for a, b in edges.reshape(-1, 2):
        kept.append(text[last:starts[a]])
        last = starts[b]
    return (b"".join(kept) + text[last:]).decode("utf-8", "surrogatepass")


def _cut_rows(window: int, prefix: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = [], [], []
            for text, places, firsts in zip(*(batch.column(i) for i in (1, 2, 3))):
                raw = _encoded(text)
                n_words = len(raw.split())
                removed = np.zeros(n_words, bool)
                if places.is_valid:
                    hashes = _word_hashes(raw)
                    later = np.zeros(n_words + 1, np.int32)
                    starts = _candidates(hashes, places.values.to_numpy(), window, prefix)
                    if firsts.is_valid:
                        starts = np.setdiff1d(starts, firsts.values.to_numpy(), assume_unique=True)
                    later[starts] += 1
                    later[starts + window] -= 1
                    removed = np.cumsum(later)[:n_words] > 0
                texts.append(_cut(raw, removed) if removed.any() else text.as_py())
                counts.append(n_words)
                gone.append(int(removed.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                 pa.array(gone, pa.int64()), batch.column(4)],
                names=["id", "text", "n_words", "n_removed", "row"])
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, prefix: int = PREFIX, carry: Sequence[str] = ()) -> DataFrame:
    """``id``, ``text`` without later repeats, ``n_words`` (before), ``n_removed`` and ``row``.

    A word is removed when it lies in a run of ``window`` words that also starts
    earlier: in a document with a smaller id, or further up in the same one.
    Repeats are judged on the input texts, not on what is left of them.  White
    space after a removed word goes with it; all other text stays as it was.

    One row per input row.  NULL texts stay NULL with no words; texts shorter
    than ``window`` words never change.  ``row`` is a struct of the columns named
    in ``carry`` (NULL without any); other columns are ignored.  A row without an
    id stays as it is, and rows that repeat an id count as one document.
    """
    row = F.struct(*[F.col(c) for c in carry]) if carry else F.lit(None).cast("boolean")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), row.alias("row"))
    anchor_rows = _anchor_rows(window, prefix)
    anchors = written(texts.select("id", "text").mapInArrow(
        lambda it: _grouped(anchor_rows(it)), "prefix long, id long, place int"), "anchors")
    # Written before the join, so that Spark can split the tasks of a very common anchor.
    shared = written(anchors.groupBy("prefix").agg(F.count(F.lit(1)).alias("n"))
                            .where("n > 1").select("prefix"), "shared-anchors")
    places = written(anchors.join(shared, "prefix").groupBy("id")
                            .agg(F.collect_list("place").alias("places")), "anchor-places")
    placed = texts.join(places, "id", "left").select("id", "text", "places", "row")
    node_rows = _node_rows(window, prefix)
    # Documents without places are skipped in the tasks, not by a filter here: both
    # uses of the join then have equal plans and Spark shuffles the texts only once.
    nodes = placed.mapInArrow(lambda it: _grouped(node_rows(it)),
                              "high long, low long, id long, start int")
    firsts = (nodes.groupBy("high", "low").agg(F.min(F.struct("id", "start")).alias("first"))
                   .groupBy(F.col("first.id").alias("id"))
                   .agg(F.collect_list("first.start").alias("firsts")))
    kind = texts.schema["row"].dataType.simpleString()
    return (placed.join(firsts, "id", "left").select("id", "text", "places", "firsts", "row")
                  .mapInArrow(_cut_rows(window, prefix),
                              f"id long, text string, n_words long, n_removed long, row {kind}"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat earlier text, and a digest of the rest."""
    cut = remove_repeats(load(spark, tables_dir, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed",
                      F.sha2(F.array_join(words(F.col("text")), " "), 256).alias("kept_sha256"))
