"""How far the sources of a language differ in the words they use.

Only terms that enough documents of a language have are compared.  They are found
without ever counting the endless tail of rare ones: first, documents are counted
for short byte prefixes of terms.  A term cannot be in more documents than its
prefix, so prefixes below the threshold are dropped, and only terms behind the
others are counted by a much longer prefix, until whole terms are left.

What survives a level reaches the next one as a bitmap of hashes with a fixed size,
whatever the number of terms.  A term that is let through by a clash of hashes is
counted like any other and dropped by its own count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.common import load, materialize
from sightline.operators.sizes import fits_broadcast

MIN_DOCS = 30
TOP_TERMS = 50
SMOOTHING = 5             # occurrences that every kept term has on top in every source
UNITS = 1_000_000_000     # a share of 1
FIRST_PREFIX = 6          # bytes
GROWTH = 4                # how much longer the prefixes of the next level are; each level reads the texts again
FILTER_BITS = 1 << 26
HELD = 100_000            # prefixes of a language that a task remembers
PIECE_BYTES = 4 << 20     # text whose terms a task holds at once
_END = b"\0"              # follows a whole term, and is in none

# Terms are runs of ASCII letters, lower-cased, and of all characters beyond ASCII.
_GAP = 32
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else _GAP for b in range(256))


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The terms of texts in UTF-8, repeats included, and the distinct ones among them.

    The first two arrays give each term's text and its place among the distinct terms.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    begins = edges[:-1] - edges[0]
    data = b"" if data is None else data.slice(edges[0], edges[-1] - edges[0]).to_pybytes()
    letters = np.frombuffer(data.translate(_TERM_BYTES), np.uint8)
    inside = letters != _GAP
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    filled = begins[begins < len(letters)]
    first[filled] = inside[filled]    # no term goes on from one text into the next
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    start = np.flatnonzero(first)
    ends = np.zeros(len(start) + 1, np.int32)
    np.cumsum(np.flatnonzero(last) + 1 - start, out=ends[1:])
    found = pa.Array.from_buffers(
        pa.binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(letters[inside])]).dictionary_encode()
    return np.searchsorted(begins, start, "right") - 1, found.indices.to_numpy(), found.dictionary


def hash_filter(keys: DataFrame) -> bytes:
    """A bitmap of ``FILTER_BITS`` bits with one set for each ``lang`` and ``prefix``."""
    place = F.xxhash64(F.concat(F.col("lang").cast("binary"), F.lit(_END), "prefix")).bitwiseAND(FILTER_BITS - 1) + 1
    parts = (keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    size = len(parts[0].bits) if parts else 1
    whole = bytearray(FILTER_BITS // 8)
    for part, bits in parts:
        whole[(part - 1) * size:part * size] = bits
    return bytes(whole)


def _ended(terms: pa.Array) -> pa.Array:
    """Terms with the mark that follows a whole term."""
    return pc.binary_join_element_wise(terms, _END, b"")


def _objects(keys: pa.Array) -> np.ndarray:
    return keys.to_numpy(zero_copy_only=False)


class _Passed(dict):
    """Whether a prefix of one language is in the bitmap, remembered for the prefixes seen."""

    def __init__(self, lang: str, bits: bytes):
        super().__init__()
        self.lang, self.bits = lang.encode() + _END, bits

    def __missing__(self, prefix: bytes) -> bool:
        place = xxhash.xxh64_intdigest(self.lang + prefix, 42) & (FILTER_BITS - 1)
        if len(self) >= HELD:
            self.clear()
        self[prefix] = found = bool(self.bits[place >> 3] >> (place & 7) & 1)
        return found


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """The documents by language, in pieces of about ``PIECE_BYTES`` of text."""
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique():
            docs = batch.filter(pc.equal(langs, lang))
            piece = np.cumsum(pc.binary_length(docs.column("text")).to_numpy(), dtype=np.int64) // PIECE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(piece)]
            for start, end in pairwise(cuts):
                yield lang.as_py(), docs.slice(start, end - start)


def _prefix_counts(docs: DataFrame, length: int, shorter: int, survivors) -> DataFrame:
    """``lang``, ``prefix`` and ``docs``: documents with a term behind a surviving shorter prefix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed: dict[str, _Passed] = {}
        for lang, piece in _pieces(batches):
            text, place, terms = terms_of(piece.column("text"))
            if shorter:
                if lang not in passed:
                    passed[lang] = _Passed(lang, survivors.value)
                known = passed[lang]
                before = pc.binary_slice(_ended(terms), 0, shorter).dictionary_encode()
                kept = np.array([not p.endswith(_END) and known[p] for p in _objects(before.dictionary)], bool)
                goes_on = kept[before.indices.to_numpy()][place]
                text, place = text[goes_on], place[goes_on]
            prefixes = pc.binary_slice(_ended(terms), 0, length).dictionary_encode()
            size = len(prefixes.dictionary)
            both = np.sort(text * size + prefixes.indices.to_numpy()[place])
            n = np.bincount(both[np.diff(both, prepend=-1) > 0] % size, minlength=size)
            found = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(found)), prefixes.dictionary.take(pa.array(found)), pa.array(n[found])],
                names=["lang", "prefix", "docs"])

    return (docs.select("lang", "text").mapInArrow(run, "lang string, prefix binary, docs long")
                .groupBy("lang", "prefix").agg(F.sum("docs").alias("docs")))


def frequent_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang`` and ``prefix`` (a term and the end mark) of terms in at least ``min_docs`` documents.

    ``docs`` has ``lang`` and ``text`` in UTF-8, both without NULLs.
    """
    length, shorter, survivors, levels = FIRST_PREFIX, 0, None, []
    while True:
        level = materialize(_prefix_counts(docs, length, shorter, survivors).where(F.col("docs") >= min_docs))
        whole = F.substring("prefix", -1, 1) == F.lit(_END)
        levels.append(level.where(whole).select("lang", "prefix"))
        open_ = level.where(~whole)
        if open_.isEmpty():
            return reduce(DataFrame.union, levels)
        survivors = docs.sparkSession.sparkContext.broadcast(hash_filter(open_))
        length, shorter = GROWTH * length, length


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``prefix`` and ``n``: how often each source uses each of its language's terms."""
    kept = docs.sparkSession.sparkContext.broadcast(hash_filter(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed: dict[str, _Passed] = {}
        for lang, piece in _pieces(batches):
            if lang not in passed:
                passed[lang] = _Passed(lang, kept.value)
            text, place, found = terms_of(piece.column("text"))
            keys, size = _ended(found), len(found)
            known = passed[lang]
            counted = np.array([known[key] for key in _objects(keys)], bool)[place]
            sources = piece.column("source").dictionary_encode()
            source = sources.indices.to_numpy().astype(np.int64)[text[counted]]
            both, n = np.unique(source * size + place[counted], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(both)), sources.dictionary.take(pa.array(both // size)),
                 keys.take(pa.array(both % size)), pa.array(n)], names=["lang", "source", "prefix", "n"])

    if fits_broadcast(terms):
        terms = F.broadcast(terms)
    return (docs.select("lang", "source", "text")
                .mapInArrow(run, "lang string, source string, prefix binary, n long")
                .groupBy("lang", "source", "prefix").agg(F.sum("n").alias("n"))
                .join(terms, ["lang", "prefix"], "left_semi"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """A smoothed share in billionths, rounded down, plus one; exact for counts of any size."""
    return F.lit(1) + F.call_function(
        "div", (n + SMOOTHING).cast("decimal(38,0)") * F.lit(UNITS), (total + SMOOTHING * terms).cast("decimal(38,0)"))


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over terms of the differences between the shares of every two sources of a language."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs):
            rows = batch.filter(pa.array(langs == lang))
            absent = np.array(rows.column(1)[0].as_py(), np.int64)
            shares = np.tile(absent, (rows.num_rows, 1))
            found = rows.column(2)
            line = np.repeat(np.arange(rows.num_rows), found.value_lengths().to_numpy())
            place, value = (x.to_numpy() for x in found.flatten().flatten())
            shares[line, place] = value
            total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
            for i in range(len(absent)):
                total[i] += np.abs(shares - shares[:, i:i + 1]).sum(axis=0)
    for lang, total in sums.items():
        for i, row in enumerate(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(row), pa.string()), pa.array(np.full(len(row), i, np.int32)),
                 pa.array(np.arange(len(row), dtype=np.int32)), pa.array(row)], names=["lang", "a", "b", "value"])


def compare_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                    min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` has every other source of the language as ``item`` and the sum
    of the differences between their shares of all kept terms.  Part ``term`` has
    the terms that the source uses more than its language does, and by how much,
    up to ``top_terms``.  Ranks start at the greatest value; ties go by item.

    NULL texts, languages and sources count as empty ones.  Sources without any
    kept term still appear; an empty table gives an empty result.  Other columns
    are ignored.
    """
    def given(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    docs = docs.select(given(lang_col).alias("lang"), given(source_col).alias("source"),
                       given(text_col).cast("binary").alias("text"))
    terms = materialize(frequent_terms(docs, min_docs))
    counts = materialize(term_counts(docs, terms))
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_order = Window.partitionBy("lang").orderBy("source")
    sources = materialize(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
            .fillna(0, ["total", "terms"]).withColumn("place", F.row_number().over(in_order) - 1))

    # The tables of languages hold no more than that of the sources.
    few = fits_broadcast(sources)

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if few else df

    shares = counts.join(small(sources), ["lang", "source"]).withColumn(
        "p", share(F.col("n"), F.col("total"), F.col("terms")))
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    langs = materialize(
        sources.groupBy("lang").agg(
            F.sort_array(F.collect_list(F.struct("place", "source", absent.alias("p")))).alias("all"),
            F.sum("total").alias("lang_total"), F.max("terms").alias("terms")))

    by_term = shares.groupBy("lang", "prefix").agg(F.collect_list(F.struct("place", "p")).alias("found"))
    sums = (by_term.join(small(langs.select("lang", F.col("all.p").alias("absent"))), "lang")
                   .select("lang", "absent", "found").mapInArrow(_distances, "lang string, a int, b int, value long")
                   .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    every_two = (langs.select("lang", "all", F.explode("all").alias("x"))
                      .select("lang", "x", F.explode("all").alias("y")).where("x.place != y.place")
                      .select("lang", F.col("x.source").alias("source"), F.col("y.source").alias("item"),
                              F.col("x.place").alias("a"), F.col("y.place").alias("b")))
    pairs = (every_two.join(sums, ["lang", "a", "b"], "left")
                      .select("lang", "source", F.lit("pair").alias("part"), "item",
                              F.coalesce("value", F.lit(0)).alias("value")))

    usual = (counts.groupBy("lang", "prefix").agg(F.sum("n").alias("n"))
                   .join(small(langs.select("lang", "lang_total", "terms")), "lang")
                   .select("lang", "prefix", share(F.col("n"), F.col("lang_total"), F.col("terms")).alias("q")))
    term = F.expr("substring(prefix, 1, length(prefix) - 1)").cast("string")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = (shares.join(usual, ["lang", "prefix"]).where("p > q")
                     .select("lang", "source", F.lit("term").alias("part"), term.alias("item"),
                             (F.col("p") - F.col("q")).alias("value"))
                     .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms))
    return pairs.withColumn("rank", F.row_number().over(ranked)).union(typical)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ, by pairs and by their typical terms."""
    return compare_sources(load(spark, tables_dir, "documents"))
