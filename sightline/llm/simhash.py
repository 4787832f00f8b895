"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; documents with nearly the same word
shingles get fingerprints that differ in few bits.  Pairs within a maximum
distance are found with the generalised pigeonhole principle: the bits are cut
into groups, each with its own threshold, such that any two fingerprints within
the maximum distance must agree up to the threshold in at least one group.
Correlated bits share a group, and the thresholds are those with the lowest
estimated number of rows to probe and candidates to verify.

Only distinct fingerprints are compared, so a text with very many copies costs
one comparison.  A bucket that holds more distinct fingerprints than
``bucket_limit`` is not paired up; its members are linked through the
fingerprints half-way between them, which finds the same links with work that
grows in proportion to the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import load, materialize
from sightline.llm.components import connected_components

BITS = 64
HASH_SEED = 42
SAMPLE = 2_000        # fingerprints (up to twice as many) compared with each other to estimate candidate counts
BUCKET_LIMIT = 200    # distinct fingerprints of a bucket that are compared pair by pair
_SLICE = 65_536       # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: bit i is set when it is set in over half of the shingle hashes.

    A-Z are lower-cased; a text with fewer words than ``shingle`` is one
    shingle; NULL or a text without words gives 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    if len(parts) <= shingle:
        hashes = [digest(line, HASH_SEED)]
    else:
        hashes = [digest(line[a:b - 1], HASH_SEED) for a, b in zip(starts, ends[shingle - 1:])]
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _SLICE):
        block = np.array(hashes[i:i + _SLICE], dtype="<u8")
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))],
                names=["id", "fingerprint"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, "id long, fingerprint long")


def group_bits(sample: np.ndarray, n_groups: int) -> list[list[int]]:
    """Cut the bit positions into equal groups, putting correlated bits together."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little").astype(float)
    bits -= bits.mean(axis=0)
    scale = np.sqrt((bits ** 2).sum(axis=0))
    scale[scale == 0] = 1
    related = np.abs((bits / scale).T @ (bits / scale))
    np.fill_diagonal(related, 0)
    free, groups = list(range(BITS)), []
    for g in range(n_groups):
        size = len(free) // (n_groups - g)
        group = [free.pop(int(np.argmax(related[free][:, free].sum(axis=1))))]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(related[free][:, group].sum(axis=1)))))
        groups.append(sorted(group))
    return groups


def plan_groups(sample: np.ndarray, total: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with thresholds that together find every pair within ``max_distance``.

    Thresholds t with sum(t + 1) = max_distance + 1 suffice: a pair that exceeds
    all of them differs in more bits.  For each number of groups, dynamic
    programming shares out those units at the lowest cost, the cost being
    probes sent plus candidates expected; candidates are estimated from all
    pairs of the sample, and never below what independent bits would give.
    """
    units, best = max_distance + 1, None
    left, right = np.triu_indices(len(sample), 1)
    differing = sample[left] ^ sample[right]
    for n_groups in range(1, units + 1):
        groups = group_bits(sample, n_groups)
        states: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            mask = np.uint64(sum(1 << b for b in group))
            apart = np.bitwise_count(differing & mask)
            following: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, thresholds) in states.items():
                for t in range(-1, units - used):
                    probes = sum(comb(len(group), k) for k in range(t + 1))
                    share = max(float((apart <= t).mean()) if len(apart) else 0.0,
                                probes / 2.0 ** len(group)) if t >= 0 else 0.0
                    now = cost + (total * (probes + 1.0) if t >= 0 else 0.0) + share * total ** 2 / 2
                    if used + t + 1 not in following or now < following[used + t + 1][0]:
                        following[used + t + 1] = (now, [*thresholds, t])
            states = following
        cost, thresholds = states[units]
        if best is None or cost < best[0]:
            best = (cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0])
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _flips(positions: list[int], most: int) -> list[tuple[int, int]]:
    """(number of flips, mask) for every way to flip up to ``most`` of the positions."""
    return [(k, _signed(sum(1 << b for b in chosen)))
            for k in range(most + 1) for chosen in combinations(positions, k)]


def _with_flips(prints: DataFrame, key, flips: list[tuple[int, int]]) -> DataFrame:
    options = F.array(*[F.struct(F.lit(k).alias("flips"), F.lit(m).cast("long").alias("mask"))
                        for k, m in flips])
    return (prints.select("*", F.explode(options).alias("o"))
                  .select(*prints.columns, "o.flips", key.bitwiseXOR(F.col("o.mask")).alias("key")))


def near_links(prints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT,
               sample: int = SAMPLE) -> DataFrame:
    """Links that connect all distinct fingerprints within ``max_distance`` bits.

    ``prints`` has one row per ``fingerprint`` with a unique long ``node``.
    Returns ``a`` and ``b`` (nodes).  Every pair returned is within the
    distance, except that members of an overfull bucket are linked to one
    nearby member rather than to all, which leaves the components the same.
    """
    total = prints.count()
    # Drawn by hash, so that no task sends more than its share to the driver.
    drawn = F.pmod(F.xxhash64("fingerprint"), F.lit(max(total // sample, 1))) == 0
    rows = prints.where(drawn).select("fingerprint").collect()
    known = np.array([r["fingerprint"] for r in rows] or [0], np.int64).view(np.uint64)
    index, probes = None, None
    for number, (group, threshold) in enumerate(plan_groups(known, total, max_distance)):
        key = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in group))).cast("long"))
        place = F.lit(number).alias("part")
        stored = prints.select(place, key.alias("key"), "fingerprint", "node")
        sent = (_with_flips(prints, key, _flips(group, threshold))
                .select(place, "key", F.col("fingerprint").alias("other"), F.col("node").alias("b")))
        index = stored if index is None else index.union(stored)
        probes = sent if probes is None else probes.union(sent)
    crowded = materialize(index.groupBy("part", "key").agg(F.count(F.lit(1)).alias("size"))
                               .where(F.col("size") > bucket_limit).select("part", "key"))
    pairs = (index.join(crowded, ["part", "key"], "left_anti").join(probes, ["part", "key"])
                  .where((F.col("fingerprint") != F.col("other"))
                         & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance))
                  .select(F.col("node").alias("a"), "b"))
    inside = (probes.join(crowded, ["part", "key"], "left_semi")
                    .select(F.col("other").alias("fingerprint"), F.col("b").alias("node")).distinct())
    return pairs.union(_links_by_midpoints(inside, max_distance)).distinct()


def _links_by_midpoints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links with the same components as all pairs within ``max_distance``, without pairing.

    Two fingerprints are within the distance exactly when some value lies at
    most half of it (rounded down) from one and half of it (rounded up) from
    the other.  Each such value links its neighbours to the smallest of the
    closer ones.
    """
    near, far = max_distance // 2, (max_distance + 1) // 2
    values = _with_flips(prints, F.col("fingerprint"), _flips(list(range(BITS)), far))
    centres = (values.groupBy("key")
                     .agg(F.min(F.when(F.col("flips") <= near, F.col("node"))).alias("centre"),
                          F.count(F.lit(1)).alias("n"))
                     .where((F.col("n") > 1) & F.col("centre").isNotNull()).select("key", "centre"))
    return (values.join(centres, "key").where(F.col("node") != F.col("centre"))
                  .select(F.col("centre").alias("a"), F.col("node").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_distance: int = 2,
                    bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """``id``, ``fingerprint`` (long) and ``component``, the smallest id reachable by links.

    One row per input row.  NULL and empty texts have fingerprint 0 and are
    linked like any other; an empty table gives an empty result; other columns
    of ``docs`` are ignored, whatever their names.  Ids should be unique and
    not NULL; rows that repeat an id share its component.
    """
    marked = materialize(with_fingerprints(docs, id_col, text_col, shingle))
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("node")))
    found = connected_components(near_links(prints, max_distance, bucket_limit), "a", "b")
    labels = prints.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component"))
    return marked.join(labels, "fingerprint").select("id", "fingerprint", "component")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group of near copies.

    Rows without an id belong to no group and are all kept.
    """
    groups = near_duplicates(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle, max_distance)
    copies = groups.where("id <> component").select(F.col("id").alias("__copy"))
    return docs.join(copies, F.col(id_col) == F.col("__copy"), "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    found = near_duplicates(load(spark, tables_dir, "documents"), shingle=3, max_distance=2)
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
