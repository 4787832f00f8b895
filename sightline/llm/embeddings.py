"""Near-duplicate embeddings by an epsilon grid order join.

Two unit vectors have a cosine of at least c exactly when they lie within
sqrt(2 - 2c), epsilon, of each other.  The vectors are sorted by the cells of a
grid with edge epsilon on their leading principal dimensions and cut into blocks
of consecutive vectors, each with the box it fills.  Starting from the whole
sequence paired with itself, intervals are halved again and again, and pairs of
intervals whose boxes are further apart than epsilon are dropped.  Halving goes on
inside the blocks that remain, where boxes are known in more dimensions, and the
vectors of what is left are compared exactly, in double precision.

How much is dropped depends on the vectors: with 40 clear clusters nineteen in twenty
comparisons, and none where vectors point in all directions alike, as no bound can
tell such vectors apart before they are compared.

Equal vectors are compared once.  A pair of blocks returns one row per vector
that has links, with their number and the smallest vector it is connected to
inside the pair, never a row per pair of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm.common import load, materialize, written
from sightline.llm.components import connected_components
from sightline.operators.ranking import add_rank

MIN_COSINE = 0.9
GRID_DIMENSIONS = 8
BLOCK_ROWS = 2_048
BOX_DIMENSIONS = 64    # leading principal dimensions in which the boxes inside a block are known
LEAF_ROWS = 64         # vectors that such a box is made of
_SLACK = 1e-6          # boxes are widened by this much, far above the rounding of a projection


def _numbers(data: list[bytes], kind: str, width: int) -> np.ndarray:
    """Stored vectors as rows of doubles, shorter ones filled up with zeros."""
    rows = np.zeros((len(data), width))
    for i, raw in enumerate(data):
        values = np.frombuffer(raw, kind)
        rows[i, :len(values)] = values
    return rows


def _unit(rows: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _packed(vectors: DataFrame, id_col: str, vector_col: str, kind: str) -> DataFrame:
    """``id`` and ``data``, the vector's bytes; NULL for vectors that can have no links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = []
            for vector in batch.column(1):
                values = np.array([], kind)
                if vector.is_valid and not vector.values.null_count:
                    values = vector.values.to_numpy().astype(kind)
                data.append(values.tobytes() if values.any() and np.isfinite(values).all() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())],
                                             names=["id", "data"])

    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                   .mapInArrow(run, "id long, data binary"))


def _principal_axes(distinct: DataFrame, kind: str, width: int, dimensions: int) -> np.ndarray:
    """The directions in which the unit vectors vary most, from the sums of all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, squares, n = np.zeros(width), np.zeros((width, width)), 0
        for batch in batches:
            if batch.num_rows:
                rows = _unit(_numbers(batch.column(0).to_pylist(), kind, width))
                total, squares, n = total + rows.sum(axis=0), squares + rows.T @ rows, n + len(rows)
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([np.vstack([total, squares]).tobytes()])],
                                         names=["n", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros((width + 1) * width)
        for batch in batches:
            for count, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                n, sums = n + count, sums + np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([sums.tobytes()])], names=["n", "sums"])

    # One table of sums per task, added up in two steps, so that the driver gets a single one.
    kinds = "n long, sums binary"
    whole = (distinct.select("data").mapInArrow(run, kinds).repartition(16).mapInArrow(add, kinds)
                     .repartition(1).mapInArrow(add, kinds).first())
    table = np.frombuffer(whole["sums"]).reshape(width + 1, width) / max(whole["n"], 1)
    _, axes = np.linalg.eigh(table[1:] - np.outer(table[0], table[0]))
    return axes[:, ::-1][:, :dimensions]


def _blocks(distinct: DataFrame, kind: str, width: int, axes: np.ndarray, epsilon: float,
            block_rows: int) -> DataFrame:
    """Blocks of consecutive vectors in grid order, with their boxes, written to the shared folder."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                spots = _unit(_numbers(batch.column(2).to_pylist(), kind, width)) @ axes
                cells = np.floor(spots / epsilon).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(cells), pa.list_(pa.int32())),
                     pa.array(list(spots), pa.list_(pa.float64()))],
                    names=["node", "copies", "data", "cell", "spot"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block(rows: pa.Table) -> pa.RecordBatch:
            spots = np.array(rows["spot"].to_pylist())
            return pa.RecordBatch.from_arrays(
                [pa.array([rows[c].to_pylist()]) for c in ("node", "copies", "data")]
                + [pa.array([spots.min(axis=0).tolist()]), pa.array([spots.max(axis=0).tolist()])],
                names=["nodes", "copies", "data", "low", "high"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= block_rows:
                rows = pa.Table.from_batches(held)
                whole = rows.num_rows // block_rows * block_rows
                for i in range(0, whole, block_rows):
                    yield block(rows.slice(i, block_rows))
                held = rows.slice(whole).to_batches()
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    placed = distinct.select("node", "copies", "data").mapInArrow(
        place, "node long, copies long, data binary, cell array<int>, spot array<double>")
    made = placed.orderBy("cell", "node").mapInArrow(
        cut, "nodes array<long>, copies array<long>, data array<binary>, low array<double>, high array<double>")
    return written(made.withColumn("first", F.get("nodes", 0)), "embedding-blocks")


def _apart(low: Column, high: Column, other_low: Column, other_high: Column) -> Column:
    """Squared distance between two boxes."""
    gaps = F.transform(F.arrays_zip(low.alias("a"), high.alias("b"), other_low.alias("c"), other_high.alias("d")),
                       lambda z: F.greatest(z["c"] - z["b"], z["a"] - z["d"], F.lit(0.0)))
    return F.aggregate(gaps, F.lit(0.0), lambda total, g: total + g * g)


def _near_blocks(boxes: DataFrame, epsilon: float) -> DataFrame:
    """``a`` <= ``b``: pairs of blocks that may hold near vectors, found from the whole sequence down.

    ``boxes`` has ``at`` (0, 1, ... in grid order), ``low`` and ``high``.
    """
    dimensions = len(boxes.select("low").first()[0])
    levels, count = [boxes], boxes.count()
    while count > 1:
        halves = levels[-1].groupBy(F.shiftright("at", 1).alias("at")).agg(
            F.array(*[F.min(F.get("low", i)) for i in range(dimensions)]).alias("low"),
            F.array(*[F.max(F.get("high", i)) for i in range(dimensions)]).alias("high"))
        levels.append(materialize(halves))
        count = (count + 1) // 2
    pairs = levels.pop().select(F.col("at").alias("a"), F.col("at").alias("b"))
    while levels:
        parts = levels.pop()
        for side in ("a", "b"):
            inner = parts.select(F.shiftright("at", 1).alias(side), F.col("at").alias(f"{side}_at"),
                                 F.col("low").alias(f"{side}_low"), F.col("high").alias(f"{side}_high"))
            pairs = pairs.join(inner, side).drop(side)
        near = _apart(*map(F.col, ("a_low", "a_high", "b_low", "b_high"))) <= (epsilon + _SLACK) ** 2
        pairs = materialize(pairs.where((F.col("a_at") <= F.col("b_at")) & near)
                                 .select(F.col("a_at").alias("a"), F.col("b_at").alias("b")))
    return pairs


def near_leaves(a: np.ndarray, b: np.ndarray, axes: np.ndarray, epsilon: float,
                leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """For runs of consecutive unit vectors in ``a`` and ``b``, whether their boxes are within epsilon."""
    boxes = []
    for rows in (a, b):
        spots, starts = rows @ axes, np.arange(0, len(rows), leaf_rows)
        boxes.append((np.minimum.reduceat(spots, starts), np.maximum.reduceat(spots, starts)))
    (a_low, a_high), (b_low, b_high) = boxes
    gaps = np.maximum(np.maximum(a_low[:, None] - b_high[None], b_low[None] - a_high[:, None]), 0)
    return (gaps * gaps).sum(axis=2) <= (epsilon + _SLACK) ** 2


def _near(a: np.ndarray, b: np.ndarray, axes: np.ndarray, min_cosine: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of at least ``min_cosine``."""
    leaves = near_leaves(a, b, axes, float(np.sqrt(2 - 2 * min_cosine)))
    if leaves.mean() > 0.5:
        return a @ b.T >= min_cosine      # one large product is faster than many small ones
    near = np.zeros((len(a), len(b)), bool)
    for i, wanted in enumerate(leaves):
        cols = np.flatnonzero(np.repeat(wanted, LEAF_ROWS)[:len(b)])
        rows = slice(i * LEAF_ROWS, (i + 1) * LEAF_ROWS)
        near[rows, cols] = a[rows] @ b[cols].T >= min_cosine
    return near


def _compare(kind: str, width: int, min_cosine: float, axes: np.ndarray):
    """Links inside a pair of blocks: per linked vector their number and a connected smaller vector."""
    def links(a: tuple, b: tuple, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        near = _near(a[2], b[2], axes, min_cosine)
        if same:
            np.fill_diagonal(near, False)
        rows, cols = np.nonzero(near)
        left, right = a[0].copy(), b[0].copy()
        while len(rows):
            before = left.sum(dtype=object), right.sum(dtype=object)
            np.minimum.at(left, rows, right[cols])
            np.minimum.at(right, cols, left[rows])
            if before == (left.sum(dtype=object), right.sum(dtype=object)):
                break
        found = near.any(axis=1)
        yield a[0][found], (near @ b[1])[found], left[found]
        if not same:
            found = near.any(axis=0)
            yield b[0][found], (a[1] @ near)[found], right[found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = [batch.column(c)[i].as_py() for c in range(8)]
                a, b = ((np.array(row[c], np.int64), np.array(row[c + 1], np.int64),
                         _unit(_numbers(row[c + 2], kind, width))) for c in (2, 5))
                for node, n, label in links(a, b, row[0] == row[1]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(node), pa.array(n.astype(np.int64)), pa.array(label)],
                        names=["node", "n", "label"])
    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 min_cosine: float = MIN_COSINE, dimensions: int = GRID_DIMENSIONS,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``id``, ``n_links`` (vectors linked to it) and ``component`` (smallest id reachable).

    Two vectors are linked when their cosine is at least ``min_cosine``.  A
    vector that is NULL, empty, all zeros, or holds a NULL or non-finite number
    has no links and is its own component.  Vectors of different lengths are
    compared as if the shorter one ended in zeros.  One row per input row; other
    columns are ignored.  Ids must be unique and not NULL.
    """
    element = vectors.schema[vector_col].dataType.elementType
    kind = "<f4" if isinstance(element, T.FloatType) else "<f8"
    packed = materialize(_packed(vectors, id_col, vector_col, kind))
    distinct = materialize(packed.where(F.col("data").isNotNull() & F.col("id").isNotNull()).groupBy("data")
                                 .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")))
    longest = distinct.agg(F.max(F.octet_length("data"))).first()[0]
    if longest is None:
        return packed.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    width, epsilon = longest // np.dtype(kind).itemsize, float(np.sqrt(2 - 2 * min_cosine))
    axes = _principal_axes(distinct, kind, width, min(max(BOX_DIMENSIONS, dimensions), width))
    blocks = _blocks(distinct, kind, width, axes[:, :dimensions], epsilon, block_rows)
    # The order of blocks follows the grid order of their corners.
    boxes = materialize(add_rank(blocks.select("first", "low", "high"), [F.col("low"), F.col("first")], "at")
                        .withColumn("at", F.col("at") - 1))
    pairs = _near_blocks(boxes.select("at", "low", "high"), epsilon)
    for side in ("a", "b"):
        stored = blocks.join(boxes.select("first", F.col("at").alias(side)), "first").select(
            side, *[F.col(c).alias(f"{side}_{c}") for c in ("nodes", "copies", "data")])
        pairs = pairs.join(stored, side)
    columns = ["a", "b", *[f"{s}_{c}" for s in "ab" for c in ("nodes", "copies", "data")]]
    linked = materialize(pairs.select(*columns).mapInArrow(
        _compare(kind, width, min_cosine, axes), "node long, n long, label long"))
    counts = linked.groupBy("node").agg(F.sum("n").alias("n"))
    labels = connected_components(linked, "node", "label")
    nodes = (distinct.join(counts, "node", "left").join(labels, "node", "left")
                     .select("data", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                             F.coalesce("component", "node").alias("component")))
    return packed.join(nodes, "data", "left").select(
        "id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's number of near vectors and its group; the smallest id of a group is kept."""
    return near_vectors(load(spark, tables_dir, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))
