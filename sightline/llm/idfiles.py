"""Token ids in compressed byte planes.

Documents are encoded in the order of their ids and their token ids laid end to
end.  The rows of the written Parquet table are chunks of whole documents.  In a
chunk, the ids are cut into blocks of fixed size; each block is transposed, so
that the lowest bytes of all its ids come first, then the second lowest, and so
on, and each of these planes is compressed by itself.  High bytes, which hardly
vary, shrink to almost nothing.  A chunk carries the index of its documents, so
any part of the table can be read without the rest.

Chunks are written by Spark's own writer: a task that is lost and repeated
leaves no partial or double chunk, and any file system that Spark reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.common import load
from sightline.llm.vocabulary import read_vocabulary, vocabulary_path, worker_encoder
from sightline.session import work_dir

BLOCK = 65_536         # ids that are transposed together
CHUNK = 1_000_000      # a chunk ends with the document that reaches this many ids
END_ID = 1
TASK_BYTES = 32 << 20  # text that a task encodes, about
_WIDTH = 4             # bytes of an id
_CHUNK_SCHEMA = ("part int, chunk int, n_ids long, doc_ids array<long>, lengths array<long>, "
                 "planes array<binary>")


def pack_ids(ids: bytes, block: int = BLOCK, level: int = 3) -> list[bytes]:
    """Compressed byte planes, four per block, of ids given as little-endian 32-bit integers."""
    press = zstandard.ZstdCompressor(level=level).compress
    values = np.frombuffer(ids, np.uint8).reshape(-1, _WIDTH)
    return [press(np.ascontiguousarray(values[i:i + block, b]).tobytes())
            for i in range(0, len(values), block) for b in range(_WIDTH)]


def unpack_ids(planes: list[bytes]) -> bytes:
    """The ids that :func:`pack_ids` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    blocks = []
    for i in range(0, len(planes), _WIDTH):
        columns = [np.frombuffer(expand(p), np.uint8) for p in planes[i:i + _WIDTH]]
        blocks.append(np.stack(columns, axis=1).tobytes())
    return b"".join(blocks)


def _chunk_rows(vocabulary, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def row(part: int, chunk: int, docs: list[int], ids: list[bytes]) -> pa.RecordBatch:
        lengths = [len(x) // _WIDTH for x in ids]
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), pa.array([sum(lengths)], pa.int64()),
             pa.array([docs], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
             pa.array([pack_ids(b"".join(ids))], pa.list_(pa.binary()))],
            names=["part", "chunk", "n_ids", "doc_ids", "lengths", "planes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, chunk = worker_encoder(vocabulary.value).encode, TaskContext.get().partitionId(), 0
        docs: list[int] = []
        ids: list[bytes] = []
        held = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                ids.append(encode(text.as_py()) + end)
                held += len(ids[-1]) // _WIDTH
                if held >= CHUNK:
                    yield row(part, chunk, docs, ids)
                    chunk, docs, ids, held = chunk + 1, [], [], 0
        if docs:
            yield row(part, chunk, docs, ids)
    return run


def _tasks(texts: DataFrame, task_bytes: int) -> int:
    """How many tasks encode the texts, so that a task's share stays the same as the table grows."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(-(-size // task_bytes), int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def write_ids(docs: DataFrame, path: str, vocabulary_file: str, id_col: str = "doc_id",
              text_col: str = "text", end_id: int = END_ID, task_bytes: int = TASK_BYTES) -> None:
    """Encode all documents and write their ids to ``path`` in ascending order of ``id_col``.

    ``end_id`` follows each document.  NULL and empty texts are written as the
    end id alone; an empty table gives an empty one; other columns are left out.
    Ids must be unique and not NULL.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    (texts.repartitionByRange(_tasks(texts, task_bytes), "id").sortWithinPartitions("id")
          .mapInArrow(_chunk_rows(vocabulary, end_id), _CHUNK_SCHEMA)
          .write.parquet(path))


def _document_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            part, chunk, docs, lengths, planes = (batch.column(c)[i].as_py() for c in range(5))
            ids, ends = unpack_ids(planes), np.cumsum(lengths)
            for a in range(0, len(docs), 500):
                b = min(a + 500, len(docs))
                cut = [ids[_WIDTH * (e - n):_WIDTH * e] for e, n in zip(ends[a:b].tolist(), lengths[a:b])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * (b - a), pa.int32()), pa.array([chunk] * (b - a), pa.int32()),
                     pa.array(docs[a:b], pa.int64()),
                     pa.array(ends[a:b] - np.array(lengths[a:b], np.int64), pa.int64()),
                     pa.array(cut, pa.binary())], names=["part", "chunk", "id", "place", "ids"])


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit)."""
    chunks = spark.read.schema(_CHUNK_SCHEMA).parquet(path)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("chunk")) - F.col("n_ids")
    starts = (chunks.select("part", "chunk", within.alias("within")).join(parts, "part")
                    .select("part", "chunk", (F.col("before") + F.col("within")).alias("first")))
    rows = chunks.select("part", "chunk", "doc_ids", "lengths", "planes").mapInArrow(
        _document_rows, "part int, chunk int, id long, place long, ids binary")
    return rows.join(starts, ["part", "chunk"]).select(
        "id", (F.col("first") + F.col("place")).alias("start"), "ids")


def document_ids(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Write all documents as token ids, read them back, and give each one's place and checksum."""
    path = work_dir(spark, "token-ids")
    write_ids(load(spark, tables_dir, "documents"), path, vocabulary_file or vocabulary_path())
    return read_ids(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / _WIDTH).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
