"""BPE encoding and decoding with a lexicon of frequent words.

The most frequent words of the corpus are compiled, with the ids they encode to,
into a minimal acyclic automaton: words share their beginnings and their ends,
and the way through the automaton counts a word's rank, which leads to its ids.
The automaton is a flat buffer that every Python worker maps into memory.  Words
it does not hold are merged exactly by the vocabulary's rules.
"""

from __future__ import annotations

import mmap
import tempfile
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.common import load, materialize
from sightline.llm.vocabulary import (WordEncoder, load_vocabulary, read_vocabulary, vocabulary_path,
                                      worker_encoder)

LEXICON_WORDS = 65_536
_COUNTED = 300_000     # distinct words counted in a task before they are handed on
_ROWS = 200            # documents per batch of results


def compile_lexicon(entries: dict[bytes, bytes]) -> bytes:
    """The automaton of ``entries`` (word to packed ids) as one buffer.

    States are made from the longest words back: a state whose edges and
    finality are known already is shared.  The buffer starts with the lengths of
    its six arrays: per state its first edge and whether a word ends there; per
    edge its byte, target and the words ranked before it; per word its first id;
    then the ids.
    """
    states: dict[tuple, int] = {}
    listed: list[tuple] = []
    sizes: list[int] = []

    def settle(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, tuple(edges))
        if key not in states:
            states[key] = len(listed)
            listed.append(key)
            sizes.append(final + sum(sizes[t] for _, t in edges))
        return states[key]

    ordered = sorted(entries)
    path: list[list] = [[False, []]]     # open states on the way to the last word
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(final, edges)))

    for word in ordered:
        common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(common)
        path += [[False, []] for _ in word[common:]]
        path[-1][0], last = True, word
    close(0)
    root = settle(*path[0])

    first, labels, targets, skipped = [0], [], [], []
    for final, edges in listed:
        rank = int(final)
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            skipped.append(rank)
            rank += sizes[target]
        first.append(len(labels))
    ends = np.cumsum([0, *(len(entries[w]) // 4 for w in ordered)])
    arrays = [first, [f for f, _ in listed], labels, targets, skipped, ends]
    head = np.array([root, *map(len, arrays)], "<u4").tobytes()
    return head + b"".join(np.array(a, "<u4").tobytes() for a in arrays) + b"".join(entries[w] for w in ordered)


class Lexicon:
    """Looks words up in the buffer of :func:`compile_lexicon`."""

    def __init__(self, buffer):
        view = memoryview(buffer).cast("I")
        self.root, *lengths = view[:7]
        parts, at = [], 7
        for n in lengths:
            parts.append(view[at:at + n])
            at += n
        self.first, self.final, self.labels, self.targets, self.skipped, self.ends = parts
        self.ids = view[at:]

    @classmethod
    def mapped(cls, content: bytes) -> Lexicon:
        """Put the buffer in an unnamed file of this machine and map it into memory."""
        with tempfile.TemporaryFile() as file:
            file.write(content)
            file.flush()
            return cls(mmap.mmap(file.fileno(), len(content), access=mmap.ACCESS_READ))

    def get(self, word: bytes) -> bytes | None:
        state, rank = self.root, 0
        for letter in word:
            end = self.first[state + 1]
            edge = bisect_left(self.labels, letter, self.first[state], end)
            if edge == end or self.labels[edge] != letter:
                return None
            state, rank = self.targets[edge], rank + self.skipped[edge]
        return self.ids[self.ends[rank]:self.ends[rank + 1]].tobytes() if self.final[state] else None


class LexiconEncoder(WordEncoder):
    """Takes the ids of frequent words from the lexicon and merges the others."""

    def __init__(self, merger: WordEncoder, lexicon: Lexicon):
        dict.__init__(self)
        self.merger, self.lexicon = merger, lexicon

    def merge(self, word: bytes) -> bytes:
        return self.lexicon.get(word) or self.merger.merge(word)


def frequent_words(texts: DataFrame, text_col: str, size: int) -> list[bytes]:
    """Up to ``size`` of the most frequent words of all texts, in no order.

    Words of equal frequency are taken together or not at all, and a word seen
    once is never frequent.  The driver gets no more than ``size`` words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").encode("utf-8", "replace").split())
                if len(counts) > _COUNTED:
                    yield rows()
                    counts.clear()
        yield rows()

    counted = texts.select(text_col).mapInArrow(run, "word binary, n long")
    counted = materialize(counted.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))
    # One row per frequency: texts of n words have fewer than sqrt(2n) different ones.
    so_far = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = (counted.groupBy("n").agg(F.count(F.lit(1)).alias("words")).withColumn("so_far", so_far)
                    .where(F.col("so_far") <= size).agg(F.min("n")).first()[0])
    return [bytes(r["word"]) for r in counted.where(F.col("n") >= F.lit(least)).select("word").collect()]


def encode_and_decode(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id",
                      text_col: str = "text", lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``id``, ``ids`` (little-endian unsigned 32-bit integers) and the text ``decoded`` from them.

    Ids and decoded texts equal those of the vocabulary's library without
    special tokens added.  NULL and empty texts have no ids and decode to an
    empty text; one row per input row, whatever its other columns.
    """
    content = read_vocabulary(vocabulary_file)
    merger = WordEncoder(load_vocabulary(content))
    words = frequent_words(docs, text_col, lexicon_words)
    send = docs.sparkSession.sparkContext.broadcast
    lexicon, vocabulary = send(compile_lexicon({w: merger.merge(w) for w in words})), send(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = worker_encoder(vocabulary.value)
        encoder = LexiconEncoder(merger, Lexicon.mapped(lexicon.value))
        tokens = {i: t for t, i in merger.tokenizer.get_vocab(with_added_tokens=True).items()}
        for whole in batches:
            for i in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(i, _ROWS)
                ids = [encoder.encode(t.as_py()) for t in batch.column(1)]
                # The vocabulary names no decoder, so its tokens are joined by spaces.
                decoded = [" ".join(map(tokens.__getitem__, memoryview(x).cast("I"))) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    names=["id", "ids", "decoded"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                .mapInArrow(run, "id long, ids binary, decoded string"))


def document_codes(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    coded = encode_and_decode(load(spark, tables_dir, "documents"), vocabulary_file or vocabulary_path())
    return coded.select(F.col("id").alias("doc_id"),
                        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
