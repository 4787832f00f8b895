"""Documents rearranged for fill-in-the-middle training.

A document is cut at two places between units (lines, words or sentences) into
prefix, middle and suffix, which are then written in an order that lets a model
learn to fill the gap.

Cuts are found on a wavelet matrix: every byte of the texts is put into a class
(line break, white space, sentence end, inside of a character, ...), and the
matrix counts a class up to any place in a few steps.  Sums of such counts say how
many units end before a place.  Where one class ends the units, a select finds a
cut directly; otherwise the place is found by bisection on the sums.  One matrix
covers many texts, and all their cuts are looked up together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import load

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
INFILL_PERCENT = 100     # documents that are rearranged at all
SUFFIX_FIRST_PERCENT = 50
MATRIX_BYTES = 4_000_000     # texts that share one wavelet matrix; a longer text has its own

# Classes of bytes in UTF-8.
INSIDE, LINE_BREAK, SPACE, SENTENCE_END, OTHER = range(5)
_CLASS = np.full(256, OTHER, np.uint8)
_CLASS[0x80:0xC0] = INSIDE          # the second and later bytes of a character
_CLASS[0x0A] = LINE_BREAK
_CLASS[[0x09, 0x0B, 0x0C, 0x0D, 0x20]] = SPACE
_CLASS[[0x21, 0x2E, 0x3F]] = SENTENCE_END
# Classes whose bytes end a unit.
UNITS = {"line": (LINE_BREAK,), "word": (SPACE, LINE_BREAK), "sentence": (SENTENCE_END, LINE_BREAK)}


class _Level:
    """One bit per place, with the ones before every 64th place counted."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        counts = np.bitwise_count(self.words)
        self.before = np.cumsum(counts, dtype=np.int64) - counts
        self.zeros = len(bits) - int(counts.sum(dtype=np.int64))

    def ones(self, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` places are one."""
        low = (np.uint64(1) << (at % 64).astype(np.uint64)) - np.uint64(1)
        return self.before[at // 64] + np.bitwise_count(self.words[at // 64] & low)


class WaveletMatrix:
    """Counts and finds values below 2**bits in a sequence; all methods take arrays of places."""

    def __init__(self, values: np.ndarray, bits: int = 3):
        self.size, self.bits, self.levels = len(values), bits, []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append(_Level(ones))
            values = np.concatenate([values[~ones], values[ones]])

    def _down(self, value: int, at: np.ndarray) -> np.ndarray:
        for bit, level in zip(reversed(range(self.bits)), self.levels):
            ones = level.ones(at)
            at = level.zeros + ones if value >> bit & 1 else at - ones
        return at

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How often ``value`` is among the first ``at`` places."""
        return self._down(value, at) - self._down(value, np.zeros(1, np.int64))

    def select(self, value: int, nth: np.ndarray) -> np.ndarray:
        """The place of the ``nth`` occurrence of ``value``, counted from 0, which must exist."""
        at = self._down(value, np.zeros(1, np.int64)) + nth
        for bit, level in enumerate(reversed(self.levels)):
            one = value >> bit & 1
            wanted = at - level.zeros if one else at
            at = first_place(lambda p: level.ones(p + 1) if one else p + 1 - level.ones(p + 1),
                             wanted + 1, np.zeros_like(wanted), np.full_like(wanted, self.size - 1))
        return at


def first_place(count, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """By bisection, the first place from ``low`` to ``high`` where a growing ``count`` reaches ``wanted``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        reached = count(middle) >= wanted
        high = np.where(open_ & reached, middle, high)
        low = np.where(open_ & ~reached, middle + 1, low)
    return low


class Cuts(NamedTuple):
    """Per text: its units, and for both cuts the bytes and characters before them."""
    units: np.ndarray
    bytes: np.ndarray
    characters: np.ndarray


def find_cuts(data: np.ndarray, ends: np.ndarray, draws: np.ndarray, unit: str = "line") -> Cuts:
    """Cut each text after ``draws % (units + 1)`` of its units.

    ``data`` holds the texts end to end as UTF-8, ``ends`` where each one ends,
    ``draws`` two whole numbers per text.  A unit ends with a byte of its classes;
    what follows the last such byte is a unit too.
    """
    classes = UNITS[unit]
    matrix = WaveletMatrix(_CLASS[data])
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)

    def passed(at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(c, at) for c in classes)

    before, closed = passed(starts), passed(ends)
    last = np.zeros(len(ends), bool)
    filled = ends > starts
    last[filled] = ~np.isin(_CLASS[data[ends[filled] - 1]], classes)
    units = closed - before + last
    wanted = np.sort(draws % (units + 1)[:, None], axis=1)
    places = np.where(wanted > 0, ends[:, None], starts[:, None])
    inner = (wanted > 0) & (wanted <= (closed - before)[:, None])
    nth = (before[:, None] + wanted)[inner]
    if len(classes) == 1:
        places[inner] = matrix.select(classes[0], nth - 1) + 1
    elif len(nth):
        rows = np.nonzero(inner)[0]
        places[inner] = first_place(passed, nth, starts[rows], ends[rows])
    characters = places - matrix.rank(INSIDE, places.ravel()).reshape(places.shape)
    return Cuts(units, places - starts[:, None],
                characters - (starts - matrix.rank(INSIDE, starts))[:, None])


def draws_of(doc: object, seed: int = SEED) -> list[int]:
    """Four reproducible 32-bit numbers for a document: two cuts, whether to rearrange, and the order."""
    digest = sha256(f"{seed}:{'' if doc is None else doc}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def restore(output: str, form: str) -> str:
    """The document that was written as ``output`` in this ``form``."""
    if form == "plain":
        return output
    if form == "psm":
        prefix, rest = output[len(PREFIX):].split(SUFFIX, 1)
        suffix, middle = rest.split(MIDDLE, 1)
    else:
        suffix, rest = output[len(SUFFIX):].split(PREFIX, 1)
        prefix, middle = rest.split(MIDDLE, 1)
    return prefix + middle + suffix


def _batches(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > MATRIX_BYTES:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def _rearranged(batches: Iterator[pa.RecordBatch], unit: str, seed: int, infill_percent: int,
                suffix_first_percent: int) -> Iterator[pa.RecordBatch]:
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    p, s, m = marks
    for batch in batches:
        texts = [x.encode() if x else b"" for x in batch.column(1).to_pylist()]
        drawn = [draws_of(doc, seed) for doc in batch.column(0).to_pylist()]
        for a, b in _batches(texts):
            data = np.frombuffer(b"".join(texts[a:b]), np.uint8)
            ends = np.cumsum([len(t) for t in texts[a:b]], dtype=np.int64)
            cuts = find_cuts(data, ends, np.array([d[:2] for d in drawn[a:b]], np.int64), unit)
            forms, outputs = [], []
            for text, (*_, use, order), (i, j) in zip(texts[a:b], drawn[a:b], cuts.bytes.tolist()):
                if not text or use % 100 >= infill_percent or any(mark in text for mark in marks):
                    forms.append("plain")
                    outputs.append(text)
                elif order % 100 < suffix_first_percent:
                    forms.append("spm")
                    outputs.append(b"".join((s, text[j:], p, text[:i], m, text[i:j])))
                else:
                    forms.append("psm")
                    outputs.append(b"".join((p, text[:i], s, text[j:], m, text[i:j])))
            plain = np.array([f == "plain" for f in forms])
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[a:b], pa.array(cuts.units), pa.array(forms),
                pa.array(cuts.characters[:, 0], mask=plain),
                pa.array(cuts.characters[:, 1] - cuts.characters[:, 0], mask=plain),
                pa.array(outputs, pa.binary()).cast(pa.string())],
                names=["id", "units", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "line",
                   seed: int = SEED, infill_percent: int = INFILL_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Every document as ``output``, with its ``form`` and how it was cut.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
    or ``plain``: empty and NULL texts, texts that hold a mark already, and those
    beyond ``infill_percent`` stay as they are.  ``units`` counts the text's
    lines (or words, or sentences); ``prefix_chars`` and ``middle_chars`` are NULL
    for plain texts.  The same id and seed give the same cuts; rows without an id
    share theirs.  One row per input row; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    work = partial(_rearranged, unit=unit, seed=seed, infill_percent=infill_percent,
                   suffix_first_percent=suffix_first_percent)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        work, f"id {kind}, units long, form string, prefix_chars long, middle_chars long, output string")


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was cut, with digests of its output and of the text restored from it."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(zip(batch.column(5).to_pylist(), batch.column(2).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array([sha256(x.encode()).hexdigest() for x, _ in pairs]),
                 pa.array([sha256(restore(x, form).encode()).hexdigest() for x, form in pairs])],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"])

    return fill_in_middle(load(spark, tables_dir, "documents")).mapInArrow(
        digests, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                 "output_sha256 string, restored_sha256 string")
