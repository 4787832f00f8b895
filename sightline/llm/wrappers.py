"""What pages of one host have in common, found by aligning their texts one page after another.

A wrapper is a pattern without alternatives that all pages of a host follow: fixed
texts in a fixed order, and between them slots for any other text.  It starts as the
texts of one page.  Each further page is aligned with it: texts that both hold in the
same order stay fixed, and every mismatch is resolved.  A text that only one side has
becomes optional, a text that a page says several times becomes a repeated group, and
a text that has moved, or that few pages have, becomes part of a slot.

Wrappers are aligned with each other in the same way as pages.  So every task aligns
the pages that it has, and a host with very many pages is shared out over all tasks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPTIONAL_PAGES = 16     # pages after which a text must be on half of them to stay in the wrapper
GROUPS = 64             # parts in which the wrappers of one host are aligned before the last step

_SCHEMA = "host string, pages long, chars long, texts array<long>, counts array<long>, sizes array<long>"
_ARROW = pa.schema([("host", pa.string()), ("pages", pa.int64()), ("chars", pa.int64()),
                    *((name, pa.list_(pa.int64())) for name in ("texts", "counts", "sizes"))])


@dataclass
class Wrapper:
    """Fixed texts in page order, each with the pages that have it and its characters there."""

    pages: int
    chars: int                              # of all text, also in slots
    texts: dict[int, tuple[int, int]]


def in_order(fixed: Iterable[int], texts: Iterable[int]) -> set[int]:
    """The most texts that follow each other in both lists in the same order; ``fixed`` has no repeats."""
    places = {text: i for i, text in enumerate(fixed)}
    ends: list[int] = []                    # the first place where a run of each length can end
    runs: list[tuple] = []                  # that run, as (text, run before it)
    for text in texts:
        if (place := places.get(text)) is not None:
            n = bisect_left(ends, place)
            ends[n:n + 1] = [place]
            runs[n:n + 1] = [(text, runs[n - 1] if n else None)]
    found, run = set(), runs[-1] if runs else None
    while run:
        found.add(run[0])
        run = run[1]
    return found


def align(first: Wrapper, second: Wrapper) -> Wrapper:
    """The wrapper that the pages of both follow."""
    same = in_order(first.texts, second.texts)
    texts: dict[int, tuple[int, int]] = {}
    others = iter(second.texts.items())
    for text, (count, size) in first.texts.items():
        if text in same:
            for other, found in others:
                if other == text:
                    count, size = count + found[0], size + found[1]
                    break
                if other not in first.texts:
                    texts[other] = found
        texts[text] = count, size
    texts.update((other, found) for other, found in others if other not in first.texts)
    pages = first.pages + second.pages
    if pages >= OPTIONAL_PAGES:
        texts = {text: found for text, found in texts.items() if 2 * found[0] >= pages}
    return Wrapper(pages, first.chars + second.chars, texts)


def _batch(rows: list[tuple[str | None, Wrapper]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([host for host, _ in rows], pa.string()),
         pa.array([w.pages for _, w in rows], pa.int64()), pa.array([w.chars for _, w in rows], pa.int64()),
         pa.array([list(w.texts) for _, w in rows], pa.list_(pa.int64())),
         *(pa.array([[found[i] for found in w.texts.values()] for _, w in rows], pa.list_(pa.int64()))
           for i in (0, 1))], schema=_ARROW)


def _align_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each run of rows of the same host; holds one wrapper at a time."""
    host, wrapper = None, None
    for batch in batches:
        done = []
        for row in range(batch.num_rows):
            name, pages, chars, texts, counts, sizes = (column[row].as_py() for column in batch.columns)
            page = Wrapper(pages, chars, dict(zip(texts, zip(counts, sizes))))
            if wrapper is not None and name == host:
                wrapper = align(wrapper, page)
                continue
            if wrapper is not None:
                done.append((host, wrapper))
            host, wrapper = name, page
        if done:
            yield _batch(done)
    if wrapper is not None:
        yield _batch([(host, wrapper)])


def infer_wrappers(pages: DataFrame, texts_of: Callable[[str], list[tuple[int, int]]]) -> DataFrame:
    """One wrapper per host of ``pages`` (``host``, ``html``).

    ``texts_of`` gives a page's texts in order, as (64-bit key, characters).  Pages with
    the same texts count once, and pages without text not at all.  Returns ``host``,
    ``pages`` and ``chars`` (of all text), and the fixed texts in order as three arrays:
    ``texts``, ``counts`` (pages that have it) and ``sizes`` (its characters on them).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.column(0), batch.column(1)):
                texts: dict[int, tuple[int, int]] = {}
                for key, size in texts_of(html.as_py() or ""):
                    texts[key] = 1, size + texts.get(key, (1, 0))[1]
                rows.append((host.as_py(), Wrapper(1, sum(size for _, size in texts.values()), texts)))
            yield _batch(rows)

    def aligned(wrappers: DataFrame) -> DataFrame:
        return wrappers.sortWithinPartitions(*wrappers.columns).mapInArrow(_align_neighbours, _SCHEMA)

    found = aligned(pages.select("host", "html").mapInArrow(read, _SCHEMA).where(F.size("texts") > 0).distinct())
    found = aligned(found.repartition("host", F.pmod(F.xxhash64("texts"), F.lit(GROUPS))))
    return aligned(found.repartition("host"))
