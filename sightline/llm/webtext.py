"""The main text of web pages, with each host's template learned from its pages.

Pages of one host come from a template, and what differs between them is the
content.  Aligning a host's pages gives its wrapper: fixed texts in a fixed order, with
slots between them (``wrappers``).  A fixed text on nearly all different pages is
template, inside an article element as well as outside; the slots hold the content.
Where fixed texts make up most of the text, the pages are editions of one page and
keep it all.  Tags and class names then tell menus, comments and other text that
changes from page to page from the article.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import load, materialize
from sightline.llm.htmltree import read
from sightline.llm.urls import host_of
from sightline.llm.wrappers import in_order, infer_wrappers
from sightline.operators.sizes import fits_broadcast

LEAST_PAGES = 5          # different pages that a host needs before a template is learned
TEMPLATE_SHARE = 0.9     # part of a host's different pages that a template text is on
MOST_TEXT = 0.5          # part of a host's text that its template may hold


def blocks(html: str) -> Iterator[tuple[int, str, bool, bool]]:
    """(mark, text, aside, article) of every block of text, white space turned into single spaces."""
    parts: list[str] = []
    where = None
    for element, text in read(html):
        if text is None or where is not None and (element.aside, element.article) != where[1:]:
            if line := " ".join("".join(parts).split()):
                yield where[0], line, *where[1:]
            parts, where = [], None
        if text:
            if where is None and text.strip():
                where = (element.place, element.aside, element.article)
            parts.append(text)
    if line := " ".join("".join(parts).split()):
        yield where[0], line, *where[1:]


def content(html: str) -> list[tuple[int, str]]:
    """(mark, text) of the article's blocks; without an article element, of all that are no aside."""
    found = [b for b in blocks(html) if not b[2]]
    whole = not any(article for *_, article in found)
    return [(mark, text) for mark, text, _, article in found if whole or article]


def block_key(mark: int, text: str) -> int:
    """A 64-bit key of a block's place and text."""
    return int.from_bytes(blake2b(f"{mark}\n{text}".encode(), digest_size=8).digest(), "big", signed=True)


def keyed_content(html: str) -> list[tuple[int, int]]:
    """(key, characters) of the article's blocks."""
    return [(block_key(mark, text), len(text)) for mark, text in content(html)]


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``, a JSON list of block keys in page order, for hosts with template texts.

    Pages with the same content count once, whatever their scripts, menus and adverts are.
    """
    wrappers = infer_wrappers(pages, keyed_content).where(F.col("pages") >= LEAST_PAGES)
    fixed = F.filter(F.arrays_zip("texts", "counts", "sizes"), lambda t: t["counts"] >= F.col("pages") * TEMPLATE_SHARE)
    held = F.aggregate("fixed", F.lit(0).cast("long"), lambda total, t: total + t["sizes"])
    return (wrappers.withColumn("fixed", fixed)
                    .where((F.size("fixed") > 0) & (held < F.col("chars") * MOST_TEXT))
                    .select("host", F.to_json("fixed.texts").alias("template")))


def main_text(html: str, template: Sequence[int] = ()) -> str:
    """The page's content without the template's blocks, one block per line."""
    found = content(html)
    if template:
        keys = [block_key(mark, text) for mark, text in found]
        fixed = in_order(template, keys)
        found = [block for key, block in zip(keys, found) if key not in fixed]
    return "\n".join(text for _, text in found)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """``id``, ``url`` and the main ``text`` of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles,
    readers' comments and what nearly all pages of a host repeat are left out.  Character references are decoded, white
    space in a block becomes one space, and blocks are joined by line breaks.
    NULL and empty pages have an empty text.  Pages without a host form a group
    of their own.  One row per input row; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host_of(F.col(url_col)).alias("host"))

    templates = materialize(host_templates(rows.select("host", "html")))
    if fits_broadcast(templates):
        templates = F.broadcast(templates)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", json.loads(t) if t else ())
                     for html, t in zip(batch.column(2), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["id", "url", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.join(templates, "host", "left").select("id", "url", "html", "template")
                .mapInArrow(extract, f"id {kind}, url string, text string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(load(spark, tables_dir, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))
