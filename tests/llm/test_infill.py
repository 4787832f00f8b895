"""Fill-in-the-middle cuts against plain string handling; the texts are made up for the tests."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from sightline.llm import infill

PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "word": r"[^\n\t\x0b\x0c\r ]*[\n\t\x0b\x0c\r ]|[^\n\t\x0b\x0c\r ]+",
            "sentence": r"[^\n.!?]*[\n.!?]|[^\n.!?]+"}


def made_up_texts():
    rng = random.Random(4)
    texts = [None, "", "\n", "\n\n", "a", "a\nb", "a\nb\n", "é\n你好\n\n🙂", "has <P> in it\nx", "<S", "<S>",
             "x\n<M", "<<\n<P"]
    return texts + ["".join(rng.choices("ab é你🙂.!?\n \t<PSM>", k=rng.randrange(300))) for _ in range(150)]


def expected(doc, text, unit):
    text = text or ""
    parts = re.findall(PATTERNS[unit], text)
    h = sha256(f"7:{doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
    i, j = sorted((h1 % (len(parts) + 1), h2 % (len(parts) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (parts[:i], parts[i:j], parts[j:]))
    if not text or re.search("<[PSM]>", text):
        return len(parts), "plain", None, None, text
    if h4 % 100 < 50:
        return len(parts), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(parts), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["line", "word", "sentence"])
@pytest.mark.parametrize("matrix_bytes", [1, 4_000_000])
def test_cuts_equal_plain_splitting(spark, monkeypatch, unit, matrix_bytes):
    monkeypatch.setattr(infill, "MATRIX_BYTES", matrix_bytes)
    texts = dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()],
                                 "doc_id long, text string, id string, form int")
    got = {r.id: tuple(r)[1:] for r in infill.fill_in_middle(docs.repartition(3), unit=unit).collect()}
    assert got == {i: expected(i, t, unit) for i, t in texts.items()}
    assert all(infill.restore(row[4], row[1]) == (texts[i] or "") for i, row in got.items())
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_share_of_rearranged_documents(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "'a\nb\nc' as text")
    forms = infill.fill_in_middle(docs, infill_percent=30, suffix_first_percent=0).groupBy("form").count()
    counts = dict(forms.collect())
    assert set(counts) == {"plain", "psm"} and 500 < counts["psm"] < 700


@pytest.mark.parametrize("size", [1, 63, 64, 65, 1000])
def test_matrix_counts_and_finds(size):
    values = np.random.default_rng(size).integers(0, 8, size).astype(np.uint8)
    matrix = infill.WaveletMatrix(values)
    at = np.arange(size + 1)
    for value in range(8):
        where = np.nonzero(values == value)[0]
        assert (matrix.rank(value, at) == np.concatenate([[0], np.cumsum(values == value)])).all()
        assert (matrix.select(value, np.arange(len(where))) == where).all()
