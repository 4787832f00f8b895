"""Unicode-aware normalization of names.

Spark has no NFKC normalization, so this one step is an Arrow-batched pandas
UDF.  Callers apply it to distinct names only (after aggregating rows by the
raw name), so the Python work grows with the vocabulary, not with the rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _normalize(text: str | None, fold) -> str | None:
    if text is None:
        return None
    folded = fold(unicodedata.normalize("NFKC", text))
    # str.split() with no argument splits on every Unicode white-space run
    # and drops leading and trailing white space.
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def fold_case_normalize(names: pd.Series) -> pd.Series:
    """NFKC, full case folding, trimming and single spaces."""
    return names.map(lambda s: _normalize(s, str.casefold), na_action="ignore")


@F.pandas_udf(T.StringType())
def lower_normalize(names: pd.Series) -> pd.Series:
    """NFKC, lower-casing, trimming and single spaces."""
    return names.map(lambda s: _normalize(s, str.lower), na_action="ignore")


def normalized(c: str | Column, full_case_fold: bool = True) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return fold_case_normalize(c) if full_case_fold else lower_normalize(c)
