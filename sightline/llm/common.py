"""What the corpus operators share: table access, words, and cutting lineage.

A word is a longest run of characters other than the six ASCII white-space
characters (space and U+0009 to U+000D).  Python's ``bytes.split()`` and the
pattern below agree on that definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.session import checkpoint_dir, work_dir
from sightline.sources.parquet import read_table
from sightline.sources.tables import table_path

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A corpus table (``documents``, ``pages``, ``embeddings``) with all its rows."""
    return read_table(spark, table_path(tables_dir, name))


def materialize(df: DataFrame) -> DataFrame:
    """Compute a narrow table once and cut its lineage in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a larger intermediate table to the shared folder as Parquet and read it back."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text as an array; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def count_words(text: Column) -> Column:
    """Number of words of a text, as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def hashed_order(*cols: Column, seed: int) -> Column:
    """A reproducible pseudo-random long for a row; a different seed gives another order."""
    return F.xxhash64(F.lit(seed), *cols)
