"""Parquet tables that hold one row per key and are kept current by batches.

Each batch writes its new keys into a partition of its own, so that doing a batch
again replaces what it wrote.  A row that a later batch changes or removes is taken
out of the partition it lies in: only partitions that hold such rows are written
again.  Anyone who reads the folder with plain Spark finds each key once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.operators.common import as_list
from sightline.operators.sizes import fits_broadcast
from sightline.session import checkpoint_dir
from sightline.sources.parquet import read_if_written, write_table


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's columns without its partition; no rows while nothing has been written."""
    if read_if_written(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def upsert(rows: DataFrame, path: str, keys: str | Sequence[str], batch: int, batch_col: str = "batch",
           known: DataFrame | None = None, gone: DataFrame | None = None) -> None:
    """Make ``rows`` (one per key, keys not NULL) the current rows of their keys.

    ``gone`` holds keys to remove.  ``known`` may name the keys, among those of
    ``rows``, that other batches can have written; the table is not searched for
    the rest.  Rows that are stored already, column by column, stay where they are.
    """
    keys, spark = as_list(keys), rows.sparkSession
    stored = read_if_written(spark, path)
    wanted = rows.select(*keys, F.struct(*rows.columns).alias("__new"))
    if known is not None:
        wanted = wanted.join(known.select(*keys), keys, "left_semi")
    if gone is not None:
        wanted = wanted.unionByName(gone.select(*keys), allowMissingColumns=True)
    if stored is None or wanted.isEmpty():
        _write(rows.withColumn(batch_col, F.lit(batch).cast("long")), path, batch_col)
        return
    others = stored.where(F.col(batch_col) != batch).select(*rows.columns, F.col(batch_col).cast("long"))
    checkpoint_dir(spark)
    found = others.join(F.broadcast(wanted) if fits_broadcast(wanted.select(*keys)) else wanted, keys).select(
        *keys, batch_col, F.struct(*rows.columns).eqNullSafe(F.col("__new")).alias("same")).checkpoint(eager=True)
    fresh = rows.join(found.where("same").select(*keys), keys, "left_anti").select(*rows.columns).withColumn(
        batch_col, F.lit(batch).cast("long"))
    stale = found.where("not same")
    touched = {r[0] for r in stale.select(batch_col).distinct().collect()}
    rest = (others.where(F.col(batch_col).isin(*touched)).join(stale.select(*keys), keys, "left_anti")
                  .select(*fresh.columns))
    left = {r[0] for r in rest.select(batch_col).distinct().collect()} if touched else set()
    _write(rest.union(fresh) if touched else fresh, path, batch_col)
    for emptied in touched - left:
        write_table(rest.limit(0).drop(batch_col), f"{path}/{batch_col}={emptied}")


def _write(rows: DataFrame, path: str, batch_col: str) -> None:
    write_table(rows, path, partition_by=[batch_col], replace_partitions_only=True)
