"""Change-log tables written by streams, and per-key winners kept in stream state.

A stream keeps the current value per key in Spark's state store (a streaming
aggregation in update mode), so each micro-batch emits only the keys whose
value it touched.  The sink appends those rows to a change log partitioned by
batch id: ``epoch=<id>``.  A replayed batch overwrites its own partition
(dynamic partition overwrite), so replays never duplicate rows, and the cost
of a batch grows with the batch, not with the table.  Readers take, per key,
the row of the newest epoch; :func:`compact` folds the older epochs into one.

For very large state, run streams with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.operators.common import as_list
from sightline.sources.parquet import read_if_written

EPOCH = "epoch"
FOLDED_EPOCH = -1


def append_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Write ``df`` as the log partition of batch ``epoch`` (replacing a replay)."""
    (df.withColumn(EPOCH, F.lit(epoch).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(EPOCH).parquet(path))


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    return read_if_written(spark, path)


def latest(spark: SparkSession, path: str, keys: str | Sequence[str]) -> DataFrame | None:
    """The newest logged row per key, without the epoch column.

    A top-1 window per key: its partial limit runs before the shuffle.
    """
    log = read_log(spark, path)
    return None if log is None else newest(log, keys)


def newest(log: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """The row of the newest epoch per key of a log, without the epoch column."""
    keys = as_list(keys)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(EPOCH).desc()))
    return (log.withColumn("__newest", place).where(F.col("__newest") == 1)
               .drop("__newest", EPOCH))


def compact(spark: SparkSession, path: str, keys: str | Sequence[str], target: str) -> None:
    """Fold the log at ``path`` into a new log at ``target``.

    All epochs but the newest become one epoch numbered -1.  The newest stays as
    it is, because a stream that stopped before committing replays it: the replay
    replaces that epoch alone and still finds the history before it.  Run it while
    the stream is stopped, then point the stream and its readers at ``target``.
    """
    log = read_log(spark, path)
    if log is None:
        return
    top = int(log.agg(F.max(EPOCH)).first()[0])
    append_epoch(newest(log.where(F.col(EPOCH) < top), keys), target, FOLDED_EPOCH)
    append_epoch(log.where(F.col(EPOCH) == top).drop(EPOCH), target, top)


def _order_struct(cols: Sequence[str], keep: str) -> Column:
    """A struct whose min (keep first) or max (keep last) is the winning row.

    Each column is preceded by a NULL flag so that NULL never wins: it sorts
    after every value for ``first`` and before every value for ``last``.
    """
    fields = []
    for i, c in enumerate(cols):
        flag = F.col(c).isNull() if keep == "first" else F.col(c).isNotNull()
        fields += [flag.alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*fields)


def keyed_winners(df: DataFrame, keys: str | Sequence[str], order_by: str | Sequence[str] = (),
                  keep: str = "first", count_col: str | None = None) -> DataFrame:
    """Per key, the winning row by ``order_by`` then the other columns.

    A plain aggregation (``min``/``max`` of an ordered struct), so on a stream
    Spark keeps one row per key in its state store and, in update mode,
    emits the keys whose winner changed.  On a table it is a partial
    aggregation.  ``count_col`` adds the number of rows seen per key so far.
    """
    keys, order_by = as_list(keys), as_list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ordered = order_by + rest
    pick = F.min if keep == "first" else F.max
    counted = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    won = df.groupBy(*keys).agg(pick(_order_struct(ordered, keep)).alias("__w"), *counted)
    values = {c: F.col(f"__w.v{i}").alias(c) for i, c in enumerate(ordered)}
    return won.select(*[F.col(c) if c in keys else values[c] for c in df.columns],
                      *[F.col(c) for c in [count_col] if c])
