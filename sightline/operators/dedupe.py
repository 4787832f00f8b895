"""Duplicate flagging and removal.

Every row of a keyed table gets a validity flag:

* ``Y`` - the single valid row of its key,
* ``X`` - a losing row that has an identical twin in its key (winner or not),
* ``N`` - a losing row with no identical twin (a conflicting duplicate).

Which row wins is set by ``keep``: ``"first"`` takes the least row by
``order_by`` then the other columns ascending (earliest transaction),
``"last"`` the greatest row by the same columns descending (latest master
row).  NULL is treated as the highest value for ``"first"`` and the lowest for
``"last"``, so it never wins while a value exists.

The plans avoid putting all rows of one very large key into one task.
Deduplication uses a top-1 window whose partial limit runs before the
shuffle.  Flagging uses one window per key, except for keys that a sample
shows to be very large: their rows are flagged by aggregation instead
(identical rows counted map-side, the winner found on distinct rows, the flag
attached by a join on the whole row, which spreads the key over all
partitions).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.operators.common import (as_list, entries_as_maps, has_maps, maps_as_entries,
                                        require_absent, require_columns, tie_break_order)
from sightline.operators.sizes import fits_broadcast
from sightline.session import checkpoint_dir

FLAG_COL = "valid_flag"

# Copies of one identical row are expanded in slices of this many rows, so a
# row repeated millions of times is written by many tasks, not one.
COPIES_PER_SLICE = 100_000

# A key with more rows than this is too large for one window task.
MAX_KEY_ROWS = 2_000_000


def _winner_order(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], keep: str):
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    return tie_break_order(df, keys, order_by, ascending=(keep == "first"))


def deduplicate(df: DataFrame, keys: str | Sequence[str], order_by: str | Sequence[str] = (),
                keep: str = "first") -> DataFrame:
    """One valid row per key: the ``Y`` rows of :func:`flag_duplicates`.

    ``row_number() == 1`` over the key lets Spark insert a partial group limit
    before the shuffle, so each map task sends at most one row per key.
    """
    keys, order_by = as_list(keys), as_list(order_by)
    require_columns(df, keys + order_by)
    if has_maps(df):
        return entries_as_maps(deduplicate(maps_as_entries(df), keys, order_by, keep), df)
    order = _winner_order(df, keys, order_by, keep)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (df.withColumn("__winner_rank", rank)
              .where(F.col("__winner_rank") == 1)
              .drop("__winner_rank"))


def mark_winners(df: DataFrame, keys: str | Sequence[str], order_by: str | Sequence[str] = (),
                 keep: str = "first") -> DataFrame:
    """Distinct rows with ``__copies`` (their multiplicity) and ``__is_winner``."""
    keys, order_by = as_list(keys), as_list(order_by)
    require_columns(df, keys + order_by)
    cols = df.columns
    order = _winner_order(df, keys, order_by, keep)

    # 1. Distinct rows with their number of copies (pre-aggregated map-side).
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))

    # 2. The winning row per key.  Its partial top-1 runs before the shuffle,
    #    so a hot key reaches the final task as one row per map partition.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    renamed = [f"__w{i}" for i in range(len(cols))]
    winners = (distinct.withColumn("__winner_rank", rank)
                       .where(F.col("__winner_rank") == 1)
                       .select(*[F.col(c).alias(r) for c, r in zip(cols, renamed)],
                               F.lit(True).alias("__is_winner")))

    # 3. Mark the winning distinct row by a join on the whole row (NULL equals
    #    NULL), which hashes on every column instead of the key alone.
    cond = [distinct[c].eqNullSafe(winners[r]) for c, r in zip(cols, renamed)]
    return (distinct.join(winners, cond, "left")
                    .select(*cols, "__copies",
                            F.coalesce(F.col("__is_winner"), F.lit(False)).alias("__is_winner")))


def hot_keys(df: DataFrame, keys: Sequence[str], max_key_rows: int,
             seed: int = 17) -> DataFrame | None:
    """Keys that may hold more than about ``max_key_rows`` rows, or None.

    Counted on a sample sized so that a key of ``max_key_rows`` rows is
    expected 200 times; keys seen at least 100 times are hot.  The result has
    at most (sampled rows / 100) keys, so it is small enough to broadcast,
    and it is checkpointed so the sample is drawn once.
    """
    fraction = min(1.0, 200.0 / max(max_key_rows, 1))
    sample = df.select(*keys) if fraction >= 1.0 else df.select(*keys).sample(fraction, seed)
    found = (sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("__seen"))
                   .where(F.col("__seen") >= 100).select(*keys))
    checkpoint_dir(df.sparkSession)
    found = found.checkpoint(eager=True)
    return found if found.limit(1).count() > 0 else None


def _flags_by_window(df: DataFrame, keys: Sequence[str], order, flag_col: str) -> DataFrame:
    """Flags with one shuffle: a row number and a count of identical peers.

    The order covers every non-key column, so the rows that tie in it (its
    peers) are exactly the identical rows of the key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    peers = w.rangeBetween(Window.currentRow, Window.currentRow)
    flag = (F.when(F.row_number().over(w) == 1, F.lit("Y"))
             .when(F.count(F.lit(1)).over(peers) > 1, F.lit("X"))
             .otherwise(F.lit("N")))
    return df.select(*df.columns, flag.alias(flag_col))


def _flags_by_aggregation(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                          keep: str, flag_col: str) -> DataFrame:
    """Flags without gathering a key's rows in one task (for very large keys)."""
    cols = df.columns
    marked = mark_winners(df, keys, order_by, keep)

    # Expand each distinct row back into its copies.  Rows with many copies
    # are cut into slices first and the slices spread over the partitions.
    def expand(frame: DataFrame, first_copy, last_copy) -> DataFrame:
        copy_no = F.explode(F.sequence(first_copy, last_copy)).alias("__copy")
        flag = (F.when(F.col("__is_winner") & (F.col("__copy") == 1), F.lit("Y"))
                 .when(F.col("__copies") > 1, F.lit("X"))
                 .otherwise(F.lit("N")))
        return (frame.select("*", copy_no)
                     .select(*cols, flag.alias(flag_col)))

    few = marked.where(F.col("__copies") <= COPIES_PER_SLICE)
    few_rows = expand(few, F.lit(1).cast("long"), F.col("__copies"))

    many = marked.where(F.col("__copies") > COPIES_PER_SLICE)
    slices = (many.select("*", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.floor((F.col("__copies") - 1) / COPIES_PER_SLICE))
              ).alias("__slice"))
              .repartition(F.col("__slice")))
    start = F.col("__slice") * COPIES_PER_SLICE + 1
    end = F.least(F.col("__copies"), (F.col("__slice") + 1) * COPIES_PER_SLICE)
    many_rows = expand(slices, start, end)
    return few_rows.unionByName(many_rows)


def flag_duplicates(df: DataFrame, keys: str | Sequence[str], order_by: str | Sequence[str] = (),
                    keep: str = "first", flag_col: str = FLAG_COL,
                    max_key_rows: int | None = MAX_KEY_ROWS) -> DataFrame:
    """Every input row, repeats included, plus a ``Y``/``X``/``N`` flag column.

    Keys are flagged with one shuffle and one window, except keys a sample
    finds larger than ``max_key_rows`` rows: those rows are flagged by
    aggregation (identical rows counted map-side, the winner found on the
    distinct rows, the flag attached by a join on the whole row), which never
    gathers one key's rows in one task.  ``max_key_rows=None`` sends every key
    down the aggregation path.
    """
    keys, order_by = as_list(keys), as_list(order_by)
    require_columns(df, keys + order_by)
    require_absent(df, flag_col)
    if has_maps(df):
        return entries_as_maps(flag_duplicates(maps_as_entries(df), keys, order_by, keep, flag_col,
                                               max_key_rows), df)
    order = _winner_order(df, keys, order_by, keep)
    if max_key_rows is None:
        return _flags_by_aggregation(df, keys, order_by, keep, flag_col)
    hot = hot_keys(df, keys, max_key_rows)
    if hot is None:
        return _flags_by_window(df, keys, order, flag_col)
    if fits_broadcast(hot):
        hot = F.broadcast(hot)
    match = [df[k].eqNullSafe(hot[k]) for k in keys]
    cold_rows = df.join(hot, match, "left_anti")
    hot_rows = df.join(hot, match, "left_semi")
    return (_flags_by_window(cold_rows, keys, order, flag_col)
            .unionByName(_flags_by_aggregation(hot_rows, keys, order_by, keep, flag_col)))


def flag_counts(df: DataFrame, keys: str | Sequence[str], order_by: str | Sequence[str] = (),
                keep: str = "first", flag_col: str = FLAG_COL,
                max_key_rows: int | None = MAX_KEY_ROWS) -> DataFrame:
    """Rows and distinct keys per flag: ``flag_col``, ``rows`` and ``keys``.

    Both counts are partial aggregations over the flagged rows: first per
    (flag, key), then per flag.
    """
    keys = as_list(keys)
    flagged = flag_duplicates(df, keys, order_by, keep, flag_col, max_key_rows)
    per_key = (flagged.groupBy(flag_col, *keys)
                      .agg(F.count(F.lit(1)).alias("rows")))
    return per_key.groupBy(flag_col).agg(F.sum("rows").cast("long").alias("rows"),
                                         F.count(F.lit(1)).alias("keys"))


def valid_with_duplicate_counts(df: DataFrame, keys: str | Sequence[str], values: Mapping[str, Column],
                                order_by: str | Sequence[str] = (), keep: str = "first") -> DataFrame:
    """One row per key: ``values`` of its valid row, and its ``identical`` and ``conflicting`` duplicates.

    ``values`` maps output names to expressions over a row of ``df``.
    """
    keys = as_list(keys)
    flagged = flag_duplicates(df, keys, order_by, keep)
    valid = F.struct(*[value.alias(name) for name, value in values.items()])
    flag = F.col(FLAG_COL)
    return (flagged.groupBy(*keys)
                   .agg(F.max(F.when(flag == "Y", valid)).alias("__valid"),
                        F.count_if(flag == "X").alias("identical"), F.count_if(flag == "N").alias("conflicting"))
                   .select(*keys, *[F.col("__valid")[name].alias(name) for name in values],
                           "identical", "conflicting"))


def duplicate_exceptions(flagged: DataFrame, flags: Sequence[str] = ("N", "X"),
                         flag_col: str = FLAG_COL) -> DataFrame:
    """Rows that lost deduplication, for investigation (``N`` and ``X`` by default)."""
    require_columns(flagged, [flag_col])
    return flagged.where(F.col(flag_col).isin(*flags))
