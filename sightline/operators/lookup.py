"""Many-to-one left lookup join.

Every left row is kept exactly once.  The right side is first reduced to one
row per key (the greatest row, as for a master table) unless the caller says
it is unique already.  NULL keys match NULL keys.  Both keys are kept: right
columns whose names clash with left ones get a suffix.  A miss is detected by
a constant marker column, since a NULL key or a NULL label can belong to a
real match; on a miss the ``label_cols`` read ``missing`` and every other
right column is NULL.

The right side is broadcast only after its size has been measured against the
session's broadcast budget; a larger right side takes a shuffled join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.operators.common import as_list, require_columns
from sightline.operators.dedupe import deduplicate
from sightline.operators.sizes import fits_broadcast


def lookup_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                label_cols: Sequence[str] = (), missing: str = "not found",
                broadcast: bool | None = None, right_unique: bool = False,
                suffix: str = "_joined", null_matches: bool = True) -> DataFrame:
    """Left columns, then right columns; at most one right row per left row.

    ``broadcast``: ``True`` forces a broadcast (the caller vouches for the
    size), ``False`` forbids it, ``None`` measures the right side first.
    ``null_matches``: whether a NULL key matches a NULL key (it does by
    default); with ``False`` a NULL key is always a miss.
    """
    require_columns(left, [left_on], "left join column")
    require_columns(right, [right_on], "right join column")
    label_cols = as_list(label_cols)
    require_columns(right, label_cols, "label column")
    for c in label_cols:
        if not isinstance(right.schema[c].dataType, T.StringType):
            raise TypeError(f"label column {c!r} must be a string to hold {missing!r}")

    if broadcast is None:
        # Measured before any deduplication: the raw side bounds the result
        # from above and needs no shuffle to measure.
        broadcast = fits_broadcast(right)
    if not right_unique:
        right = deduplicate(right, [right_on], keep="last")

    # Rename right columns that clash with left names.
    left_names = set(left.columns)
    renames = {}
    for c in right.columns:
        if c in left_names:
            new = c + suffix
            if new in left_names or new in right.columns:
                raise ValueError(f"suffixed column {new!r} still clashes")
            renames[c] = new
    right_cols = [renames.get(c, c) for c in right.columns]
    marker = "__lookup_hit"
    if marker in left_names:
        raise ValueError(f"reserved column {marker!r} present in left input")
    right_side = right.select(*[F.col(c).alias(renames.get(c, c)) for c in right.columns],
                              F.lit(True).alias(marker))

    if broadcast:
        right_side = F.broadcast(right_side)

    key_right = renames.get(right_on, right_on)
    if null_matches:
        cond = left[left_on].eqNullSafe(right_side[key_right])
    else:
        cond = left[left_on] == right_side[key_right]
    joined = left.join(right_side, cond, "left")

    label_names = {renames.get(c, c) for c in label_cols}
    hit = F.col(marker).isNotNull()
    out = [left[c] for c in left.columns]
    for c in right_cols:
        if c in label_names:
            out.append(F.when(hit, F.col(c)).otherwise(F.lit(missing)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
