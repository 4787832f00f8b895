"""Salted repartitioning for hot keys.

A key that holds a large share of the rows lands in one partition under plain
hash partitioning.  Adding a salt in ``[0, buckets)`` to the key's partition number
spreads its rows over ``buckets`` partitions, or over all if there are fewer.  The salt is a hash
of the row (or of ``salt_from`` columns) and a seed, never a random draw, so a
retried task places every row where the first attempt did.  The output is the
same bag of rows with the same schema.

Salting helps per-row work and writes that follow it; a later ``groupBy`` on
the key shuffles again, so it is not used in front of aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.common import as_list, require_columns


def salt_column(cols: Sequence[str], buckets: int, seed: int = 0):
    """A reproducible salt in ``[0, buckets)`` from a hash of ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(buckets))


def salted_repartition(df: DataFrame, keys: str | Sequence[str] = ("geographical_location_oid",),
                       buckets: int = 10, num_partitions: int | None = None,
                       salt_from: str | Sequence[str] | None = None, seed: int = 0) -> DataFrame:
    """``df`` partitioned by ``keys`` and a salt."""
    keys = as_list(keys)
    require_columns(df, keys)
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    source = as_list(salt_from) if salt_from is not None else df.columns
    require_columns(df, source)
    if num_partitions is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A key's salts follow each other from its own place, so no two of them share a
    # partition while there are enough of those.
    place = F.xxhash64(*[F.col(k) for k in keys]) % num_partitions + salt_column(source, buckets, seed)
    return df.repartitionById(num_partitions, F.pmod(place, F.lit(num_partitions)).cast("int"))
