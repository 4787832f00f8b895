"""Parquet scans and sinks.

``read_table`` is a plain ``spark.read.parquet``: column pruning and filter
pushdown reach the scan because every operator downstream is a DataFrame
expression.  A missing path raises Spark's own error instead of being
swallowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows of a Parquet file or folder.

    With ``schema`` the table must have every declared column in the declared
    type; otherwise the call raises, so a job never runs on the wrong input.
    Columns that are not declared are left out.
    """
    found = spark.read.parquet(path)
    if schema is None:
        return found
    types = {f.name: f.dataType for f in found.schema.fields}
    wrong = [f"{f.name}: {types[f.name].simpleString() if f.name in types else 'missing'}, "
             f"not {f.dataType.simpleString()}"
             for f in schema.fields if types.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{path} does not have the declared columns ({'; '.join(wrong)})")
    return spark.read.schema(schema).parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or ``None`` while nothing has been written there.

    Only a missing path and a folder without data files count as that; any
    other error is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_table(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite",
                partition_by: Sequence[str] = (), replace_partitions_only: bool = False,
                schema: T.StructType | None = None) -> None:
    """Write ``df`` as Parquet, with ``schema`` in its columns, order and types.

    ``single_file`` coalesces to one task and should be used only for small
    results such as reports.  ``replace_partitions_only`` overwrites just the
    partition folders present in ``df`` (dynamic partition overwrite) and
    leaves the others in place.
    """
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
