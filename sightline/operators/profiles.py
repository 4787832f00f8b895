"""What the columns of a table hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(value: Column, kind: T.DataType) -> Column:
    """A value as text, with all six digits after a timestamp's seconds."""
    text = value.cast("string")
    if isinstance(kind, T.TimestampNTZType):
        # Spark leaves out zeros at the end, and the point before them.
        text = F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0")
    return text


def profile(df: DataFrame) -> DataFrame:
    """One row per column: gaps, distinct values, range, most common value, and whether it could be a key.

    Each column is counted by value, which reads that column alone and combines equal
    values before the shuffle.  Least and greatest follow the column's own type; of
    equally common values the least is named.
    """
    def column(field: T.StructField) -> DataFrame:
        counted = df.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        value, n, known = F.col("value"), F.col("n"), F.col("value").isNotNull()
        facts = counted.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(~known, n)), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values"), F.min("value").alias("least"), F.max("value").alias("greatest"),
            F.min(F.when(known, F.struct((-n).alias("less"), value.alias("value")))).alias("top"))
        return facts.select(
            F.lit(field.name).alias("column_name"), "rows", "nulls", "distinct_values",
            *[as_text(F.col(c), field.dataType).alias(c) for c in ("least", "greatest")],
            as_text(F.col("top.value"), field.dataType).alias("most_common"),
            F.coalesce(-F.col("top.less"), F.lit(0)).cast("long").alias("most_common_rows"),
            (F.col("distinct_values") == F.col("rows")).alias("is_key"))

    return reduce(DataFrame.unionAll, map(column, df.schema.fields))
