"""A look at the input tables before a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.columns import TABLE_SCHEMAS
from sightline.operators.profiles import profile
from sightline.sources import tables


def input_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, distinct values, range and most common value of every column of the input tables."""
    return reduce(DataFrame.unionAll, [
        profile(tables.load(spark, tables_dir, name)).select(F.lit(name).alias("table_name"), "*")
        for name in TABLE_SCHEMAS])


# --- Reference SQL (DuckDB) -------------------------------------------------

def _column_sql(table: str, field: T.StructField) -> str:
    name = field.name
    timed = isinstance(field.dataType, T.TimestampNTZType)

    def text(value: str) -> str:
        return f"strftime({value}, '%Y-%m-%d %H:%M:%S.%f')" if timed else f"CAST({value} AS VARCHAR)"

    top = f"FROM {table} WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1"
    return f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS "rows", count(*) - count({name}) AS nulls,
       count(DISTINCT {name}) AS distinct_values, {text(f'min({name})')} AS least, {text(f'max({name})')} AS greatest,
       (SELECT {text(name)} {top}) AS most_common, coalesce((SELECT count(*) {top}), 0) AS most_common_rows,
       count(DISTINCT {name}) = count(*) AS is_key
FROM {table}"""


INPUT_PROFILE_SQL = "\nUNION ALL".join(
    _column_sql(table, field) for table, schema in TABLE_SCHEMAS.items() for field in schema.fields)
