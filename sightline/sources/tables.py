"""The domain tables, found by name in a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.columns import TABLE_SCHEMAS
from sightline.sources.parquet import read_table


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` from ``tables_dir``, read with its declared schema when it has one."""
    return read_table(spark, table_path(tables_dir, name), TABLE_SCHEMAS.get(name))


def detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "camera_detections")


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "geo_locations")


def cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "cameras")


def location_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "location_changes")


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "detection_landing")
