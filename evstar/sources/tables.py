"""Readers for the raw tables the load jobs receive, stored as Parquet.

Each reader selects and casts to the declared schema, so the scan's
``ReadSchema`` holds only the columns a job goes on to use once Catalyst
prunes the projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evstar.schema import EXTRACT_LINES_SCHEMA, STAGING_SCHEMA, UPDATES_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_staging(spark: SparkSession, folder: str, name: str = "stagingev") -> DataFrame:
    """A staging snapshot: one row per listed vehicle, the 17 staging columns."""
    return _typed(spark.read.parquet(table_path(folder, name)), STAGING_SCHEMA)


def read_updates(spark: SparkSession, folder: str, name: str = "stagingev_updates") -> DataFrame:
    """The change feed: update_id, op, changed_at, received_at and the full new staging row."""
    return _typed(spark.read.parquet(table_path(folder, name)), UPDATES_SCHEMA)


def read_extract_lines(spark: SparkSession, folder: str, name: str = "extract_lines") -> DataFrame:
    """Raw lines of delivered CSV extract files."""
    return _typed(spark.read.parquet(table_path(folder, name)), EXTRACT_LINES_SCHEMA)
