"""Named tables stored as ``<base>/<name>.parquet`` with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; filters and projections applied
    later are pushed into the Parquet scan by the optimizer."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))
