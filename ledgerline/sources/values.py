"""Tables from literals or integer ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_range(spark: SparkSession, low: int, high: int, partitions: int | None = None,
               name: str = "value") -> DataFrame:
    """Integers ``low`` to ``high`` inclusive, generated in parallel by each task."""
    return spark.range(low, high + 1, 1, partitions).withColumnRenamed("id", name)


def from_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType | str,
              partitions: int | None = None) -> DataFrame:
    """A small table from literal rows (for dimensions, parameters and tests)."""
    df = spark.createDataFrame(rows, schema)
    return df.repartition(partitions) if partitions else df
