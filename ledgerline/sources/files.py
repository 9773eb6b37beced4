"""File readers and writers: CSV, JSON lines, Parquet, Avro and plain text.

Paths are any Hadoop URI (local, HDFS, object storage); credentials are left to
the deployment.  Readers bind columns by name and take declared schemas, so a
reordered or extra column in a file cannot shift values into the wrong field.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import many_small_folders

# The Avro source is an external module of Spark; its class name also works where only the
# jar is present and the short name is not registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def conform(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None
            ) -> DataFrame:
    """Select the schema's columns by name, renaming first, casting with ``try_cast``
    (a bad value becomes null) and dropping every other column."""
    renames = renames or {}
    for old, new in renames.items():
        df = df.withColumnRenamed(old, new)
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False, line_breaks: bool = True) -> DataFrame:
    """Headed CSV with doubled-quote escapes and quoted line breaks.

    With a schema, the header names bind the columns (not their positions) and
    each value is converted to the declared type.  Without one, every column is a
    string unless ``infer`` asks Spark to sample the types.  Values that hold line
    breaks make each file one task's work; ``line_breaks=False`` promises that there
    are none, so that large files are split.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("multiLine", str(line_breaks).lower())
    if schema is None:
        return reader.option("inferSchema", str(infer).lower()).csv(path)
    return conform(reader.csv(path), schema)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headed CSV; values holding a quote, comma or line break are quoted, quotes
    doubled, and surrounding white space kept."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines, with a declared schema (fields bound by name) or inferred."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False
               ) -> None:
    """JSON lines; ``single_file`` funnels the rows through one task into one part
    file, which is only sensible for small results."""
    (df.coalesce(1) if single_file else df).write.mode(mode).json(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 base_path: str | None = None) -> DataFrame:
    """Parquet scan; ``base_path`` keeps partition columns when reading sub-folders,
    and a schema fixes partition column types instead of inferring them."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    with many_small_folders(spark):
        return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing an earlier attempt, and return what was written."""
    write_parquet(df, path)
    return read_parquet(df.sparkSession, path, df.schema)


def write_partitioned(df: DataFrame, path: str, keys: list[str], mode: str = "overwrite",
                      fmt: str = "parquet", replace: str = "static", in_ranges: bool = False) -> None:
    """One folder per key value.

    Rows are first rebalanced on the keys (the REBALANCE hint): each folder's
    rows meet in one task, so a folder usually gets one file instead of one per
    task, while adaptive execution merges small partitions and splits a key
    holding a large share of the rows over several tasks (several files in its
    folder) instead of loading one writer.  ``replace='static'`` replaces the
    whole table on overwrite; ``'dynamic'`` replaces only the folders that
    receive rows.

    ``in_ranges`` deals the rows by ranges of the keys instead, for thousands of folders
    inside folders: an outer folder is then made by one task or two, not by every task, and
    is moved to its place as a whole.  A hash of the row is the last part of the order, so a
    key holding many rows is still split.  Finding the ranges reads ``df`` once more, so
    persist it first.
    """
    if in_ranges:
        tasks = max(4 * df.sparkSession.sparkContext.defaultParallelism,
                    int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        dealt = df.repartitionByRange(tasks, *keys, F.xxhash64(*df.columns))
    else:
        dealt = df.hint("rebalance", *keys)
    with many_small_folders(df.sparkSession):
        (dealt.write.mode(mode).format(fmt)
         .option("partitionOverwriteMode", replace).partitionBy(*keys).save(path))


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).format(AVRO_FORMAT).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def write_text(df: DataFrame, path: str, mode: str = "overwrite",
               partition_by: list[str] | None = None, split_by: list[str] | None = None) -> None:
    """One line per row from the single string column (plus partition columns).

    With ``partition_by``, rows are rebalanced on those columns first (see
    :func:`write_partitioned`), so a folder holding many lines is split over
    several writer tasks; ``split_by`` columns are dropped before writing.
    """
    if partition_by:
        text_cols = [c for c in df.columns if c not in (split_by or [])]
        with many_small_folders(df.sparkSession):
            (df.hint("rebalance", *partition_by).select(*text_cols).write.mode(mode)
             .option("partitionOverwriteMode", "static").partitionBy(*partition_by).text(path))
    else:
        df.write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str, skip_header: bool = False) -> DataFrame:
    """Raw lines as column ``value``; ``skip_header`` leaves out the first line of each file.

    Large files are split among tasks.  A task reads a piece of a file in order, so a
    header is the first line of a piece that starts at the file's beginning.
    """
    lines = spark.read.text(path)
    if not skip_header:
        return lines

    def data_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            pieces = np.stack([batch.column("file").to_numpy(), batch.column("start").to_numpy()])
            changed = np.r_[last is None or (pieces[:, 0] != last).any(),
                            (pieces[:, 1:] != pieces[:, :-1]).any(axis=0)]
            last = pieces[:, -1]
            yield batch.select(["value"]).filter(pa.array(~(changed & (pieces[1] == 0))))

    return lines.select("value", F.xxhash64("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("start")
                        ).mapInArrow(data_lines, "value string")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows (any ``n`` rows when ``df`` is unordered)."""
    return df.limit(n)
