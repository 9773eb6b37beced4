"""Publish batches of broker records.

Jobs hand their records, rows of ``topic``, ``key`` and ``value``, to a publisher: Kafka in
production, or a folder that a relay empties.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

Publish = Callable[[DataFrame], None]


def kafka_topics(servers: str) -> Publish:
    """Sends each row to the Kafka topic that it names."""
    def publish(rows: DataFrame) -> None:
        (rows.select("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).save())

    return publish


def topic_folder(path: str) -> Publish:
    """Keeps the rows as Parquet files in ``path``, replacing an earlier attempt of the batch."""
    def publish(rows: DataFrame) -> None:
        rows.select("topic", "key", "value").write.mode("overwrite").parquet(path)

    return publish
