"""How late and how complete the records of each broker partition are, to choose the
lateness bound that a stream needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.windows import running
from ledgerline.plans.messages import RECORD_ID
from ledgerline.sources.tables import read_table


def lateness_audit(messages: DataFrame) -> DataFrame:
    """Per topic and partition: records, further copies, offsets missing between the first
    and the last, and records older than one at a lower offset, with the largest delay."""
    records = messages.groupBy(*RECORD_ID).agg(F.min("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("copies"))
    behind = F.unix_micros("newest") - F.unix_micros("timestamp")
    first, last, n = F.min("offset"), F.max("offset"), F.count(F.lit(1))
    return (running(records, ["topic", "partition"], [F.col("offset")], {"newest": ("max", F.col("timestamp"))})
            .groupBy("topic", "partition")
            .agg(n.alias("records"), (F.sum("copies") - n).alias("extra_copies"), first.alias("first_offset"),
                 last.alias("last_offset"), (last - first + 1 - n).alias("missing_offsets"),
                 F.count_if(behind > 0).alias("late_records"), (F.max(behind) / 1e6).alias("max_lateness_seconds")))


def run_broker_lateness_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness_audit(read_table(spark, base_dir, "topic_messages"))


# Reference SQL (DuckDB dialect) over the raw table, used to test the audit above.
BROKER_LATENESS_AUDIT_SQL = """
WITH r AS (SELECT topic, "partition", "offset", min("timestamp") AS t, count(*) AS copies
           FROM topic_messages GROUP BY ALL),
b AS (SELECT *, greatest(0, epoch_us(max(t) OVER (PARTITION BY topic, "partition" ORDER BY "offset")) - epoch_us(t))
             AS behind FROM r)
SELECT topic, "partition", count(*) AS records, CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (behind > 0) AS late_records, max(behind) / 1e6 AS max_lateness_seconds
FROM b GROUP BY topic, "partition" """
