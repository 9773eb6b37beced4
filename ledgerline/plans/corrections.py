"""Bring newly delivered sales figures into the stored sales table.

Figures of the same store, department and week compete.  The newest delivered one wins and
replaces every stored row of its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.messages import quarantine_sales
from ledgerline.plans.retail import SALES_COLUMNS
from ledgerline.session import fresh_folder
from ledgerline.sources import files
from ledgerline.sources.tables import read_table

FIGURE = ["Store", "Dept", "Date"]


def latest_figures(messages: DataFrame) -> DataFrame:
    """The newest valid sales record per store, department and week, by broker time, then
    partition and offset."""
    valid = quarantine_sales(messages, "timestamp").where("status = 'valid'")
    newest = F.max_by(F.struct("Weekly_Sales", "IsHoliday"), F.struct("timestamp", "partition", "offset"))
    return valid.groupBy(*FIGURE).agg(newest.alias("figure")).select(*FIGURE, "figure.*")


def merge_corrections(sales: DataFrame, figures: DataFrame) -> DataFrame:
    """``sales`` with each of ``figures`` in place of the rows of its key.  Rows with a null
    in the key are never replaced."""
    return sales.select(SALES_COLUMNS).join(figures.select(FIGURE), FIGURE, "left_anti").select(SALES_COLUMNS).unionByName(figures)


def corrections_job(sales: DataFrame, messages: DataFrame, out_dir: str) -> DataFrame:
    """Store the merged table and a report: stored rows replaced, and figures whose key the
    table did not have.  Returns the merged table."""
    figures = files.store(latest_figures(messages), f"{out_dir}/figures")
    hits = sales.join(figures.select(FIGURE), FIGURE).groupBy(*FIGURE).agg(F.count(F.lit(1)).alias("rows"))
    counts = figures.select(FIGURE).join(hits, FIGURE, "left").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_replaced"), F.count_if(F.col("rows").isNull()).alias("new_figures"))
    files.store(counts, f"{out_dir}/report")
    return files.store(merge_corrections(sales, figures), f"{out_dir}/sales")


def run_sales_corrections_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return corrections_job(read_table(spark, base_dir, "weekly_sales"), read_table(spark, base_dir, "topic_messages"),
                           fresh_folder(spark, "sales-corrections"))

