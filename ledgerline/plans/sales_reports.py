"""Reports on weekly sales: what the published metrics leave out, and a forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.windows import running
from ledgerline.plans import retail
from ledgerline.sources.tables import read_table

FORECAST_FROM = "2023-10-02"


def exclusion_report(sales: DataFrame, features: DataFrame, stores: DataFrame) -> DataFrame:
    """Per Store and reason: how many sales rows it concerns and their amount.

    The first reason that applies counts: negative_amount, missing_value, no_features,
    no_store_record, else included.  Sales are summed per store and week before they meet
    the other tables.
    """
    amount = F.when(~F.isnan("Weekly_Sales"), F.col("Weekly_Sales"))
    missing = F.isnan("Weekly_Sales")
    for name in retail.SALES_COLUMNS:
        missing = missing | F.col(name).isNull()
    own = F.when(F.col("Weekly_Sales") < 0, "negative_amount").when(missing, "missing_value")
    weeks = (sales.groupBy("Store", "Date", own.alias("own"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("amount")))
    known_weeks = retail.complete_rows(features).select("Store", "Date", F.lit(True).alias("week")).distinct()
    known_stores = retail.complete_rows(stores).select("Store", F.lit(True).alias("listed")).distinct()
    reason = F.coalesce("own", F.when(F.col("week").isNull(), "no_features"),
                        F.when(F.col("listed").isNull(), "no_store_record"), F.lit("included"))
    return (weeks.join(known_weeks, ["Store", "Date"], "left").join(known_stores, "Store", "left")
            .groupBy("Store", reason.alias("reason"))
            .agg(F.sum("n").alias("n_rows"), F.sum("amount").alias("amount")))


def _season() -> list[Column]:
    """Calendar month (0 for a text that is no date) and holiday flag: at most 26 pairs."""
    return [F.coalesce(F.month(F.col("Date").try_cast("date")), F.lit(0)).alias("month"), F.col("IsHoliday")]


def forecast_sales(valid_sales: DataFrame, first_date: str) -> DataFrame:
    """Forecast for each Store, Dept and Date from ``first_date`` on, from the rows before it.

    A store's department sells its mean amount, times what all departments sell in that
    month and kind of week relative to their means.  A department without history takes
    the mean of all rows, and a season without history the factor 1.
    """
    past = (valid_sales.where((F.col("Date") < first_date) & ~F.isnan("Weekly_Sales"))
            .groupBy("Store", "Dept", *_season()).agg(F.sum("Weekly_Sales").alias("s"), F.count(F.lit(1)).alias("n")))
    level = past.groupBy("Store", "Dept").agg((F.sum("s") / F.sum("n")).alias("level"))
    seasons = (past.join(level, ["Store", "Dept"]).groupBy("month", "IsHoliday")
               .agg(F.try_divide(F.sum("s"), F.sum(F.col("level") * F.col("n"))).alias("factor")))
    overall = past.agg(F.coalesce(F.try_divide(F.sum("s"), F.sum("n")), F.lit(0.0)).alias("overall"))
    wanted = (valid_sales.where(F.col("Date") >= first_date)
              .groupBy("Store", "Dept", "Date").agg(F.max("IsHoliday").alias("IsHoliday"))
              .select("Store", "Dept", "Date", *_season()))
    # ``seasons`` has at most 26 rows and ``overall`` one.
    return (wanted.join(level, ["Store", "Dept"], "left")
            .join(F.broadcast(seasons), ["month", "IsHoliday"], "left").crossJoin(F.broadcast(overall))
            .select("Store", "Dept", "Date",
                    (F.coalesce("level", "overall") * F.coalesce("factor", F.lit(1.0))).alias("forecast")))


def run_sales_exclusion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return exclusion_report(read_table(spark, base_dir, "weekly_sales"), read_table(spark, base_dir, "store_features"),
                            read_table(spark, base_dir, "store_directory"))


def run_department_sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast the last quarter."""
    return forecast_sales(retail.validate_sales(read_table(spark, base_dir, "weekly_sales")), FORECAST_FROM)


# Reference SQL (DuckDB dialect) over the raw tables, used to test the report above.
SALES_EXCLUSION_REPORT_SQL = f"""
WITH f AS (SELECT DISTINCT Store, Date FROM ({retail.COMPLETE_STORE_FEATURES_SQL})),
d AS (SELECT DISTINCT Store FROM store_directory WHERE Store IS NOT NULL AND Type IS NOT NULL AND Size IS NOT NULL),
r AS (SELECT Store, Weekly_Sales,
             CASE WHEN Weekly_Sales < 0 THEN 'negative_amount'
                  WHEN Weekly_Sales IS NULL OR isnan(Weekly_Sales) OR Store IS NULL OR Dept IS NULL
                       OR Date IS NULL OR IsHoliday IS NULL THEN 'missing_value'
                  WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.Store = s.Store AND f.Date = s.Date) THEN 'no_features'
                  WHEN NOT EXISTS (SELECT 1 FROM d WHERE d.Store = s.Store) THEN 'no_store_record'
                  ELSE 'included' END AS reason
      FROM weekly_sales s)
SELECT Store, reason, count(*) AS n_rows, sum(Weekly_Sales) FILTER (NOT isnan(Weekly_Sales)) AS amount
FROM r GROUP BY Store, reason"""


def latest_conditions(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Each sale with the latest complete features row of its store at or before its date.

    Of several rows of one date the smallest by its measures counts.  Dates compare as text.
    Only the distinct dates of each store are ordered; a running maximum carries the last
    known row over partitions, so a busy store is spread over tasks.
    """
    known = (retail.complete_rows(features).groupBy("Store", "Date").agg(F.min(F.struct(retail.FEATURE_MEASURES)).alias("m"))
             .select("Store", "Date", F.struct(F.col("Date").alias("features_date"), "m.*").alias("known"),
                     F.lit(False).alias("asked")))
    asked = sales.select("Store", "Date").distinct().select(
        "Store", "Date", F.lit(None).cast(known.schema["known"].dataType).alias("known"), F.lit(True).alias("asked"))
    found = running(known.unionByName(asked), ["Store"], [F.col("Date"), F.col("asked")], {"latest": ("max", F.col("known"))})
    return sales.join(found.where("asked").select("Store", "Date", "latest"), ["Store", "Date"]).select(
        *retail.SALES_COLUMNS, "latest.*")


def run_sales_latest_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_conditions(retail.validate_sales(read_table(spark, base_dir, "weekly_sales")),
                             read_table(spark, base_dir, "store_features"))


SALES_LATEST_CONDITIONS_SQL = """
WITH f AS (SELECT DISTINCT ON (Store, Date) * FROM store_features
           WHERE Store IS NOT NULL AND Date IS NOT NULL AND Temperature IS NOT NULL AND NOT isnan(Temperature)
             AND Fuel_Price IS NOT NULL AND NOT isnan(Fuel_Price) AND CPI IS NOT NULL AND NOT isnan(CPI)
             AND Unemployment IS NOT NULL AND NOT isnan(Unemployment)
           ORDER BY Store, Date, Temperature, Fuel_Price, CPI, Unemployment),
s AS (SELECT * FROM weekly_sales WHERE Weekly_Sales >= 0 AND Store IS NOT NULL AND Dept IS NOT NULL
        AND Date IS NOT NULL AND IsHoliday IS NOT NULL)
SELECT s.*, f.Date AS features_date, f.Temperature, f.Fuel_Price, f.CPI, f.Unemployment
FROM s ASOF LEFT JOIN f ON s.Store = f.Store AND s.Date >= f.Date"""
