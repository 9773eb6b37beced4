"""Retail sales: validation, enrichment with store features and directory, and
store, department-trend and holiday metrics.

Plan shape at scale: sales are the fact table.  Validation is a scan filter
(pushed into Parquet).  Enrichment joins sales to features on (Store, Date) and to
the directory on Store; adaptive execution broadcasts a side whose measured size
is small and otherwise sort-merges with skew splitting, which covers the few
very large stores.  Every metric is a two-phase hash aggregate (partial sums per
task before the shuffle), and the weekly trend window runs over the aggregated
(Dept, Date) rows, at most one row per week per department.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table

SALES_COLUMNS = ["Store", "Dept", "Date", "Weekly_Sales", "IsHoliday"]
FEATURE_MEASURES = ["Temperature", "Fuel_Price", "CPI", "Unemployment"]


def validate_sales(sales: DataFrame) -> DataFrame:
    """Rows with a non-negative amount and no null among the five sales columns."""
    complete = F.lit(True)
    for name in SALES_COLUMNS:
        complete = complete & F.col(name).isNotNull()
    return sales.where(complete & (F.col("Weekly_Sales") >= 0))


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null and no NaN in any column."""
    return df.na.drop(how="any")


def enrich_sales(valid_sales: DataFrame, features: DataFrame, stores: DataFrame) -> DataFrame:
    """Valid sales joined to complete features on (Store, Date) and complete
    directory rows on Store; every matching pair is kept, repeats included."""
    f = complete_rows(features).select("Store", "Date", *FEATURE_MEASURES)
    d = complete_rows(stores).select("Store", "Type", "Size")
    return (valid_sales.select(*SALES_COLUMNS)
            .join(f, ["Store", "Date"], "inner")
            .join(d, ["Store"], "inner")
            .select(*SALES_COLUMNS, *FEATURE_MEASURES, "Type", "Size"))


def store_metrics(enriched: DataFrame) -> DataFrame:
    """Per Store: total and mean weekly sales per sales row, largest total first."""
    return (enriched.groupBy("Store")
            .agg(F.sum("Weekly_Sales").alias("Total_Weekly_Sales"),
                 F.avg("Weekly_Sales").alias("Avg_Weekly_Sales"))
            .orderBy(F.desc("Total_Weekly_Sales"), F.asc("Store")))


def top_stores(enriched: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` stores with the largest totals, with their 1-based rank.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task keeps
    its own best k, so only k rows per task reach the final merge; the rank is
    numbered over those k rows alone.
    """
    best = store_metrics(enriched).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("Total_Weekly_Sales"), F.asc("Store")))
    return best.select(rank.cast("int").alias("rank"), "Store", "Total_Weekly_Sales",
                       "Avg_Weekly_Sales")


def period_change(df: DataFrame, keys: list[str], order: str, value: str,
                  previous: str, difference: str) -> DataFrame:
    """Previous row's value within each key (gaps are not filled) and the change."""
    w = Window.partitionBy(*keys).orderBy(order)
    prev = F.lag(value).over(w)
    return df.withColumn(previous, prev).withColumn(difference, F.col(value) - F.col(previous))


def department_trend(enriched: DataFrame) -> DataFrame:
    """Per Dept and Date: total across stores, previous week's total and change."""
    weekly = enriched.groupBy("Dept", "Date").agg(F.sum("Weekly_Sales").alias("Total_Weekly_Sales"))
    return period_change(weekly, ["Dept"], "Date", "Total_Weekly_Sales",
                         "Prev_Weekly_Sales", "Weekly_Difference")


def day_type(flag: Column) -> Column:
    """'Holiday' for a true flag, 'Workday' otherwise (a null flag included)."""
    return F.when(flag, F.lit("Holiday")).otherwise(F.lit("Workday"))


def holiday_metrics(enriched: DataFrame) -> DataFrame:
    """Per Dept and holiday/workday: total and mean weekly sales."""
    return (enriched.withColumn("Day_Type", day_type(F.col("IsHoliday")))
            .groupBy("Dept", "Day_Type")
            .agg(F.sum("Weekly_Sales").alias("Total_Weekly_Sales"),
                 F.avg("Weekly_Sales").alias("Average_Weekly_Sales")))


def store_department_grid(stores: DataFrame, sales: DataFrame) -> DataFrame:
    """Every directory row paired with every department seen in sales.

    Departments are a short list; adaptive execution broadcasts it once its size is
    measured, so the directory is not shuffled for the product.
    """
    departments = sales.where(F.col("Dept").isNotNull()).select("Dept").distinct()
    return stores.select("Store", "Type", "Size").crossJoin(departments)


def week_gaps(sales: DataFrame) -> DataFrame:
    """Per store and department, each run of weeks with no sales row between two
    weeks that have one: the week before the gap, the week after it and the
    number of missing weeks.

    Only well-formed ISO dates count; each (Store, Dept) window holds at most
    one row per week of the fixed span, so no group grows with the table.
    """
    weeks = (sales.where(F.col("Store").isNotNull() & F.col("Dept").isNotNull())
             .select("Store", "Dept", F.col("Date").try_cast("date").alias("week"))
             .where(F.col("week").isNotNull()).distinct())
    w = Window.partitionBy("Store", "Dept").orderBy("week")
    spaced = weeks.select("Store", "Dept", F.lag("week").over(w).alias("last_week_before"),
                          F.col("week").alias("first_week_after"))
    missing = (F.datediff("first_week_after", "last_week_before") / 7 - 1).cast("int")
    return (spaced.where(F.col("last_week_before").isNotNull())
            .select("Store", "Dept", "last_week_before", "first_week_after",
                    missing.alias("missing_weeks"))
            .where(F.col("missing_weeks") > 0))


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, base_dir, "weekly_sales"),
            read_table(spark, base_dir, "store_features"),
            read_table(spark, base_dir, "store_directory"))


def enriched_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    sales, features, stores = _inputs(spark, base_dir)
    return enrich_sales(validate_sales(sales), features, stores)


def run_sales_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_sales(read_table(spark, base_dir, "weekly_sales"))


def run_sales_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched_sales(spark, base_dir)


def run_store_sales_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_metrics(enriched_sales(spark, base_dir))


def run_top_stores_by_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_stores(enriched_sales(spark, base_dir), 100)


def run_department_weekly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return department_trend(enriched_sales(spark, base_dir))


def run_holiday_sales_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return holiday_metrics(enriched_sales(spark, base_dir))


def run_complete_store_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return complete_rows(read_table(spark, base_dir, "store_features"))


def run_store_department_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_department_grid(read_table(spark, base_dir, "store_directory"),
                                 read_table(spark, base_dir, "weekly_sales"))


def run_store_week_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return week_gaps(read_table(spark, base_dir, "weekly_sales"))


def run_sales_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of every non-null amount, negatives included; 0 on no amounts."""
    sales = read_table(spark, base_dir, "weekly_sales")
    return sales.agg(F.coalesce(F.sum("Weekly_Sales"), F.lit(0.0)).alias("total_sales"))


def run_sales_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    sales = read_table(spark, base_dir, "weekly_sales")
    return sales.groupBy("Dept").agg(F.sum("Weekly_Sales").alias("total_sales"))


def even_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is even; nulls go."""
    return df.where(F.col(column) % 2 == 0)


def run_even_department_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return even_rows(read_table(spark, base_dir, "weekly_sales"), "Dept")


def sum_by_remainder(df: DataFrame, key: Column, value: Column, modulus: int) -> DataFrame:
    """Sum of ``value`` grouped by ``key`` modulo ``modulus`` (column ``remainder``)."""
    return (df.select((key % modulus).cast("int").alias("remainder"), value.alias("value"))
            .groupBy("remainder").agg(F.sum("value").alias("total")))


def run_even_department_square_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squares of even department numbers, summed by last digit, as 64-bit."""
    evens = even_rows(read_table(spark, base_dir, "weekly_sales"), "Dept")
    dept = F.col("Dept").cast("long")
    return sum_by_remainder(evens, F.col("Dept"), dept * dept, 10)


# Reference SQL (DuckDB dialect) over the raw tables, used to test the plans above.
_VALID_SALES_SQL = """
SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM weekly_sales
WHERE Weekly_Sales >= 0 AND Store IS NOT NULL AND Dept IS NOT NULL
  AND Date IS NOT NULL AND IsHoliday IS NOT NULL"""

_ENRICHED_SALES_SQL = f"""
WITH s AS ({_VALID_SALES_SQL}),
f AS (SELECT * FROM store_features
      WHERE Store IS NOT NULL AND Date IS NOT NULL
        AND Temperature IS NOT NULL AND NOT isnan(Temperature)
        AND Fuel_Price IS NOT NULL AND NOT isnan(Fuel_Price)
        AND CPI IS NOT NULL AND NOT isnan(CPI)
        AND Unemployment IS NOT NULL AND NOT isnan(Unemployment)),
d AS (SELECT * FROM store_directory
      WHERE Store IS NOT NULL AND Type IS NOT NULL AND Size IS NOT NULL)
SELECT s.Store, s.Dept, s.Date, s.Weekly_Sales, s.IsHoliday,
       f.Temperature, f.Fuel_Price, f.CPI, f.Unemployment, d.Type, d.Size
FROM s JOIN f ON s.Store = f.Store AND s.Date = f.Date JOIN d ON s.Store = d.Store"""

SALES_VALIDATION_SQL = _VALID_SALES_SQL

SALES_ENRICHMENT_SQL = _ENRICHED_SALES_SQL

STORE_SALES_METRICS_SQL = f"""
WITH e AS ({_ENRICHED_SALES_SQL})
SELECT Store, sum(Weekly_Sales) AS Total_Weekly_Sales, avg(Weekly_Sales) AS Avg_Weekly_Sales
FROM e GROUP BY Store ORDER BY Total_Weekly_Sales DESC, Store"""

TOP_STORES_BY_SALES_SQL = f"""
WITH m AS ({STORE_SALES_METRICS_SQL})
SELECT CAST(row_number() OVER (ORDER BY Total_Weekly_Sales DESC, Store) AS INTEGER) AS rank,
       Store, Total_Weekly_Sales, Avg_Weekly_Sales
FROM m ORDER BY rank LIMIT 100"""

DEPARTMENT_WEEKLY_TREND_SQL = f"""
WITH e AS ({_ENRICHED_SALES_SQL}),
w AS (SELECT Dept, Date, sum(Weekly_Sales) AS Total_Weekly_Sales FROM e GROUP BY Dept, Date)
SELECT Dept, Date, Total_Weekly_Sales,
       lag(Total_Weekly_Sales) OVER (PARTITION BY Dept ORDER BY Date) AS Prev_Weekly_Sales,
       Total_Weekly_Sales - lag(Total_Weekly_Sales) OVER (PARTITION BY Dept ORDER BY Date)
         AS Weekly_Difference
FROM w"""

HOLIDAY_SALES_METRICS_SQL = f"""
WITH e AS ({_ENRICHED_SALES_SQL})
SELECT Dept, CASE WHEN IsHoliday THEN 'Holiday' ELSE 'Workday' END AS Day_Type,
       sum(Weekly_Sales) AS Total_Weekly_Sales, avg(Weekly_Sales) AS Average_Weekly_Sales
FROM e GROUP BY 1, 2"""

COMPLETE_STORE_FEATURES_SQL = """
SELECT * FROM store_features
WHERE Store IS NOT NULL AND Date IS NOT NULL
  AND Temperature IS NOT NULL AND NOT isnan(Temperature)
  AND Fuel_Price IS NOT NULL AND NOT isnan(Fuel_Price)
  AND CPI IS NOT NULL AND NOT isnan(CPI)
  AND Unemployment IS NOT NULL AND NOT isnan(Unemployment)"""

STORE_DEPARTMENT_GRID_SQL = """
SELECT d.Store, d.Type, d.Size, x.Dept
FROM store_directory d CROSS JOIN (SELECT DISTINCT Dept FROM weekly_sales WHERE Dept IS NOT NULL) x"""

SALES_TOTAL_SQL = "SELECT coalesce(sum(Weekly_Sales), 0.0) AS total_sales FROM weekly_sales"

SALES_BY_DEPARTMENT_SQL = "SELECT Dept, sum(Weekly_Sales) AS total_sales FROM weekly_sales GROUP BY Dept"

EVEN_DEPARTMENT_ROWS_SQL = "SELECT * FROM weekly_sales WHERE Dept % 2 = 0"

EVEN_DEPARTMENT_SQUARE_SUMS_SQL = """
SELECT CAST(Dept % 10 AS INTEGER) AS remainder, CAST(sum(CAST(Dept AS BIGINT) * Dept) AS BIGINT) AS total
FROM weekly_sales WHERE Dept % 2 = 0 GROUP BY 1"""

STORE_WEEK_GAPS_SQL = """
WITH w AS (SELECT DISTINCT Store, Dept, TRY_CAST(Date AS DATE) AS week FROM weekly_sales
           WHERE Store IS NOT NULL AND Dept IS NOT NULL AND TRY_CAST(Date AS DATE) IS NOT NULL),
s AS (SELECT Store, Dept, lag(week) OVER (PARTITION BY Store, Dept ORDER BY week) AS last_week_before,
             week AS first_week_after FROM w)
SELECT Store, Dept, last_week_before, first_week_after,
       CAST(datediff('day', last_week_before, first_week_after) / 7 - 1 AS INTEGER) AS missing_weeks
FROM s WHERE last_week_before IS NOT NULL
  AND CAST(datediff('day', last_week_before, first_week_after) / 7 - 1 AS INTEGER) > 0"""
