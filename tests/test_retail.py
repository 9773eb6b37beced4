import pytest

from ledgerline.plans import retail

CASES = [
    (retail.run_sales_validation, retail.SALES_VALIDATION_SQL),
    (retail.run_sales_enrichment, retail.SALES_ENRICHMENT_SQL),
    (retail.run_store_sales_metrics, retail.STORE_SALES_METRICS_SQL),
    (retail.run_top_stores_by_sales, retail.TOP_STORES_BY_SALES_SQL),
    (retail.run_department_weekly_trend, retail.DEPARTMENT_WEEKLY_TREND_SQL),
    (retail.run_holiday_sales_metrics, retail.HOLIDAY_SALES_METRICS_SQL),
    (retail.run_complete_store_features, retail.COMPLETE_STORE_FEATURES_SQL),
    (retail.run_store_department_grid, retail.STORE_DEPARTMENT_GRID_SQL),
    (retail.run_sales_total, retail.SALES_TOTAL_SQL),
    (retail.run_sales_by_department, retail.SALES_BY_DEPARTMENT_SQL),
    (retail.run_even_department_rows, retail.EVEN_DEPARTMENT_ROWS_SQL),
    (retail.run_even_department_square_sums, retail.EVEN_DEPARTMENT_SQUARE_SUMS_SQL),
    (retail.run_store_week_gaps, retail.STORE_WEEK_GAPS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, check_sql, request, run, sql, folder):
    base = request.getfixturevalue(folder)
    check_sql(run(spark, base), sql, base)


def test_store_metrics_sorted_largest_first(spark, small_dir):
    rows = retail.run_store_sales_metrics(spark, small_dir).collect()
    keys = [(-r.Total_Weekly_Sales, r.Store) for r in rows]
    assert keys == sorted(keys)


def test_validation_is_idempotent(spark, odd_dir):
    once = retail.run_sales_validation(spark, odd_dir)
    twice = retail.validate_sales(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_zero_and_negative_amounts(spark):
    rows = [(1, 2, "2021-01-04", 0.0, False), (1, 2, "2021-01-04", -1.0, False),
            (1, 2, "2021-01-04", None, False), (1, None, "2021-01-04", 5.0, True)]
    df = spark.createDataFrame(rows, retail.SALES_COLUMNS)
    kept = retail.validate_sales(df).collect()
    assert [r.Weekly_Sales for r in kept] == [0.0]


def test_trend_skips_missing_weeks(spark):
    rows = [(1, "2021-01-04", 10.0), (1, "2021-01-18", 25.0), (2, "2021-01-11", 7.0)]
    weekly = spark.createDataFrame(rows, "Dept int, Date string, Total_Weekly_Sales double")
    out = {(r.Dept, r.Date): (r.Prev_Weekly_Sales, r.Weekly_Difference) for r in
           retail.period_change(weekly, ["Dept"], "Date", "Total_Weekly_Sales",
                                "Prev_Weekly_Sales", "Weekly_Difference").collect()}
    assert out[(1, "2021-01-04")] == (None, None)
    assert out[(1, "2021-01-18")] == (10.0, 15.0)
    assert out[(2, "2021-01-11")] == (None, None)


def test_week_gaps_counts_missing_weeks(spark):
    rows = [(1, 2, "2021-01-04", 1.0, False), (1, 2, "2021-01-25", 1.0, False),
            (1, 2, "2021-01-25", 2.0, False), (1, 2, "2021-02-01", 1.0, False),
            (1, 3, "2021-01-04", 1.0, False), (1, 3, "bad", 1.0, False), (1, 3, "2021-01-18", 1.0, False)]
    sales = spark.createDataFrame(rows, retail.SALES_COLUMNS)
    got = sorted((r.Dept, str(r.last_week_before), r.missing_weeks) for r in retail.week_gaps(sales).collect())
    assert got == [(2, "2021-01-04", 2), (3, "2021-01-04", 1)]
