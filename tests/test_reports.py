"""Reports over sales, staff, catalog and broker records."""

import pytest

from ledgerline.plans import lateness, ratings, retail, sales_reports, staff
from ledgerline.sources.tables import read_table

CASES = [
    (sales_reports.run_sales_exclusion_report, sales_reports.SALES_EXCLUSION_REPORT_SQL),
    (lateness.run_broker_lateness_audit, lateness.BROKER_LATENESS_AUDIT_SQL),
    (ratings.run_catalog_genre_union, ratings.CATALOG_GENRE_UNION_SQL),
    (staff.run_staff_pay_band_search, staff.STAFF_PAY_BAND_SEARCH_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, check_sql, request, run, sql, folder):
    base = request.getfixturevalue(folder)
    check_sql(run(spark, base), sql, base)


def test_forecast_beats_the_mean(spark, small_dir):
    sales = retail.validate_sales(read_table(spark, small_dir, "weekly_sales")).toPandas()
    forecast = sales_reports.run_department_sales_forecast(spark, small_dir).toPandas()
    key = ["Store", "Dept"]
    past, period = sales[sales.Date < "2023-10-02"], sales[sales.Date >= "2023-10-02"]
    assert len(forecast) == len(period.drop_duplicates([*key, "Date"])) and forecast.forecast.notna().all()
    mean = past.groupby(key).Weekly_Sales.mean().rename("mean").reset_index()
    both = period.merge(forecast, on=[*key, "Date"]).merge(mean, on=key, how="left").fillna({"mean": past.Weekly_Sales.mean()})
    assert len(both) == len(period)
    error = (both.Weekly_Sales - both.forecast).abs().sum() / (both.Weekly_Sales - both["mean"]).abs().sum()
    assert error <= 0.85


def test_forecast_without_history(spark):
    # Sales made up for this test.
    rows = [(1, 1, "2023-01-02", 10.0, False), (1, 1, "2023-10-09", 5.0, False), (2, 9, "2023-12-25", 7.0, True),
            (2, 9, "2023-12-25", 8.0, False)]
    sales = spark.createDataFrame(rows, "Store long, Dept int, Date string, Weekly_Sales double, IsHoliday boolean")
    got = sales_reports.forecast_sales(sales, "2023-10-02").orderBy("Store").collect()
    assert [tuple(r) for r in got] == [(1, 1, "2023-10-09", 10.0), (2, 9, "2023-12-25", 10.0)]
    assert [r.forecast for r in sales_reports.forecast_sales(sales, "2020-01-01").collect()] == [0.0] * 3
