"""Staff accounts: payroll summary, report lines, salary and city filters, and
parsing and sorting of comma-separated record lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import integral_divide
from ledgerline.functions.text import WHOLE_NUMBER, split_drop_trailing_empty
from ledgerline.operators.windows import with_row_index
from ledgerline.sources.tables import read_table

SALARY_BOUND = 60000
CITY_NAME = "JUNIPER FALLS"


def payroll_summary(staff: DataFrame) -> DataFrame:
    """Head count, total and truncated mean salary per department as stored (null
    is its own department), plus an 'all' line over every row with a salary."""
    paid = staff.where(F.col("salary").isNotNull())
    rolled = (paid.rollup("department")
              .agg(F.count(F.lit(1)).alias("head_count"),
                   F.sum(F.col("salary").cast("long")).alias("total_salary"),
                   F.grouping("department").alias("_g")))
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.lit("department")).alias("level"),
        "department", "head_count", "total_salary",
        integral_divide(F.col("total_salary"), F.col("head_count")).alias("mean_salary"))


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def report_lines(staff: DataFrame) -> DataFrame:
    """'<id>: <username>, <department>, <city>, <salary>' with nulls as empty text."""
    line = F.concat(_text(F.col("id")), F.lit(": "), _text(F.col("username")), F.lit(", "),
                    _text(F.col("department")), F.lit(", "), _text(F.col("city")), F.lit(", "),
                    _text(F.col("salary")))
    return staff.select("id", line.alias("line"))


def salary_at_least(staff: DataFrame, bound: int) -> DataFrame:
    return staff.where(F.col("salary") >= bound).select("id", "username", "department", "salary")


def pay_band(staff: DataFrame, prefix: str, above: int, below: int) -> DataFrame:
    """Staff of departments that begin with ``prefix`` and who earn strictly between the bounds."""
    return staff.where(F.col("department").startswith(prefix) & (F.col("salary") > above)
                       & (F.col("salary") < below)).select("id", "username", "department", "salary")


def city_matches(staff: DataFrame, city: str) -> DataFrame:
    """Rows whose city equals ``city`` with both lower-cased; spaces are kept."""
    return staff.where(F.lower(F.col("city")) == F.lower(F.lit(city))).select("id", "username", "city")


def join_fields(*cols: Column, sep: str = ",") -> Column:
    """A delimited line from columns, each null written as an empty field."""
    return F.concat_ws(sep, *[_text(c) for c in cols])


def parse_profile_lines(lines: DataFrame, column: str = "line", min_age: int = 18) -> DataFrame:
    """Lines 'name,age,city': split at commas, trailing empty fields dropped; kept
    when exactly three fields remain and the trimmed age is a whole number of at
    least ``min_age``."""
    fields = split_drop_trailing_empty(F.col(column), ",")
    parsed = lines.select(fields.alias("f"))
    age_text = F.trim(F.col("f")[1])
    age = F.when(age_text.rlike(WHOLE_NUMBER), age_text.try_cast("int"))
    return (parsed.where(F.size("f") == 3).select(F.col("f")[0].alias("name"), age.alias("age"),
                                                  F.col("f")[2].alias("city"))
            .where(F.col("age") >= min_age))


def sort_lines_by_field(lines: DataFrame, field: int, column: str = "line") -> DataFrame:
    """Lines ordered by their ``field``-th (1-based) comma field read as an
    integer, lines without an integer there first, ties by the whole line; with a
    gap-free 0-based position."""
    value = F.get(F.split(F.col(column), ",", -1), field - 1)
    as_int = F.when(value.rlike(WHOLE_NUMBER), value.try_cast("int"))
    keyed = lines.select(F.col(column).alias("line"), as_int.alias("_k"))
    ordered = with_row_index(keyed, [F.asc_nulls_first("_k"), F.asc("line")], "pos")
    return ordered.select("pos", "line")


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write the lines as a text file in their order (one task per range of positions)."""
    ordered = lines.orderBy("pos") if "pos" in lines.columns else lines
    ordered.select(column).write.mode("overwrite").text(path)


# --- jobs over the named tables ---------------------------------------------------------

def _staff(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staff_accounts")


def run_payroll_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return payroll_summary(_staff(spark, base_dir))


def run_staff_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_lines(_staff(spark, base_dir))


def run_salary_threshold_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_at_least(_staff(spark, base_dir), SALARY_BOUND)


def run_staff_pay_band_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay_band(_staff(spark, base_dir), "F", 60000, 100000)


def run_staff_city_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_matches(_staff(spark, base_dir), CITY_NAME)


# Reference SQL (DuckDB dialect) over the raw tables, used to test the plans above.
PAYROLL_SUMMARY_SQL = """
SELECT 'department' AS level, department, count(*) AS head_count,
       CAST(sum(salary) AS BIGINT) AS total_salary, CAST(sum(salary) // count(*) AS BIGINT) AS mean_salary
FROM staff_accounts WHERE salary IS NOT NULL GROUP BY department
UNION ALL
SELECT 'all', NULL, count(*), CAST(sum(salary) AS BIGINT), CAST(sum(salary) // count(*) AS BIGINT)
FROM staff_accounts WHERE salary IS NOT NULL"""

STAFF_REPORT_LINES_SQL = """
SELECT id, coalesce(CAST(id AS VARCHAR), '') || ': ' || coalesce(username, '') || ', '
       || coalesce(department, '') || ', ' || coalesce(city, '') || ', '
       || coalesce(CAST(salary AS VARCHAR), '') AS line
FROM staff_accounts"""

SALARY_THRESHOLD_FILTER_SQL = """
SELECT id, username, department, salary FROM staff_accounts WHERE salary >= 60000"""

STAFF_PAY_BAND_SEARCH_SQL = """
SELECT id, username, department, salary FROM staff_accounts
WHERE starts_with(department, 'F') AND salary > 60000 AND salary < 100000"""

STAFF_CITY_MATCH_SQL = """
SELECT id, username, city FROM staff_accounts WHERE lower(city) = lower('JUNIPER FALLS')"""
