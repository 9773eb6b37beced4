import pytest

from ledgerline.plans import staff as S

CASES = [
    (S.run_payroll_summary, S.PAYROLL_SUMMARY_SQL),
    (S.run_staff_report_lines, S.STAFF_REPORT_LINES_SQL),
    (S.run_salary_threshold_filter, S.SALARY_THRESHOLD_FILTER_SQL),
    (S.run_staff_city_match, S.STAFF_CITY_MATCH_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, check_sql, request, run, sql, folder):
    base = request.getfixturevalue(folder)
    check_sql(run(spark, base), sql, base)


def test_city_match_ignores_case_of_parameter(spark, small_dir):
    from ledgerline.sources.tables import read_table
    staff = read_table(spark, small_dir, "staff_accounts")
    a = {r.id for r in S.city_matches(staff, "juniper falls").collect()}
    b = {r.id for r in S.city_matches(staff, "JUNIPER FALLS").collect()}
    assert a == b and a


def test_profile_lines_rules(spark):
    # Made-up name,age,city lines for the parser.
    lines = spark.createDataFrame([("Ann,34,Oslo",), ("Bob, 18 ,Rome",), ("Cy,17,Nice",),
                                   ("Di,,Kiev",), ("Ed,40,Lyon,,",), ("Fa,40,",), ("Gu,x,Ulm",),
                                   ("Ho,50,A,B",)], "line string")
    got = sorted(tuple(r) for r in S.parse_profile_lines(lines).collect())
    assert got == [("Ann", 34, "Oslo"), ("Bob", 18, "Rome"), ("Ed", 40, "Lyon")]


def test_sort_lines_non_integers_first(spark):
    lines = spark.createDataFrame([("1,a,r,d,500",), ("2,b,r,d,",), ("3,c,r,d,90",), ("0,z,r,d,x",)],
                                  "line string")
    got = [tuple(r) for r in S.sort_lines_by_field(lines, 5).orderBy("pos").collect()]
    assert got == [(0, "0,z,r,d,x"), (1, "2,b,r,d,"), (2, "3,c,r,d,90"), (3, "1,a,r,d,500")]
