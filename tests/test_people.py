import os

import pytest

from martkit.plans import people
from oracle import assert_matches_sql

CASES = [
    (people.employee_greeting, people.EMPLOYEE_GREETING_SQL),
    (people.salary_grade, people.SALARY_GRADE_SQL),
    (people.employee_default_position, people.EMPLOYEE_DEFAULT_POSITION_SQL),
    (people.employee_cities, people.EMPLOYEE_CITIES_SQL),
    (people.age_group, people.AGE_GROUP_SQL),
    (people.employee_profile, people.EMPLOYEE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, job, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, path), sql, path)


SCHEMA = "id bigint, full_name string, cities string, age bigint, salary bigint, position string"


def test_band_edges(spark):
    rows = [(i, "n", None, age, sal, None) for i, (age, sal) in enumerate(
        [(17, 49_999), (18, 50_000), (30, 60_000), (31, 60_001), (50, None), (51, 0), (None, 1)])]
    got = people.profile(spark.createDataFrame(rows, SCHEMA)).orderBy("id").collect()
    assert [r.age_group for r in got] == [None, "18-30", "18-30", "31-50", "31-50", "51+", None]
    assert [r.salary_grade for r in got] == ["low", "medium", "medium", "high", None, "low", "low"]
    assert all(r.employee_info == "Employee" and r.city_count == 0 for r in got)


def test_city_pieces_are_not_trimmed(spark):
    df = spark.createDataFrame([(1, "a", "Osk, Tesh,", 20, 1, "x"), (2, "b", "", 20, 1, None), (3, "c", None, 20, 1, None)], SCHEMA)
    got = [(r.id, r.city) for r in people.explode_cities(df).collect()]
    assert got == [(1, "Osk"), (1, " Tesh"), (1, ""), (2, "")]
    greet = people.with_greeting(df).orderBy("id").first().greeting
    assert greet == "Hello, a! Your ID: 1"


def test_default_age_label_and_custom_greeting(spark):
    df = spark.createDataFrame([(1, "Ann", None, 17, 1, None), (2, "Bo", None, None, 1, None), (3, "Cy", None, 40, 1, None)], SCHEMA)
    got = {r.id: r.age_group for r in people.with_age_group(df, default="unknown").collect()}
    assert got == {1: "unknown", 2: "unknown", 3: "31-50"}
    texts = {r.id: r.greeting for r in people.with_greeting(df, "Hi ", " #").collect()}
    assert texts[1] == "Hi Ann #1"
