"""Employee roster enrichment: greeting text, salary and age bands, position label, cities.

Bands are inclusive at both edges and give NULL outside every band (ages under the first band,
NULL salaries or ages). The city list is split at every comma without trimming, so "a, b," gives
"a", " b" and "".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.labels import band
from martkit.sources.sinks import save_report
from martkit.sources.tables import read_table

GREETING_PREFIX = "Hello, "
GREETING_MIDDLE = "! Your ID: "
DEFAULT_POSITION = "Employee"
# Age bands, inclusive at both ends: (lowest age, highest age or None for open, label).
AGE_BANDS = [(18, 30, "18-30"), (31, 50, "31-50"), (51, None, "51+")]


def greeting(full_name: Column, emp_id: Column, prefix: str = GREETING_PREFIX, middle: str = GREETING_MIDDLE) -> Column:
    """``prefix`` + name + ``middle`` + id; NULL when the name or id is NULL."""
    return F.concat(F.lit(prefix), full_name, F.lit(middle), emp_id.cast("string"))


def salary_band(salary: Column, low: int = 50_000, high: int = 60_000) -> Column:
    """'high' above ``high``, 'medium' from ``low`` to ``high`` inclusive, 'low' below ``low``."""
    return F.when(salary > high, "high").when(salary >= low, "medium").when(salary < low, "low")


def position_label(position: Column, default: str = DEFAULT_POSITION) -> Column:
    return F.coalesce(position, F.lit(default))


def city_list(cities: Column, sep: str = ",") -> Column:
    return F.split(cities, sep, -1)


def with_greeting(df: DataFrame, prefix: str = GREETING_PREFIX, middle: str = GREETING_MIDDLE) -> DataFrame:
    return df.withColumn("greeting", greeting(F.col("full_name"), F.col("id"), prefix, middle))


def with_salary_grade(df: DataFrame, low: int = 50_000, high: int = 60_000) -> DataFrame:
    return df.withColumn("salary_grade", salary_band(F.col("salary"), low, high))


def with_position_label(df: DataFrame, default: str = DEFAULT_POSITION) -> DataFrame:
    return df.withColumn("employee_info", position_label(F.col("position"), default))


def with_age_group(df: DataFrame, bands=AGE_BANDS, default: str | None = None) -> DataFrame:
    """Add ``age_group``; ages in no band (and NULL ages) get ``default``, NULL unless given."""
    return df.withColumn("age_group", band(F.col("age"), bands, default))


def explode_cities(df: DataFrame, keep_missing: bool = False) -> DataFrame:
    """One row per employee and city piece; ``keep_missing`` keeps NULL lists as a NULL city."""
    explode = F.explode_outer if keep_missing else F.explode
    return df.withColumn("city", explode(city_list(F.col("cities"))))


def profile(df: DataFrame) -> DataFrame:
    """All four labels plus the number of city pieces (0 for a NULL list), in one projection."""
    return df.withColumns(
        {
            "greeting": greeting(F.col("full_name"), F.col("id")),
            "salary_grade": salary_band(F.col("salary")),
            "employee_info": position_label(F.col("position")),
            "age_group": band(F.col("age"), AGE_BANDS),
            "city_count": F.coalesce(F.size(city_list(F.col("cities"))), F.lit(0)).cast("int"),
        }
    )


def _employees(spark, data_dir):
    return read_table(spark, data_dir, "employees")


def employee_greeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with a greeting built from name and id."""
    return with_greeting(_employees(spark, data_dir))


def salary_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with a salary band."""
    return with_salary_grade(_employees(spark, data_dir))


def employee_default_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with their position or the default label."""
    return with_position_label(_employees(spark, data_dir))


def employee_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per employee and city."""
    return explode_cities(_employees(spark, data_dir))


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with an age band."""
    return with_age_group(_employees(spark, data_dir))


def employee_profile(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the employee profile table (all labels added in one pass) and return it as written."""
    return save_report(spark, profile(_employees(spark, data_dir)), "employee_profile", out)


# --- Expected results as DuckDB SQL -------------------------------------------------------------------

_EMP = "id, full_name, cities, age, salary, position"
_GREETING = "'Hello, ' || full_name || '! Your ID: ' || CAST(id AS VARCHAR)"
_SALARY = ("CASE WHEN salary > 60000 THEN 'high' WHEN salary >= 50000 THEN 'medium' "
           "WHEN salary < 50000 THEN 'low' END")
_AGE = ("CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 50 THEN '31-50' "
        "WHEN age >= 51 THEN '51+' END")

EMPLOYEE_GREETING_SQL = f"SELECT {_EMP}, {_GREETING} AS greeting FROM employees"
SALARY_GRADE_SQL = f"SELECT {_EMP}, {_SALARY} AS salary_grade FROM employees"
EMPLOYEE_DEFAULT_POSITION_SQL = f"SELECT {_EMP}, coalesce(position, 'Employee') AS employee_info FROM employees"
EMPLOYEE_CITIES_SQL = f"SELECT {_EMP}, unnest(string_split(cities, ',')) AS city FROM employees"
AGE_GROUP_SQL = f"SELECT {_EMP}, {_AGE} AS age_group FROM employees"
EMPLOYEE_PROFILE_SQL = f"""
SELECT {_EMP}, {_GREETING} AS greeting, {_SALARY} AS salary_grade,
       coalesce(position, 'Employee') AS employee_info, {_AGE} AS age_group,
       CAST(coalesce(len(string_split(cities, ',')), 0) AS INTEGER) AS city_count
FROM employees
"""
