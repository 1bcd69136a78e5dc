"""Reports over stored paychecks: per department, per position, per pay date.

Pay follows the employee's current subunit and position, as the subunit
ledgers do.  Each report is one aggregate; position names are attached after
aggregating, from the broadcast position table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.functions.columns import is_month_end, month_start
from paygrid.plans.payroll import positions
from paygrid.sources.tables import Tables

# Accuracy handed to percentile_approx: a rank error of about 1/10000 of
# the group, well inside the 1% the report promises.
PERCENTILE_ACCURACY = 10_000


def _paychecks_with_staff(t: Tables) -> DataFrame:
    staff = t.employee.select(F.col("id").alias("employee_id"), "subunit_id", "position_id")
    return t.paycheck.filter(F.col("date").isNotNull()).join(staff, "employee_id")


def pay_by_subunit_rows(t: Tables) -> DataFrame:
    return (
        _paychecks_with_staff(t)
        .groupBy("subunit_id", month_start("date").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("paychecks"),
            F.countDistinct("employee_id").alias("employees"),
            F.sum("salary").alias("total_salary"),
            F.count_if(F.col("salary").isNull()).alias("null_salaries"),
        )
    )


def pay_by_position_rows(t: Tables) -> DataFrame:
    grouped = (
        _paychecks_with_staff(t)
        .groupBy("position_id", month_start("date").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("paychecks"),
            F.countDistinct("employee_id").alias("employees"),
            F.sum("salary").alias("total_salary"),
            F.avg("salary").alias("avg_salary"),
        )
    )
    return grouped.join(positions(t), "position_id", "left").select(
        "position_id",
        "position_name",
        "month_start",
        "paychecks",
        "employees",
        "total_salary",
        "avg_salary",
    )


def summary_by_date_rows(t: Tables) -> DataFrame:
    s = F.col("salary")
    return t.paycheck.groupBy("date").agg(
        F.count(F.lit(1)).alias("paychecks"),
        F.countDistinct("employee_id").alias("employees"),
        F.count_if(F.col("employee_id").isNull()).alias("unlinked"),
        F.count_if(s.isNull()).alias("null_salaries"),
        F.count_if(s == 0).alias("zero_salaries"),
        F.count_if(s < 0).alias("negative_salaries"),
        F.sum(s).alias("total_salary"),
    ).withColumn("month_end", is_month_end("date"))


def pay_percentile_rows(t: Tables, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    paid = _paychecks_with_staff_any_date(t).filter(F.col("salary").isNotNull())
    return paid.groupBy("position_id").agg(
        F.count(F.lit(1)).alias("paychecks"),
        F.percentile_approx("salary", 0.5, accuracy).alias("p50"),
        F.percentile_approx("salary", 0.9, accuracy).alias("p90"),
    )


def _paychecks_with_staff_any_date(t: Tables) -> DataFrame:
    staff = t.employee.select(F.col("id").alias("employee_id"), "position_id")
    return t.paycheck.join(staff, "employee_id")


# ---------------------------------------------------------------- jobs


def pay_by_subunit_month(spark: SparkSession, root: str) -> DataFrame:
    """Paychecks, people and pay per current subunit and month."""
    return pay_by_subunit_rows(Tables(spark, root))


def pay_by_position_month(spark: SparkSession, root: str) -> DataFrame:
    """Paychecks, people, total and mean pay per current position and month."""
    return pay_by_position_rows(Tables(spark, root))


def payroll_summary_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Health of stored paychecks per pay date."""
    return summary_by_date_rows(Tables(spark, root))


def approx_pay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of salary per current position."""
    return pay_percentile_rows(Tables(spark, root))


# ------------------------------------------------- reference SQL (DuckDB)

PAY_BY_SUBUNIT_MONTH_SQL = """
SELECT e.subunit_id, CAST(date_trunc('month', k.date) AS DATE) AS month_start,
       count(*) AS paychecks, count(DISTINCT k.employee_id) AS employees,
       sum(k.salary) AS total_salary, count(*) FILTER (WHERE k.salary IS NULL) AS null_salaries
FROM paycheck k JOIN employee e ON e.id = k.employee_id
WHERE k.date IS NOT NULL
GROUP BY 1, 2
"""

PAY_BY_POSITION_MONTH_SQL = """
SELECT e.position_id, p.name AS position_name,
       CAST(date_trunc('month', k.date) AS DATE) AS month_start,
       count(*) AS paychecks, count(DISTINCT k.employee_id) AS employees,
       sum(k.salary) AS total_salary, avg(k.salary) AS avg_salary
FROM paycheck k JOIN employee e ON e.id = k.employee_id
LEFT JOIN job_position p ON p.id = e.position_id
WHERE k.date IS NOT NULL
GROUP BY e.position_id, p.name, CAST(date_trunc('month', k.date) AS DATE)
"""

PAYROLL_SUMMARY_BY_DATE_SQL = """
SELECT date, count(*) AS paychecks, count(DISTINCT employee_id) AS employees,
       count(*) FILTER (WHERE employee_id IS NULL) AS unlinked,
       count(*) FILTER (WHERE salary IS NULL) AS null_salaries,
       count(*) FILTER (WHERE salary = 0) AS zero_salaries,
       count(*) FILTER (WHERE salary < 0) AS negative_salaries,
       sum(salary) AS total_salary,
       date = last_day(date) AS month_end
FROM paycheck GROUP BY date
"""
