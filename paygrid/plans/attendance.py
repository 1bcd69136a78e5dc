"""Attendance, overtime, leave and headcount reports over stored time cards.

All of them start from the counting cards (see ``plans.cards``) and finish
in one grouped aggregate keyed by employee (or subunit) and month, so the
map side pre-aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.functions.columns import month_start
from paygrid.operators.ranking import top_k_per_group
from paygrid.plans.cards import (
    distinct_cards,
    first_card_per_day,
    valid_cards,
)
from paygrid.plans.payroll import positions
from paygrid.sources.tables import Tables

TOP_OVERTIME_PLACES = 10

# Relative standard deviation asked of the distinct-count sketch.  At 1% the
# 5% error allowed per group lies five standard deviations out.
APPROX_HEADCOUNT_RSD = 0.01


def _dated_valid(t: Tables) -> DataFrame:
    return valid_cards(t.employee_card, t.employee, dated_only=True)


def overtime_by_month_rows(t: Tables) -> DataFrame:
    h = F.col("hours_worked")
    return (
        _dated_valid(t)
        .groupBy("employee_id", month_start("date").alias("month_start"))
        .agg(
            F.count_if(h > 0).alias("days_worked"),
            F.count_if(h > 8).alias("overtime_days"),
            F.coalesce(F.sum(F.when(h > 8, h - 8)), F.lit(0.0)).alias("overtime_hours"),
        )
    )


def top_overtime_rows(t: Tables, k: int = TOP_OVERTIME_PLACES) -> DataFrame:
    ranked = top_k_per_group(
        overtime_by_month_rows(t).filter(F.col("overtime_hours") > 0),
        ["month_start"],
        [F.col("overtime_hours").desc(), F.col("employee_id").asc()],
        k,
        split_by="employee_id",
    )
    return ranked.select(
        "month_start", F.col("place").cast("int"), "employee_id", "overtime_hours"
    )


def leave_balance_rows(t: Tables) -> DataFrame:
    leave = first_card_per_day(t.employee_card, t.employee).filter(
        F.col("hours_worked") == 0
    )
    taken = leave.groupBy("employee_id", F.year("date").alias("leave_year")).agg(
        F.countDistinct("date").alias("leave_days")
    )
    staff = t.employee.select(F.col("id").alias("employee_id"), "position_id")
    allowance = staff.join(positions(t), "position_id", "left").select(
        "employee_id", F.col("holidays").alias("allowance")
    )
    return taken.join(allowance, "employee_id").select(
        "employee_id",
        F.col("leave_year").cast("int"),
        "leave_days",
        "allowance",
        (F.col("allowance") - F.col("leave_days")).cast("long").alias("remaining"),
    )


def attendance_rows(t: Tables) -> DataFrame:
    h = F.col("hours_worked")
    return (
        _dated_valid(t)
        .groupBy("employee_id", month_start("date").alias("month_start"))
        .agg(
            F.count_if(h > 0).alias("working_days"),
            F.count_if(h == 0).alias("leave_days"),
            F.count_if(h.isNull()).alias("unknown_days"),
            F.coalesce(F.sum(h), F.lit(0.0)).alias("hours"),
        )
    )


def working_cards_by_subunit(t: Tables) -> DataFrame:
    """Working cards (hours in (0, 24], dated) with the holder's current subunit.

    Exported copies stay: the headcounts built on this count people, not cards.
    """
    h = F.col("hours_worked")
    cards = t.employee_card.filter(F.col("date").isNotNull() & (h > 0) & (h <= 24))
    staff = t.employee.select(F.col("id").alias("employee_id"), "subunit_id")
    return cards.join(staff, "employee_id").select(
        "subunit_id", month_start("date").alias("month_start"), "employee_id"
    )


def monthly_headcount_rows(t: Tables) -> DataFrame:
    return working_cards_by_subunit(t).groupBy("subunit_id", "month_start").agg(
        F.countDistinct("employee_id").alias("staff")
    )


def approx_monthly_headcount_rows(t: Tables, rsd: float = APPROX_HEADCOUNT_RSD) -> DataFrame:
    return working_cards_by_subunit(t).groupBy("subunit_id", "month_start").agg(
        F.approx_count_distinct("employee_id", rsd).cast("double").alias("approx_staff")
    )


def leave_days_rows(t: Tables) -> DataFrame:
    leave = distinct_cards(t.employee_card.filter(F.col("hours_worked") == 0))
    staff = t.employee.select(F.col("id").alias("employee_id"), "surname", "name", "patronymic")
    return (
        leave.join(staff, "employee_id")
        .select("surname", "name", "patronymic", "employee_id", "date")
        .orderBy(F.col("employee_id").asc(), F.col("date").asc_nulls_last())
    )


# ---------------------------------------------------------------- jobs


def overtime_by_employee_month(spark: SparkSession, root: str) -> DataFrame:
    """Days worked, overtime days and hours beyond eight per employee and month."""
    return overtime_by_month_rows(Tables(spark, root))


def top_overtime(spark: SparkSession, root: str) -> DataFrame:
    """The ten employees with the most overtime hours in each month."""
    return top_overtime_rows(Tables(spark, root))


def leave_balance(spark: SparkSession, root: str) -> DataFrame:
    """Leave days per employee and year against the position's allowance."""
    return leave_balance_rows(Tables(spark, root))


def attendance_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Working, leave and unknown days and total hours per employee and month."""
    return attendance_rows(Tables(spark, root))


def monthly_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Distinct employees who worked per current subunit and month."""
    return monthly_headcount_rows(Tables(spark, root))


def approx_monthly_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct working employees per current subunit and month."""
    return approx_monthly_headcount_rows(Tables(spark, root))


def leave_days(spark: SparkSession, root: str) -> DataFrame:
    """Every zero-hour card with the employee's names, by employee and date."""
    return leave_days_rows(Tables(spark, root))


# ------------------------------------------------- reference SQL (DuckDB)

DATED_VALID_CARDS_CTE = """
valid_cards AS (
  SELECT id, employee_id, date, hours_worked FROM (
    SELECT c.*, row_number() OVER (PARTITION BY employee_id, date ORDER BY id) AS rn
    FROM (SELECT DISTINCT id, employee_id, date, hours_worked FROM employee_card
          WHERE (hours_worked IS NULL OR (hours_worked >= 0 AND hours_worked <= 24))
            AND date IS NOT NULL
            AND employee_id IN (SELECT id FROM employee)) c)
  WHERE rn = 1
)"""

OVERTIME_BY_EMPLOYEE_MONTH_SQL = f"""
WITH {DATED_VALID_CARDS_CTE}
SELECT employee_id, CAST(date_trunc('month', date) AS DATE) AS month_start,
       count(*) FILTER (WHERE hours_worked > 0) AS days_worked,
       count(*) FILTER (WHERE hours_worked > 8) AS overtime_days,
       CAST(coalesce(sum(hours_worked - 8) FILTER (WHERE hours_worked > 8), 0) AS DOUBLE) AS overtime_hours
FROM valid_cards GROUP BY 1, 2
"""

TOP_OVERTIME_SQL = f"""
SELECT month_start, CAST(place AS INTEGER) AS place, employee_id, overtime_hours FROM (
  SELECT *, row_number() OVER (PARTITION BY month_start
                               ORDER BY overtime_hours DESC, employee_id) AS place
  FROM ({OVERTIME_BY_EMPLOYEE_MONTH_SQL}) o WHERE overtime_hours > 0)
WHERE place <= 10
"""

LEAVE_BALANCE_SQL = """
WITH first_cards AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY employee_id, date ORDER BY id) AS rn
    FROM (SELECT DISTINCT id, employee_id, date, hours_worked FROM employee_card
          WHERE date IS NOT NULL AND employee_id IN (SELECT id FROM employee)) c)
  WHERE rn = 1 AND hours_worked = 0),
taken AS (
  SELECT employee_id, CAST(year(date) AS INTEGER) AS leave_year, count(DISTINCT date) AS leave_days
  FROM first_cards GROUP BY 1, 2)
SELECT t.employee_id, t.leave_year, t.leave_days, p.holidays AS allowance,
       CAST(p.holidays - t.leave_days AS BIGINT) AS remaining
FROM taken t JOIN employee e ON e.id = t.employee_id
LEFT JOIN job_position p ON p.id = e.position_id
"""

ATTENDANCE_BY_MONTH_SQL = f"""
WITH {DATED_VALID_CARDS_CTE}
SELECT employee_id, CAST(date_trunc('month', date) AS DATE) AS month_start,
       count(*) FILTER (WHERE hours_worked > 0) AS working_days,
       count(*) FILTER (WHERE hours_worked = 0) AS leave_days,
       count(*) FILTER (WHERE hours_worked IS NULL) AS unknown_days,
       CAST(coalesce(sum(hours_worked), 0) AS DOUBLE) AS hours
FROM valid_cards GROUP BY 1, 2
"""

MONTHLY_HEADCOUNT_SQL = """
SELECT e.subunit_id, CAST(date_trunc('month', c.date) AS DATE) AS month_start,
       count(DISTINCT c.employee_id) AS staff
FROM (SELECT DISTINCT id, employee_id, date, hours_worked FROM employee_card) c
JOIN employee e ON e.id = c.employee_id
WHERE c.date IS NOT NULL AND c.hours_worked > 0 AND c.hours_worked <= 24
GROUP BY 1, 2
"""

LEAVE_DAYS_SQL = """
SELECT e.surname, e.name, e.patronymic, c.employee_id, c.date
FROM (SELECT DISTINCT id, employee_id, date, hours_worked FROM employee_card) c
JOIN employee e ON e.id = c.employee_id
WHERE c.hours_worked = 0
ORDER BY c.employee_id, c.date NULLS LAST
"""
