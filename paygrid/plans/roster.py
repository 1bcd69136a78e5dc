"""Staff roster, vacancies and the seat counter against real headcount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.plans.payroll import positions
from paygrid.sources.tables import Tables

CELL = ["subunit_id", "position_id"]


def vacancy_rows(t: Tables) -> DataFrame:
    """Chart rows with free seats, with the position's name and rates.

    Reads the stored ``occupied`` counter, not a headcount: the counter is
    what hiring is judged against.
    """
    chart = t.staffing_chart.withColumn(
        "available", (F.col("quantity") - F.col("occupied")).cast("int")
    ).filter(F.col("available") > 0)
    return (
        chart.join(positions(t), "position_id")
        .select(
            "subunit_id",
            F.col("position_name").alias("name"),
            "available",
            "wage_per_hour",
            "wage_per_month",
            "holidays",
        )
        .orderBy("subunit_id")
    )


def roster_rows(t: Tables) -> DataFrame:
    subunits = t.subunit.select(F.col("id").alias("subunit_id"), F.col("name").alias("subunit_name"))
    staff = t.employee.select(
        F.col("id").alias("employee_id"),
        "subunit_id",
        "name",
        "surname",
        "patronymic",
        "position_id",
        "is_full_time",
    )
    return (
        staff.join(subunits, "subunit_id")
        .join(positions(t), "position_id", "left")
        .select(
            "employee_id",
            "subunit_id",
            "subunit_name",
            "name",
            "surname",
            "patronymic",
            "position_id",
            "position_name",
            "wage_per_hour",
            "wage_per_month",
            "is_full_time",
        )
    )


def cell_headcount(employee: DataFrame) -> DataFrame:
    return (
        employee.filter(F.col("subunit_id").isNotNull() & F.col("position_id").isNotNull())
        .groupBy(*CELL)
        .agg(F.count(F.lit(1)).alias("headcount"))
    )


def drift_rows(t: Tables) -> DataFrame:
    chart = t.staffing_chart
    return (
        chart.join(cell_headcount(t.employee), CELL, "left")
        .select(
            "id",
            "subunit_id",
            "position_id",
            "quantity",
            "occupied",
            F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"),
        )
        .withColumn("drift", (F.col("occupied") - F.col("headcount")).cast("long"))
        .withColumn("is_full", F.col("occupied") >= F.col("quantity"))
    )


# ---------------------------------------------------------------- jobs


def vacancies(spark: SparkSession, root: str) -> DataFrame:
    """Chart rows with free seats, sorted by subunit."""
    return vacancy_rows(Tables(spark, root))


def staff_roster(spark: SparkSession, root: str) -> DataFrame:
    """Current staff of existing subunits with subunit and position names."""
    return roster_rows(Tables(spark, root))


def occupancy_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each chart row's stored seat counter next to its cell's headcount."""
    return drift_rows(Tables(spark, root))


# ------------------------------------------------- reference SQL (DuckDB)

VACANCIES_SQL = """
SELECT s.subunit_id, p.name, CAST(s.quantity - s.occupied AS INTEGER) AS available,
       p.wage_per_hour, p.wage_per_month, p.holidays
FROM staffing_chart s JOIN job_position p ON p.id = s.position_id
WHERE s.quantity - s.occupied > 0
ORDER BY s.subunit_id
"""

STAFF_ROSTER_SQL = """
SELECT e.id AS employee_id, e.subunit_id, s.name AS subunit_name, e.name, e.surname, e.patronymic,
       e.position_id, p.name AS position_name, p.wage_per_hour, p.wage_per_month, e.is_full_time
FROM employee e JOIN subunit s ON s.id = e.subunit_id
LEFT JOIN job_position p ON p.id = e.position_id
"""

OCCUPANCY_DRIFT_SQL = """
WITH heads AS (
  SELECT subunit_id, position_id, count(*) AS headcount FROM employee
  WHERE subunit_id IS NOT NULL AND position_id IS NOT NULL GROUP BY 1, 2)
SELECT c.id, c.subunit_id, c.position_id, c.quantity, c.occupied,
       CAST(coalesce(h.headcount, 0) AS BIGINT) AS headcount,
       CAST(c.occupied - coalesce(h.headcount, 0) AS BIGINT) AS drift,
       c.occupied >= c.quantity AS is_full
FROM staffing_chart c LEFT JOIN heads h
  ON h.subunit_id = c.subunit_id AND h.position_id = c.position_id
"""
