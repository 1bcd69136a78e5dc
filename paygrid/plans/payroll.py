"""Month-end payroll and the audits built on it.

Pay rules.  Payroll is driven by time cards: an employee is paid on a month
end when they hold at least one counting card (of any date) and have no
paycheck dated that month end.  Full-timers draw their current position's
monthly rate whatever their hours.  Everyone else draws the hourly rate times
the month's paid hours, where a day of ``h`` hours pays ``h`` up to eight and
``8 + 2 (h - 8)`` beyond.  A missing position, or one month card with unknown
hours, leaves the salary NULL; a month without cards pays 0.  Rates and
status are read at run time and nothing is prorated.

Plan shape.  Cards are filtered to existing staff (a semi join), reduced to
the lowest id per employee and day (one partial aggregate), and summarised
per employee or per employee and month in one more aggregate.  The fixed
40-row position table is broadcast; paychecks on the run date are removed
with an anti join.  No step windows over all cards of one employee.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paygrid.functions.columns import (
    hours_in_range,
    is_month_end,
    month_ends,
    month_start,
    paid_hours,
    require_month_end,
    to_date,
)
from paygrid.operators.keys import lowest_per_key
from paygrid.plans.cards import distinct_cards, valid_cards
from paygrid.plans.timecards import amendment_rows, last_amendments
from paygrid.session import materialize
from paygrid.sources.sinks import append_rows
from paygrid.sources.tables import Tables, load_table, read_parquet_or_none

# The first month end after the stored paychecks; the default run date.
DEFAULT_PAY_DATE = dt.date(2024, 4, 30)
DEFAULT_BACKFILL = (dt.date(2024, 4, 30), dt.date(2024, 6, 30))
DEFAULT_AUDIT_RANGE = (dt.date(2023, 7, 31), dt.date(2024, 3, 31))


def positions(t: Tables) -> DataFrame:
    """The position table; fixed in size, so always broadcast."""
    return F.broadcast(
        t.job_position.select(
            F.col("id").alias("position_id"),
            F.col("name").alias("position_name"),
            "wage_per_hour",
            "wage_per_month",
            "holidays",
        )
    )


def _month_aggregates(in_month) -> list:
    h = F.col("hours_worked")
    return [
        F.count_if(in_month).alias("month_cards"),
        F.coalesce(F.sum(F.when(in_month, h)), F.lit(0.0)).alias("worked_hours"),
        F.when(
            F.max(F.when(in_month & h.isNull(), F.lit(1))) == 1, F.lit(None)
        ).otherwise(
            F.coalesce(F.sum(F.when(in_month, paid_hours(h))), F.lit(0.0))
        ).cast("double").alias("paid_hours"),
    ]


def card_summary(t: Tables, as_of: dt.date) -> DataFrame:
    """Per employee with any counting card: the cards, hours and paid hours
    of ``as_of``'s month (0 without cards that month, NULL paid hours when
    one of them has unknown hours)."""
    cards = valid_cards(t.employee_card, t.employee)
    in_month = F.coalesce(month_start("date") == F.lit(as_of.replace(day=1)), F.lit(False))
    return cards.groupBy("employee_id").agg(*_month_aggregates(in_month))


def monthly_card_summary(
    t: Tables, months: Sequence[dt.date] | None = None
) -> DataFrame:
    """Per employee and month_start: cards, worked hours and paid hours of
    the dated counting cards, optionally only for the given months."""
    cards = valid_cards(t.employee_card, t.employee, dated_only=True)
    cards = cards.withColumn("month_start", month_start("date"))
    if months is not None:
        cards = cards.filter(F.col("month_start").isin([m.replace(day=1) for m in months]))
    return cards.groupBy("employee_id", "month_start").agg(*_month_aggregates(F.lit(True)))


def _salary(rate_source: DataFrame) -> DataFrame:
    full_time = F.col("is_full_time") == F.lit(True)
    rate = F.when(full_time, F.col("wage_per_month")).otherwise(F.col("wage_per_hour"))
    return rate_source.withColumn("rate", rate.cast("double")).withColumn(
        "salary",
        F.when(full_time, F.col("rate")).otherwise(F.col("rate") * F.col("paid_hours")),
    )


def paid_on(paycheck: DataFrame, day: dt.date) -> DataFrame:
    return paycheck.filter(
        (F.col("date") == F.lit(day)) & F.col("employee_id").isNotNull()
    ).select("employee_id")


def pay_statement_rows(t: Tables, as_of: str | dt.date) -> DataFrame:
    """What a month-end run on ``as_of`` would pay, with its workings."""
    as_of = require_month_end(as_of)
    summary = card_summary(t, as_of).join(paid_on(t.paycheck, as_of), "employee_id", "left_anti")
    staff = t.employee.select(
        F.col("id").alias("employee_id"), "is_full_time", "position_id", "subunit_id"
    )
    rows = summary.join(staff, "employee_id").join(positions(t), "position_id", "left")
    return _salary(rows).select(
        "employee_id",
        "is_full_time",
        "position_id",
        F.col("month_cards").cast("long").alias("month_cards"),
        F.col("worked_hours").cast("double").alias("worked_hours"),
        "paid_hours",
        "rate",
        F.col("salary").cast("double").alias("salary"),
        "subunit_id",
    )


def payroll_rows(t: Tables, as_of: str | dt.date) -> DataFrame:
    """The paychecks a month-end run on ``as_of`` writes (without ids)."""
    as_of = require_month_end(as_of)
    return pay_statement_rows(t, as_of).select(
        "employee_id", F.lit(as_of).alias("date"), "salary"
    )


def backfill_rows(
    t: Tables, first: str | dt.date, last: str | dt.date
) -> DataFrame:
    """Month-end payroll for every month end in a range, oldest first.

    A paycheck blocks only its own date, so each month's rows equal a single
    run on the stored tables and all months are planned together: card
    holders are exploded over the (parameter-sized) list of month ends, and
    one aggregate supplies every month's paid hours.
    """
    ends = month_ends(first, last)
    if not ends:
        return t.paycheck.sparkSession.createDataFrame(
            [], "employee_id bigint, date date, salary double"
        )
    holders = (
        valid_cards(t.employee_card, t.employee)
        .select("employee_id")
        .distinct()
    )
    runs = holders.withColumn("date", F.explode(F.array(*[F.lit(d) for d in ends])))
    already = t.paycheck.filter(
        F.col("employee_id").isNotNull() & F.col("date").isin(ends)
    ).select("employee_id", "date")
    runs = runs.join(already, ["employee_id", "date"], "left_anti").withColumn(
        "month_start", month_start("date")
    )
    months = monthly_card_summary(t, ends)
    staff = t.employee.select(F.col("id").alias("employee_id"), "is_full_time", "position_id")
    rows = (
        runs.join(months, ["employee_id", "month_start"], "left")
        .withColumn(
            "paid_hours",
            F.when(F.col("month_cards").isNull(), F.lit(0.0)).otherwise(F.col("paid_hours")),
        )
        .join(staff, "employee_id")
        .join(positions(t), "position_id", "left")
    )
    return _salary(rows).select("employee_id", "date", F.col("salary").cast("double"))


def correction_rows(t: Tables) -> DataFrame:
    """What accepted card amendments change in months already paid.

    Only the months of the dates an amended card left or joined can change, so
    cards are read and pay is computed for those employees and months alone,
    once with the cards as stored and once as amended.  Staff on a monthly rate
    are left out: cards don't change their pay.
    """
    verdicts = materialize(amendment_rows(t)[0])
    stored = distinct_cards(t.employee_card).select("id", "employee_id", "date", "hours_worked")
    pairs = materialize(stored.join(last_amendments(verdicts), "id"))
    was, now = pairs.drop("_v"), pairs.select("id", "_v.*")
    hourly = t.employee.filter(~F.coalesce("is_full_time", F.lit(False))).select(
        F.col("id").alias("employee_id"), "position_id")
    touched = materialize(
        was.unionByName(now).filter(F.col("date").isNotNull())
        .select("employee_id", F.last_day("date").alias("month_end")).distinct()
        .join(hourly, "employee_id")
        .join(t.paycheck.select("employee_id", F.col("date").alias("month_end")),
              ["employee_id", "month_end"], "left_semi")
    )
    others = stored.join(pairs.select("id"), "id", "left_anti")
    versions = F.explode(F.array(F.lit("before"), F.lit("after"))).alias("version")
    cards = (
        others.select("*", versions)
        .unionByName(was.withColumn("version", F.lit("before")))
        .unionByName(now.withColumn("version", F.lit("after")))
        .filter(hours_in_range("hours_worked") & F.col("date").isNotNull())
        .withColumn("month_end", F.last_day("date"))
        .join(touched.select("employee_id", "month_end"), ["employee_id", "month_end"], "left_semi")
    )
    hours = (
        lowest_per_key(cards, ["version", "employee_id", "date"], keep_null_keys=False)
        .groupBy("employee_id", "month_end", "version").agg(*_month_aggregates(F.lit(True)))
        .groupBy("employee_id", "month_end").agg(*[
            F.max(F.when(F.col("version") == v, F.struct("paid_hours"))).alias(v) for v in ("before", "after")])
    )

    def pay(version: str) -> Column:
        # No card at all pays 0; a card with unknown hours leaves pay unknown.
        paid = F.when(F.col(version).isNull(), F.lit(0.0)).otherwise(F.col(f"{version}.paid_hours"))
        return (F.col("wage_per_hour") * paid).alias(f"pay_{version}")

    priced = (
        touched.join(hours, ["employee_id", "month_end"], "left").join(positions(t), "position_id", "left")
        .select("employee_id", "month_end", pay("before"), pay("after"))
        .withColumn("correction", F.col("pay_after") - F.col("pay_before"))
    )
    one_unknown = F.col("pay_before").isNull() != F.col("pay_after").isNull()
    return priced.filter(one_unknown | (F.abs("correction") >= 0.01))


def candidate_rows(t: Tables, as_of: str | dt.date) -> DataFrame:
    as_of = to_date(as_of)
    holders = (
        valid_cards(t.employee_card, t.employee)
        .select("employee_id")
        .distinct()
    )
    return holders.join(paid_on(t.paycheck, as_of), "employee_id", "left_anti")


def overtime_rows(t: Tables) -> DataFrame:
    cards = distinct_cards(t.employee_card)
    return cards.select(
        "id", "employee_id", "date", "hours_worked", paid_hours("hours_worked").alias("paid_hours")
    )


def monthly_paid_hours_rows(t: Tables, as_of: str | dt.date) -> DataFrame:
    return card_summary(t, to_date(as_of)).select("employee_id", "paid_hours")


def preview_by_subunit_rows(t: Tables, as_of: str | dt.date) -> DataFrame:
    rows = pay_statement_rows(t, as_of)
    return rows.groupBy("subunit_id").agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum("salary").alias("total_salary"),
        F.count_if(F.col("salary").isNull()).alias("null_salaries"),
        F.count_if(F.col("salary") == 0).alias("zero_salaries"),
    )


def unpaid_month_rows(
    t: Tables, first: str | dt.date, last: str | dt.date
) -> DataFrame:
    ends = month_ends(first, last)
    if not ends:
        return t.paycheck.sparkSession.createDataFrame(
            [], "employee_id bigint, month_end date, cards bigint"
        )
    months = monthly_card_summary(t, ends).select(
        "employee_id",
        F.last_day("month_start").alias("month_end"),
        F.col("month_cards").cast("long").alias("cards"),
    )
    paid = t.paycheck.filter(
        F.col("employee_id").isNotNull() & F.col("date").isin(ends)
    ).select("employee_id", F.col("date").alias("month_end"))
    return months.join(paid, ["employee_id", "month_end"], "left_anti")


def month_end_paychecks(t: Tables) -> DataFrame:
    """Stored paychecks of existing staff dated on a month end."""
    staff = t.employee.select(F.col("id").alias("employee_id"))
    return t.paycheck.filter(
        F.col("date").isNotNull() & is_month_end("date")
    ).join(staff, "employee_id", "left_semi")


def recompute_diff_rows(t: Tables) -> DataFrame:
    checks = month_end_paychecks(t).withColumn("month_start", month_start("date"))
    months = monthly_card_summary(t)
    staff = t.employee.select(F.col("id").alias("employee_id"), "is_full_time", "position_id")
    rows = (
        checks.join(months, ["employee_id", "month_start"], "left")
        .withColumn(
            "paid_hours",
            F.when(F.col("month_cards").isNull(), F.lit(0.0)).otherwise(F.col("paid_hours")),
        )
        .join(staff, "employee_id")
        .join(positions(t), "position_id", "left")
        .withColumnRenamed("salary", "stored_salary")
    )
    priced = _salary(rows)
    return priced.select(
        "id",
        "employee_id",
        "date",
        F.col("stored_salary").alias("salary"),
        F.col("salary").cast("double").alias("recomputed"),
        (F.col("stored_salary") - F.col("salary")).cast("double").alias("diff"),
    )


def salary_change_rows(t: Tables) -> DataFrame:
    checks = lowest_per_key(
        month_end_paychecks(t).select("id", "employee_id", "date", "salary"),
        ["employee_id", "date"],
        keep_null_keys=False,
    )
    # At most one row per employee and calendar month end remains, so the
    # window per employee is bounded by the length of the pay history.
    w = Window.partitionBy("employee_id").orderBy("date")
    return checks.select(
        "employee_id",
        "date",
        "salary",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("salary").over(w).alias("prev_salary"),
    ).withColumn("salary_change", F.col("salary") - F.col("prev_salary"))


def register_rows(t: Tables, as_of: str | dt.date) -> DataFrame:
    """The paychecks a run on ``as_of`` writes, with who is paid and where:
    names, current subunit and position with their names, status, rate and
    salary."""
    statement = pay_statement_rows(t, as_of)
    staff = t.employee.select(F.col("id").alias("employee_id"), "surname", "name", "patronymic")
    subunits = t.subunit.select(F.col("id").alias("subunit_id"), F.col("name").alias("subunit_name"))
    return (
        statement.join(staff, "employee_id")
        .join(subunits, "subunit_id", "left")
        .join(positions(t).select("position_id", "position_name"), "position_id", "left")
        .select(
            "employee_id", "surname", "name", "patronymic", "subunit_id", "subunit_name",
            "position_id", "position_name", "is_full_time", "rate", "salary",
        )
    )


# ---------------------------------------------------------------- jobs


def month_end_payroll(
    spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_PAY_DATE
) -> DataFrame:
    """One new paycheck (employee_id, date, salary) per card holder not yet
    paid on the month end ``as_of``; refuses any other day."""
    return payroll_rows(Tables(spark, root), as_of)


def retroactive_pay(spark: SparkSession, root: str) -> DataFrame:
    """Corrections to pay out or reclaim after amended cards of paid months."""
    return correction_rows(Tables(spark, root))


def payroll_register(
    spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_PAY_DATE
) -> DataFrame:
    """The month-end run's paychecks with names, subunit and position."""
    return register_rows(Tables(spark, root), as_of)


def payroll_backfill(
    spark: SparkSession,
    root: str,
    from_month: str | dt.date = DEFAULT_BACKFILL[0],
    to_month: str | dt.date = DEFAULT_BACKFILL[1],
) -> DataFrame:
    """Month-end payroll for each month end in ``[from_month, to_month]``."""
    return backfill_rows(Tables(spark, root), from_month, to_month)


def payroll_candidates(
    spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_PAY_DATE
) -> DataFrame:
    """Employees a payroll run on ``as_of`` would pay."""
    return candidate_rows(Tables(spark, root), as_of)


def overtime_hours(spark: SparkSession, root: str) -> DataFrame:
    """Every stored card with its paid hours (overtime counted double)."""
    return overtime_rows(Tables(spark, root))


def monthly_paid_hours(
    spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_PAY_DATE
) -> DataFrame:
    """Paid hours per card holder for ``as_of``'s month."""
    return monthly_paid_hours_rows(Tables(spark, root), as_of)


def pay_statement(
    spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_PAY_DATE
) -> DataFrame:
    """The workings behind each paycheck a run on ``as_of`` would write."""
    return pay_statement_rows(Tables(spark, root), as_of).drop("subunit_id")


def payroll_preview_by_subunit(
    spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_PAY_DATE
) -> DataFrame:
    """Headcount paid and cost per current subunit before a run is written."""
    return preview_by_subunit_rows(Tables(spark, root), as_of)


def unpaid_months(
    spark: SparkSession,
    root: str,
    from_month: str | dt.date = DEFAULT_AUDIT_RANGE[0],
    to_month: str | dt.date = DEFAULT_AUDIT_RANGE[1],
) -> DataFrame:
    """Employees with cards in a month but no paycheck on its last day."""
    return unpaid_month_rows(Tables(spark, root), from_month, to_month)


def paycheck_recompute_diff(spark: SparkSession, root: str) -> DataFrame:
    """Stored month-end paychecks against today's rates and cards."""
    return recompute_diff_rows(Tables(spark, root))


def salary_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Each month-end paycheck next to the same employee's previous one."""
    return salary_change_rows(Tables(spark, root))


# ------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of what the jobs above return with their default
# parameters, over the tables registered as views under their own names.
# Tests run them in DuckDB and compare.

VALID_CARDS_CTE = """
valid_cards AS (
  SELECT id, employee_id, date, hours_worked FROM (
    SELECT c.*, row_number() OVER (PARTITION BY employee_id, date ORDER BY id) AS rn
    FROM (SELECT DISTINCT id, employee_id, date, hours_worked FROM employee_card
          WHERE (hours_worked IS NULL OR (hours_worked >= 0 AND hours_worked <= 24))
            AND employee_id IN (SELECT id FROM employee)) c)
  WHERE date IS NULL OR rn = 1
)"""

PAID_HOURS_SQL = (
    "CASE WHEN hours_worked > 8 THEN 8 + 2 * (hours_worked - 8) ELSE hours_worked END"
)

PAY_STATEMENT_SQL = f"""
WITH {VALID_CARDS_CTE},
flagged AS (
  SELECT *, coalesce(date >= DATE '2024-04-01' AND date <= DATE '2024-04-30', false) AS in_month
  FROM valid_cards),
summary AS (
  SELECT employee_id,
         count(*) FILTER (WHERE in_month) AS month_cards,
         coalesce(sum(hours_worked) FILTER (WHERE in_month), 0) AS worked_hours,
         CASE WHEN bool_or(in_month AND hours_worked IS NULL) THEN NULL
              ELSE coalesce(sum({PAID_HOURS_SQL}) FILTER (WHERE in_month), 0) END AS paid_hours
  FROM flagged GROUP BY employee_id),
rated AS (
  SELECT s.*, e.is_full_time, e.position_id,
         CAST(CASE WHEN e.is_full_time THEN p.wage_per_month ELSE p.wage_per_hour END AS DOUBLE) AS rate
  FROM summary s JOIN employee e ON e.id = s.employee_id
  LEFT JOIN job_position p ON p.id = e.position_id
  WHERE NOT EXISTS (SELECT 1 FROM paycheck k
                    WHERE k.employee_id = s.employee_id AND k.date = DATE '2024-04-30'))
SELECT employee_id, is_full_time, position_id, month_cards,
       CAST(worked_hours AS DOUBLE) AS worked_hours, CAST(paid_hours AS DOUBLE) AS paid_hours, rate,
       CASE WHEN is_full_time THEN rate ELSE rate * paid_hours END AS salary
FROM rated
"""

PAYROLL_REGISTER_SQL = f"""
SELECT s.employee_id, e.surname, e.name, e.patronymic, e.subunit_id, u.name AS subunit_name,
       s.position_id, p.name AS position_name, s.is_full_time, s.rate, s.salary
FROM ({PAY_STATEMENT_SQL}) s JOIN employee e ON e.id = s.employee_id
LEFT JOIN subunit u ON u.id = e.subunit_id
LEFT JOIN job_position p ON p.id = s.position_id
"""

MONTH_END_PAYROLL_SQL = f"""
SELECT employee_id, DATE '2024-04-30' AS date, salary FROM ({PAY_STATEMENT_SQL}) statement
"""

PAYROLL_PREVIEW_BY_SUBUNIT_SQL = f"""
SELECT e.subunit_id, count(*) AS employees, sum(s.salary) AS total_salary,
       count(*) FILTER (WHERE s.salary IS NULL) AS null_salaries,
       count(*) FILTER (WHERE s.salary = 0) AS zero_salaries
FROM ({PAY_STATEMENT_SQL}) s JOIN employee e ON e.id = s.employee_id
GROUP BY e.subunit_id
"""

PAYROLL_CANDIDATES_SQL = f"""
WITH {VALID_CARDS_CTE}
SELECT DISTINCT employee_id FROM valid_cards v
WHERE NOT EXISTS (SELECT 1 FROM paycheck k
                  WHERE k.employee_id = v.employee_id AND k.date = DATE '2024-04-30')
"""

MONTHLY_PAID_HOURS_SQL = f"""
SELECT employee_id, paid_hours FROM (
  WITH {VALID_CARDS_CTE}
  SELECT employee_id,
         CASE WHEN bool_or(in_month AND hours_worked IS NULL) THEN NULL
              ELSE coalesce(sum({PAID_HOURS_SQL}) FILTER (WHERE in_month), 0) END AS paid_hours
  FROM (SELECT *, coalesce(date >= DATE '2024-04-01' AND date <= DATE '2024-04-30', false) AS in_month
        FROM valid_cards)
  GROUP BY employee_id)
"""

OVERTIME_HOURS_SQL = f"""
SELECT DISTINCT id, employee_id, date, hours_worked, CAST({PAID_HOURS_SQL} AS DOUBLE) AS paid_hours
FROM employee_card
"""

MONTH_SUMMARY_CTE = f"""
month_summary AS (
  SELECT employee_id, CAST(date_trunc('month', date) AS DATE) AS month_start,
         count(*) AS month_cards,
         CASE WHEN bool_or(hours_worked IS NULL) THEN NULL
              ELSE coalesce(sum({PAID_HOURS_SQL}), 0) END AS paid_hours
  FROM valid_cards WHERE date IS NOT NULL
  GROUP BY employee_id, CAST(date_trunc('month', date) AS DATE))"""

UNPAID_MONTHS_SQL = f"""
WITH {VALID_CARDS_CTE}, {MONTH_SUMMARY_CTE}
SELECT m.employee_id, last_day(m.month_start) AS month_end, m.month_cards AS cards
FROM month_summary m
WHERE m.month_start BETWEEN DATE '2023-07-01' AND DATE '2024-03-01'
  AND NOT EXISTS (SELECT 1 FROM paycheck k
                  WHERE k.employee_id = m.employee_id AND k.date = last_day(m.month_start))
"""

PAYROLL_BACKFILL_SQL = f"""
WITH {VALID_CARDS_CTE}, {MONTH_SUMMARY_CTE},
ends AS (SELECT * FROM (VALUES (DATE '2024-04-30'), (DATE '2024-05-31'), (DATE '2024-06-30')) t(date)),
runs AS (
  SELECT h.employee_id, ends.date FROM (SELECT DISTINCT employee_id FROM valid_cards) h, ends
  WHERE NOT EXISTS (SELECT 1 FROM paycheck k WHERE k.employee_id = h.employee_id AND k.date = ends.date))
SELECT r.employee_id, r.date,
       CASE WHEN e.is_full_time THEN CAST(p.wage_per_month AS DOUBLE)
            ELSE p.wage_per_hour * (CASE WHEN m.month_cards IS NULL THEN 0 ELSE m.paid_hours END) END AS salary
FROM runs r JOIN employee e ON e.id = r.employee_id
LEFT JOIN job_position p ON p.id = e.position_id
LEFT JOIN month_summary m ON m.employee_id = r.employee_id
     AND m.month_start = CAST(date_trunc('month', r.date) AS DATE)
"""

PAYCHECK_RECOMPUTE_DIFF_SQL = f"""
WITH {VALID_CARDS_CTE}, {MONTH_SUMMARY_CTE},
checks AS (
  SELECT k.* FROM paycheck k
  WHERE k.date IS NOT NULL AND k.date = last_day(k.date)
    AND k.employee_id IN (SELECT id FROM employee)),
priced AS (
  SELECT c.id, c.employee_id, c.date, c.salary,
         CASE WHEN e.is_full_time THEN CAST(p.wage_per_month AS DOUBLE)
              ELSE p.wage_per_hour * (CASE WHEN m.month_cards IS NULL THEN 0 ELSE m.paid_hours END)
         END AS recomputed
  FROM checks c JOIN employee e ON e.id = c.employee_id
  LEFT JOIN job_position p ON p.id = e.position_id
  LEFT JOIN month_summary m ON m.employee_id = c.employee_id
       AND m.month_start = CAST(date_trunc('month', c.date) AS DATE))
SELECT id, employee_id, date, salary, CAST(recomputed AS DOUBLE) AS recomputed,
       CAST(salary - recomputed AS DOUBLE) AS diff
FROM priced
"""

SALARY_MONTH_OVER_MONTH_SQL = """
WITH checks AS (
  SELECT employee_id, date, salary FROM (
    SELECT k.*, row_number() OVER (PARTITION BY employee_id, date ORDER BY id) AS rn
    FROM paycheck k
    WHERE k.date IS NOT NULL AND k.date = last_day(k.date)
      AND k.employee_id IN (SELECT id FROM employee))
  WHERE rn = 1)
SELECT employee_id, date, salary,
       lag(date) OVER (PARTITION BY employee_id ORDER BY date) AS prev_date,
       lag(salary) OVER (PARTITION BY employee_id ORDER BY date) AS prev_salary,
       salary - lag(salary) OVER (PARTITION BY employee_id ORDER BY date) AS salary_change
FROM checks
"""


# -------------------------------------------------------------- writers


def paycheck_table(spark: SparkSession, root: str, paycheck_path: str) -> DataFrame:
    """The paycheck table being extended at ``paycheck_path``; the first call
    seeds it with a copy of the stored paychecks below ``root``.  A copy that
    was stopped before it committed holds no rows and is made again."""
    current = read_parquet_or_none(spark, paycheck_path)
    if current is None:
        load_table(spark, root, "paycheck").write.mode("append").parquet(paycheck_path)
        current = spark.read.parquet(paycheck_path)
    return current


def run_month_end_payroll(
    spark: SparkSession, root: str, paycheck_path: str, as_of: str | dt.date = DEFAULT_PAY_DATE
) -> DataFrame:
    """Run payroll for ``as_of`` and append the new paychecks.

    Candidates are judged against the paycheck table at ``paycheck_path``,
    so a rerun after the append -- or a restart after a stop -- writes no
    second paycheck.  New ids follow the highest one held, in employee
    order.  The rows are materialised before the append, so the append does
    not read the table it writes.
    """
    as_of = require_month_end(as_of)
    current = paycheck_table(spark, root, paycheck_path)
    rows = materialize(payroll_rows(Tables(spark, root).override(paycheck=current), as_of))
    return append_rows(rows, "paycheck", current, paycheck_path, ["employee_id"], as_of)


def run_payroll_backfill(
    spark: SparkSession,
    root: str,
    paycheck_path: str,
    from_month: str | dt.date = DEFAULT_BACKFILL[0],
    to_month: str | dt.date = DEFAULT_BACKFILL[1],
) -> list[dt.date]:
    """Append each month end's paychecks in turn, oldest first.

    A month already written emits nothing, so rerunning after a stop resumes
    from the first month not yet written.
    """
    done = []
    for month_end in month_ends(from_month, to_month):
        run_month_end_payroll(spark, root, paycheck_path, month_end)
        done.append(month_end)
    return done
