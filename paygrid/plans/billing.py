"""What services bring in: site margins and client invoices.

A service counts when it is dated, its price is not negative and its amount is
above 0; it brings price times amount in the month of its date.  Repeated
descriptions are services of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.functions.columns import month_start
from paygrid.operators.keys import assign_ids, first_reason
from paygrid.session import materialize
from paygrid.sources.sinks import write_tables
from paygrid.sources.tables import Tables

def counted_services(t: Tables) -> DataFrame:
    """Services that bring revenue, with their month and value."""
    return t.service.filter(F.col("date").isNotNull() & (F.col("price") >= 0) & (F.col("amount") > 0)).withColumns(
        {"month_start": month_start("date"), "value": F.col("price") * F.col("amount")}
    )


def margin_rows(t: Tables) -> DataFrame:
    """Revenue and payroll per subunit and month, in one aggregate over both.

    Paychecks are charged to their employee's current subunit.  Both sides are
    summed per subunit and month before they meet, so neither is joined row by
    row; a NULL subunit is a group like any other.
    """
    none = F.lit(0.0)
    revenue = counted_services(t).select("subunit_id", "month_start", F.col("value").alias("revenue"), none.alias("payroll"))
    payroll = (
        t.paycheck.filter(F.col("date").isNotNull() & (F.col("salary") >= 0))
        .join(t.employee.select(F.col("id").alias("employee_id"), "subunit_id"), "employee_id")
        .select("subunit_id", month_start("date").alias("month_start"), none.alias("revenue"), F.col("salary").alias("payroll"))
    )
    return (
        revenue.unionByName(payroll)
        .groupBy("subunit_id", "month_start")
        .agg(F.sum("revenue").alias("revenue"), F.sum("payroll").alias("payroll"))
        .withColumn("margin", F.col("revenue") - F.col("payroll"))
    )


def invoice_rows(t: Tables) -> DataFrame:
    """One invoice per client and month, numbered by month, then client, so
    later months never change an invoice that was sent."""
    clients = t.client.select(F.col("id").alias("client_id")).distinct()
    invoices = (
        counted_services(t).join(clients, "client_id", "left_semi")
        .groupBy("month_start", "client_id")
        .agg(F.count(F.lit(1)).alias("services"), F.sum("value").alias("total"))
    )
    return assign_ids(invoices, ["month_start", "client_id"], 0, out="invoice_no").select(
        "invoice_no", "client_id", "month_start", "services", "total"
    )


def write_invoices(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Publish the invoices, their service lines (``invoice_line``) and the
    services that can't be billed with the first cause that applies
    (``unbilled``): ``client``, ``date``, ``price`` or ``amount``."""
    t = Tables(spark, root)
    invoices = materialize(invoice_rows(t))
    numbers = invoices.select("invoice_no", "client_id", "month_start")
    known = t.client.select(F.col("id").alias("client_id"), F.lit(True).alias("_known")).distinct()
    cause = first_reason(
        (F.col("_known").isNull(), "client"),
        (F.col("date").isNull(), "date"),
        (~F.coalesce(F.col("price") >= 0, F.lit(False)), "price"),
        (~F.coalesce(F.col("amount") > 0, F.lit(False)), "amount"),
    )
    columns = t.service.columns
    return write_tables(spark, {
        "invoice": invoices,
        "invoice_line": counted_services(t).join(numbers, ["client_id", "month_start"]).select(
            "invoice_no", *columns, "value"),
        "unbilled": t.service.join(known, "client_id", "left").withColumn("cause", cause)
        .filter(F.col("cause").isNotNull()).select(*columns, "cause"),
    }, out)


# ---------------------------------------------------------------- jobs


def subunit_margin_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly service revenue of each subunit against its payroll."""
    return margin_rows(Tables(spark, root))


def client_invoices(spark: SparkSession, root: str) -> DataFrame:
    """One numbered invoice per client and month with a billable service."""
    return invoice_rows(Tables(spark, root))


# ------------------------------------------------- reference SQL (DuckDB)

SUBUNIT_MARGIN_BY_MONTH_SQL = """
WITH revenue AS (
  SELECT subunit_id, CAST(date_trunc('month', date) AS DATE) AS month_start, sum(price * amount) AS revenue
  FROM service WHERE date IS NOT NULL AND price >= 0 AND amount > 0 GROUP BY ALL),
payroll AS (
  SELECT e.subunit_id, CAST(date_trunc('month', p.date) AS DATE) AS month_start, sum(p.salary) AS payroll
  FROM paycheck p JOIN employee e ON e.id = p.employee_id
  WHERE p.date IS NOT NULL AND p.salary >= 0 GROUP BY ALL)
SELECT coalesce(r.subunit_id, p.subunit_id) AS subunit_id, coalesce(r.month_start, p.month_start) AS month_start,
       coalesce(revenue, 0) AS revenue, coalesce(payroll, 0) AS payroll,
       coalesce(revenue, 0) - coalesce(payroll, 0) AS margin
FROM revenue r FULL JOIN payroll p
  ON r.subunit_id IS NOT DISTINCT FROM p.subunit_id AND r.month_start = p.month_start
"""

CLIENT_INVOICES_SQL = """
SELECT row_number() OVER (ORDER BY month_start, client_id) AS invoice_no, client_id, month_start, services, total
FROM (SELECT client_id, CAST(date_trunc('month', date) AS DATE) AS month_start,
             count(*) AS services, sum(price * amount) AS total
      FROM service
      WHERE client_id IN (SELECT id FROM client) AND date IS NOT NULL AND price >= 0 AND amount > 0
      GROUP BY ALL)
"""
