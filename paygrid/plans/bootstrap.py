"""Loading a new installation from exported rows, every rule enforced.

Tables are filled parents first and each by id, and every row is judged against
the rows accepted before it: a refused row takes no key and no seat, and is no
parent.  None of this needs a row-by-row replay, since a table has one unique
key besides its id, and all other rules judge a row on its own:

* the first sound row of a key gets it, so later ones are repeats, while those
  before it were refused for reasons of their own;
* a cell hires its first ``quantity`` sound employees, and is full afterwards.

Seats taken are counted from the staff hired; the exported counter is ignored.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.functions.columns import to_date
from paygrid.operators.keys import count_before, first_reason, order_bucket
from paygrid.session import materialize
from paygrid.sources.schema import TABLES
from paygrid.sources.sinks import with_defaults, write_tables
from paygrid.sources.tables import table_path

CELL = ["subunit_id", "position_id"]
DEFAULT_LOAD_DATE = dt.date(2024, 4, 1)
# Parents come before their children.
LOADED = ("subunit", "job_position", "staffing_chart", "client", "service", "schedule", "employee")


def exported_rows(spark: SparkSession, root: str, name: str, as_of: dt.date) -> DataFrame:
    """Rows of one exported table under its declared columns.

    A column missing from the export takes its default (``as_of`` for dates) or
    NULL; an explicit NULL stays.  Equal rows are copies.
    """
    rows = spark.read.parquet(table_path(spark, root, name))
    if name == "staffing_chart":
        rows = rows.drop("occupied")
    return with_defaults(rows, name, as_of, keep_id=True).dropDuplicates()


def _with_parents(rows: DataFrame, name: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """Flag rows (``_orphan``) whose references name no accepted row."""
    flags = []
    for ref in TABLES[name].references:
        flag = f"_has_{ref.column}"
        parents = accepted[ref.parent].select(F.col("id").alias(ref.column), F.lit(True).alias(flag))
        rows = rows.join(parents, ref.column, "left")
        flags.append(F.col(ref.column).isNotNull() & F.col(flag).isNull())
    orphan = reduce(lambda a, b: a | b, flags, F.lit(False))
    return rows.withColumn("_orphan", orphan).drop(*[f"_has_{r.column}" for r in TABLES[name].references])


def judge_rows(rows: DataFrame, name: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """Add ``reason`` to the rows of a table other than ``employee``."""
    spec = TABLES[name]
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ("id", *spec.required)])
    broken = reduce(lambda a, b: a | b, [~F.coalesce(r.predicate, F.lit(True)) for r in spec.rules], F.lit(False))
    rows = _with_parents(rows, name, accepted).withColumns({"_missing": missing, "_broken": broken})
    sound = ~F.col("_missing") & ~F.col("_broken") & ~F.col("_orphan")
    taken = F.lit(False)
    for key in spec.unique_keys:
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        first = rows.filter(sound & complete).groupBy(*key).agg(F.min("id").alias("_first"))
        rows = rows.join(first, list(key), "left")
        taken = F.coalesce(F.col("_first") < F.col("id"), F.lit(False))
    return rows.withColumn("reason", first_reason(
        (F.col("_missing"), "required"), (F.col("_broken"), "check"), (taken, "unique"),
        (F.col("_orphan"), "reference"),
    )).select(*spec.column_names, "reason")


def judge_staff(rows: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """Add ``reason`` to the employees, hired by id while their cell has seats.

    An accepted chart row has an accepted subunit and position, so employees of
    a charted cell have them too.
    """
    spec = TABLES["employee"]
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ("id", *spec.required)])
    seats = accepted["staffing_chart"].select(*CELL, F.col("quantity").alias("_seats"))
    rows = materialize(rows.withColumn("_missing", missing).join(seats, CELL, "left"))
    charted = F.col("_seats").isNotNull()
    hired = count_before(rows.filter(charted), CELL, "id", ~F.col("_missing"), "_before", order_bucket(rows, "id"))
    rows = hired.unionByName(rows.filter(~charted).withColumn("_before", F.lit(0).cast("long")))
    return rows.withColumn("reason", first_reason(
        (~charted | (F.col("_before") >= F.col("_seats")), "no_vacancy"), (F.col("_missing"), "required"),
    )).select(*spec.column_names, "reason")


def load_installation(
    spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_LOAD_DATE
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Judge all exported rows; returns the verdicts and the accepted tables."""
    day, accepted, verdicts = to_date(as_of), {}, []
    for name in LOADED:
        rows = exported_rows(spark, root, name, day)
        judged = judge_staff(rows, accepted) if name == "employee" else judge_rows(rows, name, accepted)
        judged = materialize(judged)
        accepted[name] = judged.filter(F.col("reason").isNull()).drop("reason")
        verdicts.append(judged.select(
            F.lit(name).alias("table_name"), "id", F.col("reason").isNull().alias("accepted"), "reason"))
    staff = accepted["employee"].groupBy(*CELL).agg(F.count(F.lit(1)).alias("_staff"))
    chart = accepted["staffing_chart"]
    accepted["staffing_chart"] = chart.join(staff, CELL, "left").withColumn(
        "occupied", F.coalesce("_staff", F.lit(0)).cast("int")
    ).select(*chart.columns)
    return reduce(DataFrame.unionByName, verdicts), accepted


# ---------------------------------------------------------------- jobs


def bootstrap_tables(
    spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Verdict on every exported row of the seven tables of an installation."""
    return load_installation(spark, root, as_of)[0]


def write_installation(
    spark: SparkSession, root: str, out: str, as_of: str | dt.date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Publish the accepted rows of all seven tables below ``out``; returns
    the verdicts."""
    verdicts, accepted = load_installation(spark, root, as_of)
    write_tables(spark, accepted, out)
    return verdicts
