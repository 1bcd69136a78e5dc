"""Shift planning: next week's roster, and the quotas that demand calls for.

Every day a cell gives the smaller of its quota and its staff as shifts, to
those with the fewest shifts so far that week, equal ones by employee id.
Serving people that way goes round the cell in id order, each day beginning
where the day before stopped.  So a day's shifts follow from the number of
shifts given on the days before it and each person's place in the cell; no day
has to wait for the roster of another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.functions.columns import iso_weekday, to_date, utc_day
from paygrid.operators.keys import assign_ids
from paygrid.plans.shifts import CELL, placed_staff, quotas
from paygrid.plans.timecards import judge_requests, new_card_arrivals
from paygrid.session import materialize
from paygrid.sources.tables import Tables

DEFAULT_WEEK = dt.date(2024, 4, 22)


def _shifts_per_day(t: Tables, cells: DataFrame) -> DataFrame:
    """Each cell's ``days``: weekday, its shifts and the shifts given before it
    that week.  ``cells`` has each cell's number of staff."""
    shifts = F.struct("week_day", F.least("quota", "staff").cast("long").alias("shifts"))
    week = (
        quotas(t.schedule).filter(F.col("quota") > 0).join(cells, CELL)
        .groupBy(*CELL).agg(F.sort_array(F.collect_list(shifts)).alias("week"))
    )

    def with_earlier(day: Column, nth: Column) -> Column:
        earlier = F.aggregate(F.slice("week", F.lit(1), nth), F.lit(0).cast("long"), lambda n, d: n + d["shifts"])
        return F.struct(day["week_day"].alias("week_day"), day["shifts"].alias("shifts"), earlier.alias("before"))

    return week.select(*CELL, F.transform("week", with_earlier).alias("days"))


def roster_rows(t: Tables, week_start: str | dt.date) -> DataFrame:
    """One row per shift of the week that begins on ``week_start``, a Monday."""
    monday = to_date(week_start)
    if monday.weekday():
        raise ValueError(f"a week begins on a Monday, not on {monday.isoformat()}")
    # Places in the cell come from one numbering of all staff, so the largest
    # cell is not ranked in one task.
    ranked = materialize(assign_ids(placed_staff(t.employee), [*CELL, "employee_id"], 0, out="_rank"))
    cells = ranked.groupBy(*CELL).agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("staff"))
    days = cells.join(_shifts_per_day(t, cells), CELL)
    place = F.col("_rank") - F.col("_first")
    return (
        ranked.join(days, CELL)
        .select("employee_id", *CELL, place.alias("_place"), "staff", F.explode("days").alias("_day"))
        .filter(F.pmod(F.col("_place") - F.col("_day.before"), F.col("staff")) < F.col("_day.shifts"))
        .select(F.date_add(F.lit(monday), F.col("_day.week_day") - 1).alias("date"), "employee_id", *CELL)
    )


def needed_quota_rows(t: Tables) -> DataFrame:
    """Per cell and weekday, the lowest quota under which no card request would
    have been refused for lack of a place.

    Without quotas, the first valid request of a person and day is accepted
    whatever the others do, and meets the working cards filed before it.  The
    admission under the stored schedule already counts those.
    """
    judged = judge_requests(t, new_card_arrivals(t.card_request), utc_day("arrived_at"))
    accepted_then = F.col("_valid") & (F.col("date").isNull() | (F.col("seq") == F.col("_first_valid")))
    needs_place = F.coalesce(F.col("hours_worked") != 0, F.lit(True))
    return (
        judged.filter(accepted_then & needs_place & F.col("subunit_id").isNotNull())
        .groupBy(*CELL, iso_weekday("as_of").alias("week_day"))
        .agg(
            F.max("quota").alias("quota"),
            F.max(F.col("_met") + 1).cast("long").alias("needed"),
            F.count_if(~F.col("accepted")).alias("turned_away"),
        )
    )


def needed_quotas(spark: SparkSession, root: str) -> DataFrame:
    """Weekday shift quotas that would have turned nobody away."""
    return needed_quota_rows(Tables(spark, root))


def weekly_roster(
    spark: SparkSession, root: str, week_start: str | dt.date = DEFAULT_WEEK
) -> DataFrame:
    """Plan a week's shifts within the weekday quotas, shared evenly."""
    return roster_rows(Tables(spark, root), week_start)
