"""Which stored time cards count, shared by payroll and attendance jobs.

A stored card counts when it is one distinct card id (exported copies
collapse), belongs to an existing employee and has hours that obey the value
rule (NULL or within [0, 24]).  Per employee and date only the lowest id
counts, as the unique key would have kept the first arrival.  Cards with a
NULL date are exempt from that key and all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.functions.columns import hours_in_range
from paygrid.operators.keys import collapse_copies, lowest_per_key


def existing_employee_ids(employee: DataFrame) -> DataFrame:
    return employee.select(F.col("id").alias("employee_id"))


def distinct_cards(cards: DataFrame) -> DataFrame:
    """One row per stored card id; rows equal in id are copies."""
    return collapse_copies(cards, "id")


def cards_of_existing(cards: DataFrame, employee: DataFrame) -> DataFrame:
    return cards.join(existing_employee_ids(employee), "employee_id", "left_semi")


def valid_cards(
    cards: DataFrame, employee: DataFrame, dated_only: bool = False
) -> DataFrame:
    """Cards that count for pay and attendance (see module docstring).

    Exported copies need no separate pass: they collapse in the lowest-id
    aggregate, which groups undated cards by their own id.
    """
    kept = cards.filter(hours_in_range("hours_worked"))
    if dated_only:
        kept = kept.filter(F.col("date").isNotNull())
    kept = cards_of_existing(kept, employee)
    return lowest_per_key(
        kept.select("id", "employee_id", "date", "hours_worked"),
        ["employee_id", "date"],
        keep_null_keys=not dated_only,
    )


def first_card_per_day(cards: DataFrame, employee: DataFrame) -> DataFrame:
    """The lowest-id card per employee and date, any hours, existing staff only."""
    dated = cards.filter(F.col("date").isNotNull())
    return lowest_per_key(
        cards_of_existing(dated, employee).select("id", "employee_id", "date", "hours_worked"),
        ["employee_id", "date"],
        keep_null_keys=False,
    )
