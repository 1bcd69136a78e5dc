"""Declared schemas and integrity rules of the workforce tables.

One specification per table drives typed loading and every integrity check:
column types, required columns, value rules, unique keys and references.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()


@dataclass(frozen=True)
class ValueRule:
    """A value rule on one column; NULL in any operand passes the rule."""

    column: str
    build: Callable[[], Column]

    @property
    def predicate(self) -> Column:
        return self.build()


@dataclass(frozen=True)
class Reference:
    """A child column pointing at the ``id`` of a parent table."""

    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    rules: tuple[ValueRule, ...] = ()
    unique_keys: tuple[tuple[str, ...], ...] = ()
    references: tuple[Reference, ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


def _between(col: str, low: float, high: float) -> Column:
    return (F.col(col) >= low) & (F.col(col) <= high)


TABLES: dict[str, TableSpec] = {
    "employee_card": TableSpec(
        "employee_card",
        (("id", LONG), ("employee_id", LONG), ("date", DATE), ("hours_worked", DOUBLE)),
        required=("employee_id",),
        rules=(ValueRule("hours_worked", lambda: _between("hours_worked", 0, 24)),),
        unique_keys=(("date", "employee_id"),),
        references=(Reference("employee_id", "employee"),),
        defaults={"date": "as_of"},
    ),
    "employee": TableSpec(
        "employee",
        (
            ("id", LONG),
            ("name", STRING),
            ("surname", STRING),
            ("patronymic", STRING),
            ("subunit_id", LONG),
            ("position_id", LONG),
            ("is_full_time", BOOL),
        ),
        required=("name", "surname", "patronymic", "is_full_time"),
        references=(
            Reference("subunit_id", "subunit"),
            Reference("position_id", "job_position"),
        ),
    ),
    "job_position": TableSpec(
        "job_position",
        (
            ("id", LONG),
            ("name", STRING),
            ("wage_per_hour", INT),
            ("wage_per_month", INT),
            ("holidays", INT),
        ),
        required=("name", "wage_per_hour", "wage_per_month", "holidays"),
        rules=(
            ValueRule("wage_per_hour", lambda: F.col("wage_per_hour") > 0),
            ValueRule("wage_per_month", lambda: F.col("wage_per_month") > 0),
            ValueRule("holidays", lambda: F.col("holidays") > 0),
        ),
        unique_keys=(("name",),),
    ),
    "subunit": TableSpec(
        "subunit",
        (("id", LONG), ("name", STRING)),
        required=("name",),
        unique_keys=(("name",),),
    ),
    "paycheck": TableSpec(
        "paycheck",
        (("id", LONG), ("employee_id", LONG), ("date", DATE), ("salary", DOUBLE)),
        rules=(ValueRule("salary", lambda: F.col("salary") >= 0),),
        unique_keys=(("date", "employee_id"),),
        references=(Reference("employee_id", "employee"),),
    ),
    "staffing_chart": TableSpec(
        "staffing_chart",
        (
            ("id", LONG),
            ("subunit_id", LONG),
            ("position_id", LONG),
            ("quantity", INT),
            ("occupied", INT),
        ),
        required=("subunit_id", "position_id", "quantity", "occupied"),
        rules=(
            ValueRule("quantity", lambda: F.col("quantity") > 0),
            ValueRule(
                "occupied",
                lambda: (F.col("occupied") >= 0) & (F.col("occupied") <= F.col("quantity")),
            ),
        ),
        unique_keys=(("subunit_id", "position_id"),),
        references=(
            Reference("subunit_id", "subunit"),
            Reference("position_id", "job_position"),
        ),
        defaults={"occupied": 0},
    ),
    "client": TableSpec(
        "client",
        (
            ("id", LONG),
            ("name", STRING),
            ("surname", STRING),
            ("patronymic", STRING),
            ("phone", LONG),
        ),
        required=("name", "surname", "patronymic", "phone"),
    ),
    "service": TableSpec(
        "service",
        (
            ("id", LONG),
            ("description", STRING),
            ("subunit_id", LONG),
            ("price", DOUBLE),
            ("amount", INT),
            ("client_id", LONG),
            ("date", DATE),
        ),
        required=("description", "price", "amount"),
        rules=(
            ValueRule("price", lambda: F.col("price") >= 0),
            ValueRule("amount", lambda: F.col("amount") > 0),
        ),
        unique_keys=(("description",),),
        references=(
            Reference("subunit_id", "subunit"),
            Reference("client_id", "client"),
        ),
        defaults={"date": "as_of"},
    ),
    "schedule": TableSpec(
        "schedule",
        (
            ("id", LONG),
            ("week_day", INT),
            ("subunit_id", LONG),
            ("position_id", LONG),
            ("quantity", INT),
        ),
        required=("quantity",),
        rules=(ValueRule("week_day", lambda: _between("week_day", 1, 7)),),
        unique_keys=(("week_day", "subunit_id", "position_id"),),
        references=(
            Reference("subunit_id", "subunit"),
            Reference("position_id", "job_position"),
        ),
    ),
}

# Arrival feeds: changes to apply in ``seq`` order.
FEEDS: dict[str, TableSpec] = {
    "staff_event": TableSpec(
        "staff_event",
        (
            ("seq", LONG),
            ("arrived_at", TIMESTAMP),
            ("kind", STRING),
            ("employee_id", LONG),
            ("name", STRING),
            ("surname", STRING),
            ("patronymic", STRING),
            ("subunit_id", LONG),
            ("position_id", LONG),
            ("is_full_time", BOOL),
        ),
    ),
    "card_request": TableSpec(
        "card_request",
        (
            ("seq", LONG),
            ("arrived_at", TIMESTAMP),
            ("card_id", LONG),
            ("employee_id", LONG),
            ("date", DATE),
            ("hours_worked", DOUBLE),
        ),
    ),
    "subunit_change": TableSpec(
        "subunit_change",
        (
            ("seq", LONG),
            ("arrived_at", TIMESTAMP),
            ("subunit_id", LONG),
            ("kind", STRING),
            ("new_name", STRING),
        ),
    ),
}

ALL_SPECS: dict[str, TableSpec] = {**TABLES, **FEEDS}

# The nine stored business tables, in the order reports list them.
STORED_TABLES = (
    "employee_card",
    "employee",
    "job_position",
    "subunit",
    "paycheck",
    "staffing_chart",
    "client",
    "service",
    "schedule",
)
