"""Pay, seat and card rules on small rows built here (names are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paygrid.plans import attendance, payroll, staffing
from paygrid.sources.tables import Tables
from tests.conftest import spark_rows

D = dt.date
EMP = ("id long, name string, surname string, patronymic string, subunit_id long, "
       "position_id long, is_full_time boolean")
CARD = "id long, employee_id long, date date, hours_worked double"
POS = "id long, name string, wage_per_hour int, wage_per_month int, holidays int"
PAY = "id long, employee_id long, date date, salary double"
CHART = "id long, subunit_id long, position_id long, quantity int, occupied int"
SCHED = "id long, week_day int, subunit_id long, position_id long, quantity int"
EVENT = ("seq long, arrived_at timestamp, kind string, employee_id long, name string, "
         "surname string, patronymic string, subunit_id long, position_id long, is_full_time boolean")
REQ = "seq long, arrived_at timestamp, card_id long, employee_id long, date date, hours_worked double"


@pytest.fixture()
def tables(spark, tmp_path):
    def make(**rows):
        frames = {}
        schemas = {"employee": EMP, "employee_card": CARD, "job_position": POS, "paycheck": PAY,
                   "staffing_chart": CHART, "schedule": SCHED, "staff_event": EVENT,
                   "card_request": REQ, "subunit": "id long, name string"}
        for name, schema in schemas.items():
            frames[name] = spark.createDataFrame(rows.get(name, []), schema)
        return Tables(spark, str(tmp_path)).override(**frames)
    return make


def _pay(t, as_of=D(2024, 4, 30)):
    return {r.employee_id: r.salary for r in payroll.payroll_rows(t, as_of).collect()}


def test_pay_rules(tables):
    t = tables(
        job_position=[(1, "Clerk", 100, 20000, 5)],
        employee=[
            (1, "A", "B", "C", 1, 1, True),    # full-timer, one old card
            (2, "A", "B", "C", 1, 1, False),   # 8, 12 and 24 hours
            (3, "A", "B", "C", 1, 1, False),   # cards only in other months
            (4, "A", "B", "C", 1, 1, False),   # one card with unknown hours
            (5, "A", "B", "C", 1, None, True),  # no position
            (6, "A", "B", "C", 1, 1, True),    # no card at all
            (7, "A", "B", "C", 1, 1, False),   # already paid on the run date
            (8, "A", "B", "C", 1, 99, False),  # unknown position
        ],
        employee_card=[
            (10, 1, D(2021, 1, 5), 1.0),
            (20, 2, D(2024, 4, 1), 8.0), (21, 2, D(2024, 4, 2), 12.0), (22, 2, D(2024, 4, 3), 24.0),
            (23, 2, D(2024, 4, 3), 1.0),          # later id on a held day: ignored
            (24, 2, D(2024, 4, 4), 30.0),         # out of range: ignored
            (25, 2, D(2023, 4, 4), 5.0),          # same month, other year
            (30, 3, D(2024, 3, 31), 9.0), (31, 3, None, 7.0),
            (40, 4, D(2024, 4, 9), None), (41, 4, D(2024, 4, 10), 4.0),
            (50, 5, D(2024, 4, 9), 4.0),
            (70, 7, D(2024, 4, 9), 4.0),
            (80, 8, D(2024, 4, 9), 4.0),
            (90, 9, D(2024, 4, 9), 4.0),          # unknown employee
        ],
        paycheck=[(1, 7, D(2024, 4, 30), 1.0), (2, 1, D(2024, 3, 31), 5.0), (3, None, D(2024, 4, 30), 2.0)],
    )
    assert _pay(t) == {1: 20000.0, 2: 100.0 * (8 + 16 + 40), 3: 0.0, 4: None, 5: None, 8: None}
    with pytest.raises(ValueError):
        payroll.payroll_rows(t, D(2024, 4, 29))


def test_rerun_after_append_pays_nobody(tables, spark):
    t = tables(
        job_position=[(1, "Clerk", 100, 20000, 5)],
        employee=[(1, "A", "B", "C", 1, 1, False)],
        employee_card=[(1, 1, D(2024, 4, 2), 9.0)],
    )
    first = payroll.payroll_rows(t, D(2024, 4, 30))
    written = first.withColumn("id", F.lit(100).cast("long")).select("id", "employee_id", "date", "salary")
    again = t.override(paycheck=t.paycheck.unionByName(written))
    assert first.count() == 1 and payroll.payroll_rows(again, D(2024, 4, 30)).count() == 0


def _ts(day, hour):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


def test_hires_take_free_seats_in_order(tables):
    day = D(2024, 4, 1)
    t = tables(
        subunit=[(1, "S")], job_position=[(1, "Clerk", 100, 20000, 5)],
        employee=[(7, "A", "B", "C", 1, 1, True)],
        staffing_chart=[(1, 1, 1, 3, 1), (2, 1, 1, 9, 0)],   # cell listed twice: lowest id counts
        staff_event=[
            (1, _ts(day, 1), "hire", None, "A", "B", "C", 1, 1, True),
            (2, _ts(day, 2), "hire", None, None, "B", "C", 1, 1, True),   # required: takes no seat
            (3, _ts(day, 3), "hire", None, "A", "B", "C", 1, 1, False),
            (4, _ts(day, 4), "hire", None, "A", "B", "C", 1, 1, False),   # cell now full
            (5, _ts(day, 5), "hire", None, "A", "B", "C", None, 1, False),
            (5, _ts(day, 5), "hire", None, "A", "B", "C", None, 1, False),  # redelivered copy
        ],
    )
    got = {r.seq: (r.reason, r.employee_id) for r in staffing.admitted_hire_rows(t).collect()}
    assert got == {1: (None, 8), 2: ("required", None), 3: (None, 9),
                   4: ("no_vacancy", None), 5: ("no_vacancy", None)}


def test_transfer_into_full_cell_fails_and_uncharted_move_keeps_the_seat(tables):
    day = D(2024, 4, 1)
    t = tables(
        subunit=[(1, "S"), (2, "T")], job_position=[(1, "Clerk", 100, 20000, 5)],
        employee=[(1, "A", "B", "C", 1, 1, True), (2, "A", "B", "C", 2, 1, True)],
        staffing_chart=[(1, 1, 1, 1, 1), (2, 2, 1, 1, 1)],
        staff_event=[
            (1, _ts(day, 1), "move", 1, None, None, None, 2, 1, None),   # into a full cell: check
            (2, _ts(day, 2), "move", 2, None, None, None, 1, None, None),  # no position: no seat change
            (3, _ts(day, 3), "move", 1, None, None, None, 2, 1, None),   # still full: seat not freed
            (4, _ts(day, 4), "move", 1, None, None, None, 1, 1, None),   # same cell, full: nets to zero
            (5, _ts(day, 5), "move", 3, None, None, None, 1, 1, None),   # unknown employee
            (6, _ts(day, 6), "move", 1, None, None, None, 5, 1, None),   # unknown subunit
        ],
    )
    got = {r.seq: r.reason for r in staffing.transfer_verdicts(t).collect()}
    assert got == {1: "check", 2: None, 3: "check", 4: None, 5: "not_found", 6: "reference"}


def test_leave_balance_by_hand(tables):
    t = tables(
        job_position=[(1, "Clerk", 100, 20000, 2)],
        employee=[(1, "A", "B", "C", 1, 1, True), (2, "A", "B", "C", 1, None, True)],
        employee_card=[
            (1, 1, D(2024, 3, 4), 0.0), (1, 1, D(2024, 3, 4), 0.0),  # exported twice
            (2, 1, D(2024, 3, 5), 0.0), (3, 1, D(2024, 3, 5), 8.0),  # the first card counts: leave
            (4, 1, D(2024, 3, 6), 8.0), (5, 1, D(2024, 3, 6), 0.0),  # the first card counts: work
            (6, 1, D(2024, 3, 7), 0.0),
            (7, 1, None, 0.0),
            (8, 1, D(2023, 12, 29), 0.0),
            (9, 2, D(2024, 1, 2), 0.0),  # no position, so no allowance
            (10, 3, D(2024, 1, 2), 0.0),  # unknown employee
        ])
    assert spark_rows(attendance.leave_balance_rows(t)) == [
        (1, 2023, 1, 2, 1), (1, 2024, 3, 2, -1), (2, 2024, 1, None, None)]


def test_salary_changes_by_hand(tables):
    january, march, april = D(2024, 1, 31), D(2024, 3, 31), D(2024, 4, 30)
    t = tables(
        employee=[(1, "A", "B", "C", 1, 1, True)],
        paycheck=[
            (1, 1, january, 100.0), (2, 1, january, 900.0),  # a second cheque for the month
            (3, 1, D(2024, 2, 15), 50.0),  # not a month end
            (4, 1, march, 130.0), (5, 1, april, None), (6, 1, None, 5.0),
            (7, 2, january, 1.0),  # unknown employee
        ])
    assert spark_rows(payroll.salary_change_rows(t)) == [
        (1, january, 100.0, None, None, None),
        (1, march, 130.0, january, 100.0, 30.0),
        (1, april, None, march, 130.0, None)]
