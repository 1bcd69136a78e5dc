"""Pay corrections after amended cards, compared with paying all months twice."""

import calendar
import datetime as dt

import pytest

from paygrid.plans import payroll
from tests.conftest import data_dir, duck_for
from tests.models import replay_amendments


def _pay(cards, rate):
    """Hourly pay per employee and month end of ``(id, employee, date, hours)``."""
    days = {}
    for _, emp, day, hours in sorted(cards, key=lambda c: c[0]):
        if day is not None and (hours is None or 0 <= hours <= 24):
            days.setdefault((emp, day), hours)
    paid = {}
    for (emp, day), hours in days.items():
        end = day.replace(day=calendar.monthrange(day.year, day.month)[1])
        worth = None if hours is None else hours if hours <= 8 else 8 + 2 * (hours - 8)
        known = paid.get((emp, end), 0.0)
        paid[emp, end] = None if worth is None or known is None else known + worth
    return lambda emp, end: None if rate[emp] is None or paid.get((emp, end), 0.0) is None \
        else rate[emp] * paid.get((emp, end), 0.0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrections_equal_paying_all_months_twice(spark, scale):
    con = duck_for(data_dir(scale))
    stored = con.execute("SELECT DISTINCT id, employee_id, date, hours_worked FROM employee_card").fetchall()
    amended = [(card, *held) for card, held in replay_amendments(con)[1].items()]
    rate = dict(con.execute(
        "SELECT e.id, p.wage_per_hour FROM employee e LEFT JOIN job_position p ON p.id = e.position_id "
        "WHERE e.is_full_time IS DISTINCT FROM true").fetchall())
    before, after = _pay(stored, rate), _pay(amended, rate)
    want = {}
    for emp, end in con.execute("SELECT DISTINCT employee_id, date FROM paycheck WHERE date = last_day(date)").fetchall():
        if emp in rate:
            old, new = before(emp, end), after(emp, end)
            if (old is None) != (new is None) or (old is not None and abs(new - old) >= 0.01):
                want[emp, end] = (old, new, None if None in (old, new) else new - old)
    assert want and all(isinstance(end, dt.date) for _, end in want)
    rows = payroll.retroactive_pay(spark, data_dir(scale)).collect()
    got = {(r.employee_id, r.month_end): (r.pay_before, r.pay_after, r.correction) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-6), key
