"""The weekly roster, compared with filling it day by day."""

import datetime as dt
from collections import Counter

import pytest

from paygrid.plans import planning
from tests.conftest import data_dir, duck_for
from tests.models import _lowest_quota, replay_card_admission

MONDAY = dt.date(2024, 4, 22)


def _filled_day_by_day(con):
    quota = _lowest_quota(con.execute(
        "SELECT id, week_day, subunit_id, position_id, quantity FROM schedule").fetchall())
    staff = {}
    for emp, sub, pos in con.execute("SELECT id, subunit_id, position_id FROM employee").fetchall():
        if sub is not None and pos is not None:
            staff.setdefault((sub, pos), []).append(emp)
    shifts, out = Counter(), []
    for day in range(7):
        for cell, people in staff.items():
            places = max(quota.get((day + 1, *cell), 0), 0)
            for emp in sorted(people, key=lambda e: (shifts[e], e))[:places]:
                shifts[emp] += 1
                out.append((MONDAY + dt.timedelta(day), emp, *cell))
    return sorted(out), staff, shifts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_roster_equals_filling_it_day_by_day(spark, scale):
    want, staff, _ = _filled_day_by_day(duck_for(data_dir(scale)))
    got = sorted(tuple(r) for r in planning.weekly_roster(spark, data_dir(scale)).collect())
    assert got == want
    shifts = Counter(emp for _, emp, *_ in got)
    assert len({row[:2] for row in got}) == len(got)
    assert all(max(shifts[e] for e in people) - min(shifts[e] for e in people) <= 1 for people in staff.values())


def test_a_week_begins_on_a_monday(spark):
    with pytest.raises(ValueError):
        planning.weekly_roster(spark, data_dir("sf0.001"), "2024-04-23")


class _Unlimited(dict):
    def get(self, key, default=None):
        return 10**9


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_needed_quotas_turn_nobody_away(spark, scale):
    con = duck_for(data_dir(scale))
    rows = planning.needed_quotas(spark, data_dir(scale)).collect()
    needed = {(r.week_day, r.subunit_id, r.position_id): r.needed for r in rows}
    cells = dict((i, (s, p)) for i, s, p in con.execute("SELECT id, subunit_id, position_id FROM employee").fetchall())
    requests = {seq: (emp, hours) for seq, emp, hours in con.execute(
        "SELECT seq, employee_id, hours_worked FROM card_request WHERE card_id IS NULL").fetchall()}
    free, stored, enough = (
        replay_card_admission(con, quota=quota) for quota in (_Unlimited(), None, needed))
    counted = {}
    for seq, (day, reason) in free.items():
        emp, hours = requests[seq]
        if reason is None and hours != 0 and cells[emp][0] is not None:
            counted[seq] = (day.isoweekday(), *cells[emp])
    assert set(counted.values()) == needed.keys()
    assert all(enough[seq][1] is None for seq in counted)
    away = Counter(key for seq, key in counted.items() if stored[seq][1] is not None)
    assert {key: n for key, n in away.items()} == {
        (r.week_day, r.subunit_id, r.position_id): r.turned_away for r in rows if r.turned_away}
    key = max(needed, key=needed.get)  # any lower quota refuses someone
    lower = replay_card_admission(con, quota=needed | {key: needed[key] - 1})
    assert any(lower[seq][1] is not None for seq in counted)


def test_needed_quotas_store_no_copy_of_the_requests(spark):
    plan = planning.needed_quotas(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "card_id" in plan and "ExistingRDD" not in plan
