import pytest

from paygrid.plans import attendance, pay_reports, roster
from tests.conftest import data_dir, duck_for, spark_rows

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_sorted_reports_keep_their_order(spark, scale):
    root = data_dir(scale)
    subunits = [r.subunit_id for r in roster.vacancies(spark, root).collect()]
    assert subunits == sorted(subunits)
    keys = [(r.employee_id, r.date) for r in attendance.leave_days(spark, root).collect()]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] is None, k[1] or 0))


@pytest.mark.parametrize("scale", SCALES)
def test_approx_headcount_within_five_percent(spark, scale):
    root = data_dir(scale)
    exact = {(r[0], r[1]): r[2] for r in spark_rows(attendance.monthly_headcount(spark, root))}
    approx = {(r[0], r[1]): r[2]
              for r in spark_rows(attendance.approx_monthly_headcount(spark, root))}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_pay_percentiles_within_one_percent_rank(spark, scale):
    root = data_dir(scale)
    con = duck_for(root)
    salaries = {}
    for pos, sal in con.execute(
        "SELECT e.position_id, k.salary FROM paycheck k JOIN employee e ON e.id = k.employee_id "
        "WHERE k.salary IS NOT NULL"
    ).fetchall():
        salaries.setdefault(pos, []).append(sal)
    got = pay_reports.approx_pay_percentiles(spark, root).collect()
    assert {r.position_id for r in got} == set(salaries)
    for r in got:
        values = salaries[r.position_id]
        n = len(values)
        assert r.paychecks == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            assert sum(1 for s in values if s <= v) >= (q - 0.01) * n
            assert sum(1 for s in values if s < v) <= (q + 0.01) * n
