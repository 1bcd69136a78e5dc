import datetime as dt

import pytest

from paygrid.plans import payroll
from tests.conftest import assert_same_rows, data_dir, duck_for

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    (payroll.month_end_payroll, payroll.MONTH_END_PAYROLL_SQL),
    (payroll.pay_statement, payroll.PAY_STATEMENT_SQL),
    (payroll.payroll_register, payroll.PAYROLL_REGISTER_SQL),
    (payroll.payroll_candidates, payroll.PAYROLL_CANDIDATES_SQL),
    (payroll.monthly_paid_hours, payroll.MONTHLY_PAID_HOURS_SQL),
    (payroll.overtime_hours, payroll.OVERTIME_HOURS_SQL),
    (payroll.payroll_preview_by_subunit, payroll.PAYROLL_PREVIEW_BY_SUBUNIT_SQL),
    (payroll.unpaid_months, payroll.UNPAID_MONTHS_SQL),
    (payroll.payroll_backfill, payroll.PAYROLL_BACKFILL_SQL),
    (payroll.paycheck_recompute_diff, payroll.PAYCHECK_RECOMPUTE_DIFF_SQL),
    (payroll.salary_month_over_month, payroll.SALARY_MONTH_OVER_MONTH_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duck_for(root), sql)


def test_refuses_a_day_that_is_not_a_month_end(spark):
    with pytest.raises(ValueError):
        payroll.month_end_payroll(spark, data_dir("sf0.001"), dt.date(2024, 4, 29))


def test_payroll_appends_once_and_backfill_resumes(spark, tmp_path):
    root = data_dir("sf0.001")
    path = str(tmp_path / "paycheck")
    stored = spark.read.parquet(f"{root}/paycheck.parquet")
    first = payroll.run_month_end_payroll(spark, root, path, "2024-04-30").count()
    assert first == payroll.month_end_payroll(spark, root, "2024-04-30").count() > 0
    assert payroll.run_month_end_payroll(spark, root, path, "2024-04-30").count() == 0
    table = spark.read.parquet(path)
    assert table.count() == stored.count() + first
    assert table.select("id").distinct().count() == table.count()
    payroll.run_payroll_backfill(spark, root, path)
    payroll.run_payroll_backfill(spark, root, path)
    months = {r.date: r.n for r in table.sparkSession.read.parquet(path)
              .groupBy("date").count().withColumnRenamed("count", "n").collect()}
    backfill = payroll.payroll_backfill(spark, root).groupBy("date").count().collect()
    for r in backfill:
        assert months[r.date] - stored.filter(stored.date == r.date).count() == r["count"]
