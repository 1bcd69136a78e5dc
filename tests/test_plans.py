"""Plan checks: batch jobs stay inside the JVM and push work to the scan."""

import contextlib
import io

import pytest

from paygrid.plans import attendance, payroll
from tests.conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_payroll_scan_is_pruned_and_filtered(spark):
    plan = _plan(payroll.month_end_payroll(spark, data_dir("sf0.001")))
    assert "PushedFilters: [Or(IsNull(hours_worked)" in plan
    assert "EqualTo(date,2024-04-30)" in plan
    assert "SortAggregate" not in plan


def test_shift_window_is_partitioned(spark):
    plan = _plan(attendance.top_overtime(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan
