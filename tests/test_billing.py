"""Site margins and client invoices, compared with plain SQL."""

import pytest

from paygrid.plans import billing
from paygrid.sources.sinks import read_published
from tests.conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (billing.subunit_margin_by_month, billing.SUBUNIT_MARGIN_BY_MONTH_SQL),
    (billing.client_invoices, billing.CLIENT_INVOICES_SQL),
], ids=["margin", "invoices"])
def test_reports_match_their_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)), duck_for(data_dir(scale)), sql)


def test_every_service_is_on_an_invoice_or_has_a_cause(spark, tmp_path):
    root = data_dir("sf0.01")
    billing.write_invoices(spark, root, str(tmp_path))
    invoices, lines, unbilled = (
        read_published(spark, str(tmp_path), name).collect() for name in ("invoice", "invoice_line", "unbilled"))
    services = spark.read.parquet(f"{root}/service.parquet").count()
    assert len(lines) + len(unbilled) == services and unbilled
    totals = {}
    for line in lines:
        count, total = totals.get(line.invoice_no, (0, 0.0))
        totals[line.invoice_no] = (count + 1, total + line.value)
    assert {n: c for n, (c, _) in totals.items()} == {i.invoice_no: i.services for i in invoices}
    assert all(abs(totals[i.invoice_no][1] - i.total) < 1e-6 for i in invoices)
    assert {r.cause for r in unbilled} <= {"client", "date", "price", "amount"}
