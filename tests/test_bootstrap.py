"""Loading a new installation, compared with inserting row by row."""

import datetime as dt
import os

import pytest

from paygrid.plans import bootstrap
from paygrid.sources.schema import TABLES
from paygrid.sources.sinks import read_published
from tests.conftest import data_dir

RULES = {
    "job_position": lambda r: all(r[c] is None or r[c] > 0 for c in ("wage_per_hour", "wage_per_month", "holidays")),
    "staffing_chart": lambda r: r["quantity"] is None or r["quantity"] > 0,
    "service": lambda r: (r["price"] is None or r["price"] >= 0) and (r["amount"] is None or r["amount"] > 0),
    "schedule": lambda r: r["week_day"] is None or 1 <= r["week_day"] <= 7,
}


def _insert_row_by_row(tables):
    """``tables`` maps names to rows as dictionaries."""
    out, held, staff = {}, {name: {} for name in bootstrap.LOADED}, {}
    for name in bootstrap.LOADED:
        spec, keys = TABLES[name], set()
        for row in sorted(tables[name], key=lambda r: r["id"]):
            reason = None
            key = tuple(row[c] for c in spec.unique_keys[0]) if spec.unique_keys else None
            if name == "employee":
                cell = (row["subunit_id"], row["position_id"])
                seats = next((c["quantity"] for c in held["staffing_chart"].values()
                              if (c["subunit_id"], c["position_id"]) == cell), 0)
                if seats <= staff.get(cell, 0):
                    reason = "no_vacancy"
            if reason is None:
                if any(row[c] is None for c in spec.required if c != "occupied"):
                    reason = "required"
                elif not RULES.get(name, lambda r: True)(row):
                    reason = "check"
                elif key and None not in key and key in keys:
                    reason = "unique"
                elif any(row[r.column] is not None and row[r.column] not in held[r.parent] for r in spec.references):
                    reason = "reference"
            if reason is None:
                held[name][row["id"]] = row
                keys.add(key)
                if name == "employee":
                    staff[cell] = staff.get(cell, 0) + 1
            out[name, row["id"]] = reason
    return out, held, staff


def _rows(spark, root, name):
    return [r.asDict() for r in spark.read.parquet(f"{root}/{name}.parquet").distinct().collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loading_equals_inserting_row_by_row(spark, tmp_path, scale):
    root = data_dir(scale)
    want, held, staff = _insert_row_by_row({name: _rows(spark, root, name) for name in bootstrap.LOADED})
    verdicts = bootstrap.write_installation(spark, root, str(tmp_path)).collect()
    assert {(r.table_name, r.id): r.reason for r in verdicts} == want
    assert len(verdicts) == len(want) and all(r.accepted == (r.reason is None) for r in verdicts)
    for name in bootstrap.LOADED:
        assert {r.id for r in read_published(spark, str(tmp_path), name).collect()} == set(held[name])
    chart = read_published(spark, str(tmp_path), "staffing_chart").collect()
    assert all(r.occupied == staff.get((r.subunit_id, r.position_id), 0) for r in chart)
    assert sum(r.occupied for r in chart) == len(held["employee"])


def test_refused_rows_free_their_key_and_block_their_children(spark, tmp_path):
    """Rows made up for the test; services are exported without a date."""
    tables = {
        "subunit": [(1, None), (2, "a"), (3, "a"), (4, "A")],
        "job_position": [(1, "cook", 0, 5, 5), (2, "cook", 9, 90, 5), (3, "cook", None, 90, 5)],
        "staffing_chart": [(1, 1, 2, 5, 3), (2, 2, 2, 0, 0), (3, 2, 2, 1, 9), (4, 2, 2, 5, 0)],
        "client": [(1, "x", "y", "z", None), (2, "x", "y", "z", 5)],
        "service": [(1, "meal", 9, 1.0, 1, 2), (2, "meal", None, 1.0, 1, 1), (3, "meal", 2, 1.0, 1, 2), (4, "meal", 9, 1.0, 1, 2)],
        "schedule": [(1, None, 2, 2, 1), (2, None, 2, 2, 1), (3, 8, 2, 2, 1)],
        "employee": [(1, "n", None, "p", 2, 2, True), (2, "n", "s", "p", 2, 2, True),
                     (3, "n", None, "p", 2, 2, True), (4, "n", "s", "p", 2, None, True)],
    }
    rows = {}
    for name, values in tables.items():
        columns = [c for c in TABLES[name].columns if (name, c[0]) != ("service", "date")]
        schema = ", ".join(f"{c} {kind.simpleString()}" for c, kind in columns)
        frame = spark.createDataFrame(values, schema)
        frame.write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
        rows[name] = [r.asDict() for r in frame.collect()]
    verdicts, accepted = bootstrap.load_installation(spark, str(tmp_path), "2024-05-06")
    got = {(r.table_name, r.id): r.reason for r in verdicts.collect()}
    assert got == _insert_row_by_row(rows)[0]
    assert [got["employee", i] for i in (1, 2, 3, 4)] == ["required", None, "no_vacancy", "no_vacancy"]
    assert [got["service", i] for i in (1, 2, 3, 4)] == ["reference", "reference", None, "unique"]
    assert {r.date for r in accepted["service"].collect()} == {dt.date(2024, 5, 6)}
