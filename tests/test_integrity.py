import datetime as dt

import pytest
from pyspark.sql import functions as F

from paygrid.plans import integrity
from paygrid.sources.sinks import with_defaults
from paygrid.sources.tables import SchemaMismatch, Tables, load_table
from tests.conftest import assert_same_rows, data_dir, duck_for, spark_rows

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    (integrity.check_required, integrity.CHECK_REQUIRED_SQL),
    (integrity.check_ranges, integrity.CHECK_RANGES_SQL),
    (integrity.check_unique, integrity.CHECK_UNIQUE_SQL),
    (integrity.check_references, integrity.CHECK_REFERENCES_SQL),
    (integrity.integrity_audit, integrity.INTEGRITY_AUDIT_SQL),
    (integrity.ingest_snapshot, integrity.INGEST_SNAPSHOT_SQL),
    (integrity.delete_rows, integrity.DELETE_ROWS_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duck_for(root), sql)


def _planted(spark):
    """Small tables with one planted fault of each kind (made up for the test)."""
    frames = {
        "employee_card": spark.createDataFrame(
            [(1, 1, None, 8.0), (1, 1, None, 8.0), (2, 1, None, 25.0), (3, 9, None, 4.0)],
            "id long, employee_id long, date date, hours_worked double",
        ).withColumn("date", F.to_date(F.lit("2024-01-02"))),
        "employee": spark.createDataFrame(
            [(1, "A", "B", "C", None, 1, True), (2, "A", None, "C", None, 1, False)],
            "id long, name string, surname string, patronymic string, subunit_id long, "
            "position_id long, is_full_time boolean",
        ),
        "job_position": spark.createDataFrame(
            [(1, "Clerk", 10, 100, 5), (2, "Clerk", 0, 100, 5)],
            "id long, name string, wage_per_hour int, wage_per_month int, holidays int",
        ),
    }
    return frames


def test_planted_faults_are_found(spark, tmp_path):
    frames = _planted(spark)
    t = Tables(spark, str(tmp_path)).override(**frames)
    tables = ("employee_card", "employee", "job_position")
    req = spark_rows(integrity.required_violations(t, tables))
    assert req == [("employee", 2, "surname", "required")]
    rng = spark_rows(integrity.range_violations(t, tables))
    assert rng == [("employee_card", 2, "hours_worked", "check"),
                   ("job_position", 2, "wage_per_hour", "check")]
    uniq = spark_rows(integrity.unique_violations(t, tables))
    assert ("employee_card", 2, "date,employee_id", "unique") in uniq
    assert ("employee_card", 3, "date,employee_id", "unique") not in uniq
    assert ("job_position", 2, "name", "unique") in uniq
    assert not [u for u in uniq if u[2] == "id"]
    refs = spark_rows(integrity.reference_violations(t, tables))
    assert refs == [("employee_card", 3, "employee_id", "reference")]


def test_type_mismatch_fails_the_load(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "id long, name string").withColumn(
        "wage_per_hour", F.lit("ten")).withColumn("wage_per_month", F.lit(1)).withColumn(
        "holidays", F.lit(1))
    bad.write.parquet(str(tmp_path / "job_position.parquet"))
    with pytest.raises(SchemaMismatch):
        load_table(spark, str(tmp_path), "job_position")


def test_snapshot_publishes_kept_and_quarantined_rows(spark, tmp_path):
    root = data_dir("sf0.001")
    out = str(tmp_path / "snapshot")
    counts = {r.table_name: r for r in integrity.publish_snapshot(spark, root, out).collect()}
    for name, r in counts.items():
        kept = integrity.read_snapshot(spark, out, name).count()
        bad = integrity.read_snapshot(spark, out, name, "quarantine").count()
        assert kept == r.rows_kept
        assert bad == r.rows_quarantined
        assert r.rows_read == r.rows_repeated + r.rows_quarantined + r.rows_kept


def test_delete_propagates_one_level(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    changed = integrity.apply_delete(t, "job_position", [5, 999999])
    assert changed["job_position"].filter("id = 5").count() == 0
    assert changed["staffing_chart"].filter("position_id = 5").count() == 0
    assert changed["schedule"].filter("position_id = 5").count() == 0
    assert changed["employee"].count() == t.employee.count()
    assert changed["employee"].filter("position_id = 5").count() == 0
    client = integrity.delete_effects(t, "client", [1])
    services = t.service.filter("client_id = 1").count()
    assert client.filter("table_name = 'service'").count() == services


def test_written_delete_reads_back(spark, tmp_path):
    root = data_dir("sf0.001")
    paths = integrity.write_delete(spark, root, "job_position", [5], str(tmp_path))
    assert set(paths) == {"job_position", "staffing_chart", "schedule", "employee"}
    assert spark.read.parquet(paths["job_position"]).filter("id = 5").count() == 0
    before = Tables(spark, root).employee.collect()
    after = {r.id: r.position_id for r in spark.read.parquet(paths["employee"]).collect()}
    assert after == {r.id: None if r.position_id == 5 else r.position_id for r in before}


def test_left_out_columns_take_defaults_and_nulls_stay(spark):
    day = dt.date(2024, 4, 1)
    rows = spark.createDataFrame([(1, 8.0)], "employee_id long, hours_worked double")
    assert with_defaults(rows, "employee_card", day).collect() == [(1, day, 8.0)]
    undated = rows.withColumn("date", F.lit(None))
    assert with_defaults(undated, "employee_card", day).collect() == [(1, None, 8.0)]
    seats = spark.createDataFrame([(1, 2, 3)], "subunit_id long, position_id long, quantity int")
    assert with_defaults(seats, "staffing_chart", day).first()["occupied"] == 0
