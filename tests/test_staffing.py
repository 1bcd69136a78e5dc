import pytest
from pyspark.sql import functions as F

from paygrid.plans import staffing
from paygrid.sources.tables import Tables
from tests.conftest import data_dir, duck_for
from tests.models import replay_hires, replay_leaves, replay_transfers

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_hires_equal_replay(spark, scale):
    root = data_dir(scale)
    want = replay_hires(duck_for(root))
    got = {r.seq: (r.reason, r.employee_id) for r in staffing.admit_hires(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_hiring_outcomes_add_up(spark, scale):
    root = data_dir(scale)
    rows = staffing.hiring_outcomes_by_subunit(spark, root).collect()
    for r in rows:
        assert r.requests == r.accepted + r.no_vacancy + r.required + r.reference
    want = replay_hires(duck_for(root))
    assert sum(r.accepted for r in rows) == sum(1 for v in want.values() if v[0] is None)


@pytest.mark.parametrize("scale", SCALES)
def test_leaves_equal_replay(spark, scale):
    root = data_dir(scale)
    want = replay_leaves(duck_for(root))
    got = {r.seq: r.reason for r in staffing.terminate_employees(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_transfers_equal_replay(spark, scale):
    root = data_dir(scale)
    want = replay_transfers(duck_for(root))
    got = {r.seq: r.reason for r in staffing.transfer_employees(spark, root).collect()}
    assert got == want


def test_applied_hires_take_their_seats(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    after = staffing.apply_hires(t)
    accepted = staffing.admit_hires(spark, root).filter("accepted").count()
    assert after["employee"].count() == t.employee.count() + accepted
    before = t.staffing_chart.agg({"occupied": "sum"}).first()[0]
    now = after["staffing_chart"].agg({"occupied": "sum"}).first()[0]
    assert now - before == accepted


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_feed_equals_replay(spark, scale):
    from tests.models import replay_staff_events

    root = data_dir(scale)
    want = replay_staff_events(duck_for(root))
    got = {r.seq: (r.reason, r.employee_id) for r in staffing.apply_staff_events(spark, root).collect()}
    assert got == want


def test_applied_transfers_match_replayed_chart(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    after = staffing.apply_transfers(t)
    moved = staffing.transfer_employees(spark, root).filter("accepted")
    assert after["employee"].count() == t.employee.count()
    last = {r.employee_id: (r.subunit_id, r.position_id) for r in
            moved.orderBy("seq").collect()}
    for r in after["employee"].filter(F.col("id").isin(list(last))).collect():
        assert (r.subunit_id, r.position_id) == last[r.id]


@pytest.mark.parametrize("block_events", [7, 60])
def test_transfers_in_small_blocks_equal_replay(spark, block_events):
    root = data_dir("sf0.01")
    want = replay_transfers(duck_for(root))
    got = {r.seq: r.reason
           for r in staffing.transfer_verdicts(Tables(spark, root), block_events).collect()}
    assert got == want


def test_whole_feed_in_small_blocks_equals_replay(spark):
    from tests.models import replay_staff_events

    root = data_dir("sf0.01")
    want = replay_staff_events(duck_for(root))
    got = {r.seq: r.reason for r in
           staffing.staff_event_verdicts(Tables(spark, root), block_events=50).collect()}
    assert got == {k: v[0] for k, v in want.items()}


def test_leaves_applied_to_every_table(spark, tmp_path):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    paths = staffing.write_staffing_changes(spark, root, str(tmp_path), "leave")
    gone = {r.employee_id for r in staffing.terminate_employees(spark, root).filter("accepted").collect()}
    employee = spark.read.parquet(paths["employee"])
    assert employee.count() == t.employee.count() - len(gone)
    cards = spark.read.parquet(paths["employee_card"])
    assert cards.filter(F.col("employee_id").isin(list(gone))).count() == 0
    checks = spark.read.parquet(paths["paycheck"])
    assert checks.count() == t.paycheck.count()
    assert checks.filter(F.col("employee_id").isin(list(gone))).count() == 0
    chart = spark.read.parquet(paths["staffing_chart"])
    assert chart.count() == t.staffing_chart.count()


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", [
    (staffing.admit_hires, staffing.ADMIT_HIRES_SQL),
    (staffing.hiring_outcomes_by_subunit, staffing.HIRING_OUTCOMES_BY_SUBUNIT_SQL),
], ids=["hires", "outcomes"])
def test_hires_match_reference_sql(spark, scale, job, sql):
    from tests.conftest import assert_same_rows

    root = data_dir(scale)
    assert_same_rows(job(spark, root), duck_for(root), sql)


@pytest.mark.parametrize("scale", SCALES)
def test_leaves_match_reference_sql(spark, scale):
    from tests.conftest import assert_same_rows

    root = data_dir(scale)
    assert_same_rows(staffing.terminate_employees(spark, root), duck_for(root),
                     staffing.TERMINATE_EMPLOYEES_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_seat_forecast_ends_at_the_replayed_chart(spark, scale):
    from tests.models import _chart, replay_staff_events

    root = data_dir(scale)
    con = duck_for(root)
    start = _chart(con)
    _, final = replay_staff_events(con, with_chart=True)
    rows = staffing.seat_forecast(spark, root).collect()
    last = {}
    for r in sorted(rows, key=lambda r: r.week_start):
        assert r.free == r.quantity - r.occupied
        last[(r.subunit_id, r.position_id)] = r.occupied
    for cell, (qty, occ) in final.items():
        assert last.get(cell, start[cell][1]) == occ


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_whole_feed_applied_to_every_table(spark, tmp_path, scale):
    from tests.models import replay_staff_events

    root = data_dir(scale)
    t = Tables(spark, root)
    paths = staffing.write_staffing_changes(spark, root, str(tmp_path))
    cells = {r.id: (r.subunit_id, r.position_id) for r in t.employee.collect()}
    gone = set()
    verdicts = staffing.apply_staff_events(spark, root).filter("accepted").collect()
    for r in sorted(verdicts, key=lambda r: r.seq):
        if r.kind == "leave":
            del cells[r.employee_id]
            gone.add(r.employee_id)
        else:
            cells[r.employee_id] = (r.subunit_id, r.position_id)
    employee = spark.read.parquet(paths["employee"]).collect()
    assert {r.id: (r.subunit_id, r.position_id) for r in employee} == cells
    assert len(employee) == len(cells)
    _, final = replay_staff_events(duck_for(root), with_chart=True)
    chart = staffing.chart_cells(spark.read.parquet(paths["staffing_chart"])).collect()
    written = {(r.subunit_id, r.position_id): r.occupied for r in chart}
    assert {cell: written[cell] for cell in final} == {cell: occ for cell, (_, occ) in final.items()}
    assert not gone & {r.employee_id for r in spark.read.parquet(paths["employee_card"]).collect()}


def test_blocks_are_not_replayed_once_their_start_is_known(spark, caplog):
    """However far refusals reach, the feed is replayed about twice."""
    caplog.set_level("INFO", "paygrid.operators.blocks")
    root = data_dir("sf0.01")
    verdicts = staffing.transfer_verdicts(Tables(spark, root), block_events=25)
    assert {r.seq: r.reason for r in verdicts.collect()} == replay_transfers(duck_for(root))
    blocks, _, replays = next(r.args for r in caplog.records if r.name == "paygrid.operators.blocks")
    assert blocks == 10 and replays <= 2 * blocks + 8
