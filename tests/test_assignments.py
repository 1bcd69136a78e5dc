"""Dated stays in cells, compared with a replay of the staffing feed."""

import datetime as dt

import pytest

from paygrid.plans import staffing
from paygrid.sources.tables import Tables
from tests.conftest import data_dir, duck_for
from tests.models import replay_staff_events


def _instant(value):
    return value and value.replace(tzinfo=None)


def _stays(df):
    return sorted(((r.employee_id, (r.subunit_id, r.position_id), r.start_seq, _instant(r.valid_from),
                    _instant(r.valid_to)) for r in df.collect()), key=repr)


def _replayed(con):
    stays = []
    verdicts = replay_staff_events(con, stays=stays)
    return sorted(((emp, cell, seq, _instant(start), _instant(end)) for emp, cell, seq, start, end in stays),
                  key=repr), verdicts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_replay(spark, scale):
    root = data_dir(scale)
    got = _stays(staffing.assignment_history(spark, root))
    assert got == _replayed(duck_for(root))[0]
    assert len({(row[0], row[2]) for row in got}) == len(got)


def test_people_hired_by_the_feed_can_move_and_leave(spark):
    """Events made up for the test name ids that hires before them were given,
    or will only be given later."""
    root = data_dir("sf0.01")
    con = duck_for(root)
    top = con.execute("SELECT max(id) FROM employee").fetchall()[0][0]
    first, *_, last = sorted({emp for reason, emp in replay_staff_events(con).values() if reason is None and emp > top})
    last_seq, end = con.execute("SELECT max(seq), max(arrived_at) FROM staff_event").fetchall()[0]
    cells = con.execute("SELECT subunit_id, position_id FROM staffing_chart ORDER BY occupied - quantity, id LIMIT 3").fetchall()
    made_up = [
        (last_seq + 1, "move", first, *cells[0]),
        (last_seq + 2, "move", first, *cells[1]),
        (last_seq + 3, "move", first + 1, None, None),
        (last_seq + 4, "leave", first, None, None),
        (last_seq + 5, "move", first, *cells[2]),
        (last_seq + 6, "move", last + 1, *cells[2]),
    ]
    at = end + dt.timedelta(minutes=1)
    schema = "seq long, kind string, employee_id long, subunit_id long, position_id long"
    extra = spark.createDataFrame(made_up, schema)
    t = Tables(spark, root)
    # One more move names the last hire long before it.
    early = t.staff_event.filter("kind = 'move'").orderBy("seq").limit(1).selectExpr(
        "seq - 1 AS seq", "kind", f"{last}L AS employee_id", "subunit_id", "position_id")
    rows = [tuple(r) for r in extra.unionByName(early).collect()]
    feed = t.staff_event.filter(~t.staff_event.seq.isin([r[0] for r in rows])).unionByName(
        spark.createDataFrame([(*r, at) for r in rows], schema + ", arrived_at timestamp"), allowMissingColumns=True)
    values = ", ".join(
        f"({seq}, '{kind}', {emp}, {'NULL' if sub is None else sub}, {'NULL' if pos is None else pos})"
        for seq, kind, emp, sub, pos in rows)
    con.execute(f"""CREATE TABLE changed AS SELECT * FROM staff_event WHERE seq NOT IN ({", ".join(str(r[0]) for r in rows)})
        UNION ALL BY NAME SELECT *, TIMESTAMPTZ '{at}' AS arrived_at
        FROM (VALUES {values}) v(seq, kind, employee_id, subunit_id, position_id)""")
    con.execute("CREATE OR REPLACE VIEW staff_event AS SELECT * FROM changed")
    want, verdicts = _replayed(con)
    assert verdicts[last_seq + 4][0] is None and verdicts[last_seq + 5][0] == "not_found"
    changed = t.override(staff_event=feed)
    settled = staffing.staff_event_verdicts(changed)
    assert {r.seq: (r.reason, r.person) for r in settled.collect()} == verdicts
    assert _stays(staffing.stays(changed, settled)) == want
    staff = staffing.apply_staff_feed(changed)["employee"].collect()
    assert sorted((r.id, r.subunit_id, r.position_id) for r in staff) == sorted(
        ((emp, *cell) for emp, cell, _, _, until in want if until is None), key=lambda r: r[0])


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_waiting_list_grants_the_largest_set(spark, scale):
    """Compared with taking back one wish at a time from replayed tables."""
    con = duck_for(data_dir(scale))
    stays = []
    verdicts, chart = replay_staff_events(con, with_chart=True, stays=stays)
    now = {emp: cell for emp, cell, _, _, until in stays if until is None}
    known = {name: {r[0] for r in con.execute(f"SELECT id FROM {name}").fetchall()} for name in ("subunit", "job_position")}
    wishes, last = {}, {}
    for seq, kind, emp, name, surname, patronymic, sub, pos, full in con.execute(
            "SELECT DISTINCT ON (seq) seq, kind, employee_id, name, surname, patronymic, subunit_id, position_id, "
            "is_full_time FROM staff_event ORDER BY seq").fetchall():
        if kind == "hire" and verdicts[seq][0] == "no_vacancy" and None not in (name, surname, patronymic, full):
            if sub in known["subunit"] and pos in known["job_position"] and (sub, pos) in chart:
                wishes[seq] = (None, (sub, pos))
        elif kind == "move":
            last[emp] = (seq, (sub, pos))
    for emp, (seq, cell) in last.items():
        if verdicts[seq][0] == "check" and emp in now and cell in chart and now[emp] != cell:
            wishes[seq] = (emp, cell)
    granted = set(wishes)
    while True:
        for cell in {cell for _, cell in wishes.values()}:
            mine = sorted(seq for seq in granted if wishes[seq][1] == cell)
            leaving = sum(1 for seq in granted if now.get(wishes[seq][0]) == cell)
            if len(mine) > max(chart[cell][0] - chart[cell][1] + leaving, 0):
                granted.remove(mine[-1])
                break
        else:
            break
    got = staffing.settle_waiting_list(spark, data_dir(scale)).collect()
    assert {r.seq: (r.employee_id, (r.subunit_id, r.position_id)) for r in got} == wishes and wishes
    assert {r.seq for r in got if r.granted} == granted
