"""Row-at-a-time models of the order-dependent rules, for comparison.

They replay a feed one request at a time with plain Python dictionaries,
exactly as the rules read, and are only run on the small test tables.
"""

from __future__ import annotations

import datetime as dt


def _lowest_quota(schedule_rows):
    quota = {}
    for sid, week_day, sub, pos, qty in sorted(schedule_rows, key=lambda r: r[0]):
        if week_day is None or not 1 <= week_day <= 7 or sub is None or pos is None:
            continue
        quota.setdefault((week_day, sub, pos), qty)
    return quota


def replay_card_admission(con, as_of: dt.date | None = None, quota: dict | None = None):
    """Judge new-card requests in seq order; ``as_of`` None means each
    request's UTC arrival day, ``quota`` None the stored schedule."""
    staff = {i: (s, p) for i, s, p in con.execute(
        "SELECT id, subunit_id, position_id FROM employee").fetchall()}
    if quota is None:
        quota = _lowest_quota(con.execute(
            "SELECT id, week_day, subunit_id, position_id, quantity FROM schedule").fetchall())
    cards = con.execute(
        "SELECT DISTINCT id, employee_id, date, hours_worked FROM employee_card").fetchall()
    keys = set()
    heads = {}
    for _, emp, day, hours in cards:
        if day is not None:
            keys.add((emp, day))
        if day is not None and hours is not None and hours != 0 and emp in staff:
            cell = staff[emp]
            if cell[0] is not None and cell[1] is not None:
                heads[(day, cell)] = heads.get((day, cell), 0) + 1
    requests = con.execute(
        "SELECT DISTINCT ON (seq) seq, CAST(timezone('UTC', arrived_at) AS DATE), employee_id, "
        "date, hours_worked FROM card_request WHERE card_id IS NULL ORDER BY seq").fetchall()
    out = {}
    for seq, arrival, emp, day, hours in requests:
        today = as_of or arrival
        cell = staff.get(emp)
        reason = None
        if cell is None or cell[1] is None:
            reason = "no_position"
        elif day is not None and day != today:
            reason = "wrong_day"
        else:
            q = quota.get((today.isoweekday(), cell[0], cell[1]))
            count = heads.get((day, cell), 0) if day is not None else 0
            if (hours is None or hours != 0) and (q is None or q <= count):
                reason = "shift_full"
            elif hours is not None and not 0 <= hours <= 24:
                reason = "check"
            elif day is not None and (emp, day) in keys:
                reason = "unique"
        if reason is None and day is not None:
            keys.add((emp, day))
            if hours is not None and hours != 0:
                heads[(day, cell)] = heads.get((day, cell), 0) + 1
        out[seq] = (today, reason)
    return out


def replay_amendments(con):
    staff = {i: p for i, p in con.execute("SELECT id, position_id FROM employee").fetchall()}
    cards = {i: (e, d, h) for i, e, d, h in con.execute(
        "SELECT DISTINCT id, employee_id, date, hours_worked FROM employee_card").fetchall()}
    holders = {}
    for e, d, _ in cards.values():
        if d is not None:
            holders[(e, d)] = holders.get((e, d), 0) + 1
    rows = con.execute(
        "SELECT DISTINCT ON (seq) seq, card_id, employee_id, date, hours_worked FROM card_request "
        "WHERE card_id IS NOT NULL ORDER BY seq").fetchall()
    out = {}
    for seq, card, emp, day, hours in rows:
        reason = None
        if card not in cards:
            reason = "not_found"
        elif emp not in staff or staff[emp] is None:
            reason = "no_position"
        elif hours is not None and not 0 <= hours <= 24:
            reason = "check"
        elif day is not None:
            cur = cards[card]
            mine = 1 if (cur[0], cur[1]) == (emp, day) else 0
            if holders.get((emp, day), 0) - mine > 0:
                reason = "unique"
        if reason is None:
            old = cards[card]
            if old[1] is not None:
                holders[(old[0], old[1])] -= 1
            if day is not None:
                holders[(emp, day)] = holders.get((emp, day), 0) + 1
            cards[card] = (emp, day, hours)
        out[seq] = reason
    return out, cards


def _chart(con):
    cells = {}
    for cid, sub, pos, qty, occ in sorted(con.execute(
            "SELECT id, subunit_id, position_id, quantity, occupied FROM staffing_chart").fetchall(),
            key=lambda r: r[0]):
        if sub is None or pos is None:
            continue
        cells.setdefault((sub, pos), [qty, occ])
    return cells


def _events(con, kind):
    return con.execute(
        "SELECT DISTINCT ON (seq) seq, employee_id, name, surname, patronymic, subunit_id, "
        f"position_id, is_full_time FROM staff_event WHERE kind = '{kind}' ORDER BY seq").fetchall()


def _sound(qty, occ):
    return qty is not None and occ is not None and qty > 0 and 0 <= occ <= qty


def replay_hires(con):
    cells = _chart(con)
    subunits = {r[0] for r in con.execute("SELECT id FROM subunit").fetchall()}
    positions = {r[0] for r in con.execute("SELECT id FROM job_position").fetchall()}
    top = con.execute("SELECT coalesce(max(id), 0) FROM employee").fetchall()[0][0]
    out = {}
    for seq, _, name, surname, patronymic, sub, pos, full in _events(con, "hire"):
        cell = cells.get((sub, pos)) if sub is not None and pos is not None else None
        if cell is None or cell[0] - cell[1] <= 0:
            reason = "no_vacancy"
        elif None in (name, surname, patronymic, full):
            reason = "required"
        elif sub not in subunits or pos not in positions:
            reason = "reference"
        else:
            reason = None
            cell[1] += 1
            top += 1
        out[seq] = (reason, top if reason is None else None)
    return out


def replay_leaves(con):
    cells = _chart(con)
    staff = {i: (s, p) for i, s, p in con.execute(
        "SELECT id, subunit_id, position_id FROM employee").fetchall()}
    out = {}
    for seq, emp, *_ in _events(con, "leave"):
        if emp is None or emp not in staff:
            out[seq] = "not_found"
            continue
        sub, pos = staff[emp]
        cell = cells.get((sub, pos)) if pos is not None and sub is not None else None
        if cell is not None:
            if not _sound(cell[0], cell[1] - 1):
                out[seq] = "check"
                continue
            cell[1] -= 1
        del staff[emp]
        out[seq] = None
    return out


def replay_transfers(con):
    cells = _chart(con)
    staff = {i: (s, p) for i, s, p in con.execute(
        "SELECT id, subunit_id, position_id FROM employee").fetchall()}
    subunits = {r[0] for r in con.execute("SELECT id FROM subunit").fetchall()}
    positions = {r[0] for r in con.execute("SELECT id FROM job_position").fetchall()}
    out = {}
    for seq, emp, _, _, _, sub, pos, _ in _events(con, "move"):
        if emp is None or emp not in staff:
            out[seq] = "not_found"
            continue
        if (sub is not None and sub not in subunits) or (pos is not None and pos not in positions):
            out[seq] = "reference"
            continue
        old = staff[emp]
        new_cell = cells.get((sub, pos)) if pos is not None and sub is not None else None
        if new_cell is not None and new_cell[0] >= new_cell[1]:
            old_cell = cells.get(old) if old[1] is not None and old[0] is not None else None
            trial = {}
            if old_cell is not None:
                trial[old] = [old_cell[0], old_cell[1] - 1]
            key = (sub, pos)
            cur = trial.get(key, list(new_cell))
            trial[key] = [cur[0], cur[1] + 1]
            if not all(_sound(q, o) for q, o in trial.values()):
                out[seq] = "check"
                continue
            for k, v in trial.items():
                cells[k] = v
        staff[emp] = (sub, pos)
        out[seq] = None
    return out


def replay_subunit_changes(con):
    names = dict(con.execute("SELECT id, name FROM subunit").fetchall())
    rows = []
    for seq, sub, kind, new_name in con.execute(
            "SELECT DISTINCT seq, subunit_id, kind, new_name FROM subunit_change ORDER BY seq").fetchall():
        if sub not in names:
            continue
        old = names[sub]
        if kind == "retire":
            del names[sub]
        elif kind == "rename":
            if any(n == new_name for i, n in names.items() if i != sub):
                continue
            names[sub] = new_name
        else:
            continue
        for ds in (old + "_subunit", "job_position", "subunit"):
            rows.append((seq, sub, old + "_accountant", ds, "revoke"))
        if kind == "rename":
            for ds in (new_name + "_subunit", "job_position", "subunit"):
                rows.append((seq, sub, new_name + "_accountant", ds, "grant"))
    return sorted(rows), names


def replay_occupancy(con):
    """Hires and leaves interleaved in seq order against one evolving chart."""
    cells = _chart(con)
    staff = {i: (s, p) for i, s, p in con.execute(
        "SELECT id, subunit_id, position_id FROM employee").fetchall()}
    subunits = {r[0] for r in con.execute("SELECT id FROM subunit").fetchall()}
    positions = {r[0] for r in con.execute("SELECT id FROM job_position").fetchall()}
    rows = con.execute(
        "SELECT DISTINCT ON (seq) seq, kind, employee_id, name, surname, patronymic, subunit_id, "
        "position_id, is_full_time FROM staff_event WHERE kind IN ('hire', 'leave') ORDER BY seq"
    ).fetchall()
    gone = set()
    out = {}
    for seq, kind, emp, name, surname, patronymic, sub, pos, full in rows:
        if kind == "hire":
            cell = cells.get((sub, pos)) if sub is not None and pos is not None else None
            if cell is None or cell[0] - cell[1] <= 0:
                reason = "no_vacancy"
            elif None in (name, surname, patronymic, full):
                reason = "required"
            elif sub not in subunits or pos not in positions:
                reason = "reference"
            else:
                reason = None
                cell[1] += 1
        else:
            if emp is None or emp not in staff or emp in gone:
                reason = "not_found"
            else:
                s, p = staff[emp]
                cell = cells.get((s, p)) if s is not None and p is not None else None
                if cell is not None and not _sound(cell[0], cell[1] - 1):
                    reason = "check"
                else:
                    if cell is not None:
                        cell[1] -= 1
                    gone.add(emp)
                    reason = None
        out[seq] = reason
    return out


def replay_staff_events(con, with_chart=False, stays=None):
    """The whole feed, hires, moves and leaves, against one evolving state.

    ``stays``, if given, gathers [employee, cell, start_seq, from, to] lists.
    """
    cells = _chart(con)
    staff = {i: (s, p) for i, s, p in con.execute(
        "SELECT id, subunit_id, position_id FROM employee").fetchall()}
    subunits = {r[0] for r in con.execute("SELECT id FROM subunit").fetchall()}
    positions = {r[0] for r in con.execute("SELECT id FROM job_position").fetchall()}
    top = con.execute("SELECT coalesce(max(id), 0) FROM employee").fetchall()[0][0]
    stays = [] if stays is None else stays
    now = {emp: [emp, cell, None, None, None] for emp, cell in staff.items()}
    stays += now.values()

    def begin(emp, seq, at):
        if emp in now and now[emp][1] == staff.get(emp):
            return
        if emp in now:
            now.pop(emp)[4] = at
        if emp in staff:
            now[emp] = [emp, staff[emp], seq, at, None]
            stays.append(now[emp])

    rows = con.execute(
        "SELECT DISTINCT ON (seq) seq, kind, employee_id, name, surname, patronymic, subunit_id, "
        "position_id, is_full_time, arrived_at FROM staff_event WHERE kind IN ('hire', 'move', 'leave') "
        "ORDER BY seq").fetchall()
    out = {}
    for seq, kind, emp, name, surname, patronymic, sub, pos, full, at in rows:
        if kind == "hire":
            cell = cells.get((sub, pos)) if sub is not None and pos is not None else None
            if cell is None or cell[0] - cell[1] <= 0:
                out[seq] = ("no_vacancy", None)
            elif None in (name, surname, patronymic, full):
                out[seq] = ("required", None)
            elif sub not in subunits or pos not in positions:
                out[seq] = ("reference", None)
            else:
                cell[1] += 1
                top += 1
                staff[top] = (sub, pos)
                begin(top, seq, at)
                out[seq] = (None, top)
            continue
        if emp is None or emp not in staff:
            out[seq] = ("not_found", emp)
            continue
        old = staff[emp]
        old_cell = cells.get(old) if old[0] is not None and old[1] is not None else None
        if kind == "leave":
            if old_cell is not None and not _sound(old_cell[0], old_cell[1] - 1):
                out[seq] = ("check", emp)
                continue
            if old_cell is not None:
                old_cell[1] -= 1
            del staff[emp]
            begin(emp, seq, at)
            out[seq] = (None, emp)
            continue
        if (sub is not None and sub not in subunits) or (pos is not None and pos not in positions):
            out[seq] = ("reference", emp)
            continue
        new_cell = cells.get((sub, pos)) if sub is not None and pos is not None else None
        if new_cell is not None and new_cell[0] >= new_cell[1]:
            trial = {}
            if old_cell is not None:
                trial[old] = [old_cell[0], old_cell[1] - 1]
            cur = trial.get((sub, pos), list(new_cell))
            trial[(sub, pos)] = [cur[0], cur[1] + 1]
            if not all(_sound(q, o) for q, o in trial.values()):
                out[seq] = ("check", emp)
                continue
            for k, v in trial.items():
                cells[k] = v
        staff[emp] = (sub, pos)
        begin(emp, seq, at)
        out[seq] = (None, emp)
    return (out, cells) if with_chart else out
