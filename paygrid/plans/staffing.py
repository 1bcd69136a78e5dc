"""Hires, leaves and transfers judged against the seat chart.

The chart's ``occupied`` is a maintained counter per cell (a subunit and
position pair); a cell listed twice is represented by its lowest-id row.

* Hires take a seat while ``quantity - occupied`` is positive.  Hires are
  judged in arrival order, but a refused hire takes no seat, so the j-th
  eligible hire of a cell is accepted exactly when ``j <= quantity -
  occupied``: a running count per cell, clamped.
* Leaves free a seat; the counter only falls, so a cell accepts its first
  ``occupied`` leavers (when its row is sound) and refuses the rest with
  ``check``.  Only an employee's first leave can be accepted.
* Transfers free one seat and take another, possibly in different cells, so
  a refusal in one cell can keep a seat taken in another; they are settled
  block by block by ``operators.blocks``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paygrid.functions.columns import utc_day
from paygrid.operators.keys import (
    assign_ids,
    collapse_copies,
    count_before,
    first_reason,
    lowest_per_key,
    order_bucket,
    update_rows,
)
from paygrid.operators.blocks import BLOCK_EVENTS, counter_totals, encode_key, settle_in_blocks
from paygrid.session import materialize
from paygrid.sources.sinks import highest_id, refuse_published, write_tables
from paygrid.sources.tables import Tables

CELL = ["subunit_id", "position_id"]


def events_of(staff_event: DataFrame, kind: str) -> DataFrame:
    """Events of one kind, redelivered copies counted once."""
    return collapse_copies(staff_event.filter(F.col("kind") == kind), "seq")


def chart_cells(chart: DataFrame) -> DataFrame:
    """One row per charted cell: its lowest-id chart row."""
    return lowest_per_key(
        chart.select("id", *CELL, "quantity", "occupied"), CELL, keep_null_keys=False
    )


def _exists(table: DataFrame, column: str, flag: str) -> DataFrame:
    return table.select(F.col("id").alias(column), F.lit(True).alias(flag)).dropDuplicates([column])


# ----------------------------------------------------------------- hires


def hire_verdicts(t: Tables) -> DataFrame:
    hires = events_of(t.staff_event, "hire")
    cells = chart_cells(t.staffing_chart).select(
        *CELL, (F.col("quantity") - F.col("occupied")).alias("_free0")
    )
    judged = (
        hires.join(cells, CELL, "left")
        .join(_exists(t.subunit, "subunit_id", "_sub_ok"), "subunit_id", "left")
        .join(_exists(t.job_position, "position_id", "_pos_ok"), "position_id", "left")
    )
    missing = (
        F.col("name").isNull()
        | F.col("surname").isNull()
        | F.col("patronymic").isNull()
        | F.col("is_full_time").isNull()
    )
    charted = F.col("_free0").isNotNull()
    judged = judged.withColumn("_required", missing).withColumn(
        "_reference", F.col("_sub_ok").isNull() | F.col("_pos_ok").isNull()
    ).withColumn("_eligible", charted & ~F.col("_required") & ~F.col("_reference"))
    counted = count_before(
        judged.filter(charted), CELL, "seq", F.col("_eligible"), "_before",
        bucket=order_bucket(hires, "seq"),
    )
    uncharted = judged.filter(~charted).withColumn("_before", F.lit(0).cast("long"))
    judged = counted.unionByName(uncharted)
    taken = F.least(F.col("_before"), F.greatest(F.col("_free0"), F.lit(0)))
    no_vacancy = ~charted | ((F.col("_free0") - taken) <= 0)
    reason = first_reason(
        (no_vacancy, "no_vacancy"),
        (F.col("_required"), "required"),
        (F.col("_reference"), "reference"),
    )
    return judged.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def admitted_hire_rows(t: Tables) -> DataFrame:
    verdicts = hire_verdicts(t)
    accepted = verdicts.filter("accepted").select("seq")
    numbered = assign_ids(accepted, ["seq"], highest_id(t.employee), out="employee_id")
    return verdicts.drop("employee_id").join(numbered.select("seq", "employee_id"), "seq", "left").select(
        "seq", "subunit_id", "position_id", "accepted", "reason", "employee_id"
    )


def hiring_outcome_rows(t: Tables) -> DataFrame:
    v = hire_verdicts(t)
    return v.groupBy("subunit_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(F.col("reason") == "no_vacancy").alias("no_vacancy"),
        F.count_if(F.col("reason") == "required").alias("required"),
        F.count_if(F.col("reason") == "reference").alias("reference"),
    )


def apply_hires(t: Tables) -> dict[str, DataFrame]:
    """Employee and chart tables after the accepted hires."""
    verdicts = hire_verdicts(t)
    accepted = verdicts.filter("accepted")
    hired = assign_ids(accepted, ["seq"], highest_id(t.employee)).select(
        "id", "name", "surname", "patronymic", *CELL, "is_full_time"
    )
    employee = t.employee.unionByName(hired)
    return {"employee": employee, "staffing_chart": _shift_occupancy(t, hired, +1)}


def _shift_occupancy(t: Tables, movers: DataFrame, delta: int) -> DataFrame:
    """Add ``delta`` per mover to the lowest-id chart row of its cell."""
    per_cell = movers.groupBy(*CELL).agg((F.count(F.lit(1)) * delta).alias("_delta"))
    return _with_seats(t, chart_cells(t.staffing_chart).join(per_cell, CELL))


def _with_seats(t: Tables, changed: DataFrame) -> DataFrame:
    """The chart with ``_delta`` seats more taken on the ``changed`` rows."""
    return update_rows(
        t.staffing_chart, changed.select("id", (F.col("occupied") + F.col("_delta")).alias("occupied")))


# ---------------------------------------------------------------- leaves


def _leave_verdicts(t: Tables) -> DataFrame:
    """Leave verdicts with each employee's first-leave outcome attached."""
    judged = leave_verdicts_first(t)
    firsts = judged.filter(F.col("seq") == F.col("_first")).select(
        "employee_id", F.col("_first_accepted").alias("_first_ok")
    )
    judged = judged.join(firsts, "employee_id", "left")
    not_found = F.col("employee_id").isNull() | F.col("_known").isNull() | (
        (F.col("seq") != F.col("_first")) & F.coalesce(F.col("_first_ok"), F.lit(False))
    )
    reason = first_reason(
        (not_found, "not_found"),
        (~F.coalesce(F.col("_first_accepted"), F.lit(False)), "check"),
    )
    return judged.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def leave_verdicts_first(t: Tables) -> DataFrame:
    leaves = events_of(t.staff_event, "leave").select("seq", "arrived_at", "employee_id")
    staff = t.employee.select(
        F.col("id").alias("employee_id"), F.col("subunit_id").alias("_sub"),
        F.col("position_id").alias("_pos"), F.lit(True).alias("_known"),
    )
    judged = leaves.join(staff, "employee_id", "left")
    first = (
        judged.filter(F.col("_known").isNotNull())
        .groupBy("employee_id")
        .agg(F.min("seq").alias("_first"))
    )
    cells = chart_cells(t.staffing_chart).select(
        F.col("subunit_id").alias("_sub"), F.col("position_id").alias("_pos"),
        "quantity", "occupied", F.lit(True).alias("_charted"),
    )
    judged = judged.join(first, "employee_id", "left").join(cells, ["_sub", "_pos"], "left")
    seated = F.col("_pos").isNotNull() & F.col("_charted").isNotNull()
    is_first = F.col("seq") == F.col("_first")
    counted = count_before(
        judged.filter(seated), ["_sub", "_pos"], "seq", is_first, "_freed_before",
        bucket=order_bucket(leaves, "seq"),
    )
    rest = judged.filter(~seated).withColumn("_freed_before", F.lit(0).cast("long"))
    judged = counted.unionByName(rest)
    sound = (F.col("quantity") > 0) & (F.col("occupied") - 1 <= F.col("quantity"))
    seat_ok = sound & (F.col("_freed_before") < F.col("occupied"))
    return judged.withColumn(
        "_first_accepted", F.col("_known").isNotNull() & is_first & (~seated | seat_ok)
    ).withColumn("_seated", seated)


def terminate_rows(t: Tables) -> DataFrame:
    return _leave_verdicts(t).select("seq", "employee_id", "accepted", "reason")


def apply_leaves(t: Tables) -> dict[str, DataFrame]:
    """Tables after the accepted leaves: leavers removed with their cards,
    their seats freed and their paychecks unlinked."""
    verdicts = _leave_verdicts(t).filter("accepted")
    gone = verdicts.select(F.col("employee_id").alias("id")).distinct()
    seated = verdicts.filter("_seated").select(F.col("_sub").alias("subunit_id"), F.col("_pos").alias("position_id"))
    return {
        "employee": t.employee.join(gone, "id", "left_anti"),
        "staffing_chart": _shift_occupancy(t, seated, -1),
        **_without_leavers(t, gone),
    }


def _without_leavers(t: Tables, gone: DataFrame) -> dict[str, DataFrame]:
    """Cards without those of the leavers (``id``), and paychecks with theirs
    unlinked."""
    leavers = gone.select(F.col("id").alias("employee_id"))
    paycheck = t.paycheck.join(leavers.withColumn("_gone", F.lit(True)), "employee_id", "left")
    return {
        "employee_card": t.employee_card.join(leavers, "employee_id", "left_anti"),
        "paycheck": paycheck.withColumn(
            "employee_id", F.when(F.col("_gone").isNull(), F.col("employee_id"))
        ).select(*t.paycheck.columns),
    }


# ------------------------------------------------------------- transfers


def _cell_key(sub: str, pos: str) -> Column:
    """A cell as one key; NULL when either part is NULL (no chart row can match)."""
    return F.when(
        F.col(sub).isNotNull() & F.col(pos).isNotNull(),
        F.struct(F.col(sub).alias("s"), F.col(pos).alias("p")),
    )


def _sound(qty, occupied) -> bool:
    """A chart row obeys quantity > 0 and 0 <= occupied <= quantity."""
    return qty is not None and qty > 0 and 0 <= occupied <= qty


def move_seats(cur, new, counter, extra):
    """Seat effects of moving from cell ``cur`` to cell ``new``.

    Returns ``(changes_seats, ok, effects)``: seats change only when the new
    cell is charted and its quantity is at least its occupied; the old row
    (when charted) loses one seat and the new row gains one, and both
    changed rows must stay sound.
    """
    if new is None or extra(new, "_charted") is None:
        return False, True, []
    qty_new, occ_new = extra(new, "_qty"), counter(new)
    if qty_new < occ_new:
        return False, True, []
    if cur == new:
        return True, _sound(qty_new, occ_new), [(new, 1), (cur, -1)]
    ok = _sound(qty_new, occ_new + 1)
    effects = [(new, 1)]
    if cur is not None and extra(cur, "_charted") is not None:
        ok = ok and _sound(extra(cur, "_qty"), counter(cur) - 1)
        effects.append((cur, -1))
    return True, ok, effects


def transfer_step(r, cur, tag, counter, extra):
    """One move judged against the current chart (see module docstring)."""
    if r["_not_found"]:
        return False, "not_found", [], None
    if r["_reference"]:
        return False, "reference", [], None
    _, ok, effects = move_seats(cur, r["_nk"], counter, extra)
    if not ok:
        return False, "check", [], None
    return True, None, effects, "present"


def _seat_base(t: Tables) -> DataFrame:
    return chart_cells(t.staffing_chart).select(
        _cell_key("subunit_id", "position_id").alias("_key"),
        F.col("occupied").alias("_base"),
        F.col("quantity").alias("_qty"),
        F.lit(True).alias("_charted"),
    )


def transfer_verdicts(t: Tables, block_events: int = BLOCK_EVENTS) -> DataFrame:
    moves = events_of(t.staff_event, "move").select("seq", "employee_id", *CELL)
    known = t.employee.select(F.col("id").alias("employee_id"), F.lit(True).alias("_known"))
    moves = (
        moves.join(known, "employee_id", "left")
        .join(_exists(t.subunit, "subunit_id", "_sub_ok"), "subunit_id", "left")
        .join(_exists(t.job_position, "position_id", "_pos_ok"), "position_id", "left")
        .withColumn("_not_found", F.col("employee_id").isNull() | F.col("_known").isNull())
        .withColumn(
            "_reference",
            (F.col("subunit_id").isNotNull() & F.col("_sub_ok").isNull())
            | (F.col("position_id").isNotNull() & F.col("_pos_ok").isNull()),
        )
    )
    events = moves.select(
        F.col("seq").alias("_seq"),
        F.col("employee_id").alias("_entity"),
        _cell_key("subunit_id", "position_id").alias("_new"),
        "seq", "employee_id", *CELL, "_not_found", "_reference",
    )
    entities = t.employee.select(
        F.col("id").alias("_entity"), _cell_key("subunit_id", "position_id").alias("_key0")
    )
    settled = settle_in_blocks(events, entities, _seat_base(t), transfer_step, block_events)
    return settled.withColumn("accepted", F.col("_acc")).withColumn("reason", F.col("_reason"))


def transfer_rows(t: Tables) -> DataFrame:
    return transfer_verdicts(t).select("seq", "employee_id", *CELL, "accepted", "reason")


def apply_transfers(t: Tables) -> dict[str, DataFrame]:
    """Employee and chart tables after the accepted moves."""
    v = transfer_verdicts(t)
    return {
        "employee": _apply_last_cells(t, v.filter("accepted")),
        "staffing_chart": _apply_seat_changes(t, v),
    }


def _apply_last_cells(t: Tables, accepted_moves: DataFrame) -> DataFrame:
    last = accepted_moves.groupBy("employee_id").agg(F.max_by(F.struct(*CELL), "seq").alias("_cell"))
    return update_rows(t.employee, last.select(F.col("employee_id").alias("id"), "_cell.*"))


def _apply_seat_changes(t: Tables, settled: DataFrame) -> DataFrame:
    """The chart with each lowest-id cell row's occupied moved by the net
    seat changes of the accepted events."""
    return _with_seats(t, _keyed_cells(t).join(counter_totals(settled), "_k"))


def _keyed_cells(t: Tables) -> DataFrame:
    return chart_cells(t.staffing_chart).withColumn("_k", encode_key(_cell_key("subunit_id", "position_id")))


# ---------------------------------------------------------------- jobs


def admit_hires(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on hire requests in arrival order, with new employee ids."""
    return admitted_hire_rows(Tables(spark, root))


def hiring_outcomes_by_subunit(spark: SparkSession, root: str) -> DataFrame:
    """Hire requests per requested subunit by outcome."""
    return hiring_outcome_rows(Tables(spark, root))


def terminate_employees(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on leave events against the stored staff and chart."""
    return terminate_rows(Tables(spark, root))


def transfer_employees(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on moves between cells in arrival order."""
    return transfer_rows(Tables(spark, root))


# ------------------------------------------------------ the whole feed


def staff_event_verdicts(t: Tables, block_events: int = BLOCK_EVENTS) -> DataFrame:
    """Hires, moves and leaves interleaved in seq order against one evolving
    employee table and seat chart.

    Each event is judged by the rule of its kind (see ``hire_verdicts``,
    ``_leave_verdicts`` and ``transfer_verdicts``), but all of them see the
    seats taken and freed by every earlier accepted event, and a leaver can
    no longer move or leave.  Accepted hires get ids above the stored ones in
    arrival order, and later events may name them.  ``person`` is the
    employee an event concerns: the new id for accepted hires.

    Which hire an id belongs to depends on the verdicts of all earlier hires.
    Events are therefore settled with the hires that the last pass gave to the
    ids they name, until no such id changes hands.  The verdicts before the
    first id that is still wrong are final, so this ends, mostly after two or
    three passes; feeds that name stored employees only need one.
    """
    top = highest_id(t.employee)
    events = collapse_copies(t.staff_event, "seq")
    named = materialize(
        events.filter((F.col("kind") != "hire") & (F.col("employee_id") > top))
        .select("employee_id").distinct()
    )
    hired = named.select("employee_id", F.lit(None).cast("long").alias("_hire")).limit(0)
    some_named, before = not named.isEmpty(), (0, None)
    while True:
        settled = materialize(_settle_staff_events(t, events, hired, block_events))
        ids = assign_ids(
            settled.filter(F.col("_acc") & (F.col("kind") == "hire")).select("seq"), ["seq"], top, out="_new_id"
        )
        if some_named:
            hired = materialize(
                ids.select(F.col("_new_id").alias("employee_id"), F.col("seq").alias("_hire"))
                .join(named, "employee_id", "left_semi")
            )
            now = tuple(hired.agg(
                F.count(F.lit(1)), F.sum(F.xxhash64("employee_id", "_hire").cast("decimal(38,0)"))
            ).first())
            if now != before:
                before = now
                continue
        return (
            settled.join(ids, "seq", "left")
            .withColumn("person", F.coalesce("_new_id", "employee_id"))
            .withColumn("accepted", F.col("_acc")).withColumn("reason", F.col("_reason"))
        )


def _settle_staff_events(
    t: Tables, events: DataFrame, hired: DataFrame, block_events: int
) -> DataFrame:
    """Verdicts given the hires (seq in ``_hire``) that named new ids stand for.

    Settled by ``operators.blocks``: a hire is a new entity entering its cell,
    a leave takes its employee out of every cell.
    """
    known = t.employee.select(F.col("id").alias("employee_id"), F.lit(True).alias("_known"))
    missing = (
        F.col("name").isNull() | F.col("surname").isNull()
        | F.col("patronymic").isNull() | F.col("is_full_time").isNull()
    )
    kind = F.col("kind")
    ev = (
        events.filter(kind.isin("hire", "move", "leave"))
        .join(known, "employee_id", "left")
        .join(hired, "employee_id", "left")
        .join(_exists(t.subunit, "subunit_id", "_sub_ok"), "subunit_id", "left")
        .join(_exists(t.job_position, "position_id", "_pos_ok"), "position_id", "left")
        .withColumn("_required", (kind == "hire") & missing)
        .withColumn(
            "_reference",
            F.when(kind == "hire", F.col("_sub_ok").isNull() | F.col("_pos_ok").isNull())
            .when(kind == "move",
                  (F.col("subunit_id").isNotNull() & F.col("_sub_ok").isNull())
                  | (F.col("position_id").isNotNull() & F.col("_pos_ok").isNull()))
            .otherwise(F.lit(False)),
        )
        .withColumn(
            "_not_found",
            (kind != "hire") & F.col("_known").isNull() & ~F.coalesce(F.col("_hire") < F.col("seq"), F.lit(False)),
        )
    )
    moves = ev.select(
        F.col("seq").alias("_seq"),
        F.when(kind == "hire", -F.col("seq")).otherwise(F.coalesce(-F.col("_hire"), "employee_id")).alias("_entity"),
        F.when(kind == "leave", F.lit(None)).otherwise(_cell_key("subunit_id", "position_id")).alias("_new"),
        "seq", "arrived_at", "kind", "employee_id", *CELL, "_required", "_reference", "_not_found",
        F.col("_hire").isNotNull().alias("_newcomer"),
    )
    entities = t.employee.select(
        F.col("id").alias("_entity"), _cell_key("subunit_id", "position_id").alias("_key0")
    )
    return settle_in_blocks(moves, entities, _seat_base(t), staff_event_step, block_events)


def judge_more_events(
    t: Tables, events: DataFrame, seats: DataFrame, gone: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Judge further hires and leaves of a feed whose earlier ones changed the
    stored tables: ``seats`` holds net changes (``_k``, ``_delta``) per cell,
    ``gone`` the leavers' ids.  Returns the verdicts and their own seat changes.
    """
    now = t.override(
        staffing_chart=_with_seats(t, _keyed_cells(t).join(seats, "_k")),
        employee=t.employee.join(gone, "id", "left_anti"),
    )
    nobody = events.select("employee_id", F.lit(None).cast("long").alias("_hire")).limit(0)
    settled = materialize(_settle_staff_events(now, events, nobody, BLOCK_EVENTS))
    verdicts = settled.select(
        "seq", "kind", "employee_id", *CELL, F.col("_acc").alias("accepted"), F.col("_reason").alias("reason"))
    return verdicts, counter_totals(settled)


def staff_event_step(r, cur, tag, counter, extra):
    """One hire, move or leave judged against the evolving table and chart."""
    kind = r["kind"]
    if kind == "hire":
        new = r["_nk"]
        if new is None or extra(new, "_charted") is None or extra(new, "_qty") - counter(new) <= 0:
            return False, "no_vacancy", [], None
        if r["_required"]:
            return False, "required", [], None
        if r["_reference"]:
            return False, "reference", [], None
        return True, None, [(new, 1)], "present"
    if r["_not_found"] or tag == "gone" or (r["_newcomer"] and tag is None):
        return False, "not_found", [], None
    if kind == "leave":
        if cur is not None and extra(cur, "_charted") is not None:
            if not _sound(extra(cur, "_qty"), counter(cur) - 1):
                return False, "check", [], None
            return True, None, [(cur, -1)], "gone"
        return True, None, [], "gone"
    if r["_reference"]:
        return False, "reference", [], None
    _, ok, effects = move_seats(cur, r["_nk"], counter, extra)
    if not ok:
        return False, "check", [], None
    return True, None, effects, "present"


def staff_event_rows(t: Tables) -> DataFrame:
    return staff_event_verdicts(t).select(
        "seq", "kind", F.col("person").alias("employee_id"), *CELL, "accepted", "reason",
    )


def stays(t: Tables, verdicts: DataFrame) -> DataFrame:
    """Every employee's unbroken times in one cell, from the feed's verdicts.

    A stored employee's first stay has no known beginning.  An accepted move to
    another cell (NULL equals NULL) ends a stay and begins the next, an
    accepted leave only ends one.
    """
    stored = t.employee.select(
        F.col("id").alias("employee_id"), *CELL, F.lit(None).cast("long").alias("start_seq"),
        F.lit(None).cast("timestamp").alias("valid_from"), F.lit(False).alias("_left"),
    )
    changes = verdicts.filter("accepted").select(
        F.col("person").alias("employee_id"), *CELL, F.col("seq").alias("start_seq"),
        F.col("arrived_at").alias("valid_from"), (F.col("kind") == "leave").alias("_left"),
    )
    by_person = Window.partitionBy("employee_id").orderBy(F.col("start_seq").asc_nulls_first())
    state = F.struct(*CELL, "_left")
    return (
        stored.unionByName(changes)
        .withColumn("_before", F.lag(state).over(by_person))
        .filter(F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before")))
        .withColumn("valid_to", F.lead("valid_from").over(by_person))
        .filter(~F.col("_left"))
        .select("employee_id", *CELL, "start_seq", "valid_from", "valid_to")
    )


def apply_staff_feed(t: Tables, verdicts: DataFrame | None = None) -> dict[str, DataFrame]:
    """All changed tables after the whole staffing feed: hires added under
    their new ids, everyone in their last cell, leavers gone."""
    verdicts = verdicts if verdicts is not None else materialize(staff_event_verdicts(t))
    accepted = verdicts.filter("accepted")
    names = [c for c in t.employee.columns if c not in ("id", *CELL)]
    hires = accepted.filter(F.col("kind") == "hire").select("seq", F.col("person").alias("id"))
    people = t.employee.select("id", *names).unionByName(
        events_of(t.staff_event, "hire").join(hires, "seq").select("id", *names)
    )
    last = stays(t, verdicts).filter(F.col("valid_to").isNull()).select(F.col("employee_id").alias("id"), *CELL)
    gone = accepted.filter(F.col("kind") == "leave").select(F.col("person").alias("id")).distinct()
    return {
        "employee": people.join(last, "id").select(*t.employee.columns),
        "staffing_chart": _apply_seat_changes(t, verdicts),
        **_without_leavers(t, gone),
    }


def open_wishes(t: Tables, verdicts: DataFrame, after: dict[str, DataFrame]) -> DataFrame:
    """Hires and moves that the feed refused for want of a seat, and that would
    still be welcome: seq, kind, employee_id, the wanted cell and the current one."""
    hires = verdicts.filter(
        (F.col("kind") == "hire") & (F.col("reason") == "no_vacancy") & ~F.col("_required") & ~F.col("_reference")
    ).select("seq", "kind", F.lit(None).cast("long").alias("employee_id"), *CELL,
             F.lit(None).cast("long").alias("_sub"), F.lit(None).cast("long").alias("_pos"))
    staff = after["employee"].select(
        F.col("id").alias("employee_id"), F.col("subunit_id").alias("_sub"), F.col("position_id").alias("_pos"))
    moves = (
        verdicts.filter(F.col("kind") == "move").groupBy(F.col("person").alias("employee_id"))
        .agg(F.max_by(F.struct("seq", "kind", *CELL, "reason"), "seq").alias("_last"))
        .filter(F.col("_last.reason") == "check")
        .select("employee_id", "_last.*").drop("reason")
        .join(staff, "employee_id")
        .filter(~(F.col("subunit_id").eqNullSafe(F.col("_sub")) & F.col("position_id").eqNullSafe(F.col("_pos"))))
    )
    return hires.unionByName(moves)


def waiting_list_rows(t: Tables) -> DataFrame:
    """Wishes left open by the staffing feed, settled all at once.

    A cell takes its earliest wishes, as many as it has free seats and granted
    movers leaving it.  Everything is granted at first; whatever then exceeds a
    cell's seats is taken back, which may cost other cells a leaver, until
    nothing changes.  Nothing taken back could have been granted, so what is
    left is the largest set, and rings of moves between full cells succeed.  A
    wish's place in its cell's queue never changes, so a round only counts the
    leavers per cell.
    """
    verdicts = materialize(staff_event_verdicts(t))
    after = apply_staff_feed(t, verdicts)
    seats = chart_cells(after["staffing_chart"]).select(*CELL, (F.col("quantity") - F.col("occupied")).alias("_free"))
    wishes = materialize(open_wishes(t, verdicts, after).join(seats, CELL))
    queued = materialize(count_before(wishes, CELL, "seq", F.lit(True), "_ahead", order_bucket(wishes, "seq")))
    granted, before = queued, None
    while True:
        now = granted.count()
        if now == before:
            break
        before = now
        leaving = granted.filter(F.col("kind") == "move").groupBy(
            F.col("_sub").alias("subunit_id"), F.col("_pos").alias("position_id")).agg(F.count(F.lit(1)).alias("_leaving"))
        granted = materialize(
            queued.join(leaving, CELL, "left")
            .filter(F.col("_ahead") < F.col("_free") + F.coalesce("_leaving", F.lit(0))).select(queued["*"])
        )
    return queued.join(granted.select("seq", F.lit(True).alias("_granted")), "seq", "left").select(
        "seq", "kind", "employee_id", *CELL, F.coalesce("_granted", F.lit(False)).alias("granted"))


def seat_forecast_rows(t: Tables) -> DataFrame:
    """Per charted cell and week of arrival: seats taken and freed by the
    accepted staffing feed, and the occupancy and free seats at week end."""
    verdicts = staff_event_verdicts(t).filter(F.col("_acc"))
    changes = verdicts.select(
        F.trunc(utc_day("arrived_at"), "week").alias("week_start"),
        F.explode("_eff").alias("_x"),
    ).select("week_start", F.col("_x.k").alias("_k"), F.col("_x.d").alias("_d"))
    rows = chart_cells(t.staffing_chart).select(
        *CELL, "quantity", "occupied",
        encode_key(_cell_key("subunit_id", "position_id")).alias("_k"),
    )
    weekly = (
        changes.join(rows.select("_k", *CELL), "_k")
        .groupBy(*CELL, "week_start")
        .agg(
            F.sum(F.when(F.col("_d") > 0, F.col("_d")).otherwise(0)).alias("taken"),
            F.sum(F.when(F.col("_d") < 0, -F.col("_d")).otherwise(0)).alias("freed"),
        )
    )
    # One row per cell and active week, so the window per cell is bounded
    # by the calendar, not by the feed.
    running = Window.partitionBy(*CELL).orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        weekly.join(rows.drop("_k"), CELL)
        .withColumn(
            "occupied",
            (F.col("occupied") + F.sum(F.col("taken") - F.col("freed")).over(running)).cast("long"),
        )
        .select(
            *CELL, "week_start", F.col("taken").cast("long"), F.col("freed").cast("long"),
            "occupied", "quantity", (F.col("quantity") - F.col("occupied")).cast("long").alias("free"),
        )
    )


# ---------------------------------------------------------------- jobs


def seat_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Weekly seats taken and freed per cell by the accepted staffing feed."""
    return seat_forecast_rows(Tables(spark, root))


def apply_staff_events(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the whole staffing feed replayed against one evolving
    employee table and chart; accepted hires carry their new ids."""
    return staff_event_rows(Tables(spark, root))


def assignment_history(spark: SparkSession, root: str) -> DataFrame:
    """Who worked in which cell, and when: one row per unbroken stay.

    Pay and hours of a past day can be charged to the cell whose stay holds
    that day, however often its employee has moved since.
    """
    t = Tables(spark, root)
    return stays(t, materialize(staff_event_verdicts(t)))


def settle_waiting_list(spark: SparkSession, root: str) -> DataFrame:
    """Which refused hires and moves the seats free after the feed allow,
    swaps between full cells included."""
    return waiting_list_rows(Tables(spark, root))


def write_staffing_changes(
    spark: SparkSession, root: str, out: str, kind: str | None = None
) -> dict[str, str]:
    """Apply the staffing feed, or only its events of one kind (``hire``,
    ``leave`` or ``move``), and publish every changed table below ``out``;
    returns where each was written.

    The feed is applied to the stored tables, so a folder that already holds
    changed staff is refused.
    """
    refuse_published(spark, out, "employee")
    apply = {None: apply_staff_feed, "hire": apply_hires, "leave": apply_leaves,
             "move": apply_transfers}[kind]
    return write_tables(spark, apply(Tables(spark, root)), out)


# ------------------------------------------------- reference SQL (DuckDB)

HIRE_VERDICTS_CTE = """
hires AS (SELECT DISTINCT seq, name, surname, patronymic, subunit_id, position_id, is_full_time
          FROM staff_event WHERE kind = 'hire'),
cells AS (
  SELECT subunit_id, position_id, quantity - occupied AS free0 FROM (
    SELECT c.*, row_number() OVER (PARTITION BY subunit_id, position_id ORDER BY id) AS rn
    FROM staffing_chart c WHERE subunit_id IS NOT NULL AND position_id IS NOT NULL)
  WHERE rn = 1),
flagged AS (
  SELECT h.*, c.free0,
         (h.name IS NULL OR h.surname IS NULL OR h.patronymic IS NULL OR h.is_full_time IS NULL)
           AS missing,
         (h.subunit_id NOT IN (SELECT id FROM subunit) OR h.position_id NOT IN (SELECT id FROM job_position)
          OR h.subunit_id IS NULL OR h.position_id IS NULL) AS unknown_ref
  FROM hires h LEFT JOIN cells c ON c.subunit_id = h.subunit_id AND c.position_id = h.position_id),
counted AS (
  SELECT *, coalesce(sum(CASE WHEN free0 IS NOT NULL AND NOT missing AND NOT unknown_ref THEN 1 ELSE 0 END)
                     OVER (PARTITION BY subunit_id, position_id ORDER BY seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM flagged),
verdicts AS (
  SELECT *, CASE WHEN free0 IS NULL OR free0 - least(before, greatest(free0, 0)) <= 0 THEN 'no_vacancy'
                 WHEN missing THEN 'required' WHEN unknown_ref THEN 'reference' END AS reason
  FROM counted)"""

ADMIT_HIRES_SQL = f"""
WITH {HIRE_VERDICTS_CTE}
SELECT seq, subunit_id, position_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(id), 0) FROM employee)
            + sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING)
       END AS employee_id
FROM verdicts
"""

HIRING_OUTCOMES_BY_SUBUNIT_SQL = f"""
WITH {HIRE_VERDICTS_CTE}
SELECT subunit_id, count(*) AS requests,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'no_vacancy') AS no_vacancy,
       count(*) FILTER (WHERE reason = 'required') AS required,
       count(*) FILTER (WHERE reason = 'reference') AS reference
FROM verdicts GROUP BY subunit_id
"""

TERMINATE_EMPLOYEES_SQL = """
WITH leaves AS (SELECT DISTINCT seq, employee_id FROM staff_event WHERE kind = 'leave'),
cells AS (
  SELECT subunit_id, position_id, quantity, occupied FROM (
    SELECT c.*, row_number() OVER (PARTITION BY subunit_id, position_id ORDER BY id) AS rn
    FROM staffing_chart c WHERE subunit_id IS NOT NULL AND position_id IS NOT NULL)
  WHERE rn = 1),
judged AS (
  SELECT l.seq, l.employee_id, e.id IS NOT NULL AS known,
         c.quantity, c.occupied,
         (e.position_id IS NOT NULL AND c.quantity IS NOT NULL) AS seated,
         min(CASE WHEN e.id IS NOT NULL THEN l.seq END) OVER (PARTITION BY l.employee_id) AS first_seq,
         e.subunit_id, e.position_id
  FROM leaves l LEFT JOIN employee e ON e.id = l.employee_id
  LEFT JOIN cells c ON c.subunit_id = e.subunit_id AND c.position_id = e.position_id),
counted AS (
  SELECT *, CASE WHEN seated THEN coalesce(sum(CASE WHEN seq = first_seq THEN 1 ELSE 0 END) OVER (
              PARTITION BY subunit_id, position_id ORDER BY seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) ELSE 0 END AS freed_before
  FROM judged),
firsts AS (
  SELECT *, known AND seq = first_seq AND (NOT seated OR (quantity > 0 AND occupied - 1 <= quantity
            AND freed_before < occupied)) AS first_accepted
  FROM counted),
outcome AS (
  SELECT *, bool_or(CASE WHEN seq = first_seq THEN first_accepted END)
            OVER (PARTITION BY employee_id) AS first_ok
  FROM firsts)
SELECT seq, employee_id,
       CASE WHEN employee_id IS NULL OR NOT known OR (seq <> first_seq AND coalesce(first_ok, false))
            THEN 'not_found'
            WHEN NOT coalesce(first_accepted, false) THEN 'check' END IS NULL AS accepted,
       CASE WHEN employee_id IS NULL OR NOT known OR (seq <> first_seq AND coalesce(first_ok, false))
            THEN 'not_found'
            WHEN NOT coalesce(first_accepted, false) THEN 'check' END AS reason
FROM outcome
"""
