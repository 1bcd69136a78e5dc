"""Order-dependent decisions settled block by block.

``settle_in_blocks`` decides events that move an *entity* (a card, a
subunit, an employee) between *keys* (an (employee, date) pair, a name, a
seat-chart cell) and add or remove units from per-key counters, where each
event is judged against the state left by every earlier accepted event.

The events, ordered by ``_seq``, are cut into contiguous blocks of at most
``block_events`` events.  Each round:

1. from the verdicts so far, Spark computes for every block the state at its
   start: each entity's key and tag after the last accepted event of earlier
   blocks, and each touched key's counter (the base plus the effects of
   accepted events of earlier blocks) -- windows over keys and entities, no
   collect;
2. of the blocks whose starting state differs from the one they were last
   replayed from, the first ones are replayed in order by ``step``, each inside
   one task that its events stream through, in parallel; all other verdicts stand;
3. the loop stops when no starting state has changed.

The starting state of a block depends only on verdicts of blocks before it, so
after round ``r`` the first ``r`` blocks are final, and a fixed point --
unique -- is the answer of replaying the whole feed one event at a time.  A
block is bounded by ``block_events``, never a whole feed or key.  Each round is
checkpointed to the shared checkpoint folder.  The loop ends by itself, after
at most one round per block; a feed of one block is replayed once.

How many blocks a round replays follows from how many the last one settled.
Where few events depend on earlier blocks, all are soon replayed together;
where most do, replaying far ahead would be in vain, and the work stays at
about two replays of the feed, however many blocks it has.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrid.operators.keys import assign_ids

log = logging.getLogger(__name__)


def _checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    The next round refers to this one several times, so without cutting
    the lineage the plan would grow with every round.
    """
    from paygrid.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Events replayed by one task in one round, and blocks replayed in the first one.
BLOCK_EVENTS = 200_000
FIRST_BLOCKS = 8
# Events of a block that are Python objects at the same time.
SLICE = 5_000

EFFECT_TYPE = "array<struct<k:string,d:bigint>>"
VERDICT_SCHEMA = (
    f"_seq long, _acc boolean, _reason string, _eff {EFFECT_TYPE}, _tag_after string, "
    "_cur_key string"
)
ARROW_VERDICTS = pa.schema([
    ("_seq", pa.int64()), ("_acc", pa.bool_()), ("_reason", pa.string()),
    ("_eff", pa.list_(pa.struct([("k", pa.string()), ("d", pa.int64())]))),
    ("_tag_after", pa.string()), ("_cur_key", pa.string()),
])

# step(event, current key, current tag, counter(key), extra(key, name))
#   -> (accepted, reason, [(key, delta), ...], tag left on the entity)
Step = Callable[[dict, Any, Any, Callable[[Any], int], Callable[[Any, str], Any]],
                tuple[bool, str | None, list, str | None]]


def encode_key(col) -> Any:
    """A canonical string for a key of any type; NULL stays NULL."""
    return F.when(col.isNotNull(), F.to_json(F.struct(col.alias("k"))))


def counter_totals(settled: DataFrame) -> DataFrame:
    """Net counter change per encoded key over all accepted events."""
    return (
        settled.filter(F.col("_acc"))
        .select(F.explode("_eff").alias("_x"))
        .groupBy(F.col("_x.k").alias("_k"))
        .agg(F.sum("_x.d").alias("_delta"))
    )


def _replay_with(step: Step, extra_names: Sequence[str]):
    """Replay one block or its next events.  Events stay in Arrow columns and only
    ``SLICE`` of them at a time become Python objects, so they take little memory."""
    def replay(events: pa.Table, counters: pa.Table, state: tuple[dict, dict, dict] | None = None) -> pa.Table:
        # What earlier events of the block left: counters, their extras, moved entities.
        counts, extras, moved = state or ({}, {}, {})
        keys = counters["_k"].to_pylist()
        counts.update(zip(keys, counters["_cnt"].to_pylist()))
        for name in extra_names:
            extras.setdefault(name, {}).update(zip(keys, counters[name].to_pylist()))

        def counter(k):
            return counts.get(k, 0)

        def extra(k, name):
            return extras[name].get(k)

        def judge(r: dict) -> dict:
            cur, tag = moved.get(r["_entity"]) or (r["_start_k"], r["_start_tag"])
            accepted, reason, effects, tag_after = step(r, cur, tag, counter, extra)
            kept = []
            if accepted:
                for k, d in effects:
                    if k is not None and d:
                        counts[k] = counts.get(k, 0) + int(d)
                        kept.append({"k": k, "d": int(d)})
                moved[r["_entity"]] = (r["_nk"], tag_after)
            return {
                "_seq": r["_seq"], "_acc": bool(accepted), "_reason": reason, "_eff": kept,
                "_tag_after": tag_after if accepted else None, "_cur_key": cur,
            }

        ordered = events.sort_by("_seq")
        return pa.Table.from_batches([
            pa.RecordBatch.from_pylist(
                [judge(r) for r in ordered.slice(start, SLICE).to_pylist()], schema=ARROW_VERDICTS)
            for start in range(0, len(ordered), SLICE)
        ], schema=ARROW_VERDICTS)

    return replay


def _streamed(replay):
    """Replay blocks that come in as a stream of rows, each block's counters before
    its events in order, so that a task never holds all events of a block."""
    def replay_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, state = None, ({}, {}, {})
        for batch in batches:
            for number in batch["_blk"].unique().to_pylist():
                if number != block:
                    block, state = number, ({}, {}, {})
                rows = batch.filter(pc.equal(batch["_blk"], number))
                events, counters = (
                    pa.Table.from_struct_array(rows[part].drop_null()) for part in ("_event", "_counter"))
                yield from replay(events, counters, state).to_batches()

    return replay_stream


def _replayed(events: DataFrame, counters: DataFrame, replay) -> DataFrame:
    """Verdicts on the blocks of ``events``, each replayed by one task."""
    rows = counters.select(
        F.col("_counter_blk").alias("_blk"), F.lit(None).cast("long").alias("_at"),
        F.struct(*[c for c in counters.columns if c != "_counter_blk"]).alias("_counter"),
    ).unionByName(
        events.select("_blk", F.col("_seq").alias("_at"), F.struct(*events.columns).alias("_event")),
        allowMissingColumns=True,
    )
    in_order = rows.repartition("_blk").sortWithinPartitions("_blk", F.col("_at").asc_nulls_first())
    return in_order.mapInArrow(_streamed(replay), VERDICT_SCHEMA)


def settle_in_blocks(
    events: DataFrame,
    entities: DataFrame,
    base: DataFrame,
    step: Step,
    block_events: int = BLOCK_EVENTS,
) -> DataFrame:
    """Decide ordered moves block by block; see the module docstring.

    ``events``   -- ``_seq`` (unique order), ``_entity``, ``_new`` (new key,
                    NULL for none) and the static columns ``step`` reads.
    ``entities`` -- ``_entity``, ``_key0``: keys before any event.
    ``base``     -- ``_key``, ``_base`` (counter before any event) and static
                    extras ``step`` reads through ``extra(key, name)``.
    ``step``     -- judges one event given its entity's current key and tag
                    and the counters; keys are passed as canonical strings.

    Returns the events with ``_acc``, ``_reason``, ``_eff`` (the counter
    changes of accepted events) and ``_cur_key`` (the entity's key just
    before the event), keys encoded by ``encode_key``.
    """
    spark = events.sparkSession
    extra_names = [c for c in base.columns if c not in ("_key", "_base")]
    ev = events.withColumn("_nk", encode_key(F.col("_new")))
    ev = assign_ids(ev, ["_seq"], 0, out="_pos").withColumn(
        "_blk", ((F.col("_pos") - 1) / F.lit(block_events)).cast("long")
    ).drop("_pos")
    named = ev.select("_entity").distinct()
    starts0 = (
        entities.join(named, "_entity", "left_semi")
        .select("_entity", encode_key(F.col("_key0")).alias("_k0"))
        .dropDuplicates(["_entity"])
    )
    ev = _checkpoint(ev.join(starts0, "_entity", "left"))
    reachable = (
        ev.select(F.col("_nk").alias("_k"))
        .unionByName(ev.select(F.col("_k0").alias("_k")))
        .filter(F.col("_k").isNotNull())
        .distinct()
    )
    keyed = base.select(
        encode_key(F.col("_key")).alias("_k"), F.col("_base").cast("long").alias("_base"),
        *extra_names,
    ).join(reachable, "_k", "left_semi")
    keyed = _checkpoint(keyed)
    static_cols = [c for c in ev.columns if c not in ("_new",)]
    verdicts = spark.createDataFrame([], VERDICT_SCHEMA)
    replay = _replay_with(step, extra_names)
    blocks = (ev.agg(F.max("_blk")).first()[0] or 0) + 1
    # One number per block is kept here: what it was last replayed from.
    replayed_from: dict[int, Any] = {}
    replays, open_before, ahead = 0, blocks, FIRST_BLOCKS

    for round_no in itertools.count(1):
        prev = ev.select("_seq", "_entity", "_blk", "_nk").join(verdicts, "_seq", "left")
        accepted = prev.filter(F.col("_acc"))

        # Each entity's key and tag at the start of each block it acts in.
        needs = ev.select("_entity", "_blk").distinct().select(
            "_entity", "_blk", F.lit(0).alias("_ord"), F.lit(None).cast("long").alias("_s"),
            F.lit(None).cast("struct<k:string,t:string>").alias("_st"),
        )
        moves = accepted.select(
            "_entity", "_blk", F.lit(1).alias("_ord"), F.col("_seq").alias("_s"),
            F.struct(F.col("_nk").alias("k"), F.col("_tag_after").alias("t")).alias("_st"),
        )
        by_entity = Window.partitionBy("_entity").orderBy("_blk", "_ord", "_s").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        starts = (
            needs.unionByName(moves)
            .withColumn("_last", F.last("_st", ignorenulls=True).over(by_entity))
            .filter(F.col("_ord") == 0)
            .select("_entity", "_blk", "_last")
        )
        starts = _checkpoint(starts) if blocks > 1 else starts
        block_events_df = (
            ev.join(starts, ["_entity", "_blk"], "left")
            .withColumn("_start_k", F.when(F.col("_last").isNotNull(), F.col("_last.k"))
                        .otherwise(F.col("_k0")))
            .withColumn("_start_tag", F.col("_last.t"))
            .select(*[c for c in static_cols if c != "_k0"], "_start_k", "_start_tag")
        )

        # Each touched key's counter at the start of each block.
        asked = (
            block_events_df.select("_blk", F.col("_nk").alias("_k"))
            .unionByName(block_events_df.select("_blk", F.col("_start_k").alias("_k")))
            .filter(F.col("_k").isNotNull())
            .distinct()
            .select("_k", "_blk", F.lit(0).alias("_ord"), F.lit(0).cast("long").alias("_d"))
        )
        deltas = accepted.select("_blk", F.explode("_eff").alias("_x")).select(
            F.col("_x.k").alias("_k"), "_blk", F.lit(1).alias("_ord"), F.col("_x.d").alias("_d")
        )
        by_key = Window.partitionBy("_k").orderBy("_blk", "_ord").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        counters = (
            asked.unionByName(deltas)
            .withColumn("_moved", F.sum("_d").over(by_key))
            .filter(F.col("_ord") == 0)
            .join(keyed, "_k", "left")
            .select(
                F.col("_blk").alias("_counter_blk"), "_k",
                (F.coalesce("_base", F.lit(0)) + F.coalesce("_moved", F.lit(0))).alias("_cnt"),
                *extra_names,
            )
        )
        if blocks == 1:  # nothing comes before it, so its replay is final
            verdicts = _checkpoint(_replayed(block_events_df, counters, replay))
            break
        counters = _checkpoint(counters)
        states = dict(_starting_states(starts, counters).collect())
        changed = sorted(b for b, state in states.items() if replayed_from.get(b) != state)
        if not changed:
            break
        if round_no > 1:
            ahead = max(2 * (open_before - len(changed)), 2)
        open_before, changed = len(changed), changed[:ahead]
        replays += len(changed)
        fresh = _replayed(
            block_events_df.filter(F.col("_blk").isin(changed)),
            counters.filter(F.col("_counter_blk").isin(changed)), replay)
        standing = prev.filter(F.col("_acc").isNotNull() & ~F.col("_blk").isin(changed))
        verdicts = _checkpoint(standing.select(*fresh.columns).unionByName(fresh))
        replayed_from |= {block: states[block] for block in changed}
    log.info("settled %d blocks in %d rounds and %d replays", blocks, round_no, max(replays, 1))
    return events.join(verdicts.select("_seq", "_acc", "_reason", "_eff", "_cur_key"), "_seq")


def _starting_states(starts: DataFrame, counters: DataFrame) -> DataFrame:
    """One number per block for all it starts from, whatever the row order."""
    def number(*columns: str) -> Column:
        return F.xxhash64(*columns).cast("decimal(38,0)").alias("_h")

    return (
        starts.select("_blk", number("_entity", "_last.k", "_last.t"))
        .unionByName(counters.select(F.col("_counter_blk").alias("_blk"), number("_k", "_cnt")))
        .groupBy("_blk").agg(F.sum("_h").alias("_state"))
    )
