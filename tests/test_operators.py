"""Generic operators against brute-force versions on rows built here."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paygrid.operators.blocks import _replay_with, _streamed
from paygrid.operators.keys import assign_ids, count_before, lowest_per_key, update_rows
from paygrid.operators.ranking import top_k_per_group


def _rows(n, seed):
    rnd = random.Random(seed)
    # A hot key (0) holds a third of the rows; keys may be NULL.
    # ``t`` grows with ``seq``, as arrival time does with the arrival order.
    return [(i, rnd.choice([0, 0, 0, 1, 2, 3, None]), rnd.random() < 0.4, i // 5)
            for i in range(n)]


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_count_before_equals_brute_force(spark, width):
    rows = _rows(400, width)
    df = spark.createDataFrame(rows, "seq long, k long, flag boolean, t long")
    got = {r.seq: r.n for r in count_before(
        df, ["k"], "seq", F.col("flag"), "n", bucket=F.floor(F.col("t") / width)).collect()}
    want = {}
    for seq, k, _, _ in rows:
        want[seq] = sum(1 for s2, k2, f2, _ in rows if k2 == k and s2 < seq and f2)
    assert got == want


def test_ids_are_unique_and_gap_free_for_wide_rows_in_many_ranges(spark):
    wide = spark.range(40_000, numPartitions=7).select(
        ((F.col("id") * 7919) % 40_009).alias("seq"), F.repeat(F.lit("x"), 200).alias("note"),
        F.rand(3).alias("share"))
    rows = sorted((r.seq, r.id) for r in assign_ids(wide, ["seq"], 100, buckets=11).collect())
    assert [number for _, number in rows] == list(range(101, 40_101))


def test_lowest_per_key_keeps_lowest_id_and_null_keys(spark):
    rows = [(5, 1, "a"), (3, 1, "b"), (3, 1, "b"), (7, None, "c"), (7, None, "c"), (8, None, "d"),
            (2, 2, None)]
    df = spark.createDataFrame(rows, "id long, k long, v string")
    got = sorted(tuple(r) for r in lowest_per_key(df, ["k"]).collect())
    assert got == [(2, 2, None), (3, 1, "b"), (7, None, "c"), (8, None, "d")]
    strict = sorted(tuple(r) for r in lowest_per_key(df, ["k"], keep_null_keys=False).collect())
    assert strict == [(2, 2, None), (3, 1, "b")]


def test_assign_ids_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(s,) for s in random.Random(1).sample(range(10_000), 500)], "seq long")
    got = sorted((r.seq, r.id) for r in assign_ids(df, ["seq"], 41, buckets=7).collect())
    assert [i for _, i in got] == list(range(42, 542))


def test_top_k_equals_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["m1", "m2"]), i, float(rnd.randint(0, 20))) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, e long, v double")
    got = sorted((r.g, r.place, r.e) for r in top_k_per_group(
        df, ["g"], [F.col("v").desc(), F.col("e").asc()], 10, split_by="e", splits=4).collect())
    want = []
    for g in ("m1", "m2"):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_sized_buckets_split_a_hot_key(spark):
    from paygrid.operators.keys import order_bucket

    rows = _rows(400, 9)
    df = spark.createDataFrame(rows, "seq long, k long, flag boolean, t long")
    bucket = order_bucket(df, "seq", rows_per_bucket=10)
    assert df.select(bucket.alias("b")).distinct().count() >= 35
    got = {r.seq: r.n for r in count_before(df, ["k"], "seq", F.col("flag"), "n", bucket=bucket).collect()}
    want = {s: sum(1 for s2, k2, f2, _ in rows if k2 == k and s2 < s and f2) for s, k, _, _ in rows}
    assert got == want


def test_updates_replace_named_columns_and_can_set_null(spark):
    table = spark.createDataFrame([(1, 5, "a"), (2, 6, "b"), (3, 7, None)], "id long, n int, s string")
    changes = spark.createDataFrame([(1, None), (3, 9), (8, 1)], "id long, n long")
    got = update_rows(table, changes)
    assert got.schema["n"].dataType == table.schema["n"].dataType
    assert sorted(tuple(r) for r in got.collect()) == [(1, None, "a"), (2, 6, "b"), (3, 9, None)]


def test_replaying_a_block_keeps_few_events_as_objects():
    n = 40_000
    events = pa.table({
        "_seq": range(n), "_entity": range(n), "_nk": [f"cell {i % 50}" for i in range(n)],
        "_start_k": pa.nulls(n, pa.string()), "_start_tag": pa.nulls(n, pa.string())})
    counters = pa.table({"_k": [f"cell {i}" for i in range(50)], "_cnt": [0] * 50})

    def enter(r, cur, tag, counter, extra):
        return counter(r["_nk"]) < 100, None, [(r["_nk"], 1)], None

    tracemalloc.start()
    verdicts = _replay_with(enter, [])(events, counters)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(verdicts["_acc"].to_pylist()) == 5_000
    assert peak < 400 * n


def test_blocks_stream_through_their_replay():
    def enter(r, cur, tag, counter, extra):
        return counter(r["_nk"]) < extra(r["_nk"], "_places"), None, [(r["_nk"], 1)], None

    def row(block, counter=None, event=None):
        return {"_blk": block, "_counter": counter, "_event": event}

    def event(seq):
        return {"_seq": seq, "_entity": seq, "_nk": "cell", "_start_k": "", "_start_tag": ""}

    cell = {"_k": "cell", "_cnt": 0, "_places": 2}
    rows = [row(0, cell), *[row(0, None, event(i)) for i in range(5)],
            row(1, cell), *[row(1, None, event(i)) for i in range(5, 8)]]
    schema = pa.RecordBatch.from_pylist([row(0, cell, event(0))]).schema
    taken = []

    def batches():
        for start in range(0, len(rows), 2):
            taken.append(start)
            yield pa.RecordBatch.from_pylist(rows[start:start + 2], schema=schema)

    verdicts = _streamed(_replay_with(enter, ["_places"]))(batches())
    assert next(verdicts)["_seq"].to_pylist() == [0] and taken == [0]
    accepted = {s: a for b in verdicts for s, a in zip(b["_seq"].to_pylist(), b["_acc"].to_pylist())}
    assert accepted == {1: True, 2: False, 3: False, 4: False, 5: True, 6: True, 7: False}
