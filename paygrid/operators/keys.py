"""Key-based building blocks: collapsing copies, lowest id per key, new ids.

They are written as aggregations rather than windows wherever possible, so
a key that holds a large share of all rows is pre-aggregated on the map side
instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrid.session import materialize


def collapse_copies(df: DataFrame, key: str | Sequence[str] | None = None) -> DataFrame:
    """Keep one row of each group of identical copies.

    With ``key`` the caller promises that rows equal in the key are copies,
    which lets the shuffle carry only the key.  Without it, whole rows are
    compared.
    """
    if key is None:
        return df.dropDuplicates()
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def lowest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "id",
    keep_null_keys: bool = True,
) -> DataFrame:
    """For each key without NULLs keep only the row with the lowest ``order``.

    One hash aggregate: ``min(order)`` and ``min_by(column, order)`` per key,
    with map-side partial aggregation, so identical copies collapse in the
    same pass and a hot key is reduced before it is shuffled.  Rows whose key
    holds a NULL are exempt from the key; they are kept, one per ``order``
    value (they group by their own ``order``), unless ``keep_null_keys`` is
    false.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != order]
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    rows = df if keep_null_keys else df.filter(~has_null)
    exempt = F.when(has_null, F.col(order)) if keep_null_keys else F.lit(None)
    return (
        rows.groupBy(*keys, exempt.alias("_exempt"))
        .agg(
            F.min(order).alias(order),
            *[F.min_by(c, order).alias(c) for c in others],
        )
        .select(*df.columns)
    )


def update_rows(table: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Replace columns on the rows that ``changes`` names; all others stay.

    ``changes`` holds at most one row per key, and every column of it replaces
    the one of that name; a NULL there sets NULL.  Keys that the table does not
    hold change nothing.
    """
    new = [c for c in changes.columns if c != key]
    marked = changes.select(key, F.struct(*new).alias("_new"))
    return table.join(marked, key, "left").select(*[
        F.when(F.col("_new").isNotNull(), F.col("_new")[c].cast(table.schema[c].dataType))
        .otherwise(F.col(c)).alias(c) if c in new else F.col(c)
        for c in table.columns
    ])


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or NULL when all pass.

    Each check is ``(fails, reason)``; a NULL ``fails`` counts as passing.
    """
    expr = F.lit(None).cast("string")
    for fails, reason in reversed(checks):
        expr = F.when(F.coalesce(fails, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


# Rows one bucket of the order should hold across all keys; a key's rows in
# one bucket are then at most this many, whatever its share of the input.
ROWS_PER_BUCKET = 1_000_000


def order_bucket(df: DataFrame, order: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> Column:
    """A bucket of a numeric order column for ``count_before``, sized from
    the data: the order's range times ``rows_per_bucket`` over the row count.

    Small inputs get one bucket (no extra work); large ones get buckets that
    split even a key holding a third of all rows into bounded pieces.  One
    scalar aggregate over ``df`` sizes it; buckets follow the order by
    construction.
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("n"), F.min(order).alias("lo"), F.max(order).alias("hi")
    ).first()
    n, lo, hi = stats["n"] or 0, stats["lo"], stats["hi"]
    if not n or lo is None:
        return F.lit(0).cast("long")
    span = int(hi) - int(lo) + 1
    width = max(1, min(span, -(-span * rows_per_bucket // n)))
    return F.floor((F.col(order) - F.lit(int(lo))) / F.lit(width)).cast("long")


def count_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    flag: Column,
    out: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``out``: how many rows of the same key with a smaller ``order``
    have ``flag`` true.

    A plain window over the key would put a hot key into one task.  Here the
    order is cut into buckets: counts inside a bucket come from a window over
    (key, bucket), and each bucket's offset from a running sum over the much
    smaller table of per-bucket totals.  Keys may hold NULLs; NULL matches
    NULL.  ``bucket`` must not decrease along ``order`` (arrival time, for
    example, along the arrival sequence number).
    """
    keys = list(keys)
    bucket = bucket if bucket is not None else F.lit(0)
    staged = df.withColumn("_bkt", bucket).withColumn(
        "_flag", F.coalesce(flag, F.lit(False)).cast("long")
    )
    within = Window.partitionBy(*keys, "_bkt").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    staged = staged.withColumn("_in", F.coalesce(F.sum("_flag").over(within), F.lit(0)))
    totals = staged.groupBy(*keys, "_bkt").agg(F.sum("_flag").alias("_tot"))
    across = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_tot").over(across), F.lit(0))
    ).drop("_tot")
    offsets = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys], "_bkt", "_off")
    cond = reduce(
        lambda a, b: a & b,
        [staged[k].eqNullSafe(offsets[f"_o_{k}"]) for k in keys]
        + [staged["_bkt"] == offsets["_bkt"]],
    )
    joined = staged.join(offsets, cond, "inner")
    return joined.select(
        *[staged[c] for c in df.columns],
        (staged["_in"] + offsets["_off"]).alias(out),
    )


def assign_ids(
    df: DataFrame,
    order: Sequence[str],
    start: Column | int,
    out: str = "id",
    buckets: int | None = None,
) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` without a
    single-task window.

    Rows are range-partitioned on the order, numbered where they lie inside each
    range and shifted by the row counts of the ranges before it (a table with one
    row per range, small by construction).  Range boundaries come from a sample,
    so the partitioned rows are stored first: counting and numbering must see
    the same ranges, or ids would repeat.
    """
    order = list(order)
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A partition's number is in the upper bits, a row's place in it in the lower 33.
    ranged = materialize(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id())
    )
    part = F.shiftright("_at", 33)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_off"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (
        ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
        .withColumn(out, (start_col + F.col("_off") + place).cast("long"))
        .drop("_part", "_at", "_off")
    )
