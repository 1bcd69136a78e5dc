"""Top-k per group without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups a group is split into before its first ranking pass.
DEFAULT_SPLITS = 64


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "place",
    split_by: str | None = None,
    splits: int = DEFAULT_SPLITS,
) -> DataFrame:
    """Keep the first ``k`` rows of every group under a total ``order``.

    Pass one ranks inside (group, hash(split_by) mod splits) and keeps k
    rows of each slice, so a large group is spread over ``splits`` tasks.
    Pass two ranks the at most ``k * splits`` survivors of each group.  The
    result equals a single ``row_number`` over the group as long as
    ``order`` breaks every tie.
    """
    group = list(group)
    order = list(order)
    staged = df
    if split_by is not None:
        staged = df.withColumn("_slice", F.pmod(F.xxhash64(split_by), F.lit(splits)))
        first = Window.partitionBy(*group, "_slice").orderBy(*order)
        staged = (
            staged.withColumn("_r", F.row_number().over(first))
            .filter(F.col("_r") <= k)
            .drop("_r", "_slice")
        )
    final = Window.partitionBy(*group).orderBy(*order)
    return staged.withColumn(rank_col, F.row_number().over(final)).filter(
        F.col(rank_col) <= k
    )
