"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of each linked node's component.

    ``links`` has two columns of ids, ``a`` and ``b``.  Every round hangs the
    neighbours of a node below the smallest one, first the larger neighbours,
    then the smaller, until each component is a star; the number of rounds
    grows with the logarithm of a component's size.  Minima are pre-aggregated,
    so a node with very many links costs no more than its links.  Returns node
    and root for every node that has a link.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = found
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("root").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
        edges = materialize(small.select("e.a", "e.b").where("a != b").distinct())
