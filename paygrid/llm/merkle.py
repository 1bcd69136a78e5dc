"""Merkle manifest of a dataset: one root digest and a short proof per row.

Rows of a group (say, a language) are the leaves of a tree in which every run
of consecutive nodes is hashed into one node above it.  The digests left of all
groups form one more tree, whose last digest, the root, stands for the dataset.

A row is proved by the siblings met on its way up.  Every node first holds the
siblings of its own run and a pointer to the node above.  Joining the nodes
with themselves appends the siblings held by the node pointed at and doubles
the distance of the pointer, so all paths reach the root after a number of
joins that grows with the logarithm of the tree's height.  Leaves of one run
share everything above it and are kept together, in one row per run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.operators.keys import assign_ids
from paygrid.session import materialize

RUN = 8
# Nodes that many rows point at are few; up to this many are broadcast.
MOST_BROADCAST = 10_000

KEY = "struct<tree:bigint,level:int,place:bigint>"
STEPS = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of concatenated texts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(row: Sequence[Column]) -> Column:
    """Digest of a row: each value after its length in bytes, ``-`` for null."""
    def value(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(value, row))


def fold(start: Column, steps: Column) -> Column:
    """Digest reached from ``start`` by hashing it with the siblings of each step."""
    return F.aggregate(steps, start, lambda node, step: digest(step["left"], node, step["right"]))


def path_digest(steps: Column) -> Column:
    """Digest of all siblings of a proof, in order."""
    return digest(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""))


def _siblings(members: Column, place: Column) -> Column:
    """What stands left and right of a member of a run."""
    return F.struct(
        F.array_join(F.slice(members, F.lit(1), place), "").alias("left"),
        F.array_join(F.slice(members, place + 2, F.lit(RUN)), "").alias("right"))


def _raise(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash each run of nodes (key, tree, place, width, hash) into one above it.

    Returns the new nodes, and for every old one its pointer and siblings.
    """
    runs = materialize(
        nodes.groupBy("tree", F.expr(f"place div {RUN}").alias("above"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "hash", "key"))).alias("members"),
             F.first("width").alias("width"), F.max("level").alias("level"))
        .select(F.struct("tree", F.col("level") + 1, "above").cast(KEY).alias("key"),
                "tree", F.col("above").alias("place"),
                F.ceil(F.col("width") / RUN).alias("width"), (F.col("level") + 1).alias("level"),
                digest(F.array_join("members.hash", "")).alias("hash"), "members"))
    links = runs.select(
        F.posexplode("members").alias("at", "member"), F.col("key").alias("to"), "hash", "members",
    ).select("member.key", "to", F.col("hash").alias("reached"),
             F.array(_siblings(F.col("members.hash"), F.col("at"))).alias("steps"))
    return runs.drop("members"), links


def _grow(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Raise all trees to a single node each; returns those and all links."""
    tops, links = [nodes.where("width = 1")], []
    widest = nodes.agg(F.max("width")).first()[0] or 1
    while widest > 1:
        nodes, found = _raise(nodes.where("width > 1"))
        tops.append(nodes.where("width = 1"))
        links.append(found)
        widest = -(-widest // RUN)
    return reduce(DataFrame.unionByName, tops), links


def _jump(links: DataFrame) -> DataFrame:
    """Let every link reach the root, doubling its distance with each join."""
    most = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = materialize(links.coalesce(most))  # each level brought partitions of its own
    while True:
        met = links.where("to is not null").select(F.col("to").alias("key")).distinct()
        ahead = materialize(links.join(met, "key", "left_semi").select(
            F.col("key").alias("seek"), F.col("to").alias("next"), F.col("reached").alias("further"),
            F.col("steps").alias("more")))
        few = ahead.limit(MOST_BROADCAST + 1).count()
        if not few:
            return links
        # Nodes at the root seek a node that isn't there, each another one.
        own = F.struct("key.tree", F.lit(-1), "key.place").cast(KEY)
        links = materialize(
            links.withColumn("seek", F.coalesce("to", own))
            .join(F.broadcast(ahead) if few <= MOST_BROADCAST else ahead, "seek", "left")
            .select("key", F.col("next").alias("to"), F.coalesce("further", "reached").alias("reached"),
                    F.concat("steps", F.coalesce("more", F.array().cast(STEPS))).alias("steps")))


def prove(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps``, the proof, to every row.

    ``rows`` has a digest in ``leaf``.  Each value of ``group`` (null is one,
    and comes first) has a tree of its own, with leaves by ``order``, nulls
    first, equal ones by digest.  The trees' digests are joined by ``group``.
    ``fold(leaf, steps)`` gives the root for an unchanged row.  A tree of one
    leaf is that leaf.  An empty table gives no rows.
    """
    rows = rows.withColumnRenamed(group, "_group")
    ranked = materialize(assign_ids(rows, ["_group", order, leaf], 0, out="_rank"))
    groups = ranked.groupBy("_group").agg(F.min("_rank").alias("_first"), F.count("*").alias("_width"))
    trees = materialize(assign_ids(groups, ["_group"], 0, out="_tree"))
    count = trees.count()

    # The lowest runs keep their rows; what is above them only needs digests.
    placed = ranked.join(trees.withColumnRenamed("_group", "_same"), F.col("_group").eqNullSafe(F.col("_same")))
    place = F.col("_rank") - F.col("_first")
    runs = materialize(
        placed.groupBy("_tree", F.expr(f"(_rank - _first) div {RUN}").alias("_above"))
        .agg(F.sort_array(F.collect_list(F.struct(
                place.alias("place"), F.col(leaf).alias("hash"), F.struct(*rows.columns).alias("row")))).alias("members"),
             F.first("_width").alias("_width")))
    single = F.col("_width") == 1
    key = F.struct("_tree", F.lit(1), "_above").cast(KEY)
    top_digest = F.when(single, F.col("members")[0]["hash"]).otherwise(digest(F.array_join("members.hash", "")))
    nodes = runs.select(
        key.alias("key"), F.col("_tree").alias("tree"), F.col("_above").alias("place"),
        F.ceil(F.col("_width") / RUN).alias("width"), F.lit(1).alias("level"),
        top_digest.alias("hash"))

    subroots, links = _grow(nodes)
    top = subroots.select(
        "key", F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("place"),
        F.lit(count).cast("bigint").alias("width"), F.lit(0).alias("level"), "hash")
    root, upper = _grow(top)
    last = root.select("key", F.lit(None).cast(KEY).alias("to"),
                       F.col("hash").alias("reached"), F.array().cast(STEPS).alias("steps"))
    paths = _jump(reduce(DataFrame.unionByName, [*links, *upper, last]))

    # A row's path first leads to its subroot, one step per digit of its tree's
    # last place in base RUN, then to the root.
    hashes = F.col("members.hash")
    levels = F.length(F.conv((F.col("_width") - 1).cast("string"), 10, RUN))
    proved = runs.withColumn("key", key).join(paths, "key").select(
        F.posexplode("members").alias("_at", "_member"), hashes.alias("_hashes"), single.alias("_single"),
        fold(top_digest, F.slice("steps", F.lit(1), levels - 1)).alias("subroot"),
        F.col("reached").alias("root"), F.col("steps").alias("_above"))
    return proved.select(
        *[F.col("_member.row")[c].alias(group if c == "_group" else c) for c in rows.columns],
        "subroot", "root",
        F.when(F.col("_single"), F.col("_above")).otherwise(
            F.concat(F.array(_siblings(F.col("_hashes"), F.col("_at"))), "_above")).alias("steps"))
