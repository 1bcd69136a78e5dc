"""Mixing sources to target weights with exact quotas per output shard.

Every source is cut into blocks of documents in a random but repeatable order.
Its target says how many blocks the mix draws: whole passes over the source,
then a part of one more pass, the last block only in part.  A binary tree
splits these quotas among the output shards: at each node the left half gets a
multivariate hypergeometric draw of the node's blocks, as if they had been
shuffled and cut in two, without touching a single block.  Each shard then
draws its own range of every source's block order, and shuffles it locally.

Everything is expressed in DataFrame and SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paygrid.session import materialize

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 100_000
SHARD_BLOCKS = 64
# Source tables up to this many rows are sent to every task.
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add each source's ``target``: the words it should contribute.

    ``sizes`` has source and source_size.  Sources in code-point order, null
    last, weigh 3, 1, 2 and so on.  Together they get 150 % of all words; none
    gets over twice its own, and what it cannot take is shared among the others
    by weight.  That is a common level of words per weight, which is found by
    ranking the sources by the level at which each is full.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    full_first = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    most = F.col("source_size") * float(MOST_REPEATS)
    return (
        sizes.withColumn("weight", F.get(weights, (F.row_number().over(order) - 1) % len(WEIGHTS)))
        .withColumn("full_at", most / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * TOTAL_SHARE)
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum(most).over(before), F.lit(0.0)))
                    / (F.sum("weight").over(everything)
                       - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        # The first source that is not full at its level sets it for the rest.
        .withColumn("common", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select(*sizes.columns, F.least(most, F.col("common") * F.col("weight")).alias("target"))
    )


def _hypergeometric(marked: Column, total: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``marked`` among ``total`` items are in ``drawn`` of them.

    The distribution is inverted at ``chance`` (0 to 1).  Its terms follow from
    the most likely value by their ratios, over a range of 12 deviations that
    holds all but a vanishing part of it.
    """
    low = F.greatest(F.lit(0), drawn - (total - marked))
    high = F.least(marked, drawn)
    share = marked / F.greatest(total, F.lit(1))
    spread = F.sqrt(drawn * share * (1 - share)) * 12 + 12
    start = F.greatest(low, F.floor(drawn * share - spread)).cast("bigint")
    stop = F.least(high, F.ceil(drawn * share + spread)).cast("bigint")

    def ratio(k):  # of the logarithms of the terms for k and k - 1
        return F.log((marked - k + 1) * (drawn - k + 1) / (k * (total - marked - drawn + k)))

    nothing = F.struct(F.lit(0.0).alias("log"), F.lit(0.0).alias("top"),
                       F.array(F.lit(0.0)).alias("logs"))
    steps = F.when(stop > start, F.sequence(start + 1, stop)).otherwise(F.array().cast("array<bigint>"))
    terms = F.aggregate(
        steps, nothing,
        lambda a, k: F.struct(
            (a["log"] + ratio(k)).alias("log"),
            F.greatest(a["top"], a["log"] + ratio(k)).alias("top"),
            F.concat(a["logs"], F.array(a["log"] + ratio(k))).alias("logs")),
        lambda a: F.transform(a["logs"], lambda x: F.exp(x - a["top"])))
    return F.aggregate(
        F.array(terms), F.lit(0).cast("bigint"),
        lambda _, own: F.aggregate(
            own,
            F.struct((chance * F.aggregate(own, F.lit(0.0), lambda s, x: s + x)).alias("left"),
                     start.alias("k")),
            lambda a, x: F.struct((a["left"] - x).alias("left"),
                                  (a["k"] + F.when(a["left"] > x, 1).otherwise(0)).alias("k")),
            lambda a: F.least(a["k"], stop)))


def shard_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split block quotas among 2**levels shards: source, shard, first, blocks.

    ``quotas`` has source and blocks.  A tree node is one row per source; its
    sources are drawn one after the other, each from what the earlier left, so
    both halves of a node get equally many blocks (up to one).  ``first`` is
    the number of the source's blocks in earlier shards.
    """
    chance = (F.pmod(F.xxhash64("shard", F.lit("split"), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source", "blocks"))).alias("own")).select(
        F.lit(0).cast("bigint").alias("shard"), "own")
    for _ in range(levels):
        total = F.aggregate("own", F.lit(0).cast("bigint"), lambda s, x: s + x["blocks"])
        odd = F.pmod(F.xxhash64("shard", F.lit("odd"), F.lit(seed)), F.lit(2))
        begin = F.struct(
            F.col("total").alias("total"), F.col("drawn").alias("drawn"), F.col("chance").alias("chance"),
            F.array().cast("array<bigint>").alias("taken"))

        def draw(a, x):
            taken = _hypergeometric(x["blocks"], a["total"], a["drawn"], a["chance"])
            return F.aggregate(F.array(taken), a, lambda b, n: F.struct(
                (b["total"] - x["blocks"]).alias("total"), (b["drawn"] - n).alias("drawn"),
                F.pmod(b["chance"] * 7919 + 0.6180339887498949, F.lit(1.0)).alias("chance"),
                F.concat(b["taken"], F.array(n)).alias("taken")))

        halves = (
            nodes.withColumn("total", total).withColumn("chance", chance)
            .withColumn("drawn", F.floor((F.col("total") + odd) / 2).cast("bigint"))
            .withColumn("left", F.aggregate("own", begin, draw, lambda a: a["taken"])))
        left = F.zip_with("own", "left", lambda x, n: F.struct(x["source"].alias("source"), n.alias("blocks")))
        right = F.zip_with("own", "left", lambda x, n: F.struct(
            x["source"].alias("source"), (x["blocks"] - n).alias("blocks")))
        nodes = halves.select("shard", F.posexplode(F.array(left, right)).alias("side", "own")).select(
            (F.col("shard") * 2 + F.col("side")).alias("shard"), "own")
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return nodes.select("shard", F.inline("own")).select(
        "source", "shard", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)).alias("first"), "blocks")


def _last_block(sizes: Column, wanted: Column) -> Column:
    """How many documents of each size to take for about ``wanted`` words.

    ``sizes`` lists (size, n), largest first.  Documents are taken while they
    fit; one more of the smallest left over is taken if that comes closer.
    """
    taken = F.aggregate(
        sizes,
        F.struct(wanted.cast("double").alias("left"), F.lit(None).cast("bigint").alias("spare"),
                 F.array().cast("array<struct<size:bigint,n:bigint>>").alias("taken")),
        lambda a, x: F.struct(
            (a["left"] - x["size"] * F.least(x["n"], F.floor(a["left"] / x["size"]))).alias("left"),
            F.when(F.floor(a["left"] / x["size"]) < x["n"], x["size"]).otherwise(a["spare"]).alias("spare"),
            F.concat(a["taken"], F.array(F.struct(
                x["size"].alias("size"),
                F.least(x["n"], F.floor(a["left"] / x["size"])).cast("bigint").alias("n")))).alias("taken")),
        lambda a: F.transform(a["taken"], lambda t: F.struct(
            t["size"].alias("size"),
            (t["n"] + F.when((t["size"] == a["spare"]) & (a["spare"] < 2 * a["left"]), 1).otherwise(0))
            .alias("n"))))
    return F.map_from_entries(taken)


def mix(docs: DataFrame, seed: int = 11, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Draw the documents of a mix.

    ``docs`` needs source and size (words); all columns are carried along in
    ``row``, so their names cannot clash.  Returns one row per input row: row,
    size, source_size, target, and ``copies``, an array with the shard of each
    time the document is drawn (empty if it is not).  Documents without words
    are never drawn, and none is drawn more than twice.  A source's draws add
    up to its target but for less than the smallest document left over in the
    last block it draws from, so smaller blocks mean coarser totals.
    Reruns agree, as all random numbers are hashes of the rows.
    """
    mark = F.xxhash64(F.lit(seed), *docs.columns)
    facts = materialize(docs.select("source", "size", mark.alias("mark")))
    found = facts.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(found)
    # Passes over a whole source, and the words of one more pass.
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = materialize(
        targets.withColumn("blocks", F.ceil((F.col("source_size") + F.col("n")) / block_words))
        .withColumn("passes", passes)
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumnRenamed("source", "name"))
    few = sources.count() <= BROADCAST_SOURCES
    same_source = F.col("source").eqNullSafe(F.col("name"))

    def placed(rows):
        return rows.join(F.broadcast(sources) if few else sources, same_source).drop("name").withColumn(
            "block", F.pmod(F.col("mark"), F.col("blocks")))

    # Words of each block in the order of the source's blocks; the last one
    # that the rest of the mix reaches into is drawn in part.
    by_size = placed(facts).where("size > 0").groupBy("source", "block", "size", "blocks", "passes", "rest").agg(
        F.count("*").alias("n"))
    in_order = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = materialize(
        by_size.groupBy("source", "block", "blocks", "passes", "rest").agg(
            F.sum(F.col("size") * F.col("n")).alias("words"),
            F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes"))
        .withColumn("wanted", F.col("rest") - F.coalesce(F.sum("words").over(in_order), F.lit(0)))
        .withColumn("part", F.when(
            (F.col("wanted") > 0) & (F.col("wanted") < F.col("words")), _last_block(F.col("sizes"), F.col("wanted"))))
        .withColumn("extra", F.when(F.col("wanted") > 0, 1).otherwise(0))
        .withColumn("turn", F.row_number().over(Window.partitionBy("source").orderBy("block")) - 1)
        .drop("sizes", "blocks"))
    quotas = materialize(blocks.groupBy("source").agg(
        F.sum(F.col("passes") + F.col("extra")).cast("bigint").alias("blocks"), F.count("*").alias("own")))
    drawn = quotas.agg(F.sum("blocks")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(drawn, 1) / SHARD_BLOCKS)))
    shards = shard_quotas(quotas.select("source", "blocks"), levels, seed).where("blocks > 0").select(
        "source", "shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("blocks") - 1)).alias("draw"))
    # The n-th draw of a source is block n of its first pass, and so on.
    shards = shards.join(quotas.select(F.col("source").alias("name"), "own"), same_source).select(
        "name", F.pmod("draw", "own").alias("turn"), F.floor(F.col("draw") / F.col("own")).alias("pass"), "shard")
    copies = shards.groupBy("name", "turn").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pass", "shard"))), lambda x: x["shard"]).alias("shards"))
    drawn_blocks = blocks.join(copies, same_source & (blocks["turn"] == copies["turn"]), "left").select(
        F.col("source").alias("name"), F.col("block").alias("number"), "part",
        F.col("passes").alias("whole"), F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards"))

    alike = Window.partitionBy("source", "block", "size").orderBy("mark")
    in_part = F.coalesce(F.element_at("part", F.col("size")), F.lit(0)) >= F.row_number().over(alike)
    return (
        placed(docs.select("source", "size", mark.alias("mark"), F.struct(*docs.columns).alias("row")))
        .join(drawn_blocks, same_source & (F.col("block") == F.col("number")), "left")
        .withColumn("copies", F.when(F.coalesce("size", F.lit(0)) <= 0, F.array().cast("array<bigint>"))
                    .when(F.col("part").isNull() | in_part, F.col("shards"))
                    .otherwise(F.slice("shards", F.lit(1), F.col("whole").cast("int"))))
        .select("row", "size", "source_size", "target", "copies")
    )


def shuffled(mixed: DataFrame, seed: int = 11) -> DataFrame:
    """The drawn rows themselves, shard by shard, in a random order within each."""
    drawn = mixed.select("row", F.posexplode("copies").alias("copy", "shard"))
    return (
        drawn.withColumn("place", F.xxhash64(F.lit(seed), "row", "copy"))
        .repartition("shard").sortWithinPartitions("shard", "place").select("row.*"))
