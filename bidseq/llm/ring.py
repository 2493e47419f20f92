"""Dealing documents to shards on a consistent-hash ring with bounded loads.

Documents and several virtual nodes per shard are hashed onto a ring. A
document belongs to the next virtual node clockwise; where that node's shard is
full, it goes on clockwise to the next shard that has room. A shard holds the
mean number of documents, rounded up for the first of them, so counts are at
most one apart, and only what overflows moves from where plain hashing puts it.

The ring is cut into a fixed number of cells. How much of each cell goes to
which shard is worked out on the cells' counts, which stay as small for any
number of documents; documents then look up their share by their rank within
their cell. All of it is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidseq.sources.store import checkpoint_dir

SHARDS = 8
CELLS = 1 << 14
VIRTUAL_NODES = 64


def clockwise_shards(spark: SparkSession, shards: int, cells: int = CELLS, nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``cell, tries``: the shards in the order in which a walk clockwise from the cell meets them."""
    points = spark.range(shards * nodes).select(
        F.floor(F.col("id") / nodes).cast("int").alias("shard"),
        F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(cells)).cast("int").alias("point"),
    )
    spots = points.groupBy("shard").agg(F.array_sort(F.collect_set("point")).alias("points"))
    after = F.filter("points", lambda p: p >= F.col("cell"))
    ahead = F.when(F.size(after) > 0, F.element_at(after, 1)).otherwise(F.element_at("points", 1) + cells)
    # One row per cell and shard: each shard lists all cells.
    steps = spots.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))).withColumn("ahead", ahead)
    order = F.array_sort(F.collect_list(F.struct("ahead", F.xxhash64("cell", "shard").alias("tie"), "shard")))
    return steps.groupBy("cell").agg(F.transform(order, lambda s: s["shard"]).alias("tries"))


def cell_shares(counts: DataFrame, shards: int, cells: int = CELLS, nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``cell, shares``: the ranks of each cell that each shard takes, from ``counts(cell, rows)``.

    A share has ``first`` and ``last`` rank, ``shard``, and ``slot``, the place
    of its first document in the shard. In the n-th round every cell offers what
    it has left to the n-th shard clockwise; the shard takes it in ring order
    while it has room. Shards have room for all rows together, so after as many
    rounds as there are shards nothing is left.
    """
    spark = counts.sparkSession
    total = counts.agg(F.sum("rows")).first()[0] or 0
    free = {s: total // shards + (s < total % shards) for s in range(shards)}
    used = dict.fromkeys(range(shards), 0)
    left = counts.join(clockwise_shards(spark, shards, cells, nodes), "cell").withColumn("first", F.lit(0).cast("long"))
    taken = []
    for turn in range(shards):
        room = F.create_map(*(F.lit(x) for s in free for x in (s, free[s])))
        begun = F.create_map(*(F.lit(x) for s in used for x in (s, used[s])))
        before = F.coalesce(
            F.sum("rows").over(Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )
        offered = (
            left.withColumn("shard", F.col("tries")[turn])
            .withColumn("before", before)
            .withColumn("takes", F.greatest(F.lit(0), F.least("rows", room[F.col("shard")] - F.col("before"))))
            .withColumn("slot", begun[F.col("shard")] + F.col("before"))
            .checkpoint()
        )
        taken.append(
            offered.where("takes > 0").select(
                "cell", F.struct("first", (F.col("first") + F.col("takes") - 1).alias("last"), "shard", "slot").alias("share")
            )
        )
        for row in offered.groupBy("shard").agg(F.sum("takes").alias("takes")).collect():  # a row per shard
            free[row.shard] -= row.takes
            used[row.shard] += row.takes
        if sum(used.values()) == total:
            break
        left = offered.where("takes < rows").select(
            "cell", (F.col("rows") - F.col("takes")).alias("rows"), "tries", (F.col("first") + F.col("takes")).alias("first")
        )
    return reduce(DataFrame.union, taken).groupBy("cell").agg(F.collect_list("share").alias("shares"))


def deal_to_shards(docs: DataFrame, shards: int = SHARDS, cells: int = CELLS, nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row of ``docs(doc_id, text)``.

    ``size`` is the text's UTF-8 bytes plus one, 1 for a null text, whose
    checksum is that of an empty one. Slots number a shard's documents without
    gaps from 0. Null ids share one place on the ring, repeated rows are dealt
    one by one, other columns are ignored, no rows give no rows.
    """
    checkpoint_dir(docs.sparkSession)
    place = F.xxhash64(F.col("doc_id").cast("long"))
    cell = F.pmod(place, F.lit(cells)).cast("int").alias("cell")
    shares = cell_shares(docs.select(cell).groupBy("cell").agg(F.count(F.lit(1)).alias("rows")), shards, cells, nodes)
    text = F.coalesce("text", F.lit("")).cast("binary")
    placed = docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), cell
    )
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")).cast("long") - 1
    ranked = placed.withColumn("rank", rank)
    share = F.filter("shares", lambda s: (s["first"] <= F.col("rank")) & (F.col("rank") <= s["last"]))[0]
    # There are at most `cells` rows of shares.
    return ranked.join(F.broadcast(shares), "cell").withColumn("share", share).select(
        "doc_id", "size", "text_crc32", F.col("share.shard").alias("shard"), (F.col("share.slot") + F.col("rank") - F.col("share.first")).alias("slot")
    )
