"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidseq.sources.store import checkpoint_dir, workspace, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of an undirected graph.

    ``links`` has two long columns ``a`` and ``b``; repeated links, either
    direction and self links are fine, links with a null end are ignored.
    Returns ``node, component`` for nodes that have a link to another node; no
    links give no rows.

    Alternates two steps until no link changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself to
    its smallest one. What is left are stars around each component's smallest
    node. Each step is a grouped minimum (combined before the shuffle) and a
    join. The minima are written to the workspace in between: both sides of the
    join are then shuffled for it, and Spark can split a node with very many links.
    """
    checkpoint_dir(links.sparkSession)
    edges = _downward(links.where("a <> b")).checkpoint()
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    ).distinct()


def _stored(least: DataFrame) -> DataFrame:
    return write_table(least, workspace(least.sparkSession, "least-neighbours"))


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger end ``a`` to its smaller end ``b``."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = edges.select(F.col("b").alias("a"), F.col("a").alias("larger"))
    return _downward(larger.join(_stored(least), "a").select(F.col("larger").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = _stored(edges.groupBy("a").agg(F.min("b").alias("least")))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downward(moved.union(least.select("a", F.col("least").alias("b"))))
