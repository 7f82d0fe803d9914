"""Iterative graph steps as DataFrame rounds: root finding in forests and connected components.

Each round is a few joins and aggregations; the state is checkpointed into the session's
shared checkpoint folder after every round so that lineage (and recovery after a lost
executor) stays one round deep. Rounds repeat until nothing changes, however long the chains
are; only counts and checksums come back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.session import shared_dir

def _cut(df: DataFrame) -> DataFrame:
    """Materialise one round as a reliable checkpoint in the session's shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def find_roots(nodes: DataFrame) -> DataFrame:
    """Root and depth of every node of a parent forest, by pointer jumping.

    ``nodes`` has one row per ``node`` with a nullable ``parent`` that is either NULL or another
    node. Each round doubles the distance every unfinished pointer covers, so a chain of length
    L needs about log2(L) rounds. Nodes on, or leading into, a cycle never reach a root and get
    NULL ``root`` and ``depth``. Returns ``node, root, depth``.
    """
    roots = nodes.where(F.col("parent").isNull()).select(F.col("node").alias("ptr"), F.lit(True).alias("root_ptr"))
    state = nodes.select(
        "node", F.coalesce("parent", "node").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("d"),
    ).join(roots, "ptr", "left").select(
        "node", "ptr", "d", F.coalesce("root_ptr", F.lit(False)).alias("done"))
    state = _cut(state)
    active = state.where(~F.col("done")).count()
    while active:
        hop = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("p2"), F.col("d").alias("d2"),
                           F.col("done").alias("done2"))
        moved = state.where(~F.col("done")).join(hop, "ptr").select(
            "node", F.col("p2").alias("ptr"), (F.col("d") + F.col("d2")).alias("d"), F.col("done2").alias("done"))
        state = _cut(state.where(F.col("done")).unionByName(moved))
        still = state.where(~F.col("done")).count()
        if still == active:
            break
        active = still
    return state.select(
        "node", F.when(F.col("done"), F.col("ptr")).alias("root"), F.when(F.col("done"), F.col("d")).alias("depth"))


def _checksum(edges: DataFrame) -> tuple:
    """Row count and order-free hash of an edge table, to tell whether a round changed it."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Edges run from high to low."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph with edges ``a, b`` between orderable nodes.

    Alternates large-star and small-star rounds, which shorten every path by a constant factor
    and keep at most as many edges as before, until every node points straight at the smallest
    node of its component. Self-links and repeated edges are allowed; NULL ends are ignored.
    Returns ``node, component`` for every node with an edge to another node.
    """
    edges = _cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _checksum(edges)
    while now != before:
        edges = _cut(_small_star(_large_star(edges)))
        before, now = now, _checksum(edges)
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def bipartite_components(edges: DataFrame) -> DataFrame:
    """Connected components of a graph given as ``(left, right)`` edges between two node kinds.

    ``left`` nodes are orderable (numbers); each left node's component label is the smallest
    left node it is connected to. Every right node is replaced with links from its left nodes to
    the smallest of them. Returns ``left, label`` for every left node.
    """
    edges = _cut(edges.select("left", "right").where("left IS NOT NULL AND right IS NOT NULL").distinct())
    lowest = edges.groupBy("right").agg(F.min("left").alias("b"))
    links = edges.join(lowest, "right").select(F.col("left").alias("a"), "b")
    found = connected_components(links).select(F.col("node").alias("left"), "component")
    return edges.select("left").distinct().join(found, "left", "left").select(
        "left", F.coalesce("component", "left").alias("label"))
