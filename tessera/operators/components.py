"""Connected components of a large undirected graph, as iterated DataFrame joins.

Edges are rewired until every component is a star around its smallest vertex. A round
has two steps: first every vertex hands its larger neighbours to its smallest neighbour,
then its smaller ones. Both keep components whole, and whole branches move at once, so
the number of rounds grows with the logarithm of the longest chain, in whatever order
its vertices are numbered. Rounds repeat until the edges stay the same; there is no cap.

Edges are written to the session's checkpoint folder after each round, which cuts the
lineage and lets a lost executor be recovered from the last round.

Edges from a shared attribute (tax id, card) are built as a star to the group's
smallest member rather than all pairs, so a group of n vertices gives n - 1
edges however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import storage


def star_edges(memberships: DataFrame, vertex: str, group: str) -> DataFrame:
    """Edges (src, dst) linking every vertex of a group to the group's smallest vertex."""
    m = memberships.select(F.col(vertex).alias("v"), F.col(group).alias("g")).where(
        F.col("v").isNotNull() & F.col("g").isNotNull()
    ).distinct()
    root = m.groupBy("g").agg(F.min("v").alias("r"))
    return m.join(root, "g").where(F.col("v") != F.col("r")).select(
        F.col("v").alias("src"), F.col("r").alias("dst")
    )


def _hand_over_larger(edges: DataFrame) -> DataFrame:
    """Each vertex links its larger neighbours to its smallest neighbour (or itself, if smaller)."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(smallest, "u").select(
        F.col("v").alias("u"), F.least("u", "m").alias("v")
    ).distinct()


def _hand_over_smaller(edges: DataFrame) -> DataFrame:
    """Each vertex links its smaller neighbours and itself to the smallest of them. ``u`` is above ``v`` in every edge."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    passed_on = edges.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return passed_on.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, component) where component is the smallest vertex id of its component.

    ``vertices`` has a column ``vertex``; ``edges`` has ``src`` and ``dst`` (either
    direction). Vertices named only by edges are included.
    """
    storage.checkpoint_dir(vertices.sparkSession)
    state = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint()
    seen = None
    while True:
        mark = tuple(state.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first())
        if mark == seen:
            break
        seen = mark
        state = _hand_over_smaller(_hand_over_larger(state)).checkpoint()
    every = vertices.select("vertex").unionByName(state.select(F.col("v").alias("vertex"))).distinct()
    return every.join(state, F.col("vertex") == F.col("u"), "full").select(
        F.coalesce("vertex", "u").alias("vertex"), F.coalesce("v", "vertex").alias("component")
    )


def non_empty(c: Column) -> Column:
    return F.when(c != "", c)
