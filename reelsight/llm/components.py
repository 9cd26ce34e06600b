"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsight.session import checkpoint_root

# Up to this many edges, a round runs in one task and shuffles nothing: each task of a shuffle leaves files.
EDGES_A_TASK = 100_000


def in_few_tasks(edges: DataFrame, count: int) -> DataFrame:
    """Stored edges, read by as many tasks as their number is worth."""
    return edges.coalesce(1 + count // EDGES_A_TASK)


def _nearest(edges: DataFrame, few: bool) -> DataFrame:
    """Every edge (node, other) with ``least``, the smallest of the node and all its others."""
    if few:
        return edges.withColumn("least", F.least("node", F.min("other").over(Window.partitionBy("node"))))
    # A window would gather a node with very many edges in one task.
    least = edges.groupBy("node").agg(F.min("other").alias("least")) \
        .select("node", F.least("node", "least").alias("least"))
    return edges.join(least, "node")


def _edge(node: str, other: str) -> Column:
    return F.struct(F.col(node).alias("node"), F.col(other).alias("other"))


def large_star(edges: DataFrame, few: bool = False) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = edges.select(F.inline(F.array(_edge("node", "other"), _edge("other", "node"))))
    return _nearest(both, few).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()


def small_star(edges: DataFrame, few: bool = False) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them; needs node > other."""
    moved = F.array(_edge("node", "least"), _edge("other", "least"))
    return _nearest(edges, few).select(F.inline(moved)).where("node <> other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node with a link; a component is named by its smallest node.

    ``links`` holds pairs of ids in its two columns; nulls and self-links are
    ignored.  Each round is written to the shared checkpoint folder.  Only a
    count and a checksum of the edges reach the driver.
    """
    checkpoint_root(links.sparkSession)
    first, second = (F.col(f"`{name}`") for name in links.columns[:2])
    edges = links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other")) \
        .where(first.isNotNull() & second.isNotNull() & (first != second)).distinct().checkpoint()
    state = (edges.count(), None)
    while True:
        few = state[0] < EDGES_A_TASK
        edges = small_star(large_star(in_few_tasks(edges, state[0]), few), few).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == state:
            return edges.select("node", F.col("other").alias("component"))
        state = now
