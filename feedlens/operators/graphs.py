"""Iterative algorithms on undirected graphs, given as edge lists with columns ``a`` and ``b``.

Iterations use joins and partial aggregation, and never collect a node's neighbours in one place.
Lineage is truncated by checkpoints in the shared directory, which survive executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    ceil,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from feedlens.operators.rows import join_lookup
from feedlens.sources.folders import reliable_checkpoint

_STEPS_PER_CHECKPOINT = 7

# Nodes with more edges than this are salted into several buckets (``lane``) to limit join skew.
_LINKS_PER_LANE = 100_000


def _symmetrize_edges(edges: DataFrame, *keep_cols: str) -> DataFrame:
    """Expand each edge into two rows of ``node`` and ``neighbour``, one per direction."""
    directions = array(
        struct(col("a").alias("node"), col("b").alias("neighbour")),
        struct(col("b").alias("node"), col("a").alias("neighbour")),
    )
    return edges.select(inline(directions), *keep_cols)


def weighted_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Run PageRank on edges with a ``weight``, returning ``node``, ``strength`` and ``score``.

    A node's score is ``1 - damping`` plus ``damping`` times the sum of its neighbours'
    contributions. Each neighbour contributes in proportion to the edge's share of that neighbour's
    strength (total edge weight). Scores have mean 1.

    On an undirected graph this update has real eigenvalues of magnitude at most ``damping``, so
    Chebyshev acceleration applies (Golub and Varga, 1961): the error shrinks by a factor of 0.56
    per iteration rather than 0.85. Scores have converged once another unaccelerated update would
    give no relative change greater than half of ``tolerance * (1 - damping)``.
    """
    directed = _symmetrize_edges(reliable_checkpoint(edges), "weight")
    num_salts = ceil(F.count("*") / _LINKS_PER_LANE).alias("lanes")
    nodes = reliable_checkpoint(
        directed.groupBy("node").agg(F.sum("weight").alias("strength"), num_salts)
    )
    # A self-loop with a null share carries a node's own state into the aggregation that updates it.
    self_loops = nodes.select(
        "node", lit(0).alias("lane"), col("node").alias("neighbour")
    )
    normalized = join_lookup(directed, nodes, ["node"]).select(
        "node",
        pmod(F.hash("neighbour"), "lanes").alias("lane"),
        "neighbour",
        (col("weight") / col("strength")).alias("share"),
    )
    transitions = reliable_checkpoint(
        normalized.unionByName(self_loops, allowMissingColumns=True)
    )

    # Initialize from strength, since the final scores are roughly proportional to it.
    initial_score = (
        1 - damping + damping * col("strength") / nodes.agg(avg("strength")).first()[0]
    )
    state = nodes.withColumns({"score": initial_score, "before": initial_score})
    omega = 2.0
    for step in count(1):
        if step > 1:
            omega = 1 / (1 - damping**2 * omega / 4)
        state = _pagerank_step(state, transitions, damping, omega if step > 1 else 1.0)
        if step % _STEPS_PER_CHECKPOINT == 0:
            state = reliable_checkpoint(state)
            if state.filter(col("movement") > tolerance * (1 - damping) / 2).isEmpty():
                return state.select("node", "strength", col("updated").alias("score"))


def _pagerank_step(
    state: DataFrame, transitions: DataFrame, damping: float, omega: float
) -> DataFrame:
    salted_state = state.withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
    is_self_loop = col("share").isNull()
    state_cols = (
        F.max(when(is_self_loop, col(name))).alias(name)
        for name in ("strength", "lanes", "score", "before")
    )
    updated_score = 1 - damping + damping * F.sum(col("share") * col("score"))
    aggregated = (
        transitions.join(salted_state, ["node", "lane"])
        .groupBy(col("neighbour").alias("node"))
        .agg(updated_score.alias("updated"), *state_cols)
    )
    return aggregated.withColumns(
        {
            "movement": F.abs(1 - try_divide("score", "updated")),
            "score": omega * col("updated") + (1 - omega) * col("before"),
            "before": col("score"),
        }
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the smallest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every node points
    to its root. The number of iterations is logarithmic in the path length.
    """
    edges = input_edges.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    while True:
        edges = reliable_checkpoint(_small_star(_large_star(edges)))
        if _is_forest_of_stars(edges):
            endpoints = explode(array("a", "b")).alias("node")
            return edges.select(endpoints, col("b").alias("component")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    has_smaller = bool_or(col("neighbour") < col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_smaller & (F.count("*") > 1)).alias("inner"))
    )
    return nodes.filter(col("inner")).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood minimum. Edges have ``a > b``."""
    min_node = F.min(least("node", "neighbour")).alias("least")
    min_nodes = _symmetrize_edges(edges).groupBy(col("node").alias("b")).agg(min_node)
    return (
        join_lookup(edges, min_nodes, ["b"])
        .select("a", col("least").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum. Edges have ``a > b``."""
    min_nodes = edges.groupBy("a").agg(F.min("b").alias("least"))
    child = when(col("b") == col("least"), col("a")).otherwise(col("b"))
    joined = join_lookup(edges, min_nodes, ["a"])
    return joined.select(child.alias("a"), col("least").alias("b")).distinct()
