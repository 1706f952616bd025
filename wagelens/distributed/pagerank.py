"""Weighted PageRank of an undirected graph.

Standard power iteration has a convergence factor of only 0.85 per step on star graphs and loosely
connected subgraphs. An undirected graph's eigenvalues are real, so momentum (the limit of Chebyshev
acceleration; Golub and Varga, 1961) improves the factor to 0.56 regardless of graph topology.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.joins import fits_broadcast, lookup_join, skew_join
from wagelens.distributed.lineage import materialize, materialize_as_table

DAMPING = 0.85
TOLERANCE = 1e-7
STEPS_PER_CHECK = 6


def pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the ``degree`` and ``rank`` of each ``node``.

    The edges ``(a, b, weight)`` must contain no duplicates or self-loops. Iteration stops when no
    rank's relative change between two convergence checks exceeds ``tolerance``.
    """
    directed_edges = materialize(edges).selectExpr(
        "stack(2, a, b, b, a) AS (node, target)", "weight"
    )
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("total")
        )
    )
    num_nodes = max(nodes.count(), 1)
    can_broadcast = fits_broadcast(nodes)
    transition_probs = lookup_join(directed_edges, nodes, ["node"], "inner").selectExpr(
        "node", "target", "weight / total AS chance"
    )
    # Zero-probability self-loops give each node access to its previous ranks without an extra join.
    transitions = materialize_as_table(
        transition_probs.union(nodes.selectExpr("node", "node", "0D"))
    )

    acceleration = 2 / (1 + math.sqrt(1 - damping**2))
    rank_expr = f"{(1 - damping) / num_nodes}D + {damping}D * sum(rank * chance)"
    update_exprs = (
        F.expr(
            f"{acceleration}D * ({rank_expr}) + {1 - acceleration}D * max(previous) FILTER (WHERE node = target)"
        ),
        F.expr("max(rank) FILTER (WHERE node = target)"),
    )

    def update_ranks(ranks: DataFrame) -> DataFrame:
        if can_broadcast:
            contributions = transitions.join(F.broadcast(ranks), "node")
        else:
            contributions = skew_join(
                transitions, materialize_as_table(ranks), ["node"], "inner"
            )
        return contributions.groupBy("target").agg(*update_exprs).toDF(*ranks.columns)

    ranks = nodes.selectExpr(
        "node", f"{1 / num_nodes}D AS rank", f"{1 / num_nodes}D AS previous"
    )
    while True:
        previous_ranks = ranks.selectExpr("node", "rank AS checked")
        for _ in range(STEPS_PER_CHECK):
            ranks = update_ranks(ranks)
        ranks = materialize_as_table(ranks)
        if (
            ranks.join(previous_ranks, "node")
            .filter(f"abs(rank - checked) > {tolerance}D * rank")
            .isEmpty()
        ):
            return nodes.join(ranks, "node").select("node", "degree", "rank")
