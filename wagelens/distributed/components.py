"""Connected components by randomised contraction.

In each iteration, every node merges into the node with the lowest hash among itself and its
neighbours. This removes a constant fraction of the nodes regardless of graph topology, so even a
long chain needs only O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.joins import lookup_join
from wagelens.distributed.lineage import materialize_as_table
from wagelens.distributed.workers import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_LOCAL_EDGES = 200_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Assign each ``node`` of the bigint edges ``(a, b)`` a ``component``, identified by a member's ID.

    The graph is contracted until at most ``max_local_edges`` edges remain. A single task then runs
    union-find on those edges, which avoids the last dozen iterations over a nearly empty graph.
    """
    edges = materialize_as_table(_normalize_edges(edges))
    merge_history = []
    while not merge_history or edges.count() > max_local_edges:
        targets = materialize_as_table(_choose_merge_targets(edges, len(merge_history)))
        contracted = _relabel_nodes(_relabel_nodes(edges, "a", targets), "b", targets)
        edges = materialize_as_table(_normalize_edges(contracted))
        merge_history.append(targets)
    components = edges.coalesce(1).mapInArrow(
        _run_union_find, "node bigint, component bigint"
    )
    for targets in reversed(merge_history):
        components = _relabel_nodes(targets, "component", components)
    return components.select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    min_endpoint = f"least((xxhash64({seed}, a) AS hash, a AS id), (xxhash64({seed}, b) AS hash, b AS id))"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _relabel_nodes(rows: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """Replace each node ID in ``column`` with its ``component`` from ``targets``; keep unmatched IDs."""
    joined = lookup_join(
        rows, targets.selectExpr(f"node AS {column}", "component AS _target"), [column]
    )
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")


def _run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )
