"""Connected components and shortest distances in an undirected graph with string edge columns `a` and `b`.

Every shuffle is an aggregation or a salted join, so even a node with a third of all edges does not skew
a task. Each iteration is materialised to shared scratch storage, so losing an executor requires
recomputing at most one iteration.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.operators import kernels
from termwise.operators.joins import join_dimension
from termwise.operators.rows import union_by_name
from termwise.operators.sizing import estimate_input_bytes
from termwise.sources.scratch import materialize

# Roughly 250,000 materialised edges.
BYTES_PER_TASK = 4 << 20


def connected_components(
    edges: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`, the id of one member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes get random ranks, and each merges
    into the lowest-ranked node it is found to be connected to. Each iteration shrinks the graph by at
    least a constant factor, so the number of iterations is logarithmic even for long chains.
    """
    edges = materialize(edges.where("a != b").distinct(), "edges")
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        rank_exprs = (
            f"xxhash64({endpoint}, {len(mappings)}) AS {endpoint}_rank"
            for endpoint in "ab"
        )
        representatives = (
            edges.coalesce(_estimate_task_count(edges, bytes_per_task))
            .selectExpr("a", "b", *rank_exprs)
            .mapInArrow(
                kernels.local_leaders, "node string, rank bigint, leader string"
            )
            .groupBy("node")
            .agg(F.expr("min(struct(rank, leader)).leader AS component"))
        )
        mappings.append(materialize(representatives, "merges"))
        for endpoint in "ab":
            edges = _relabel_nodes(edges, endpoint, mappings[-1])
        remaining_edges = edges.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(remaining_edges.distinct(), "edges")

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(
            _relabel_nodes(mapping, "component", components), "components"
        )
    return components


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources`, with its nearest `source` and the `distance` in hops.

    `sources` has a `node` column, and ties go to the smallest source id. Uses breadth-first search: the
    edges are materialised once, and each iteration joins them to the current frontier and writes only
    the newly visited nodes.
    """
    bidirectional_edges = edges.where("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)"
    )
    adjacency = materialize(bidirectional_edges.distinct(), "arcs")
    frontiers = [
        materialize(
            sources.distinct().selectExpr("node", "0L AS distance", "node AS source"),
            "frontier",
        )
    ]
    while not frontiers[-1].isEmpty():
        frontier_edges = join_dimension(adjacency, frontiers[-1], ["node"])
        candidates = frontier_edges.selectExpr(
            "neighbour AS node", "distance + 1 AS distance", "source"
        )
        # Any previously visited neighbour of the frontier must be in one of the last two frontiers.
        nearest = (
            union_by_name([candidates, *frontiers[-2:]])
            .groupBy("node")
            .agg(F.expr("min(struct(distance, source)) AS best"))
        )
        frontiers.append(
            materialize(
                nearest.select("node", "best.*").where(f"distance = {len(frontiers)}"),
                "frontier",
            )
        )
    return union_by_name(frontiers)


def _estimate_task_count(materialized: DataFrame, bytes_per_task: int) -> int:
    return max(1, ceil(estimate_input_bytes(materialized) / bytes_per_task))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node id in `column` with its component from `mapping`. Unmapped nodes are unchanged."""
    joined = join_dimension(
        df,
        mapping.selectExpr(f"node AS {column}", "component AS _merged"),
        [column],
        "left",
    )
    return joined.withColumn(column, F.coalesce("_merged", column)).select(*df.columns)
