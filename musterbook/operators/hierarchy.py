"""Hierarchy traversal over ``node`` to ``parent`` edges, supporting any depth and cycles.

A node whose parent is null or does not exist is a root. In each iteration, every node extends its
path with the path of the node it has reached (pointer jumping), so the number of iterations is
logarithmic in the maximum depth, and no iteration holds more than one row per node. Each iteration
is written to shared storage, so losing an executor costs at most part of one.

Most employees have no direct reports. Only internal nodes, which have children, take part in the
iterations; leaves derive their result from their parent at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.skew import BROADCAST_ROWS, look_up, skew_join
from musterbook.workspace import ScratchSpace, materialise


@dataclass(frozen=True)
class _PointerJumpJoin:
    """Self-join strategy for one iteration over a table of at most ``rows`` nodes."""

    rows: int
    broadcast_rows: int

    @property
    def per_pass(self) -> int:
        """Joins per iteration: several for cheap broadcast joins, only one for a shuffle join."""
        return 7 if self.rows <= self.broadcast_rows else 1

    def look_up(self, nodes: DataFrame, lookup_table: DataFrame, on: str) -> DataFrame:
        size_hints = {"right_rows": self.rows, "broadcast_rows": self.broadcast_rows}
        return look_up(nodes, lookup_table, on, spread_by="node", **size_hints)

    def take(self, paths: DataFrame, next_hops: DataFrame, *columns: str) -> DataFrame:
        """Left join ``paths`` to ``next_hops`` and select ``node`` and ``columns``."""
        return self.look_up(paths, next_hops, "next").selectExpr("node", *columns)


def _as_next_hop(paths: DataFrame, columns: Sequence[str]) -> DataFrame:
    return paths.selectExpr(
        "node AS next", *(f"{name} AS ahead_{name}" for name in columns)
    )


def find_roots(edges: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Return each ``node`` with its root's numeric ``label`` and the distance to it in ``steps``.

    Both are null for nodes in or below a cycle.
    """
    initial_paths = edges.selectExpr("node", "label", "0L AS steps", "parent AS next")
    parents = edges.selectExpr("parent AS node").distinct()
    paths = materialise(initial_paths.join(parents, "node", "left_semi"))
    jump_join = _PointerJumpJoin(paths.count(), broadcast_rows)

    def extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
        return jump_join.take(
            paths,
            _as_next_hop(known_paths, ["label", "steps", "next"]),
            "IF(ahead_steps IS NULL, label, ahead_label) AS label",
            "steps + coalesce(ahead_steps + 1, 0) AS steps",
            "ahead_next AS next",
        )

    completed_paths, jump_distance = [], 1
    while True:
        known_paths = reduce(DataFrame.union, completed_paths, paths)
        completed_paths.append(paths.filter("next IS NULL"))
        paths = paths.filter("next IS NOT NULL")
        for _ in range(jump_join.per_pass):
            paths = extend_paths(paths, known_paths)
        paths = materialise(paths)
        jump_distance *= jump_join.per_pass + 1
        progress = paths.selectExpr(
            "count(next)", "max(steps) FILTER (WHERE next IS NULL)"
        )
        unresolved_count, max_depth = progress.first()
        # Any path to a root beyond the jump distance contains a node resolved right at that limit.
        if unresolved_count == 0 or max_depth is None or max_depth < jump_distance - 2:
            break
    return extend_paths(
        initial_paths, reduce(DataFrame.union, completed_paths, paths)
    ).selectExpr(
        "node",
        "IF(next IS NULL, label, NULL) AS label",
        "IF(next IS NULL, steps, NULL) AS steps",
    )


def aggregate_subtrees(
    edges: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Compute subtree size (``nodes``), ``height`` and ``total`` for each node at or below a root.

    ``total`` sums the decimal ``amount`` of the edges, including the node's own.
    """
    child_totals = edges.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("nodes"), F.sum("amount").alias("total")
    )
    internal_nodes = materialise(
        edges.join(child_totals, "node").selectExpr(
            "node", "nodes", "1L AS height", "total", "parent AS next"
        )
    )
    jump_join = _PointerJumpJoin(internal_nodes.count(), broadcast_rows)
    descendant_totals = _propagate_to_ancestors(internal_nodes, jump_join)
    unrooted = descendant_totals.filter("next IS NOT NULL").selectExpr(
        "node AS parent", "true AS is_endless"
    )
    rooted = jump_join.look_up(edges, unrooted, "parent").filter("is_endless IS NULL")
    return rooted.join(descendant_totals, "node", "left").selectExpr(
        "node",
        "1 + coalesce(nodes, 0) AS nodes",
        "coalesce(height, 0) AS height",
        "amount + coalesce(total, 0) AS total",
    )


def _propagate_to_ancestors(
    subtrees: DataFrame, jump_join: _PointerJumpJoin
) -> DataFrame:
    """Roll up metrics over direct children into metrics over all descendants.

    A row covers descendants up to ``jump_distance`` levels down and points that many levels up.
    Each iteration sends its metrics to the ancestors at multiples of that distance, with map-side
    aggregation. In the result, ``next`` is non-null only for nodes in or below a cycle.
    """
    metric_columns = ["nodes", "height", "total"]
    jump_distance = 1
    scratch = ScratchSpace()
    while True:
        previous_subtrees = subtrees
        next_hops = _as_next_hop(subtrees, ["next"])
        paths = subtrees.withColumn("visited", F.array("node"))
        for _ in range(jump_join.per_pass):
            visited_expr = "array_append(visited, next) AS visited"
            paths = jump_join.take(
                paths, next_hops, *metric_columns, visited_expr, "ahead_next AS next"
            )
        subtrees = scratch.materialise(
            paths.selectExpr(
                "posexplode(visited) AS (jump, node)", *metric_columns, "next"
            )
            .filter("node IS NOT NULL")
            .groupBy("node")
            .agg(
                F.expr("sum(nodes) AS nodes"),
                F.expr(f"max(height + jump * {jump_distance}L) AS height"),
                F.expr("sum(total) AS total"),
                F.expr("max(IF(jump = 0, next, NULL)) AS next"),
                F.expr("min(jump) = 0 AS is_node"),
            )
            .filter("is_node")
            .drop("is_node")
        )
        scratch.release(previous_subtrees)
        jump_distance *= jump_join.per_pass + 1
        if subtrees.filter(f"next IS NULL AND height >= {jump_distance}").isEmpty():
            return subtrees


def find_cycles(edges: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Return each ``node`` in a cycle, with ``ring_id`` (the cycle's minimum node) and ``ring_size``.

    Each iteration keeps only the nodes that some path has reached and whose own path continues.
    Once no node is pruned, every remaining node is in a cycle. Once no path finds a smaller node
    either, each has converged on the minimum of its cycle.
    """
    paths = edges.selectExpr("node", "node AS lowest", "parent AS next")
    node_count = edges.count()
    scratch = ScratchSpace()
    while True:
        jump_join = _PointerJumpJoin(node_count, broadcast_rows)
        previous_paths = paths
        next_hops = _as_next_hop(paths, ["lowest", "next"])
        reached_nodes = paths.selectExpr("next AS node").distinct()
        paths = paths.join(reached_nodes, "node", "left_semi").withColumn(
            "before", F.col("lowest")
        )
        for _ in range(jump_join.per_pass):
            min_node_expr = "least(lowest, ahead_lowest) AS lowest"
            paths = jump_join.take(
                paths, next_hops, "before", min_node_expr, "ahead_next AS next"
            )
        paths = scratch.materialise(paths.filter("next IS NOT NULL"))
        scratch.release(previous_paths)
        remaining_count, updated_count = paths.selectExpr(
            "count(*)", "count_if(lowest < before)"
        ).first()
        if remaining_count == 0 or (
            remaining_count == node_count and updated_count == 0
        ):
            break
        node_count = remaining_count

    cycle_nodes = paths.selectExpr("node", "lowest AS ring_id")
    cycle_sizes = cycle_nodes.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return skew_join(cycle_nodes, cycle_sizes, "ring_id", spread_by="node").select(
        "node", *cycle_sizes.columns
    )
