"""Reachability in a directed graph, using breadth-first search to any depth."""

from pyspark.sql import DataFrame

from roadledger.functions.sql import alias_columns
from roadledger.operators.frames import union_all
from roadledger.operators.joins import is_broadcastable, lookup_join, prefilter_by_keys
from roadledger.sources.scratch import materialize

# When the edges are broadcastable, job startup costs more than a join, so each job runs several joins.
JOINS_PER_JOB_ON_SMALL_GRAPHS = 4

# Use path doubling beyond depth LONG_PATH, provided it processes at most MOST_JUMPS rows.
LONG_PATH = 16
MOST_JUMPS = 5_000_000

# Compact the partial results once there are this many, to keep the query plan small at any graph depth.
MOST_PIECES = 16

# Target number of outgoing edges per salt bucket of a hub (a node with a high out-degree).
LANE_ARCS = 256


class PartitionedEdges:
    """Materialized edges, salted so that traversing a hub is distributed across many tasks."""

    def __init__(self, edges: DataFrame):
        """Detect and salt the hubs of ``edges`` (``node`` to ``next``) once, for reuse across traversals."""
        self.arcs = edges
        self._hubs = None if is_broadcastable(edges) else _hubs(edges)
        if self._hubs is not None:
            with_bucket_counts = lookup_join(
                edges, self._hubs, "node", spread_by="next"
            )
            self._laned = materialize(
                with_bucket_counts.selectExpr(
                    *edges.columns, "nvl(pmod(xxhash64(next), lanes), 0) AS lane"
                )
            )

    def follow(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Join each row to the outgoing edges of its ``node``, replicating rows at a hub to all its salt buckets."""
        if self._hubs is None:
            return lookup_join(rows, self.arcs, "node", "inner", spread_by=spread_by)
        replicated = lookup_join(
            rows, self._hubs, "node", spread_by=spread_by
        ).selectExpr(*rows.columns, "explode(sequence(0L, nvl(lanes, 1) - 1)) AS lane")
        salted_edges = self._laned.hint("merge")
        return lookup_join(
            materialize(replicated),
            salted_edges,
            ["node", "lane"],
            "inner",
            spread_by=spread_by,
        ).drop("lane")


def find_reachable_nodes(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``root``, with the minimum number of ``hops``.

    Runs a breadth-first search from all roots at once. Only newly visited nodes are expanded, so cycles and duplicate
    edges add no work. Path doubling traverses long chains in a logarithmic number of jobs.

    Args:
        starts: Pairs of a ``root`` and a ``node`` one hop away from it.
        edges: Directed edges from ``node`` to ``next``.
    """
    paths = PartitionedEdges(
        materialize(
            edges.select("node", "next").distinct().selectExpr("*", "1 AS length")
        )
    )
    frontier = materialize(
        starts.select("root", "node").distinct().selectExpr("*", "1 AS hops")
    )
    visited_dfs = [frontier]
    depth = 1
    step_size = 1
    can_double = True
    while not frontier.isEmpty():
        if (
            depth > LONG_PATH
            and can_double
            and (
                can_double := _estimate_doubling_rows(paths.arcs, step_size)
                <= MOST_JUMPS
            )
        ):
            paths = _double_paths(paths, step_size)
            step_size = 2 * step_size
        candidates = [prefilter_by_keys(union_all(visited_dfs), frontier, ["root"])]
        previous_depth = depth
        for _ in range(
            JOINS_PER_JOB_ON_SMALL_GRAPHS if is_broadcastable(paths.arcs) else 1
        ):
            reached = paths.follow(frontier, spread_by="root")
            reached = reached.groupBy("root", "next").agg(
                *alias_columns(hops=f"{depth} + min(length)")
            )
            candidates.append(reached.withColumnRenamed("next", "node"))
            depth += step_size
            frontier = candidates[-1].filter(f"hops = {depth}")
        min_hops = (
            union_all(candidates)
            .groupBy("root", "node")
            .agg(*alias_columns(hops="min(hops)"))
        )
        visited_dfs.append(materialize(min_hops.filter(f"hops > {previous_depth}")))
        frontier = visited_dfs[-1].filter(f"hops = {depth}")
        if len(visited_dfs) == MOST_PIECES:
            visited_dfs = [materialize(union_all(visited_dfs))]
    return union_all(visited_dfs)


def _hubs(edges: DataFrame) -> DataFrame | None:
    """Return each ``node`` that needs multiple salt buckets, with the count in ``lanes``, or None if there are none."""
    bucket_counts = edges.groupBy("node").agg(
        *alias_columns(lanes=f"ceil(count(*) / {LANE_ARCS})")
    )
    hubs = materialize(bucket_counts.filter("lanes > 1"))
    return None if hubs.isEmpty() else hubs


def _double_paths(paths: PartitionedEdges, max_length: int) -> PartitionedEdges:
    """Extend all shortest paths of up to ``max_length`` edges to all those of up to twice that length."""
    longest_paths = paths.arcs.filter(f"length = {max_length}").selectExpr(
        "node AS origin", "next AS node"
    )
    extended = paths.follow(longest_paths, spread_by="origin")
    all_paths = paths.arcs.unionByName(
        extended.selectExpr(
            "origin AS node", "next", f"{max_length} + length AS length"
        )
    )
    return PartitionedEdges(
        materialize(
            all_paths.groupBy("node", "next").agg(*alias_columns(length="min(length)"))
        )
    )


def _estimate_doubling_rows(paths: DataFrame, max_length: int) -> float:
    """Estimate the rows ``_double_paths`` would process from node degrees. The cost is quadratic in a hub's degree."""
    incoming = paths.filter(f"length = {max_length}").selectExpr(
        "next AS node", "1 AS inward"
    )
    endpoints = union_all([incoming, paths.selectExpr("node", "1 AS outward")])
    paths_per_node = endpoints.groupBy("node").agg(
        *alias_columns(paths="(1D + count(inward)) * count(outward)")
    )
    return paths_per_node.selectExpr("sum(paths)").first()[0]
