"""Distributed connected components for graphs too large for a single task."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadledger.functions.sql import alias_columns
from roadledger.llm.common.arrays import to_numpy
from roadledger.llm.common.tables import stored
from roadledger.operators.joins import lookup_join
from roadledger.operators.sampling import splitmix64_mix

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in ``edges`` (``node``, ``other``) with ``component_id``, its smallest reachable node.

    In each round, every task contracts its edges to one root per local component. A node that appears in several
    tasks connects their roots, and those edges form the next round's smaller graph. A task emits each node once
    regardless of its degree, so high-degree nodes cause no skew. Roots are chosen in a new random order each round,
    which shrinks even long chains by a constant factor.
    """
    edges = stored(edges.select("node", "other"))
    labels_by_round = []
    while edge_count := edges.count():
        contract = partial(
            _contract_edges, round_no=len(labels_by_round), most_links=links_per_task
        )
        partitioned_edges = edges.coalesce(math.ceil(edge_count / links_per_task))
        roots = partitioned_edges.mapInArrow(
            contract, "node long, root long, draw long"
        )
        window = "OVER (PARTITION BY node ORDER BY draw)"
        ranked_roots = stored(
            roots.selectExpr(
                "node",
                "root",
                f"first(root) {window} AS label",
                f"row_number() {window} AS turn",
            )
        )
        labels_by_round.append(ranked_roots.filter("turn = 1").select("node", "label"))
        edges = ranked_roots.filter("root != label").selectExpr(
            "root AS node", "label AS other"
        )

    labels = (
        labels_by_round.pop()
        if labels_by_round
        else edges.selectExpr("node", "other AS label")
    )
    for round_labels in reversed(labels_by_round):
        joined = lookup_join(
            round_labels,
            labels.selectExpr("node AS label", "label AS later"),
            "label",
            spread_by="node",
        )
        labels = stored(joined.selectExpr("node", "coalesce(later, label) AS label"))
    component_ids = labels.groupBy("label").agg(
        *alias_columns(component_id="min(node)")
    )
    return lookup_join(
        labels, component_ids, "label", "inner", spread_by="node"
    ).select("node", "component_id")


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node reachable over undirected ``src``-``dst`` edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def update_tile_roots(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> None:
    """Update ``roots`` in place from the ``adjacency`` matrix between a tile's ``left`` and ``right`` rows.

    One edge from each row to its root gives the same connectivity as the full set of pairs.
    """
    start = min(left[0], right[0])
    end = max(left[-1], right[-1]) + 1
    src, dst = adjacency.nonzero()
    roots[start:end] = start + find_local_roots(
        end - start, left[src] - start, right[dst] - start
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], round_no: int, most_links: int
) -> Iterator[pa.RecordBatch]:
    for edges in _coalesce_batches(batches, most_links):
        endpoints = np.concatenate([to_numpy(edges["node"]), to_numpy(edges["other"])])
        priorities, first_indices, local_ids = np.unique(
            splitmix64_mix(splitmix64_mix(endpoints) + round_no),
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        roots = find_local_roots(len(priorities), *np.split(local_ids, 2))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "draw": priorities[roots]}
        )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
