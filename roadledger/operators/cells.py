"""Summarise arbitrarily large groups of points as a few cells (micro-clusters) each, to estimate mean distances.

A cell stores the total ``weight`` of its points, their centroid as ``features``, and their mean squared distance from
the centroid as ``spread``. Cells are mergeable, so a large group is processed shard by shard.
"""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadledger.functions.sql import commas
from roadledger.operators.vectors import as_matrix, squared_distances
from roadledger.sources.scratch import materialize

CELLS_PER_GROUP = 128
SHARD_ROWS = 65_536


def summarise(
    points: DataFrame, key: Sequence[str], group_columns: Sequence[str]
) -> DataFrame:
    """Aggregate each group into at most ``CELLS_PER_GROUP`` cells. Every point belongs to exactly one cell."""

    def merge_cells(shard: pa.Table) -> pa.Table:
        table = shard.drop_columns("shard")
        if table.num_rows <= CELLS_PER_GROUP:
            return table
        table = table.sort_by("draw")
        means = as_matrix(table)
        weights = np.asarray(table["weight"])
        spreads = np.asarray(table["spread"])
        cells = _bisect(means, weights)
        merged_stats = zip(
            *(
                _merge_cell_stats(means[cell], weights[cell], spreads[cell])
                for cell in cells
            ),
            strict=True,
        )
        cell_keys = table.select([*group_columns, "draw"]).take(
            [cell[0] for cell in cells]
        )
        return pa.table(
            [*cell_keys.columns, *map(pa.array, merged_stats)], names=table.column_names
        )

    cells = points.selectExpr(
        *group_columns,
        f"xxhash64({commas(key)}) AS draw",
        "features",
        "1D AS weight",
        "0D AS spread",
    )
    schema = cells.schema.toNullable()
    max_group_size = (
        points.groupBy(*group_columns)
        .count()
        .selectExpr("coalesce(max(count), 1)")
        .first()[0]
    )
    while True:
        num_shards = math.ceil(max_group_size / SHARD_ROWS)
        sharded = cells.selectExpr(
            "*", f"pmod(xxhash64(draw, {num_shards}), {num_shards}) AS shard"
        )
        cells = sharded.groupBy(*group_columns, "shard").applyInArrow(
            merge_cells, schema
        )
        if num_shards == 1:
            return materialize(cells.drop("draw"))
        max_group_size = num_shards * CELLS_PER_GROUP


def estimate_mean_distances(
    vectors: np.ndarray, means: np.ndarray, spreads: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each vector's mean distance to the points in the cells. The result is exact if all spreads are zero.

    The mean squared distance to a cell is exact. Its square root slightly overestimates the mean distance, so a
    second-order correction is applied, assuming that the points are distributed isotropically.
    """
    mean_squared = squared_distances(vectors, means) + spreads
    spread_ratio = np.divide(
        spreads, mean_squared, out=np.zeros_like(mean_squared), where=mean_squared > 0
    )
    return (
        (
            np.sqrt(mean_squared)
            * (1 - spread_ratio * (2 - spread_ratio) / (4 * means.shape[1]))
        )
        @ weights
        / weights.sum()
    )


def _bisect(means: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Partition row indices into cells by repeatedly splitting the highest-scatter cell on its principal component."""

    def build_heap_entry(
        indices: np.ndarray,
    ) -> tuple[float, int, np.ndarray, np.ndarray]:
        centred = means[indices] - np.average(
            means[indices], axis=0, weights=weights[indices]
        )
        scatter = centred.T @ (centred * weights[indices, None])
        split_mask = centred @ np.linalg.eigh(scatter).eigenvectors[:, -1] > 0
        return (
            -scatter.trace() if 0 < split_mask.sum() < len(indices) else 0,
            indices[0],
            indices,
            split_mask,
        )

    heap = [build_heap_entry(np.arange(len(means)))]
    while len(heap) < CELLS_PER_GROUP and heap[0][0] < 0:
        *_, indices, split_mask = heapq.heappop(heap)
        heapq.heappush(heap, build_heap_entry(indices[split_mask]))
        heapq.heappush(heap, build_heap_entry(indices[~split_mask]))
    return [indices for *_, indices, _ in heap]


def _merge_cell_stats(
    means: np.ndarray, weights: np.ndarray, spreads: np.ndarray
) -> tuple[np.ndarray, float, float]:
    mean = means[0] + np.average(means - means[0], axis=0, weights=weights)
    return (
        mean,
        weights.sum(),
        np.average(spreads + np.square(means - mean).sum(axis=1), weights=weights),
    )
