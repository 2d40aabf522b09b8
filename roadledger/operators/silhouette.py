"""Silhouette scores (how well each point fits its ``segment``) using plain Euclidean distance, which MLlib lacks.

Input DataFrames have key columns, a ``segment`` and a ``features`` array, and should already be materialized.
The optional ``group_cols`` identify separate segmentations, each of which is scored independently.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadledger.functions.sql import commas, alias_columns, sum_columns
from roadledger.operators.cells import estimate_mean_distances, summarise
from roadledger.operators.distances import (
    POINTS_PER_BLOCK,
    BlockedPoints,
    compute_num_blocks,
    map_block_pairs,
    batch_vectors,
)
from roadledger.operators.joins import lookup_join
from roadledger.operators.vectors import as_matrix, squared_distances
from roadledger.sources.scratch import materialize

# The estimate compares each point with few of a block's cells, so blocks can be larger than for the exact score.
ESTIMATE_BLOCK_SIZE = 16_384

# Maximum number of nearest-segment candidates to evaluate cell by cell, per point and block.
MAX_CANDIDATE_SEGMENTS = 8

_SILHOUETTE_EXPR = "coalesce(try_divide(other_distance - own_distance, greatest(own_distance, other_distance)), 0D)"


def compute_silhouettes(
    points: DataFrame,
    key_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Compute the exact ``silhouette`` of every point. All pairs are compared, so the cost is quadratic.

    ``own_distance`` is the mean distance to the rest of the segment and ``other_distance`` is the minimum mean distance
    to another segment. The silhouette is 0 where either is undefined or both are 0.
    """
    id_cols = list(dict.fromkeys([*group_cols, *key_cols, "segment"]))

    def sum_distances(left: pa.Table, right: pa.Table) -> pa.Table:
        """Sum each point's distances to its own segment, the block's nearest other complete segment, and any partial ones."""
        right, offsets, own_segment_idx = _index_by_segment(left, right)
        vectors = as_matrix(right)
        counts = np.diff(offsets, append=right.num_rows)
        is_complete = counts == np.asarray(right["members"])[offsets]
        batch_results = []
        for batch_idx in batch_vectors(np.arange(left.num_rows)):
            totals = np.add.reduceat(
                np.sqrt(squared_distances(as_matrix(left.take(batch_idx)), vectors)),
                offsets,
                axis=1,
            )
            is_needed = ~is_complete | (
                own_segment_idx[batch_idx, None] == np.arange(len(offsets))
            )
            is_needed[
                np.arange(len(batch_idx)),
                np.where(is_needed, np.inf, totals / counts).argmin(axis=1),
            ] = True
            row_idx, segment_idx = is_needed.nonzero()
            batch_results.append((batch_idx[row_idx], segment_idx, totals[is_needed]))
        row_idx, segment_idx, distance_sums = map(
            np.concatenate, zip(*batch_results, strict=True)
        )
        result = (
            left.select(id_cols)
            .take(row_idx)
            .append_column("other", right["other"].take(offsets[segment_idx]))
        )
        return result.append_column("total", [distance_sums]).append_column(
            "partners", [counts[segment_idx]]
        )

    segment_sizes = materialize(
        points.groupBy(*group_cols, "segment").agg(*alias_columns(members="count(*)"))
    )
    max_points = (
        segment_sizes.groupBy(*group_cols)
        .agg(*sum_columns(["members"]))
        .selectExpr("max(members)")
        .first()[0]
    )
    num_blocks = compute_num_blocks(max_points or 0, block)
    key_hash_expr = f"xxhash64({commas(key_cols)})"
    points_with_size = lookup_join(
        points,
        segment_sizes,
        [*group_cols, "segment"],
        "inner",
        spread_by=commas(key_cols),
    )
    # Assign each segment to consecutive blocks, so that few of a block's segments span multiple blocks.
    segment_block_expr = f"hash(other) + pmod({key_hash_expr}, ceil(members / {block}))"
    right_blocks = BlockedPoints(
        points_with_size.selectExpr(
            *group_cols, *key_cols, "segment AS other", "members", "features"
        ),
        segment_block_expr,
        num_blocks,
    )
    schema = points.selectExpr(
        *id_cols, "segment AS other", "0D AS total", "0L AS partners"
    ).schema.toNullable()
    left_blocks = BlockedPoints(
        points.select(*id_cols, "features"), key_hash_expr, num_blocks
    )
    partial_sums = map_block_pairs(
        left_blocks, right_blocks, sum_distances, schema.toDDL(), group_cols
    )

    segment_totals = (
        partial_sums.repartition(*key_cols)
        .groupBy(*id_cols, "other")
        .agg(*sum_columns(["total", "partners"]))
    )
    distance_aggs = alias_columns(
        own_distance="max(try_divide(total, partners - 1)) FILTER (WHERE other = segment)",
        other_distance="min(total / partners) FILTER (WHERE other <> segment)",
    )
    return (
        segment_totals.groupBy(*id_cols)
        .agg(*distance_aggs)
        .selectExpr("*", f"{_SILHOUETTE_EXPR} AS silhouette")
    )


def estimate_silhouettes(
    points: DataFrame,
    key_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    block: int = ESTIMATE_BLOCK_SIZE,
) -> DataFrame:
    """Return each segment's exact ``members`` count and estimated mean ``silhouette``.

    No sampling is used: every point is scored against the cells that ``summarise`` builds from all points. The distance
    to a segment is first approximated from its centroid and radius. Only a point's own segment and the nearest
    ``MAX_CANDIDATE_SEGMENTS`` others are then evaluated cell by cell. The error is typically under 0.005.
    """
    id_cols = list(dict.fromkeys([*group_cols, *key_cols, "segment"]))

    def estimate_block_distances(
        point_block: pa.Table, cell_block: pa.Table
    ) -> pa.Table:
        cell_block, offsets, own_segment_idx = _index_by_segment(
            point_block, cell_block
        )
        vectors = as_matrix(point_block)
        means = as_matrix(cell_block)
        weights = np.asarray(cell_block["weight"])
        spreads = np.asarray(cell_block["spread"])
        segment_slices = [
            slice(*bounds) for bounds in zip(offsets, [*offsets[1:], None], strict=True)
        ]
        segments = [
            (means[span], spreads[span], weights[span]) for span in segment_slices
        ]
        candidates = _find_candidate_segments(vectors, own_segment_idx, segments)
        own_distance, other_distance = np.full((2, len(vectors)), np.nan)
        for segment_idx, row_idx in _build_inverted_index(
            np.column_stack([own_segment_idx, candidates])
        ):
            distances = np.concatenate(
                [
                    estimate_mean_distances(batch, *segments[segment_idx])
                    for batch in batch_vectors(vectors[row_idx])
                ]
            )
            is_own = own_segment_idx[row_idx] == segment_idx
            segment_size = segments[segment_idx][2].sum()
            own_distance[row_idx[is_own]] = (
                distances[is_own] * segment_size / (segment_size - 1)
                if segment_size > 1
                else np.nan
            )
            other_distance[row_idx[~is_own]] = np.fmin(
                other_distance[row_idx[~is_own]], distances[~is_own]
            )
        result = point_block.select(id_cols).append_column(
            "own_distance", pa.array(own_distance, from_pandas=True)
        )
        return result.append_column(
            "other_distance", pa.array(other_distance, from_pandas=True)
        )

    cells = summarise(points, key_cols, [*group_cols, "segment"]).withColumnRenamed(
        "segment", "other"
    )
    group_sizes = cells.groupBy(*group_cols).agg(
        *alias_columns(points="sum(weight)", cells="count(*)")
    )
    max_points, max_cells = group_sizes.selectExpr(
        "coalesce(max(points), 0)", "coalesce(max(cells), 0)"
    ).first()
    point_blocks = BlockedPoints(
        points.select(*id_cols, "features"),
        f"xxhash64({commas(key_cols)})",
        compute_num_blocks(max_points, block),
    )
    schema = f"{points.select(*id_cols).schema.toDDL()}, own_distance double, other_distance double"
    block_distances = map_block_pairs(
        point_blocks,
        BlockedPoints(cells, "hash(other)", compute_num_blocks(max_cells, block)),
        estimate_block_distances,
        schema,
        group_cols,
    )
    distance_aggs = alias_columns(
        own_distance="max(own_distance)", other_distance="min(other_distance)"
    )
    segment_aggs = alias_columns(
        members="count(*)", silhouette=f"round(avg({_SILHOUETTE_EXPR}), 10)"
    )
    return (
        block_distances.groupBy(*id_cols)
        .agg(*distance_aggs)
        .groupBy(*group_cols, "segment")
        .agg(*segment_aggs)
    )


def _index_by_segment(
    left: pa.Table, right: pa.Table
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return ``right`` sorted by segment, the segment offsets, and each ``left`` row's segment index (-1 if absent)."""
    right = right.sort_by("other")
    segment_ids = pc.unique(right["other"])
    offsets = np.asarray(pc.index_in(segment_ids, right["other"]), np.int64)
    return (
        right,
        offsets,
        np.asarray(pc.index_in(left["segment"], segment_ids).fill_null(-1)),
    )


def _find_candidate_segments(
    vectors: np.ndarray, own_segment_idx: np.ndarray, segments: Sequence[tuple]
) -> np.ndarray:
    """Return each vector's ``MAX_CANDIDATE_SEGMENTS`` nearest other segments (all if fewer), approximated as spheres."""
    centroids = np.array(
        [weights @ means / weights.sum() for means, _, weights in segments]
    )
    radii = np.concatenate(
        [
            estimate_mean_distances(centroid[None], *cells)
            for centroid, cells in zip(centroids, segments)
        ]
    )
    candidates = []
    for batch_idx in batch_vectors(np.arange(len(vectors))):
        approx_sq_distances = (
            squared_distances(vectors[batch_idx], centroids) + radii**2
        )
        approx_sq_distances[
            own_segment_idx[batch_idx, None] == np.arange(len(segments))
        ] = np.inf
        candidates.append(
            approx_sq_distances.argpartition(
                min(MAX_CANDIDATE_SEGMENTS, len(segments)) - 1, axis=1
            )[:, :MAX_CANDIDATE_SEGMENTS]
        )
    return np.vstack(candidates)


def _build_inverted_index(matrix: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return each distinct non-negative value in the matrix with the indices of the rows that contain it."""
    order = matrix.argsort(axis=None, kind="stable")
    values, offsets = np.unique(matrix.ravel()[order], return_index=True)
    groups = zip(values, np.split(order // matrix.shape[1], offsets[1:]), strict=True)
    return [(value, row_idx) for value, row_idx in groups if value >= 0]
