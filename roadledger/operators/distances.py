"""Euclidean distances between two large sets of points, without materialising a row for every pair.

Both sets are partitioned into blocks of a few thousand points. Each pair of blocks is processed by one task, which
reduces its distance matrix to a few values per point. No task holds more than two blocks, regardless of segment size.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadledger.functions.sql import commas, alias_columns
from roadledger.operators.vectors import TIE_TOLERANCE, as_matrix, find_nearest_centres

POINTS_PER_BLOCK = 4096

# Number of distance matrix rows computed per batch, chosen to fit in the CPU cache.
_VECTOR_BATCH_SIZE = 64


@dataclass(frozen=True)
class BlockedPoints:
    """Points partitioned into ``count`` blocks by the integer expression ``placement`` modulo ``count``."""

    points: DataFrame
    placement: str
    count: int

    def copied(self, num_copies: int) -> DataFrame:
        """Assign each point to a ``_block`` and replicate it ``num_copies`` times, indexed by ``_copy``."""
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        points = self.points.toDF(*self.points.columns)
        points = points.selectExpr(
            "*", f"int(pmod({self.placement}, {self.count})) AS _block"
        )
        if min(num_copies, self.count) > 1:
            points = points.repartition(self.count, "_block")
        return points.selectExpr(
            "*", f"explode(sequence(0, {num_copies - 1})) AS _copy"
        )


def compute_num_blocks(num_points: int, block_size: int) -> int:
    """Return the number of blocks needed for ``num_points``, with a minimum of one."""
    return max(math.ceil(num_points / block_size), 1)


def find_nearest_centre(
    points: DataFrame,
    centres: DataFrame,
    key: Sequence[str],
    block_size: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return each point's ``key``, its nearest ``centre`` (the lowest on a tie) and the ``distance`` to it.

    ``centres`` has the columns ``centre`` and ``features``. If they fit in one block, they are sent to every task;
    otherwise points and centres are compared block by block.
    """
    points = points.select(*key, "features")
    centres = centres.select("centre", "features")
    schema = f"{points.select(*key).schema.toDDL()}, centre {dict(centres.dtypes)['centre']}, distance double"

    def find_nearest_in_block(
        point_block: pa.Table, centre_block: pa.Table
    ) -> pa.Table:
        centre_block = centre_block.sort_by("centre")
        centre_matrix = as_matrix(centre_block)
        batch_results = [
            find_nearest_centres(batch, centre_matrix)
            for batch in batch_vectors(as_matrix(point_block))
        ]
        indices, squared_distances = map(
            np.concatenate, zip(*batch_results, strict=True)
        )
        assignments = point_block.select(key).append_column(
            "centre", centre_block["centre"].take(indices)
        )
        return assignments.append_column("distance", [np.sqrt(squared_distances)])

    local_centres = centres.limit(block_size + 1).toArrow()
    if 0 < local_centres.num_rows <= block_size:

        def find_nearest_in_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from find_nearest_in_block(
                    pa.table(batch), local_centres
                ).to_batches()

        return points.mapInArrow(find_nearest_in_partition, schema)
    point_blocks = BlockedPoints(
        points,
        f"xxhash64({commas(key)})",
        compute_num_blocks(points.count(), block_size),
    )
    centre_blocks = BlockedPoints(
        centres, "xxhash64(centre)", compute_num_blocks(centres.count(), block_size)
    )
    candidates = map_block_pairs(
        point_blocks, centre_blocks, find_nearest_in_block, schema
    )
    with_min_distance = candidates.selectExpr(
        "*", f"min(distance) OVER (PARTITION BY {commas(key)}) AS least"
    )
    nearest = with_min_distance.filter(
        f"distance * distance <= least * least + {TIE_TOLERANCE}D"
    )
    return nearest.groupBy(*key).agg(
        *alias_columns(centre="min(centre)", distance="min(distance)")
    )


def map_block_pairs(
    left: BlockedPoints,
    right: BlockedPoints,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to every pair of left and right blocks within each group defined by ``group_columns``."""

    def process_pair(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return (
            func(left_block, right_block)
            if left_block.num_rows and right_block.num_rows
            else pa.table({})
        )

    left_groups = left.copied(right.count).groupBy(*group_columns, "_block", "_copy")
    right_groups = right.copied(left.count).groupBy(*group_columns, "_copy", "_block")
    return left_groups.cogroup(right_groups).applyInArrow(process_pair, schema)


def batch_vectors(vectors: np.ndarray) -> list[np.ndarray]:
    """Split ``vectors`` into batches small enough to compare against a whole block at once."""
    return np.split(
        vectors, range(_VECTOR_BATCH_SIZE, len(vectors), _VECTOR_BATCH_SIZE)
    )
