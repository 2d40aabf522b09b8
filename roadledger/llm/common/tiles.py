"""Pairwise row comparison in tiles of bounded size, regardless of bucket skew."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadledger.functions.sql import alias_columns
from roadledger.llm.common.arrays import to_numpy
from roadledger.llm.common.tables import stored
from roadledger.operators.joins import lookup_join
from roadledger.operators.sampling import uniform_hash_expr

# Approximate number of rows on each side of a tile.
TILE_SIZE = 1024
BLOCK_SIZE = 4096

# Expected number of rows that skew detection samples from a bucket that exactly fills one tile.
SAMPLES_PER_TILE = 32

# Row indices, within a batch, of the left and right sides of a tile.
Tile = tuple[np.ndarray, np.ndarray]


def assign_tiles(
    entries: DataFrame, left_flag_col: str | None = None, side: int = TILE_SIZE
) -> DataFrame:
    """Assign ``entries`` to tiles for ``map_tiles``. ``node`` must be unique within each ``bucket``.

    Each entry whose ``left_flag_col`` is true is paired, as the left side, with each entry of its bucket in exactly
    one tile. Without that column, each pair of entries occurs once, in either order.

    A normal bucket is one tile. A skewed bucket is split into a grid, with entries replicated along their row and
    column. Skew is detected from a sample, which affects tile sizes but never which entries are paired.
    """
    is_left = left_flag_col or "true"
    fraction = min(SAMPLES_PER_TILE / side, 1)
    sample = entries.filter(f"{uniform_hash_expr(['node'], seed=1)} <= {fraction}D")
    grid_dims = alias_columns(
        _rows=f"int(greatest(ceil(count_if({is_left}) / {fraction * side}D), 1))",
        _columns=f"int(ceil(count(*) / {fraction * side}D))",
    )
    skewed_buckets = stored(
        sample.groupBy("bucket").agg(*grid_dims).filter("_columns > 1")
    )
    grid_entries = lookup_join(
        entries, skewed_buckets, "bucket", spread_by="node"
    ).selectExpr(
        *entries.columns,
        "bigint(coalesce(_rows, 1)) AS _rows",
        "bigint(coalesce(_columns, 1)) AS _columns",
        "coalesce(pmod(xxhash64(node), _rows), 0) AS _row",
        "coalesce(pmod(xxhash64(node), _columns), 0) AS _column",
    )
    column_tiles = "sequence(_column, (_rows - 1) * _columns + _column, _columns)"
    row_tiles = (
        f"IF({is_left}, sequence(_row * _columns, (_row + 1) * _columns - 1), array())"
    )
    replicated = grid_entries.selectExpr(
        "*",
        f"explode(IF(_columns = 1, array(0L), array_union({column_tiles}, {row_tiles}))) AS _tile",
    )
    if left_flag_col is None:
        replicated = replicated.filter("_tile DIV _columns <= _tile % _columns")
    side_flags = (
        f"{is_left} AND _tile DIV _columns = _row AS _left",
        "_tile % _columns = _column AS _right",
    )
    return replicated.selectExpr(*entries.columns, "_tile", *side_flags)


def map_tiles(
    tiled_df: DataFrame,
    kernel: Callable[[pa.RecordBatch, Iterator[Tile]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition by tile and call ``kernel`` with each batch of complete tiles and its tiles that contain a pair.

    Each call handles many tiles, because most contain only a few rows.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            yield kernel(batch, _iter_tiles(batch))

    return (
        tiled_df.repartition("bucket", "_tile")
        .sortWithinPartitions("bucket", "_tile")
        .mapInArrow(process_partition, schema)
    )


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    bucket = to_numpy(batch["bucket"])
    tile = to_numpy(batch["_tile"])
    return np.flatnonzero(
        np.append(True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1]))
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = _find_tile_starts(rows)[-1]
        if last_tile_start:
            yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[Tile]:
    left = to_numpy(batch["_left"])
    right = to_numpy(batch["_right"])
    starts = _find_tile_starts(batch)
    ends = np.append(starts[1:], len(batch))
    has_pair = (
        (ends - starts > 1)
        & np.logical_or.reduceat(left, starts)
        & np.logical_or.reduceat(right, starts)
    )
    for start, end in zip(starts[has_pair].tolist(), ends[has_pair].tolist()):
        yield start + left[start:end].nonzero()[0], start + right[start:end].nonzero()[
            0
        ]


class BlockGrid:
    """Blockwise cross join of queries and rows, with one kernel call per pair of query block and row block."""

    def __init__(self, rows: DataFrame, query_count: int, side: int = BLOCK_SIZE):
        """Split ``rows`` into blocks and replicate them for each query block. ``vec_id`` must be unique."""
        self._query_blocks = max(math.ceil(query_count / side), 1)
        self._row_blocks = max(math.ceil(rows.count() / side), 1)
        self._rows = rows.selectExpr(
            "*",
            f"explode(sequence(0L, {self._query_blocks - 1})) AS _query_block",
            f"pmod(xxhash64(vec_id), {self._row_blocks}) AS _row_block",
        )

    def map(
        self,
        queries: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``kernel`` to each pair of query block and row block. ``query_id`` must be unique in ``queries``."""
        replicated = queries.selectExpr(
            "*",
            f"pmod(xxhash64(query_id), {self._query_blocks}) AS _query_block",
            f"explode(sequence(0L, {self._row_blocks - 1})) AS _row_block",
        )
        block_keys = ("_query_block", "_row_block")
        return (
            replicated.groupBy(*block_keys)
            .cogroup(self._rows.groupBy(*block_keys))
            .applyInArrow(kernel, schema)
        )
