"""Build feature vectors in Spark and compute distances between batches of vectors within a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadledger.functions.sql import commas

# Squared distances that differ only by floating-point error are treated as ties.
TIE_TOLERANCE = 1e-11

# Below this, the matrix product loses too much precision to cancellation, so the distance is recomputed directly.
_CANCELLATION_THRESHOLD = 1e-4


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``features`` array with the z-scores of ``columns`` (population standard deviation; 0 if constant).

    ``df`` is scanned twice, so it should already be materialized.
    """
    stats = df.selectExpr(
        *(f"struct(avg({c}), stddev_pop({c}), min({c}) < max({c}))" for c in columns)
    ).first()
    z_score_exprs = (
        f"({column} - ({mean!r}D)) / {stddev!r}D" if has_variance else "0D"
        for column, (mean, stddev, has_variance) in zip(columns, stats, strict=True)
    )
    return df.selectExpr("*", f"array({commas(z_score_exprs)}) AS features")


def as_matrix(batch: pa.Table | pa.RecordBatch, column: str = "features") -> np.ndarray:
    """Convert an array column of a non-empty batch to a matrix with one row per vector."""
    return np.asarray(pc.list_flatten(batch[column])).reshape(batch.num_rows, -1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between ``left`` and ``right``. Equal vectors give exactly 0."""
    sq_distances = left @ (-2 * right.T)
    sq_distances += np.einsum("ij,ij->i", left, left)[:, None]
    sq_distances += np.einsum("ij,ij->i", right, right)
    row_idx, col_idx = np.divmod(
        np.flatnonzero(sq_distances < _CANCELLATION_THRESHOLD), len(right)
    )
    sq_distances[row_idx, col_idx] = np.square(left[row_idx] - right[col_idx]).sum(
        axis=1
    )
    return sq_distances


def find_nearest_centres(
    vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centre (the lowest on a tie) and the squared distance to it."""
    sq_distances = squared_distances(centres, vectors)
    min_sq_distances = sq_distances.min(axis=0)
    return (sq_distances <= min_sq_distances + TIE_TOLERANCE).argmax(
        axis=0
    ), min_sq_distances
