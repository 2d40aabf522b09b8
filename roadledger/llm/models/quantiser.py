"""Binary codes for unit vectors by iterative quantisation (Gong and Lazebnik, 2011), split into hash table keys."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAX_COMPONENTS = 64
ROTATION_STEPS = 20
ROTATION_SAMPLE = 2048
MAX_TABLES = 128
NUM_SYNTHETIC_PAIRS = 4096
MAX_OBSERVED_PAIRS = 1024

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Quantiser:
    """Encodes a unit vector as ``tables`` hash keys of ``key_bits`` bits each.

    Attributes:
        planes: Normals of hyperplanes through ``centre``, one column per bit. A bit records the side a vector is on.
        radius: Maximum Hamming distance observed between the codes of two similar vectors.
    """

    centre: np.ndarray
    planes: np.ndarray
    tables: int
    key_bits: int
    radius: int

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's hash keys, one per table."""
        bits = ((unit_vectors - self.centre) @ self.planes > 0).reshape(
            len(unit_vectors), self.tables, self.key_bits
        )
        return bits @ (1 << np.arange(self.key_bits, dtype=np.int32))


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision without overflow. Zero vectors stay zero."""
    tiny = np.finfo(np.float64).tiny
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True, initial=tiny)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), tiny)


def learn_rotation(
    projected: np.ndarray, rng: np.random.Generator, num_steps: int = ROTATION_STEPS
) -> np.ndarray:
    """Learn a rotation that reduces the quantisation error of centred points, balancing variance across bits.

    Starting from a random rotation, alternate between assigning the nearest binary codes and refitting the rotation.
    """
    rotation = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2)).Q
    for _ in range(num_steps):
        u, _, vt = np.linalg.svd(
            projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0)
        )
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray, similarity: float, recall: float, key_bits: int, seed: int = 0
) -> Quantiser:
    """Fit a quantiser on a ``sample`` of unit vectors so a ``recall`` fraction of pairs at ``similarity`` share a key.

    Tables are added until the target recall is reached on calibration pairs. If the data are so concentrated that
    ``MAX_TABLES`` tables are not enough, the keys are shortened, which increases run time but loses no pairs.
    """
    rng = np.random.default_rng(seed)
    centre = sample.mean(axis=0)
    calibration_sets = [
        pairs - centre
        for pairs in _generate_calibration_pairs(sample, similarity, rng)
        if pairs.size
    ]
    plane_batches = _iter_rotated_axes(sample - centre, rng)
    planes = np.empty((sample.shape[1], 0))

    def hamming_distances(pairs: np.ndarray, hyperplanes: np.ndarray) -> np.ndarray:
        return np.not_equal(*(pairs @ hyperplanes > 0)).sum(axis=1)

    for num_bits in range(key_bits, 0, -1):
        table_distances = [
            np.empty((0, pairs.shape[1]), np.int64) for pairs in calibration_sets
        ]
        for num_tables in range(1, MAX_TABLES + 1):
            while planes.shape[1] < num_tables * num_bits:
                planes = np.hstack([planes, next(plane_batches)])
            table_planes = planes[
                :, (num_tables - 1) * num_bits : num_tables * num_bits
            ]
            table_distances = [
                np.vstack([previous, hamming_distances(pairs, table_planes)])
                for previous, pairs in zip(table_distances, calibration_sets)
            ]
            if all(
                (distances == 0).any(axis=0).mean() >= recall
                for distances in table_distances
            ):
                radius = max(
                    int(distances.sum(axis=0).max()) for distances in table_distances
                )
                return Quantiser(
                    centre,
                    planes[:, : num_tables * num_bits],
                    num_tables,
                    num_bits,
                    radius,
                )
    _log.warning(
        "No code keeps these vectors' similar pairs together, so they all share one bucket."
    )
    return Quantiser(centre, planes[:, :0], tables=1, key_bits=0, radius=0)


def _iter_rotated_axes(
    centred: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield rotated principal axes indefinitely, learning each rotation from a new initialisation and resample."""
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -MAX_COMPONENTS:]
    projected = centred @ axes
    while True:
        yield axes @ learn_rotation(
            rng.choice(projected, min(ROTATION_SAMPLE, len(projected))), rng
        )


def _generate_calibration_pairs(
    sample: np.ndarray, similarity: float, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield two sets of hard positives: synthetic pairs at the threshold, and the sample's least similar matches."""
    anchors = rng.choice(sample, NUM_SYNTHETIC_PAIRS)
    directions = rng.choice(sample, NUM_SYNTHETIC_PAIRS) + 0.1 * normalise_rows(
        rng.normal(size=anchors.shape)
    )
    directions = normalise_rows(
        directions - (directions * anchors).sum(axis=1, keepdims=True) * anchors
    )
    yield np.stack(
        [
            anchors,
            normalise_rows(
                similarity * anchors + math.sqrt(1 - similarity**2) * directions
            ),
        ]
    )

    cosines = (
        sample[:MAX_OBSERVED_PAIRS].astype(np.float32) @ sample.astype(np.float32).T
    )
    cosines[cosines < similarity] = np.inf
    np.fill_diagonal(cosines, np.inf)
    matched_rows = np.flatnonzero(np.isfinite(cosines.min(axis=1)))
    yield np.stack([sample[matched_rows], sample[cosines.argmin(axis=1)[matched_rows]]])
