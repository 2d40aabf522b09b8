"""K-means that fits multiple values of k and multiple initialisations in shared passes over the data.

Comparing seven values of k with ten initialisations each would take seventy MLlib fits of dozens of passes each, and
MLlib does not accept initial centres. Here one pass updates the centres of every candidate: each task computes
partial sums per cluster, and only those sums are collected.

Points are DataFrames with a ``features`` array. They are read once per pass, so they should already be materialized.
"""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadledger.functions.sql import commas
from roadledger.operators.sampling import splitmix64_mix
from roadledger.operators.vectors import TIE_TOLERANCE, as_matrix, find_nearest_centres

_log = logging.getLogger(__name__)

MAX_ITERATIONS = 300

# A clustering has converged once at most this fraction of points is closer to another cluster's mean.
REASSIGNMENT_TOLERANCE = 0.005

# Limits the data collected to the driver per pass, since each task returns one row of partial sums.
_MAX_TASKS = 2048


@dataclass(frozen=True)
class Clustering:
    """The result of assigning every point to the nearest of ``centres``.

    Attributes:
        means: The mean of each cluster, or its centre if the cluster is empty.
        cost: The sum of squared distances from each point to its cluster mean.
        moved: The number of points reassigned since the previous iteration.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float
    moved: int

    @property
    def is_fixed_point(self) -> bool:
        """Whether another iteration would leave the centres unchanged."""
        return np.allclose(self.centres, self.means, rtol=0, atol=1e-12)


def fit(
    points: DataFrame,
    key_columns: Sequence[str],
    k_values: Sequence[int],
    n_init: int = 10,
    seed: int = 42,
) -> dict[int, Clustering]:
    """Return the lowest-cost clustering of ``n_init`` runs for each k, with no empty clusters.

    Every run is initialised from the full dataset and iterated on it until convergence. Each k is capped at the number
    of distinct points. Results are deterministic for the same points, ``key_columns`` and ``seed``.
    """
    initial_centres = _init_centres(points, key_columns, max(k_values), n_init, seed)
    capped_k_values = sorted({min(k, initial_centres.shape[1]) for k in k_values} - {0})
    best_by_k: dict[int, Clustering] = {}
    for run in _run_until_converged(
        points, [centres[:k] for k in capped_k_values for centres in initial_centres]
    ):
        k = len(run.centres)
        if k not in best_by_k or run.cost < best_by_k[k].cost * (1 - 1e-9):
            best_by_k[k] = run
    return best_by_k


def refine_centres(
    points: DataFrame, centres: Sequence[Sequence[float]], max_iterations: int
) -> Clustering:
    """Run Lloyd's algorithm from ``centres`` until no assignment changes or ``max_iterations`` is reached."""
    initial_centres = np.array(centres, dtype=float)
    [clustering] = _run_lloyd_iteration(points, [(initial_centres, initial_centres)])
    for _ in range(max_iterations - 1):
        if clustering.is_fixed_point:
            break
        [clustering] = _run_lloyd_iteration(
            points, [(clustering.means, clustering.centres)]
        )
    return clustering


def label(points: DataFrame, clusterings: Mapping[int, Clustering]) -> DataFrame:
    """Return one row per point and ``k``, with its ``cluster_id`` and its ``distance`` to the cluster mean."""
    models = [
        (k, clustering.centres, clustering.means)
        for k, clustering in clusterings.items()
    ]

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch)
            for k, centres, means in models:
                cluster_ids, _ = find_nearest_centres(vectors, centres)
                yield (
                    batch.append_column(
                        "k", pa.array(np.full(len(cluster_ids), k), pa.int32())
                    )
                    .append_column("cluster_id", pa.array(cluster_ids, pa.int32()))
                    .append_column(
                        "distance",
                        pa.array(np.linalg.norm(vectors - means[cluster_ids], axis=1)),
                    )
                )

    return points.mapInArrow(
        label_batches,
        f"{points.schema.toDDL()}, k int, cluster_id int, distance double",
    )


def _run_until_converged(
    points: DataFrame, initial_centres: Sequence[np.ndarray]
) -> list[Clustering]:
    """Iterate from each set of initial centres until it converges or the next iteration would empty a cluster."""
    runs = _run_lloyd_iteration(
        points, [(centres, centres) for centres in initial_centres]
    )
    active_indices = [index for index, run in enumerate(runs) if not run.is_fixed_point]
    for _ in range(MAX_ITERATIONS):
        updates = zip(
            active_indices,
            _run_lloyd_iteration(
                points, [(runs[i].means, runs[i].centres) for i in active_indices]
            ),
            strict=True,
        )
        active_indices = []
        for index, updated in updates:
            if (
                updated.moved > REASSIGNMENT_TOLERANCE * updated.sizes.sum()
                and updated.sizes.all()
            ):
                runs[index] = updated
                active_indices.append(index)
        if not active_indices:
            return runs
    _log.warning(
        "%d k-means starts had not settled after %d iterations.",
        len(active_indices),
        MAX_ITERATIONS,
    )
    return runs


def _run_lloyd_iteration(
    points: DataFrame, candidates: Sequence[tuple[np.ndarray, np.ndarray]]
) -> list[Clustering]:
    """Run one Lloyd iteration for every (centres, previous centres) candidate in a single pass over the points."""
    if not candidates:
        return []
    shapes = [(len(centres), 3 + centres.shape[1]) for centres, _ in candidates]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(shape) for shape in shapes]
        for batch in batches:
            vectors = as_matrix(batch)
            for total, (centres, previous_centres) in zip(
                totals, candidates, strict=True
            ):
                cluster_ids, squared_distances = find_nearest_centres(vectors, centres)
                previous_ids = (
                    cluster_ids
                    if previous_centres is centres
                    else find_nearest_centres(vectors, previous_centres)[0]
                )
                point_stats = np.column_stack(
                    [
                        np.ones(len(vectors)),
                        cluster_ids != previous_ids,
                        squared_distances,
                        vectors,
                    ]
                )
                total += _sum_by_cluster(cluster_ids, point_stats, len(centres))
        yield pa.record_batch({"totals": [np.concatenate(totals).tobytes()]})

    partials = (
        points.select("features")
        .coalesce(_MAX_TASKS)
        .mapInArrow(aggregate_partition, "totals binary")
        .collect()
    )
    totals = sum(np.frombuffer(row.totals) for row in partials).reshape(
        -1, shapes[0][1]
    )
    blocks = np.split(totals, np.cumsum([n_clusters for n_clusters, _ in shapes])[:-1])
    return [
        _build_clustering(centres, block)
        for (centres, _), block in zip(candidates, blocks, strict=True)
    ]


def _build_clustering(centres: np.ndarray, totals: np.ndarray) -> Clustering:
    sizes, reassigned, squared_distance_sums = totals[:, :3].T
    means = np.divide(
        totals[:, 3:], sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
    )
    cost = squared_distance_sums.sum() - sizes @ np.square(means - centres).sum(axis=1)
    return Clustering(
        centres, means, sizes, max(float(cost), 0.0), int(reassigned.sum())
    )


def _sum_by_cluster(cluster_ids: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    return (cluster_ids == np.arange(k)[:, None]).astype(float) @ values


def _init_centres(
    points: DataFrame,
    key_columns: Sequence[str],
    n_centres: int,
    n_init: int,
    seed: int,
) -> np.ndarray:
    """Choose ``n_centres`` distinct points per run with greedy k-means++, or all distinct points if there are fewer.

    The first k centres initialise a run with k clusters. Each is the sampled candidate that reduces the cost most.
    A single pass both scores the candidates and samples the next round of candidates for each of them.
    """
    hashed_points = points.selectExpr(
        "features", f"xxhash64({seed}L, {commas(key_columns)}) AS draw"
    ).coalesce(_MAX_TASKS)
    first_row = hashed_points.first()
    centres = np.empty((n_init, 0, len(first_row.features) if first_row else 0))
    n_local_trials = 2 + int(math.log(n_centres))
    centre_sets = centres[:, None]
    run_indices = np.arange(n_init)
    while first_row:
        costs, arrival_times, candidates = _sample_weighted_candidates(
            hashed_points, centre_sets, n_local_trials
        )
        best_indices = (costs <= costs.min(axis=1, keepdims=True) * (1 + 1e-9)).argmax(
            axis=1
        )
        centres = centre_sets[run_indices, best_indices]
        if (
            centres.shape[1] == n_centres
            or np.isinf(arrival_times[run_indices, best_indices]).any()
        ):
            break
        # Use a single candidate for the first centre, as the lowest-cost one would be similar in every run.
        candidates = candidates[
            run_indices, best_indices, : n_local_trials if centres.shape[1] else 1, None
        ]
        centre_sets = np.concatenate(
            [np.repeat(centres[:, None], candidates.shape[1], axis=1), candidates],
            axis=2,
        )
    return centres


def _sample_weighted_candidates(
    hashed_points: DataFrame, centre_sets: np.ndarray, n_samples: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cost, arrival times and ``n_samples`` sampled points for each run and candidate set of centres.

    Sampling uses an exponential race: each point gets a random arrival time whose rate is its squared distance to the
    nearest centre, so the earliest is sampled in proportion to that squared distance. Arrival times are derived from
    the points' keys and do not depend on partitioning.
    """
    n_init, n_sets, n_centres, n_features = centre_sets.shape
    salts = splitmix64_mix(
        np.arange(n_init * n_samples).reshape(n_init, n_samples, 1)
        + n_centres * n_init * n_samples
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = np.zeros((n_init, n_sets))
        reservoir = np.full((n_init, n_sets, n_samples, 1 + n_features), np.inf)
        for batch in batches:
            vectors = as_matrix(batch)
            exponentials = -np.log(
                (
                    (splitmix64_mix(np.asarray(batch["draw"]) ^ salts) & (2**53 - 1))
                    + 0.5
                )
                / 2**53
            )
            for run_index, set_index in np.ndindex(n_init, n_sets):
                rates = (
                    find_nearest_centres(vectors, centre_sets[run_index, set_index])[1]
                    if n_centres
                    else np.ones(len(vectors))
                )
                times = np.divide(
                    exponentials[run_index],
                    rates,
                    out=np.full(exponentials[run_index].shape, np.inf),
                    where=rates > TIE_TOLERANCE,
                )
                is_earlier = times.min(axis=1) < reservoir[run_index, set_index, :, 0]
                earliest = np.column_stack(
                    [times.min(axis=1), vectors[times.argmin(axis=1)]]
                )
                reservoir[run_index, set_index, is_earlier] = earliest[is_earlier]
                costs[run_index, set_index] += rates.sum()
        yield pa.record_batch(
            {"costs": [costs.tobytes()], "leaders": [reservoir.tobytes()]}
        )

    partials = hashed_points.mapInArrow(
        sample_partition, "costs binary, leaders binary"
    ).collect()
    reservoirs = np.array([np.frombuffer(row.leaders) for row in partials]).reshape(
        -1, n_init, n_sets, n_samples, 1 + n_features
    )
    [samples] = np.take_along_axis(
        reservoirs, reservoirs[..., :1].argmin(axis=0, keepdims=True), axis=0
    )
    return (
        sum(np.frombuffer(row.costs) for row in partials).reshape(n_init, n_sets),
        samples[..., 0],
        samples[..., 1:],
    )
