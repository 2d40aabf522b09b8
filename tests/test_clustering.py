"""Test k-means and the distance operators against brute-force implementations on synthetic points."""

import numpy as np
import pyarrow as pa
import pytest

from roadledger.operators import cells, distances, kmeans, silhouette
from roadledger.operators.vectors import standardize
from roadledger.plans.mining.clusters import ClusterSettings, cluster_cities
from roadledger.sources.scratch import materialize
from tests import brute_force

KEY = ["id"]


def create_vectors_df(session, vectors, **columns):
    data = {
        "id": range(len(vectors)),
        "features": np.asarray(vectors, dtype=float).tolist(),
        **columns,
    }
    return session.createDataFrame(pa.table(data))


def collect_sorted_by_id(df, *columns):
    table = df.toArrow().sort_by("id")
    return [table[column].to_numpy() for column in columns]


@pytest.fixture(scope="module")
def blobs():
    """Generate overlapping blobs with one outlier, where a third of the points are identical."""
    rng = np.random.default_rng(5)
    blob_points = rng.normal(size=(1999, 4)) + 2 * rng.integers(0, 2, size=(1999, 4))
    return np.vstack([blob_points, np.ones((1000, 4)), [[90, 0, 0, 0]]])


def test_batched_kmeans_cost_is_close_to_best_of_ten_runs(spark, blobs):
    points_df = create_vectors_df(spark, blobs)
    fits = kmeans.fit(points_df, KEY, [2, 5])
    labelled_df = kmeans.label(points_df, fits)
    for k in (2, 5):
        labels, distance = collect_sorted_by_id(
            labelled_df.filter(f"k = {k}"), "cluster_id", "distance"
        )
        centre_distances = brute_force.pairwise_distances(
            blobs, brute_force.cluster_means(blobs, labels)
        )
        assert set(labels) == set(range(k))
        assert distance == pytest.approx(
            centre_distances[np.arange(len(blobs)), labels], abs=1e-9
        )
        assert fits[k].cost == pytest.approx(np.square(distance).sum())
        assert (
            centre_distances.argmin(axis=1) != labels
        ).mean() <= kmeans.REASSIGNMENT_TOLERANCE
        assert fits[k].cost <= 1.05 * brute_force.cost(
            blobs, brute_force.fit_best_kmeans(blobs, k)
        )


def test_cost_and_silhouette_are_within_tolerance_for_many_cities(spark):
    rng = np.random.default_rng(6)
    vectors = (
        rng.normal(size=(21_000, 9))
        + 3 * np.eye(9)[rng.choice(3, size=21_000, p=[0.4, 0.35, 0.25])]
    )
    points_df = materialize(
        create_vectors_df(spark, vectors).selectExpr(
            "*", "'VL' AS state", "string(id) AS city"
        )
    )
    result = cluster_cities(points_df, ClusterSettings())
    [labels] = collect_sorted_by_id(result.cities, "cluster_id")
    assert result.k == 3
    assert brute_force.cost(vectors, labels) <= 1.01 * brute_force.cost(
        vectors, brute_force.fit_best_kmeans(vectors, 3)
    )

    exact_df = silhouette.compute_silhouettes(
        result.cities.withColumnRenamed("cluster_id", "segment"), KEY
    )
    [chosen] = result.scores.filter("chosen").collect()
    assert chosen.silhouette == pytest.approx(
        exact_df.selectExpr("avg(silhouette)").first()[0], abs=0.005
    )


def test_clusters_are_independent_of_partitioning(spark, blobs):
    points_df = create_vectors_df(spark, blobs[::3])
    single_partition_fit, multi_partition_fit = (
        kmeans.fit(points_df.repartition(n), KEY, [3])[3] for n in (1, 5)
    )
    assert single_partition_fit.means == pytest.approx(multi_partition_fit.means)


def test_k_is_capped_at_distinct_point_count(spark):
    points_df = create_vectors_df(spark, [[0, 0], [0, 0], [1, 1]])
    assert {
        k: sorted(fit.sizes) for k, fit in kmeans.fit(points_df, KEY, [3, 4]).items()
    } == {2: [1, 2]}
    assert kmeans.fit(points_df.limit(0), KEY, [2]) == {}


@pytest.mark.parametrize("iterations", [1, 4])
def test_refine_centres_matches_lloyds_algorithm(spark, blobs, iterations):
    centres = np.array([blobs[0], blobs[0], blobs[1], [-99.0, 0, 0, 0]])
    points_df = create_vectors_df(spark, blobs)
    labelled_df = kmeans.label(
        points_df, {4: kmeans.refine_centres(points_df, centres, iterations)}
    )
    labels, distance = collect_sorted_by_id(labelled_df, "cluster_id", "distance")
    expected_labels, expected_centres = brute_force.run_lloyd(
        blobs, centres, iterations
    )
    assert np.array_equal(labels, expected_labels)
    assert distance == pytest.approx(
        np.linalg.norm(blobs - expected_centres[expected_labels], axis=1), abs=1e-9
    )


def test_constant_column_standardizes_to_zero(spark):
    df = spark.range(3).selectExpr("id", "0.1D AS flat")
    [features] = collect_sorted_by_id(standardize(df, ["id", "flat"]), "features")
    assert np.vstack(features) == pytest.approx(
        np.array([[-(1.5**0.5), 0], [0, 0], [1.5**0.5, 0]])
    )


@pytest.mark.parametrize("block", [30, distances.POINTS_PER_BLOCK])
def test_silhouettes_are_exact_for_any_block_size(unbroadcast, blobs, block):
    vectors = blobs[::-10]
    segments = np.array(
        [9, *[7] * 10, *[8] * 10, *(index % 3 // 2 for index in range(279))]
    )
    scored_df = silhouette.compute_silhouettes(
        create_vectors_df(unbroadcast, vectors, segment=segments), KEY, block=block
    )
    intra_distances, scores = collect_sorted_by_id(
        scored_df, "own_distance", "silhouette"
    )
    assert scores == pytest.approx(
        brute_force.silhouette_scores(vectors, segments), abs=1e-10
    )
    assert np.isnan(intra_distances[0]) and not intra_distances[1:21].any()


def test_other_distance_is_null_for_single_segment(spark):
    scored_df = silhouette.compute_silhouettes(
        create_vectors_df(spark, [[0], [3]], segment=["a", "a"]), KEY, block=1
    )
    assert {
        (row.own_distance, row.other_distance, row.silhouette)
        for row in scored_df.collect()
    } == {(3, None, 0)}


@pytest.mark.parametrize("stray", [0, 150])
def test_silhouette_estimates_tolerate_outlier_dominating_a_dimension(
    spark, monkeypatch, stray
):
    monkeypatch.setattr(cells, "SHARD_ROWS", 600)
    rng = np.random.default_rng(8)
    segments = rng.choice(3, size=9000, p=[0.6, 0.39, 0.01])
    near_constant = np.append(rng.normal(scale=0.001, size=8999), stray)
    vectors = np.column_stack(
        [rng.standard_t(4, size=(9000, 3)) + segments[:, None], near_constant]
    )
    exact_scores = brute_force.silhouette_scores(vectors, segments)
    estimates = silhouette.estimate_silhouettes(
        create_vectors_df(spark, vectors, segment=segments), KEY
    ).collect()
    assert len(estimates) == 3
    for segment, member_count, estimate in estimates:
        assert member_count == (segments == segment).sum()
        assert estimate == pytest.approx(
            exact_scores[segments == segment].mean(), abs=0.01
        )


@pytest.mark.parametrize("apart", [0, 2])
def test_silhouette_estimates_are_accurate_for_many_small_segments(spark, apart):
    rng = np.random.default_rng(9)
    segments = rng.integers(0, 120, size=2400)
    vectors = rng.normal(size=(2400, 9)) + apart * rng.normal(size=(120, 9))[segments]
    exact_scores = brute_force.silhouette_scores(vectors, segments)
    estimates = silhouette.estimate_silhouettes(
        create_vectors_df(spark, vectors, segment=segments), KEY, block=1500
    ).collect()
    expected = {
        segment: exact_scores[segments == segment].mean() for segment in range(120)
    }
    assert {row.segment: row.silhouette for row in estimates} == pytest.approx(
        expected, abs=0.005
    )


@pytest.mark.parametrize("block", [12, distances.POINTS_PER_BLOCK])
def test_nearest_centre_breaks_ties_by_name_for_any_block_size(spark, block):
    rng = np.random.default_rng(2)
    vectors = rng.integers(0, 5, size=(90, 2))
    centres = rng.integers(0, 5, size=(30, 2)) + 0.5
    nearest_df = distances.find_nearest_centre(
        create_vectors_df(spark, vectors),
        create_vectors_df(spark, centres, centre=range(30)),
        KEY,
        block,
    )
    centre, distance = collect_sorted_by_id(nearest_df, "centre", "distance")
    expected = brute_force.pairwise_distances(vectors, centres)
    assert np.array_equal(centre, expected.argmin(axis=1))
    assert distance == pytest.approx(expected.min(axis=1))
