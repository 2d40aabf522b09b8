"""Tests for near-duplicate embedding detection against a brute-force reference."""

import numpy as np
import pytest

from roadledger.llm import queries
from roadledger.llm.embedding_dedup import (
    IndexSettings,
    find_embedding_duplicates,
    measure_recall,
)
from roadledger.sources.scratch import materialize
from tests.llm.corpus import index_by_id, find_connected_components, write_tables


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (key, int(adjacency[key].sum()), component, key == component)
        for key, component in components.items()
    ]


def create_embeddings_df(spark, data_dir, vectors: np.ndarray):
    return queries.read_table(
        spark,
        write_tables(data_dir, embeddings=enumerate(vectors.tolist())),
        "embeddings",
    )


def test_groups_exact_duplicates_dense_cluster_and_chain(unbroadcast, tmp_path):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(300, 64))
    angles = np.radians(10) * np.arange(12)[:, None]
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    cluster = base_vectors[0] + 0.04 * rng.normal(size=(250, 64))
    vectors = np.vstack(
        [
            base_vectors,
            chain,
            cluster,
            np.tile(cluster[0], (100, 1)),
            7 * base_vectors[:20],
            -base_vectors[:5],
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    result_df = find_embedding_duplicates(
        create_embeddings_df(unbroadcast, tmp_path, vectors),
        IndexSettings(sample_size=400, tile_side=40),
    )
    assert sorted(result_df.collect()) == brute_force_dedup(vectors)


def test_high_recall_and_no_false_positives_near_threshold(spark, tmp_path):
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.normal(size=(500, 64)), 5, axis=0)
    vectors = (centres + 0.23 * rng.normal(size=centres.shape)).astype(np.float32)
    embeddings_df = create_embeddings_df(spark, tmp_path, vectors)
    groups_df = materialize(find_embedding_duplicates(embeddings_df))
    actual = np.array(
        [row.n_links for _, row in sorted(index_by_id(groups_df).items())]
    )
    expected = np.array([n_links for _, n_links, _, _ in brute_force_dedup(vectors)])
    assert (
        2000 < expected.sum() < 8000
        and (actual <= expected).all()
        and actual.sum() / expected.sum() > 0.98
    )
    assert measure_recall(embeddings_df, groups_df) == pytest.approx(
        actual[::20].sum() / expected[::20].sum()
    )


def test_handles_edge_case_rows(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [float("nan"), 1],
        [float("nan"), 1],
        [float("-inf"), 1],
        [None, 1],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [3e38, 3e38]),
        (11, [1e-40, 1e-40]),
        (12, [1, 1.01, 0]),
        (12, [1, 1.01, 0]),
    ]
    actual = queries.embedding_duplicates(
        spark, write_tables(tmp_path, embeddings=[*rows, (None, [1, 1])])
    ).collect()
    expected = [(key, 0, key, True) for key in (*range(len(invalid_vectors)), None)]
    expected += [
        (10, 3, 10, True),
        (11, 3, 10, False),
        (12, 3, 10, False),
        (12, 3, 10, False),
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("rows", [[], [(5, [2.0])]])
def test_handles_empty_input_and_single_vector(spark, tmp_path, rows):
    actual = queries.embedding_duplicates(
        spark, write_tables(tmp_path, embeddings=rows)
    ).collect()
    assert actual == [(key, 0, key, True) for key, _ in rows]
