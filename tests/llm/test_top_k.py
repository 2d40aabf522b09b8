"""Tests for top-k search against a brute-force reference implementation."""

import random

import pytest

from roadledger.llm import duckdb_sql, queries
from roadledger.llm.top_k import top_k_search
from tests.compare import assert_tables_equal, run_sql
from tests.llm.corpus import write_tables


def brute_force_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    def score(query_id: int, vec_id: int) -> int:
        return min(
            max(
                sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), -(2**63)
            ),
            2**63 - 1,
        )

    def top_k_ids(query_id: int) -> list[int]:
        return sorted(
            vectors.keys() - {query_id},
            key=lambda vec_id: (-score(query_id, vec_id), vec_id),
        )[:k]

    return [
        (query_id, rank, vec_id, score(query_id, vec_id))
        for query_id in sorted(vectors)
        for rank, vec_id in enumerate(top_k_ids(query_id), 1)
    ]


def search(spark, rows: list[tuple], **options) -> list[tuple]:
    candidates = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return sorted(
        top_k_search(
            candidates.toDF("query_id", "vector"), candidates, **options
        ).collect()
    )


def test_query_matches_reference_sql(spark, folders):
    expected = run_sql(duckdb_sql.NEAREST_BY_INNER_PRODUCT, folders["given"])
    assert_tables_equal(
        queries.nearest_by_inner_product(spark, folders["given"]), expected
    )


@pytest.mark.parametrize(("lists", "spread"), [(1, 1000), (2, 1), (3, 1000), (9, 2)])
def test_many_blocks_with_ties_and_negative_scores(unbroadcast, lists, spread):
    rng = random.Random(lists)
    vectors = {
        key: [rng.randint(0, spread) for _ in range(7)] for key in range(-20, 100)
    }
    vectors |= dict.fromkeys(range(100, 160), [spread] * 7) | {
        200: [-spread] * 7,
        201: [0] * 7,
        202: [],
        203: [3, -3],
    }
    assert search(
        unbroadcast, list(vectors.items()), k=5, lists=lists, block_side=40
    ) == brute_force_top_k(vectors, 5)


@pytest.mark.parametrize("size", [2**29, 2**62])
def test_large_components_are_scored_exactly(spark, size):
    vectors = dict(
        enumerate(
            [
                [size, 1],
                [size, 2],
                [size, 3],
                [-size, -size],
                [1, 1],
                [size, size],
                [size, size - 1],
            ]
        )
    )
    assert search(spark, list(vectors.items()), k=4) == brute_force_top_k(vectors, 4)


def test_handles_null_and_duplicate_rows(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3, 4]),
        (2, [5, 6]),
        (None, [9, 9]),
        (3, None),
        (4, [1, None]),
    ]
    assert search(spark, rows) == [(1, 1, 2, 11), (2, 1, 1, 11)]


def test_query_rounds_down_and_skips_invalid_vectors(spark, tmp_path):
    invalid_rows = [
        (100, None),
        (200, [float("nan"), 1]),
        (3, [float("inf"), 1]),
        (4, [None, 1]),
    ]
    folder = write_tables(
        tmp_path, embeddings=[(0, [0.5, 1]), (1, [-0.0001, 0]), *invalid_rows]
    )
    assert queries.nearest_by_inner_product(spark, folder).collect() == [
        (0, 1, 1, -512)
    ]
    assert (
        queries.nearest_by_inner_product(
            spark, write_tables(tmp_path, embeddings=[])
        ).collect()
        == []
    )
