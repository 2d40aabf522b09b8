"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roadledger.llm import queries
from roadledger.llm.simhash import find_similar_fingerprints, drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    prose,
    write_tables,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ),
    )


def expected_rows(texts: dict[int, str | None]) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sorted(texts.items())
    }
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component)
        for doc_id, component in brute_force_components(fingerprints).items()
    ]


def test_query_matches_brute_force_on_sample_corpus(spark, folders, given_texts):
    assert sorted(
        queries.simhash_duplicates(spark, folders["given"]).collect()
    ) == expected_rows(given_texts)


@pytest.mark.parametrize("max_distance", [1, 4, 5])
def test_components_match_brute_force_for_random_bit_flips(spark, max_distance):
    rng = random.Random(max_distance)

    def flip_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    originals = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500))]
    neighbours = [
        flip_bits(value, max_distance + rng.choice([-1, 0, 0, 0, 1]))
        for value in originals
    ]
    cluster = [flip_bits(originals[2], 4, bit_width=40) for _ in range(400)]
    fingerprints = dict(enumerate({*originals, *neighbours, *cluster}))
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    edges_df = find_similar_fingerprints(
        spark.createDataFrame(signed_rows, "node long, fingerprint long"),
        max_distance,
        tile_side=50,
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == brute_force_components(fingerprints, max_distance)


def test_handles_edge_case_texts_and_large_duplicate_groups(unbroadcast, tmp_path):
    rng = random.Random(0)
    original = prose(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "One TWO\tthree",
        "one two  three",
        "É a",
        "é a",
        "a b c d e",
        prose(rng, 200_000),
    ]
    texts += [original] * 200 + [f"{original} {prose(rng, 6)}" for _ in range(200)]
    texts_by_id = dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    result_df = queries.simhash_duplicates(
        unbroadcast, write_tables(tmp_path, documents=texts_by_id.items())
    )
    assert sorted(result_df.collect()) == expected_rows(texts_by_id)


def test_null_doc_ids_do_not_cause_partition_skew(unbroadcast, tmp_path):
    rows = [
        (key, f"copy {key % 50}") if key % 3 else (None, "own" + " " * key)
        for key in range(6000)
    ]
    deduplicated_df = drop_near_duplicates(
        queries.read_table(
            unbroadcast, write_tables(tmp_path, documents=rows), "documents"
        )
    )
    partition_sizes = [
        size
        for _, size in deduplicated_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2000 + 50
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_dedup_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs_df = documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "A"),
            (2, "A"),
            (None, "a"),
            (None, "b"),
            (3, None),
            (4, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert (
        sorted(str(row.doc_id) for row in deduplicated_df.collect())
        == "1 1 3 None None".split()
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []
