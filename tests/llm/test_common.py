"""Tests for connected components, tiling, sampling and Bloom filter joins."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from roadledger.llm.common import tables
from roadledger.llm.common.components import connected_components
from roadledger.llm.common.samples import bounded_sample, in_fold
from roadledger.llm.common.tiles import assign_tiles
from tests.llm.corpus import find_connected_components


def test_connected_components_of_shuffled_chain_star_and_pairs(unbroadcast):
    edges = [(node, node + 1) for node in range(400)]
    edges += [(-(2**63), node) for node in range(1000, 1500)]
    edges += [(2**63 - 1 - node, 2000 + node) for node in range(100)] * 2 + [
        (7000, 7000)
    ]
    random.Random(0).shuffle(edges)
    result_df = connected_components(
        unbroadcast.createDataFrame(edges, "node long, other long"), links_per_task=150
    )
    assert sorted(result_df.collect()) == sorted(
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


@pytest.mark.parametrize("resident", [None, "at_home"])
def test_tiling_splits_skewed_bucket_and_covers_each_pair_once(spark, resident):
    entries_df = spark.range(330).selectExpr(
        "IF(id < 300, 0, id % 7) AS bucket", "id AS node", "id % 3 = 0 AS at_home"
    )
    tiles = defaultdict(list)
    for row in assign_tiles(entries_df, resident, side=40).collect():
        tiles[row.bucket, row["_tile"]].append(row)
    assert max(map(len, tiles.values())) < 130

    pair_counts = Counter()
    for rows in tiles.values():
        pairs = {
            (left.node, right.node)
            for left in rows
            for right in rows
            if left["_left"] and right["_right"]
        }
        pair_counts.update(
            {
                pair if resident else tuple(sorted(pair))
                for pair in pairs
                if pair[0] != pair[1]
            }
        )
    expected = [
        (left.node, right.node)
        for left, right in combinations(entries_df.collect(), 2)
        if left.bucket == right.bucket
    ]
    if resident:
        expected = [
            pair
            for nodes in expected
            for pair in (nodes, nodes[::-1])
            if pair[0] % 3 == 0
        ]
    assert pair_counts == Counter(expected)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr(
        "id", "IF(id < 20, 'rare', IF(id < 2000, 'a', 'b')) AS kind"
    )
    sample = bounded_sample(df, "id", 500, "kind").collect()
    counts = Counter(row.kind for row in sample)
    assert (
        len(sample) == 500
        and counts["rare"] == 20
        and abs(counts["a"] - counts["b"]) < 80
    )
    assert bounded_sample(df.repartition(3), "id", 500, "kind").collect() == sample


def test_fold_assignment_uses_crc32_of_id_string(spark):
    df = spark.createDataFrame(
        [(None,), *((row_id,) for row_id in range(-20, 20))], "id long"
    )
    expected = [
        row_id for row_id in range(-20, 20) if zlib.crc32(str(row_id).encode()) % 4 == 2
    ]
    assert [row.id for row in df.filter(in_fold("id", 4, 2)).collect()] == expected


@pytest.mark.parametrize("filter_words", [1, 1000])
def test_saturated_bloom_filter_does_not_change_join_result(
    unbroadcast, monkeypatch, filter_words
):
    monkeypatch.setattr(tables, "MAX_FILTER_WORDS", filter_words)
    df = unbroadcast.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = tables.join_with_bloom_filter(
        df, unbroadcast.range(0, 3000, 10).toDF("key"), "key", spread_by="id"
    )
    assert sorted(row.id for row in joined_df.collect()) == sorted(
        {*range(0, 3000, 3), *range(0, 3000, 10)}
    )
