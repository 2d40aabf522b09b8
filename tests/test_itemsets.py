"""Test frequent itemsets and association rules against brute-force results on synthetic baskets."""

import random
from collections import Counter
from itertools import combinations

import pytest

from roadledger.operators.itemsets import (
    BASKETS_PER_SHARD,
    count_itemsets,
    find_frequent_itemsets,
)
from roadledger.operators.rules import (
    Thresholds,
    generate_association_rules,
    select_top_rules,
)
from roadledger.sources.table import Table

BASKETS = Table("baskets", {"segment": "string", "basket": "array<string>"})


def create_baskets_df(session, baskets):
    rows = ({"segment": segment, "basket": list(items)} for segment, items in baskets)
    return BASKETS.of(session, rows)


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(4)
    items = ["a", "b", "a, b", "É", "💥", "Ｚ", ""]
    segment_sizes = {"hot": 1500, "small": 60, "tiny": 9}
    random_baskets = [
        (name, rng.sample(items, rng.randrange(6)))
        for name, size in segment_sizes.items()
        for _ in range(size)
    ]
    return random_baskets + [("bare", [])] * 20


@pytest.mark.parametrize(
    ("shard_baskets", "max_items"),
    [(BASKETS_PER_SHARD, None), (40, None), (3, 3), (3, 2)],
)
def test_itemsets_are_exact_for_any_shard_size(
    unbroadcast, baskets, shard_baskets, max_items
):
    segment_sizes = Counter(segment for segment, _ in baskets)
    itemset_counts = Counter(
        (segment, subset)
        for segment, items in baskets
        for size in range(1, (max_items or len(items)) + 1)
        for subset in combinations(sorted(items), size)
    )
    expected = [
        (s, items, n, segment_sizes[s])
        for (s, items), n in itemset_counts.items()
        if 20 * n >= segment_sizes[s] >= 10
    ]
    actual = find_frequent_itemsets(
        create_baskets_df(unbroadcast, baskets), 0.05, max_items, 10, shard_baskets
    ).collect()
    assert sorted(
        (r.segment, tuple(r["items"]), r.baskets, r.segment_baskets) for r in actual
    ) == sorted(expected)


def test_count_itemsets_includes_infrequent_candidates(spark):
    candidates_df = spark.sql(
        "SELECT 's' AS segment, explode(array(array('a', 'b'), array('a', 'z'))) AS items"
    )
    counts = count_itemsets(
        create_baskets_df(spark, [("s", "ab"), *[("s", "a")] * 99]),
        candidates_df,
        shard_baskets=10,
    ).collect()
    assert sorted(
        (row["items"], row.baskets, row.segment_baskets) for row in counts
    ) == [
        (["a", "b"], 1, 100),
        (["a", "z"], 0, 100),
    ]


def test_rule_thresholds_are_inclusive(spark):
    # Of 660 baskets, 110 contain a, 180 contain c and 33 contain both: support 0.05, confidence 0.3 and lift 1.1.
    baskets_df = create_baskets_df(
        spark,
        [("s", items) for items in ["ac"] * 33 + ["a"] * 77 + ["c"] * 147 + [""] * 403],
    )
    [rule] = generate_association_rules(
        find_frequent_itemsets(baskets_df, 0.05), Thresholds()
    ).collect()
    assert (rule.antecedent, rule.consequent) == ("a", "c")
    assert (rule.support, rule.confidence, rule.lift) == pytest.approx((0.05, 0.3, 1.1))


def test_top_rules_keep_higher_confidence_direction_and_break_ties_by_name(spark):
    baskets_df = create_baskets_df(
        spark, [("s", items) for items in ["yx", "yx", "ab", "a", "pq", "pq", "", ""]]
    )
    top_rules_df = select_top_rules(
        generate_association_rules(
            find_frequent_itemsets(baskets_df, 0.05), Thresholds()
        ),
        top_n=2,
    )
    assert sorted(
        (rule.rank_no, rule.antecedent, rule.consequent)
        for rule in top_rules_df.collect()
    ) == [
        (1, "b", "a"),
        (2, "p", "q"),
    ]


def test_rejects_zero_min_support(spark):
    with pytest.raises(ValueError, match="minimum support"):
        find_frequent_itemsets(create_baskets_df(spark, []), 0)
