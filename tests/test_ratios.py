"""Test exact ratio arithmetic against Python's ``fractions`` module."""

import math
import random
from fractions import Fraction

import pytest

from roadledger.functions.ratios import (
    ratio_at_least,
    exact_product,
    round_ratio,
    ratio_sort_key,
)
from roadledger.sources.table import Table

RATIOS = Table("ratios", {"top": "bigint", "bottom": "bigint"})


@pytest.fixture(scope="module")
def ratios(spark):
    rng = random.Random(1)
    large_int = 10**13
    pairs = [(1, 20), (3, 60), (0, 5), (3, 160), (-3, 160)]
    pairs += [
        (large_int - 1, large_int),
        (large_int - 2, large_int - 1),
        (large_int // 20 - 1, large_int),
    ]
    pairs += [(rng.randrange(-50, 400), rng.randrange(1, 400)) for _ in range(300)]
    return RATIOS.of(
        spark,
        ({"top": numerator, "bottom": denominator} for numerator, denominator in pairs),
    )


def test_ratio_threshold_is_inclusive(ratios):
    for numerator, denominator, meets_threshold in ratios.selectExpr(
        "*", ratio_at_least("top", "bottom", 0.05)
    ).collect():
        assert meets_threshold == (Fraction(numerator, denominator) >= Fraction(1, 20))


@pytest.mark.parametrize("places", [1, 2, 4])
def test_rounds_half_away_from_zero(ratios, places):
    for numerator, denominator, rounded in ratios.selectExpr(
        "*", round_ratio("top", "bottom", places)
    ).collect():
        units = math.floor(
            abs(Fraction(numerator, denominator)) * 10**places + Fraction(1, 2)
        )
        assert Fraction(rounded) == Fraction(
            -units if numerator < 0 else units, 10**places
        )


def test_zero_denominator_returns_null(spark):
    assert spark.range(1).selectExpr(round_ratio("5", "id", 2)).first()[0] is None


def test_sort_keys_distinguish_ratios_beyond_double_precision(ratios):
    rows = ratios.selectExpr(
        "*",
        ratio_sort_key(
            exact_product("top", "abs(top)"), exact_product("bottom", "bottom")
        ),
    ).collect()
    ratio_key_pairs = {
        (Fraction(numerator * abs(numerator), denominator**2), tuple(key))
        for numerator, denominator, key in rows
    }
    keys = [key for _, key in sorted(ratio_key_pairs)]
    assert keys == sorted(set(keys))
    assert len(keys) == len({ratio for ratio, _ in ratio_key_pairs})


def test_decimal_cast_rounds_half_up(spark):
    midpoints_df = spark.range(10_000).selectExpr(
        "id", "CAST((2 * id + 1) / 20000 AS DECIMAL(8,4)) AS stored"
    )
    assert midpoints_df.filter("stored * 10000 <> id + 1").isEmpty()
