"""Association rule mining over accidents, represented as baskets of labels and layouts.

A segmentation is any DataFrame that maps cities (``state``, ``city``) to one ``segment`` each. It is read more than
once, so it should already be materialized.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadledger.domain import CITY_COLUMNS, LABEL_COLUMNS, NOT_INFORMED
from roadledger.functions.sql import commas, alias_columns, is_in
from roadledger.operators import itemsets, rules
from roadledger.operators.joins import sort_merge_join, lookup_join
from roadledger.operators.rules import Thresholds
from roadledger.operators.sampling import uniform_hash_expr
from roadledger.plans.warehouse.star import Period, Star
from roadledger.sources.scratch import materialize

# Missing-value placeholders, excluded so they do not dominate the frequent itemsets. Layouts are never filtered.
UNINFORMATIVE_LABELS = (NOT_INFORMED, "(null)", "Ignorada", "Ignorado")


@dataclass(frozen=True)
class RuleSettings:
    """Rule mining settings: metric thresholds, maximum itemset size, minimum segment size and rules per segment."""

    thresholds: Thresholds = Thresholds()
    max_items: int | None = 2
    min_baskets: int = 50
    top_n: int = 15


def segment_by_state(cities: DataFrame) -> DataFrame:
    """Use each city's state as its ``segment``."""
    return cities.selectExpr("*", "state AS segment")


def build_accident_baskets(
    star: Star, period: Period, cities: DataFrame | None = None, keep: str = "true"
) -> DataFrame:
    """Return the period's accidents with a known place, each with an unordered ``basket`` of ``column=value`` items.

    Args:
        cities: If given, restricts the result to these cities. Its additional columns are included in the output.
        keep: A predicate on ``fact_key``, applied to the facts and the layouts before they are joined.
    """
    places = star.places.select("place_key", *CITY_COLUMNS)
    if cities is not None:
        places = lookup_join(
            places, cities, CITY_COLUMNS, "inner", spread_by="place_key"
        )
    facts = star.placed_facts(period, "inner", places, labels=True).filter(keep)
    layouts = star.layouts(period).filter(keep)
    layouts = layouts.groupBy("fact_key").agg(
        *alias_columns(layouts="collect_set('layout=' || layout)")
    )
    label_exprs = commas(
        f"IF({is_in(label, UNINFORMATIVE_LABELS)}, array(), array('{label}=' || {label}))"
        for label in LABEL_COLUMNS
    )
    return sort_merge_join(facts, layouts, "fact_key", "left").selectExpr(
        f"* EXCEPT (layouts, {commas(LABEL_COLUMNS)})",
        f"concat({label_exprs}, coalesce(layouts, array())) AS basket",
    )


def segment_baskets(star: Star, segments: DataFrame, period: Period) -> DataFrame:
    """Return the baskets for the segmented cities, each tagged with its ``segment``."""
    return build_accident_baskets(
        star, period, segments.select(*CITY_COLUMNS, "segment")
    )


def mine_segment_itemsets(baskets: DataFrame, settings: RuleSettings) -> DataFrame:
    """Find the frequent itemsets in each segment with at least ``settings.min_baskets`` baskets."""
    return itemsets.find_frequent_itemsets(
        baskets, settings.thresholds.support, settings.max_items, settings.min_baskets
    )


def mine_segment_rules(baskets: DataFrame, settings: RuleSettings) -> DataFrame:
    """Return each segment's association rules that meet the thresholds, in both directions."""
    return rules.generate_association_rules(
        mine_segment_itemsets(baskets, settings), settings.thresholds
    )


def top_rules(
    star: Star, segments: DataFrame, period: Period, settings: RuleSettings
) -> DataFrame:
    """Return the top rules per segment, keeping only one direction of each rule."""
    return rules.select_top_rules(
        mine_segment_rules(segment_baskets(star, segments, period), settings),
        settings.top_n,
    )


def compare_with_global_rules(
    star: Star, segments: DataFrame, period: Period, settings: RuleSettings
) -> DataFrame:
    """Evaluate each segment's top rules on all baskets to identify rules that global mining would miss."""
    baskets = materialize(
        segment_baskets(star, segments, period).select("segment", "basket")
    )
    segment_rules = materialize(
        rules.select_top_rules(mine_segment_rules(baskets, settings), settings.top_n)
    )
    itemset_columns = ("items", "antecedent_items", "consequent_items")
    target_itemsets = segment_rules.selectExpr(
        "0 AS segment", f"explode(array({commas(itemset_columns)})) AS items"
    )
    global_baskets = baskets.selectExpr("0 AS segment", "basket")
    counts = materialize(itemsets.count_itemsets(global_baskets, target_itemsets))
    pair_key = "sort_array(array(antecedent, consequent))"
    segment_count_expr = (
        f"int(count(*) OVER (PARTITION BY {pair_key})) AS segments_sharing"
    )
    rule_exprs = (
        "segment AS own_segment",
        "antecedent",
        "consequent",
        "lift AS own_lift",
        segment_count_expr,
    )
    global_metrics = rules.with_rule_metrics(
        segment_rules.selectExpr(*rule_exprs, *itemset_columns).join(counts, "items"),
        counts,
    )
    return global_metrics.selectExpr(
        "own_segment AS segment",
        "antecedent",
        "consequent",
        "own_lift AS lift",
        *(f"{metric} AS whole_{metric}" for metric in rules.METRIC_FRACTIONS),
        f"NOT ({settings.thresholds.condition()}) AS local_only",
        "segments_sharing",
    )


def compute_yearly_stability(star: Star, settings: RuleSettings) -> DataFrame:
    """Count the years in which each rule meets the thresholds and report its lift range, in one pass over all years."""
    yearly_rules = mine_segment_rules(
        build_accident_baskets(star, Period()).selectExpr(
            "accident_year AS segment", "*"
        ),
        settings,
    )
    return yearly_rules.groupBy("antecedent", "consequent").agg(
        *alias_columns(
            years_held="int(count(*))",
            first_year="min(segment)",
            last_year="max(segment)",
            min_lift="min(lift)",
            max_lift="max(lift)",
        )
    )


def estimate_frequent_pairs(
    star: Star,
    min_support: float = Thresholds.support,
    error: float = 0.01,
    failure_prob: float = 1e-6,
    seed: int = 42,
) -> DataFrame:
    """Estimate frequent pairs from a uniform sample of accidents with a place, to tune thresholds before a full run.

    By Hoeffding's inequality, a pair's estimated support is off by more than ``error`` with probability below
    ``failure_prob``. The required sample size is independent of the total number of accidents.
    """
    sample_size = math.ceil(math.log(2 / failure_prob) / (2 * error**2))
    population_size = star.placed_facts(Period(), "left_semi").count()
    sample = build_accident_baskets(
        star,
        Period(),
        keep=f"{uniform_hash_expr(['fact_key'], seed)} * {population_size} <= {sample_size}",
    )
    frequent_itemsets = itemsets.find_frequent_itemsets(
        sample.selectExpr("0 AS segment", "*"), min_support, max_items=2
    )
    return frequent_itemsets.filter("size(items) = 2").selectExpr(
        "items[0] AS item_a",
        "items[1] AS item_b",
        "baskets / segment_baskets AS support_estimate",
    )
