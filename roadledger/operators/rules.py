"""Association rule generation from itemset counts. Thresholds and ties are evaluated with exact fractions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadledger.functions.ratios import ratio_at_least, exact_product, ratio_sort_key
from roadledger.functions.sql import alias_columns

# The (numerator, denominator) of each metric, in terms of a rule's four basket counts.
METRIC_FRACTIONS = {
    "support": ("baskets", "segment_baskets"),
    "confidence": ("baskets", "antecedent_baskets"),
    "lift": (
        exact_product("baskets", "segment_baskets"),
        exact_product("antecedent_baskets", "consequent_baskets"),
    ),
}


@dataclass(frozen=True)
class Thresholds:
    """The minimum support, confidence and lift that a rule must meet."""

    support: float = 0.05
    confidence: float = 0.3
    lift: float = 1.1

    def condition(self) -> str:
        """Return a SQL predicate that is true for rules meeting all three thresholds."""
        return " AND ".join(
            ratio_at_least(*fraction, getattr(self, metric))
            for metric, fraction in METRIC_FRACTIONS.items()
        )


def generate_association_rules(
    itemsets: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return every split of a frequent itemset into an ``antecedent`` and a ``consequent`` that meets the thresholds.

    Both sides are returned as strings, and as arrays in ``antecedent_items`` and ``consequent_items``.
    """
    candidate_rules = (
        itemsets.filter("size(items) > 1")
        .selectExpr(
            "*", "explode(sequence(1L, shiftleft(1L, size(items)) - 2)) AS chosen"
        )
        .selectExpr(
            "* EXCEPT (chosen)",
            "filter(items, (item, place) -> getbit(chosen, place) = 1) AS antecedent_items",
            "filter(items, (item, place) -> getbit(chosen, place) = 0) AS consequent_items",
        )
    )
    label_columns = alias_columns(
        **{
            side: f"array_join({side}_items, ', ')"
            for side in ("antecedent", "consequent")
        }
    )
    return (
        with_rule_metrics(candidate_rules, itemsets)
        .filter(thresholds.condition())
        .select("*", *label_columns)
    )


def with_rule_metrics(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add antecedent and consequent basket counts from ``itemsets``, and the unrounded support, confidence and lift."""
    for side in ("antecedent", "consequent"):
        counts = itemsets.selectExpr(
            "segment", f"items AS {side}_items", f"baskets AS {side}_baskets"
        )
        rules = rules.join(counts, ["segment", f"{side}_items"])
    metric_exprs = {
        metric: f"double({numerator}) / double({denominator})"
        for metric, (numerator, denominator) in METRIC_FRACTIONS.items()
    }
    return rules.select("*", *alias_columns(**metric_exprs))


def select_top_rules(rules: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` rules per segment by lift, with ``rank_no``, keeping only one of A -> B and B -> A.

    Both directions have the same support and lift, and the one with the rarer antecedent has the higher confidence. It
    meets the thresholds whenever its reverse does, so deduplication needs no self-join.
    """
    lift_sort_key = ratio_sort_key("baskets", METRIC_FRACTIONS["lift"][1])
    rank_expr = f"row_number() OVER (PARTITION BY segment ORDER BY {lift_sort_key} DESC, antecedent, consequent)"
    deduplicated = rules.filter(
        "(antecedent_baskets, antecedent) < (consequent_baskets, consequent)"
    )
    return deduplicated.selectExpr("*", f"{rank_expr} AS rank_no").filter(
        f"rank_no <= {top_n}"
    )
