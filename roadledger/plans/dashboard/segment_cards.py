"""Cards built from the published mining tables, using the same stored decimals that downstream consumers read."""

from pyspark.sql import DataFrame

from roadledger.domain import CITY_COLUMNS
from roadledger.functions.ratios import round_ratio, ratio_sort_key
from roadledger.functions.sql import literal, alias_columns
from roadledger.operators.frames import stack, union_all
from roadledger.operators.joins import lookup_join
from roadledger.operators.numbering import add_row_numbers

RISK_METRICS = (
    "lethality",
    "severe_rate",
    "weekend_share",
    "night_share",
    "rain_share",
    "single_lane_share",
    "top_cause_share",
)
MAX_DISPLAYED_RULES = 5

# Cluster IDs are arbitrary, so the dashboard labels each segment by its lethality rank.
_LABEL_EXPR = """CASE
    WHEN segments = 1 THEN 'Único grupo'
    WHEN segments = 2 THEN elt(rank_no, 'Maior Letalidade', 'Menor Letalidade')
    WHEN rank_no = 1 THEN 'Letalidade Mais Alta'
    WHEN rank_no = segments THEN 'Letalidade Mais Baixa'
    ELSE 'Letalidade Intermediária'
END"""


def compute_segment_sizes(cities: DataFrame) -> DataFrame:
    """Return each segment's rank, label and city count."""
    return _rank_segments(cities).select("segment", "rank_no", "label", "cities")


def compute_segment_risks(cities: DataFrame) -> DataFrame:
    """Compute the mean of each of the seven risk metrics as a percentage, with one row per segment and metric."""
    metric_exprs = (
        (literal(metric), str(metric_no), metric)
        for metric_no, metric in enumerate(RISK_METRICS, start=1)
    )
    id_cols = ("segment", "rank_no", "label", "cities")
    unpivoted = stack(
        _rank_segments(cities),
        id_cols,
        ("metric", "metric_no", "basis_points"),
        metric_exprs,
    )
    pct_expr = f"double({round_ratio('basis_points', '100 * cities', 1)}) AS pct"
    return unpivoted.selectExpr(
        "segment", "metric", "metric_no", "rank_no", "label", pct_expr
    )


def get_segment_top_rules(
    cities: DataFrame, rules: DataFrame, max_rules: int = MAX_DISPLAYED_RULES
) -> DataFrame:
    """Return each labelled segment's top rules by lift, with support and confidence as percentages."""
    return _format_top_rules(compute_segment_sizes(cities), rules, max_rules)


def build_segment_overview(cities: DataFrame, rules: DataFrame) -> DataFrame:
    """Union each labelled segment's ``city`` rows, ``size`` row and top ``rule`` rows, tagged with ``row_kind``."""
    segment_sizes = compute_segment_sizes(cities)
    labelled_cities = lookup_join(
        cities, segment_sizes, "segment", "inner", spread_by="city"
    ).select("segment", "rank_no", "label", *CITY_COLUMNS)
    dfs_by_kind = {
        "city": labelled_cities,
        "size": segment_sizes,
        "rule": _format_top_rules(segment_sizes, rules, MAX_DISPLAYED_RULES),
    }
    return union_all(
        df.selectExpr(f"{literal(kind)} AS row_kind", "*")
        for kind, df in dfs_by_kind.items()
    )


def _format_top_rules(
    segment_sizes: DataFrame, rules: DataFrame, max_rules: int
) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY segment ORDER BY lift DESC, antecedent, consequent) AS rule_no"
    top_rules = rules.selectExpr("*", rank_expr).filter(f"rule_no <= {max_rules}")
    return top_rules.join(segment_sizes, "segment").selectExpr(
        "segment",
        "rule_no",
        "rank_no",
        "label",
        "antecedent",
        "consequent",
        "double(round(100 * support, 1)) AS support_pct",
        "double(round(100 * confidence, 1)) AS confidence_pct",
        "double(round(lift, 2)) AS lift",
    )


def _rank_segments(cities: DataFrame) -> DataFrame:
    """Return one row per segment with its lethality rank, its label and each metric summed in basis points."""
    basis_point_aggs = {
        metric: f"sum(bigint({metric} * 10000))" for metric in RISK_METRICS
    }
    segments = cities.groupBy("segment").agg(
        *alias_columns(cities="count(*)", **basis_point_aggs)
    )
    segments = segments.selectExpr(
        "*", f"{ratio_sort_key('-lethality', 'cities')} AS deadliest_first"
    )
    ranked = add_row_numbers(segments, ["deadliest_first", "segment"], "position")
    ranked = ranked.selectExpr(
        "*", "int(position) AS rank_no", f"{ranked.count()} AS segments"
    )
    return ranked.selectExpr("*", f"{_LABEL_EXPR} AS label")
