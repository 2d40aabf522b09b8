"""Accident dashboard cards, computed individually or together in a single scan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.domain import LABEL_COLUMNS, NOT_INFORMED, LOCATION_COLUMNS
from roadledger.functions.ratios import round_ratio
from roadledger.functions.sql import commas, literal, alias_columns, is_in, sum_columns
from roadledger.operators.frames import stack, rank_top_n, union_all
from roadledger.plans.transactional import with_state_name
from roadledger.plans.warehouse.star import Period, Star
from roadledger.sources.scratch import materialize

# Display names for months and weekdays. The week starts on Monday.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
WEEKDAY_NAMES = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")

TOP_N = 10

_ADDITIVE_MEASURES = ("accidents", "deaths", "injured", "vehicles", "people")
_KPI_EXPRS = {
    **{kpi: kpi for kpi in ("accidents", "deaths", "injured", "vehicles")},
    "lethality_pct": f"double({round_ratio('100 * deaths', 'people', 2)})",
}


@dataclass(frozen=True)
class Filters:
    """Dashboard filters. An unset filter matches all rows, and both dates are inclusive."""

    start: date | None = None
    end: date | None = None
    state: str | None = None

    @property
    def period(self) -> Period:
        """The date filters as a ``Period``."""
        return Period(self.start, self.end)

    @property
    def in_state(self) -> str:
        """The state filter as a SQL predicate. Accidents without a location match only when it is unset."""
        return "true" if self.state is None else f"(state <=> {literal(self.state)})"


@dataclass(frozen=True)
class Breakdown:
    """A card that shows one measure grouped by one column.

    Attributes:
        value: SQL expression for a derived column. Accidents for which it is null are excluded.
        ranked: Whether to show only the top ten by measure, breaking ties by ascending column value.
        every_state: Whether the card ignores the state filter because it compares states.
    """

    column: str
    measure: str = "accidents"
    value: str | None = None
    ranked: bool = False
    every_state: bool = False

    @property
    def expression(self) -> str:
        """The SQL expression that computes the grouping column from a fact row."""
        return self.value or self.column


BREAKDOWNS = {
    "deaths_by_state": Breakdown("state", "deaths", every_state=True),
    "top_states": Breakdown("state", ranked=True, every_state=True),
    "top_roads": Breakdown("road", "deaths", ranked=True),
    "top_causes": Breakdown(
        "cause", value=f"nullif(cause, {literal(NOT_INFORMED)})", ranked=True
    ),
    "month": Breakdown("month_no", value="month(accident_date)"),
    "weekday": Breakdown("weekday_no", value="weekday(accident_date) + 1"),
    "weather": Breakdown("weather"),
    "day_phase": Breakdown("day_phase"),
    "lane_type": Breakdown("lane_type"),
}
CONDITION_CARDS = ("weather", "day_phase", "lane_type")


def compute_kpis(star: Star, filter_sets: Mapping[str, Filters]) -> DataFrame:
    """Compute the five KPIs for each named filter set in a single scan. Sums are null when no rows match."""
    starts, ends = zip(
        *(filters.period.bounds for filters in filter_sets.values()), strict=True
    )
    period = Period(min(starts), max(ends))
    if states := sorted({filters.state for filters in filter_sets.values()} - {None}):
        facts = star.placed_facts(
            period, "left", star.places.filter(is_in("state", states)), measures=True
        )
    else:
        facts = star.facts(period, measures=True)
    struct_exprs = []
    for (name, filters), start, end in zip(
        filter_sets.items(), starts, ends, strict=True
    ):
        predicate = f"accident_date BETWEEN {literal(start)} AND {literal(end)} AND {filters.in_state}"
        sum_exprs = commas(
            f"sum(IF({predicate}, {measure}, NULL)) AS {measure}"
            for measure in _ADDITIVE_MEASURES[1:]
        )
        struct_exprs.append(
            f"struct({literal(name)} AS filter_name, count_if({predicate}) AS accidents, {sum_exprs})"
        )
    totals = facts.selectExpr(f"array({commas(struct_exprs)}) AS totals").selectExpr(
        "inline(totals)"
    )
    return totals.select("filter_name", *alias_columns(**_KPI_EXPRS))


def state_summary(
    star: Star, filters: Filters, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the five KPIs grouped by state and by the fact columns in ``group_cols``."""
    totals = _aggregate_by_place(star, filters, "state", _ADDITIVE_MEASURES, group_cols)
    summary = with_state_name(totals, star.state_names, spread_by="accidents")
    return summary.select(
        *group_cols, "state", "state_name", *alias_columns(**_KPI_EXPRS)
    )


def build_breakdown_card(star: Star, name: str, filters: Filters) -> DataFrame:
    """Build one card from ``BREAKDOWNS``, with its grouping column, ``rank_no`` if ranked, and its measure."""
    card = BREAKDOWNS[name]
    if card.every_state:
        filters = Filters(filters.start, filters.end)
    if card.column in LOCATION_COLUMNS:
        totals = _aggregate_by_place(star, filters, card.column, [card.measure])
    else:
        facts = _filter_facts(
            star,
            filters,
            labels=card.column in LABEL_COLUMNS,
            measures=card.measure != "accidents",
        )
        projected = facts.selectExpr(
            f"{card.expression} AS {card.column}", card.measure
        )
        totals = (
            projected.filter(f"{card.column} IS NOT NULL")
            .groupBy(card.column)
            .agg(*sum_columns([card.measure]))
        )
    return (
        rank_top_n(totals, card.column, card.measure, TOP_N) if card.ranked else totals
    )


def count_by_month(star: Star, filters: Filters) -> DataFrame:
    """Count accidents by calendar month across all years."""
    return _with_calendar_names(
        build_breakdown_card(star, "month", filters), "month", MONTH_NAMES
    )


def count_by_weekday(star: Star, filters: Filters) -> DataFrame:
    """Count accidents by day of the week (Monday = 1)."""
    return _with_calendar_names(
        build_breakdown_card(star, "weekday", filters), "weekday", WEEKDAY_NAMES
    )


def count_by_condition(star: Star, filters: Filters) -> DataFrame:
    """Count accidents by weather, day phase and lane type in one scan, as ``card``, ``label`` and ``accidents``."""
    unpivoted = _filter_facts(star, filters, labels=True).unpivot(
        "accidents", list(CONDITION_CARDS), "card", "label"
    )
    return unpivoted.groupBy("card", "label").agg(*sum_columns(["accidents"]))


def refresh(star: Star, filters: Filters) -> DataFrame:
    """Compute all fifteen cards as rows of ``card``, ``label`` and ``amount``.

    A single scan feeds one aggregation with a grouping set for each card, so all cards reflect the same snapshot
    of the star schema, and the fact table is read once rather than fifteen times.
    """
    cube = materialize(_aggregate_breakdowns(star, filters))
    return _build_kpi_cards(cube, filters).unionByName(_build_breakdown_cards(cube))


def sort_for_display(cards: DataFrame) -> DataFrame:
    """Sort ``refresh`` output by card: months and weekdays in calendar order, other breakdowns by descending amount."""
    calendar_cards = ("month", "weekday")
    amount_sort_key = f"IF({is_in('card', sorted(BREAKDOWNS.keys() - calendar_cards))}, -amount, NULL)"
    numeric_sort_key = f"IF({is_in('card', [*calendar_cards, 'top_roads'])}, try_cast(label AS INT), NULL)"
    return cards.orderBy(
        "card", F.expr(amount_sort_key), F.expr(numeric_sort_key), "label"
    )


def _aggregate_breakdowns(star: Star, filters: Filters) -> DataFrame:
    """Sum the measures by each breakdown column. Outside the selected state, all grouping columns but state are null."""
    facts = star.placed_facts(
        filters.period, "left", labels=True, measures=True
    ).selectExpr("*", "1 AS accidents")
    group_exprs = {
        card.column: (
            card.expression
            if card.every_state
            else f"IF({filters.in_state}, {card.expression}, NULL)"
        )
        for card in BREAKDOWNS.values()
    }
    grouped = facts.select(
        *alias_columns(**group_exprs), *_ADDITIVE_MEASURES
    ).groupingSets([[column] for column in group_exprs], *group_exprs)
    return grouped.agg(
        *sum_columns(_ADDITIVE_MEASURES),
        *alias_columns(per_state="grouping(state) = 0"),
    )


def _build_kpi_cards(cube: DataFrame, filters: Filters) -> DataFrame:
    """Build the five KPIs overall and per state. Accidents without a location count only toward the overall KPIs."""
    state_totals = cube.filter(f"per_state AND {filters.in_state}")
    overall = (
        state_totals.agg(*sum_columns(_ADDITIVE_MEASURES))
        .fillna(0, ["accidents"])
        .selectExpr("'kpi' AS card", "'' AS prefix", "*")
    )
    per_state = state_totals.filter("state IS NOT NULL").selectExpr(
        "'state_summary' AS card", "state || ':' AS prefix", *_ADDITIVE_MEASURES
    )
    kpi_exprs = (
        (f"prefix || {literal(kpi)}", f"double({expr})")
        for kpi, expr in _KPI_EXPRS.items()
    )
    return stack(
        overall.unionByName(per_state), ["card"], ("label", "amount"), kpi_exprs
    )


def _build_breakdown_cards(cube: DataFrame) -> DataFrame:
    card_exprs = (
        (literal(name), f"string({card.column})", f"double({card.measure})")
        for name, card in BREAKDOWNS.items()
    )
    unpivoted = stack(cube, ["road"], ("card", "label", "amount"), card_exprs).filter(
        "label IS NOT NULL"
    )
    is_ranked = is_in(
        "card", (name for name, card in BREAKDOWNS.items() if card.ranked)
    )
    # Break ties between roads numerically rather than by label text; road is null on every other card.
    rank_expr = "row_number() OVER (PARTITION BY card ORDER BY amount DESC, road, label) AS rank_no"
    top_rows = (
        unpivoted.filter(is_ranked)
        .selectExpr("*", rank_expr)
        .filter(f"rank_no <= {TOP_N}")
    )
    return union_all([unpivoted.filter(f"NOT {is_ranked}"), top_rows]).select(
        "card", "label", "amount"
    )


def _filter_facts(
    star: Star, filters: Filters, labels: bool = False, measures: bool = False
) -> DataFrame:
    if filters.state is None:
        facts = star.facts(filters.period, labels, measures)
    else:
        facts = star.placed_facts(
            filters.period,
            "left_semi",
            star.places.filter(filters.in_state),
            labels,
            measures,
        )
    return facts.selectExpr("*", "1 AS accidents")


def _aggregate_by_place(
    star: Star,
    filters: Filters,
    column: str,
    measures: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum ``measures`` by a place dimension column. Facts are pre-aggregated by place key to avoid join skew."""
    facts = _filter_facts(
        star,
        Filters(filters.start, filters.end),
        measures=set(measures) != {"accidents"},
    )
    place_totals = facts.groupBy("place_key", *group_cols).agg(*sum_columns(measures))
    joined = place_totals.join(star.places.filter(filters.in_state), "place_key")
    return joined.groupBy(*group_cols, column).agg(*sum_columns(measures))


def _with_calendar_names(
    totals: DataFrame, unit: str, names: Sequence[str]
) -> DataFrame:
    return totals.selectExpr(
        f"{unit}_no",
        f"elt({unit}_no, {commas(map(literal, names))}) AS {unit}_name",
        "accidents",
    )
