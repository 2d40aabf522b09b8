"""Dashboard card queries over a directory of source tables, each defaulting to the card's usual filters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadledger.plans.dashboard import cards, segment_cards
from roadledger.plans.dashboard.cards import Filters
from roadledger.plans.mining.baskets import RuleSettings, segment_by_state, top_rules
from roadledger.plans.mining.job import MiningSettings, run_mining
from roadledger.plans.mining.profiles import city_profiles
from roadledger.plans.mining.publishing import format_city_segments, stored_rules
from roadledger.plans.mining.tables import CITY_SEGMENTS, SEGMENT_RULES
from roadledger.plans.warehouse.queries import build_temp_warehouse
from roadledger.plans.warehouse.star import Period, SourceStar, StoredStar
from roadledger.sources.inputs import ParquetFolder
from roadledger.sources.scratch import materialize
from roadledger.sources.store import Store

UNFILTERED = Filters()
RECENT = Filters(date(2024, 1, 1), date(2025, 6, 30))
HOME_STATE = Filters(state="VL")
RECENT_IN_HOME_STATE = Filters(RECENT.start, RECENT.end, HOME_STATE.state)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, filters: Filters = RECENT_IN_HOME_STATE
) -> DataFrame:
    """Compute all fifteen accident cards for the given filters."""
    return cards.refresh(_read_star(spark, data_dir), filters)


def refresh_dashboard_after_load(
    spark: SparkSession, data_dir: str, filters: Filters = RECENT_IN_HOME_STATE
) -> DataFrame:
    """Run the initial load, then compute the accident cards from the warehouse, reading only the period's years."""
    return cards.refresh(StoredStar(build_temp_warehouse(spark, data_dir)), filters)


def kpi_totals(
    spark: SparkSession, data_dir: str, filters: Filters = RECENT_IN_HOME_STATE
) -> DataFrame:
    """Compute the five KPIs unfiltered, with each component of ``filters``, and with all components combined."""
    filter_sets = {
        "none": UNFILTERED,
        "from": Filters(start=filters.start),
        "period": Filters(filters.start, filters.end),
        "state": Filters(state=filters.state),
        "both": filters,
    }
    return cards.compute_kpis(_read_star(spark, data_dir), filter_sets)


def state_summary(
    spark: SparkSession, data_dir: str, filters: Filters = UNFILTERED
) -> DataFrame:
    """Return accidents, deaths, injured, vehicles and lethality per state."""
    return cards.state_summary(_read_star(spark, data_dir), filters)


def deaths_by_state(
    spark: SparkSession, data_dir: str, filters: Filters = RECENT
) -> DataFrame:
    """Return total deaths per state for the map."""
    return cards.build_breakdown_card(
        _read_star(spark, data_dir), "deaths_by_state", filters
    )


def top_states_by_accidents(
    spark: SparkSession, data_dir: str, filters: Filters = RECENT
) -> DataFrame:
    """Return the ten states with the most accidents."""
    return cards.build_breakdown_card(
        _read_star(spark, data_dir), "top_states", filters
    )


def top_roads_by_deaths(
    spark: SparkSession, data_dir: str, filters: Filters = UNFILTERED
) -> DataFrame:
    """Return the ten roads with the most deaths."""
    return cards.build_breakdown_card(_read_star(spark, data_dir), "top_roads", filters)


def top_causes(
    spark: SparkSession, data_dir: str, filters: Filters = RECENT
) -> DataFrame:
    """Return the ten most frequent known causes."""
    return cards.build_breakdown_card(
        _read_star(spark, data_dir), "top_causes", filters
    )


def accidents_by_month(
    spark: SparkSession, data_dir: str, filters: Filters = HOME_STATE
) -> DataFrame:
    """Count accidents by calendar month."""
    return cards.count_by_month(_read_star(spark, data_dir), filters)


def accidents_by_weekday(
    spark: SparkSession, data_dir: str, filters: Filters = UNFILTERED
) -> DataFrame:
    """Count accidents by day of the week."""
    return cards.count_by_weekday(_read_star(spark, data_dir), filters)


def accidents_by_condition(
    spark: SparkSession, data_dir: str, filters: Filters = RECENT
) -> DataFrame:
    """Count accidents by weather, by day phase and by lane type."""
    return cards.count_by_condition(_read_star(spark, data_dir), filters)


def segment_sizes_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiled cities per state, treating each state as a segment labelled by its lethality rank."""
    return segment_cards.compute_segment_sizes(
        _build_segmented_cities(_read_star(spark, data_dir))
    )


def segment_risk_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven risk percentages, treating each state as a segment."""
    return segment_cards.compute_segment_risks(
        _build_segmented_cities(_read_star(spark, data_dir))
    )


def segment_top_rules_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top five association rules by lift, formatted for the dashboard."""
    star = _read_star(spark, data_dir)
    cities = materialize(_build_segmented_cities(star))
    return segment_cards.get_segment_top_rules(
        cities, stored_rules(top_rules(star, cities, Period(), RuleSettings()))
    )


def cluster_risk_card(
    spark: SparkSession,
    data_dir: str,
    settings: MiningSettings = MiningSettings(year=2024),
) -> DataFrame:
    """Run the mining job, then compute each cluster's seven risk percentages from the published table."""
    store = Store.temporary(spark, "mining")
    run_mining(_read_star(spark, data_dir), store, settings)
    return segment_cards.compute_segment_risks(store.read(CITY_SEGMENTS))


def cluster_cards_after_mining(
    spark: SparkSession,
    data_dir: str,
    settings: MiningSettings = MiningSettings(year=2024),
) -> DataFrame:
    """Run the mining job, then return each labelled cluster's cities, size and top rules from the published tables."""
    store = Store.temporary(spark, "mining")
    run_mining(_read_star(spark, data_dir), store, settings)
    overview = segment_cards.build_segment_overview(
        store.read(CITY_SEGMENTS), store.read(SEGMENT_RULES)
    )
    return overview.selectExpr(
        "row_kind", "int(segment) AS cluster_id", "* EXCEPT (row_kind, segment)"
    )


def _read_star(spark: SparkSession, data_dir: str) -> SourceStar:
    return SourceStar(ParquetFolder(spark, data_dir))


def _build_segmented_cities(star: SourceStar) -> DataFrame:
    return format_city_segments(segment_by_state(city_profiles(star)))
