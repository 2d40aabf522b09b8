"""City risk profiles: the nine features used to cluster cities."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadledger.domain import CITY_COLUMNS
from roadledger.functions.sql import alias_columns, is_in, sum_columns
from roadledger.operators.joins import sort_merge_join
from roadledger.plans.warehouse.days import is_weekend
from roadledger.plans.warehouse.star import Period, Star

# Additive measures that can be stored per city and cause and rolled up later.
TALLIES = (
    "accidents",
    "people",
    "deaths",
    "severe_injured",
    "vehicles",
    "weekend",
    "night",
    "rain",
    "single_lane",
)

# The aggregate expression for each feature, evaluated over a city's per-cause counts.
FEATURE_EXPRS = {
    "log_accidents": "log1p(sum(accidents))",
    "lethality": "coalesce(try_divide(sum(deaths), sum(people)), 0D)",
    "severe_rate": "coalesce(try_divide(sum(severe_injured), sum(people)), 0D)",
    "mean_vehicles": "sum(vehicles) / sum(accidents)",
    "weekend_share": "sum(weekend) / sum(accidents)",
    "night_share": "sum(night) / sum(accidents)",
    "rain_share": "sum(rain) / sum(accidents)",
    "single_lane_share": "sum(single_lane) / sum(accidents)",
    "top_cause_share": "max(accidents) / sum(accidents)",
}
FEATURES = tuple(FEATURE_EXPRS)

# The features that describe risk rather than volume.
RISK_FEATURES = FEATURES[1:]


@dataclass(frozen=True)
class ProfileSettings:
    """The minimum accident count for a city's shares to be meaningful, and the label values counted in each share."""

    min_accidents: int = 30
    night_phases: tuple[str, ...] = ("Plena Noite", "Anoitecer")
    rainy_weather: tuple[str, ...] = ("Chuva",)
    single_lanes: tuple[str, ...] = ("Simples",)


def city_profiles(
    star: Star, year: int | None = None, settings: ProfileSettings = ProfileSettings()
) -> DataFrame:
    """Return ``accidents`` and the unrounded features for each eligible city in ``year``, or in all years if None."""
    return build_profiles_from_counts(
        aggregate_city_counts(star, Period.of_year(year), settings), settings
    )


def aggregate_city_counts(
    star: Star, period: Period, settings: ProfileSettings, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the ``TALLIES`` measures by city, cause and the fact columns in ``by``."""
    facts = star.placed_facts(period, "inner", labels=True, measures=True)
    count_exprs = alias_columns(
        accidents="count(*)",
        weekend=f"count_if({is_weekend('accident_date')})",
        night=f"count_if({is_in('day_phase', settings.night_phases)})",
        rain=f"count_if({is_in('weather', settings.rainy_weather)})",
        single_lane=f"count_if({is_in('lane_type', settings.single_lanes)})",
    )
    sum_exprs = sum_columns(["people", "deaths", "severe_injured", "vehicles"])
    return facts.groupBy(*by, *CITY_COLUMNS, "cause").agg(*count_exprs, *sum_exprs)


def build_profiles_from_counts(
    counts: DataFrame, settings: ProfileSettings, by: Sequence[str] = ()
) -> DataFrame:
    """Roll up counts with one row per cause into city profiles, dropping those below the minimum accident count."""
    profiles = counts.groupBy(*by, *CITY_COLUMNS).agg(
        *alias_columns(accidents="sum(accidents)", **FEATURE_EXPRS)
    )
    return profiles.filter(f"accidents >= {settings.min_accidents}")


def aggregate_city_volumes(
    star: Star, facts: DataFrame, by: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Sum ``accidents`` and other additive ``measures`` per city, pre-aggregating by place to avoid join skew."""
    place_totals = facts.groupBy("place_key", *by).agg(
        *alias_columns(accidents="count(*)", **measures)
    )
    return (
        place_totals.join(star.places, "place_key")
        .groupBy(*by, *CITY_COLUMNS)
        .agg(*sum_columns(["accidents", *measures]))
    )


def eligible_cities(
    star: Star, period: Period, min_accidents: int = ProfileSettings.min_accidents
) -> DataFrame:
    """Return the cities with enough accidents to be profiled, without computing their features."""
    return aggregate_city_volumes(star, star.facts(period)).filter(
        f"accidents >= {min_accidents}"
    )


def build_input_report(
    star: Star, min_accidents: int = ProfileSettings.min_accidents
) -> DataFrame:
    """Count cities and accidents with a known place per year, overall and for cities that meet ``min_accidents``."""
    layout_flags = (
        star.layouts(Period())
        .select("fact_key")
        .distinct()
        .selectExpr("fact_key", "true AS has_layout")
    )
    facts = sort_merge_join(star.facts(Period()), layout_flags, "fact_key", "left")
    cities = aggregate_city_volumes(
        star, facts, ["accident_year"], with_layout="count(has_layout)"
    )
    is_eligible = f"accidents >= {min_accidents}"
    return cities.groupBy("accident_year").agg(
        *sum_columns(["accidents", "with_layout"]),
        *alias_columns(
            cities="count(*)",
            eligible_cities=f"count_if({is_eligible})",
            eligible_accidents=f"sum(IF({is_eligible}, accidents, 0))",
        ),
    )
