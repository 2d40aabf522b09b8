"""Estimate the size of the star schema before building it."""

from pyspark.sql import DataFrame

from roadledger.domain import IN_CALENDAR, LABEL_COLUMNS, CALENDAR_END_DATE
from roadledger.functions.cleaning import or_not_informed
from roadledger.functions.sql import commas, alias_columns
from roadledger.operators.profiling import SKETCH_BITS


def compute_dimension_growth(accidents: DataFrame) -> DataFrame:
    """Compute cumulative counts by year: exact for accidents, approximate for distinct places and label combinations.

    A single scan builds HyperLogLog sketches per year. Each sketch is merged into the totals for its own year and
    every later year in the calendar, so a value that occurs in multiple years is counted only once.
    """
    dimension_keys = accidents.filter(IN_CALENDAR).selectExpr(
        "year(accident_date) AS own_year",
        "place_id",
        f"xxhash64({commas(map(or_not_informed, LABEL_COLUMNS))}) AS combination",
    )
    sketches = dimension_keys.groupBy("own_year").agg(
        *alias_columns(
            accidents="count(*)",
            places=f"hll_sketch_agg(place_id, {SKETCH_BITS})",
            combinations=f"hll_sketch_agg(combination, {SKETCH_BITS})",
        )
    )
    exploded_sketches = sketches.selectExpr(
        "*", f"explode(sequence(own_year, {CALENDAR_END_DATE.year})) AS accident_year"
    )
    cumulative_totals = exploded_sketches.groupBy("accident_year").agg(
        *alias_columns(
            accidents="sum(accidents)",
            places_estimate="hll_sketch_estimate(hll_union_agg(places))",
            combinations_estimate="hll_sketch_estimate(hll_union_agg(combinations))",
            latest="max(own_year)",
        )
    )
    return cumulative_totals.filter("latest = accident_year").drop("latest")
