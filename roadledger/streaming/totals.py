"""Streaming aggregates: daily totals per state, victim measures per accident, and yearly city profiles.

The daily totals have at most one row per day and state, and are upserted. The other tables grow with the data, and
even a small batch can touch keys across the whole table. Batches therefore only append partial rows to them, which
are merged by key on read or during compaction.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadledger.domain import CITY_COLUMNS, COUNT_COLUMNS, IN_CALENDAR, DERIVED_TOTALS
from roadledger.functions.sql import literal, alias_columns, is_in, sum_columns
from roadledger.operators.frames import union_all
from roadledger.operators.joins import build_range_predicate
from roadledger.operators.merging import increment_totals
from roadledger.plans.mining.profiles import (
    FEATURES,
    TALLIES,
    ProfileSettings,
    aggregate_city_counts,
    build_profiles_from_counts,
)
from roadledger.plans.warehouse.star import Period, SourceStar
from roadledger.sources.scratch import materialize
from roadledger.sources.store import Store
from roadledger.sources.table import Table, TableSource, columns_of_type
from roadledger.streaming import batches

_DAILY_SUMS = ("deaths", "injured", "people", "vehicles")
_CITY_YEAR = {"accident_year": "int", **columns_of_type("string", CITY_COLUMNS)}

DAILY_TOTALS = Table(
    "daily_state_totals",
    {
        "accident_date": "date",
        "state": "string",
        **columns_of_type("bigint", ["accidents", *_DAILY_SUMS]),
    },
    key=("accident_date", "state"),
)

# One partial row per accident and batch; values not received in that batch are null.
VICTIM_MEASURES = Table(
    "victim_measures",
    {
        "accident_id": "bigint",
        "accident_date": "date",
        **columns_of_type("int", ["vehicles", *COUNT_COLUMNS]),
    },
    key=("accident_id",),
)

CITY_COUNTS = Table(
    "city_year_tallies",
    {**_CITY_YEAR, "cause": "string", **columns_of_type("bigint", TALLIES)},
    key=(*_CITY_YEAR, "cause"),
)

# Each change appends a new profile version. Accident counts only increase, so the highest count marks the latest.
CITY_PROFILES = Table(
    "city_year_profiles",
    {**_CITY_YEAR, "accidents": "bigint", **columns_of_type("double", FEATURES)},
    key=tuple(_CITY_YEAR),
)


def start_daily_totals(
    accidents: DataFrame, source: TableSource, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that increments the totals per day and state. Accidents without a place have a null state."""

    def process_batch(target: Store, batch_df: DataFrame) -> None:
        star = SourceStar(batches.batch_to_source(batch_df, source))
        facts_df = star.placed_facts(Period(), "left", measures=True)
        totals_df = facts_df.groupBy(*DAILY_TOTALS.key).agg(
            *alias_columns(accidents="count(*)"), *sum_columns(_DAILY_SUMS)
        )
        increment_totals(target, DAILY_TOTALS, materialize(totals_df))

    return batches.start(
        "daily_totals", accidents, store, process_batch, {DAILY_TOTALS: None}, interval
    )


def start_victim_measures(
    accidents: DataFrame, victims: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start maintaining per-accident measures from separate header and victim streams, which may arrive in any order.

    Each input row is a partial row of the measure table, so merging by ID replaces a stream-stream join.
    """
    count_exprs = {
        category: f"IF(category = {literal(category)}, quantity, NULL)"
        for category in COUNT_COLUMNS
    }
    headers_df = accidents.filter(IN_CALENDAR).select(
        "accident_id", "accident_date", "vehicles"
    )
    partial_df = union_all(
        [headers_df, victims.select("accident_id", *alias_columns(**count_exprs))]
    )

    def process_batch(target: Store, batch_df: DataFrame) -> None:
        target.append(VICTIM_MEASURES, _merge_measures(batch_df))

    return batches.start(
        "victim_measures",
        partial_df,
        store,
        process_batch,
        {VICTIM_MEASURES: _merge_measures},
        interval,
    )


def victim_measures(store: Store) -> DataFrame:
    """Return the measures of every accident whose header row has been received."""
    merged_df = (
        _merge_measures(store.read(VICTIM_MEASURES))
        .filter("accident_date IS NOT NULL")
        .fillna(0, list(COUNT_COLUMNS))
    )
    return merged_df.select(
        "*",
        *alias_columns(
            **{total: " + ".join(terms) for total, terms in DERIVED_TOTALS.items()}
        ),
    )


def start_city_profiles(
    accidents: DataFrame,
    source: TableSource,
    store: Store,
    settings: ProfileSettings = ProfileSettings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates yearly city profiles. Stored counts per cause avoid rereading earlier accidents."""

    def process_batch(target: Store, batch_df: DataFrame) -> None:
        star = SourceStar(batches.batch_to_source(batch_df, source))
        counts_df = target.append(
            CITY_COUNTS,
            aggregate_city_counts(star, Period(), settings, by=["accident_year"]),
        )
        years = [
            year for (year,) in counts_df.select("accident_year").distinct().collect()
        ]
        predicate = f"{is_in('accident_year', years)} AND state {build_range_predicate(counts_df, 'state')}"
        keys_df = counts_df.select(*_CITY_YEAR).distinct()
        merged_df = _merge_counts(
            target.read(CITY_COUNTS)
            .filter(predicate)
            .join(keys_df, list(_CITY_YEAR), "left_semi")
        )
        target.append(
            CITY_PROFILES,
            build_profiles_from_counts(merged_df, settings, ["accident_year"]),
        )

    merge_fns = {CITY_COUNTS: _merge_counts, CITY_PROFILES: _get_latest_profiles}
    return batches.start(
        "city_profiles", accidents, store, process_batch, merge_fns, interval
    )


def city_profiles(store: Store) -> DataFrame:
    """Return the latest profile for each city and year that meets the minimum accident count."""
    return _get_latest_profiles(store.read(CITY_PROFILES))


def _merge_measures(parts: DataFrame) -> DataFrame:
    """Merge partial rows by accident ID, using max rather than sum so that redelivered rows are not double-counted."""
    agg_exprs = {
        column: f"max({column})"
        for column in VICTIM_MEASURES.columns
        if column != "accident_id"
    }
    return parts.groupBy("accident_id").agg(*alias_columns(**agg_exprs))


def _merge_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*CITY_COUNTS.key).agg(*sum_columns(TALLIES))


def _get_latest_profiles(versions: DataFrame) -> DataFrame:
    agg_exprs = {
        column: f"max_by({column}, accidents)" for column in ("accidents", *FEATURES)
    }
    return versions.groupBy(*_CITY_YEAR).agg(*alias_columns(**agg_exprs))
