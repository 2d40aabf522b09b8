"""The corporate layer: a normalized, append-only model of the accidents from all source systems.

These steps write to the store without committing; ``loads`` defines the transaction boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame

from roadledger.domain import (
    CITY_COLUMNS,
    IN_CALENDAR,
    LABEL_COLUMNS,
    NAMED_LOCATION_COLUMNS,
    OUTSIDE_CALENDAR,
    ROAD_POINT_COLUMNS,
)
from roadledger.functions.sql import literal, alias_columns
from roadledger.operators.coding import dictionary_encoded_lookup
from roadledger.operators.joins import sort_merge_join, lookup_join, chain_lookup_joins
from roadledger.operators.merging import insert_if_absent, upsert
from roadledger.operators.numbering import surrogate_key_expr
from roadledger.plans.warehouse import tables
from roadledger.plans.warehouse.days import calendar_days
from roadledger.plans.warehouse.extract import Extract
from roadledger.plans.warehouse.mappings import build_column_expressions, project
from roadledger.session import run_in_parallel
from roadledger.sources.scratch import materialize
from roadledger.sources.store import Store
from roadledger.sources.table import Table


def watermark(store: Store, system: str) -> int | None:
    """Return the highest source id loaded for the source system, or None if it has no occurrences."""
    system_loads_df = store.read(tables.LOADS).filter(
        f"source_system = {literal(system)}"
    )
    return system_loads_df.selectExpr("max(highest_source_id)").first()[0]


def integrate(store: Store, extract: Extract, system: str, load_run: int) -> None:
    """Load the extract's catalogs, geography, occurrences and child rows; quarantine accidents outside the calendar."""
    audit_values = {"system": system, "load_run": load_run}
    quarantined_df = project(
        tables.QUARANTINE, extract.accidents.filter(OUTSIDE_CALENDAR), **audit_values
    )
    run_in_parallel(
        store.spark,
        lambda: _append_occurrences(store, extract, audit_values),
        lambda: insert_if_absent(store, tables.QUARANTINE, quarantined_df),
        lambda: _sync_catalogs_if_changed(store, extract.catalog_entries),
    )


def sync_catalogs(store: Store, entries_df: DataFrame) -> DataFrame:
    """Upsert catalog entries, updating only victim category descriptions, and return the rows written."""
    return upsert(
        store, tables.CATALOGS, entries_df, update_when="catalog_name = 'category'"
    )


def merge_geography(store: Store, places_df: DataFrame) -> DataFrame:
    """Insert missing states, cities, roads, points and places; return the source ``place_id`` to ``place_key`` mapping.

    The hierarchy is resolved on distinct places, so the much larger accidents table needs only one single-key join.
    """
    places_df = materialize(places_df)

    def merge_hierarchy(
        parent: Table,
        parent_columns: list[str],
        child: Table,
        natural_key: tuple[str, ...],
    ) -> None:
        insert_if_absent(store, parent, places_df.select(*parent_columns).distinct())
        child_df = places_df.select(*natural_key).distinct()
        insert_if_absent(
            store,
            child,
            lookup_join(
                child_df,
                store.read(parent),
                parent.key,
                "inner",
                spread_by=natural_key[1],
            ),
        )

    run_in_parallel(
        store.spark,
        partial(
            merge_hierarchy,
            tables.STATES,
            ["state", "state_name"],
            tables.CITIES,
            CITY_COLUMNS,
        ),
        partial(
            merge_hierarchy, tables.ROADS, ["road"], tables.POINTS, ROAD_POINT_COLUMNS
        ),
    )
    lookups = (
        (_read_cities(store).select(*CITY_COLUMNS, "city_key"), CITY_COLUMNS, "inner"),
        (_read_road_points(store), ROAD_POINT_COLUMNS, "inner"),
    )
    resolved_df = materialize(
        chain_lookup_joins(places_df, *lookups, spread_by="place_id").select(
            "place_id", *tables.PLACES.key
        )
    )
    insert_if_absent(store, tables.PLACES, resolved_df.drop("place_id").distinct())
    place_keys_df = lookup_join(
        resolved_df,
        store.read(tables.PLACES),
        tables.PLACES.key,
        "inner",
        spread_by=None,
    )
    return place_keys_df.select("place_id", "place_key")


def spelled_out_places(
    store: Store, place_keys_df: DataFrame | None = None
) -> DataFrame:
    """Return each ``place_key`` with its state, state name, city, road and km, filtered to ``place_keys_df`` if given."""
    places_df = store.read(tables.PLACES)
    if place_keys_df is not None:
        places_df = places_df.join(
            place_keys_df.select("place_key").distinct(), "place_key", "left_semi"
        )
    lookups = (
        (_read_cities(store), "city_key", "inner"),
        (_read_road_points(store), "point_key", "inner"),
    )
    return chain_lookup_joins(places_df, *lookups, spread_by="place_key").select(
        "place_key", *NAMED_LOCATION_COLUMNS
    )


def append_keyed(store: Store, table: Table, accidents_df: DataFrame) -> DataFrame:
    """Append accidents with new surrogate keys above the current maximum, and return the rows written."""
    return store.append(
        table,
        accidents_df.selectExpr(
            "*", f"{surrogate_key_expr(store.highest(table))} AS {table.surrogate}"
        ),
    )


def append_children(
    store: Store, table: Table, child_df: DataFrame, parent_keys_df: DataFrame
) -> None:
    """Append child rows with their accident's surrogate key from ``parent_keys_df``, dropping unmatched rows."""
    store.append(table, sort_merge_join(child_df, parent_keys_df, "accident_id"))


def _append_occurrences(
    store: Store, extract: Extract, audit_values: dict[str, str | int]
) -> None:
    accidents_df = extract.accidents.filter(IN_CALENDAR)
    referenced_places_df = extract.places.join(
        accidents_df.select("place_id").distinct(), "place_id"
    )
    enriched_df = dictionary_encoded_lookup(
        accidents_df,
        merge_geography(store, referenced_places_df),
        "place_id",
        LABEL_COLUMNS,
        spread_by="accident_id",
    )
    written_df = append_keyed(
        store,
        tables.OCCURRENCES,
        project(tables.OCCURRENCES, enriched_df, **audit_values),
    )
    parent_keys_df = written_df.selectExpr("source_id AS accident_id", "occurrence_key")
    aggregations = {
        name: expression
        for name, expression in build_column_expressions(tables.LOADS).items()
        if name not in tables.LOADS.key
    }
    summary_df = written_df.groupBy(*tables.LOADS.key).agg(
        *alias_columns(**aggregations)
    )
    run_in_parallel(
        store.spark,
        lambda: store.append(tables.LOADS, summary_df),
        lambda: append_children(
            store, tables.OCCURRENCE_VICTIMS, extract.victims, parent_keys_df
        ),
        lambda: append_children(
            store, tables.OCCURRENCE_LAYOUTS, extract.layouts, parent_keys_df
        ),
    )


def _sync_catalogs_if_changed(store: Store, entries_df: DataFrame) -> None:
    if not store.holds(tables.CALENDAR):
        store.replace(tables.CALENDAR, calendar_days(store.spark))
    if (
        not store.holds(tables.CATALOGS)
        or not entries_df.subtract(store.read(tables.CATALOGS)).isEmpty()
    ):
        sync_catalogs(store, entries_df)


def _read_cities(store: Store) -> DataFrame:
    return lookup_join(
        store.read(tables.CITIES),
        store.read(tables.STATES),
        "state_key",
        "inner",
        spread_by="city_key",
    )


def _read_road_points(store: Store) -> DataFrame:
    return lookup_join(
        store.read(tables.POINTS),
        store.read(tables.ROADS),
        "road_key",
        "inner",
        spread_by="point_key",
    )
