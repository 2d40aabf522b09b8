"""Merge locations from new files into the stored source geography tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from roadledger.domain import CITY_COLUMNS, LOCATION_COLUMNS, ROAD_POINT_COLUMNS
from roadledger.functions.sql import all_not_null, commas, alias_columns
from roadledger.operators.joins import lookup_join, chain_lookup_joins
from roadledger.operators.merging import insert_if_absent
from roadledger.session import run_in_parallel
from roadledger.sources import inputs
from roadledger.sources.scratch import materialize
from roadledger.sources.store import Store
from roadledger.sources.table import Table, TableSource

# The three source geography tables, merged on their natural keys.
CITIES = replace(inputs.CITIES, key=CITY_COLUMNS, surrogate="city_id")
ROAD_POINTS = replace(inputs.ROAD_POINTS, key=ROAD_POINT_COLUMNS, surrogate="point_id")
PLACES = replace(inputs.PLACES, key=("city_id", "point_id"), surrogate="place_id")


def copy_geography(source: TableSource, store: Store) -> None:
    """Initialise the store's geography tables by copying them from the source."""
    with store.run():
        copy_tasks = (
            partial(store.replace, table, source.read(table))
            for table in (CITIES, ROAD_POINTS, PLACES)
        )
        run_in_parallel(store.spark, *copy_tasks)
        store.commit()


def merge_places(cleaned: DataFrame, store: Store) -> DataFrame:
    """Insert the new cities, road points and places in ``cleaned``; existing rows are never updated.

    Returns each distinct, fully populated input location with its three ids and flags for those this merge inserted.
    """
    incoming = materialize(cleaned.select(*LOCATION_COLUMNS).distinct()).filter(
        all_not_null(LOCATION_COLUMNS)
    )
    with store.run():
        # A place may reference a deleted city or point. Reusing that id would link the orphaned place to a new row.
        max_referenced_ids = (
            store.read(PLACES)
            .selectExpr("coalesce(max(city_id), 0)", "coalesce(max(point_id), 0)")
            .first()
        )
        max_city_id = max(store.highest(CITIES), max_referenced_ids[0])
        max_point_id = max(store.highest(ROAD_POINTS), max_referenced_ids[1])
        max_place_id = store.highest(PLACES)
        run_in_parallel(
            store.spark,
            lambda: insert_if_absent(
                store,
                CITIES,
                incoming.select(*CITY_COLUMNS).distinct(),
                above=max_city_id,
            ),
            lambda: insert_if_absent(
                store,
                ROAD_POINTS,
                incoming.select(*ROAD_POINT_COLUMNS).distinct(),
                above=max_point_id,
            ),
        )
        parent_lookups = (
            (_get_min_id_per_key(store, table), table.key, "inner")
            for table in (CITIES, ROAD_POINTS)
        )
        with_parent_ids = chain_lookup_joins(
            incoming, *parent_lookups, spread_by=commas(LOCATION_COLUMNS)
        )
        insert_if_absent(store, PLACES, with_parent_ids.select(*PLACES.key))
        store.commit()
    inserted_flags = alias_columns(
        new_city=f"city_id > {max_city_id}",
        new_point=f"point_id > {max_point_id}",
        new_place=f"place_id > {max_place_id}",
    )
    with_place_id = lookup_join(
        with_parent_ids,
        _get_min_id_per_key(store, PLACES),
        PLACES.key,
        "inner",
        spread_by=None,
    )
    return with_place_id.select(
        *LOCATION_COLUMNS, "city_id", "point_id", "place_id", *inserted_flags
    )


def _get_min_id_per_key(store: Store, table: Table) -> DataFrame:
    """Return the lowest surrogate key for each natural key, since the source may contain duplicates."""
    return (
        store.read(table)
        .groupBy(*table.key)
        .agg(*alias_columns(**{table.surrogate: f"min({table.surrogate})"}))
    )
