"""Compare each query's result with the reference SQL in its package's ``duckdb_sql`` module, where defined."""

from importlib import import_module

import pytest

from roadledger.cli import get_named_queries
from roadledger.domain import (
    CITY_COLUMNS,
    LABEL_COLUMNS,
    LOCATION_COLUMNS,
    ROAD_POINT_COLUMNS,
)
from tests.background import submit_selected_queries
from tests.compare import assert_one_to_one, assert_tables_equal, run_sql

# Columns whose values may differ from the reference SQL. Each must map one-to-one to the listed columns.
SURROGATE_KEYS = {
    "upsert_geography": {
        "city_id": CITY_COLUMNS,
        "point_id": ROAD_POINT_COLUMNS,
        "place_id": LOCATION_COLUMNS,
    },
    "load_corporate_layer": {"occurrence_key": ["source_id"]},
    "initial_warehouse_load": {
        "fact_key": ["accident_id"],
        "place_key": LOCATION_COLUMNS,
        "class_key": LABEL_COLUMNS,
    },
    "build_layout_bridge": {"fact_key": ["accident_id"]},
    "bootstrap_if_empty": {"clusters": ["facts"], "rules": ["facts"]},
}


def get_reference_sql(query) -> str | None:
    module = import_module(query.__module__.replace(".queries", ".duckdb_sql"))
    return getattr(module, query.__name__.upper(), None)


@pytest.fixture(scope="module")
def results(request, spark, folders):
    yield from submit_selected_queries(request, spark, folders)


@pytest.fixture(scope="module")
def unbroadcast_results(request, unbroadcast, folders):
    yield from submit_selected_queries(request, unbroadcast, folders)


@pytest.mark.parametrize("tables", ["given", "awkward", "empty"])
@pytest.mark.parametrize(
    "query",
    [query for query in get_named_queries().values() if get_reference_sql(query)],
)
def test_query_matches_reference_sql(results, folders, query, tables):
    actual = results[query, tables].result()
    surrogate_keys = SURROGATE_KEYS.get(query.__name__, {})
    assert_tables_equal(
        actual, run_sql(get_reference_sql(query), folders[tables]), free=surrogate_keys
    )
    assert actual.num_rows or tables == "empty"
    for key, columns in surrogate_keys.items():
        assert_one_to_one(actual, key, columns)
    generated_keys = [key for key in surrogate_keys if key.endswith("_key")]
    assert all(
        value is None or value > 0
        for key in generated_keys
        for value in actual[key].to_pylist()
    )
