"""Tests for the columns shuffled when loading the warehouse and listing its facts."""

from roadledger.domain import LABEL_COLUMNS, NAMED_LOCATION_COLUMNS
from roadledger.plans.warehouse import mart
from tests.scaling.plans import get_exchange_columns


def test_accident_place_join_does_not_shuffle_unencoded_labels(loaded):
    _, writes = loaded
    assert get_exchange_columns(writes["occurrences"]).isdisjoint(LABEL_COLUMNS)


def test_facts_are_denormalized_after_last_shuffle(loaded):
    store, _ = loaded
    assert get_exchange_columns(mart.list_facts(store), beside="fact_key").isdisjoint(
        [*LABEL_COLUMNS, *NAMED_LOCATION_COLUMNS]
    )
