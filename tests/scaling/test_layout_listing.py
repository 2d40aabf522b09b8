"""Tests for joining facts to their layouts and to corporate-layer columns."""

from roadledger.domain import IN_CALENDAR, LABEL_COLUMNS, NAMED_LOCATION_COLUMNS
from roadledger.plans.warehouse import mart
from roadledger.sources.inputs import ACCIDENTS
from tests.compare import assert_tables_equal
from tests.scaling.plans import get_exchange_columns


def test_layouts_and_times_are_joined_before_facts_are_denormalized(large, loaded):
    store, _ = loaded
    facts = mart.facts_with_layouts(store, from_occurrence=["accident_time"])
    columns = ["accident_id", "accident_time"]
    assert get_exchange_columns(facts, beside="fact_key").isdisjoint(
        [*LABEL_COLUMNS, *NAMED_LOCATION_COLUMNS]
    )
    expected = mart.fill_missing_labels(large.read(ACCIDENTS).filter(IN_CALENDAR))
    assert_tables_equal(
        facts.select(*columns, *LABEL_COLUMNS),
        expected.select(*columns, *LABEL_COLUMNS),
    )
