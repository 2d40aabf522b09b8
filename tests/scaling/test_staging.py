"""Tests for the columns shuffled when staging an incremental extract."""

from roadledger.domain import LABEL_COLUMNS
from roadledger.plans.warehouse.extract import (
    extract_incremental,
    stage,
    read_staged_extract,
)
from roadledger.sources.inputs import ACCIDENTS
from roadledger.sources.store import Store
from tests.compare import assert_tables_equal
from tests.scaling.plans import get_exchange_columns, recorded_writes


def test_staging_does_not_shuffle_unencoded_labels(large):
    store = Store.temporary(large.spark, "staging")
    columns = ["accident_id", *LABEL_COLUMNS]
    with recorded_writes() as writes:
        stage(store, extract_incremental(large))
    assert get_exchange_columns(writes["staged_accidents"]).isdisjoint(LABEL_COLUMNS)
    assert_tables_equal(
        read_staged_extract(store).accidents.select(*columns),
        large.read(ACCIDENTS).select(*columns),
    )
