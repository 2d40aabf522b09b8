"""Tests for the columns shuffled when loading by file year."""

from roadledger.domain import LABEL_COLUMNS
from roadledger.plans.ingest import screening, tables, yearly
from roadledger.sources.inputs import FILE_ORDER, LABEL_FIXES, RAW_ACCIDENTS
from roadledger.sources.store import Store
from tests.compare import assert_tables_equal
from tests.scaling.plans import get_exchange_columns, recorded_writes


def test_yearly_load_does_not_shuffle_unencoded_labels(large):
    raw_df = large.read(RAW_ACCIDENTS)
    store = Store.temporary(large.spark, "years")
    with recorded_writes() as writes:
        yearly.load_years(raw_df, large, store, stop_after=0)
    assert get_exchange_columns(writes["screened_rows"]).isdisjoint(LABEL_COLUMNS)
    expected = screening.normalize_labels(
        screening.accepted_rows(raw_df), large.read(LABEL_FIXES)
    )
    assert_tables_equal(
        store.read(tables.VALIDATED_ROWS).select(*FILE_ORDER, *LABEL_COLUMNS),
        expected.select(*FILE_ORDER, *LABEL_COLUMNS),
    )
