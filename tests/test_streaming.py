"""Tests for streaming queries with late-arriving data, redelivery and restarts."""

import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadledger.plans.mining.profiles import ProfileSettings
from roadledger.plans.warehouse import tables
from roadledger.sources.inputs import (
    ACCIDENT_VICTIMS,
    ACCIDENTS,
    RAW_ACCIDENTS,
    ParquetFolder,
)
from roadledger.sources.store import Store
from roadledger.sources.table import Table
from roadledger.streaming import ingest, totals, warehouse
from roadledger.streaming.batches import read_parquet_stream
from tests.made_up import accident, to_arrow_table, make_file_row, write_tables


class FileFeed:
    """A file stream source where each delivery writes one Parquet file, read as one micro-batch."""

    def __init__(self, spark, parent: Path, table: Table):
        self.table = table
        self.folder = parent / f"{table.name}_feed"
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.folder), table, files_per_batch=1
        )

    def deliver(self, *rows: dict) -> None:
        pq.write_table(
            to_arrow_table(self.table, list(rows)),
            self.folder / f"{uuid.uuid4().hex}.parquet",
        )


@pytest.fixture
def source(spark, tmp_path):
    path = write_tables(
        tmp_path / "source",
        accident_victims=[
            {"accident_id": n, "category": "deaths", "quantity": n} for n in (1, 2, 3)
        ],
        cities=[{"city_id": 1, "state": "VL", "city": "Alta"}],
        road_points=[{"point_id": 1, "road": 7, "km": Decimal(1)}],
        places=[{"place_id": 1, "city_id": 1, "point_id": 1}],
    )
    return ParquetFolder(spark, path)


@pytest.fixture
def accidents(spark, tmp_path):
    return FileFeed(spark, tmp_path, ACCIDENTS)


@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_counted_exactly_once_on_failure_before_or_after_commit(
    accidents, source, store, monkeypatch, committed
):
    original_commit = Store.commit

    def failing_commit(self):
        if committed:
            original_commit(self)
        raise ConnectionError("stopped")

    accidents.deliver(
        accident(2, place_id=1), accident(3), accident(4, date(2035, 12, 31))
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Store, "commit", failing_commit)
        totals.start_daily_totals(accidents.stream, source, store).awaitTermination()
    accidents.deliver(accident(1))
    totals.start_daily_totals(accidents.stream, source, store).awaitTermination()
    daily_totals = store.reopened().read(totals.DAILY_TOTALS).collect()
    assert {
        (row.accident_date.year, row.state): (row.accidents, row.deaths)
        for row in daily_totals
    } == {
        (2024, "VL"): (1, 2),
        (2024, None): (2, 4),
        (2035, None): (1, 0),
    }


def test_restart_fails_when_checkpoint_is_missing(accidents, source, store):
    store.notes["last_batch_of_stream"] = {"daily_totals": 0}
    store.commit()
    with pytest.raises(RuntimeError, match="is gone"):
        totals.start_daily_totals(accidents.stream, source, store)


def test_loads_out_of_order_ids_and_skips_duplicates(
    accidents, source, store, monkeypatch
):
    monkeypatch.setattr("roadledger.streaming.batches.COMPACT_EVERY", 2)
    bad_date_row = accident(9, date(1970, 1, 1))
    for batch in (
        [accident(3, place_id=1), bad_date_row],
        [accident(1, place_id=1), accident(3), bad_date_row] * 2,
    ):
        accidents.deliver(*batch)
        warehouse.start_warehouse_load(
            accidents.stream, source, store
        ).awaitTermination()
    store.refresh()
    facts = sorted(store.read(tables.FACTS).collect())
    assert [(fact.source_id, fact.deaths, fact.place_key) for fact in facts] == [
        (3, 3, 1),
        (1, 1, 1),
    ]
    assert store.read(tables.QUARANTINE).count() == 1
    assert len(store.locations()[tables.FACTS.name]) == 1


def test_late_duplicate_with_lower_line_number_supersedes_stored_row(
    spark, tmp_path, source, store
):
    feed = FileFeed(spark, tmp_path, RAW_ACCIDENTS)

    def ingest_and_get_line_numbers(*rows):
        feed.deliver(*rows)
        ingest.start_ingest(feed.stream, source, store).awaitTermination()
        store.refresh()
        valid_df = ingest.read_cleaned_rows(store)
        quarantined_df = store.read(ingest.QUARANTINE)
        return [
            sorted(row.line_no for row in df.collect())
            for df in (valid_df, quarantined_df)
        ]

    batch1 = [
        make_file_row("a.csv", 5, "x"),
        make_file_row("a.csv", 6, "y"),
        make_file_row("a.csv", 7, "z", deaths="?"),
    ]
    assert ingest_and_get_line_numbers(*batch1, make_file_row("a.csv", 8, None)) == [
        [5, 6, 8],
        [7],
    ]
    batch2 = [
        make_file_row("a.csv", 1, "x"),
        make_file_row("a.csv", 2, "y", deaths="?"),
        make_file_row("a.csv", 9, "z"),
    ]
    assert ingest_and_get_line_numbers(*batch2, make_file_row("a.csv", 8, None)) == [
        [1, 8],
        [2, 5, 6, 7, 9],
    ]


def test_victims_may_arrive_before_or_after_their_accident(
    spark, tmp_path, accidents, store, monkeypatch
):
    monkeypatch.setattr("roadledger.streaming.batches.COMPACT_EVERY", 2)
    victims = FileFeed(spark, tmp_path, ACCIDENT_VICTIMS)

    def run_and_get_measures():
        totals.start_victim_measures(
            accidents.stream, victims.stream, store
        ).awaitTermination()
        return [
            (row.deaths, row.injured, row.people)
            for row in totals.victim_measures(store.reopened()).collect()
        ]

    deaths_row = {"accident_id": 1, "category": "deaths", "quantity": 2}
    victims.deliver(deaths_row, {**deaths_row, "accident_id": 404})
    assert run_and_get_measures() == []
    accidents.deliver(accident(1))
    assert run_and_get_measures() == [(2, 0, 2)]
    victims.deliver(
        deaths_row,
        {**deaths_row, "category": "light_injured"},
        {**deaths_row, "category": "pets"},
    )
    assert run_and_get_measures() == [(2, 2, 4)]


def test_city_profile_includes_earlier_batches_once_min_accidents_is_reached(
    accidents, source, store, monkeypatch
):
    monkeypatch.setattr("roadledger.streaming.batches.COMPACT_EVERY", 2)

    def ingest_and_get_profiles(*rows):
        accidents.deliver(*rows)
        totals.start_city_profiles(
            accidents.stream, source, store, ProfileSettings(min_accidents=3)
        ).awaitTermination()
        return [
            (row.accidents, row.top_cause_share)
            for row in totals.city_profiles(store.reopened()).collect()
        ]

    assert (
        ingest_and_get_profiles(
            accident(1, place_id=1), accident(2, place_id=1, cause="Sono")
        )
        == []
    )
    assert ingest_and_get_profiles(
        accident(3, place_id=1, cause=""), accident(4, date(2025, 1, 1), place_id=1)
    ) == [(3, 2 / 3)]


def count_rows_on_disk(store: Store) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(store.root.removeprefix("file:")).rglob("*.parquet")
    )


def test_sparse_victim_batch_avoids_write_amplification(
    spark, tmp_path, accidents, store
):
    victims = FileFeed(spark, tmp_path, ACCIDENT_VICTIMS)
    accidents.deliver(*map(accident, range(40_000)))
    totals.start_victim_measures(
        accidents.stream, victims.stream, store
    ).awaitTermination()
    victims.deliver(
        *(
            {"accident_id": n, "category": "deaths", "quantity": 1}
            for n in range(0, 40_000, 5000)
        )
    )
    for _ in range(2):
        totals.start_victim_measures(
            accidents.stream, victims.stream, store
        ).awaitTermination()
        assert count_rows_on_disk(store) == 40_000 + 8
    assert totals.victim_measures(store.reopened()).selectExpr(
        "count(*)", "sum(deaths)"
    ).first() == (40_000, 8)


def test_late_data_for_past_years_writes_only_affected_counts_and_profiles(
    spark, tmp_path, accidents, store
):
    path = write_tables(
        tmp_path / "many",
        cities=[{"city_id": n, "state": "VL", "city": str(n)} for n in range(500)],
        road_points=[{"point_id": 1, "road": 7, "km": Decimal(1)}],
        places=[{"place_id": n, "city_id": n, "point_id": 1} for n in range(500)],
    )
    source = ParquetFolder(spark, path)
    settings = ProfileSettings(min_accidents=1)
    for accident_ids in (range(10_000), range(10_000, 20_000, 1250)):
        accidents.deliver(
            *(
                accident(n, date(2000 + n // 500 % 20, 1, 1), place_id=n % 500)
                for n in accident_ids
            )
        )
        totals.start_city_profiles(
            accidents.stream, source, store, settings
        ).awaitTermination()
    assert count_rows_on_disk(store) == 2 * (10_000 + 8)
    assert totals.city_profiles(store.reopened()).selectExpr(
        "count(*)", "sum(accidents)"
    ).first() == (10_000, 10_008)
