"""Test warehouse loads across reruns, interruptions and source changes."""

import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path
from pkgutil import resolve_name

import pytest

from roadledger.operators.constraints import IntegrityError
from roadledger.plans.bootstrap import bootstrap
from roadledger.plans.mining.job import MiningSettings
from roadledger.plans.mining.tables import CITY_SEGMENTS
from roadledger.plans.warehouse import audit, loads, mart, tables
from roadledger.plans.warehouse.duckdb_sql import INITIAL_WAREHOUSE_LOAD
from roadledger.plans.warehouse.lineage import build_warehouse_metadata
from roadledger.sources.inputs import DICT_ENTRIES, ParquetFolder
from roadledger.sources.lock import StoreBusyError
from roadledger.sources.store import Store
from tests.compare import assert_tables_equal, run_sql
from tests.made_up import accident, write_tables

IGNORED_COLUMNS = ["load_run", "fact_key", "place_key", "class_key"]

# Place IDs 1 and 2 refer to the same location; 9 sorts after 10 as a string; accident 30 is outside the calendar range.
ACCIDENTS = [
    accident(-1, place_id=1, cause=""),
    accident(9, place_id=404),
    accident(10, date(2001, 1, 1), place_id=2),
    accident(11, place_id=3, cause="Sono"),
    accident(30, date(1970, 1, 1)),
]


def create_source(
    spark, folder: Path, accidents: list[dict], description: str
) -> ParquetFolder:
    catalog_keys = [("state", "TZ"), ("category", "deaths")]
    path = write_tables(
        folder,
        accidents=accidents,
        accident_victims=[
            {"accident_id": n, "category": "deaths", "quantity": n}
            for n in (9, 10, 30, 77)
        ],
        accident_layouts=[
            {"accident_id": n, "layout": "Reta"} for n in (-1, -1, 11, 30)
        ],
        cities=[
            {"city_id": n, "state": "VL", "city": name}
            for n, name in enumerate(["Alta", "Alta", "Nova"], 1)
        ],
        road_points=[{"point_id": 1, "road": 7, "km": Decimal(1)}],
        places=[{"place_id": n, "city_id": n, "point_id": 1} for n in (1, 2, 3)],
        catalog_entries=[
            {"catalog_name": name, "code": code, "description": description}
            for name, code in catalog_keys
        ],
    )
    return ParquetFolder(spark, path)


@pytest.fixture(scope="module")
def earlier(spark, tmp_path_factory):
    return create_source(
        spark, tmp_path_factory.mktemp("earlier"), ACCIDENTS[:2], "old"
    )


@pytest.fixture(scope="module")
def later(spark, tmp_path_factory):
    return create_source(spark, tmp_path_factory.mktemp("later"), ACCIDENTS, "new")


@pytest.fixture(scope="module")
def history(spark, earlier, later, tmp_path_factory) -> dict[str, Store]:
    """Return the warehouse version after each step of a load that is interrupted twice. Each step reopens the store."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    steps = {
        "initial": lambda store: loads.initial_load(earlier, store),
        "staged": lambda store: loads.stage_increment(later, store),
        "integrated": loads.integrate_increment,
        "finished": loads.finish_increment,
        "repeated": lambda store: loads.incremental_load(later, store),
        "reloaded": lambda store: loads.initial_load(later, store),
    }
    versions = {}
    for name, step in steps.items():
        versions[name] = Store(spark, root)
        step(versions[name])
    return versions


@pytest.mark.parametrize("step", ["finished", "repeated", "reloaded"])
def test_all_load_modes_produce_same_facts(history, later, step):
    assert_tables_equal(
        mart.list_facts(history[step]),
        run_sql(INITIAL_WAREHOUSE_LOAD, later.path),
        free=IGNORED_COLUMNS,
    )
    assert [
        row.accident_id for row in history[step].read(tables.QUARANTINE).collect()
    ] == [30]


def test_staging_contains_only_new_rows_and_persists_until_load_finishes(history):
    store = history["integrated"]
    assert sorted(
        row.accident_id for row in store.read(tables.STAGED_ACCIDENTS).collect()
    ) == [10, 11, 30]
    assert sorted(
        row.accident_id for row in store.read(tables.STAGED_VICTIMS).collect()
    ) == [10, 30]
    assert not any(map(history["finished"].holds, tables.STAGING))


def test_control_totals_detect_stale_star_schema(history):
    totals = [
        audit.compute_control_totals(history[step]).first()
        for step in ("integrated", "finished")
    ]
    assert [(row.occurrences, row.facts, row.unmatched) for row in totals] == [
        (4, 2, 2),
        (4, 4, 0),
    ]


def test_incremental_load_only_appends_files(history):
    before = history["initial"].locations()
    after = history["finished"].locations()
    for table in {*tables.CORPORATE, *tables.STAR} - {tables.CATALOGS}:
        assert set(before[table.name]) <= set(after[table.name])


def test_dimension_keys_are_stable_across_runs_and_reloads(history):
    facts = {
        row.source_id: row for row in history["finished"].read(tables.FACTS).collect()
    }
    assert (facts[-1].load_run, facts[10].load_run) == (1, 2)
    assert (facts[-1].place_key, facts[-1].class_key) == (
        facts[10].place_key,
        facts[10].class_key,
    )
    assert min(facts[10].fact_key, facts[11].fact_key) > max(
        facts[-1].fact_key, facts[9].fact_key
    )
    assert all(
        fact.source_system == "database" and fact.loaded_at for fact in facts.values()
    )
    for table in (tables.DIM_PLACE, tables.DIM_CLASS):
        assert_tables_equal(
            history["reloaded"].read(table), history["finished"].read(table)
        )


def test_only_category_descriptions_are_overwritten(history):
    descriptions = {
        row.code: row.description
        for row in history["finished"].read(tables.CATALOGS).collect()
    }
    assert descriptions == {"TZ": "old", "deaths": "new"}


def test_broken_source_references_are_reported(history):
    findings = {
        row[1:] for row in audit.read_load_findings(history["reloaded"]).collect()
    }
    assert {
        ("accidents", 9, "place_id", "404", "broken_reference", 1),
        ("accident_victims", 77, "accident_id", "77", "broken_reference", 1),
        ("accident_layouts", -1, "layout", "Reta", "broken_reference", 2),
        ("accidents", 30, "accident_date", "1970-01-01", "quarantined", 1),
    } <= findings
    assert ("accident_victims", 10, "accident_id") not in {
        finding[:3] for finding in findings
    }


def test_other_source_systems_are_documented_and_preserved_on_reload(
    spark, history, earlier, later, tmp_path
):
    shutil.copytree(history["reloaded"].root.removeprefix("file:"), tmp_path / "copy")
    store = Store(spark, str(tmp_path / "copy"))
    loads.add_source_system(earlier, store, "files")
    systems = store.read(DICT_ENTRIES).filter("kind = 'system'").collect()
    assert {entry.name for entry in systems} == {"database", "files"}

    loads.finish_increment(store)
    file_facts = mart.facts_with_layouts(store, "source_system = 'files'").toArrow()
    summary = loads.initial_load(later, store, "database")
    assert (
        summary.accidents_read,
        summary.quarantined,
        summary.facts,
        summary.bridge_rows,
    ) == (5, 1, 4, 3)
    assert_tables_equal(
        mart.facts_with_layouts(store, "source_system = 'files'"), file_facts
    )
    row_counts = [
        store.read(table).count()
        for table in (*tables.OCCURRENCE_TABLES, *tables.FACT_TABLES)
    ]
    assert file_facts.num_rows == 2 and row_counts == [
        4 + 2,
        2 + 1,
        3 + 2,
        4 + 2,
        3 + 2,
    ]


def test_metadata_covers_all_written_tables_and_code_refs_resolve(history):
    entries, _ = build_warehouse_metadata(["database"])
    written_tables = {
        name
        for version in history.values()
        for name in version.locations()
        if not name.startswith("dict_")
    }
    assert written_tables == {
        entry["name"] for entry in entries if entry["kind"] == "dw_table"
    }
    assert all(
        callable(resolve_name(entry["code_ref"]))
        for entry in entries
        if entry["kind"] == "algorithm"
    )


def test_rejects_concurrent_load(store, later):
    with store.run(), pytest.raises(StoreBusyError):
        loads.incremental_load(later, store.reopened())


def test_skipped_bootstrap_modifies_no_files(history, later):
    store = history["reloaded"].reopened()
    folder = Path(store.root.removeprefix("file:"))
    mtimes_before = {path: path.stat().st_mtime_ns for path in folder.rglob("*")}
    assert not bootstrap(later, store, MiningSettings())
    assert {
        path: path.stat().st_mtime_ns for path in folder.rglob("*")
    } == mtimes_before


def test_integrity_error_blocks_publishing_and_mining(store, later, monkeypatch):
    monkeypatch.setattr(mart, "refresh_places", lambda store, places: None)
    with pytest.raises(IntegrityError, match=r"fact_accidents\(place_key\): 3 rows"):
        bootstrap(later, store, MiningSettings())
    assert store.version == 0 and not store.holds(CITY_SEGMENTS)
