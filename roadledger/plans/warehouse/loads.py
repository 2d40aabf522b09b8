"""Entry points for the warehouse loads. Each holds the store's lock, so only one runs at a time."""

from functools import partial

from roadledger.functions.sql import literal
from roadledger.operators.constraints import declared_foreign_keys, validate_constraints
from roadledger.operators.joins import sort_merge_join
from roadledger.plans.warehouse import corporate, tables
from roadledger.plans.warehouse.audit import broken_references
from roadledger.plans.warehouse.extract import (
    Extract,
    extract_incremental,
    stage,
    read_staged_extract,
)
from roadledger.plans.warehouse.lineage import record_lineage
from roadledger.plans.warehouse.mappings import project
from roadledger.plans.warehouse.mart import load_star_increment
from roadledger.plans.warehouse.summary import LoadSummary, summarise
from roadledger.session import run_in_parallel
from roadledger.sources.store import Store
from roadledger.sources.table import Table, TableSource

DEFAULT_SYSTEM = "database"

_LOAD_RUN = "load_run"
_PENDING_INCREMENT = "unfinished_increment"


def initial_load(
    source: TableSource, store: Store, system: str = DEFAULT_SYSTEM
) -> LoadSummary:
    """Fully reload the system's occurrences and facts from the source, leaving other systems' rows unchanged.

    Geography and dimension keys are preserved. Both layers are published in one commit, and only if the star schema
    passes its uniqueness and foreign key checks.
    """
    with store.run():
        extract, previous_max_key = _replace_corporate(source, store, system)
        load_star_increment(store)
        summary, _ = run_in_parallel(
            store.spark,
            lambda: summarise(
                store, extract, store.notes[_LOAD_RUN], None, previous_max_key
            ),
            # Skip the uniqueness check on the bridge table: it has one row per source row, including duplicates.
            lambda: validate_constraints(
                store,
                [*tables.DIMENSIONS, tables.FACTS],
                declared_foreign_keys(tables.STAR),
            ),
        )
        store.commit()
        return summary


def run_corporate_load(
    source: TableSource, store: Store, system: str = DEFAULT_SYSTEM
) -> None:
    """Run only the corporate step of ``initial_load``. The system has no facts until the next incremental load."""
    with store.run():
        _replace_corporate(source, store, system)
        store.commit()


def add_source_system(source: TableSource, store: Store, system: str) -> None:
    """Append another system's accidents to the corporate layer, reusing its geography without rewriting existing data."""
    with store.run():
        extract = extract_incremental(
            source.snapshot(), corporate.watermark(store, system)
        )
        run_in_parallel(
            store.spark,
            partial(
                corporate.integrate, store, extract, system, allocate_load_run(store)
            ),
            partial(record_lineage, store, system),
        )
        validate_constraints(store, [tables.OCCURRENCES])
        store.commit()


def incremental_load(
    source: TableSource, store: Store, system: str = DEFAULT_SYSTEM
) -> LoadSummary:
    """Finish any interrupted load, then load accidents above the system's watermark (its highest stored source id).

    Late-arriving accidents with a lower id are missed; the streaming load does not have this limitation.
    """
    with store.run():
        finish_increment(store)
        previous_max_key = store.highest(tables.OCCURRENCES)
        extract, watermark = stage_increment(source, store, system)
        finish_increment(store)
        return summarise(
            store, extract, store.notes[_LOAD_RUN], watermark, previous_max_key
        )


def stage_increment(
    source: TableSource, store: Store, system: str = DEFAULT_SYSTEM
) -> tuple[Extract, int | None]:
    """Allocate a load run number and stage any accidents above the watermark (the increment's first commit).

    Returns the extract and the watermark.
    """
    with store.run():
        watermark = corporate.watermark(store, system)
        load_run = allocate_load_run(store)
        extract = extract_incremental(source.snapshot(), watermark)
        if not extract.accidents.isEmpty():
            run_in_parallel(
                store.spark,
                partial(stage, store, extract),
                partial(record_lineage, store, system),
            )
            store.notes[_PENDING_INCREMENT] = {
                "system": system,
                "load_run": load_run,
                "integrated": False,
            }
            extract = read_staged_extract(store)
        store.commit()
        return extract, watermark


def integrate_increment(store: Store) -> None:
    """Load the staged rows into the corporate layer, advancing the watermark (the increment's second commit)."""
    with store.run():
        increment = store.notes.get(_PENDING_INCREMENT)
        if increment and not increment["integrated"]:
            corporate.integrate(
                store,
                read_staged_extract(store),
                increment["system"],
                increment["load_run"],
            )
            increment["integrated"] = True
            store.commit()


def finish_increment(store: Store) -> None:
    """Run the remaining steps of a staged increment using only stored state. Staging tables are cleared last."""
    with store.run():
        integrate_increment(store)
        if store.highest(tables.FACTS) < store.highest(tables.OCCURRENCES):
            load_star_increment(store)
            store.commit()
        if store.notes.pop(_PENDING_INCREMENT, None):
            store.clear(*tables.STAGING)
            store.commit()


def allocate_load_run(store: Store) -> int:
    """Allocate the next load run number, which identifies the rows written by that load."""
    store.notes[_LOAD_RUN] = store.notes.get(_LOAD_RUN, 0) + 1
    return store.notes[_LOAD_RUN]


def _replace_corporate(
    source: TableSource, store: Store, system: str
) -> tuple[Extract, int]:
    """Reload the system; return the extract and the other systems' max occurrence key, above which new keys start."""
    store.clear(*tables.STAGING)
    store.notes.pop(_PENDING_INCREMENT, None)
    table_groups = (
        tables.OCCURRENCE_TABLES,
        tables.FACT_TABLES,
        [tables.LOADS],
        *([table] for table in tables.DATA_QUALITY_TABLES),
    )
    run_in_parallel(
        store.spark,
        *(
            partial(_delete_system_rows, store, system, *table_group)
            for table_group in table_groups
        ),
    )
    source, previous_max_key = source.snapshot(), store.highest(tables.OCCURRENCES)
    extract = extract_incremental(source)

    def record_broken_references() -> None:
        violations_df = project(
            tables.BROKEN_REFERENCES, broken_references(source), system=system
        )
        store.append(tables.BROKEN_REFERENCES, violations_df)

    run_in_parallel(
        store.spark,
        partial(corporate.integrate, store, extract, system, allocate_load_run(store)),
        record_broken_references,
        partial(record_lineage, store, system),
    )
    return extract, previous_max_key


def _delete_system_rows(
    store: Store, system: str, table: Table, *children: Table
) -> None:
    """Delete the system's rows from the table and cascade the delete to its child tables."""
    is_other_system = f"source_system <> {literal(system)}"
    if not store.holds(table) or store.read(table).filter(is_other_system).isEmpty():
        store.clear(table, *children)
    elif not store.read(table).filter(f"NOT {is_other_system}").isEmpty():
        store.replace(table, store.read(table).filter(is_other_system))
        for child in children:
            store.replace(
                child,
                sort_merge_join(
                    store.read(child), store.read(table), table.surrogate, "left_semi"
                ),
            )
