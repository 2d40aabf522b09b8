"""Generate the warehouse's data dictionary and column-level lineage.

Tables, fields, types and edges are derived from the declarations in ``tables`` and ``mappings`` that drive the loads.
Each field is traced one step upstream. The corporate layer has edges from both the source (initial load) and the
staging tables (incremental load). A field with no upstream source fails the load instead of being silently omitted.
"""

import hashlib
import re
from collections.abc import Sequence

from roadledger.plans import transactional
from roadledger.plans.warehouse import tables
from roadledger.plans.warehouse.mappings import (
    TABLE_MAPPINGS,
    GREGORIAN_CALENDAR,
    LOAD_JOB,
    Algorithm,
    ExternalSource,
    Field,
)
from roadledger.session import run_in_parallel
from roadledger.sources.inputs import DICT_ENTRIES, DICT_LINEAGE
from roadledger.sources.store import Store
from roadledger.sources.table import Table

_LINEAGE_METADATA_KEY = "lineage"

# Tables grouped by (subject area, role). Roles use the data dictionary's vocabulary.
SUBJECT_AREAS = {
    ("Staging", "Corporativo"): tables.STAGING,
    ("Corporate layer", "Corporativo"): tables.CORPORATE,
    ("Load findings", "Corporativo"): tables.DATA_QUALITY_TABLES,
    ("Star dimensions", "Dimensão"): tables.DIMENSIONS,
    ("Star facts", "Fato"): tables.FACT_TABLES,
}

# Maps each source field, or group of source fields, to the staging column derived from it.
_STAGING_COLUMNS_BY_SOURCE = {
    tuple(TABLE_MAPPINGS[table].origins(name)): (table, name)
    for table in tables.STAGING
    for name in table.columns
}


def record_lineage(store: Store, system: str) -> None:
    """Write the data dictionary and lineage, unless they are up to date for these tables and this source system."""
    stored_state = store.notes.get(_LINEAGE_METADATA_KEY, {})
    systems = sorted({system, *stored_state.get("systems", [])})
    entries, edges = build_warehouse_metadata(systems)
    current_state = {
        "systems": systems,
        "digest": hashlib.sha256(repr((entries, edges)).encode()).hexdigest(),
    }
    if current_state != stored_state:
        run_in_parallel(
            store.spark,
            lambda: store.replace(
                DICT_ENTRIES, DICT_ENTRIES.of(store.spark, entries).coalesce(1)
            ),
            lambda: store.replace(
                DICT_LINEAGE, DICT_LINEAGE.of(store.spark, edges).coalesce(1)
            ),
        )
        store.notes[_LINEAGE_METADATA_KEY] = current_state


def build_warehouse_metadata(systems: Sequence[str]) -> tuple[list[dict], list[dict]]:
    """Build the data dictionary entries and lineage edges for a warehouse loaded from the given source systems."""
    entries: list[dict] = []
    entry_refs: dict[Field | ExternalSource, list[dict]] = {}

    def add_entry(
        kind: str, name: str, parent_id: int | None = None, **attributes: object
    ) -> int:
        entries.append(
            {
                "entry_id": len(entries) + 1,
                "kind": kind,
                "parent_id": parent_id,
                "name": name,
                **attributes,
            }
        )
        return len(entries)

    for system in systems:
        system_id = add_entry("system", system)
        for table in transactional.SOURCE_TABLES:
            table_id = add_entry(
                "source_table", table.name, system_id, grain=table.grain
            )
            for column, data_type in table.columns.items():
                field_id = add_entry(
                    "source_field", column, table_id, **_parse_data_type(data_type)
                )
                entry_refs.setdefault((table, column), []).append(
                    {"source_field_id": field_id}
                )
    for external in (GREGORIAN_CALENDAR, LOAD_JOB):
        content_id = add_entry(
            "external_content",
            external.content,
            add_entry("external", external.name, cadence="static"),
        )
        entry_refs[external] = [{"external_content_id": content_id}]
    for (subject, role), subject_tables in SUBJECT_AREAS.items():
        subject_id = add_entry("subject", subject)
        for table in subject_tables:
            table_id = add_entry(
                "dw_table",
                table.name,
                subject_id,
                role=role,
                grain=table.grain,
                cadence="each load",
            )
            for column, data_type in table.columns.items():
                field_id = add_entry(
                    "dw_field",
                    column,
                    table_id,
                    role=_get_column_role(table, column),
                    **_parse_data_type(data_type),
                )
                entry_refs[table, column] = [{"dw_field_id": field_id}]

    algorithm_ids: dict[Algorithm | None, int | None] = {None: None}
    edges: list[dict] = []
    for table, column in (
        (table, column) for table in tables.ALL for column in table.columns
    ):
        algorithm = TABLE_MAPPINGS[table].rule(column).algorithm
        if algorithm not in algorithm_ids:
            details = {
                "description": algorithm.description,
                "code_ref": f"roadledger.plans.{algorithm.code}",
            }
            algorithm_ids[algorithm] = add_entry("algorithm", algorithm.name, **details)
        base_edge = {
            "target_field_id": entry_refs[table, column][0]["dw_field_id"],
            "algorithm_id": algorithm_ids[algorithm],
        }
        edges += [
            {**base_edge, **source_ref}
            for origin in _get_upstream_sources(table, column)
            for source_ref in entry_refs[origin]
        ]
    return entries, [
        {"edge_id": edge_id, **edge} for edge_id, edge in enumerate(edges, start=1)
    ]


def _get_upstream_sources(table: Table, column: str) -> list[Field | ExternalSource]:
    if not (origins := TABLE_MAPPINGS[table].origins(column)):
        raise LookupError(f"No mapping says where {table.name}.{column} comes from.")
    if table not in (*tables.CORPORATE, tables.QUARANTINE):
        return origins
    lookup_keys = (
        [tuple(origins)]
        if tuple(origins) in _STAGING_COLUMNS_BY_SOURCE
        else [(origin,) for origin in origins]
    )
    return [
        *origins,
        *(
            _STAGING_COLUMNS_BY_SOURCE[key]
            for key in lookup_keys
            if key in _STAGING_COLUMNS_BY_SOURCE
        ),
    ]


def _get_column_role(table: Table, column: str) -> str:
    return (
        "PK"
        if column in table.primary_key
        else "FK" if column in table.references else "Atributo"
    )


def _parse_data_type(data_type: str) -> dict[str, object]:
    type_name, *type_params = re.findall(r"\w+", data_type)
    return {
        "data_type": type_name,
        **dict(zip(("size", "decimals"), map(int, type_params), strict=False)),
    }
