"""Load the data dictionary into one typed table per entry kind."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from roadledger.functions.sql import is_in, sum_columns
from roadledger.operators.frames import union_all
from roadledger.plans.dictionary.checks import validate_edges, validate_entries
from roadledger.plans.dictionary.model import OWNER_KINDS, filter_by_kind
from roadledger.session import run_in_parallel
from roadledger.sources.inputs import DICT_ENTRIES, DICT_LINEAGE
from roadledger.sources.store import Store
from roadledger.sources.table import Table, TableSource

# Kind-specific columns, in addition to the ID, name, description and, where applicable, parent ID.
_ATTRIBUTES = {
    "system": (),
    "source_table": (),
    "source_field": ("data_type", "size", "decimals"),
    "subject": (),
    "dw_table": ("role", "grain", "cadence"),
    "dw_field": ("role", "data_type", "size", "decimals"),
    "external": ("cadence",),
    "external_content": (),
    "algorithm": ("code_ref",),
}


def _build_kind_table(kind: str) -> Table:
    columns = (
        "entry_id",
        *(["parent_id"] if kind in OWNER_KINDS else []),
        "name",
        "description",
        *_ATTRIBUTES[kind],
    )
    return Table(
        f"catalog_{kind}s",
        {column: DICT_ENTRIES.columns[column] for column in columns},
        key=("entry_id",),
    )


KIND_TABLES = {kind: _build_kind_table(kind) for kind in _ATTRIBUTES}
LINEAGE = replace(DICT_LINEAGE, name="catalog_lineage")
UNKNOWN_ENTRIES = replace(DICT_ENTRIES, name="catalog_unknown_entries")
FINDINGS = Table(
    "catalog_findings", {"entry_id": "bigint", "edge_id": "bigint", "problem": "string"}
)


def load_dictionary(source: TableSource, store: Store) -> None:
    """Overwrite the catalog in one commit. Invalid rows are reported but loaded; unknown entry kinds are quarantined."""
    entries = source.read(DICT_ENTRIES)
    edges = source.read(DICT_LINEAGE)
    outputs = {
        table: filter_by_kind(entries, kind) for kind, table in KIND_TABLES.items()
    }
    outputs |= {
        LINEAGE: edges,
        UNKNOWN_ENTRIES: entries.filter(f"NOT {is_in('kind', KIND_TABLES)}"),
    }
    with store.run():
        run_in_parallel(
            store.spark,
            lambda: store.replace(
                FINDINGS,
                union_all([validate_entries(entries), validate_edges(entries, edges)]),
            ),
            *(partial(store.replace, table, df) for table, df in outputs.items()),
        )
        store.commit()


def compute_catalog_totals(store: Store) -> DataFrame:
    """Return the five totals for the data dictionary dashboard as a single row."""
    tables_by_metric = {
        f"{kind}s": KIND_TABLES[kind]
        for kind in ("dw_table", "dw_field", "source_table", "algorithm")
    }
    tables_by_metric["lineage_rows"] = LINEAGE
    indicators = union_all(
        store.read(table).selectExpr(f"1 AS {metric}")
        for metric, table in tables_by_metric.items()
    )
    return indicators.agg(*sum_columns(tables_by_metric)).fillna(0)
