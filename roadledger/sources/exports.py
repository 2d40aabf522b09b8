"""CSV exports at fixed paths in a store, for consumers that are unaware of store versions."""

from pyspark.sql import DataFrame

from roadledger.sources.folder import Folder
from roadledger.sources.scratch import (
    NO_SUCCESS_MARKER,
    new_scratch_path,
    scratch_scope,
)
from roadledger.sources.store import Store
from roadledger.sources.table import Table

# Escape quotes by doubling them and preserve whitespace, so strings round-trip unchanged.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def get_export_path(table: Table) -> str:
    """Return the table's export path, relative to the store root."""
    return f"exports/{table.name}.csv"


def write_export(store: Store, table: Table, rows: DataFrame) -> None:
    """Overwrite the table's export with ``rows`` as one CSV file with a header. Meant for reports, not fact tables.

    Spark writes part files in parallel, which are then streamed into the target file. Spark's own overwrite mode would
    delete a directory under the user's path, including any unrelated files in it.
    """
    with scratch_scope(store.spark):
        parts_folder = Folder(store.spark, new_scratch_path(store.spark, "export"))
        table.conform(rows).write.options(**_CSV_OPTIONS, **NO_SUCCESS_MARKER).csv(
            parts_folder.uri
        )
        Folder(store.spark, store.root).rewrite(
            get_export_path(table),
            ",".join(table.columns) + "\n",
            parts_folder,
            "part-*",
        )


def read_export(store: Store, table: Table) -> DataFrame:
    """Read the table's CSV export."""
    reader = store.spark.read.options(header=True, multiLine=True, **_CSV_OPTIONS)
    return reader.csv(f"{store.root}/{get_export_path(table)}", table.ddl)
