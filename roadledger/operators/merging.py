"""Inserts, upserts and running totals on stored tables, matched by each table's natural key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.sql import sum_columns
from roadledger.operators.joins import lookup_join
from roadledger.operators.numbering import surrogate_key_expr
from roadledger.sources.scratch import materialize
from roadledger.sources.store import Store
from roadledger.sources.table import Table


def insert_if_absent(
    store: Store, table: Table, source_df: DataFrame, above: int = 0
) -> DataFrame:
    """Insert the source rows whose key is not yet in the table and return them as written.

    ``source_df`` must have one row per key. Generated surrogate keys are greater than both ``above`` and all existing
    surrogate keys. Existing rows are never modified.
    """
    new_rows = lookup_join(
        source_df, store.read(table), table.key, "left_anti", spread_by=None
    )
    if table.surrogate and table.surrogate not in source_df.columns:
        new_rows = new_rows.selectExpr(
            "*",
            f"{surrogate_key_expr(max(store.highest(table), above))} AS {table.surrogate}",
        )
    return store.append(table, new_rows)


def upsert(
    store: Store, table: Table, source_df: DataFrame, update_when: str = "true"
) -> DataFrame:
    """Insert rows with new keys and update existing rows where the source row satisfies ``update_when``.

    Updated rows keep their surrogate keys. Returns the rows written, each with its ``action``: ``inserted`` or
    ``updated``.
    """
    if not store.holds(table):
        return insert_if_absent(store, table, source_df).selectExpr(
            "*", "'inserted' AS action"
        )
    existing_keys = store.read(table).selectExpr(
        *table.key, f"{table.surrogate or 0} AS _stored"
    )
    changes = lookup_join(source_df, existing_keys, table.key, spread_by=None).filter(
        f"_stored IS NULL OR ({update_when})"
    )
    if table.surrogate:
        new_key_expr = (
            table.surrogate
            if table.surrogate in source_df.columns
            else surrogate_key_expr(store.highest(table))
        )
        changes = changes.withColumn(
            table.surrogate, F.expr(f"coalesce(_stored, {new_key_expr})")
        )
    changes = materialize(
        changes.selectExpr(
            *table.columns, "IF(_stored IS NULL, 'inserted', 'updated') AS action"
        )
    )
    overwrite_rows(store, table, changes)
    return changes


def overwrite_rows(store: Store, table: Table, source_df: DataFrame) -> None:
    """Write ``source_df`` to the table, replacing any existing rows with the same keys."""
    store.merge(
        table,
        source_df,
        lambda old, new: old.join(new, list(table.key), "left_anti").unionByName(new),
    )


def increment_totals(store: Store, table: Table, increments: DataFrame) -> None:
    """Add ``increments`` to the stored totals, summing every non-key column."""
    measures = sum_columns(
        column for column in table.columns if column not in table.key
    )
    store.merge(
        table,
        increments,
        lambda old, new: old.unionByName(new).groupBy(*table.key).agg(*measures),
    )


def with_merge_actions(store: Store, table: Table, changes: DataFrame) -> DataFrame:
    """Return every stored row with its ``action`` from the upsert result ``changes``, or ``kept`` if untouched."""
    actions = changes.select(*table.key, "action")
    return (
        store.read(table)
        .join(actions, list(table.key), "left")
        .fillna({"action": "kept"})
    )
