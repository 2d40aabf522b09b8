"""Transitive lineage tracing and impact analysis."""

from pyspark.sql import DataFrame

from roadledger.functions.sql import alias_columns
from roadledger.operators.joins import lookup_join
from roadledger.operators.reachability import find_reachable_nodes
from roadledger.plans.dictionary.model import (
    ORIGIN_KINDS,
    unpivot_links,
    filter_by_kind,
    with_owner,
)
from roadledger.sources.scratch import materialize


def find_field_origins(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each warehouse field's upstream source fields and external content, with the minimum ``hops`` to each."""
    resolved_edges = _resolve_edges(entries, edges)
    seeds = resolved_edges.filter("kind <> 'dw_field'").selectExpr(
        "struct(entry_id, kind) AS root", "target_field_id AS node"
    )
    reachable = find_reachable_nodes(seeds, _get_warehouse_edges(resolved_edges))
    return reachable.selectExpr(
        "node AS field_id", "root.entry_id AS root_id", "root.kind AS root_kind", "hops"
    )


def compute_table_impact(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each source table's downstream warehouse field count, table count and lineage depth.

    All fields of a source table share one root, so the traversal tracks one row per table and reachable field.
    """
    resolved_edges = _resolve_edges(entries, edges)
    source_edges = resolved_edges.filter(
        "kind = 'source_field' AND parent_id IS NOT NULL"
    )
    reachable = find_reachable_nodes(
        source_edges.selectExpr("parent_id AS root", "target_field_id AS node"),
        _get_warehouse_edges(resolved_edges),
    )
    field_tables = with_owner(entries, "dw_field").selectExpr(
        "entry_id AS node", "parent_id AS dw_table"
    )
    per_table = lookup_join(reachable, field_tables, "node", spread_by="root").groupBy(
        "root", "dw_table"
    )
    per_table = per_table.agg(
        *alias_columns(fields="count(*)", hops="max(hops)")
    ).withColumnRenamed("root", "table_id")
    metrics = {
        "fields_reached": "sum(fields)",
        "tables_reached": "count(dw_table)",
        "depth": "max(hops)",
    }
    impact = per_table.groupBy("table_id").agg(*alias_columns(**metrics))
    source_tables = filter_by_kind(entries, "source_table").selectExpr(
        "entry_id AS table_id", "name AS table_name"
    )
    return source_tables.join(impact, "table_id", "left").fillna(0, list(metrics))


def _resolve_edges(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``target_field_id`` and the origin's ``entry_id``, ``kind`` and ``parent_id`` where both ends resolve."""
    targets = filter_by_kind(entries, "dw_field").selectExpr(
        "entry_id AS target_field_id"
    )
    links = unpivot_links(
        edges, list(ORIGIN_KINDS), keep=["edge_id", "target_field_id"]
    )
    links = lookup_join(
        links, targets, "target_field_id", "left_semi", spread_by="edge_id"
    )
    origins = entries.select("entry_id", "kind", "parent_id")
    links = lookup_join(
        links, origins, ["entry_id", "kind"], "inner", spread_by="edge_id"
    )
    return materialize(links.drop("edge_id", "link"))


def _get_warehouse_edges(resolved_edges: DataFrame) -> DataFrame:
    return resolved_edges.filter("kind = 'dw_field'").selectExpr(
        "entry_id AS node", "target_field_id AS next"
    )
