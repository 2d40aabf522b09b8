"""Listings for the data dictionary dashboard."""

from pyspark.sql import DataFrame

from roadledger.functions.sql import commas, literal, map_values, alias_columns
from roadledger.operators.joins import lookup_join, chain_lookup_joins
from roadledger.plans.dictionary.model import (
    ORIGIN_KINDS,
    OWNER_KINDS,
    unpivot_links,
    filter_by_kind,
    with_owner,
)

# Dashboard labels for each origin kind, for edges with no origin, and for edges with no transformation.
ORIGIN_LABEL_EXPRS = {
    "source_field": "'Transacional: ' || owner_name || '.' || name",
    "dw_field": "'DW: ' || owner_name || '.' || name",
    "external_content": "'Externo: ' || owner_name",
}
NO_ORIGIN_LABEL = "-"
DIRECT_COPY_LABEL = "(cópia direta, sem transformação)"

_LAYER_EXPR = "IF(kind IN ('dw_table', 'dw_field'), 'warehouse', 'source') AS layer"


def lineage(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """List the edges whose target warehouse field fully resolves, with origin and transformation labels.

    The three origin kinds share one lookup, so the edges are joined three times rather than ten.
    """
    target_tables = with_owner(entries, "dw_table").selectExpr(
        "entry_id AS parent_id", "owner_name AS subject", "name AS target_table"
    )
    target_fields = lookup_join(
        filter_by_kind(entries, "dw_field"),
        target_tables,
        "parent_id",
        "inner",
        spread_by="entry_id",
    ).selectExpr(
        "entry_id AS target_field_id",
        "subject",
        "target_table",
        "name AS target_field",
        "role",
    )
    label_cases = " ".join(
        f"WHEN {literal(kind)} THEN {expr}" for kind, expr in ORIGIN_LABEL_EXPRS.items()
    )
    origins = with_owner(entries, *ORIGIN_LABEL_EXPRS).selectExpr(
        "kind", "entry_id", f"CASE kind {label_cases} END AS origin"
    )
    algorithms = filter_by_kind(entries, "algorithm").selectExpr(
        "entry_id AS algorithm_id", "name AS algorithm"
    )

    kind_cases = " ".join(
        f"WHEN {column} IS NOT NULL THEN {literal(kind)}"
        for column, kind in ORIGIN_KINDS.items()
    )
    df = edges.selectExpr(
        "*",
        f"CASE {kind_cases} END AS kind",
        f"coalesce({commas(ORIGIN_KINDS)}) AS entry_id",
    )
    df = chain_lookup_joins(
        df,
        (algorithms, "algorithm_id", "left"),
        (origins, ["kind", "entry_id"], "left"),
        (target_fields, "target_field_id", "inner"),
        spread_by="edge_id",
    )
    return df.selectExpr(
        "edge_id",
        "subject",
        "target_table",
        "target_field",
        "role",
        f"IF(entry_id IS NULL, {literal(NO_ORIGIN_LABEL)}, origin) AS origin",
        f"coalesce(algorithm, {literal(DIRECT_COPY_LABEL)}) AS algorithm",
    )


def tables(entries: DataFrame) -> DataFrame:
    """List warehouse tables by subject and source tables by system, with their field counts."""
    fields = filter_by_kind(entries, "dw_field", "source_field")
    table_keys = fields.selectExpr(
        "parent_id AS entry_id", f"{map_values('kind', OWNER_KINDS)} AS kind"
    )
    field_counts = table_keys.groupBy("entry_id", "kind").count()
    return (
        with_owner(entries, "dw_table", "source_table")
        .join(field_counts, ["entry_id", "kind"], "left")
        .selectExpr(
            "entry_id AS table_id",
            _LAYER_EXPR,
            "owner_name",
            "name AS table_name",
            *("role", "grain", "cadence", "description"),
            "coalesce(count, 0) AS field_count",
        )
    )


def list_fields(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """List warehouse and source fields with their table, data type, and incoming and outgoing edge counts."""
    endpoints = unpivot_links(
        edges, ["target_field_id", "dw_field_id", "source_field_id"], keep=[]
    )
    degrees = endpoints.groupBy("entry_id", "kind").agg(
        *alias_columns(
            edges_in="count_if(link = 'target_field_id')",
            edges_out="count_if(link <> 'target_field_id')",
        )
    )
    return (
        with_owner(entries, "dw_field", "source_field")
        .join(degrees, ["entry_id", "kind"], "left")
        .selectExpr(
            "entry_id AS field_id",
            _LAYER_EXPR,
            "owner_name AS table_name",
            "name AS field_name",
            *("role", "data_type", "size", "decimals", "description"),
            "IF(kind = 'dw_field', coalesce(edges_in, 0), NULL) AS edges_in",
            "coalesce(edges_out, 0) AS edges_out",
        )
    )


def algorithms(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """List the documented transformations with their edge counts and distinct target field counts."""
    edge_counts = (
        edges.filter("algorithm_id IS NOT NULL")
        .groupBy("algorithm_id", "target_field_id")
        .count()
    )
    usage = edge_counts.groupBy("algorithm_id").agg(
        *alias_columns(edges="sum(count)", target_fields="count(*)")
    )
    algorithm_entries = filter_by_kind(entries, "algorithm").selectExpr(
        "entry_id AS algorithm_id", "name AS algorithm_name", "description", "code_ref"
    )
    return algorithm_entries.join(usage, "algorithm_id", "left").fillna(
        0, ["edges", "target_fields"]
    )
