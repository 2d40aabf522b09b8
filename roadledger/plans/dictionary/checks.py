"""Data quality checks for data dictionary entries and lineage edges."""

from pyspark.sql import DataFrame

from roadledger.functions.sql import commas, literal, map_values, is_in
from roadledger.operators.dedup import mark_duplicates
from roadledger.operators.frames import union_all
from roadledger.operators.joins import lookup_join
from roadledger.plans.dictionary.model import (
    LINK_KINDS,
    ORIGIN_KINDS,
    OWNER_KINDS,
    ALLOWED_ROLES,
    unpivot_links,
    with_owner,
)


def validate_edges(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``edge_id`` and ``problem`` for edges that lack exactly one origin, have dangling references or are duplicates."""
    origin_count_expr = " + ".join(
        f"int({column} IS NOT NULL)" for column in ORIGIN_KINDS
    )
    origin_count_violations = edges.filter(f"{origin_count_expr} <> 1").selectExpr(
        "edge_id",
        f"IF({origin_count_expr} = 0, 'no_origin', 'many_origins') AS problem",
    )

    join_keys = ["entry_id", "kind"]
    links = unpivot_links(edges, list(LINK_KINDS), keep=["edge_id"])
    problem_expr = map_values(
        "link",
        {"target_field_id": "bad_target", "algorithm_id": "bad_algorithm"},
        "'bad_origin'",
    )
    dangling_refs = lookup_join(
        links, entries.select(*join_keys), join_keys, "left_anti", spread_by="edge_id"
    )
    dangling_refs = dangling_refs.selectExpr(
        "edge_id", f"{problem_expr} AS problem"
    ).distinct()

    # Wrap the link columns in a struct so that nulls compare equal.
    keyed_edges = edges.selectExpr(
        "edge_id", f"struct({commas(LINK_KINDS)}) AS content"
    )
    duplicates = mark_duplicates(keyed_edges, ["content"], "edge_id").filter(
        "edge_id > first_position"
    )
    return union_all(
        [
            origin_count_violations,
            dangling_refs,
            duplicates.selectExpr("edge_id", "'repeat' AS problem"),
        ]
    )


def validate_entries(entries: DataFrame) -> DataFrame:
    """Return ``entry_id`` and ``problem`` for entries with an unresolved parent or an invalid role."""
    orphans = with_owner(entries, *OWNER_KINDS, how="left_anti").selectExpr(
        "entry_id", "'bad_parent' AS problem"
    )
    has_invalid_role = " OR ".join(
        f"(kind = {literal(kind)} AND {is_in('role', roles)} IS NOT TRUE)"
        for kind, roles in ALLOWED_ROLES.items()
    )
    return orphans.unionByName(
        entries.filter(has_invalid_role).selectExpr("entry_id", "'bad_role' AS problem")
    )
