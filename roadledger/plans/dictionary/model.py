"""Data dictionary entry kinds and their relationships. A link resolves only to an entry of the expected kind."""

from pyspark.sql import DataFrame

from roadledger.functions.sql import literal, map_values, is_in
from roadledger.operators.frames import stack
from roadledger.operators.joins import lookup_join

# Maps each child kind to the kind of its owner (parent entry).
OWNER_KINDS = {
    "source_table": "system",
    "source_field": "source_table",
    "dw_table": "subject",
    "dw_field": "dw_table",
    "external_content": "external",
}

# The entry kind referenced by each foreign key of a lineage edge. Origins are listed in order of precedence.
ORIGIN_KINDS = {
    "source_field_id": "source_field",
    "dw_field_id": "dw_field",
    "external_content_id": "external_content",
}
LINK_KINDS = {
    "target_field_id": "dw_field",
    **ORIGIN_KINDS,
    "algorithm_id": "algorithm",
}

# Valid roles for warehouse tables and fields.
ALLOWED_ROLES = {
    "dw_table": ("Dimensão", "Fato", "Corporativo"),
    "dw_field": ("PK", "FK", "Atributo"),
}


def filter_by_kind(entries: DataFrame, *kinds: str) -> DataFrame:
    """Return the entries of the given kinds."""
    return entries.filter(is_in("kind", kinds))


def with_owner(entries: DataFrame, *kinds: str, how: str = "inner") -> DataFrame:
    """Join entries of the given kinds to their parent entries, adding ``owner_name`` and ``owner_parent_id``."""
    children = filter_by_kind(entries, *kinds).selectExpr(
        "*", f"{map_values('kind', OWNER_KINDS)} AS owner_kind"
    )
    owners = filter_by_kind(entries, *(OWNER_KINDS[kind] for kind in kinds)).selectExpr(
        "entry_id AS parent_id",
        "kind AS owner_kind",
        "name AS owner_name",
        "parent_id AS owner_parent_id",
    )
    return lookup_join(
        children, owners, ["parent_id", "owner_kind"], how, spread_by="entry_id"
    )


def unpivot_links(edges: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Unpivot ``columns`` into rows of ``link`` (column name), expected ``kind`` and ``entry_id``, dropping nulls."""
    links = (
        (literal(column), literal(LINK_KINDS[column]), column) for column in columns
    )
    return stack(edges, keep, ("link", "kind", "entry_id"), links).filter(
        "entry_id IS NOT NULL"
    )
