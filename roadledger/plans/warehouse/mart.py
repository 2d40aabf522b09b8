"""Build the star schema using only the corporate layer as input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadledger.domain import LABEL_COLUMNS, MEASURES, NAMED_LOCATION_COLUMNS
from roadledger.functions.sql import commas, alias_columns
from roadledger.operators.coding import Codebook
from roadledger.operators.joins import is_broadcastable, sort_merge_join, lookup_join
from roadledger.operators.merging import upsert
from roadledger.operators.numbering import surrogate_key_expr
from roadledger.plans.transactional import (
    with_child_totals,
    with_layout_list,
    with_victim_measures,
)
from roadledger.plans.warehouse import tables
from roadledger.plans.warehouse.corporate import spelled_out_places
from roadledger.plans.warehouse.mappings import build_column_expressions, project
from roadledger.session import run_in_parallel
from roadledger.sources.store import Store

# Accident attributes and measures exposed by the star schema, excluding layouts.
ATTRIBUTES = (
    "accident_date",
    *NAMED_LOCATION_COLUMNS,
    *LABEL_COLUMNS,
    "vehicles",
    *MEASURES,
)


def load_star_increment(store: Store) -> None:
    """Load new occurrences into the dimension, fact and bridge tables, without committing.

    The maximum fact key is the watermark, so the load is idempotent and catches up after an interruption.
    """
    if not store.holds(tables.DIM_DATE) and store.holds(tables.CALENDAR):
        store.replace(tables.DIM_DATE, store.read(tables.CALENDAR))
    watermark = store.highest(tables.FACTS)
    if store.highest(tables.OCCURRENCES) <= watermark:
        return
    occurrences, victims, layouts = (
        store.read_after(table, watermark) for table in tables.OCCURRENCE_TABLES
    )
    run_in_parallel(
        store.spark,
        lambda: _append_facts(store, occurrences, victims),
        lambda: refresh_places(store, _get_new_or_changed_places(store, occurrences)),
        lambda: store.append(
            tables.LAYOUT_BRIDGE, project(tables.LAYOUT_BRIDGE, layouts)
        ),
    )


def fill_missing_labels(accidents: DataFrame) -> DataFrame:
    """Replace null and empty labels with the not-informed placeholder, so every combination can match in a join."""
    label_exprs = (
        f"{expr} AS {label}"
        for label, expr in build_column_expressions(tables.DIM_CLASS).items()
    )
    return accidents.selectExpr(f"* EXCEPT ({commas(LABEL_COLUMNS)})", *label_exprs)


def extend_classes(
    store: Store, accidents: DataFrame, codebook: Codebook | None = None
) -> DataFrame:
    """Insert new label combinations into the class dimension, with keys above the current maximum, and return them.

    Combinations are joined on their ``codebook`` codes. Without encoding, a dimension that is small enough on disk to
    be broadcast would use dozens of times that size in memory on every executor.
    """
    labels = fill_missing_labels(accidents).select(*LABEL_COLUMNS)
    codebook = codebook or Codebook.of(labels, LABEL_COLUMNS)
    existing = codebook.encode(store.read(tables.DIM_CLASS))
    missing = lookup_join(
        codebook.encode(labels).distinct(),
        existing,
        codebook.coded_columns,
        "left_anti",
        spread_by=None,
    )
    key_expr = f"{surrogate_key_expr(store.highest(tables.DIM_CLASS))} AS class_key"
    return store.append(
        tables.DIM_CLASS, codebook.decode(missing).selectExpr("*", key_expr)
    )


def count_accidents_by_class(store: Store, accidents: DataFrame) -> DataFrame:
    """Return every stored label combination with its count of matching ``accidents``."""
    counts = (
        fill_missing_labels(accidents)
        .groupBy(*LABEL_COLUMNS)
        .agg(*alias_columns(accidents="count(*)"))
    )
    return (
        store.read(tables.DIM_CLASS)
        .join(counts, list(LABEL_COLUMNS), "left")
        .fillna(0, ["accidents"])
    )


def refresh_places(store: Store, places: DataFrame) -> DataFrame:
    """Upsert denormalised places on their upstream ``place_id``, overwriting attributes and keeping surrogate keys.

    Returns the written rows with their ``action``. No history is kept (SCD Type 1).
    """
    return upsert(store, tables.DIM_PLACE, places)


def join_dimensions(store: Store, facts: DataFrame) -> DataFrame:
    """Join ``facts`` to the store's date, class and place dimensions.

    Make this the last join: it makes the rows several times wider, but only after its own shuffles.
    """
    classes = store.read(tables.DIM_CLASS)
    stored_facts = store.read(tables.FACTS)
    codebook = Codebook.of(classes, LABEL_COLUMNS)
    join_specs = (
        (
            store.read(tables.DIM_DATE).selectExpr(
                "date_key", "calendar_date AS accident_date"
            ),
            "date_key",
            "inner",
        ),
        (codebook.encode(classes), "class_key", "inner"),
        (store.read(tables.DIM_PLACE), "place_key", "left"),
    )
    for dimension, join_key, how in sorted(
        join_specs, key=lambda spec: is_broadcastable(spec[0])
    ):
        facts = lookup_join(
            facts,
            dimension,
            join_key,
            how,
            spread_by="fact_key",
            keys_from=stored_facts,
        )
    return codebook.decode(facts)


def list_facts(store: Store, dimension_store: Store | None = None) -> DataFrame:
    """Return all facts with bridge row counts and attributes, using a later version's ``dimension_store`` if given."""
    facts, bridge = map(store.read, tables.FACT_TABLES)
    facts = with_child_totals(facts, bridge, "fact_key", layout_count="int(count(*))")
    facts = join_dimensions(dimension_store or store, facts)
    keys = (
        "source_id AS accident_id",
        "load_run",
        "fact_key",
        "place_key",
        "class_key",
    )
    return facts.selectExpr(*keys, *ATTRIBUTES, "layout_count")


def facts_with_layouts(
    store: Store, condition: str = "true", from_occurrence: Sequence[str] = ()
) -> DataFrame:
    """Return the facts matching ``condition``, with their attributes and distinct ``layouts`` as a single string.

    Args:
        from_occurrence: Additional columns that exist only in the corporate layer.
    """
    facts = store.read(tables.FACTS).filter(condition)
    if from_occurrence:
        details = store.read(tables.OCCURRENCES).selectExpr(
            "occurrence_key AS fact_key", *from_occurrence
        )
        facts = sort_merge_join(facts, details, "fact_key")
    with_layouts = with_layout_list(
        facts, store.read(tables.LAYOUT_BRIDGE), "fact_key", distinct=True
    )
    columns = (
        "source_id AS accident_id",
        "fact_key",
        *ATTRIBUTES,
        "layouts",
        *from_occurrence,
    )
    return join_dimensions(store, with_layouts).selectExpr(*columns)


def _get_new_or_changed_places(store: Store, occurrences: DataFrame) -> DataFrame:
    incoming = project(tables.DIM_PLACE, spelled_out_places(store, occurrences))
    return lookup_join(
        incoming,
        store.read(tables.DIM_PLACE),
        list(tables.DIM_PLACE.columns),
        "left_anti",
        spread_by=None,
    )


def _append_facts(store: Store, occurrences: DataFrame, victims: DataFrame) -> None:
    filled = fill_missing_labels(occurrences)
    join_key = "occurrence_key"
    codebook = Codebook.of(filled, LABEL_COLUMNS)
    extend_classes(store, occurrences, codebook)
    # Replace the labels with their class key first to keep the rows narrow during the shuffle.
    classes = codebook.encode(store.read(tables.DIM_CLASS))
    with_class_key = lookup_join(
        codebook.encode(filled), classes, codebook.coded_columns, spread_by=join_key
    )
    facts = project(
        tables.FACTS,
        with_victim_measures(
            with_class_key.drop(*codebook.coded_columns), victims, join_key
        ),
    )
    # Rebalancing splits large year partitions across tasks, and sorting lets date range scans skip row groups.
    rebalanced = facts.hint("rebalance", "accident_year")
    store.append(
        tables.FACTS, rebalanced.sortWithinPartitions("accident_year", "date_key")
    )
