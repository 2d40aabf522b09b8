"""Read-only audit reports on a stored warehouse and its sources. All metrics are computed from the tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from roadledger.domain import LABEL_COLUMNS, NAMED_LOCATION_COLUMNS
from roadledger.functions.sql import literal, alias_columns, sum_columns
from roadledger.operators.constraints import count_orphans, list_orphans
from roadledger.operators.frames import stack, union_all
from roadledger.operators.joins import chain_lookup_joins
from roadledger.plans.transactional import get_source_foreign_keys, with_child_totals
from roadledger.plans.warehouse import tables
from roadledger.plans.warehouse.corporate import spelled_out_places
from roadledger.plans.warehouse.days import calendar_days, date_from_key
from roadledger.sources.inputs import ACCIDENTS
from roadledger.sources.store import Store
from roadledger.sources.table import Table, TableSource

_SYSTEMS = Table("systems", {"source_system": "string"})


def find_source_orphans(source: TableSource) -> DataFrame:
    """Count orphan rows for each source foreign key, validating dates against the warehouse calendar."""
    return count_orphans(
        source,
        get_source_foreign_keys(tables.CALENDAR),
        {tables.CALENDAR: calendar_days(source.spark)},
    )


def broken_references(source: TableSource) -> DataFrame:
    """List the individual foreign key violations counted by ``find_source_orphans``."""
    return list_orphans(
        source,
        get_source_foreign_keys(tables.CALENDAR),
        {tables.CALENDAR: calendar_days(source.spark)},
    )


def read_load_findings(store: Store) -> DataFrame:
    """Return the stored ``quarantined`` and ``broken_reference`` findings for each source system.

    Every load updates the quarantine, but broken references reflect only the system's last full load.
    """
    quarantined_df = store.read(tables.QUARANTINE).selectExpr(
        "source_system",
        f"{literal(ACCIDENTS.name)} AS table_name",
        "accident_id AS row_id",
        "'accident_date' AS column_name",
        "string(accident_date) AS bad_value",
    )
    findings = {
        "quarantined": quarantined_df.groupBy(*quarantined_df.columns).agg(
            *alias_columns(source_rows="count(*)")
        ),
        "broken_reference": store.read(tables.BROKEN_REFERENCES).filter(
            "column_name <> 'accident_date'"
        ),
    }
    return union_all(
        df.selectExpr(
            *tables.BROKEN_REFERENCES.key,
            f"{literal(finding)} AS finding",
            "source_rows",
        )
        for finding, df in findings.items()
    )


def compute_control_totals(store: Store) -> DataFrame:
    """Return one row of star schema control totals. ``unmatched`` counts accidents in only one of the two layers."""
    layers_df = union_all(
        [
            store.read(tables.OCCURRENCES).selectExpr(
                *tables.SOURCE_KEY, "1 AS occurrences"
            ),
            store.read(tables.FACTS).selectExpr(
                *tables.SOURCE_KEY, "1 AS facts", "deaths", "people"
            ),
        ]
    )
    accidents_df = layers_df.groupBy(*tables.SOURCE_KEY).agg(
        *sum_columns(["occurrences", "facts", "deaths", "people"])
    )
    metrics_df = union_all(
        [
            accidents_df.selectExpr(
                "coalesce(sum(occurrences), 0) AS occurrences",
                "coalesce(sum(facts), 0) AS facts",
                "sum(deaths) AS deaths",
                "sum(people) AS people",
                "count_if(occurrences IS NULL OR facts IS NULL) AS unmatched",
            ),
            store.read(tables.DIM_PLACE).selectExpr("count(*) AS place_rows"),
            store.read(tables.DIM_CLASS).selectExpr("count(*) AS class_rows"),
            store.read(tables.FACTS).selectExpr(
                "count(DISTINCT accident_year) AS years_loaded"
            ),
        ]
    )
    output_columns = (
        "occurrences",
        "facts",
        "deaths",
        "people",
        "place_rows",
        "class_rows",
        "years_loaded",
        "unmatched",
    )
    return metrics_df.agg(*sum_columns(output_columns))


def summarize_yearly_progress(before: Store, after: Store) -> DataFrame:
    """Return the pre-load fact count and post-load occurrence, fact, bridge row and death totals per accident year."""
    bridge_df = after.read(tables.LAYOUT_BRIDGE)
    facts_df = with_child_totals(
        after.read(tables.FACTS), bridge_df, "fact_key", bridge_rows="count(*)"
    )
    metric_dfs = [
        before.read(tables.FACTS).selectExpr("accident_year", "1 AS facts_before"),
        after.read(tables.OCCURRENCES).selectExpr(
            f"year({date_from_key('date_key')}) AS accident_year", "1 AS occurrences"
        ),
        facts_df.selectExpr("accident_year", "1 AS facts", "bridge_rows", "deaths"),
    ]
    aggregations = sum_columns(
        ["facts_before", "occurrences", "facts", "bridge_rows", "deaths"]
    )
    return union_all(metric_dfs).groupBy("accident_year").agg(*aggregations).fillna(0)


def compute_system_totals(store: Store, systems: Sequence[str] = ()) -> DataFrame:
    """Return occurrences, deaths, watermark, and used and shared place counts for each stored or given source system."""
    deaths_df = store.read(tables.OCCURRENCE_VICTIMS).filter("category = 'deaths'")
    occurrences_df = with_child_totals(
        store.read(tables.OCCURRENCES),
        deaths_df,
        "occurrence_key",
        deaths="sum(quantity)",
    )
    place_totals_df = (
        occurrences_df.groupBy("source_system", "place_key")
        .agg(
            *alias_columns(
                occurrences="count(*)", deaths="sum(deaths)", watermark="max(source_id)"
            )
        )
        .selectExpr("*", "count(place_key) OVER (PARTITION BY place_key) AS users")
    )
    expected_systems_df = _SYSTEMS.of(
        store.spark, ({"source_system": system} for system in systems)
    )
    aggregations = alias_columns(
        occurrences="coalesce(sum(occurrences), 0)",
        deaths="coalesce(sum(deaths), 0)",
        watermark="coalesce(max(watermark), 0)",
        places_used="count(place_key)",
        places_shared="count_if(users > 1)",
    )
    return (
        union_all([place_totals_df, expected_systems_df])
        .groupBy("source_system")
        .agg(*aggregations)
    )


def list_occurrences(store: Store) -> DataFrame:
    """Return all occurrences joined to their corporate place and date, with totals from their child tables."""
    join_key = "occurrence_key"
    dates_df = store.read(tables.CALENDAR).selectExpr(
        "date_key", "calendar_date AS accident_date"
    )
    lookups = (
        (spelled_out_places(store), "place_key", "left"),
        (dates_df, "date_key", "inner"),
    )
    df = chain_lookup_joins(
        store.read(tables.OCCURRENCES), *lookups, spread_by=join_key
    )
    victims_df = store.read(tables.OCCURRENCE_VICTIMS)
    layouts_df = store.read(tables.OCCURRENCE_LAYOUTS)
    df = with_child_totals(
        df, victims_df, join_key, victim_rows="count(*)", quantity="sum(quantity)"
    )
    df = with_child_totals(df, layouts_df, join_key, layout_rows="count(*)")
    attribute_columns = (
        "accident_date",
        "accident_time",
        *NAMED_LOCATION_COLUMNS,
        "vehicles",
        *LABEL_COLUMNS,
    )
    return df.selectExpr(
        "string(source_id) AS source_id",
        join_key,
        *attribute_columns,
        "victim_rows",
        "layout_rows",
        "quantity",
    )


def compute_field_completeness(
    store: Store, target_tables: Iterable[Table]
) -> DataFrame:
    """Return the total (``stored_rows``) and non-null (``filled_rows``) row counts for each column of the tables."""

    def compute_table_completeness(table: Table) -> DataFrame:
        counts_df = store.read(table).selectExpr(
            "count(*) AS stored_rows", *(f"count({c}) AS {c}" for c in table.columns)
        )
        fields = (
            (literal(table.name), literal(column), column) for column in table.columns
        )
        return stack(
            counts_df,
            ["stored_rows"],
            ("target_table", "target_field", "filled_rows"),
            fields,
        )

    return union_all(map(compute_table_completeness, target_tables))
