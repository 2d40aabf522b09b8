"""Queries that run warehouse loads from an input folder into a temporary store and return the results."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.domain import IN_CALENDAR, LABEL_COLUMNS, NAMED_LOCATION_COLUMNS
from roadledger.functions.sql import literal, sum_columns
from roadledger.operators.frames import union_all
from roadledger.operators.joins import sort_merge_join
from roadledger.plans.bootstrap import bootstrap
from roadledger.plans.dashboard.cards import Filters, state_summary
from roadledger.plans.mining.job import MiningSettings
from roadledger.plans.mining.tables import CITY_SEGMENTS, SEGMENT_RULES
from roadledger.plans.transactional import with_child_totals
from roadledger.plans.warehouse import audit, corporate, loads, mart, tables
from roadledger.plans.warehouse.days import calendar_days
from roadledger.plans.warehouse.extract import extract_incremental, stage
from roadledger.plans.warehouse.star import StoredStar
from roadledger.session import run_in_parallel
from roadledger.sources.inputs import (
    ACCIDENT_LAYOUTS,
    ACCIDENTS,
    RAW_ACCIDENTS,
    ParquetFolder,
)
from roadledger.sources.store import Store
from roadledger.sources.table import Table, TableSource

_KEYED_FACTS = Table(
    "keyed_facts",
    {"fact_key": "bigint", "accident_id": "bigint", "accident_year": "int"},
    surrogate="fact_key",
)


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every calendar date with its accident count."""
    accidents = ParquetFolder(spark, data_dir).read(ACCIDENTS).filter(IN_CALENDAR)
    dates = accidents.selectExpr("accident_date AS calendar_date")
    return with_child_totals(
        calendar_days(spark), dates, "calendar_date", accidents="count(*)"
    )


def stage_new_accidents(
    spark: SparkSession, data_dir: str, watermark: int | None = None
) -> DataFrame:
    """Stage accidents with IDs above ``watermark`` (default: 80% of the maximum ID) and count their child rows."""
    source = ParquetFolder(spark, data_dir)
    store = Store.temporary(spark, "staging")
    stage(
        store,
        extract_incremental(
            source, get_default_watermark(source) if watermark is None else watermark
        ),
    )
    store.commit()
    staged = store.read(tables.STAGED_ACCIDENTS)
    staged = staged.select(
        "accident_id",
        "accident_date",
        "accident_time",
        *NAMED_LOCATION_COLUMNS,
        "vehicles",
        *LABEL_COLUMNS,
    )
    staged = with_child_totals(
        staged, store.read(tables.STAGED_VICTIMS), "accident_id", victim_rows="count(*)"
    )
    return with_child_totals(
        staged, store.read(tables.STAGED_LAYOUTS), "accident_id", layout_rows="count(*)"
    )


def load_corporate_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corporate layer and return each occurrence with its foreign keys resolved."""
    store = Store.temporary(spark, "warehouse")
    loads.run_corporate_load(ParquetFolder(spark, data_dir), store)
    return audit.list_occurrences(store)


def corporate_load_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corporate layer and return the quarantined accidents and broken references it recorded."""
    store = Store.temporary(spark, "warehouse")
    loads.run_corporate_load(ParquetFolder(spark, data_dir), store)
    return audit.read_load_findings(store).drop("source_system")


def initial_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial full load and return the facts joined to their dimensions."""
    return mart.list_facts(build_temp_warehouse(spark, data_dir)).drop("load_run")


def check_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial full load and reconcile the star schema with the corporate layer."""
    return audit.compute_control_totals(build_temp_warehouse(spark, data_dir))


def build_layout_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign fact keys to accidents, then build and return the layout bridge without the rest of the star schema."""
    source = ParquetFolder(spark, data_dir)
    store = Store.temporary(spark, "bridge")
    facts = (
        source.read(ACCIDENTS)
        .filter(IN_CALENDAR)
        .selectExpr("accident_id", "year(accident_date) AS accident_year")
    )
    keyed_facts = corporate.append_keyed(store, _KEYED_FACTS, facts)
    corporate.append_children(
        store, tables.LAYOUT_BRIDGE, source.read(ACCIDENT_LAYOUTS), keyed_facts
    )
    store.commit()
    joined = sort_merge_join(
        store.read(tables.LAYOUT_BRIDGE), store.read(_KEYED_FACTS), "fact_key"
    )
    return joined.select("accident_id", "layout", "fact_key", "accident_year")


def bootstrap_if_empty(
    spark: SparkSession, data_dir: str, year: int | None = 2024
) -> DataFrame:
    """Bootstrap an initially empty store twice and return each run's action and resulting counts."""
    source = ParquetFolder(spark, data_dir)
    root = Store.temporary(spark, "warehouse").root

    def run_bootstrap(call_no: int) -> DataFrame:
        store = Store(spark, root)
        action = (
            "loaded"
            if bootstrap(source, store, MiningSettings(year=year))
            else "skipped"
        )
        counts = [
            store.read(tables.FACTS).selectExpr("count(*) AS facts"),
            store.read(CITY_SEGMENTS).selectExpr(
                "count(*) AS clustered_cities", "count(DISTINCT segment) AS clusters"
            ),
            store.read(SEGMENT_RULES).selectExpr("count(*) AS rules"),
        ]
        return union_all(counts).selectExpr(
            f"{call_no} AS call_no", f"{literal(action)} AS action", "*"
        )

    aggregations = sum_columns(["facts", "clustered_cities", "clusters", "rules"])
    return (
        union_all([run_bootstrap(1), run_bootstrap(2)])
        .groupBy("call_no", "action")
        .agg(*aggregations)
    )


def build_temp_warehouse(spark: SparkSession, data_dir: str) -> Store:
    """Run the initial load from ``data_dir`` into a temporary store and return the store."""
    store = Store.temporary(spark, "warehouse")
    loads.initial_load(ParquetFolder(spark, data_dir), store)
    return store


def get_default_watermark(source: TableSource) -> int:
    """Return 80% of the maximum accident ID, rounded down."""
    return (
        (source.read(ACCIDENTS).selectExpr("max(accident_id)").first()[0] or 0) * 4 // 5
    )
