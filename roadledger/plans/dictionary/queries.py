"""Data dictionary jobs and listings that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.plans.dictionary import catalog, checks, listings, tracing
from roadledger.plans.warehouse import tables
from roadledger.plans.warehouse.audit import compute_field_completeness
from roadledger.plans.warehouse.queries import build_temp_warehouse
from roadledger.sources.inputs import DICT_ENTRIES, DICT_LINEAGE, ParquetFolder
from roadledger.sources.store import Store


def load_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the data dictionary into typed catalog tables and return their row counts."""
    store = Store.temporary(spark, "dictionary")
    catalog.load_dictionary(ParquetFolder(spark, data_dir), store)
    return catalog.compute_catalog_totals(store)


def dictionary_load_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the data dictionary and return the validation findings for its entries and edges."""
    store = Store.temporary(spark, "dictionary")
    catalog.load_dictionary(ParquetFolder(spark, data_dir), store)
    return store.read(catalog.FINDINGS)


def record_load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load and return the lineage it recorded, with the completeness of each target field."""
    store = build_temp_warehouse(spark, data_dir)
    lineage = listings.lineage(store.read(DICT_ENTRIES), store.read(DICT_LINEAGE))
    with_completeness = lineage.join(
        compute_field_completeness(store, tables.ALL), ["target_table", "target_field"]
    )
    return with_completeness.select(*lineage.columns, "stored_rows", "filled_rows")


def lineage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the origins and transformations of each warehouse field."""
    return listings.lineage(*_read_dictionary(spark, data_dir))


def dictionary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List warehouse tables by subject and source tables by system."""
    return listings.tables(ParquetFolder(spark, data_dir).read(DICT_ENTRIES))


def dictionary_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all warehouse and source fields, with edge counts showing which lack upstream or downstream lineage."""
    return listings.list_fields(*_read_dictionary(spark, data_dir))


def dictionary_algorithms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documented transformations with their usage counts."""
    return listings.algorithms(*_read_dictionary(spark, data_dir))


def check_lineage_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lineage edges that do not have exactly one origin, have dangling references or are duplicates."""
    return checks.validate_edges(*_read_dictionary(spark, data_dir))


def trace_field_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each warehouse field transitively to its upstream source fields and external data."""
    return tracing.find_field_origins(*_read_dictionary(spark, data_dir))


def source_table_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the downstream warehouse impact of a change to each source table."""
    return tracing.compute_table_impact(*_read_dictionary(spark, data_dir))


def _read_dictionary(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    source = ParquetFolder(spark, data_dir)
    return source.read(DICT_ENTRIES), source.read(DICT_LINEAGE)
