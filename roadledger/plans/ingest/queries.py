"""The ingest pipeline and its individual steps, run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.domain import LABEL_COLUMNS, MEASURES, NAMED_LOCATION_COLUMNS
from roadledger.functions.cleaning import file_year
from roadledger.operators.joins import lookup_join
from roadledger.operators.numbering import add_row_numbers
from roadledger.plans.ingest import geography, screening, tables, yearly
from roadledger.plans.transactional import (
    named_geography,
    with_layout_list,
    with_victim_measures,
)
from roadledger.sources.csv_files import parse_lines
from roadledger.sources.inputs import (
    ACCIDENT_LAYOUTS,
    ACCIDENT_VICTIMS,
    ACCIDENTS,
    CATALOG_ENTRIES,
    FILE_ORDER,
    LABEL_FIXES,
    RAW_ACCIDENTS,
    RAW_FIELDS,
    RAW_LINES,
    ParquetFolder,
)
from roadledger.sources.store import Store


def scan_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV lines into a single table of string fields, using each file's own header."""
    parsed = parse_lines(ParquetFolder(spark, data_dir).read(RAW_LINES), RAW_FIELDS)
    return parsed.selectExpr(
        *FILE_ORDER, f"{file_year('file_name')} AS file_year", *RAW_FIELDS
    )


def clean_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with typed values and known misspellings corrected; unparseable values become null."""
    source = ParquetFolder(spark, data_dir)
    cleaned = screening.normalize_labels(
        screening.clean_rows(source.read(RAW_ACCIDENTS)), source.read(LABEL_FIXES)
    )
    return tables.CLEAN_ROWS.conform(cleaned)


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected rows to separate tables and return the rejected rows with their reasons."""
    store = Store.temporary(spark, "quarantine")
    screening.write_accepted_and_rejected(
        ParquetFolder(spark, data_dir).read(RAW_ACCIDENTS), store
    )
    return store.read(tables.REJECTED_ROWS).select(
        *FILE_ORDER, "source_id", "reason", "bad_columns", "first_line_no"
    )


def number_accidents_globally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless ids to the accepted rows across all files, ordered by file name and line number."""
    accepted = _read_accepted_rows(spark, data_dir).select(
        *FILE_ORDER, "source_id", "file_year"
    )
    return add_row_numbers(accepted, FILE_ORDER, "accident_id")


def flatten_accident_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise each stored accident, pivoting victim counts into columns and collecting layouts into a list."""
    source = ParquetFolder(spark, data_dir)
    with_measures = with_victim_measures(
        source.read(ACCIDENTS), source.read(ACCIDENT_VICTIMS), "accident_id"
    )
    return with_layout_list(with_measures, source.read(ACCIDENT_LAYOUTS)).select(
        "accident_id", *MEASURES, "layouts"
    )


def load_file_years_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first half of the file years, resume in a new run, reload the latest year and reconcile row counts."""
    source = ParquetFolder(spark, data_dir)
    store = Store.temporary(spark, "years")
    raw = source.read(RAW_ACCIDENTS)
    years = yearly.list_file_years(raw)
    yearly.load_years(raw, source, store, years, stop_after=len(years) // 2)
    reopened_store = store.reopened()
    yearly.load_years(raw, source, reopened_store, years)
    yearly.load_years(raw, source, reopened_store, years[-1:], reload=True)
    return yearly.build_load_report(raw, reopened_store)


def upsert_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge locations from the raw files into a copy of the source geography tables and flag the inserted records."""
    source = ParquetFolder(spark, data_dir)
    store = Store.temporary(spark, "geography")
    geography.copy_geography(source, store)
    return geography.merge_places(
        screening.clean_rows(source.read(RAW_ACCIDENTS)), store
    )


def _read_accepted_rows(
    spark: SparkSession, data_dir: str, respell: bool = False
) -> DataFrame:
    source = ParquetFolder(spark, data_dir)
    accepted = screening.accepted_rows(
        source.read(RAW_ACCIDENTS), coded=("state", *LABEL_COLUMNS) if respell else ()
    )
    return (
        screening.normalize_labels(accepted, source.read(LABEL_FIXES))
        if respell
        else accepted
    )
