"""Entry points that run the data quality reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.domain import (
    CITY_COLUMNS,
    LABEL_COLUMNS,
    NOT_INFORMED,
    LOCATION_COLUMNS,
    ROAD_POINT_COLUMNS,
)
from roadledger.functions.cleaning import file_year
from roadledger.functions.sql import alias_columns
from roadledger.operators import profiling
from roadledger.plans.ingest.screening import (
    clean_field_expr,
    deduplicate_reports,
    normalize_labels,
)
from roadledger.plans.quality import file_checks
from roadledger.plans.quality.sizing import compute_dimension_growth
from roadledger.plans.warehouse.audit import find_source_orphans
from roadledger.sources.inputs import (
    ACCIDENTS,
    CATALOG_ENTRIES,
    LABEL_FIXES,
    RAW_ACCIDENTS,
    RAW_FIELDS,
    ParquetFolder,
)

# Functional dependencies that a normalized schema might assume, and candidate keys for separate tables.
DEPENDENCIES = (
    (("city",), "state"),
    (ROAD_POINT_COLUMNS, "city"),
    (ROAD_POINT_COLUMNS, "state"),
    (("accident_date",), "weekday_name"),
)
CANDIDATE_KEYS = {
    "city": CITY_COLUMNS,
    "point": ROAD_POINT_COLUMNS,
    "place": LOCATION_COLUMNS,
    "labels": LABEL_COLUMNS,
}


def first_row_per_source_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per file and report number, with counts of later rows that duplicate or amend it."""
    return file_checks.summarize_report_duplicates(
        _read_raw_accidents(spark, data_dir),
        ("accident_date", "accident_time", "weather", "vehicles"),
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report numbers that are duplicated within a file or across files."""
    return file_checks.find_duplicate_report_numbers(
        _read_raw_accidents(spark, data_dir)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each source foreign key, since file storage does not enforce referential integrity."""
    return find_source_orphans(ParquetFolder(spark, data_dir))


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each not-null, type, sign, length and allowed-values constraint."""
    source = ParquetFolder(spark, data_dir)
    return file_checks.count_rule_violations(
        *map(source.read, (RAW_ACCIDENTS, LABEL_FIXES, CATALOG_ENTRIES))
    )


def check_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows whose ``people`` or ``injured`` total differs from the sum of its categories."""
    return file_checks.find_mismatched_totals(_read_raw_accidents(spark, data_dir))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's missing count, distinct count, length range and most frequent value."""
    return profiling.profile_columns(_read_raw_accidents(spark, data_dir), RAW_FIELDS)


def check_functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the raw rows violate each functional dependency in ``DEPENDENCIES``."""
    column_exprs = {
        column: clean_field_expr(column)
        for determinant, dependent in DEPENDENCIES
        for column in (*determinant, dependent)
    }
    return profiling.profile_functional_dependencies(
        _read_raw_accidents(spark, data_dir).select(*alias_columns(**column_exprs)),
        DEPENDENCIES,
    )


def key_reuse_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the values of each key in ``CANDIDATE_KEYS`` repeat across deduplicated reports."""
    source = ParquetFolder(spark, data_dir)
    reports = normalize_labels(
        deduplicate_reports(source.read(RAW_ACCIDENTS)), source.read(LABEL_FIXES)
    )
    return profiling.profile_key_reuse(
        reports.fillna(NOT_INFORMED, LABEL_COLUMNS), CANDIDATE_KEYS
    )


def multi_layout_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of multi-layout reports per file year, to show when the field became multivalued."""
    return file_checks.profile_layout_counts(
        deduplicate_reports(_read_raw_accidents(spark, data_dir))
    )


def find_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spellings that differ only in case or accents, as candidates for the label fixes table."""
    return file_checks.detect_label_variants(
        _read_raw_accidents(spark, data_dir),
        ParquetFolder(spark, data_dir).read(LABEL_FIXES),
    )


def audit_file_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's date formats, decimal commas, late-arriving rows and report numbers."""
    return file_checks.profile_file_formats(_read_raw_accidents(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality per file year as a low-cost check for drift in its set of values."""
    raw_df = _read_raw_accidents(spark, data_dir).selectExpr(
        "*", f"{file_year('file_name')} AS file_year"
    )
    return profiling.estimate_cardinality(raw_df, RAW_FIELDS, by="file_year")


def approx_dimension_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative size of the place and label dimensions by year, without building them."""
    return compute_dimension_growth(ParquetFolder(spark, data_dir).read(ACCIDENTS))


def _read_raw_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).read(RAW_ACCIDENTS)
