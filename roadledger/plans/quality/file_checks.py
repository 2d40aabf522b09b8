"""Data quality checks on raw file rows, including duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.domain import COUNT_COLUMNS, LABEL_COLUMNS, MEASURES, DERIVED_TOTALS
from roadledger.functions.cleaning import (
    DATE_PATTERNS,
    file_year,
    matches_pattern,
    trim_if_matches,
    to_integer,
    to_pieces,
)
from roadledger.functions.sql import commas, literal, map_values, alias_columns, is_in
from roadledger.operators.dedup import mark_duplicates
from roadledger.operators.frames import stack
from roadledger.operators.profiling import find_spelling_variants, value_counts
from roadledger.plans.ingest.screening import (
    PARSERS,
    REPORT_KEY,
    REPORT_NO,
    REQUIRED_FIELDS,
    clean_field_expr,
)
from roadledger.sources.inputs import FILE_ORDER, RAW_FIELDS
from roadledger.sources.table import Table, columns_of_type

TYPED_FIELDS = (
    "accident_date",
    "accident_time",
    "road",
    "km",
    "vehicles",
    *COUNT_COLUMNS,
)
ENUM_FIELDS = ("state", *LABEL_COLUMNS)

# Maximum length of each text column in the source database. The layout limit applies to each list element.
MAX_LENGTHS = {
    "state": 2,
    "city": 60,
    "cause": 100,
    "crash_type": 60,
    "severity": 30,
    "day_phase": 20,
    "direction": 20,
    "weather": 30,
    "lane_type": 20,
    "land_use": 20,
    "layout": 30,
}

# Maps each validation rule to the columns it applies to.
RULES = {
    "required": REQUIRED_FIELDS,
    "type": TYPED_FIELDS,
    "sign": COUNT_COLUMNS,
    "width": MAX_LENGTHS,
    "listed": ENUM_FIELDS,
}

_NUMERIC_ID_PATTERN = r"\d{1,18}"
_VIOLATIONS = Table(
    "violations",
    {**columns_of_type("string", ["rule_name", "column_name"]), "violations": "bigint"},
)


def count_rule_violations(
    raw_df: DataFrame, fixes: DataFrame, catalog_entries: DataFrame
) -> DataFrame:
    """Count the violating rows for each rule and column in ``RULES``.

    Each rule depends on a single value, so it is evaluated once per distinct value rather than once per row.
    """
    values = value_counts(
        raw_df,
        list(dict.fromkeys(column for columns in RULES.values() for column in columns)),
    )
    join_keys = ["column_name", "value"]
    label_fixes = fixes.filter(is_in("column_name", LABEL_COLUMNS)).withColumnRenamed(
        "spelling", "value"
    )
    values = values.join(label_fixes, join_keys, "left").withColumn(
        "value", F.coalesce("canonical", "value")
    )
    valid_codes = catalog_entries.selectExpr(
        "catalog_name AS column_name", "code AS value", "true AS listed"
    )
    check_exprs = (
        (literal(rule), f"{is_in('column_name', RULES[rule])} AND {predicate}")
        for rule, predicate in _build_violation_predicates().items()
    )
    check_results = stack(
        values.join(valid_codes, join_keys, "left"),
        ["column_name", "row_count"],
        ("rule_name", "broken"),
        check_exprs,
    )
    violations = check_results.filter("broken").selectExpr(
        "rule_name", "column_name", "row_count AS violations"
    )
    zero_counts = (
        {"rule_name": rule, "column_name": column, "violations": 0}
        for rule in RULES
        for column in RULES[rule]
    )
    all_counts = violations.unionByName(
        _VIOLATIONS.of(raw_df.sparkSession, zero_counts)
    )
    return all_counts.groupBy("rule_name", "column_name").agg(
        *alias_columns(violations="sum(violations)")
    )


def _build_violation_predicates() -> dict[str, str]:
    """Map each rule to a SQL predicate that is true when the trimmed ``value`` of ``column_name`` violates it."""
    parse_failure_cases = " ".join(
        f"WHEN {literal(field)} THEN {PARSERS[field]('value')} IS NULL"
        for field in TYPED_FIELDS
    )
    elements_expr = f"IF(column_name = 'layout', {to_pieces('value')}, array(value))"
    return {
        "required": "value IS NULL",
        "type": f"value IS NOT NULL AND CASE column_name {parse_failure_cases} END",
        "sign": f"{to_integer('value')} < 0",
        "width": f"exists({elements_expr}, text -> length(text) > {map_values('column_name', MAX_LENGTHS)})",
        "listed": "value IS NOT NULL AND listed IS NULL",
    }


def summarize_report_duplicates(
    raw_df: DataFrame, output_columns: tuple[str, ...]
) -> DataFrame:
    """Return the first row per file and report number, with counts of ``dropped`` and ``amended`` duplicates.

    Only duplicated reports are compared field by field, and exact duplicates are aggregated before the shuffle.
    """
    marked = mark_duplicates(raw_df.selectExpr("*", REPORT_NO), REPORT_KEY, "line_no")
    unique_reports = marked.filter("first_position IS NULL")
    unique_reports = unique_reports.selectExpr(
        *REPORT_KEY, "line_no", *output_columns, "0L AS dropped", "0L AS amended"
    )
    comparison_fields = [field for field in RAW_FIELDS if field != "source_id"]
    versions = marked.filter("first_position IS NOT NULL").groupBy(
        *REPORT_KEY, *comparison_fields
    )
    versions = versions.agg(*alias_columns(line_no="min(line_no)", copies="count(*)"))
    duplicate_groups = versions.groupBy(*REPORT_KEY).agg(
        *alias_columns(
            kept=f"min(struct(line_no, copies, {commas(output_columns)}))",
            size="sum(copies)",
        )
    )
    first_row_exprs = (f"kept.{column}" for column in ("line_no", *output_columns))
    duplicated_reports = duplicate_groups.selectExpr(
        *REPORT_KEY,
        *first_row_exprs,
        "size - 1 AS dropped",
        "size - kept.copies AS amended",
    )
    return duplicated_reports.unionByName(unique_reports).withColumnRenamed(
        "report_no", "source_id"
    )


def find_duplicate_report_numbers(raw_df: DataFrame) -> DataFrame:
    """Find duplicate report numbers and classify them as ``within`` a file, ``across`` files or ``both``."""
    counts_per_file = (
        raw_df.selectExpr("file_name", REPORT_NO).groupBy(*REPORT_KEY).count()
    )
    report_stats = counts_per_file.groupBy("report_no").agg(
        *alias_columns(
            row_count="sum(count)",
            file_count="count(*)",
            most_in_one_file="max(count)",
            first_file="min(file_name)",
            last_file="max(file_name)",
        )
    )
    violation_type_expr = "CASE WHEN file_count = 1 THEN 'within' WHEN most_in_one_file = 1 THEN 'across' ELSE 'both' END AS breach"
    return (
        report_stats.filter("row_count > 1")
        .selectExpr("*", violation_type_expr)
        .withColumnRenamed("report_no", "source_id")
    )


def find_mismatched_totals(raw_df: DataFrame) -> DataFrame:
    """Find stored totals that differ from the sum of their categories, skipping comparisons that involve a null."""
    measures = raw_df.select(
        *FILE_ORDER,
        *alias_columns(**{measure: clean_field_expr(measure) for measure in MEASURES}),
    )
    total_exprs = (
        (literal(total), total, " + ".join(components))
        for total, components in DERIVED_TOTALS.items()
    )
    totals = stack(
        measures,
        FILE_ORDER,
        ("total_name", "stored_total", "computed_total"),
        total_exprs,
    )
    return totals.selectExpr("*", "stored_total - computed_total AS difference").filter(
        "difference <> 0"
    )


def profile_file_formats(raw_df: DataFrame) -> DataFrame:
    """Profile each file's date and decimal formats, late-arriving rows, malformed IDs and ID range."""
    date_format_cases = " ".join(
        f"WHEN {matches_pattern('accident_date', pattern)} THEN '{name}'"
        for name, (pattern, _) in DATE_PATTERNS.items()
    )
    parsed = raw_df.selectExpr(
        "file_name",
        f"CASE {date_format_cases} END AS form",
        f"year({clean_field_expr('accident_date')}) AS accident_year",
        "contains(km, ',') AS has_comma",
        f"bigint({trim_if_matches('source_id', _NUMERIC_ID_PATTERN)}) AS plain_id",
    )
    return parsed.groupBy("file_name").agg(
        *alias_columns(
            row_count="count(*)",
            **{
                f"{name}_dates": f"count_if(form = '{name}' AND accident_year IS NOT NULL)"
                for name in DATE_PATTERNS
            },
            bad_dates="count_if(accident_year IS NULL)",
            late_rows=f"count_if(accident_year < {file_year('file_name')})",
            comma_km="count_if(has_comma)",
            odd_ids="count_if(plain_id IS NULL)",
            min_id="min(plain_id)",
            max_id="max(plain_id)",
        )
    )


def profile_layout_counts(reports: DataFrame) -> DataFrame:
    """Count the cleaned reports with no layout and with multiple layouts, per file year."""
    return (
        reports.selectExpr("file_year", "size(layouts) AS listed")
        .groupBy("file_year")
        .agg(
            *alias_columns(
                accidents="count(*)",
                without_layout="count_if(listed = 0)",
                multi_layout="count_if(listed > 1)",
                multi_share="count_if(listed > 1) / count(*)",
                most_layouts="max(listed)",
            )
        )
    )


def detect_label_variants(raw_df: DataFrame, fixes: DataFrame) -> DataFrame:
    """Find label and city spellings that differ only in case or accents, flagging those already in ``fixes``."""
    known_spellings = fixes.selectExpr(
        "column_name", "spelling", "true AS already_listed"
    )
    variants = find_spelling_variants(raw_df, (*LABEL_COLUMNS, "city")).join(
        known_spellings, ["column_name", "spelling"], "left"
    )
    return variants.fillna(False, ["already_listed"])
