"""Clean, deduplicate and validate raw accident rows.

A row is accepted if it is the first occurrence of its report number in its file and all required fields parse.
Deduplication runs before validation, so an invalid first row is not replaced by a later valid duplicate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.domain import COUNT_COLUMNS, LABEL_COLUMNS, MEASURES
from roadledger.functions.cleaning import (
    file_year,
    to_date,
    to_integer,
    to_km,
    to_pieces,
    to_text,
    to_time,
)
from roadledger.functions.sql import commas, literal, map_values
from roadledger.operators.coding import Codebook
from roadledger.operators.dedup import first_rows, mark_duplicates
from roadledger.operators.joins import lookup_join
from roadledger.operators.numbering import add_row_numbers
from roadledger.plans.ingest.tables import ACCEPTED_ROWS, CLEAN_ROWS, REJECTED_ROWS
from roadledger.session import run_in_parallel
from roadledger.sources.inputs import FILE_ORDER, RAW_FIELDS
from roadledger.sources.scratch import materialize
from roadledger.sources.store import Store

REQUIRED_FIELDS = (
    "accident_date",
    "accident_time",
    "direction",
    "vehicles",
    *COUNT_COLUMNS,
)

# The parser for each typed field. All other fields are treated as text.
PARSERS = {
    "accident_date": to_date,
    "accident_time": to_time,
    "km": to_km,
    **dict.fromkeys(["road", "vehicles", *MEASURES], to_integer),
}

# Deduplication key: the raw report number, scoped to its file, with null treated as an empty string.
REPORT_NO = "coalesce(source_id, '') AS report_no"
REPORT_KEY = ("file_name", "report_no")

# Fields with few distinct raw values.
_LOW_CARDINALITY_FIELDS = (
    *LABEL_COLUMNS,
    "layout",
    "weekday_name",
    "vehicles",
    *MEASURES,
)

# Label fixes are inlined in the query up to this limit; larger sets use a join instead.
MAX_INLINE_FIXES = 500


def clean_field_expr(field: str) -> str:
    """Build a SQL expression that trims and parses the field, yielding null if it is missing or unparseable."""
    return PARSERS.get(field, to_text)(field)


def clean_rows(raw: DataFrame, *extra_exprs: str) -> DataFrame:
    """Clean the fields of every row and add ``file_year``, ``layouts``, ``bad_columns`` and any ``extra_exprs``.

    ``source_id`` and ``weekday_name`` keep their raw values. Spark prunes any columns that are unused downstream.
    """
    field_exprs = (
        f"{clean_field_expr(field)} AS {field}"
        for field in CLEAN_ROWS.columns
        if field in RAW_FIELDS
    )
    null_checks = commas(
        f"IF({field} IS NULL, {literal(field)}, NULL)" for field in REQUIRED_FIELDS
    )
    return raw.selectExpr(
        *FILE_ORDER,
        f"{file_year('file_name')} AS file_year",
        "source_id",
        "weekday_name",
        *field_exprs,
        f"{to_pieces('layout')} AS layouts",
        *extra_exprs,
    ).selectExpr("*", f"nullif(concat_ws(',', {null_checks}), '') AS bad_columns")


def normalize_labels(
    df: DataFrame, label_fixes: DataFrame, max_inline: int = MAX_INLINE_FIXES
) -> DataFrame:
    """Map cleaned labels to the canonical spellings listed per column in ``label_fixes``. Fixes are not chained."""
    fix_rows = label_fixes.limit(max_inline + 1).collect()
    if len(fix_rows) <= max_inline:
        fixes_by_column = {
            label: {
                fix.spelling: fix.canonical
                for fix in fix_rows
                if fix.column_name == label
            }
            for label in LABEL_COLUMNS
        }
        return df.withColumns(
            {
                label: F.expr(
                    map_values(label, fixes_by_column[label], otherwise=label)
                )
                for label in LABEL_COLUMNS
            }
        )
    for label in LABEL_COLUMNS:
        spellings = label_fixes.filter(f"column_name = {literal(label)}").selectExpr(
            f"spelling AS {label}", "canonical"
        )
        joined = lookup_join(df, spellings, label, spread_by=commas(FILE_ORDER))
        df = joined.withColumn(label, F.coalesce("canonical", label)).select(
            *df.columns
        )
    return df


def deduplicate_reports(raw: DataFrame, coded: Sequence[str] = ()) -> DataFrame:
    """Return the cleaned first row for each report number in each file, whether or not it is valid.

    Args:
        coded: Low-cardinality text fields used downstream. They are dictionary-encoded for the sort and shuffle.
    """
    cleaned = clean_rows(raw, REPORT_NO)
    codebook = Codebook.of(raw, coded) if coded else Codebook((), {})
    return codebook.decode(
        first_rows(codebook.encode(cleaned), REPORT_KEY, "line_no")
    ).select(*cleaned.columns)


def accepted_rows(raw: DataFrame, coded: Sequence[str] = ()) -> DataFrame:
    """Return the cleaned, deduplicated, valid rows in one pass. Use ``validate_rows`` to keep rejected rows too."""
    return deduplicate_reports(raw, coded).filter("bad_columns IS NULL")


def validate_rows(raw: DataFrame) -> DataFrame:
    """Clean every row, adding its rejection ``reason``, if any, and its raw fields in the ``written`` struct."""
    return _with_rejection_reason(_with_first_line(raw))


def split_and_number(
    raw: DataFrame, label_fixes: DataFrame, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted rows, cleaned and numbered in file order, and the rejected rows.

    Both read from one materialised table, so cleaning runs once regardless of how many tables are derived from them.

    Duplicates are detected on the key columns alone. A marker row for each is unioned with the data, and the sort's
    shuffle co-locates it with the row it marks. Full rows are therefore shuffled once and never joined, regardless of
    the number of duplicates.
    """
    sort_columns = [*FILE_ORDER, "report_no"]
    codebook = Codebook.of(raw, _LOW_CARDINALITY_FIELDS)

    def validate(df: DataFrame) -> DataFrame:
        with_first_line = df.selectExpr(
            "*",
            f"max(first_position) OVER (PARTITION BY {commas(sort_columns)}) AS first_line_no",
        )
        validated = _with_rejection_reason(
            codebook.decode(with_first_line.filter("first_position IS NULL")),
            "report_no",
        ).drop("source_id")
        return validated.withColumn(
            "written", F.expr("IF(reason IS NULL, NULL, written)")
        )

    keyed = raw.selectExpr("*", REPORT_NO)
    marked = mark_duplicates(keyed.select(*sort_columns), REPORT_KEY, "line_no")
    duplicate_markers = materialize(
        marked.filter("nullif(first_position, line_no) IS NOT NULL")
    )
    combined = codebook.encode(keyed).unionByName(
        duplicate_markers, allowMissingColumns=True
    )
    numbered = add_row_numbers(
        combined, sort_columns, id_column, "IF(reason IS NULL, 0, -1)", derive=validate
    )
    accepted = numbered.filter("reason IS NULL").drop(
        "written", "reason", "bad_columns", "first_line_no", "report_no"
    )
    return normalize_labels(accepted, label_fixes), rejected_rows(numbered)


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw values and rejection details."""
    rejected = validated.filter("reason IS NOT NULL")
    return rejected.select(
        *FILE_ORDER, "written.*", "reason", "bad_columns", "first_line_no"
    )


def write_accepted_and_rejected(raw: DataFrame, store: Store) -> None:
    """Write each row, with its raw values, to exactly one of the accepted and rejected tables."""
    with store.run():
        validated = validate_rows(raw)
        run_in_parallel(
            store.spark,
            lambda: store.replace(
                ACCEPTED_ROWS,
                validated.filter("reason IS NULL").select(*FILE_ORDER, "written.*"),
            ),
            lambda: store.replace(REJECTED_ROWS, rejected_rows(validated)),
        )
        store.commit()


def _with_first_line(raw: DataFrame) -> DataFrame:
    """Add ``first_line_no``: the line where a duplicate's report number first occurred, or null for other rows."""
    marked = mark_duplicates(raw.selectExpr("*", REPORT_NO), REPORT_KEY, "line_no")
    return marked.selectExpr(
        *raw.columns, "nullif(first_position, line_no) AS first_line_no"
    )


def _with_rejection_reason(marked: DataFrame, *extra_exprs: str) -> DataFrame:
    cleaned = clean_rows(
        marked,
        "first_line_no",
        f"struct({commas(RAW_FIELDS)}) AS written",
        *extra_exprs,
    )
    reason_expr = "CASE WHEN first_line_no IS NOT NULL THEN 'repeat' WHEN bad_columns IS NOT NULL THEN 'bad_value' END"
    return cleaned.selectExpr("*", f"{reason_expr} AS reason")
