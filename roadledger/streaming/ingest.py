"""Clean and deduplicate raw rows as they arrive, in any order.

Both tables are append-only, so a batch writes only its own changes. When an earlier line of a report arrives, the row
it supersedes is quarantined, which excludes that row from the cleaned output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadledger.functions.sql import commas
from roadledger.operators.joins import lookup_join, build_range_predicate
from roadledger.operators.merging import insert_if_absent
from roadledger.plans.ingest.screening import (
    REPORT_KEY,
    REPORT_NO,
    rejected_rows,
    normalize_labels,
    validate_rows,
)
from roadledger.plans.ingest.tables import CLEAN_ROWS, REJECTED_ROWS
from roadledger.session import compilable_code, run_in_parallel
from roadledger.sources.inputs import FILE_ORDER, LABEL_FIXES, RAW_FIELDS
from roadledger.sources.scratch import materialize
from roadledger.sources.store import Store
from roadledger.sources.table import Table, TableSource
from roadledger.streaming import batches

# Every row, valid or not, that had its report's lowest line number on arrival. Includes the raw field values.
DEDUPLICATED_ROWS = Table(
    "first_rows",
    {
        **CLEAN_ROWS.columns,
        "report_no": "string",
        "written": f"struct<{commas(f'{field}: string' for field in RAW_FIELDS)}>",
    },
    key=FILE_ORDER,
)

# Rejected rows, each with the rejection reason that applied when it was quarantined.
QUARANTINE = replace(REJECTED_ROWS, name="streamed_rejected_rows")


def start_ingest(
    rows: DataFrame, lists: TableSource, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start the ingest stream. Its cleaned and quarantined rows match a batch validation of all rows so far."""

    def process_batch(target: Store, batch_df: DataFrame) -> None:
        existing_df = _read_matching_stored_rows(target, batch_df)
        join_keys = list(FILE_ORDER)
        validated_df = validate_rows(
            batch_df.join(existing_df, join_keys, "left_anti").unionByName(existing_df)
        )
        deduplicated_df = validated_df.filter("first_line_no IS NULL").join(
            existing_df, join_keys, "left_anti"
        )
        deduplicated_df = normalize_labels(
            deduplicated_df, lists.read(LABEL_FIXES)
        ).selectExpr("*", REPORT_NO)
        with compilable_code(target.spark):
            run_in_parallel(
                target.spark,
                lambda: target.append(DEDUPLICATED_ROWS, deduplicated_df),
                lambda: insert_if_absent(
                    target, QUARANTINE, rejected_rows(validated_df)
                ),
            )

    return batches.start(
        "ingest",
        rows,
        store,
        process_batch,
        dict.fromkeys([DEDUPLICATED_ROWS, QUARANTINE]),
        interval,
    )


def read_cleaned_rows(store: Store) -> DataFrame:
    """Return the deduplicated accident rows that have not been quarantined."""
    return CLEAN_ROWS.conform(
        store.read(DEDUPLICATED_ROWS).join(
            store.read(QUARANTINE), list(FILE_ORDER), "left_anti"
        )
    )


def _read_matching_stored_rows(store: Store, batch_df: DataFrame) -> DataFrame:
    """Return the stored raw rows that share a report key with the batch. Keys are matched before fields are read."""
    if not store.holds(DEDUPLICATED_ROWS):
        return batch_df.limit(0)
    existing_df = store.read(DEDUPLICATED_ROWS).filter(
        f"file_name {build_range_predicate(batch_df, 'file_name')}"
    )
    keys_df = batch_df.selectExpr("file_name", REPORT_NO).distinct()
    lines_df = lookup_join(
        existing_df.select(*REPORT_KEY, "line_no"),
        keys_df,
        REPORT_KEY,
        "left_semi",
        spread_by=None,
    )
    matched_df = lookup_join(
        existing_df, materialize(lines_df), FILE_ORDER, "left_semi", spread_by=None
    )
    return materialize(matched_df.select(*FILE_ORDER, "written.*"))
