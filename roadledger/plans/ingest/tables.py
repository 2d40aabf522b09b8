"""Output table definitions for the ingest pipeline.

The normalised tables use the table names and columns of the transactional source, so a store containing them can be
loaded into the warehouse like any other source.
"""

from dataclasses import replace

from roadledger.domain import COUNT_COLUMNS, LABEL_COLUMNS
from roadledger.sources import inputs
from roadledger.sources.inputs import FILE_ORDER, FILE_POSITION
from roadledger.sources.table import Table, columns_of_type


def _partition_by_file_year(table: Table, **extra_columns: str) -> Table:
    return replace(
        table,
        columns={**table.columns, **extra_columns, "file_year": "int"},
        partition_by="file_year",
    )


CLEAN_ROWS = Table(
    "clean_rows",
    {
        **FILE_POSITION,
        "accident_date": "date",
        **columns_of_type("string", ["accident_time", "state", "city"]),
        "road": "int",
        "km": "decimal(6,1)",
        **columns_of_type("string", LABEL_COLUMNS),
        **columns_of_type("int", ["vehicles", *COUNT_COLUMNS]),
    },
    key=FILE_ORDER,
)

ACCEPTED_ROWS = replace(inputs.RAW_ACCIDENTS, name="accepted_rows")
REJECTED_ROWS = Table(
    "rejected_rows",
    {
        **inputs.RAW_ACCIDENTS.columns,
        "reason": "string",
        "bad_columns": "string",
        "first_line_no": "bigint",
    },
    key=FILE_ORDER,
)

ACCIDENTS = replace(
    _partition_by_file_year(inputs.ACCIDENTS, **FILE_POSITION), rising="accident_id"
)
ACCIDENT_VICTIMS = _partition_by_file_year(inputs.ACCIDENT_VICTIMS)
ACCIDENT_LAYOUTS = _partition_by_file_year(inputs.ACCIDENT_LAYOUTS)
DATES = Table(
    "dates",
    {"accident_date": "date", "weekday_name": "string", "accident_year": "int"},
    key=("accident_date",),
)

# Staging table for the yearly load: holds validated, numbered rows until their year is committed.
VALIDATED_ROWS = replace(
    _partition_by_file_year(
        ACCIDENTS, **columns_of_type("int", COUNT_COLUMNS), layouts="array<string>"
    ),
    name="screened_rows",
    references={},
)
YEARLY_REJECTS = _partition_by_file_year(
    replace(REJECTED_ROWS, name="yearly_rejected_rows")
)
