"""Source-to-target mappings for every warehouse column, shared by the loads and their lineage.

Each step passes its rows to ``project``, which computes the columns that have an expression here. Lineage edges are
derived from the upstream columns referenced in the same expression, so the two stay in sync. An unlisted column is
copied from the upstream column of the same name.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from roadledger.domain import COUNT_COLUMNS, LABEL_COLUMNS, DERIVED_TOTALS
from roadledger.functions.cleaning import or_not_informed
from roadledger.functions.sql import literal
from roadledger.plans.transactional import get_source_foreign_keys
from roadledger.plans.warehouse import tables
from roadledger.plans.warehouse.days import date_key, date_from_key
from roadledger.sources import inputs
from roadledger.sources.table import Table


@dataclass(frozen=True)
class Algorithm:
    """A transformation and the function under ``roadledger.plans`` that implements it."""

    name: str
    description: str
    code: str


@dataclass(frozen=True)
class ExternalSource:
    """A lineage source for values that do not come from a table."""

    name: str
    content: str


Field = tuple[Table, str]


@dataclass(frozen=True)
class ColumnMapping:
    """The derivation rule for one target column.

    Attributes:
        expression: SQL expression over an upstream row, with load parameters as placeholders in braces. None if the
            load step produces the column itself, through a join or key generation.
        origins: Lineage sources in addition to the upstream columns referenced in the expression.
    """

    algorithm: Algorithm | None = None
    expression: str | None = None
    origins: Sequence[Field | ExternalSource] = ()


@dataclass(frozen=True)
class TableMapping:
    """A target table's ``upstream`` table and the ``rules`` for columns that are not copied directly."""

    upstream: Table | None
    rules: Mapping[str, ColumnMapping] = field(default_factory=dict)

    def rule(self, column: str) -> ColumnMapping:
        """Return the column's mapping, defaulting to a direct copy."""
        return self.rules.get(column, ColumnMapping(expression=column))

    def origins(self, column: str) -> list[Field | ExternalSource]:
        """Return the column's immediate upstream fields and external sources."""
        rule = self.rule(column)
        identifiers = dict.fromkeys(
            re.findall(r"\w+", re.sub("'[^']*'|{[^}]*}", "", rule.expression or ""))
        )
        return [
            *(
                (self.upstream, name)
                for name in identifiers
                if name in self.upstream.columns
            ),
            *rule.origins,
        ]


GREGORIAN_CALENDAR = ExternalSource(
    "Gregorian calendar", "every day of the warehouse calendar"
)
LOAD_JOB = ExternalSource(
    "Load job", "source system, load number, load time and the names of its checks"
)

CALENDAR_GENERATION = Algorithm(
    "Calendar generation",
    "One row per day, with its parts.",
    "warehouse.days.calendar_days",
)
DATE_KEY_CONVERSION = Algorithm(
    "Day number", "Converts between a date and its key.", "warehouse.days.date_key"
)
LOAD_AUDIT = Algorithm(
    "Load stamp",
    "Marks each row with the load that wrote it.",
    "warehouse.corporate.integrate",
)
KEY_ASSIGNMENT = Algorithm(
    "Key assignment", "A key above all stored ones.", "warehouse.corporate.append_keyed"
)
PARENT_KEY_LOOKUP = Algorithm(
    "Parent key lookup",
    "Swaps an accident id for its key.",
    "warehouse.corporate.append_children",
)
GEOGRAPHY_MERGE = Algorithm(
    "Geography merge",
    "Finds a natural key, inserting if absent.",
    "warehouse.corporate.merge_geography",
)
LOAD_SUMMARY = Algorithm(
    "Load summary",
    "Counts a load's accidents and keeps the top id.",
    "warehouse.corporate.integrate",
)
FOREIGN_KEY_CHECK = Algorithm(
    "Reference check",
    "Finds the values that have no parent.",
    "warehouse.audit.broken_references",
)
STATE_NAME_LOOKUP = Algorithm(
    "State naming",
    "The catalog's description, else the code.",
    "transactional.with_state_name",
)
PLACE_LOOKUP = Algorithm(
    "Place lookup",
    "Joins a source place to its city and point.",
    "transactional.named_geography",
)
PLACE_DENORMALIZATION = Algorithm(
    "Place flattening",
    "Joins a place to its parents.",
    "warehouse.corporate.spelled_out_places",
)
LABEL_COMBINATION = Algorithm(
    "Label combination",
    "One key per combination, with no blanks.",
    "warehouse.mart.extend_classes",
)
VICTIM_PIVOT = Algorithm(
    "Victim pivot",
    "One column per category, 0 if absent.",
    "transactional.with_victim_measures",
)
VICTIM_TOTAL = Algorithm(
    "Victim total",
    "Sums categories once, at load time.",
    "transactional.with_victim_measures",
)


def _map_from_columns(
    algorithm: Algorithm, table: Table, *columns: str
) -> ColumnMapping:
    return ColumnMapping(algorithm, origins=[(table, column) for column in columns])


def _map_surrogate_key(
    table: Table, algorithm: Algorithm = GEOGRAPHY_MERGE
) -> dict[str, ColumnMapping]:
    return {table.surrogate: _map_from_columns(algorithm, table, *table.key)}


def _map_foreign_keys(table: Table) -> dict[str, ColumnMapping]:
    return {
        column: _map_from_columns(GEOGRAPHY_MERGE, parent, parent.surrogate)
        for column, parent in table.references.items()
    }


_STATE_NAME_MAPPING = ColumnMapping(
    STATE_NAME_LOOKUP,
    origins=[(inputs.CATALOG_ENTRIES, "description"), (inputs.CITIES, "state")],
)
_AUDIT_COLUMN_MAPPINGS = {
    "source_system": ColumnMapping(LOAD_AUDIT, "{system}", [LOAD_JOB]),
    "load_run": ColumnMapping(LOAD_AUDIT, "{load_run}", [LOAD_JOB]),
    "loaded_at": ColumnMapping(LOAD_AUDIT, "current_timestamp()", [LOAD_JOB]),
}
_FOREIGN_KEY_CHECKS = get_source_foreign_keys(tables.CALENDAR)
_CHECKED_ROW_MAPPING = ColumnMapping(
    FOREIGN_KEY_CHECK,
    origins=list(
        dict.fromkeys(
            (check.table, check.table.key[0]) for check in _FOREIGN_KEY_CHECKS
        )
    ),
)

TABLE_MAPPINGS = {
    tables.STAGED_ACCIDENTS: TableMapping(
        inputs.ACCIDENTS,
        {
            **{
                column: _map_from_columns(PLACE_LOOKUP, inputs.CITIES, column)
                for column in ("state", "city")
            },
            **{
                column: _map_from_columns(PLACE_LOOKUP, inputs.ROAD_POINTS, column)
                for column in ("road", "km")
            },
            "state_name": _STATE_NAME_MAPPING,
        },
    ),
    tables.STAGED_VICTIMS: TableMapping(inputs.ACCIDENT_VICTIMS),
    tables.STAGED_LAYOUTS: TableMapping(inputs.ACCIDENT_LAYOUTS),
    tables.STAGED_CATALOGS: TableMapping(inputs.CATALOG_ENTRIES),
    tables.CALENDAR: TableMapping(
        None,
        dict.fromkeys(
            tables.CALENDAR.columns,
            ColumnMapping(CALENDAR_GENERATION, origins=[GREGORIAN_CALENDAR]),
        ),
    ),
    tables.CATALOGS: TableMapping(inputs.CATALOG_ENTRIES),
    tables.STATES: TableMapping(
        inputs.CITIES,
        {**_map_surrogate_key(tables.STATES), "state_name": _STATE_NAME_MAPPING},
    ),
    tables.CITIES: TableMapping(
        inputs.CITIES,
        _map_surrogate_key(tables.CITIES) | _map_foreign_keys(tables.CITIES),
    ),
    tables.ROADS: TableMapping(inputs.ROAD_POINTS, _map_surrogate_key(tables.ROADS)),
    tables.POINTS: TableMapping(
        inputs.ROAD_POINTS,
        _map_surrogate_key(tables.POINTS) | _map_foreign_keys(tables.POINTS),
    ),
    tables.PLACES: TableMapping(
        inputs.PLACES,
        _map_surrogate_key(tables.PLACES) | _map_foreign_keys(tables.PLACES),
    ),
    tables.OCCURRENCES: TableMapping(
        inputs.ACCIDENTS,
        {
            **_map_surrogate_key(tables.OCCURRENCES, KEY_ASSIGNMENT),
            "source_id": ColumnMapping(expression="accident_id"),
            "date_key": ColumnMapping(DATE_KEY_CONVERSION, date_key("accident_date")),
            "place_key": ColumnMapping(
                GEOGRAPHY_MERGE,
                origins=[(inputs.ACCIDENTS, "place_id"), (tables.PLACES, "place_key")],
            ),
            **_AUDIT_COLUMN_MAPPINGS,
        },
    ),
    **{
        child_table: TableMapping(
            source_table,
            {
                "occurrence_key": _map_from_columns(
                    PARENT_KEY_LOOKUP, source_table, "accident_id"
                )
            },
        )
        for child_table, source_table in (
            (tables.OCCURRENCE_VICTIMS, inputs.ACCIDENT_VICTIMS),
            (tables.OCCURRENCE_LAYOUTS, inputs.ACCIDENT_LAYOUTS),
        )
    },
    tables.LOADS: TableMapping(
        tables.OCCURRENCES,
        {
            "occurrences": ColumnMapping(LOAD_SUMMARY, "count(source_id)"),
            "highest_source_id": ColumnMapping(LOAD_SUMMARY, "max(source_id)"),
        },
    ),
    tables.QUARANTINE: TableMapping(
        inputs.ACCIDENTS,
        {
            **_AUDIT_COLUMN_MAPPINGS,
            "reason": ColumnMapping(
                FOREIGN_KEY_CHECK,
                "'outside_calendar'",
                [(inputs.ACCIDENTS, "accident_date")],
            ),
        },
    ),
    tables.BROKEN_REFERENCES: TableMapping(
        None,
        {
            "source_system": _AUDIT_COLUMN_MAPPINGS["source_system"],
            **dict.fromkeys(
                ["table_name", "column_name"],
                ColumnMapping(FOREIGN_KEY_CHECK, origins=[LOAD_JOB]),
            ),
            **dict.fromkeys(["row_id", "source_rows"], _CHECKED_ROW_MAPPING),
            "bad_value": ColumnMapping(
                FOREIGN_KEY_CHECK,
                origins=[(check.table, check.column) for check in _FOREIGN_KEY_CHECKS],
            ),
        },
    ),
    tables.DIM_DATE: TableMapping(tables.CALENDAR),
    tables.DIM_PLACE: TableMapping(
        tables.PLACES,
        {
            "place_id": ColumnMapping(expression="place_key"),
            **{
                column: _map_from_columns(PLACE_DENORMALIZATION, tables.STATES, column)
                for column in ("state", "state_name")
            },
            "city": _map_from_columns(PLACE_DENORMALIZATION, tables.CITIES, "city"),
            "road": _map_from_columns(PLACE_DENORMALIZATION, tables.ROADS, "road"),
            "km": _map_from_columns(PLACE_DENORMALIZATION, tables.POINTS, "km"),
        },
    ),
    tables.DIM_CLASS: TableMapping(
        tables.OCCURRENCES,
        {
            **_map_surrogate_key(tables.DIM_CLASS, LABEL_COMBINATION),
            **{
                label: ColumnMapping(LABEL_COMBINATION, or_not_informed(label))
                for label in LABEL_COLUMNS
            },
        },
    ),
    tables.FACTS: TableMapping(
        tables.OCCURRENCES,
        {
            "fact_key": ColumnMapping(expression="occurrence_key"),
            "class_key": _map_from_columns(
                LABEL_COMBINATION, tables.DIM_CLASS, "class_key"
            ),
            "accident_year": ColumnMapping(
                DATE_KEY_CONVERSION, f"year({date_from_key('date_key')})"
            ),
            **dict.fromkeys(
                COUNT_COLUMNS,
                _map_from_columns(
                    VICTIM_PIVOT, tables.OCCURRENCE_VICTIMS, "category", "quantity"
                ),
            ),
            **{
                total_column: _map_from_columns(
                    VICTIM_TOTAL, tables.FACTS, *component_columns
                )
                for total_column, component_columns in DERIVED_TOTALS.items()
            },
        },
    ),
    tables.LAYOUT_BRIDGE: TableMapping(
        tables.OCCURRENCE_LAYOUTS,
        {"fact_key": ColumnMapping(expression="occurrence_key")},
    ),
}


def build_column_expressions(table: Table, **load_params: str | int) -> dict[str, str]:
    """Return the SQL expression for each column that has one, with ``load_params`` substituted as literals."""
    literals = {name: literal(value) for name, value in load_params.items()}
    rules = {column: TABLE_MAPPINGS[table].rule(column) for column in table.columns}
    return {
        column: rule.expression.format(**literals)
        for column, rule in rules.items()
        if rule.expression
    }


def project(table: Table, rows: DataFrame, **load_params: str | int) -> DataFrame:
    """Apply the table's column expressions to ``rows``, passing through target columns the load step already produced."""
    expressions = build_column_expressions(table, **load_params)
    passthrough_columns = [
        column
        for column in table.columns
        if column not in expressions and column in rows.columns
    ]
    return rows.selectExpr(
        *passthrough_columns,
        *(f"{expression} AS {column}" for column, expression in expressions.items()),
    )
