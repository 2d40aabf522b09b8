"""Warehouse table definitions: staging, the normalised corporate layer and the star schema.

The star schema reuses the corporate date, place and occurrence keys. Loading it therefore needs a key lookup only
for the label combination, and its maximum fact key serves as the watermark for loads from the corporate layer.
"""

from dataclasses import replace

from roadledger.domain import LABEL_COLUMNS, MEASURES
from roadledger.sources.inputs import (
    ACCIDENT_LAYOUTS,
    ACCIDENT_VICTIMS,
    ACCIDENTS,
    CATALOG_ENTRIES,
)
from roadledger.sources.table import Table, columns_of_type

_SOURCE_KEY_SCHEMA = {"source_system": "string", "source_id": "bigint"}
_AUDIT_SCHEMA = {"load_run": "int", "loaded_at": "timestamp"}
_PLACE_ATTRIBUTE_SCHEMA = {
    **columns_of_type("string", ["state", "state_name", "city"]),
    "road": "int",
    "km": "decimal(6,1)",
}

SOURCE_KEY = tuple(_SOURCE_KEY_SCHEMA)

STAGED_ACCIDENTS = Table(
    "staged_accidents",
    {**ACCIDENTS.columns, **_PLACE_ATTRIBUTE_SCHEMA, "vehicles": "int"},
    ACCIDENTS.key,
)
STAGED_VICTIMS = replace(
    ACCIDENT_VICTIMS,
    name="staged_victims",
    references={"accident_id": STAGED_ACCIDENTS},
)
STAGED_LAYOUTS = replace(
    ACCIDENT_LAYOUTS,
    name="staged_layouts",
    references={"accident_id": STAGED_ACCIDENTS},
)
STAGED_CATALOGS = replace(CATALOG_ENTRIES, name="staged_catalogs")
STAGING = (STAGED_ACCIDENTS, STAGED_VICTIMS, STAGED_LAYOUTS, STAGED_CATALOGS)

CALENDAR = Table(
    "corporate_calendar",
    {
        "calendar_date": "date",
        **columns_of_type("int", ["date_key", "day_no", "month_no"]),
        "month_name": "string",
        **columns_of_type("int", ["quarter_no", "year_no"]),
        "weekday_name": "string",
        "is_weekend": "boolean",
    },
    key=("calendar_date",),
    surrogate="date_key",
    grain="one day",
)
CATALOGS = replace(CATALOG_ENTRIES, name="corporate_catalogs")
STATES = Table(
    "corporate_states",
    {"state_key": "bigint", "state": "string", "state_name": "string"},
    key=("state",),
    surrogate="state_key",
    grain="one state",
)
CITIES = Table(
    "corporate_cities",
    {"city_key": "bigint", "state_key": "bigint", "city": "string"},
    key=("state_key", "city"),
    surrogate="city_key",
    references={"state_key": STATES},
    grain="one city",
)
ROADS = Table(
    "corporate_roads",
    {"road_key": "bigint", "road": "int"},
    key=("road",),
    surrogate="road_key",
    grain="one road",
)
POINTS = Table(
    "corporate_road_points",
    {"point_key": "bigint", "road_key": "bigint", "km": "decimal(6,1)"},
    key=("road_key", "km"),
    surrogate="point_key",
    references={"road_key": ROADS},
    grain="one km mark of a road",
)
PLACES = Table(
    "corporate_places",
    columns_of_type("bigint", ["place_key", "city_key", "point_key"]),
    key=("city_key", "point_key"),
    surrogate="place_key",
    references={"city_key": CITIES, "point_key": POINTS},
    grain="one pair of a city and a road point",
)
OCCURRENCES = Table(
    "occurrences",
    {
        "occurrence_key": "bigint",
        **_SOURCE_KEY_SCHEMA,
        "date_key": "int",
        "accident_time": "string",
        "place_key": "bigint",
        "vehicles": "int",
        **columns_of_type("string", LABEL_COLUMNS),
        **_AUDIT_SCHEMA,
    },
    key=SOURCE_KEY,
    surrogate="occurrence_key",
    references={"date_key": CALENDAR, "place_key": PLACES},
    grain="one accident of one source system",
)
OCCURRENCE_VICTIMS = Table(
    "occurrence_victims",
    {"occurrence_key": "bigint", "category": "string", "quantity": "int"},
    key=("occurrence_key", "category"),
    references={"occurrence_key": OCCURRENCES},
    rising="occurrence_key",
    grain="the people of one category in one occurrence",
)
OCCURRENCE_LAYOUTS = Table(
    "occurrence_layouts",
    {"occurrence_key": "bigint", "layout": "string"},
    key=("occurrence_key", "layout"),
    references={"occurrence_key": OCCURRENCES},
    rising="occurrence_key",
    grain="one road layout of one occurrence",
)
OCCURRENCE_TABLES = (OCCURRENCES, OCCURRENCE_VICTIMS, OCCURRENCE_LAYOUTS)

# Committed together with the occurrences it summarises, so looking up a watermark avoids a full table scan.
LOADS = Table(
    "corporate_loads",
    {
        "source_system": "string",
        "load_run": "int",
        **columns_of_type("bigint", ["occurrences", "highest_source_id"]),
    },
    key=("source_system", "load_run"),
    grain="one load of one source system",
)
CORPORATE = (
    CALENDAR,
    CATALOGS,
    STATES,
    CITIES,
    ROADS,
    POINTS,
    PLACES,
    *OCCURRENCE_TABLES,
    LOADS,
)

QUARANTINE = Table(
    "quarantined_accidents",
    {
        "source_system": "string",
        **ACCIDENTS.columns,
        "reason": "string",
        **_AUDIT_SCHEMA,
    },
    key=("source_system", "accident_id"),
    grain="one accident that could not be loaded",
)
BROKEN_REFERENCES = Table(
    "broken_references",
    {
        **columns_of_type("string", ["source_system", "table_name"]),
        "row_id": "bigint",
        **columns_of_type("string", ["column_name", "bad_value"]),
        "source_rows": "bigint",
    },
    key=("source_system", "table_name", "row_id", "column_name", "bad_value"),
    grain="one value of one source row that has no parent",
)
DATA_QUALITY_TABLES = (QUARANTINE, BROKEN_REFERENCES)

DIM_DATE = replace(CALENDAR, name="dim_date")
DIM_PLACE = Table(
    "dim_place",
    {"place_key": "bigint", "place_id": "bigint", **_PLACE_ATTRIBUTE_SCHEMA},
    key=("place_id",),
    surrogate="place_key",
    grain="one place where an accident happened",
)
DIM_CLASS = Table(
    "dim_class",
    {"class_key": "bigint", **columns_of_type("string", LABEL_COLUMNS)},
    key=LABEL_COLUMNS,
    surrogate="class_key",
    grain="one observed combination of the eight labels",
)
FACTS = Table(
    "fact_accidents",
    {
        "fact_key": "bigint",
        **_SOURCE_KEY_SCHEMA,
        "date_key": "int",
        **columns_of_type("bigint", ["place_key", "class_key"]),
        **columns_of_type("int", ["vehicles", *MEASURES]),
        **_AUDIT_SCHEMA,
        "accident_year": "int",
    },
    key=SOURCE_KEY,
    surrogate="fact_key",
    references={"date_key": DIM_DATE, "place_key": DIM_PLACE, "class_key": DIM_CLASS},
    partition_by="accident_year",
    grain="one accident",
)
LAYOUT_BRIDGE = Table(
    "fact_layouts",
    {"fact_key": "bigint", "layout": "string"},
    key=("fact_key", "layout"),
    references={"fact_key": FACTS},
    rising="fact_key",
    grain="one road layout of one accident",
)
DIMENSIONS = (DIM_DATE, DIM_PLACE, DIM_CLASS)
FACT_TABLES = (FACTS, LAYOUT_BRIDGE)
STAR = (*DIMENSIONS, *FACT_TABLES)

ALL = (*STAGING, *CORPORATE, *DATA_QUALITY_TABLES, *STAR)
