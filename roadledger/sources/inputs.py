"""Input table definitions and a Parquet-backed table source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadledger.domain import COUNT_COLUMNS, LABEL_COLUMNS
from roadledger.sources.table import Table, TableSource, columns_of_type

# The fields of a yearly file, in their usual order.
RAW_FIELDS = (
    "source_id",
    "accident_date",
    "weekday_name",
    "accident_time",
    "state",
    "road",
    "km",
    "city",
    *LABEL_COLUMNS,
    "layout",
    "people",
    *COUNT_COLUMNS,
    "injured",
    "vehicles",
)

FILE_POSITION = {"file_name": "string", "line_no": "bigint"}
FILE_ORDER = tuple(FILE_POSITION)

RAW_LINES = Table("raw_lines", {**FILE_POSITION, "content": "binary"}, key=FILE_ORDER)
RAW_ACCIDENTS = Table(
    "raw_accidents",
    {**FILE_POSITION, **columns_of_type("string", RAW_FIELDS)},
    key=FILE_ORDER,
)
LABEL_FIXES = Table(
    "label_fixes",
    columns_of_type("string", ["column_name", "spelling", "canonical"]),
    key=("column_name", "spelling"),
)

CATALOG_ENTRIES = Table(
    "catalog_entries",
    columns_of_type("string", ["catalog_name", "code", "description"]),
    key=("catalog_name", "code"),
    grain="one valid value of a state, label, layout or victim category",
)
CITIES = Table(
    "cities",
    {"city_id": "bigint", "city": "string", "state": "string"},
    key=("city_id",),
    grain="one city",
)
ROAD_POINTS = Table(
    "road_points",
    {"point_id": "bigint", "road": "smallint", "km": "decimal(6,1)"},
    key=("point_id",),
    grain="one km mark of a road",
)
PLACES = Table(
    "places",
    columns_of_type("bigint", ["place_id", "city_id", "point_id"]),
    key=("place_id",),
    references={"city_id": CITIES, "point_id": ROAD_POINTS},
    grain="one pair of a city and a road point",
)
ACCIDENTS = Table(
    "accidents",
    {
        "accident_id": "bigint",
        "accident_date": "date",
        "accident_time": "string",
        "place_id": "bigint",
        "vehicles": "smallint",
        **columns_of_type("string", LABEL_COLUMNS),
    },
    key=("accident_id",),
    references={"place_id": PLACES},
    grain="one accident",
)
ACCIDENT_VICTIMS = Table(
    "accident_victims",
    {"accident_id": "bigint", "category": "string", "quantity": "smallint"},
    key=("accident_id", "category"),
    references={"accident_id": ACCIDENTS},
    grain="the people of one category in one accident",
)
ACCIDENT_LAYOUTS = Table(
    "accident_layouts",
    {"accident_id": "bigint", "layout": "string"},
    key=("accident_id", "layout"),
    references={"accident_id": ACCIDENTS},
    grain="one road layout of one accident",
)

DICT_ENTRIES = Table(
    "dict_entries",
    {
        "entry_id": "bigint",
        "kind": "string",
        "parent_id": "bigint",
        **columns_of_type("string", ["name", "description", "role", "data_type"]),
        **columns_of_type("int", ["size", "decimals"]),
        **columns_of_type("string", ["grain", "cadence", "code_ref"]),
    },
    key=("entry_id",),
)
DICT_LINEAGE = Table(
    "dict_lineage",
    columns_of_type(
        "bigint",
        [
            "edge_id",
            "target_field_id",
            "source_field_id",
            "dw_field_id",
            "external_content_id",
            "algorithm_id",
        ],
    ),
    key=("edge_id",),
)


@dataclass(frozen=True)
class ParquetFolder(TableSource):
    """A table source that reads each table from ``<name>.parquet``, which may be a file or a directory."""

    spark: SparkSession
    path: str

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.path}/{table.name}.parquet"
        )
