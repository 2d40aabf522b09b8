"""Test the requests sent to Spark's JDBC reader. The reader is stubbed with test data, so no database is needed."""

import pytest

from roadledger.plans.transactional import SomeAccidents
from roadledger.sources.brazil import DATABASE_NAMING
from roadledger.sources.database import Database
from roadledger.sources.inputs import (
    ACCIDENT_VICTIMS,
    ACCIDENTS,
    CATALOG_ENTRIES,
    CITIES,
)
from roadledger.sources.naming import Naming, RenamedSource
from roadledger.sources.table import Table


class FakeDatabase:
    """Serves JDBC reads from ``tables`` and records each request."""

    def __init__(self, spark):
        self.spark = spark
        self.tables = {}
        self.requests = []
        self.database = Database(spark, "jdbc:none", {"fetchsize": "5"}, connections=4)

    def load(self, **options):
        self.requests.append(options)
        if "dbtable" in options:
            return self.tables[options["dbtable"]]
        select_clause, table_name = options["query"].split(" FROM ")
        return self.spark.sql(
            f"{select_clause} FROM {{rows}}", rows=self.tables[table_name]
        )

    @property
    def last_range(self) -> tuple:
        return tuple(
            self.requests[-1][option]
            for option in ("dbtable", "partitionColumn", "lowerBound", "upperBound")
        )


@pytest.fixture
def stand_in(spark, monkeypatch):
    fake_db = FakeDatabase(spark)
    monkeypatch.setattr(
        type(spark.read), "load", lambda reader, **options: fake_db.load(**options)
    )
    return fake_db


@pytest.mark.parametrize(
    ("table", "ranges"),
    [
        (
            CITIES,
            {
                "partitionColumn": "city_id",
                "lowerBound": 0,
                "upperBound": 10,
                "numPartitions": 4,
            },
        ),
        (CATALOG_ENTRIES, {}),
    ],
)
def test_only_tables_with_ids_use_partitioned_reads(stand_in, awkward, table, ranges):
    df = stand_in.tables[table.name] = awkward.read(table)
    assert stand_in.database.read(table).collect() == df.collect()
    connection_options = {"format": "jdbc", "url": "jdbc:none", "fetchsize": "5"}
    assert stand_in.requests[-1] == {
        **connection_options,
        "dbtable": table.name,
        **ranges,
    }

    stand_in.tables[table.name] = df.limit(0)
    assert (
        stand_in.database.read(table).dtypes == df.dtypes
        and stand_in.database.read(table).isEmpty()
    )


def test_snapshot_excludes_ids_added_after_first_read(stand_in, spark):
    table = Table("numbers", {"id": "bigint"}, key=("id",))
    stand_in.tables["numbers"], snapshot = spark.range(5), stand_in.database.snapshot()
    snapshot.read(table)
    stand_in.tables["numbers"] = spark.range(9)
    assert [
        source.read(table).count()
        for source in (snapshot, snapshot.snapshot(), stand_in.database)
    ] == [5, 9, 9]
    assert snapshot.read_above(table, 4).isEmpty()


def test_incremental_read_with_name_mapping_is_partitioned_above_watermark(
    stand_in, spark
):
    source_table = DATABASE_NAMING.own_table(ACCIDENTS)
    accidents_df = source_table.of(
        spark, ({"id": accident_id} for accident_id in range(1000))
    ).drop("horario")
    stand_in.tables["acidentes"] = accidents_df.selectExpr(
        "*", "TIMESTAMP '1970-01-01 08:30:00' AS horario"
    )
    stand_in.tables["acidente_vitima"] = spark.range(1000).selectExpr(
        "2 AS quantidade", "'mortos' AS categoria", "int(id) AS acidente_id"
    )
    increment = SomeAccidents.after(
        RenamedSource(stand_in.database, DATABASE_NAMING).snapshot(), 997
    )
    assert stand_in.last_range == ("acidentes", "id", 998, 999)
    assert [row.accident_time for row in increment.read(ACCIDENTS).collect()] == [
        "08:30:00"
    ] * 2
    assert sorted(increment.read(ACCIDENT_VICTIMS).collect()) == [
        (998, "deaths", 2),
        (999, "deaths", 2),
    ]
    assert stand_in.last_range == ("acidente_vitima", "acidente_id", 998, 999)


def test_separate_catalog_tables_are_unioned(stand_in, spark):
    stand_in.tables["kinds"] = spark.sql("SELECT 'Killed' AS `long name`, 'K' AS kind")
    stand_in.tables["skies"] = spark.sql("SELECT 'K' AS sky")
    catalogs = {
        "category": {"table": "kinds", "code": "kind", "description": "long name"},
        "weather": {"table": "skies", "code": "sky"},
    }
    source = RenamedSource(
        stand_in.database, Naming(categories={"deaths": "K"}, catalogs=catalogs)
    )
    assert source.read(CATALOG_ENTRIES).collect() == [
        ("category", "deaths", "Killed"),
        ("weather", "K", None),
    ]


def test_name_mapping_rejects_unknown_column():
    with pytest.raises(ValueError, match="town"):
        Naming(columns={"cities": {"town": "nome"}}).own_table(CITIES)
