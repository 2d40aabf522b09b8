"""Map a source's table names, column names, victim category codes and catalog tables to the declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.sql import literal, map_values
from roadledger.operators.frames import union_all
from roadledger.sources.inputs import ACCIDENT_VICTIMS, CATALOG_ENTRIES
from roadledger.sources.table import Table, TableSource, columns_of_type


@dataclass(frozen=True)
class Naming:
    """A mapping from declared names to source names. Unmapped names are used as declared.

    Use ``Naming(**json)`` to build one from parsed JSON.

    Attributes:
        tables: The source name of each table.
        columns: The source name of each column, grouped by declared table name.
        categories: The source's code for each victim category.
        catalogs: For sources with one table per catalog, each catalog's ``table``, ``code`` column and optional
            ``description`` column.
    """

    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    categories: Mapping[str, str] = field(default_factory=dict)
    catalogs: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def own_table(self, table: Table) -> Table:
        """Return the table definition with source names, preserving the declared column order."""
        name_map = {column: column for column in table.columns} | dict(
            self.columns.get(table.name, {})
        )
        if unknown_columns := name_map.keys() - table.columns.keys():
            raise ValueError(
                f"{table.name} has no column to map from {sorted(unknown_columns)}."
            )
        columns = {name_map[column]: dtype for column, dtype in table.columns.items()}
        return Table(
            self.tables.get(table.name, table.name),
            columns,
            tuple(name_map[column] for column in table.key),
        )

    def catalog_table(self, catalog: str) -> Table:
        """Return a catalog's source table definition: the code column, then the description column if present."""
        config = self.catalogs[catalog]
        columns = [config[role] for role in ("code", "description") if role in config]
        return Table(
            config["table"], columns_of_type("string", columns), key=(config["code"],)
        )


@dataclass(frozen=True)
class RenamedSource(TableSource):
    """A file or database source exposed under the declared names. Preserves predicate pushdown and column pruning."""

    source: TableSource
    naming: Naming

    @property
    def spark(self) -> SparkSession:
        """The underlying source's Spark session."""
        return self.source.spark

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema and category codes."""
        if table is CATALOG_ENTRIES and self.naming.catalogs:
            return self._declared(
                table, union_all(map(self._catalog, self.naming.catalogs))
            )
        return self._declared(table, self.source.read(self.naming.own_table(table)))

    def read_above(self, table: Table, watermark: int) -> DataFrame:
        """Read rows whose first key column exceeds ``watermark``, letting the underlying source optimize the read."""
        return self._declared(
            table, self.source.read_above(self.naming.own_table(table), watermark)
        )

    def snapshot(self) -> RenamedSource:
        """Return a snapshot of the source with the same name mapping."""
        return RenamedSource(self.source.snapshot(), self.naming)

    def _catalog(self, catalog: str) -> DataFrame:
        table = self.naming.catalog_table(catalog)
        code, description, *_ = (
            *(f"`{column}`" for column in table.columns),
            "string(NULL)",
        )
        return (
            self.source.read(table)
            .selectExpr(literal(catalog), code, description)
            .toDF(*CATALOG_ENTRIES.columns)
        )

    def _declared(self, table: Table, df: DataFrame) -> DataFrame:
        df = df.toDF(*table.columns)
        category_map = {
            raw_code: category for category, raw_code in self.naming.categories.items()
        }
        if table is ACCIDENT_VICTIMS:
            return df.withColumn(
                "category",
                F.expr(map_values("category", category_map, otherwise="category")),
            )
        if table is CATALOG_ENTRIES:
            code_expr = f"IF(catalog_name = 'category', {map_values('code', category_map, otherwise='code')}, code)"
            return df.withColumn("code", F.expr(code_expr))
        return df
