"""Table definitions and the ``TableSource`` protocol."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadledger.functions.sql import commas, literal


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints. Files enforce no constraints, so jobs validate keys and references themselves.

    Attributes:
        columns: Spark type of each column, in order.
        key: The natural key.
        surrogate: The surrogate key column, if any.
        references: For each foreign key column, the table whose primary key it references.
        rising: The incremental column, whose values increase with each append. Defaults to the surrogate key.
        partition_by: The integer partition column.
        grain: What one row represents.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    surrogate: str | None = None
    references: Mapping[str, Table] = field(default_factory=dict)
    rising: str | None = None
    partition_by: str | None = None
    grain: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return commas(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def primary_key(self) -> tuple[str, ...]:
        """The surrogate key if there is one, otherwise the natural key."""
        return (self.surrogate,) if self.surrogate else self.key

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` in order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so that Spark can optimize away joins against it."""
        null_columns = commas(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")

    def of(
        self, spark: SparkSession, records: Iterable[Mapping[str, object]]
    ) -> DataFrame:
        """Create a DataFrame with this schema from a few Python records. Missing columns are null."""
        records = list(records)
        if not records:
            return self.empty(spark)
        column_values = {
            name: [record.get(name) for record in records] for name in self.columns
        }
        return spark.createDataFrame(pa.table(column_values), self.ddl)


class TableSource(Protocol):
    """An interface for reading declared tables from a directory, database or store."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""

    def read_above(self, table: Table, watermark: int) -> DataFrame:
        """Read rows whose first key column exceeds ``watermark``."""
        return self.read(table).filter(f"`{table.key[0]}` > {literal(watermark)}")

    def snapshot(self) -> TableSource:
        """Return a view with repeatable reads, as far as the source supports them."""
        return self


def columns_of_type(dtype: str, names: Iterable[str]) -> dict[str, str]:
    """Return column definitions that share one data type."""
    return dict.fromkeys(names, dtype)
