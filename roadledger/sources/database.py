"""Read input tables directly from the transactional database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.sources.table import Table, TableSource


@dataclass(frozen=True)
class Database(TableSource):
    """A JDBC table source. Wrap it in a ``RenamedSource`` if its tables do not use the declared names.

    Attributes:
        options: Additional options for Spark's JDBC reader, such as the user and password.
        connections: Number of ID range partitions to read in parallel per table.
        pinned_bounds: For snapshots, the minimum and maximum ID of each table, cached on first read.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    pinned_bounds: dict[str, tuple] | None = None

    def read(self, table: Table) -> DataFrame:
        """Read the table, with predicate pushdown and column pruning."""
        return self.read_above(table, None)

    def read_above(self, table: Table, watermark: int | None) -> DataFrame:
        """Read rows with IDs above ``watermark``, partitioning only that range so increments use every connection."""
        id_column = table.key[0]
        if table.columns[id_column] != "bigint":
            return self._rows(table)
        min_id, max_id = self._bounds(table)
        if max_id is None or (watermark is not None and watermark >= max_id):
            return table.empty(self.spark)
        min_id = min_id if watermark is None else max(min_id, watermark + 1)
        partition_options = {
            "partitionColumn": id_column,
            "lowerBound": min_id,
            "upperBound": max_id,
            "numPartitions": self.connections,
        }
        return self._rows(table, **partition_options).filter(
            f"`{id_column}` BETWEEN {min_id} AND {max_id}"
        )

    def snapshot(self) -> "Database":
        """Return a view that pins each table's ID range on first read, so all scans in a load exclude newer IDs."""
        return replace(self, pinned_bounds={})

    def _bounds(self, table: Table) -> tuple:
        bounds_cache = {} if self.pinned_bounds is None else self.pinned_bounds
        id_column = table.key[0]
        if table.name not in bounds_cache:
            query = f"SELECT min({id_column}) AS low, max({id_column}) AS high FROM {table.name}"
            bounds_cache.setdefault(table.name, self._load(query=query).first())
        return bounds_cache[table.name]

    def _rows(self, table: Table, **partition_options: object) -> DataFrame:
        """Read the table in its declared schema, formatting TIME columns (1970-01-01 timestamps in Spark) as strings."""
        df = self._load(dbtable=table.name, **partition_options)
        time_columns = (
            name
            for name, dtype in df.dtypes
            if "timestamp" in dtype and table.columns.get(name) == "string"
        )
        return table.conform(
            df.withColumns(
                {name: F.date_format(name, "HH:mm:ss") for name in time_columns}
            )
        )

    def _load(self, **options: object) -> DataFrame:
        return self.spark.read.load(
            format="jdbc",
            url=self.url,
            **{"fetchsize": 10_000, **self.options, **options},
        )
