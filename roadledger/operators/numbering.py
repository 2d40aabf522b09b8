"""Row numbers and surrogate keys, generated without moving all rows to a single partition."""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.sql import alias_columns
from roadledger.sources.scratch import materialize
from roadledger.sources.table import Table, columns_of_type

_SHIFTS = Table("shifts", columns_of_type("bigint", ["_range", "_series", "_shift"]))


def add_row_numbers(
    rows: DataFrame,
    order_by: Sequence[str],
    name: str,
    series: str = "0",
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add column ``name`` with consecutive row numbers from 1, ordered by ``order_by``, which must be a unique key.

    The rows are range-partitioned, sorted and materialized once. Only per-partition summaries are collected, and the
    cumulative row counts give each partition's offset. The numbers do not depend on the input partitioning.

    Args:
        series: A low-cardinality, non-null integer expression. Each value is numbered independently.
        derive: An expensive row-level transformation to apply after range partitioning. Applied earlier, it would run
            twice, because Spark samples the input to choose the range bounds. It must not shuffle, but may use a
            window partitioned by exactly the ``order_by`` columns, since those rows are already colocated.
    """
    rows = rows.repartitionByRange(*order_by)
    rows = derive(rows) if derive else rows
    partitioned = materialize(
        rows.selectExpr("*", f"CAST({series} AS BIGINT) AS _series")
        .sortWithinPartitions("_series", *order_by)
        .selectExpr(
            "*",
            "CAST(spark_partition_id() AS BIGINT) AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        partitioned.groupBy("_range", "_series")
        .agg(*alias_columns(size="count(*)", first="min(_serial)"))
        .collect()
    )
    cumulative_counts = Counter()
    offsets = []
    for partition_id, series_id, row_count, first_id in sorted(partition_stats):
        offsets.append(
            {
                "_range": partition_id,
                "_series": series_id,
                "_shift": cumulative_counts[series_id] + 1 - first_id,
            }
        )
        cumulative_counts[series_id] += row_count
    with_offsets = partitioned.join(
        F.broadcast(_SHIFTS.of(rows.sparkSession, offsets)), ["_range", "_series"]
    )
    return with_offsets.selectExpr(f"_serial + _shift AS {name}", *rows.columns)


def surrogate_key_expr(high_water_mark: int) -> str:
    """Return a SQL expression for unique keys above ``high_water_mark``, with gaps, that needs no shuffle or count.

    Use it only in the final projection before a write, and read the keys back from the written data. Each task
    has its own id range and commits atomically, so a retry cannot duplicate or lose a key.
    """
    return f"({high_water_mark + 1}L + monotonically_increasing_id())"
