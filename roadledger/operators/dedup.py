"""Deduplicate rows by key, or mark the duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadledger.functions.sql import commas, alias_columns
from roadledger.operators.joins import lookup_join
from roadledger.sources.scratch import materialize


def first_rows(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key.

    Spark also applies the rank limit before the shuffle, so even a heavily skewed key shuffles only one row per task.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {commas(key)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank_expr} AS _rank").filter("_rank = 1").drop("_rank")


def mark_duplicates(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Add ``first_position``: the lowest ``order_by`` value for the row's key, or null if the key is unique.

    Duplicate keys are found from the key columns alone. They are usually few enough to broadcast, which avoids
    shuffling the wide rows. Key columns must not be null.
    """
    key_stats = df.groupBy(*key).agg(
        *alias_columns(first_position=f"min({order_by})", size="count(*)")
    )
    return lookup_join(
        df,
        materialize(key_stats.filter("size > 1").drop("size")),
        key,
        spread_by=order_by,
    )
