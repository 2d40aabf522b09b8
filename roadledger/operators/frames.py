"""Helpers to union, unpivot and rank DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.sql import commas


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack(
    df: DataFrame,
    id_columns: Sequence[str],
    output_columns: Sequence[str],
    row_exprs: Iterable[Sequence[str]],
) -> DataFrame:
    """Unpivot each input row into one row per tuple of SQL expressions in ``row_exprs``.

    The result has ``id_columns`` followed by the tuple's values as ``output_columns``. This lets a single scan feed
    many metrics into one aggregation.
    """
    row_exprs = [commas(exprs) for exprs in row_exprs]
    return df.selectExpr(
        *id_columns,
        f"stack({len(row_exprs)}, {commas(row_exprs)}) AS ({commas(output_columns)})",
    )


def rank_top_n(totals: DataFrame, label: str, measure: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``measure`` with their ``rank_no``, breaking ties by ascending ``label``."""
    top_rows = totals.orderBy(F.desc(measure), label).limit(n)
    sorted_entries = top_rows.selectExpr(
        f"sort_array(collect_list(struct(-{measure}, {label}, {measure}))) AS entries"
    )
    ranked = sorted_entries.selectExpr("posexplode(entries) AS (position, entry)")
    return ranked.selectExpr(
        f"entry.{label}", "position + 1 AS rank_no", f"entry.{measure}"
    )
