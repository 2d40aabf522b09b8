"""Data profiling for columns, keys and functional dependencies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from roadledger.functions.cleaning import to_text
from roadledger.functions.folding import folded
from roadledger.functions.sql import all_not_null, literal, alias_columns, sum_columns
from roadledger.operators.frames import stack, union_all
from roadledger.sources.table import Table

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_BITS = 14

_NAMES = Table("names", {"name": "string"})


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count`` per ``column_name`` and trimmed ``value`` of text columns, with missing values as null.

    Raw values are aggregated first, so trimming runs once per distinct value rather than once per row.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "written")
    raw_counts = unpivoted.groupBy("column_name", "written").agg(
        *alias_columns(row_count="count(*)")
    )
    trimmed = raw_counts.selectExpr(
        "column_name", f"{to_text('written')} AS value", "row_count"
    )
    return trimmed.groupBy("column_name", "value").agg(*sum_columns(["row_count"]))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each text column's missing and distinct counts, min and max length, and mode (lowest value on a tie)."""
    counts = _add_placeholder_rows(value_counts(df, columns), "column_name", columns)
    profiles = counts.groupBy("column_name").agg(
        *alias_columns(
            row_count="coalesce(sum(row_count), 0)",
            missing_count="coalesce(sum(IF(value IS NULL, row_count, 0)), 0)",
            distinct_count="count(value)",
            min_length="min(length(value))",
            max_length="max(length(value))",
            top="min(struct(-row_count AS rarity, value)) FILTER (WHERE value IS NOT NULL)",
        )
    )
    return profiles.selectExpr(
        "* EXCEPT (top)", "top.value AS top_value", "-top.rarity AS top_count"
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Return the exact missing count and approximate distinct count for each group and text column."""
    trimmed = df.select(
        by, *alias_columns(**{column: to_text(column) for column in columns})
    )
    stats = trimmed.groupBy(by).agg(
        *alias_columns(
            **{f"{column}_missing": f"count(*) - count({column})" for column in columns}
        ),
        *alias_columns(
            **{
                column: f"hll_sketch_estimate(hll_sketch_agg({column}, {SKETCH_BITS}))"
                for column in columns
            }
        ),
    )
    row_exprs = ((literal(column), f"{column}_missing", column) for column in columns)
    return stack(
        stats, [by], ("column_name", "missing_count", "distinct_estimate"), row_exprs
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values in each column that differ only in case or accents, and suggest the most frequent spelling."""
    spellings = (
        value_counts(df, columns)
        .filter("value IS NOT NULL")
        .withColumnRenamed("value", "spelling")
    )
    window = "(PARTITION BY column_name, folded)"
    return (
        spellings.select(
            "column_name", "spelling", folded("spelling").alias("folded"), "row_count"
        )
        .selectExpr(
            "*",
            f"min_by(spelling, struct(-row_count, spelling)) OVER {window} AS suggested",
            f"count(*) OVER {window} AS spellings",
        )
        .filter("spellings > 1")
        .drop("spellings")
    )


def profile_key_reuse(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return the distinct count and duplicate statistics for each named set of key columns."""
    counts = _add_placeholder_rows(_count_combinations(df, keys), "name", list(keys))
    stats = counts.groupBy("name").agg(
        *alias_columns(
            row_count="coalesce(sum(count), 0)",
            key_count="count(count)",
            reused_keys="count_if(count > 1)",
            largest_key_rows="coalesce(max(count), 0)",
            rows_per_key="try_divide(sum(count), count(count))",
        )
    )
    return stats.withColumnRenamed("name", "key_name")


def profile_functional_dependencies(
    df: DataFrame, dependencies: Sequence[tuple[Sequence[str], str]]
) -> DataFrame:
    """Count the violating keys and the rows to fix for each (determinant columns, dependent column) pair."""
    column_sets = {
        f"{','.join(left)}->{right}": (*left, f"_{right}")
        for left, right in dependencies
    }
    determinants = list(
        dict.fromkeys(column for left, _ in dependencies for column in left)
    )
    pair_counts = _count_combinations(
        df.select(
            "*", *alias_columns(**{f"_{right}": right for _, right in dependencies})
        ),
        column_sets,
    )
    violation_counts = pair_counts.groupBy("name", *determinants).agg(
        *alias_columns(strays="sum(count) - max(count)")
    )
    aggregations = alias_columns(
        key_count="count(strays)",
        violating_keys="count_if(strays > 0)",
        violating_share="try_divide(count_if(strays > 0), count(strays))",
        rows_to_fix="coalesce(sum(strays), 0)",
        holds="count_if(strays > 0) = 0",
    )
    stats = (
        _add_placeholder_rows(violation_counts, "name", list(column_sets))
        .groupBy("name")
        .agg(*aggregations)
    )
    return stats.withColumnRenamed("name", "dependency")


def _count_combinations(
    df: DataFrame, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the rows per value combination of each named column set in one scan, skipping combinations with nulls."""
    columns = list(
        dict.fromkeys(
            column for column_set in column_sets.values() for column in column_set
        )
    )
    row_exprs = (
        (
            literal(name),
            all_not_null(column_set),
            *(column if column in column_set else "NULL" for column in columns),
        )
        for name, column_set in column_sets.items()
    )
    return (
        stack(df, (), ("name", "known", *columns), row_exprs)
        .filter("known")
        .groupBy("name", *columns)
        .count()
    )


def _add_placeholder_rows(
    df: DataFrame, column: str, names: Sequence[str]
) -> DataFrame:
    """Add an otherwise null row for each name, so that a name without data is still reported."""
    return union_all(
        [
            df,
            _NAMES.of(df.sparkSession, ({"name": name} for name in names)).toDF(column),
        ]
    )
