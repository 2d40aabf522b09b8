"""Joins that broadcast only inputs known to be small and salt hot keys to handle skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.sql import all_not_null, commas, literal, alias_columns

HOT_KEY_SAMPLE_FRACTION = 0.01

# Split each hot key into salt buckets of about a quarter of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the source tables of ``df`` together fit within the session's broadcast threshold.

    Spark's own estimate multiplies the sizes of joined tables, so it never treats a snowflaked dimension as small.
    This sums their stored sizes instead, which is the right measure for many-to-one joins and aggregates.
    """
    return (
        estimate_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the source tables of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def sort_merge_join(
    left_df: DataFrame, right_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join of two tables that both grow with the data and have few rows per join key.

    Without the hint, Spark would broadcast a side with millions of rows whenever its files compress well.
    """
    return left_df.join(right_df.hint("merge"), on, how)


def build_range_predicate(df: DataFrame, column: str) -> str:
    """Build a ``BETWEEN`` clause from the min and max of ``column``, so that a scan for matches can skip files."""
    min_value, max_value = df.selectExpr(f"min({column})", f"max({column})").first()
    return f"BETWEEN {literal(min_value)} AND {literal(max_value)}"


def prefilter_by_keys(
    lookup_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``lookup_df`` with a broadcast semi join if only ``keys_df`` is broadcastable, else return it unchanged.

    Spark cannot broadcast the outer side of a join, so a small batch would otherwise shuffle an entire stored table.
    """
    if is_broadcastable(lookup_df) or not is_broadcastable(keys_df):
        return lookup_df
    return lookup_df.join(
        F.broadcast(keys_df.select(*keys).distinct()), list(keys), "left_semi"
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str | None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per join key.

    The lookup table is broadcast only if it passes ``is_broadcastable``. If neither side does, both are shuffled: hot
    and null keys are salted, and matching lookup rows are replicated to each salt bucket. Hot keys are detected from a
    sample, which affects partition balance but never the result.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        spread_by: Columns of ``df``, as SQL text, that vary within a key; None if the keys of ``df`` are unique.
            Hashing them gives a deterministic salt, so a row goes to the same bucket when a task is retried.
        keys_from: The source of the join keys when ``df`` is the result of other joins. It is sampled instead of
            ``df`` to avoid running those joins just for the sample.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    total_buckets = SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_source = df if keys_from is None else keys_from
    hot_keys = (
        None
        if spread_by is None or is_broadcastable(df)
        else _find_hot_keys(key_source, keys, total_buckets)
    )
    if hot_keys is None:
        return df.join(prefilter_by_keys(lookup_df, df, keys), keys, how)
    bucket_count_expr = (
        f"IF({all_not_null(keys)}, coalesce(_lanes, 1), {total_buckets})"
    )
    salted = df.join(hot_keys, keys, "left").select(
        "*", *alias_columns(_lane=f"pmod(xxhash64({spread_by}), {bucket_count_expr})")
    )
    replicated = lookup_df.join(hot_keys, keys, "left").select(
        "*", *alias_columns(_lane="explode(sequence(0L, coalesce(_lanes, 1) - 1))")
    )
    return (
        salted.drop("_lanes")
        .join(replicated.drop("_lanes"), [*keys, "_lane"], how)
        .drop("_lane")
    )


def chain_lookup_joins(
    df: DataFrame, *lookups: tuple[DataFrame, str | Sequence[str], str], spread_by: str
) -> DataFrame:
    """Apply ``lookup_join`` for each (table, join keys, join type) in order. All keys must be columns of ``df``."""
    joined = df
    for lookup_df, on, how in lookups:
        joined = lookup_join(
            joined, lookup_df, on, how, spread_by=spread_by, keys_from=df
        )
    return joined


def _find_hot_keys(
    df: DataFrame, keys: list[str], total_buckets: int
) -> DataFrame | None:
    """Return the keys that need multiple salt buckets, with the bucket count in ``_lanes``, or None if there are none.

    The result always has fewer than ``total_buckets`` rows.
    """
    sample = df.selectExpr(f"struct({commas(keys)}) AS key").sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    top_counts = (
        sample.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .limit(total_buckets + 1)
        .collect()
    )
    sample_size = max((count for _, count in top_counts), default=0)
    allocations = [
        (*key, math.ceil(total_buckets * count / sample_size))
        for key, count in top_counts
        if key is not None
    ]
    hot_keys = [allocation for allocation in allocations if allocation[-1] > 1]
    if not hot_keys:
        return None
    return F.broadcast(
        df.sparkSession.createDataFrame(
            hot_keys, sample.selectExpr("key.*", "0L AS _lanes").schema
        )
    )
