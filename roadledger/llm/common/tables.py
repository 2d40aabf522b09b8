"""Checkpointing of intermediate results, and Bloom filter joins of a large table to a small subset of its keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.sql import alias_columns
from roadledger.operators.joins import lookup_join
from roadledger.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The Bloom filter uses 32 bits per key, capped at this many 64-bit words to limit the broadcast size.
MAX_FILTER_WORDS = 1 << 21


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory and read them back.

    The checkpoint makes the upstream shuffle files unnecessary, so shuffle cleanup is enabled to free their disk space
    immediately rather than at a later garbage collection.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def join_with_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str, *, spread_by: str | None
) -> DataFrame:
    """Inner join ``rows`` to ``lookup_df``, which has one row per key for a small subset of the keys in ``rows``.

    A Bloom filter on the join key drops most unmatched rows before the shuffle. Exceeding its capacity raises the
    false positive rate but does not change the result. See ``lookup_join`` for ``spread_by``.
    """
    lookup_df = stored(lookup_df)
    num_words = min(lookup_df.count() // 2 + 1, MAX_FILTER_WORDS)
    word_index = f"pmod(shiftright(xxhash64({key}), 6), {num_words})"
    bit_mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bloom_filter = lookup_df.groupBy(*alias_columns(_word=word_index)).agg(
        *alias_columns(_bits=f"bit_or({bit_mask})")
    )
    candidates = rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"_word = {word_index} AND (_bits & {bit_mask}) != 0"),
        "left_semi",
    )
    return lookup_join(stored(candidates), lookup_df, key, "inner", spread_by=spread_by)
