"""Deterministic sampling of training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.sql import map_values
from roadledger.operators.sampling import uniform_hash_expr

MAX_STRATA = 1000


def in_fold(key: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of column ``key`` as a string, modulo ``num_folds``, is ``fold``. False for null."""
    return (F.crc32(F.col(key).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, stratum: str = "''"
) -> DataFrame:
    """Sample ``max_rows`` rows deterministically by a hash of ``key``, or return all rows if there are fewer.

    The sample is split about equally across the values of the string expression ``stratum``, and a small stratum's
    unused quota goes to the others. Only about ``max_rows`` rows per stratum pass the scan filter.
    """
    stratum_counts = dict(
        df.groupBy(F.expr(stratum)).count().limit(MAX_STRATA + 1).collect()
    )
    if len(stratum_counts) > MAX_STRATA:
        raise ValueError(f"{stratum} has over {MAX_STRATA} different values")
    expected_rank = F.expr(
        f"{uniform_hash_expr([key], seed=0)} * {map_values(stratum, stratum_counts, otherwise='0')}"
    )
    return (
        df.filter(expected_rank <= 1.1 * max_rows + 100)
        .orderBy(expected_rank, key)
        .limit(max_rows)
    )


def join_document_text(sample: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``text`` to each distinct row of a ``bounded_sample``, taking the minimum text for a duplicate ``doc_id``."""
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sample.distinct()), "doc_id"
    )
    return texts.groupBy(*sample.columns).agg(F.min("text").alias("text"))
