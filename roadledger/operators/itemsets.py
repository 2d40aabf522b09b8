"""Exact frequent itemset mining for all segments at once, in one pass over the baskets regardless of itemset size.

MLlib's FP-Growth fits one dataset at a time and cannot limit itemset size, while level-wise counting needs a pass per
level and a row per subset of each basket. This uses the Partition algorithm of Savasere, Omiecinski and Navathe (1995):

1. Deduplicate baskets into weighted rows and split each segment into shards of bounded size.
2. Mine each shard locally. An itemset that is frequent in the segment is frequent in at least one shard.
3. Sum the shard counts. The count is exact for any itemset that every shard reported.
4. Recount across all shards any itemset that some shards omitted but that could still be frequent.

Shards use a lowered support threshold, as in Toivonen (1996), so the last step is rarely needed.

Itemsets of up to two items, the common case, are few enough to count exhaustively. They are aggregated map-side
during the scan, so no basket is shuffled or leaves the JVM.

Basket DataFrames have a ``segment`` column and a ``basket`` column holding an array of distinct strings.
"""

import math
import operator
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadledger.functions.ratios import as_fraction, ratio_at_least
from roadledger.functions.sql import alias_columns, sum_columns
from roadledger.operators.joins import lookup_join
from roadledger.sources.scratch import materialize

BASKETS_PER_SHARD = 25_000
LOCAL_SUPPORT_FACTOR = Fraction(4, 5)

_ITEMSET_COUNT_SCHEMA = pa.schema(
    {"items": pa.list_(pa.string()), "baskets": pa.int64(), "examined": pa.int64()}
)


def find_frequent_itemsets(
    baskets: DataFrame,
    min_support: float,
    max_items: int | None = None,
    min_baskets: int = 1,
    shard_baskets: int = BASKETS_PER_SHARD,
) -> DataFrame:
    """Return the itemsets that meet ``min_support`` within each ``segment``, as sorted ``items`` arrays.

    The ``baskets`` column counts the baskets containing the itemset, and ``segment_baskets`` counts all baskets in the
    segment, including empty ones. Segments with fewer than ``min_baskets`` baskets are excluded.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"The minimum support must be above 0 and at most 1, not {min_support}."
        )
    if max_items in (1, 2):
        size_filter = f"size(items) <= {max_items} AND segment_baskets >= {min_baskets}"
        return (
            _count_items_and_pairs(baskets)
            .filter(size_filter)
            .filter(ratio_at_least("baskets", "segment_baskets", min_support))
        )
    shard_support = as_fraction(min_support) * LOCAL_SUPPORT_FACTOR

    def mine_shard(rows: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        min_count = math.ceil(shard_support * shard.total)
        return shard.report(
            shard.extensions(
                (), sorted(shard.bitsets(min_count).items()), min_count, max_items
            )
        )

    shards, segment_sizes = _shard_baskets(baskets, min_baskets, shard_baskets)
    # Mining is far more expensive than a shard's size suggests, so fix the partition count to prevent AQE coalescing.
    repartitioned = shards.repartition(
        int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "segment",
        "shard",
    )
    counts = materialize(
        _merge_shard_counts(
            repartitioned.groupBy("segment", "shard").applyInArrow(
                mine_shard, _build_shard_count_schema(shards)
            )
        )
    )
    exact_counts = counts.filter("examined = segment_baskets")
    upper_bound = (
        f"baskets + ceil({float(shard_support)!r}D * (segment_baskets - examined))"
    )
    candidates = counts.filter(
        f"examined < segment_baskets AND {ratio_at_least(upper_bound, 'segment_baskets', min_support)}"
    )
    if not candidates.isEmpty():
        exact_counts = exact_counts.unionByName(
            materialize(_count_candidates(shards, segment_sizes, candidates))
        )
    return exact_counts.filter(
        ratio_at_least("baskets", "segment_baskets", min_support)
    ).drop("examined")


def count_itemsets(
    baskets: DataFrame, candidates: DataFrame, shard_baskets: int = BASKETS_PER_SHARD
) -> DataFrame:
    """Return ``baskets`` and ``segment_baskets`` per distinct candidate (``segment``, ``items``), at any support."""
    shards, segment_sizes = _shard_baskets(baskets, 1, shard_baskets)
    return _count_candidates(
        shards, segment_sizes, candidates.select("segment", "items").distinct()
    ).drop("examined")


def _count_items_and_pairs(baskets: DataFrame) -> DataFrame:
    """Count pairs, single items and segment sizes in one aggregation by padding each basket with a null item."""
    padded = baskets.selectExpr("segment", "array_append(basket, NULL) AS items")
    pairs = padded.selectExpr("*", "explode(items) AS one").selectExpr(
        "segment", "one", "explode(items) AS other"
    )
    ordered_pairs = pairs.filter("one IS NULL OR one < other")
    counts = materialize(
        ordered_pairs.groupBy("segment", "one", "other").agg(
            *alias_columns(baskets="count(*)")
        )
    )
    segment_sizes = counts.filter("other IS NULL").selectExpr(
        "segment", "baskets AS segment_baskets"
    )
    with_sizes = lookup_join(
        counts.filter("other IS NOT NULL"),
        segment_sizes,
        "segment",
        "inner",
        spread_by="one, other",
    )
    return with_sizes.selectExpr(
        "segment",
        "segment_baskets",
        "array_compact(array(one, other)) AS items",
        "baskets",
    )


def _shard_baskets(
    baskets: DataFrame, min_baskets: int, shard_baskets: int
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated baskets with their ``weight`` and ``shard``, and each segment's basket and shard counts."""
    grouped = baskets.groupBy("segment", *alias_columns(basket="sort_array(basket)"))
    weighted = materialize(grouped.agg(*alias_columns(weight="count(*)")))
    aggregations = alias_columns(
        segment_baskets="sum(weight)", shards=f"ceil(count(*) / {shard_baskets})"
    )
    segment_sizes = materialize(
        weighted.groupBy("segment")
        .agg(*aggregations)
        .filter(f"segment_baskets >= {min_baskets}")
    )
    with_sizes = lookup_join(
        weighted, segment_sizes, "segment", "inner", spread_by="basket"
    )
    return (
        with_sizes.selectExpr(
            "* EXCEPT (shards)", "pmod(xxhash64(basket), shards) AS shard"
        ),
        segment_sizes,
    )


def _count_candidates(
    shards: DataFrame, segment_sizes: DataFrame, candidates: DataFrame
) -> DataFrame:
    def count_in_shard(rows: pa.Table, shard_candidates: pa.Table) -> pa.Table:
        if not rows.num_rows or not shard_candidates.num_rows:
            return pa.table({})
        shard = _Shard(rows)
        itemsets = shard_candidates["items"].to_pylist()
        item_bitsets = shard.bitsets(1, {item for items in itemsets for item in items})
        itemset_bitsets = (
            reduce(operator.and_, (item_bitsets.get(item, 0) for item in items))
            for items in itemsets
        )
        return shard.report(
            zip(itemsets, map(shard.weigh, itemset_bitsets), strict=True)
        )

    with_sizes = lookup_join(
        candidates.select("segment", "items"),
        segment_sizes,
        "segment",
        "inner",
        spread_by="items",
    )
    replicated = with_sizes.selectExpr(
        "segment AS asked_segment",
        "explode(sequence(0L, shards - 1)) AS asked_shard",
        "items",
    )
    cogrouped = shards.groupBy("segment", "shard").cogroup(
        replicated.groupBy("asked_segment", "asked_shard")
    )
    return _merge_shard_counts(
        cogrouped.applyInArrow(count_in_shard, _build_shard_count_schema(shards))
    )


def _merge_shard_counts(shard_counts: DataFrame) -> DataFrame:
    return shard_counts.groupBy("segment", "segment_baskets", "items").agg(
        *sum_columns(["baskets", "examined"])
    )


def _build_shard_count_schema(shards: DataFrame) -> str:
    segment_type = dict(shards.dtypes)["segment"]
    return f"items array<string>, baskets bigint, examined bigint, segment {segment_type}, segment_baskets bigint"


class _Shard:
    """Weighted baskets within a task. Subsets are integer bitsets, with the highest-weight basket in the lowest bit."""

    def __init__(self, rows: pa.Table):
        self._rows = rows.sort_by([("weight", "descending")])
        self._weights = np.asarray(self._rows["weight"])
        self.total = int(self._weights.sum())
        self._digits = [
            _as_bitset(self._weights >> bit & 1)
            for bit in range(int(self._weights[0]).bit_length())
        ]

    def weigh(self, bitset: int) -> int:
        """Return the total weight of the baskets in ``bitset``, using a bit-sliced sum."""
        weight = 0
        for bit_slice in reversed(self._digits):
            weight = 2 * weight + (bitset & bit_slice).bit_count()
        return weight

    def bitsets(
        self, min_count: int, item_filter: set[str] | None = None
    ) -> dict[str, int]:
        """Map each item with a weighted count of at least ``min_count`` to the bitset of baskets containing it."""
        baskets = self._rows["basket"].combine_chunks()
        items = baskets.flatten().dictionary_encode()
        codes = np.asarray(items.indices)
        basket_indices = np.asarray(baskets.value_parent_indices())
        frequent_codes = np.flatnonzero(
            np.bincount(codes, self._weights[basket_indices]) >= min_count
        )
        return {
            item: _as_bitset(np.bincount(basket_indices[codes == code]))
            for code, item in zip(
                frequent_codes,
                items.dictionary.take(frequent_codes).to_pylist(),
                strict=True,
            )
            if item_filter is None or item in item_filter
        }

    def extensions(
        self,
        prefix: tuple,
        candidates: list[tuple],
        min_count: int,
        max_items: int | None,
    ) -> Iterator[tuple]:
        """Yield each frequent itemset that extends ``prefix``, with its count, from (item, bitset) ``candidates``."""
        weighted = ((item, bitset, self.weigh(bitset)) for item, bitset in candidates)
        frequent = [candidate for candidate in weighted if candidate[2] >= min_count]
        for position, (item, bitset, weight) in enumerate(frequent, start=1):
            items = (*prefix, item)
            yield items, weight
            if len(items) != max_items:
                next_candidates = [
                    (next_item, bitset & next_bitset)
                    for next_item, next_bitset, _ in frequent[position:]
                ]
                yield from self.extensions(items, next_candidates, min_count, max_items)

    def report(self, counts: Iterator[tuple]) -> pa.Table:
        """Build an Arrow table of itemset counts with this shard's segment columns."""
        rows = [
            {"items": items, "baskets": count, "examined": self.total}
            for items, count in counts
        ]
        table = pa.Table.from_pylist(rows, _ITEMSET_COUNT_SCHEMA)
        for column in ("segment", "segment_baskets"):
            table = table.append_column(
                column, pa.repeat(self._rows[column][0], len(rows))
            )
        return table


def _as_bitset(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags > 0, bitorder="little"), "little")
