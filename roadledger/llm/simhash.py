"""SimHash near-duplicate detection, using a covering code to bucket similar fingerprints.

The anchors (codewords) are the 32-bit words whose set bit positions XOR to zero: a Hamming code with one free bit.
Its covering radius is 1, so every word has a *home* anchor at most one bit away. If two words differ in at most ``t``
bits, each is within ``1 + t`` bits of the other's home anchor. Replicating words to every anchor within that radius
therefore co-locates every similar pair at one of the 2**27 anchors.

A code over all 64 bits would need over 100,000 replicas of each fingerprint. The code is applied to each half instead,
and the threshold is split between them: if two fingerprints are within 4 bits, their low halves are within 2 bits or
their high halves within 1. No pair is missed, and each fingerprint is replicated about 95 times.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.sql import alias_columns
from roadledger.llm.common.arrays import (
    sizes_to_segment_ids,
    sizes_to_positions,
    to_numpy,
)
from roadledger.llm.common.components import connected_components, update_tile_roots
from roadledger.llm.common.tables import stored
from roadledger.llm.common.texts import TextBuffer, make_text_udf
from roadledger.llm.common.tiles import TILE_SIZE, Tile, assign_tiles, map_tiles
from roadledger.operators.joins import lookup_join

SHINGLE_SIZE = 4
MAX_DISTANCE = 4
HASH_SEED = 42

HALF_BITS = 32
COVERING_RADIUS = 1

# Keeps the broadcast table of bit-flip masks under 100,000 rows.
MAX_SUPPORTED_DISTANCE = 7


def find_simhash_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` (64 bits in a long) and ``component_id``.

    Documents share an edge if the Hamming distance between their fingerprints is at most ``max_distance``, and
    ``component_id`` is the minimum id in a document's connected component.

    Null, empty and blank texts have a fingerprint of zero and are matched like any other. Duplicate input rows are
    preserved. A row with a null id gets the component of the documents with the same fingerprint, or a null component
    if there are none. Other columns are ignored.
    """
    fingerprints = stored(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    nodes = stored(
        fingerprints.groupBy("fingerprint")
        .agg(*alias_columns(node="bigint(min(doc_id))"))
        .filter("node IS NOT NULL")
    )
    components = connected_components(find_similar_fingerprints(nodes, max_distance))
    groups = nodes.join(components, "node", "left").selectExpr(
        "fingerprint", "coalesce(component_id, node) AS component_id"
    )
    return lookup_join(fingerprints, groups, "fingerprint", spread_by="doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the lowest id in each ``find_simhash_duplicates`` group, preserving all columns.

    Rows are dropped by id, so all rows with a retained id are kept, as are rows with a null id.
    """
    groups = find_simhash_duplicates(documents, shingle_words, max_distance)
    duplicate_ids = stored(
        groups.filter("doc_id != component_id").select("doc_id").distinct()
    )
    wrapped = documents.select("doc_id", F.struct("*").alias("row"))
    return lookup_join(
        wrapped, duplicate_ids, "doc_id", "left_anti", spread_by="row.text"
    ).select("row.*")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_SIZE) -> Column:
    """Compute the SimHash of a whole text: each bit is set if it is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A shingle is ``shingle_words`` words joined by
    spaces, or all the words if there are fewer. Shingles are weighted by frequency.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def find_similar_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all pairs within ``max_distance`` bits.

    ``nodes`` has one row per distinct ``fingerprint``, identified by its ``node``.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_SUPPORTED_DISTANCE}")
    tiles = assign_tiles(
        _assign_anchor_buckets(nodes, max_distance), "at_home", tile_side
    )
    return map_tiles(
        tiles,
        partial(_compare_fingerprints, max_distance=max_distance),
        "node long, other long",
    )


def _compute_fingerprints(strings: pa.StringArray, shingle_words: int) -> pa.Array:
    words = TextBuffer.of(pc.ascii_lower(strings)).words()
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    text_ids = sizes_to_segment_ids(shingle_counts)
    starts = words.first[text_ids] + sizes_to_positions(shingle_counts)
    hashes = words.phrases().hashes(
        starts, starts + shingle_lengths[text_ids], HASH_SEED
    )

    byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)
    bit_counts = [
        np.bincount(256 * text_ids + byte, minlength=256 * len(strings)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _assign_anchor_buckets(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each fingerprint to the ``bucket`` of every anchor within the search radius of either half.

    A pair would otherwise be compared at both home anchors, so anchors greater than a fingerprint's own are skipped.
    """
    low_expr = f"fingerprint & {2**HALF_BITS - 1}"
    high_expr = f"shiftrightunsigned(fingerprint, {HALF_BITS})"
    halves = nodes.selectExpr(
        "*", f"posexplode(array({low_expr}, {high_expr})) AS (half, word)"
    )
    parity_masks = [
        sum(1 << position for position in range(HALF_BITS) if position >> bit & 1)
        for bit in range(5)
    ]
    syndrome_expr = " + ".join(
        f"(bit_count(word & {mask}L) & 1) * {1 << bit}"
        for bit, mask in enumerate(parity_masks)
    )
    with_home_anchor = halves.selectExpr(
        "*", f"{syndrome_expr} AS syndrome"
    ).selectExpr("*", "IF(syndrome = 0, word, word ^ shiftleft(1L, syndrome)) AS home")
    replicas = with_home_anchor.join(
        F.broadcast(_build_flip_masks(nodes.sparkSession, max_distance)),
        ["half", "syndrome"],
    )
    return replicas.filter("(word ^ flip) <= home").selectExpr(
        f"shiftleft(bigint(half), {HALF_BITS}) | (word ^ flip) AS bucket",
        "node",
        "fingerprint",
        "(word ^ flip) = home AS at_home",
    )


def _build_flip_masks(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build the XOR masks (``flip``) that map a word to the anchors within its search radius, by half and syndrome."""
    thresholds = (max_distance // 2, (max_distance - 1) // 2)
    rows = [
        {
            "half": half,
            "syndrome": reduce(xor, positions, 0),
            "flip": sum(1 << position for position in positions),
        }
        for half, threshold in enumerate(thresholds)
        for num_flips in range(COVERING_RADIUS + threshold + 1)
        for positions in combinations(range(HALF_BITS), num_flips)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows), "half int, syndrome int, flip long"
    )


def _compare_fingerprints(
    batch: pa.RecordBatch, tiles: Iterator[Tile], max_distance: int
) -> pa.RecordBatch:
    node_ids = to_numpy(batch["node"])
    fingerprints = to_numpy(batch["fingerprint"]).view(np.uint64)
    roots = np.arange(len(batch))
    for left_rows, right_rows in tiles:
        distances = np.bitwise_count(
            fingerprints[left_rows, None] ^ fingerprints[right_rows]
        )
        adjacency = (distances > 0) & (distances <= max_distance)
        if adjacency.any():
            update_tile_roots(roots, left_rows, right_rows, adjacency)
    is_non_root = node_ids != node_ids[roots]
    return pa.record_batch(
        {"node": node_ids[is_non_root], "other": node_ids[roots[is_non_root]]}
    )
