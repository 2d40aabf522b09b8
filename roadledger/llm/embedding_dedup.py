"""Near-duplicate embedding detection with learned binary codes, multi-index Hamming tables and exact cosine reranking.

Each vector's code is split into one key per hash table. Two vectors are candidates if they share a key and their full
codes are within a Hamming radius. Only codes are shuffled into the tables; a vector is shuffled only to the buckets
where it has a candidate. Each pair is assigned to the first table in which it shares a key, so it is counted once
without being materialised as a row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.sql import alias_columns
from roadledger.llm.common.arrays import (
    build_list_array,
    longest,
    to_padded_matrix,
    to_numpy,
)
from roadledger.llm.common.components import connected_components, update_tile_roots
from roadledger.llm.common.embeddings import is_finite_nonzero
from roadledger.llm.common.samples import bounded_sample
from roadledger.llm.common.tables import stored
from roadledger.llm.common.tiles import (
    TILE_SIZE,
    BlockGrid,
    Tile,
    assign_tiles,
    map_tiles,
)
from roadledger.llm.models.quantiser import Quantiser, fit_quantiser, normalise_rows
from roadledger.operators.joins import sort_merge_join, lookup_join

# Target bucket size; the key length grows with the number of vectors to maintain it.
VECTORS_PER_BUCKET = 64
MIN_KEY_BITS, MAX_KEY_BITS = 8, 31


@dataclass(frozen=True)
class IndexSettings:
    """Near-duplicate threshold and index fitting parameters.

    Attributes:
        similarity: Minimum cosine similarity for two vectors to match.
        recall: Target recall for pairs exactly at the threshold; recall is higher for more similar pairs.
        sample_size: Maximum number of vectors used to learn the codes. Every vector is indexed.
        tile_side: Buckets with more vectors than this are split across tasks.
    """

    similarity: float = 0.95
    recall: float = 0.995
    sample_size: int = 8192
    tile_side: int = TILE_SIZE


def find_embedding_duplicates(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Cluster near-duplicate rows of ``embeddings`` (``vec_id``, ``embedding``).

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row. ``n_links`` counts the other rows it
    matches directly. ``component_id`` is the smallest id in its connected component, including its own, and ``kept``
    is true for the row with that id. No match is below the similarity threshold, and identical vectors always match.
    Exact duplicates are indexed once. Counting matches among distinct near duplicates takes quadratic time,
    distributed across tasks.

    A row matches nothing if its id or vector is null, or the vector is zero or has a null or non-finite element.
    Shorter vectors are zero-padded. Repeated rows count as exact duplicates. Other columns are ignored.
    """
    content_hash = "struct(xxhash64(embedding) AS high, xxhash64(size(embedding), embedding) AS low)"
    hashed = embeddings.selectExpr(
        "vec_id",
        "embedding",
        f"IF(vec_id IS NOT NULL AND {is_finite_nonzero('embedding')}, {content_hash}, NULL) AS content",
    )
    aggregations = alias_columns(
        node="bigint(min(vec_id))", copies="count(*)", embedding="any_value(embedding)"
    )
    distinct_vectors = stored(
        hashed.filter("content IS NOT NULL").groupBy("content").agg(*aggregations)
    )

    matches = stored(_find_similar_vectors(distinct_vectors.drop("content"), settings))
    degrees = matches.groupBy("node").agg(*alias_columns(links="sum(links)"))
    components = connected_components(matches.filter("node != other"))
    enriched = distinct_vectors.join(degrees, "node", "left").join(
        components, "node", "left"
    )
    clusters = enriched.selectExpr(
        "content",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component_id, node) AS component_id",
    )
    clustered_rows = lookup_join(
        hashed.drop("embedding"), clusters, "content", spread_by="vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return clustered_rows.selectExpr("*", "vec_id <=> component_id AS kept")


def measure_recall(
    embeddings: DataFrame,
    clusters: DataFrame,
    similarity: float = 0.95,
    id_modulus: int = 20,
) -> float:
    """Measure the recall of ``clusters`` against a brute-force search, for ids divisible by ``id_modulus``."""

    def count_matches(queries: pa.Table, rows: pa.Table) -> pa.Table:
        width = max(longest(queries["embedding"]), longest(rows["embedding"]))
        is_match = (
            _compute_cosine_similarities(
                to_padded_matrix(queries["embedding"], width),
                to_padded_matrix(rows["embedding"], width),
            )
            >= similarity
        )
        is_match &= to_numpy(queries["query_id"])[:, None] != to_numpy(rows["vec_id"])
        return pa.table({"links": [int(is_match.sum())]})

    valid_df = embeddings.select("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite_nonzero('embedding')}"
    )
    is_query = f"vec_id % {id_modulus} = 0"
    queries = stored(valid_df.filter(is_query).withColumnRenamed("vec_id", "query_id"))
    block_counts = BlockGrid(valid_df, queries.count(), TILE_SIZE).map(
        queries, count_matches, "links long"
    )
    (true_count,), (found_count,) = (
        block_counts.agg(F.sum("links")).first(),
        clusters.filter(is_query).agg(F.sum("n_links")).first(),
    )
    return found_count / true_count if true_count else 1.0


def _find_similar_vectors(
    distinct_vectors: DataFrame, settings: IndexSettings
) -> DataFrame:
    """Return the match count (``links``, including exact duplicates) and root (``other``) per ``node`` and tile."""
    schema = "node long, other long, links long"
    count, width = distinct_vectors.selectExpr(
        "count(*)", "max(size(embedding))"
    ).first()
    if not count:
        return distinct_vectors.sparkSession.createDataFrame([], schema)
    sample = bounded_sample(distinct_vectors, "node", settings.sample_size).toArrow()[
        "embedding"
    ]
    key_bits = min(
        max(math.ceil(math.log2(count / VECTORS_PER_BUCKET)), MIN_KEY_BITS),
        MAX_KEY_BITS,
    )
    quantiser = fit_quantiser(
        normalise_rows(to_padded_matrix(sample, width)),
        settings.similarity,
        settings.recall,
        key_bits,
    )

    tiles = assign_tiles(
        _build_index_entries(distinct_vectors, quantiser), side=settings.tile_side
    )
    candidates = map_tiles(
        tiles,
        partial(_retrieve_candidates, radius=quantiser.radius),
        tiles.schema.toDDL(),
    )
    rerank = partial(
        _rerank_candidates, radius=quantiser.radius, similarity=settings.similarity
    )
    return map_tiles(
        sort_merge_join(candidates, distinct_vectors, "node"), rerank, schema
    )


def _build_index_entries(
    distinct_vectors: DataFrame, quantiser: Quantiser
) -> DataFrame:
    """Emit each node's ``code`` once per table. ``bucket`` packs the table index (high 32 bits) and key (low 32)."""

    def encode(vectors: pa.Array) -> pa.Array:
        codes = quantiser.codes(
            normalise_rows(to_padded_matrix(vectors, len(quantiser.centre)))
        )
        return build_list_array(np.full(len(codes), quantiser.tables), codes.ravel())

    encoded = stored(
        distinct_vectors.select(
            "node", F.arrow_udf(encode, "array<int>")("embedding").alias("code")
        )
    )
    exploded = encoded.selectExpr("*", "posexplode(code) AS (table_no, key)")
    return exploded.selectExpr(
        "shiftleft(bigint(table_no), 32) | key AS bucket", "node", "code"
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, tiles: Iterator[Tile], radius: int
) -> Iterator[tuple[Tile, np.ndarray]]:
    """Yield each tile that has candidates, with a mask of the candidate pairs assigned to its hash table."""
    keys = np.ascontiguousarray(
        to_padded_matrix(batch["code"], longest(batch["code"])).T
    )
    table_numbers = to_numpy(batch["bucket"]) >> 32
    for left, right in tiles:
        pair_mask = (
            left[:, None] < right
            if left[0] == right[0]
            else np.ones((len(left), len(right)), bool)
        )
        distances = np.zeros(pair_mask.shape, np.uint16)
        for table_no, (left_keys, right_keys) in enumerate(
            zip(keys[:, left, None], keys[:, right])
        ):
            key_distances = np.bitwise_count(left_keys ^ right_keys)
            distances += key_distances
            if table_no < table_numbers[left[0]]:
                pair_mask &= key_distances > 0
        pair_mask &= distances <= radius
        if pair_mask.any():
            yield (left, right), pair_mask


def _retrieve_candidates(
    batch: pa.RecordBatch, tiles: Iterator[Tile], radius: int
) -> pa.RecordBatch:
    has_candidate = np.zeros(len(batch), bool)
    for (left, right), pair_mask in _iter_candidate_pairs(batch, tiles, radius):
        has_candidate[left[pair_mask.any(axis=1)]] = has_candidate[
            right[pair_mask.any(axis=0)]
        ] = True
    return batch.filter(has_candidate)


def _rerank_candidates(
    batch: pa.RecordBatch, tiles: Iterator[Tile], radius: int, similarity: float
) -> pa.RecordBatch:
    nodes = to_numpy(batch["node"])
    copy_counts = to_numpy(batch["copies"])
    vectors = to_padded_matrix(batch["embedding"], longest(batch["embedding"]))
    roots = np.arange(len(batch))
    match_counts = np.zeros(len(batch), np.int64)
    for (left, right), pair_mask in _iter_candidate_pairs(batch, tiles, radius):
        is_match = pair_mask & (
            _compute_cosine_similarities(vectors[left], vectors[right]) >= similarity
        )
        match_counts[left] += is_match @ copy_counts[right]
        match_counts[right] += copy_counts[left] @ is_match
        update_tile_roots(roots, left, right, is_match)
    return pa.record_batch(
        {"node": nodes, "other": nodes[roots], "links": match_counts}
    ).filter(match_counts > 0)


def _compute_cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities in double precision.

    Each vector is scaled by a power of two, which prevents overflow and underflow in its norm without losing precision.
    """
    left, right = (
        np.ldexp(
            matrix.astype(np.float64),
            -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1],
        )
        for matrix in (left, right)
    )
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
