"""Pack tokenised documents into training sequences using first-fit decreasing bin packing."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.sql import alias_columns
from roadledger.llm.bpe import ID_BYTES, Codec, Tokenizer
from roadledger.llm.common.arrays import (
    build_binary_array,
    build_list_array,
    sizes_to_offsets,
    sizes_to_positions,
    build_struct_array,
)
from roadledger.llm.common.tables import stored
from roadledger.llm.common.texts import TextBuffer

MAX_SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 1

# Larger groups pack slightly more efficiently, but a group's chunks must fit in a single task's memory.
CHUNKS_PER_GROUP = 8192

# Rows with the same id hash to the same groups, which have enough headroom for this many.
MAX_ROWS_PER_ID = CHUNKS_PER_GROUP // 8


def chunk_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = MAX_SEQUENCE_LENGTH,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenise documents into chunks with columns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    ``separator_id`` is appended to each document's token ids, so a null or empty text yields one single-token chunk. A
    document is split only if it exceeds ``capacity``, into full chunks and a remainder. Duplicate rows yield duplicate
    chunks, a null ``doc_id`` stays null, and other columns are ignored.
    """

    def encode_and_chunk(codec: Codec, strings: pa.StringArray) -> pa.Array:
        encoded = TextBuffer.of(codec.encode(strings))
        token_ids = np.insert(
            encoded.data.view("<u4"), encoded.bounds[1:] // ID_BYTES, separator_id
        )
        token_counts = np.diff(encoded.bounds) // ID_BYTES + 1
        chunk_counts = -(-token_counts // capacity)
        starts = capacity * sizes_to_positions(chunk_counts)
        doc_tokens = np.repeat(token_counts, chunk_counts)
        lengths = np.minimum(doc_tokens - starts, capacity)
        chunk_token_ids = build_binary_array(
            token_ids, ID_BYTES * sizes_to_offsets(lengths)
        )
        return build_list_array(
            chunk_counts,
            build_struct_array(
                start=starts, length=lengths, doc_tokens=doc_tokens, ids=chunk_token_ids
            ),
        )

    chunk_udf = tokenizer.function(
        encode_and_chunk,
        "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>",
    )
    return documents.select("doc_id", chunk_udf("text").alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def estimate_num_groups(
    documents: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    chunks_per_group: int = CHUNKS_PER_GROUP,
) -> int:
    """Estimate the number of groups needed to stay within ``chunks_per_group``, assuming one token per byte."""
    (max_chunks,) = documents.selectExpr(
        f"sum(coalesce(octet_length(text), 0) DIV {capacity} + 1)"
    ).first()
    return math.ceil((max_chunks or 1) / chunks_per_group)


def has_skewed_id(documents: DataFrame) -> bool:
    """Return whether any ``doc_id``, including null, has so many rows that hashing by id would overfill a group."""
    return (
        not documents.groupBy("doc_id")
        .count()
        .filter(f"count > {MAX_ROWS_PER_ID}")
        .isEmpty()
    )


def assign_chunks_to_sequences(
    chunks: DataFrame,
    groups: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    seed: int = 0,
    by_position: bool = False,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Chunks are hash-partitioned on ``seed``, ``doc_id`` and ``start`` into ``groups``, which are packed independently.
    This mixes sources and spreads long documents across groups. Ties on ``length`` are broken by id and start, so the
    result is independent of input partitioning. Other columns are preserved, but an existing assignment is replaced.

    Args:
        by_position: Hash each chunk's input position instead, which also distributes fully identical rows. The group
            assignment is materialised before the shuffle, so a task retry cannot drop or duplicate a chunk.
    """
    chunks = chunks.drop("sequence_id", "offset")

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(group["piece"])
        rows = rows.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = np.array(
            first_fit(rows["length"].to_pylist(), capacity), np.int64
        ).T
        sequence_ids = (key[0].as_py() << 32) + bins
        return rows.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )

    hash_key = "monotonically_increasing_id()" if by_position else "doc_id, start"
    keyed_chunks = chunks.selectExpr(
        "struct(*) AS piece",
        f"pmod(xxhash64({seed}L, {hash_key}), {groups}) AS group_no",
    )
    grouped = (stored(keyed_chunks) if by_position else keyed_chunks).groupBy(
        "group_no"
    )
    return grouped.applyInArrow(
        pack_group, f"{chunks.schema.toDDL()}, sequence_id long, offset long"
    )


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = MAX_SEQUENCE_LENGTH,
    separator_id: int = SEPARATOR_ID,
    seed: int = 0,
) -> DataFrame:
    """Pack documents with ``chunk_documents`` and ``assign_chunks_to_sequences``. Empty input yields no rows."""
    chunks = chunk_documents(documents, tokenizer, capacity, separator_id)
    return assign_chunks_to_sequences(
        chunks,
        estimate_num_groups(documents, capacity),
        capacity,
        seed,
        has_skewed_id(documents),
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Aggregate chunks into one row per sequence, with ``n_tokens``, ``doc_ids``, ``offsets`` and token ``ids``.

    Token ids are padded to ``capacity`` unless their count is a power of two, which a trainer can batch unpadded.
    """
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        *alias_columns(
            pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
            n_tokens="sum(length)",
        )
    )
    ids_expr = "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))"
    padded_bytes_expr = (
        f"int({ID_BYTES} * IF(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        f"rpad({ids_expr}, {padded_bytes_expr}, X'{padding_id.to_bytes(ID_BYTES, 'little').hex()}') AS ids",
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length, in order, to the first bin with enough space and return the ``(bin, offset)`` pairs.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree, so
    finding a bin and updating it each take O(log n) time.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"A piece is longer than the capacity of {capacity}")
    num_leaves = 1 << (len(lengths) - 1).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    placements = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placements.append((node - num_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return placements
