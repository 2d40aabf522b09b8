"""Tests that sequence packing places every token exactly once with little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm import queries
from roadledger.llm.bpe import Tokenizer
from roadledger.llm.packing import (
    CHUNKS_PER_GROUP,
    assemble_sequences,
    chunk_documents,
    first_fit,
    pack_documents,
    assign_chunks_to_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    write_tables,
)


def check_packing(chunks: list, texts: dict[int, str | None]) -> float:
    """Assert that chunks cover the documents and sequences without gaps or overlaps, and return the padding ratio."""
    ids_by_doc = {
        doc_id: np.array([*reference_token_ids(text), 1], "<u4")
        for doc_id, text in texts.items()
    }
    covered_tokens = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda row: row.start):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            covered_tokens[chunk.doc_id],
            len(token_ids),
        ) and chunk.length > 0
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length].tobytes()
        )
        covered_tokens[chunk.doc_id] += chunk.length
    assert covered_tokens == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for chunk in sorted(chunks, key=lambda row: row.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 2048
    return 1 - sum(sequence_lengths.values()) / (2048 * len(sequence_lengths))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_tournament_tree_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + length <= 20
        )
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert first_fit(lengths, 20) == expected


def test_rejects_chunk_larger_than_capacity():
    with pytest.raises(ValueError, match="capacity"):
        first_fit([21], 20)


def test_query_packs_sample_corpus_with_low_padding(spark, folders, given_texts):
    assert (
        check_packing(
            queries.packed_pieces(spark, folders["given"]).collect(), given_texts
        )
        < 0.005
    )


def test_handles_edge_case_rows_and_lengths_near_capacity(spark, tmp_path):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" a" * size for size in (2046, 2047, 2048, 4095, 50_000)),
            ]
        )
    ) | {None: "no id"}
    check_packing(
        queries.packed_pieces(
            spark, write_tables(tmp_path, documents=texts.items())
        ).collect(),
        texts,
    )
    assert (
        queries.packed_pieces(spark, write_tables(tmp_path, documents=[])).collect()
        == []
    )


def test_groups_are_packed_separately_regardless_of_partitioning(spark):
    chunks_df = chunk_documents(
        documents(spark, ((key, " a" * (key % 37)) for key in range(400))),
        Tokenizer(spark),
        32,
    )
    assignments = sorted(
        assign_chunks_to_sequences(chunks_df, groups=5, capacity=32).collect()
    )
    assert {row.sequence_id >> 32 for row in assignments} == set(range(5))
    assert (
        sorted(
            assign_chunks_to_sequences(
                chunks_df.repartition(3), groups=5, capacity=32
            ).collect()
        )
        == assignments
    )
    assert (
        sorted(
            assign_chunks_to_sequences(
                chunks_df, groups=5, capacity=32, seed=1
            ).collect()
        )
        != assignments
    )


@pytest.mark.parametrize("crowded_id", [None, 7])
def test_group_size_stays_bounded_with_skewed_doc_ids(spark, tmp_path, crowded_id):
    rows = [(crowded_id, " a a a")] * 20_000 + [
        (key, " b") for key in range(100, 10_000)
    ]
    chunks = queries.packed_pieces(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    assert Counter(chunk.doc_id for chunk in chunks) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(rows)
    assert (
        max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values())
        <= CHUNKS_PER_GROUP
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    docs_df = documents(
        spark, [(1, " a" * 4), (1, " a" * 4), (2, " b" * 3), (3, " c" * 10)]
    )
    sequences_df = assemble_sequences(
        pack_documents(docs_df, Tokenizer(spark), capacity=12),
        capacity=12,
        padding_id=300,
    )
    a, b, c = reference_token_ids(" a b c")
    sorted_rows = sorted(sequences_df.collect())
    assert [
        (row.doc_ids, row.offsets, np.frombuffer(row.ids, "<u4").tolist())
        for row in sorted_rows
    ] == [
        ([3], [0], [c] * 10 + [1, 300]),
        ([1, 1], [0, 5], [a, a, a, a, 1] * 2 + [300, 300]),
        ([2], [0], [b, b, b, 1]),
    ]
