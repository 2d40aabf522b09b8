"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
import os
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm import bpe, queries
from roadledger.llm.common.texts import TextBuffer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    library_tokenizer,
    prose,
    write_tables,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0　'stAé9²!😀漢́",
    "  ",
    "'re",
    "'ll",
    "ve",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
]


@cache
def codec() -> bpe.Codec:
    return bpe.Codec(json.loads(library_tokenizer().to_str()))


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def expected_row(doc_id: int | None, text: str | None) -> tuple:
    ids = reference_token_ids(text)
    decoded = library_tokenizer().decode(ids, skip_special_tokens=False)
    return (
        doc_id,
        len(ids),
        hashlib.sha256(packed(ids)).hexdigest(),
        hashlib.sha256(decoded.encode()).hexdigest(),
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_batch_encoding_matches_reference_and_round_trips(texts):
    encoded = codec().encode(pa.array(texts))
    assert encoded.to_pylist() == [packed(reference_token_ids(text)) for text in texts]
    assert codec().decode(encoded).to_pylist() == texts


def test_tokens_do_not_merge_across_text_boundaries():
    texts = ["a<|", "endoftext|>", "it'", "s", "a ", " ", "b"]
    assert codec().encode(pa.array(texts)).to_pylist() == [
        packed(reference_token_ids(text)) for text in texts
    ]


def test_unicode_pre_tokenization_matches_reference():
    text = "".join(
        f"a{chr(code)}1{chr(code)}!"
        for code in range(0x1FC00)
        if not 0xD800 <= code < 0xE000
    )
    offsets = bpe.find_word_offsets(
        TextBuffer.of(pa.array([text])), np.empty((0, 2), np.int64)
    )
    words = library_tokenizer().pre_tokenizer.pre_tokenize_str(text)
    assert np.diff(offsets).tolist() == [len(word) for word, _ in words]


def test_decoding_arbitrary_ids_matches_reference():
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(300), 50256, 50257, 2**32 - 1], k=rng.randint(0, 12))
        for _ in range(500)
    ]
    expected = library_tokenizer().decode_batch(id_lists, skip_special_tokens=False)
    assert (
        codec().decode(pa.array(map(packed, id_lists), pa.binary())).to_pylist()
        == expected
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_BYTES", 4000)
    for text in (prose(random.Random(seed), 200) for seed in range(12)):
        assert codec().encode(pa.array([text])).to_pylist() == [
            packed(reference_token_ids(text))
        ]


def test_query_matches_reference_on_sample_corpus(spark, folders, given_texts):
    actual = queries.token_round_trip(spark, folders["given"]).collect()
    assert sorted(actual) == [
        expected_row(*item) for item in sorted(given_texts.items())
    ]


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a <|endoftext|> b"),
        *[(20, "same")] * 2,
        (21, "long text " * 300_000),
    ]
    actual = queries.token_round_trip(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    assert actual == [expected_row(*row) for row in rows]
    assert (
        queries.token_round_trip(spark, write_tables(tmp_path, documents=[])).collect()
        == []
    )


def test_encode_and_decode_as_separate_columns(spark):
    tokenizer = bpe.Tokenizer(spark)
    encoded_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        tokenizer.encode("text").alias("ids")
    )
    actual = (
        encoded_df.union(spark.sql("SELECT NULL"))
        .select(tokenizer.decode("ids"))
        .collect()
    )
    assert [text for (text,) in actual] == [
        text or "" for text in (*EDGE_CASE_TEXTS, None)
    ]


def test_rejects_unsupported_vocabulary(spark):
    with pytest.raises(ValueError, match="end_of_word_suffix"):
        bpe.Tokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
