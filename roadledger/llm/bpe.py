"""Byte-level BPE encoding and decoding, using a vocabulary file in the Hugging Face tokenizers format.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, the format that trainers read.
"""

import json
import os
import re
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.common.arrays import (
    build_binary_array,
    build_struct_array,
    to_numpy,
)
from roadledger.llm.common.texts import TextBuffer, make_text_udf

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_BYTES = 4

# Size limit, in bytes, of each Python worker's cache of encoded words.
MEMO_BYTES = 64 << 20

# Each batch lookup scans the whole word cache, so large text slices amortise that cost over more words.
SLICE_BYTES = 2 << 20

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# A heap entry packs a merge's position into these low bits and its rank above, so entries sort by rank, then position.
_POSITION_BITS = 32


def merge_symbols(
    symbols: list[int], ranks: list[dict[int, int]], merged_ids: list[int]
) -> list[int]:
    """Apply BPE merges to one word's ``symbols``, lowest rank first, breaking ties by leftmost position.

    The symbols form a doubly linked list, and a min-heap holds the candidate merges of adjacent pairs. A merge
    invalidates the entries for its neighbouring pairs. These stale entries stay in the heap and are skipped when popped
    (lazy deletion), so a word of ``n`` symbols takes ``O(n log n)`` time.

    Args:
        ranks: For each left symbol, a mapping from right symbol to merge rank, bit-shifted as in a heap entry.
            The last mapping is empty; it is indexed by the -1 sentinel that marks word boundaries and removed symbols.
        merged_ids: The symbol produced by each merge, indexed by rank.
    """
    size = len(symbols)
    position_mask = (1 << _POSITION_BITS) - 1
    symbols = [*symbols, -1]
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 2))
    heap = [
        rank | pos
        for pos in range(size - 1)
        if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
    ]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        pos = entry & position_mask
        second_pos = next_pos[pos]
        if ranks[symbols[pos]].get(symbols[second_pos]) != entry - pos:
            continue
        symbols[pos] = merged_id = merged_ids[entry >> _POSITION_BITS]
        symbols[second_pos] = -1
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := ranks[symbols[left]].get(merged_id)) is not None:
            heappush(heap, rank | left)
        if (rank := ranks[merged_id].get(symbols[right])) is not None:
            heappush(heap, rank | pos)
    return [symbol for symbol in symbols if symbol >= 0]


def find_word_offsets(texts: TextBuffer, added_token_spans: np.ndarray) -> np.ndarray:
    """Pre-tokenise the texts, returning each word's start offset followed by the end offset of the last word.

    Merges never cross word boundaries. A word is an English contraction; a run of letters, of numbers or of other
    characters with an optional leading space; or a run of whitespace, whose last character is split off if text
    follows. Each byte range in ``added_token_spans`` is treated as a single word and splits the surrounding text.
    """
    data = texts.data
    char_classes = texts.classify(_classify_characters)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.bounds] = is_boundary[added_token_spans] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE) & is_start[1:-1] & ~is_boundary[1:-1]
    )
    is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := data[last_spaces] >> 6 == 0b10).any():
        last_spaces -= is_continuation
    is_start[last_spaces] = True

    for start, end in (match.span() for match in CONTRACTIONS.finditer(data)):
        if is_start[start] and not is_boundary[start + 1 : end].any():
            is_start[start + 1], is_start[end] = False, True
    for start, end in added_token_spans.tolist():
        is_start[start + 1 : end] = False
    return np.flatnonzero(is_start)


def _classify_characters(characters: pa.StringArray) -> np.ndarray:
    # Arrow treats the four ASCII separator control characters as whitespace; Unicode does not.
    is_space = pc.and_not(
        pc.utf8_is_space(characters),
        pc.is_in(characters, pa.array(list("\x1c\x1d\x1e\x1f"))),
    )
    masks = [pc.utf8_is_alpha(characters), pc.utf8_is_numeric(characters), is_space]
    return np.select(
        [to_numpy(mask) for mask in masks], [LETTER, NUMBER, SPACE], OTHER
    ).astype(np.uint8)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused code point."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


class Codec:
    """Per-worker BPE encoder and decoder that operates on Arrow arrays."""

    def __init__(self, config: dict):
        vocab = config["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        self._byte_symbols = [vocab[char] for char in byte_chars]
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

        vocab_size = max([*vocab.values(), *self._added.values()]) + 1
        self._ranks = [{} for _ in range(vocab_size + 1)]
        self._products = []
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocab[left]][vocab[right]] = rank << _POSITION_BITS
            self._products.append(vocab[left + right])

        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        token_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        token_bytes |= {token_id: content for content, token_id in self._added.items()}
        self._strings = pa.array(
            [token_bytes.get(token_id, b"") for token_id in range(vocab_size + 1)],
            pa.binary(),
        )
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, strings: pa.StringArray) -> pa.BinaryArray:
        """Encode each text as token ids, applying merges once per distinct word."""
        texts = TextBuffer.of(strings)
        matches_by_text = (
            self._added_pattern.finditer(texts.data, *bounds)
            for bounds in pairwise(texts.bounds.tolist())
        )
        offsets = find_word_offsets(
            texts,
            np.array(
                [match.span() for matches in matches_by_text for match in matches],
                np.int64,
            ),
        )
        words = build_binary_array(texts.data, offsets).dictionary_encode()
        ids = TextBuffer.of(self._ids_of(words.dictionary).take(words.indices))
        return build_binary_array(
            ids.data, ids.bounds[np.searchsorted(offsets, texts.bounds)]
        )

    def decode(self, encoded: pa.BinaryArray) -> pa.StringArray:
        """Decode each sequence of token ids by concatenating the tokens' bytes and reading them as UTF-8."""
        ids = TextBuffer.of(encoded)
        tokens = TextBuffer.of(
            self._strings.take(np.minimum(ids.data.view("<u4"), len(self._strings) - 1))
        )
        texts = build_binary_array(tokens.data, tokens.bounds[ids.bounds // ID_BYTES])
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _ids_of(self, words: pa.BinaryArray) -> pa.BinaryArray:
        if self._known_words.nbytes + self._known_ids.nbytes > MEMO_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:half],
                self._known_ids[:half],
            )
        word_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[to_numpy(word_indices.drop_null())] = np.flatnonzero(
            to_numpy(word_indices.is_valid())
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        new_words = words.take(cache_misses)
        new_ids = pa.array(
            [self._encode_word(word) for word in new_words.to_pylist()], pa.binary()
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_indices)

    def _encode_word(self, word: bytes) -> bytes:
        if word in self._added:
            return pack("<I", self._added[word])
        ids = merge_symbols(
            [self._byte_symbols[byte] for byte in word], self._ranks, self._products
        )
        return pack(f"<{len(ids)}I", *ids)


class Tokenizer:
    """Column functions that match the tokenizers library's output, without adding special tokens around a text.

    Added tokens, such as an end-of-text token, are encoded as their ids wherever they occur. Truncation and padding
    settings are ignored, so texts of any length are encoded in full.
    """

    def __init__(self, spark: SparkSession, path: str | Path | None = None):
        """Read the file at ``path``, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``, and broadcast it."""
        config_json = Path(
            path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
        ).read_text(encoding="utf-8")
        _validate_byte_level_bpe(json.loads(config_json))
        self._shared = spark.sparkContext.broadcast({"source": config_json})

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text yields no ids."""
        return self.function(Codec.encode, "binary")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text (empty for null). Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        broadcast = self._shared

        def decode(encoded: pa.Array) -> pa.Array:
            return _get_worker_codec(broadcast.value).decode(
                encoded.cast(pa.binary()).fill_null(b"")
            )

        return F.arrow_udf(decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF call, returning a struct of ``ids`` and ``decoded``."""

        def encode_and_decode(codec: Codec, strings: pa.StringArray) -> pa.Array:
            ids = codec.encode(strings)
            return build_struct_array(ids=ids, decoded=codec.decode(ids))

        return self.function(encode_and_decode, "struct<ids: binary, decoded: string>")(
            text
        )

    def function(
        self, kernel: Callable[[Codec, pa.StringArray], pa.Array], return_type: str
    ) -> Callable[[Column | str], Column]:
        """Build a UDF with ``make_text_udf`` whose kernel also receives the worker's codec."""
        broadcast = self._shared
        return make_text_udf(
            lambda strings: kernel(_get_worker_codec(broadcast.value), strings),
            return_type,
            SLICE_BYTES,
        )


def _get_worker_codec(broadcast_value: dict) -> Codec:
    """Get or create the worker's codec, stored in the broadcast value so it and its word cache persist across tasks."""
    if "codec" not in broadcast_value:
        broadcast_value["codec"] = Codec(json.loads(broadcast_value["source"]))
    return broadcast_value["codec"]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normalizer": config.get("normalizer"),
        "splitting other than byte-level": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token.get(option) for token in config["added_tokens"])
            for option in token_options
        },
    }
    if used_features := [name for name, is_used in unsupported.items() if is_used]:
        raise ValueError(
            f"The vocabulary needs what this tokenizer lacks: {', '.join(used_features)}"
        )
