"""Tokenisation of text, with obfuscated words normalised."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadledger.llm.common.arrays import (
    build_binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    to_numpy,
)
from roadledger.llm.common.texts import TextBuffer

# Symbols used inside a word to evade filters, and the mapping from leetspeak symbols and digits to letters.
OBFUSCATION_CHARS = "@$!*"
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Tokens are also counted by prefix, so that the model generalises across inflected forms.
STEM_LENGTHS = (4, 5, 7)


@dataclass(frozen=True)
class Tokens:
    """The dictionary-encoded tokens of a batch of texts, in order.

    Attributes:
        counts: The number of tokens in each text.
        texts: The text index of each token.
        spellings: The vocabulary index of each token, which indexes ``plain`` and ``is_disguised``.
        plain: Each vocabulary entry in lower case, with leetspeak decoded and repeated characters collapsed.
        is_disguised: Whether each entry has a digit or symbol between letters, or a letter three times in a row.
    """

    counts: np.ndarray
    texts: np.ndarray
    spellings: np.ndarray
    plain: pa.StringArray
    is_disguised: np.ndarray

    @classmethod
    def of(cls, strings: pa.StringArray) -> Tokens:
        """Tokenise into runs of letters, digits and obfuscation symbols, trimming leading and trailing symbols."""
        texts = TextBuffer.of(strings)
        symbols = pa.array(list(OBFUSCATION_CHARS))
        words = texts.runs(
            texts.classify(
                lambda chars: pc.or_(pc.utf8_is_alnum(chars), pc.is_in(chars, symbols))
            )
        )
        encoded = words.strings().dictionary_encode()
        vocab = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), OBFUSCATION_CHARS)
        normalised, is_elongated = _deobfuscate(TextBuffer.of(vocab))
        is_obfuscated = to_numpy(
            pc.match_substring_regex(vocab, rf"\pL[0-9{OBFUSCATION_CHARS}]+\pL")
        )
        return cls(
            words.counts,
            sizes_to_segment_ids(words.counts),
            to_numpy(encoded.indices),
            normalised,
            is_obfuscated | is_elongated,
        )

    def stems(self) -> list[pa.StringArray]:
        """Return the vocabulary's hyphen-terminated prefixes per stem length; null for words no longer than that."""
        lengths = pc.utf8_length(self.plain)
        stems = (
            pc.utf8_replace_slice(self.plain, stem_length, 2**31, "-")
            for stem_length in STEM_LENGTHS
        )
        return [
            pc.if_else(pc.greater(lengths, stem_length), stem, None)
            for stem_length, stem in zip(STEM_LENGTHS, stems)
        ]

    def among(self, words: str) -> np.ndarray:
        """Return a mask of the vocabulary entries that match any of the space-separated ``words`` once normalised."""
        return to_numpy(
            pc.is_in(
                self.plain, _deobfuscate(TextBuffer.of(pa.array(words.split())))[0]
            )
        )

    def occurrences(self, vocab_mask: np.ndarray) -> np.ndarray:
        """Return the indices of the tokens whose vocabulary entry is selected by ``vocab_mask``."""
        return np.flatnonzero(vocab_mask[self.spellings])

    def per_text(self, token_indices: np.ndarray) -> np.ndarray:
        """Count the given tokens in each text."""
        return np.bincount(self.texts[token_indices], minlength=len(self.counts))

    def without_repeats(self, token_indices: np.ndarray) -> np.ndarray:
        """Deduplicate ``token_indices``, keeping the first occurrence of each vocabulary entry in each text."""
        _, first_indices = np.unique(
            self.texts[token_indices] * len(self.plain) + self.spellings[token_indices],
            return_index=True,
        )
        return token_indices[first_indices]


def _deobfuscate(words: TextBuffer) -> tuple[pa.StringArray, np.ndarray]:
    table = bytes.maketrans(
        "".join(LEETSPEAK_MAP).encode(), "".join(LEETSPEAK_MAP.values()).encode()
    )
    letters = np.frombuffer(words.data.tobytes().translate(table), np.uint8)
    is_repeat = np.zeros(len(letters) + 1, bool)
    is_repeat[1:-1] = (letters[1:] == letters[:-1]) & (letters[1:] < 0x80)
    is_repeat[words.bounds] = False
    keep_mask = ~is_repeat[:-1]
    normalised = build_binary_array(
        letters[keep_mask], sizes_to_offsets(words.count(keep_mask))
    ).view(pa.string())
    return (
        normalised,
        words.count(is_repeat[1:] & is_repeat[:-1] & (words.data >= ord("a"))) > 0,
    )
