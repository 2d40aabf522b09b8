"""Vectorised processing of text batches as contiguous UTF-8 byte buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.common.arrays import (
    build_binary_array,
    build_list_array,
    sizes_to_offsets,
    to_numpy,
)

# A kernel needs a few dozen bytes of memory per byte of text, so limit the input size of each call.
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1024

# The JVM and the Python worker each hold several copies of a batch and its result, and retain the memory afterwards.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_text_udf(
    kernel: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a ``kernel`` that returns one ``return_type`` value per text.

    The kernel receives whole texts in slices of about ``slice_bytes``. Nulls are passed as empty strings, and invalid
    UTF-8 bytes as replacement characters. If the session has no Arrow batch size limit configured, the limit is set
    to ``BATCH_BYTES``, which does not affect results.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)

    def apply_kernel(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(chunk)
                for chunk in _iter_slices(strings.cast(pa.string()), slice_bytes)
            ]
        )

    # Spark would inline a deterministic UDF into every filter on its result, evaluating it twice.
    udf = F.arrow_udf(apply_kernel, return_type).asNondeterministic()
    return lambda text: udf(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def _iter_slices(strings: pa.StringArray, slice_bytes: int) -> Iterator[pa.StringArray]:
    weights = np.maximum(
        to_numpy(pc.binary_length(strings)), SLICE_BYTES // SLICE_TEXTS
    )
    split_points = (
        np.flatnonzero(np.diff(sizes_to_offsets(weights)[:-1] // slice_bytes)) + 1
    )
    for start, end in zip([0, *split_points], [*split_points, len(strings)]):
        yield strings[start:end]


@dataclass(frozen=True)
class TextBuffer:
    """Contiguous buffer of texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.StringArray | pa.BinaryArray) -> TextBuffer:
        """Create a view of an Arrow column, which must not contain nulls."""
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(
            offsets, np.int32, len(strings) + 1, 4 * strings.offset
        ).astype(np.int64)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def classify(
        self, classifier: Callable[[pa.StringArray], pa.Array | np.ndarray]
    ) -> np.ndarray:
        """Label each byte with the boolean or one-byte class that ``classifier`` assigns to its character."""
        ascii_classes = np.asarray(
            classifier(pa.array([chr(code) for code in range(128)]))
        )
        lookup_table = ascii_classes.tobytes() + bytes(128)
        classes = np.frombuffer(
            bytearray(self.data).translate(lookup_table), ascii_classes.dtype
        )
        non_ascii_indices = np.flatnonzero(self.data >= 0x80)
        non_ascii_bytes = self.data[non_ascii_indices]
        offsets = np.append(
            np.flatnonzero(non_ascii_bytes >= 0xC0), len(non_ascii_bytes)
        )
        characters = build_binary_array(non_ascii_bytes, offsets).view(pa.string())
        classes[non_ascii_indices] = np.repeat(
            np.asarray(classifier(characters)), np.diff(offsets)
        )
        return classes

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def runs(self, mask: np.ndarray) -> WordSpans:
        """Find the maximal runs of bytes selected by ``mask`` within each text."""
        is_boundary = np.empty(len(mask) + 1, bool)
        np.not_equal(mask[1:], mask[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & mask)
        ends = np.flatnonzero(is_boundary[1:] & mask) + 1
        return WordSpans(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> WordSpans:
        """Split each text into words on ASCII whitespace."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )


@dataclass(frozen=True)
class WordSpans:
    """Ordered byte spans of ``data``, where the spans of text ``i`` have the indices ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def strings(self) -> pa.StringArray:
        """Return all words as a flat string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return (
            build_binary_array(self.data, offsets)
            .view(pa.string())
            .take(np.arange(0, 2 * len(self.starts), 2))
        )

    def phrases(self) -> PhraseBuffer:
        """Join all words with single spaces into a ``PhraseBuffer``."""
        joined = pc.binary_join(
            build_list_array([len(self.starts)], self.strings()), " "
        )
        return PhraseBuffer(
            TextBuffer.of(joined).data.tobytes(),
            sizes_to_offsets(self.ends - self.starts + 1),
        )


@dataclass(frozen=True)
class PhraseBuffer:
    """Buffer of space-separated words, where word ``i`` starts at ``offsets[i]``."""

    joined: bytes
    offsets: np.ndarray

    def between(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Iterate over the phrases between the word indices ``starts`` (inclusive) and ``ends`` (exclusive)."""
        slices = map(
            slice, self.offsets[starts].tolist(), (self.offsets[ends] - 1).tolist()
        )
        return map(self.joined.__getitem__, slices)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return the unsigned XXH64 hash of each phrase in ``between(starts, ends)``."""
        digests = map(xxhash.xxh64_intdigest, self.between(starts, ends), repeat(seed))
        return np.fromiter(digests, np.uint64, len(starts))
