"""Exact and near-duplicate line removal using a deletion-neighbourhood similarity join.

Lines are compared by word-level edit distance: an edit inserts, deletes or substitutes one word. A *variant* of a line
contains ``max_edits`` gap markers. Each marker either replaces a word or is inserted where another line may have an
extra word. Two lines are within ``max_edits`` if and only if they share a variant. All lines that share a variant are
therefore near duplicates, so each is compared only with the earliest one, which avoids an all-pairs comparison.

A line has about twice as many variants as words, so two lossless prefilters run first: keep only the first occurrence
of each line, and only if it shares a segment with a different line, as any two lines within ``max_edits`` must.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.sql import alias_columns
from roadledger.llm.common.arrays import (
    build_list_array,
    sizes_to_segment_ids,
    sizes_to_positions,
    build_struct_array,
)
from roadledger.llm.common.tables import join_with_bloom_filter, stored
from roadledger.llm.common.texts import PhraseBuffer, TextBuffer, make_text_udf
from roadledger.operators.joins import lookup_join
from roadledger.operators.sampling import splitmix64_mix

MAX_EDITS = 1
MIN_WORDS = 8

# Variants use a polynomial hash of their word hashes, with an odd base, modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_GAP_HASH = 0xD6E8FEB86659FD93


def remove_duplicate_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate lines from ``text`` and record their zero-based line numbers in ``removed_lines``.

    A line is removed if an earlier line, ordered by ``doc_id`` and line number, has the same words, or if both have at
    least ``min_words`` words and are within ``max_edits`` of each other. Lines are split on line feeds and words on
    ASCII whitespace. Each line has roughly ``(2 * word count) ** max_edits`` variants.

    Blank lines are always kept, so null and empty texts are unchanged; a text with every line removed becomes empty.
    Duplicate rows count as one document and get the same result. Null ids sort first, and different texts with the
    same id are ordered by hash. Other columns are preserved, but an existing ``removed_lines`` is overwritten.
    """
    duplicates = find_duplicate_lines(documents, max_edits, min_words)
    removals = stored(
        duplicates.groupBy("document").agg(
            *alias_columns(numbers="sort_array(collect_set(line_no))")
        )
    )
    keyed_docs = documents.select(
        _build_document_key().alias("document"), F.struct("*").alias("row")
    )
    split_docs = keyed_docs.join(removals, "document", "left").selectExpr(
        "row", "numbers", r"IF(numbers IS NULL, NULL, split(row.text, '\n')) AS lines"
    )
    deduped_text_expr = r"array_join(transform(array_except(sequence(0, size(lines) - 1), numbers), number -> lines[number]), '\n')"
    updates = {
        "text": f"IF(numbers IS NULL, row.text, {deduped_text_expr})",
        "removed_lines": "coalesce(numbers, array())",
    }
    columns = {name: F.col("row")[name] for name in documents.columns} | {
        name: F.expr(expression) for name, expression in updates.items()
    }
    return split_docs.select(*(column.alias(name) for name, column in columns.items()))


def find_duplicate_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return the ``document`` key (id and text hash) and ``line_no`` of each line to remove. Rows may repeat."""
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    texts = documents.select(_build_document_key().alias("document"), "text")
    signature_udf = make_text_udf(
        partial(_compute_line_signatures, max_edits=max_edits, min_words=min_words),
        "array<struct<line_no: int, high: long, low: long, segments: array<long>>>",
    )
    signatures = texts.select("document", signature_udf("text").alias("lines")).select(
        "document", F.inline("lines")
    )
    lines = stored(signatures).selectExpr(
        "*", "struct(document, line_no) AS place", "struct(high, low) AS digest"
    )
    near_duplicates = _find_near_duplicates(
        _find_candidate_lines(lines, texts), max_edits
    )
    return _find_exact_duplicates(lines).unionByName(near_duplicates).select("place.*")


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    first_mismatch = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if first_mismatch is None:
        return abs(len(left) - len(right)) <= max_edits
    return max_edits > 0 and any(
        is_within_edit_distance(
            left[first_mismatch + skip_left :],
            right[first_mismatch + skip_right :],
            max_edits - 1,
        )
        for skip_left, skip_right in ((1, 1), (1, 0), (0, 1))
    )


def _build_document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the ``place`` of each line whose words have the same 128-bit digest as an earlier line."""
    digest_counts = lines.groupBy("high", "low").agg(
        *alias_columns(earliest="min(place)", copies="count(*)")
    )
    duplicate_digests = digest_counts.filter("copies > 1").selectExpr(
        "struct(high, low) AS digest", "earliest"
    )
    matched = join_with_bloom_filter(
        lines.select("digest", "place"), duplicate_digests, "digest", spread_by="place"
    )
    return matched.filter("place != earliest").select("place")


def _find_candidate_lines(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``place`` and ``line`` text of the first occurrence of each line sharing a segment with another."""
    segments = lines.selectExpr("explode(segments) AS segment", "high", "low", "place")
    shared_segments = (
        segments.groupBy("segment")
        .agg(*alias_columns(is_mixed="min(low) != max(low)"))
        .filter("is_mixed")
    )
    matched = join_with_bloom_filter(
        segments, shared_segments.select("segment"), "segment", spread_by="place"
    )
    first_occurrences = (
        matched.groupBy("high", "low")
        .agg(*alias_columns(place="min(place)"))
        .select("place.*")
    )
    line_numbers_by_doc = first_occurrences.groupBy("document").agg(
        *alias_columns(numbers="collect_list(line_no)")
    )
    split_docs = join_with_bloom_filter(
        texts, line_numbers_by_doc, "document", spread_by=None
    ).selectExpr("*", r"split(text, '\n') AS lines")
    candidates = split_docs.selectExpr(
        "document",
        "inline(transform(numbers, line_no -> (line_no, lines[line_no] AS line)))",
    )
    return stored(
        candidates.toDF("document", "line_no", "line").selectExpr(
            "struct(document, line_no) AS place", "line"
        )
    )


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each candidate line verified to be within ``max_edits`` of an earlier one."""

    def verify_pairs(left_lines: pa.Array, right_lines: pa.Array) -> pa.Array:
        pairs = zip(left_lines.to_pylist(), right_lines.to_pylist())
        return pa.array(
            [
                is_within_edit_distance(left.split(), right.split(), max_edits)
                for left, right in pairs
            ],
            pa.bool_(),
        )

    variants_udf = make_text_udf(
        partial(_compute_variant_hashes, max_edits=max_edits), "array<long>"
    )
    variants = lines.select("place", variants_udf("line").alias("all")).selectExpr(
        "place", "explode(all) AS variant"
    )
    shared_variants = (
        variants.groupBy("variant").count().filter("count > 1").select("variant")
    )
    matched = stored(
        join_with_bloom_filter(variants, shared_variants, "variant", spread_by="place")
    )
    earliest = matched.groupBy("variant").agg(*alias_columns(earliest="min(place)"))
    pairs = lookup_join(
        matched, earliest, "variant", "inner", spread_by="place"
    ).filter("place != earliest")
    pairs = stored(pairs.select("place", "earliest").distinct().join(lines, "place"))
    originals = lines.selectExpr("place AS earliest", "line AS original")
    line_pairs = lookup_join(pairs, originals, "earliest", "inner", spread_by="place")
    is_near_duplicate = F.arrow_udf(verify_pairs, "boolean")(
        F.col("line").cast("binary"), F.col("original").cast("binary")
    )
    return line_pairs.filter(is_near_duplicate).select("place")


def _compute_line_signatures(
    strings: pa.StringArray, max_edits: int, min_words: int
) -> pa.Array:
    """Compute the line number, digest and segment hashes of every non-blank line in each text."""
    texts = TextBuffer.of(strings)
    words = texts.words()
    phrases = words.phrases()
    newlines = np.flatnonzero(texts.data == ord("\n"))
    line_bounds = np.unique(
        np.concatenate([words.first, np.searchsorted(words.starts, newlines)])
    )
    starts, ends = line_bounds[:-1], line_bounds[1:]
    lines_per_text = np.diff(np.searchsorted(starts, words.first))
    newlines_before_text = np.searchsorted(newlines, texts.bounds)[
        sizes_to_segment_ids(lines_per_text)
    ]
    line_numbers = (
        np.searchsorted(newlines, words.starts[starts]) - newlines_before_text
    )

    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, phrases.between(starts, ends))), np.int64
    )
    has_min_words = ends - starts >= min_words
    hashes = np.column_stack(
        list(
            _compute_segment_hashes(
                phrases,
                starts[has_min_words],
                ends[has_min_words],
                max_edits,
                min_words,
            )
        )
    )
    segments = build_list_array(has_min_words * hashes.shape[1], hashes.ravel())
    lines = build_struct_array(
        line_no=line_numbers.astype(np.int32),
        high=digests[::2],
        low=digests[1::2],
        segments=segments,
    )
    return build_list_array(lines_per_text, lines)


def _compute_segment_hashes(
    phrases: PhraseBuffer,
    starts: np.ndarray,
    ends: np.ndarray,
    max_edits: int,
    min_words: int,
) -> Iterator[np.ndarray]:
    """Yield segment hashes for each line such that any two lines within ``max_edits`` share at least one.

    Split the shorter line into ``max_edits + 1`` segments. By the pigeonhole principle, some segment is unedited, with
    no more edits than segments on either side of it. This bounds the segment's offset in the longer line.
    """
    for length_diff in range(max_edits + 1):
        shorter_lengths = np.maximum(ends - starts - length_diff, min_words)
        for segment_idx in range(max_edits + 1):
            begin, end = (
                starts + shorter_lengths * boundary // (max_edits + 1)
                for boundary in (segment_idx, segment_idx + 1)
            )
            segments_after = max_edits - segment_idx
            for shift in range(
                max(-segment_idx, length_diff - segments_after),
                min(segment_idx, length_diff + segments_after) + 1,
            ):
                hashes = phrases.hashes(
                    np.minimum(begin + shift, ends),
                    np.minimum(end + shift, ends),
                    segment_idx,
                )
                yield hashes.view(np.int64) ^ splitmix64_mix(shorter_lengths)


def _compute_variant_hashes(lines: pa.StringArray, max_edits: int) -> pa.Array:
    """Hash every variant of each line, using prefix sums so the cost per variant is independent of line length."""
    words = TextBuffer.of(lines).words()
    word_indices = np.arange(len(words.starts))
    powers, inverse_powers = (
        _compute_powers(base, len(word_indices) + 1)
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.append(
        np.uint64(0),
        np.cumsum(
            words.phrases().hashes(word_indices, word_indices + 1) * inverse_powers[1:]
        ),
    )

    def extend_hashes(
        hashes: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        return (
            hashes * powers[end - start]
            + (prefix_sums[end] - prefix_sums[start]) * powers[end]
        )

    line_ids, positions, hashes = (
        np.arange(len(lines)),
        words.first[:-1],
        np.ones(len(lines), np.uint64),
    )
    for _ in range(max_edits):
        num_choices = 2 * (words.first[line_ids + 1] - positions) + 1
        line_ids, positions, hashes = (
            np.repeat(values, num_choices) for values in (line_ids, positions, hashes)
        )
        num_kept, num_deleted = np.divmod(sizes_to_positions(num_choices), 2)
        hashes = (
            extend_hashes(hashes, positions, positions + num_kept) * _HASH_BASE
            + _GAP_HASH
        )
        positions = positions + num_kept + num_deleted
    hashes = extend_hashes(hashes, positions, words.first[line_ids + 1])
    return build_list_array(
        np.bincount(line_ids, minlength=len(lines)), hashes.view(np.int64)
    )


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.append(np.uint64(1), np.full(count - 1, base, np.uint64)).cumprod()
