"""Train the candidate span classifier and use it to detect and redact PII."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from roadledger.llm.common.arrays import to_numpy
from roadledger.llm.common.texts import make_text_udf
from roadledger.llm.models.boosting import (
    BoostingSettings,
    CalibratedTrees,
    fit_calibrated,
)
from roadledger.llm.pii.examples import generate_synthetic_examples
from roadledger.llm.pii.features import extract_features
from roadledger.llm.pii.spans import (
    BASE_FINDERS,
    BASE_KINDS,
    CANDIDATE_FINDERS,
    CANDIDATE_KINDS,
    Span,
)

MAX_TRAINING_EXAMPLES = 8000
TARGET_PRECISION = 0.99

# A span must be more likely PII than not, however high its kind's precision was in training.
MIN_THRESHOLD = 0.5

CANDIDATE_BATCH_SIZE = 4096

KINDS = (*BASE_KINDS, *CANDIDATE_KINDS)

_BOOSTING_SETTINGS = BoostingSettings(trees=60, depth=5, learning_rate=0.4)
_SPAN_LIST_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII by scoring candidate spans with ``trees`` and applying a probability threshold for each kind."""

    trees: CalibratedTrees
    thresholds: dict[str, float]

    def spans(self, text: Column | str) -> Column:
        """Return the ``kind``, ``start`` and ``end`` of all PII in the full text, ordered by ``KINDS``, then start.

        Offsets are in code points and ``end`` is exclusive. All base spans are kept, even where two kinds overlap.
        Candidates that meet their threshold are selected greedily by highest probability, then longest, then leftmost,
        skipping any that overlap an already selected span. A null or empty text has no spans.
        """

        def find_batch_spans(strings: pa.StringArray) -> pa.Array:
            return pa.array(self.find(strings), _SPAN_LIST_TYPE)

        return make_text_udf(
            find_batch_spans, "array<struct<kind: string, start: long, end: long>>"
        )(text)

    def redact(self, text: Column | str) -> Column:
        """Replace each PII span with a placeholder for its kind, such as ``<EMAIL>``. Return null if there are none."""

        def redact_batch(strings: pa.StringArray) -> pa.Array:
            texts_with_spans = zip(strings, self.find(strings))
            return pa.array(
                [
                    replace_spans(value.as_py(), spans) if spans else None
                    for value, spans in texts_with_spans
                ],
                pa.string(),
            )

        return make_text_udf(redact_batch, "string")(text)

    def find(self, strings: pa.StringArray) -> list[list[Span]]:
        """Return the PII spans detected in each text."""
        texts, spans_by_row = _find_candidate_spans(strings)
        candidates = [
            (row, span)
            for row, spans in spans_by_row.items()
            for span in spans
            if span.kind in CANDIDATE_KINDS
        ]
        accepted: dict[int, dict[Span, float]] = {row: {} for row in spans_by_row}
        for start in range(0, len(candidates), CANDIDATE_BATCH_SIZE):
            batch = candidates[start : start + CANDIDATE_BATCH_SIZE]
            features = np.array(
                [extract_features(texts[row], span) for row, span in batch], np.float32
            )
            for (row, span), prob in zip(batch, self.trees.chances(features)):
                if prob >= self.thresholds[span.kind]:
                    accepted[row][span] = prob
        return [
            (
                _select_spans(len(texts[row]), spans_by_row[row], accepted[row])
                if row in spans_by_row
                else []
            )
            for row in range(len(strings))
        ]


def train_detector(
    examples: Iterable[tuple[str, Sequence[Span]]],
    max_examples: int = MAX_TRAINING_EXAMPLES,
    target_precision: float = TARGET_PRECISION,
) -> PiiDetector:
    """Train a detector on the first ``max_examples`` texts and their ground-truth spans.

    Each kind uses the lowest threshold that achieves ``target_precision`` on out-of-fold predictions. A kind that
    never reaches the target is never selected.
    """
    candidates = [
        (text, span, span in true_spans)
        for text, true_spans in islice(examples, max_examples)
        for finder in CANDIDATE_FINDERS
        for span in finder.find(text)
    ]
    if not candidates:
        raise ValueError("The examples hold no candidate spans to learn from")
    features = np.array(
        [extract_features(text, span) for text, span, _ in candidates], np.float32
    )
    kinds = np.array([span.kind for _, span, _ in candidates])
    labels = np.array([label for *_, label in candidates])
    trees, oof_probs = fit_calibrated(
        features, labels.astype(np.float64), _BOOSTING_SETTINGS
    )

    def select_threshold(kind_mask: np.ndarray) -> float:
        thresholds = np.unique(
            np.append(oof_probs[kind_mask & (oof_probs > MIN_THRESHOLD)], MIN_THRESHOLD)
        )
        selections = (
            (threshold, labels[kind_mask & (oof_probs >= threshold)])
            for threshold in thresholds
        )
        return next(
            (
                threshold
                for threshold, is_pii in selections
                if len(is_pii) and is_pii.mean() >= target_precision
            ),
            np.inf,
        )

    return PiiDetector(
        trees, {kind: select_threshold(kinds == kind) for kind in CANDIDATE_KINDS}
    )


@cache
def default_detector() -> PiiDetector:
    """Return the detector trained on the built-in synthetic examples."""
    return train_detector(generate_synthetic_examples(MAX_TRAINING_EXAMPLES))


def replace_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder. Overlapping spans are merged and use the first span's placeholder."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _find_candidate_spans(
    strings: pa.StringArray,
) -> tuple[dict[int, str], dict[int, list[Span]]]:
    """Return the texts that match any trigger regex and their base and candidate spans, both keyed by row index."""
    finders = (*BASE_FINDERS, *CANDIDATE_FINDERS)
    rows = np.flatnonzero(
        to_numpy(
            pc.match_substring_regex(
                strings, "|".join(finder.trigger for finder in finders)
            )
        )
    )
    matched_strings = strings.take(rows)
    texts = dict(zip(rows.tolist(), matched_strings.to_pylist()))
    spans_by_row: dict[int, list[Span]] = {row: [] for row in texts}
    for finder in finders:
        for row in rows[
            to_numpy(pc.match_substring_regex(matched_strings, finder.trigger))
        ].tolist():
            spans_by_row[row] += finder.find(texts[row])
    return texts, spans_by_row


def _select_spans(
    text_length: int, spans: list[Span], probs: dict[Span, float]
) -> list[Span]:
    base_spans = [span for span in spans if span.kind in BASE_KINDS]
    ranked_candidates = sorted(
        probs,
        key=lambda span: (-probs[span], span.start - span.end, span.start, span.kind),
    )
    covered = np.zeros(text_length, bool)
    selected = []
    for span in (*base_spans, *ranked_candidates):
        if span.kind in BASE_KINDS or not covered[span.start : span.end].any():
            covered[span.start : span.end] = True
            selected.append(span)
    return sorted(selected, key=lambda span: (KINDS.index(span.kind), span.start))
