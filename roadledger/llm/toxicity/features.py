"""Dense document-level features for the toxicity classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadledger.llm.common.arrays import to_numpy
from roadledger.llm.common.texts import TextBuffer
from roadledger.llm.toxicity.lexicon import (
    BUILT_IN_TERMS,
    MIN_STRENGTH,
    SECOND_PERSON_TERMS,
    Lexicon,
)
from roadledger.llm.toxicity.tokens import Tokens

# Learned terms are counted in every tier whose strength threshold they meet.
STRENGTH_TIERS = (MIN_STRENGTH, 0.7, 0.9)

# Abuse counts as targeting the reader if a second-person word is within this many words.
PROXIMITY_WINDOW = 5


def extract_dense_features(
    strings: pa.StringArray, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Return per-text values by feature name. All are 0 for empty text, and higher always means more likely toxic."""
    tokens = Tokens.of(strings)
    word_counts = np.maximum(tokens.counts, 1)
    word_strengths = lexicon.strengths(tokens.plain)
    stem_strengths = np.max([lexicon.strengths(stems) for stems in tokens.stems()], 0)
    strengths = {
        "word": word_strengths,
        "term": np.maximum(word_strengths, stem_strengths),
    }
    term_masks = {name: tokens.among(terms) for name, terms in BUILT_IN_TERMS.items()}
    is_built_in = np.any(list(term_masks.values()), axis=0)
    term_masks |= {
        f"{name}_over_{tier}": values >= tier
        for name, values in strengths.items()
        for tier in STRENGTH_TIERS
    }
    term_masks["abuse"] = is_abusive = is_built_in | (
        strengths["term"] >= STRENGTH_TIERS[1]
    )

    features = {}
    for name, mask in term_masks.items():
        hits = tokens.occurrences(mask)
        hit_counts = tokens.per_text(hits)
        distinct_counts = tokens.per_text(tokens.without_repeats(hits))
        # Raw counts would grow with text length, and density alone overstates a single hit in a short text.
        features[f"{name}_density"] = hit_counts / word_counts
        features[f"{name}_further_density"] = (
            np.maximum(hit_counts - 1, 0) / word_counts
        )
        features[f"{name}_breadth"] = np.maximum(distinct_counts - 1, 0) / np.sqrt(
            word_counts
        )

    second_person_positions = tokens.occurrences(tokens.among(SECOND_PERSON_TERMS))
    abuse_positions = tokens.occurrences(is_abusive)
    distances = _compute_nearest_distances(
        tokens, abuse_positions, second_person_positions
    )
    features["second_person_density"] = (
        tokens.per_text(second_person_positions) / word_counts
    )
    features["aimed_abuse_density"] = (
        tokens.per_text(abuse_positions[distances <= PROXIMITY_WINDOW]) / word_counts
    )
    features["second_person_proximity"] = np.zeros(len(word_counts))
    np.maximum.at(
        features["second_person_proximity"],
        tokens.texts[abuse_positions],
        1 / np.maximum(distances, 1),
    )

    obfuscation_masks = {
        "disguised": tokens.is_disguised,
        "disguised_abuse": tokens.is_disguised & is_abusive,
        "spelled_out": to_numpy(pc.utf8_length(tokens.plain)) == 1,
    }
    features |= {
        f"{name}_rate": tokens.per_text(tokens.occurrences(mask)) / word_counts
        for name, mask in obfuscation_masks.items()
    }
    return features | _compute_character_rates(TextBuffer.of(strings))


def _compute_nearest_distances(
    tokens: Tokens, positions: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text, or infinity if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    next_idx = np.searchsorted(targets, positions)
    neighbours = targets[np.clip([next_idx - 1, next_idx], 0, len(targets) - 1)]
    return np.where(
        tokens.texts[neighbours] == tokens.texts[positions],
        np.abs(neighbours - positions),
        np.inf,
    ).min(axis=0)


def _compute_character_rates(texts: TextBuffer) -> dict[str, np.ndarray]:
    predicates = {
        "capitals": pc.utf8_is_upper,
        "exclamations": lambda characters: pc.is_in(characters, pa.array(list("!?¡¿"))),
        "swear_signs": lambda characters: pc.is_in(
            characters, pa.array(list("#$%&*@"))
        ),
        "punctuation": lambda characters: pc.invert(
            pc.or_(pc.utf8_is_alnum(characters), pc.utf8_is_space(characters))
        ),
    }

    def get_first_matching_class(characters: pa.StringArray) -> np.ndarray:
        masks = [to_numpy(predicate(characters)) for predicate in predicates.values()]
        return np.select(masks, range(1, len(predicates) + 1)).astype(np.uint8)

    classes = texts.classify(get_first_matching_class)
    sizes = np.maximum(np.diff(texts.bounds), 1)
    return {
        f"{name}_rate": texts.count(classes == class_id) / sizes
        for class_id, name in enumerate(predicates, start=1)
    }
