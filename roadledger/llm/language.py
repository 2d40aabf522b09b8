"""Two-stage language identification with one-versus-one linear SVMs: first the family, then the language within it."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from roadledger.llm.common.arrays import (
    build_binary_array,
    build_list_array,
    build_struct_array,
)
from roadledger.llm.common.samples import bounded_sample, join_document_text
from roadledger.llm.common.texts import TextBuffer, make_text_udf
from roadledger.llm.models.svm import OneVersusOne

UNDETERMINED = "und"

MAX_TRAINING_DOCUMENTS = 3000

# A text's features are the counts of its byte 1- to 4-grams, hashed into 2**12 buckets.
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 12

# ISO 639-1 codes of easily confused languages. Any other language is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca co es fr gl it la oc pt rm ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "turkic": "az ba kk ky tk tr tt uz",
    "indo-aryan": "as bn gu hi mr ne or pa sa ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt ti",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms su tl",
    "bantu": "rw sn sw xh zu",
}


def get_language_family(language: str) -> str:
    """Return the family of a language tag such as ``pt`` or ``pt-BR``."""
    code = language.lower().replace("_", "-").partition("-")[0]
    return next(
        (
            family
            for family, codes in LANGUAGE_FAMILIES.items()
            if code in codes.split()
        ),
        code,
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Hierarchical model with a family classifier (``families``) and a language classifier per family (``within``)."""

    families: OneVersusOne
    within: dict[str, OneVersusOne]

    def identify(self, text: Column | str) -> Column:
        """Predict the language of the whole text, returning a struct of ``lang_pred`` and a ``score`` from 0 to 1.

        The score is the probability of the family times that of the language within it, each against its closest
        competing class. Returns ``und`` with score 0 if the text is null or has no letters, or if the model had no
        training data.
        """
        return make_text_udf(
            self._identify, "struct<lang_pred: string, score: double>"
        )(text)

    def _identify(self, strings: pa.StringArray) -> pa.Array:
        languages = np.full(len(strings), UNDETERMINED, object)
        scores = np.zeros(len(strings))
        if self.within:
            features = compute_ngram_profiles(strings)
            families, family_probs = self.families.predict(features)
            has_letters = features.any(axis=1)
            for family in set(families[has_letters]):
                in_family = has_letters & (families == family)
                languages[in_family], language_probs = self.within[family].predict(
                    features[in_family]
                )
                scores[in_family] = family_probs[in_family] * language_probs
        return build_struct_array(
            lang_pred=pa.array(languages, pa.string()), score=scores.round(9)
        )


def train_identifier(
    labelled_df: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` of at most ``max_documents`` rows, sampled evenly across languages.

    ``doc_id`` is used only for sampling. Rows with a null id, a null language or no letters are excluded, duplicate
    rows count once, and other columns are ignored.
    """

    def encode_profiles(strings: pa.StringArray) -> pa.Array:
        profiles = compute_ngram_profiles(strings).astype(np.float32)
        return build_binary_array(
            profiles, np.arange(len(profiles) + 1) * profiles.strides[0]
        )

    valid_df = labelled_df.filter("doc_id IS NOT NULL AND lang IS NOT NULL")
    sample = join_document_text(
        bounded_sample(
            valid_df.select("doc_id", "lang"), "doc_id", max_documents, "lang"
        ),
        valid_df,
    )
    profile = make_text_udf(encode_profiles, "binary")("text").alias("profile")
    examples = sample.select("doc_id", "lang", profile).toArrow().combine_chunks()

    profile_buffer = TextBuffer.of(
        examples["profile"].cast(pa.binary()).combine_chunks()
    )
    features = profile_buffer.data.view(np.float32).reshape(-1, 1 << FEATURE_BITS)
    languages = np.array(examples["lang"].to_pylist(), object)
    families = np.array(
        [get_language_family(language) for language in languages], object
    )
    sorted_indices = pc.sort_indices(
        examples, [("doc_id", "ascending"), ("lang", "ascending")]
    ).to_numpy()
    train_indices = sorted_indices[features.any(axis=1)[sorted_indices]]
    models_by_family = {
        family: OneVersusOne.fit(
            features, languages, train_indices[families[train_indices] == family]
        )
        for family in set(families[train_indices])
    }
    return LanguageIdentifier(
        OneVersusOne.fit(features, families, train_indices), models_by_family
    )


def compute_ngram_profiles(strings: pa.StringArray) -> np.ndarray:
    """Return a unit vector per text holding the square roots of its relative n-gram frequencies.

    Texts are normalised to lowercase letters with one space between words. A text with no letters yields a zero vector.
    """
    texts = TextBuffer.of(pc.utf8_lower(strings))
    words = texts.runs(texts.classify(pc.utf8_is_alpha))
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    normalised = pc.binary_join(build_list_array(words.counts, words.strings()), " ")
    padded = TextBuffer.of(
        pc.binary_join_element_wise(padding, normalised, padding, "")
    )
    data = padded.data.tobytes() + padding.encode()
    windows = np.ndarray(len(padded.data), "<u4", data, strides=1).copy()

    bucket_offsets = np.repeat(
        np.arange(len(strings), dtype=np.uint32) << FEATURE_BITS, np.diff(padded.bounds)
    )
    counts = np.zeros(len(strings) << FEATURE_BITS)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        buckets = (windows & (256**length - 1)) * 0x9E3779B1 >> (32 - FEATURE_BITS)
        counts += np.bincount(bucket_offsets + buckets, minlength=len(counts))
    weights = (words.counts > 0) / (MAX_NGRAM_LENGTH * np.diff(padded.bounds))
    return np.sqrt(counts.reshape(len(strings), 1 << FEATURE_BITS) * weights[:, None])
