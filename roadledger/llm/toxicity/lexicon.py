"""Toxicity lexicon: short built-in term lists, plus words and stems learned from labelled documents."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.sql import alias_columns
from roadledger.llm.common.arrays import build_list_array, build_struct_array, to_numpy
from roadledger.llm.common.texts import make_text_udf
from roadledger.llm.toxicity.tokens import Tokens

# Common English, German, French and Spanish terms for each category of abuse.
BUILT_IN_TERMS = {
    "insults": (
        "idiot idiots moron morons stupid dumb fool imbecile loser losers pathetic worthless disgusting scum jerk "
        "dummkopf trottel depp abschaum crétin imbécile abruti idiota estúpido imbécil tonto"
    ),
    "profanity": (
        "fuck fucking fucker shit bitch bastard asshole damn crap "
        "scheiße arschloch merde putain connard salope mierda puta cabrón gilipollas"
    ),
    "threats": "kill murder stab strangle lynch töten umbringen tuer égorger matar degollar",
}

# Second-person words in the same languages.
SECOND_PERSON_TERMS = "you your yours yourself u ur du dich dir dein deine tu toi vous votre tú usted eres"

# Caps the number of learned terms, since the lexicon is sent to every task.
MAX_TERMS = 20_000

# A term's strength is the fraction of documents containing it that are toxic. Clean documents are reweighted to
# CLEAN_TO_TOXIC_RATIO per toxic document, and SMOOTHING_COUNT is added to the denominator so rare terms score low.
CLEAN_TO_TOXIC_RATIO = 9
SMOOTHING_COUNT = 2
MIN_STRENGTH = 0.5


@dataclass(frozen=True)
class Lexicon:
    """Learned ``terms`` with their document frequencies in the ``toxic`` and ``clean`` classes."""

    terms: pa.StringArray
    toxic: np.ndarray
    clean: np.ndarray
    clean_weight: float

    def strengths(self, terms: pa.StringArray) -> np.ndarray:
        """Return each term's strength from 0 to 1, or 0 if it is null, unknown or below ``MIN_STRENGTH``."""
        strengths = self.toxic / (
            self.toxic + self.clean_weight * self.clean + SMOOTHING_COUNT
        )
        indices = to_numpy(pc.index_in(terms, self.terms).fill_null(-1))
        return np.append(strengths * (strengths >= MIN_STRENGTH), 0)[indices]

    def without_one(self, label: int) -> Lexicon:
        """Return the leave-one-out lexicon for a training document with the given ``label``."""
        return replace(
            self,
            toxic=self.toxic - label,
            clean=np.maximum(self.clean - (1 - label), 0),
        )


def learn_lexicon(examples: DataFrame, max_terms: int = MAX_TERMS) -> Lexicon:
    """Learn the strongest terms in ``text`` from the binary ``toxic`` label.

    A term qualifies if it meets ``MIN_STRENGTH``, or would meet it with one fewer clean example.
    """
    num_toxic, num_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    clean_weight = CLEAN_TO_TOXIC_RATIO * num_toxic / max(num_clean, 1)
    count_terms = make_text_udf(
        _count_terms, "array<struct<term: string, documents: long>>"
    )
    clean_counts, toxic_counts = (
        examples.filter(f"toxic = {label}")
        .select(count_terms("text").alias("counts"))
        .selectExpr(f"{label} AS label", "inline(counts)")
        for label in (0, 1)
    )
    aggregations = alias_columns(
        toxic="sum(documents * label)", clean="sum(documents * (1 - label))"
    )
    term_counts = clean_counts.union(toxic_counts).groupBy("term").agg(*aggregations)
    strength = F.expr(
        f"toxic / (toxic + {clean_weight}D * greatest(clean - 1, 0) + {SMOOTHING_COUNT})"
    )
    top_terms = (
        term_counts.filter(strength >= MIN_STRENGTH)
        .orderBy(strength.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    return Lexicon(
        top_terms["term"].combine_chunks(),
        to_numpy(top_terms["toxic"]),
        to_numpy(top_terms["clean"]),
        clean_weight,
    )


def _count_terms(strings: pa.StringArray) -> pa.Array:
    """Compute the document frequency of each word and stem. The first row holds the counts for the whole batch."""
    tokens = Tokens.of(strings)
    word_positions = tokens.without_repeats(np.arange(len(tokens.texts)))
    terms = pa.concat_arrays([tokens.plain, *tokens.stems()]).dictionary_encode()
    term_ids = to_numpy(terms.indices.fill_null(-1)).reshape(
        len(terms) // max(len(tokens.plain), 1), len(tokens.plain)
    )
    word_term_ids = term_ids[:, tokens.spellings[word_positions]].astype(np.int64)
    term_doc_keys = np.sort(
        (word_term_ids * len(strings) + tokens.texts[word_positions])[
            word_term_ids >= 0
        ]
    )
    doc_freqs = np.bincount(
        term_doc_keys[np.diff(term_doc_keys, prepend=-1) != 0] // len(strings),
        minlength=len(terms.dictionary),
    )
    sizes = np.where(np.arange(len(strings)) == 0, len(doc_freqs), 0)
    return build_list_array(
        sizes, build_struct_array(term=terms.dictionary, documents=doc_freqs)
    )
