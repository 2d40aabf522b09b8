"""Training and inference for the toxicity classifier."""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.sql import alias_columns
from roadledger.llm.common.arrays import (
    build_list_array,
    longest,
    to_padded_matrix,
    sizes_to_segment_ids,
    to_numpy,
)
from roadledger.llm.common.samples import bounded_sample, join_document_text
from roadledger.llm.common.tables import stored
from roadledger.llm.common.texts import TextBuffer, make_text_udf
from roadledger.llm.models.boosting import (
    BoostingSettings,
    CalibratedTrees,
    fit_calibrated,
)
from roadledger.llm.toxicity.features import extract_dense_features
from roadledger.llm.toxicity.lexicon import Lexicon, learn_lexicon
from roadledger.sources.scratch import scratch_scope

MAX_TRAINING_DOCUMENTS = 30_000
REJECT_THRESHOLD = 0.7

SIGNATURE_SHINGLE_SIZE = 5

# Without monotonic constraints, the trees would learn from non-toxic all-caps text that capitals reduce toxicity. Many
# features are highly correlated, so subsampling features per tree makes the model use all of them.
_BOOSTING_SETTINGS = BoostingSettings(
    trees=80, depth=3, learning_rate=0.15, feature_share=0.125, monotone=True
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A learned ``lexicon`` and boosted ``trees`` over lexicon and other features. ``trees`` is None if untrained."""

    lexicon: Lexicon
    trees: CalibratedTrees | None

    def score(self, text: Column | str) -> Column:
        """Return the calibrated probability that a whole text is toxic. Null text is scored as empty text."""
        return (
            F.lit(0.0)
            if self.trees is None
            else make_text_udf(self._scores, "double")(text)
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Keep the documents whose ``text`` scores below ``threshold``, preserving all columns and duplicate rows."""
        return documents.filter(self.score("text") < threshold)

    def _scores(self, strings: pa.StringArray) -> pa.Array:
        return pa.array(
            self.trees.chances(_build_feature_matrix(strings, self.lexicon))
        )


def train_classifier(
    documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> ToxicityClassifier:
    """Train on a uniform sample of at most ``max_documents`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

    ``doc_id`` is used only as the join and sampling key. Other label values, null ids and labels without a document
    are ignored, and a document with both labels counts as toxic. With no examples, the classifier scores everything 0.

    Training features use a leave-one-out lexicon to avoid target leakage. Otherwise the trees would rely on the
    lexicon as if it covered every toxic word.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "toxic IN (0, 1)"
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        *alias_columns(toxic="max(toxic)")
    )
    with scratch_scope(documents.sparkSession):
        matched_labels = stored(
            deduplicated_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        )
        examples = _deduplicate_examples(
            join_document_text(
                bounded_sample(matched_labels, "doc_id", max_documents), documents
            )
        )
        lexicon = learn_lexicon(examples)
        clean_features, toxic_features = (
            examples.filter(f"toxic = {label}").select(
                "doc_id", "toxic", _build_feature_column(lexicon.without_one(label))
            )
            for label in (0, 1)
        )
        training_data = clean_features.union(toxic_features).toArrow().sort_by("doc_id")
    if not training_data.num_rows:
        _log.warning("No document has a toxicity label, so none will be scored toxic.")
        return ToxicityClassifier(lexicon, None)
    features = to_padded_matrix(
        training_data["features"], longest(training_data["features"])
    )
    return ToxicityClassifier(
        lexicon,
        fit_calibrated(features, to_numpy(training_data["toxic"]), _BOOSTING_SETTINGS)[
            0
        ],
    )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash signature (minimum shingle hash), which most near duplicates share.

    Thousands of copies of one toxic text would otherwise make all its harmless words look toxic.
    """

    def compute_min_hashes(strings: pa.StringArray) -> pa.Array:
        words = TextBuffer.of(strings).words()
        text_ids = sizes_to_segment_ids(words.counts)
        starts = np.arange(len(words.starts))
        hashes = words.phrases().hashes(
            starts,
            np.minimum(starts + SIGNATURE_SHINGLE_SIZE, words.first[text_ids + 1]),
        )
        min_hashes = np.full(len(strings), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, text_ids, hashes.view(np.int64))
        return pa.array(min_hashes)

    with_signatures = stored(
        sample.withColumn(
            "signature", make_text_udf(compute_min_hashes, "long")("text")
        )
    )
    representative_ids = (
        with_signatures.groupBy("toxic", "signature")
        .agg(*alias_columns(doc_id="min(doc_id)"))
        .select("doc_id")
    )
    return with_signatures.join(
        F.broadcast(stored(representative_ids)), "doc_id", "left_semi"
    )


def _build_feature_matrix(strings: pa.StringArray, lexicon: Lexicon) -> np.ndarray:
    return np.column_stack(
        list(extract_dense_features(strings, lexicon).values())
    ).astype(np.float32)


def _build_feature_column(lexicon: Lexicon) -> Column:
    def featurize(strings: pa.StringArray) -> pa.Array:
        features = _build_feature_matrix(strings, lexicon)
        return build_list_array(
            np.full(len(features), features.shape[1]), features.ravel()
        )

    return make_text_udf(featurize, "array<float>")("text").alias("features")
