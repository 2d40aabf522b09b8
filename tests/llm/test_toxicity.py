"""Tests for toxicity features and classifier quality on held-out documents. All abusive text here is synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadledger.llm import queries
from roadledger.llm.toxicity.classifier import train_classifier
from roadledger.llm.toxicity.features import extract_dense_features
from roadledger.llm.toxicity.lexicon import Lexicon
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, prose, write_tables

SYNTHETIC_SLURS = "grafnix grafnoks wyxel wyxelim jorqy chuffwag".split()


def extract_features(*texts: str) -> dict[str, list[float]]:
    lexicon = Lexicon(
        pa.array(["grafnix", "wyxe-"]),
        np.array([50, 50]),
        np.array([0, 0]),
        clean_weight=1,
    )
    return {
        name: values.tolist()
        for name, values in extract_dense_features(pa.array(texts), lexicon).items()
    }


def abusive(chance: random.Random, words: int) -> str:
    tokens = prose(chance, words).split() + chance.choices(
        SYNTHETIC_SLURS, k=2 + words // 40
    )
    return " ".join(chance.sample(tokens, len(tokens)))


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_lexicon_densities_count_obfuscated_words():
    insults = (f"what an {word} here" for word in ("IDIOT", "1d!0t", "idiooot!!!"))
    features = extract_features(*insults, "gr4fnix wyxelim a b", "")
    assert features["insults_density"] == [0.25, 0.25, 0.25, 0, 0]
    assert features["disguised_rate"] == [0, 0.25, 0.25, 0.25, 0]
    assert (
        features["word_over_0.9_density"][3],
        features["term_over_0.9_density"][3],
    ) == (0.25, 0.5)
    assert not any(values[4] for values in features.values())


def test_second_person_proximity_does_not_cross_documents():
    features = extract_features(
        "you big idiot", "you a b c d e f g idiot", "thank you", "idiot"
    )
    assert features["second_person_proximity"] == [0.5, 0.125, 0, 0]
    assert features["aimed_abuse_density"] == pytest.approx([1 / 3, 0, 0, 0])


def test_uppercase_and_punctuation_rates():
    features = extract_features("AB cd!?#,.")
    rates = [
        features[f"{name}_rate"]
        for name in ("capitals", "exclamations", "swear_signs", "punctuation")
    ]
    assert rates == [[0.2], [0.2], [0.1], [0.2]]


def test_held_out_f1_on_sample_documents(spark, folders):
    predictions = index_by_id(queries.toxicity_scores(spark, folders["given"]))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions.values()
    )
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    all_labels = pq.read_table(f"{folders['given']}/labels.parquet").to_pylist()
    labels = [row for row in all_labels if is_held_out(row["doc_id"])]
    y_true, y_pred = np.array(
        [(row["toxic"], predictions[row["doc_id"]].predicted) for row in labels]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.8


def test_learns_new_slurs_without_using_held_out_labels(unbroadcast, tmp_path):
    rng = random.Random(0)
    rows = [
        (key, (abusive if key % 7 == 0 else prose)(rng, rng.randint(10, 200)))
        for key in range(700)
    ]
    labels = [(key, int((key % 7 == 0) != is_held_out(key))) for key, _ in rows] + [
        (None, 1),
        (1000, None),
        (9999, 1),
    ]
    rows += [(1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2000, prose(rng, 100_000)),
        (2001, f"{prose(rng, 5000)} {abusive(rng, 100_000)}"),
    ]
    predictions = index_by_id(
        queries.toxicity_scores(
            unbroadcast, write_tables(tmp_path, documents=rows, labels=labels)
        )
    )
    assert {key for key, row in predictions.items() if row.predicted} == {
        *range(0, 700, 7),
        2001,
    }
    assert (
        len(predictions) == len(rows)
        and predictions[1000].score == predictions[1001].score
    )


def test_duplicate_toxic_texts_do_not_mark_benign_words_as_toxic(spark, tmp_path):
    rng = random.Random(1)
    toxic_texts = [f"harmles {abusive(rng, 50)}"] * 200 + [
        abusive(rng, 50) for _ in range(30)
    ]
    rows = list(enumerate(toxic_texts + [prose(rng, 50) for _ in range(270)]))
    folder = write_tables(
        tmp_path,
        documents=rows * 2,
        labels=[(key, int(key < len(toxic_texts))) for key, _ in rows] * 2,
    )
    lexicon = train_classifier(
        *(queries.read_table(spark, folder, name) for name in ("documents", "labels"))
    ).lexicon
    benign_strength, slur_strength = lexicon.strengths(pa.array(["harmles", "jorqy"]))
    assert benign_strength == 0 and slur_strength > 0.7


@pytest.mark.parametrize(
    "rows", [[], [(1, "you idiot"), (1, "you idiot"), (None, None)]]
)
def test_scores_are_zero_without_labels(spark, tmp_path, rows):
    predictions = queries.toxicity_scores(
        spark, write_tables(tmp_path, documents=rows, labels=[])
    ).collect()
    assert [(row.score, row.predicted) for row in predictions] == [(0, 0)] * len(rows)


def test_labelled_null_texts_score_zero(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        documents=[(key, None) for key in range(9)],
        labels=[(key, 0) for key in range(9)],
    )
    assert {row.score for row in queries.toxicity_scores(spark, folder).collect()} == {
        0
    }
