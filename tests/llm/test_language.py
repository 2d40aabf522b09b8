"""Tests for language identification, evaluated on held-out documents."""

import random
import zlib

from roadledger.llm import queries
from roadledger.llm.language import get_language_family, train_identifier
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, prose, write_tables

# Synthetic syllables. Languages in the same family share most of them.
SYLLABLES = {
    "es": "la que de co ma te ción ll",
    "pt": "la que de co ma te ção lh",
    "it": "la che di co ma te zione gl",
    "da": "en det og ik for til øj",
    "sv": "en det och ik för till öj",
    "ru": "на по ст ов ен ый",
    "xx": "ka zu wi xo ju",
}


def generate_documents() -> list[tuple]:
    rng = random.Random(0)
    languages = list(SYLLABLES) * 60
    return [
        (doc_id, prose(rng, 40, SYLLABLES[language]), language)
        for doc_id, language in enumerate(languages)
    ]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy_on_sample_corpus(spark, folders, given_documents):
    predictions = index_by_id(queries.document_languages(spark, folders["given"]))
    assert {doc_id: row.held_out for doc_id, row in predictions.items()} == {
        key: is_held_out(key) for key in given_documents
    }
    is_correct = [
        row.lang_pred == given_documents[doc_id]["lang"]
        for doc_id, row in predictions.items()
        if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_distinguishes_languages_within_a_family(spark, tmp_path):
    docs_df = queries.read_table(
        spark, write_tables(tmp_path, documents=generate_documents()), "documents"
    )
    identifier = train_identifier(docs_df.filter("doc_id < 280"), max_documents=210)
    assert {
        family: len(classifier.pairs)
        for family, classifier in identifier.within.items()
    } == {
        "romance": 3,
        "germanic": 1,
        "slavic": 0,
        "xx": 0,
    }
    assert (
        docs_df.filter("doc_id >= 280")
        .filter(identifier.identify("text").lang_pred != docs_df.lang)
        .isEmpty()
    )
    assert get_language_family("pt-BR") == "romance"


def test_held_out_labels_do_not_leak_and_edge_cases_get_predictions(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (key, text, "leak" if is_held_out(key) else language)
        for key, text, language in generate_documents()
    ]
    rows += [(1000 + index, text, None) for index, text in enumerate(EDGE_CASE_TEXTS)]
    rows.append(
        (
            2000,
            f"{prose(rng, 3000, SYLLABLES['es'])} {prose(rng, 200_000, SYLLABLES['sv'])}",
            None,
        )
    )
    predictions = index_by_id(
        queries.document_languages(spark, write_tables(tmp_path, documents=rows))
    )
    assert all(
        predictions[key].lang_pred == language
        for key, _, language in generate_documents()
    )
    assert predictions[2000].lang_pred == "sv"
    for index, text in enumerate(EDGE_CASE_TEXTS):
        assert (predictions[1000 + index].lang_pred == "und") == (
            not any(map(str.isalpha, text or ""))
        )


def test_predicts_undetermined_without_usable_training_data(spark, tmp_path):
    assert (
        queries.document_languages(
            spark, write_tables(tmp_path, documents=[])
        ).collect()
        == []
    )
    rows = [
        (1, "words", None),
        (1, "words", None),
        (None, "more", "en"),
        (3, "123", "en"),
    ]
    predictions = queries.document_languages(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("und", 0)] * 4
