"""End-to-end tests for the corpus pipeline, with synthetic cases injected for each stage."""

import random
from collections import Counter

import corpus_pipeline
from roadledger.llm.queries import read_table
from roadledger.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, prose, write_tables
from tests.llm.test_packing import check_packing
from tests.llm.test_toxicity import abusive


def test_each_stage_changes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {key: f"{prose(rng, 40)}\n{prose(rng, 30)}" for key in range(200)}
    toxic = {key: abusive(rng, 70) for key in range(200, 250)}
    unique_line = prose(rng, 50)
    pii_prefix = prose(rng, 50)
    injected = {
        300: clean[0],
        301: f"{unique_line}\n{clean[1].splitlines()[0]} again",
        302: clean[2].upper().replace("\n", " "),
        303: f"{pii_prefix} ann@example.org",
        304: None,
        305: "",
    }
    labels = [(key, int(key in toxic)) for key in range(240)]
    data_dir = write_tables(
        tmp_path, documents=(clean | toxic | injected).items(), labels=labels
    )
    after_line_dedup = {301: unique_line, 303: injected[303], 304: None}
    expected = [
        clean | injected,
        clean | after_line_dedup | {302: injected[302], 305: ""},
        clean | after_line_dedup,
        clean | after_line_dedup | {303: f"{pii_prefix} <EMAIL>"},
    ]

    docs_df = read_table(spark, data_dir, "documents").selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    input_dtypes = docs_df.dtypes
    for (name, stage), expected_texts in zip(corpus_pipeline.STAGES, expected):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows = index_by_id(docs_df)
        assert {key: row.text for key, row in rows.items()} == expected_texts, name
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
        ), name
    check_packing(
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect(), expected[-1]
    )


def test_pipeline_retains_most_of_sample_corpus(spark, folders, given_texts):
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, folders["given"])
        .select("doc_id")
        .collect()
    }
    assert 0.7 * len(given_texts) < len(retained_ids) < 0.9 * len(given_texts)
    assert len({given_texts[doc_id] for doc_id in retained_ids}) == len(retained_ids)


def test_handles_null_ids_duplicate_rows_and_edge_case_texts(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "without an id"),
        *[(50, "said twice")] * 2,
    ]
    chunks_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=rows, labels=[(None, None), (5, 0)])
    )
    non_blank_ids = [key for key, text in rows if (text or "").strip()]
    assert Counter(
        row.doc_id for row in chunks_df.filter("start = 0").collect()
    ) == Counter([0, *non_blank_ids])


def test_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, documents=[], labels=[])
        ).collect()
        == []
    )
