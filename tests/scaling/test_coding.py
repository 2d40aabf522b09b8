"""Tests for dictionary encoding of string columns."""

from roadledger.domain import LABEL_COLUMNS
from roadledger.operators.coding import MAX_DICTIONARY_SIZE, Codebook
from tests.scaling.plans import get_exchange_columns


def test_common_rare_and_edge_case_strings_round_trip(large):
    # These strings are synthetic test data.
    edge_cases = [
        None,
        "",
        " ",
        "it's",
        "a\\b",
        "${x}",
        "a\x1fb",
        "a\x00b",
        "Não\n",
        "x" * 5000,
    ]
    texts = [*edge_cases, *edge_cases, *map(str, range(200))]
    columns = [f"text_{n}" for n in range(10)]
    records = [
        (n, *(texts[(n + shift) % len(texts)] for shift in range(10)))
        for n in range(len(texts))
    ]
    df = large.spark.createDataFrame(records, ["id", *columns])
    path = f"{large.spark.conf.get('spark.checkpoint.dir')}/odd-texts"
    df.coalesce(1).write.parquet(path)
    df = large.spark.read.parquet(path)
    codebook = Codebook.of(df, columns)
    assert [len(codebook.common[column]) for column in columns] == [
        MAX_DICTIONARY_SIZE
    ] * 10
    assert sorted(map(tuple, codebook.decode(codebook.encode(df)).collect())) == records
    assert codebook.encode(df).select(
        *codebook.coded_columns
    ).distinct().count() == len({record[1:] for record in records})


def test_star_schema_load_does_not_shuffle_unencoded_labels(loaded):
    _, writes = loaded
    assert get_exchange_columns(writes["dim_class"]).isdisjoint(LABEL_COLUMNS)
    assert get_exchange_columns(writes["fact_accidents"]).isdisjoint(LABEL_COLUMNS)
