"""Test ingestion from raw files into source tables. All file contents, including malformed lines, are synthetic."""

import gzip

import pytest

from roadledger.operators import numbering
from roadledger.plans.ingest import tables, yearly
from roadledger.plans.ingest.geography import (
    CITIES,
    PLACES,
    ROAD_POINTS,
    copy_geography,
    merge_places,
)
from roadledger.plans.ingest.screening import clean_rows, split_and_number
from roadledger.sources.csv_files import parse_lines, read_lines
from roadledger.sources.inputs import LABEL_FIXES, RAW_ACCIDENTS, ParquetFolder
from roadledger.sources.scratch import materialize
from roadledger.sources.store import Store
from tests.made_up import make_file_row, write_tables


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        f"{line_no};São".encode("latin-1") if line_no % 7 else b""
        for line_no in range(1, 2001)
    ]
    (tmp_path / "a b+c%20ã 2020.csv").write_bytes(b"\r\n".join(lines))
    (tmp_path / "notes.txt").write_text("not an input")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    rows = sorted(read_lines(session, str(tmp_path)).collect())
    assert rows == [
        ("a b+c%20ã 2020.csv", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    long_value = 'x";' * 50_000
    (tmp_path / "1.csv").write_bytes(
        b'a;extra;"b"\n1;2;"x;""y""\\"\n\n"";;\xe3;surplus\nshort\n"broken;1;2\n'
    )
    (tmp_path / "2.csv.gz").write_bytes(
        gzip.compress(b'b\n"' + long_value.replace('"', '""').encode() + b'"\n a""b \n')
    )
    rows = sorted(
        map(
            tuple,
            parse_lines(
                read_lines(spark, str(tmp_path), "*.csv*"), ["a", "b"]
            ).collect(),
        )
    )
    assert rows == [
        ("1.csv", 2, "1", 'x;"y"\\'),
        ("1.csv", 4, None, "ã"),
        ("1.csv", 5, "short", None),
        ("1.csv", 6, '"broken', "2"),
        ("2.csv.gz", 2, None, long_value),
        ("2.csv.gz", 3, None, ' a""b '),
    ]


def test_duplicate_header_name_uses_last_column(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a;b;a\n1;2;3\n4;5\n")
    assert [
        row.a
        for row in sorted(
            parse_lines(read_lines(spark, str(tmp_path)), ["a"]).collect()
        )
    ] == ["3", None]


def test_raises_when_folder_has_no_input_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no input file"):
        parse_lines(read_lines(spark, str(tmp_path)), ["a"])


def test_deduplication_shuffles_full_rows_once_without_join(
    unbroadcast, tmp_path, monkeypatch
):
    def capture_plan(partitioned_df):
        plans.append(partitioned_df._jdf.queryExecution().executedPlan().toString())
        return materialize(partitioned_df)

    plans, files = [], ("a_2020.csv", "b_2020.csv")
    monkeypatch.setattr(numbering, "materialize", capture_plan)
    rows = [
        make_file_row(name, line, str(line % 40))
        for line in reversed(range(100))
        for name in files
    ]
    source = ParquetFolder(unbroadcast, write_tables(tmp_path, raw_accidents=rows))
    accepted_df, rejected_df = split_and_number(
        source.read(RAW_ACCIDENTS), source.read(LABEL_FIXES), "number"
    )

    first_occurrences = [(name, line) for name in files for line in range(40)]
    assert {
        row.number: (row.file_name, row.line_no) for row in accepted_df.collect()
    } == dict(enumerate(first_occurrences, start=1))
    duplicates = [(name, line, line % 40) for name in files for line in range(40, 100)]
    assert (
        sorted(rejected_df.select("file_name", "line_no", "first_line_no").collect())
        == duplicates
    )
    [plan] = plans
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_failure_and_reload_leave_other_years_unchanged(
    spark, store, tmp_path, monkeypatch
):
    rows = [
        make_file_row(name, 2, "1", deaths="1", layout="Reta")
        for name in ("a_2020.csv", "a_2021.csv", "b_2021.csv")
    ]
    source = ParquetFolder(spark, write_tables(tmp_path / "before", raw_accidents=rows))
    original_replace_partitions = Store.replace_partitions

    def fail_on_2021_layouts(self, table, new_rows, years):
        if table is tables.ACCIDENT_LAYOUTS and 2021 in years:
            raise ConnectionError("stopped")
        original_replace_partitions(self, table, new_rows, years)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Store, "replace_partitions", fail_on_2021_layouts)
        yearly.load_years(source.read(RAW_ACCIDENTS), source, store)
    store = store.reopened()
    assert [row.file_year for row in store.read(tables.ACCIDENT_VICTIMS).collect()] == [
        2020
    ]
    files_2020 = set(store.read(tables.ACCIDENTS).inputFiles())

    assert yearly.load_years(source.read(RAW_ACCIDENTS), source, store) == [2021]
    assert yearly.load_years(source.read(RAW_ACCIDENTS), source, store) == []
    ids = sorted(row.accident_id for row in store.read(tables.ACCIDENTS).collect())
    assert len(set(ids)) == 3

    updated_source = ParquetFolder(
        spark,
        write_tables(
            tmp_path / "after", raw_accidents=[make_file_row("a_2021.csv", 2, "1")]
        ),
    )
    yearly.load_years(
        updated_source.read(RAW_ACCIDENTS), updated_source, store, [2021], reload=True
    )
    assert (
        sorted(row.accident_id for row in store.read(tables.ACCIDENTS).collect())
        == ids[:2]
    )
    assert [row.file_year for row in store.read(tables.ACCIDENT_LAYOUTS).collect()] == [
        2020
    ]
    assert files_2020 < set(store.read(tables.ACCIDENTS).inputFiles())


def test_merge_places_avoids_dangling_ids_and_is_idempotent(awkward, store):
    cleaned_df = clean_rows(awkward.read(RAW_ACCIDENTS))
    copy_geography(awkward, store)
    merged_df = merge_places(cleaned_df, store)
    assert merged_df.filter(
        "new_city AND city_id <= 500 OR new_point AND point_id <= 900"
    ).isEmpty()
    for table in (CITIES, ROAD_POINTS, PLACES):
        assert awkward.read(table).subtract(store.read(table)).isEmpty()
    locations_after_merge = store.locations()
    assert (
        merge_places(cleaned_df, store)
        .filter("new_city OR new_point OR new_place")
        .isEmpty()
    )
    assert store.locations() == locations_after_merge
