"""Tests for store commits, snapshots and locking."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JError

from roadledger.operators.merging import increment_totals, insert_if_absent, upsert
from roadledger.sources import lock
from roadledger.sources.exports import read_export, write_export
from roadledger.sources.folder import Folder
from roadledger.sources.lock import StoreBusyError
from roadledger.sources.scratch import materialize, scratch_scope, get_scratch_root
from roadledger.sources.store import Store
from roadledger.sources.table import Table
from tests.compare import assert_tables_equal

NUMBERS = Table("numbers", {"id": "bigint"}, key=("id",), rising="id")
OTHERS = Table("others", {"id": "bigint"})
BY_YEAR = Table("by_year", {"id": "bigint", "year": "int"}, partition_by="year")
TOTALS = Table("totals", {"id": "bigint", "total": "bigint"}, key=("id",))
CODES = Table(
    "codes",
    {"code_key": "bigint", "code": "string", "text": "string"},
    key=("code",),
    surrogate="code_key",
)


def read_row_set(store: Store, table: Table) -> set[tuple]:
    return set(map(tuple, store.read(table).collect()))


def test_multi_table_commit_is_atomic(spark, store):
    with pytest.raises(ZeroDivisionError), store.run():
        store.replace(NUMBERS, spark.range(3))
        store.replace(OTHERS, spark.range(1 // 0))
    assert not store.holds(NUMBERS)
    with store.run():
        store.replace(NUMBERS, spark.range(3))
        store.replace(OTHERS, spark.range(2))
        assert not store.reopened().holds(NUMBERS)
        store.commit()
    assert [store.reopened().read(table).count() for table in (NUMBERS, OTHERS)] == [
        3,
        2,
    ]


def test_reader_keeps_snapshot_and_superseded_files_are_retained(spark, store):
    store.replace(NUMBERS, spark.range(3))
    store.commit()
    reader = store.reopened()
    store.replace(NUMBERS, spark.range(10, 11))
    store.commit()
    assert read_row_set(reader, NUMBERS) == {(0,), (1,), (2,)}
    assert read_row_set(store, NUMBERS) == {(10,)}
    assert store.superseded() == reader.locations()["numbers"]


def test_lock_rejects_concurrent_runs(store):
    with store.run(), pytest.raises(StoreBusyError), store.reopened().run():
        pass
    with store.reopened().run():
        pass


def test_run_waits_for_lock_and_reads_latest_version(store):
    def get_version_after_lock(waiting_store: Store) -> int:
        with waiting_store.run(wait=timedelta(minutes=1)):
            return waiting_store.version

    with ThreadPoolExecutor() as pool, store.run():
        version_future = pool.submit(get_version_after_lock, store.reopened())
        store.commit()
    assert version_future.result() == 1


def test_stale_lock_expires_and_active_lock_is_renewed(store, tmp_path, monkeypatch):
    lock_dir = tmp_path / "store" / "_locks"
    lock_dir.mkdir(parents=True)
    (lock_dir / "0000000001.json").write_text("{}")

    def backdate_locks():
        for file in lock_dir.glob("*.json"):
            os.utime(file, (0, 0))

    backdate_locks()
    monkeypatch.setattr(lock, "RENEWAL_INTERVAL", timedelta(milliseconds=50))
    with store.run():
        backdate_locks()
        time.sleep(1)
        with pytest.raises(StoreBusyError), store.reopened().run():
            pass


@pytest.mark.parametrize(("failures", "lapses"), [(2, False), (1000, True)])
def test_failed_renewal_is_retried_and_expired_lease_prevents_commit(
    store, monkeypatch, failures, lapses
):
    remaining_failures = iter(range(failures))

    def flaky_touch(folder, name):
        if next(remaining_failures, None) is not None:
            raise Py4JError("unreachable")

    monkeypatch.setattr(Folder, "touch", flaky_touch)
    monkeypatch.setattr(lock, "RENEWAL_INTERVAL", timedelta(milliseconds=50))
    monkeypatch.setattr(lock, "DEFAULT_LEASE", timedelta(seconds=1))
    with store.run(), (
        pytest.raises(StoreBusyError, match="renewed") if lapses else nullcontext()
    ):
        time.sleep(1.3)
        store.commit()


def test_commit_fails_after_lock_takeover(spark, store):
    with store.run():
        successor = Store(spark, store.root, lease=timedelta(0))
        with successor.run():
            successor.commit()
        with store.reopened().run():
            pass
        with pytest.raises(StoreBusyError):
            store.commit()


def test_read_after_skips_files_from_earlier_appends(spark, store):
    first_append_df = store.append(NUMBERS, spark.range(1, 5))
    store.append(NUMBERS, spark.range(0))
    store.append(NUMBERS, spark.range(5, 8))
    incremental_df = store.read_after(NUMBERS, 5)
    assert sorted(row.id for row in incremental_df.collect()) == [6, 7]
    assert not set(incremental_df.inputFiles()) & set(first_append_df.inputFiles())
    assert store.highest(NUMBERS) == 7


def test_replace_partitions_clears_listed_partitions_without_new_rows(spark, store):
    store.replace(BY_YEAR, spark.range(3).selectExpr("id", "nullif(id, 0) AS year"))
    store.replace_partitions(BY_YEAR, BY_YEAR.of(spark, [{"id": 9}]), [None, 2])
    assert read_row_set(store, BY_YEAR) == {(9, None), (1, 1)}


def test_merge_rewrites_only_affected_files(spark, store):
    untouched_df = store.append(
        TOTALS,
        TOTALS.of(spark, [{"id": 1, "total": 1}, {"id": 2, "total": 1}]).coalesce(1),
    )
    affected_df = store.append(
        TOTALS,
        TOTALS.of(spark, [{"id": None, "total": 1}, {"id": 8, "total": 1}]).coalesce(1),
    )
    increment_totals(
        store,
        TOTALS,
        TOTALS.of(spark, [{"id": None, "total": 5}, {"id": 9, "total": 5}]),
    )
    assert read_row_set(store, TOTALS) == {(1, 1), (2, 1), (None, 6), (8, 1), (9, 5)}
    files = set(store.read(TOTALS).inputFiles())
    assert files >= set(untouched_df.inputFiles()) and files.isdisjoint(
        affected_df.inputFiles()
    )


def test_compaction_preserves_rows_and_skips_large_writes(spark, store, monkeypatch):
    monkeypatch.setattr("roadledger.sources.store.SMALL_WRITE_BYTES", 5000)
    large_df = store.append(NUMBERS, spark.range(1, 9000, 1, 1))
    for start in (9000, 9001, 9002):
        store.append(NUMBERS, spark.range(start, start + 1, 1, 1))
    snapshot = store.snapshot()
    store.compact(NUMBERS)
    assert_tables_equal(store.read(NUMBERS), snapshot.read(NUMBERS))
    assert [len(version.locations()["numbers"]) for version in (snapshot, store)] == [
        4,
        2,
    ]
    assert set(large_df.inputFiles()) < set(store.read(NUMBERS).inputFiles())
    assert store.read_after(NUMBERS, 9001).count() == 1


def test_inserts_and_upserts_preserve_surrogate_keys(spark, store):
    def make_codes(text: str, *codes: str):
        return CODES.of(spark, ({"code": code, "text": text} for code in codes)).drop(
            "code_key"
        )

    keys = {
        row.code: row.code_key
        for row in insert_if_absent(store, CODES, make_codes("old", "a", "b")).collect()
    }
    assert insert_if_absent(store, CODES, make_codes("new", "a")).isEmpty()
    changes_df = upsert(
        store, CODES, make_codes("new", "a", "b", "c"), update_when="code <> 'b'"
    )
    assert {(row.code, row.action) for row in changes_df.collect()} == {
        ("a", "updated"),
        ("c", "inserted"),
    }
    inserted_row = (store.highest(CODES), "c", "new")
    assert read_row_set(store, CODES) == {
        (keys["a"], "a", "new"),
        (keys["b"], "b", "old"),
        inserted_row,
    }
    assert store.highest(CODES) > max(keys.values())


def test_csv_export_round_trips(spark, store):
    export = Table("export", {"text": "string", "value": "double"})
    texts = ['say "a", b', " padded ", "back\\", "two\nlines", "#1 São", None]
    df = export.of(spark, ({"text": text, "value": 1 / 3} for text in texts))
    write_export(store, export, df.repartition(3))
    assert_tables_equal(read_export(store, export), df)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope(spark):
        [inner_file] = materialize(spark.range(2).coalesce(1)).inputFiles()
    assert not Path(inner_file.removeprefix("file://")).exists()
    assert outer_df.count() == 2
    assert inner_file.startswith(f"file://{spark.conf.get('spark.checkpoint.dir')}/")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
