"""Tests for the Spark configuration used to clean rows during streaming ingestion."""

from roadledger.session import METHOD_LIMIT_SETTING
from roadledger.sources.inputs import RAW_ACCIDENTS
from roadledger.sources.store import Store
from roadledger.streaming import batches, ingest


def test_stream_limits_codegen_method_size_for_jit_compilation(
    large, tmp_path, monkeypatch
):
    limits = set()
    original_append = Store.append
    input_path = str(tmp_path / "feed")

    def record_limit(store, table, df):
        limits.add(df.sparkSession.conf.get(METHOD_LIMIT_SETTING))
        return original_append(store, table, df)

    monkeypatch.setattr(Store, "append", record_limit)
    large.read(RAW_ACCIDENTS).write.parquet(input_path)
    stream_df = batches.read_parquet_stream(large.spark, input_path, RAW_ACCIDENTS)
    ingest.start_ingest(
        stream_df, large, Store.temporary(large.spark, "stream")
    ).awaitTermination()
    assert limits == {"8000"}
    assert large.spark.conf.get(METHOD_LIMIT_SETTING, None) is None
