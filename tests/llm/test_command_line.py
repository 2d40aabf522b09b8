"""Tests for running a query from the command line."""

from pathlib import Path

from roadledger.llm.__main__ import main
from tests.llm.corpus import write_tables


def test_query_writes_output_and_cleans_up_intermediate_tables(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    data_dir = write_tables(tmp_path, embeddings=[(0, [1.0]), (1, [0.5])])
    main(["nearest_by_inner_product", data_dir, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [
        (0, 1, 1, 1024 * 512)
    ]
    assert set(checkpoint_dir.iterdir()) == paths_before
