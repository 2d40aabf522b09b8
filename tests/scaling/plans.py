"""Helpers for inspecting shuffles and broadcasts in physical plans."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_exchange_columns(df: DataFrame, beside: str | None = None) -> set[str]:
    """Return the input columns of all shuffle and broadcast exchanges, or only of those containing ``beside``."""
    inputs = re.findall(
        r"\(\d+\) (?:Broadcast)?Exchange\nInput \[\d+\]: (.*)", get_query_plan(df)
    )
    exchanges = [set(re.findall(r"(\w+)#", columns)) for columns in inputs]
    exchanges = [
        columns for columns in exchanges if beside is None or beside in columns
    ]
    assert exchanges
    return set().union(*exchanges)


@contextmanager
def recorded_writes() -> Iterator[dict[str, DataFrame]]:
    """Capture the last DataFrame written to each store table in the block. Other paths use the key ``scratch``."""
    writes = {}
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        writes[path.split("/")[-2] if "/write=" in path else "scratch"] = writer._df
        original_parquet(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield writes
