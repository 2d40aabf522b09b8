"""Run a test module's queries concurrently, since query planning dominates the runtime on small tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]
Results = dict[tuple[Query, str], Future[pa.Table]]


def submit_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dirs: dict[str, str]
) -> Iterator[Results]:
    """Yield a dict of futures, one per ``(query, tables)`` pair in the selected tests that use this fixture."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_params = (
        item.callspec.params
        for item in module_items
        if request.fixturename in item.fixturenames
    )
    cases = dict.fromkeys(
        (params["query"], params["tables"]) for params in selected_params
    )

    def run_query(query: Query, dataset: str) -> pa.Table:
        return query(spark, data_dirs[dataset]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
