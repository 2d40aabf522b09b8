"""Read input streams and apply each micro-batch to a store exactly once.

These jobs accept arbitrarily late data, so a watermark could never evict state. They therefore use no streaming
state: everything they need is in the stored tables, and each batch reads and writes only the files relevant
to it.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadledger.operators.joins import build_range_predicate
from roadledger.plans.transactional import SomeAccidents
from roadledger.session import run_in_parallel
from roadledger.sources.folder import Folder
from roadledger.sources.scratch import materialize
from roadledger.sources.store import LOCK_WAIT_TIMEOUT, Store
from roadledger.sources.table import Table, TableSource

COMPACT_EVERY = 25

_LAST_BATCH_KEY = "last_batch_of_stream"


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream with the table's declared schema."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(table.ddl).options(**options).parquet(path)


def start(
    name: str,
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[Store, DataFrame], None],
    tables: Mapping[Table, Callable[[DataFrame], DataFrame] | None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start applying micro-batches of ``stream_df`` to the store, resuming from the checkpoint of stream ``name``.

    A batch's changes and its ID are committed atomically, so a batch replayed after a restart is skipped.
    The stream writes through its own store instance; call ``store.refresh()`` to see its commits.

    Args:
        tables: The tables that ``process_batch`` adds files to, each mapped to a function that merges its partial
            rows, or None if it has none. They are compacted every ``COMPACT_EVERY`` batches.
        interval: The trigger interval, such as ``5 minutes``. By default the query processes available data and stops.
    """
    target = store.reopened()
    checkpoint_dir = Folder(store.spark, f"{store.root}/_streams/{name}")
    if name in target.notes.get(_LAST_BATCH_KEY, {}) and not checkpoint_dir.names(
        "offsets"
    ):
        raise RuntimeError(
            f"{checkpoint_dir.uri} is gone, so the stream cannot tell which rows its tables already hold."
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with target.run(LOCK_WAIT_TIMEOUT):
            last_batch_ids = target.notes.setdefault(_LAST_BATCH_KEY, {})
            if batch_id <= last_batch_ids.get(name, -1):
                return
            process_batch(target, materialize(batch_df, target.spark))
            if (batch_id + 1) % COMPACT_EVERY == 0:
                run_in_parallel(
                    target.spark,
                    *(
                        partial(target.compact, table, merge_fn)
                        for table, merge_fn in tables.items()
                    ),
                )
            last_batch_ids[name] = batch_id
            target.commit()

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint_dir.uri)


def batch_to_source(accidents: DataFrame, source: TableSource) -> SomeAccidents:
    """Wrap a batch of accidents as a table source that reads their related rows from ``source``."""
    return SomeAccidents(
        source,
        accidents,
        f"accident_id {build_range_predicate(accidents, 'accident_id')}",
    )
