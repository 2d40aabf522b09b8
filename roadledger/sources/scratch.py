"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roadledger.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writer option that skips the _SUCCESS marker, for output that is only read after the write has returned.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path, which is deleted when the enclosing ``scratch_scope``, if any, exits."""
    name = f"roadledger-{purpose}-{uuid.uuid4().hex}"
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(name)
    return f"{get_scratch_root(spark)}/{name}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, using the session ``spark`` if given.

    This truncates the lineage like ``DataFrame.checkpoint``. Unlike a checkpoint, the table has accurate size
    statistics for join planning and supports column pruning.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.options(**NO_SUCCESS_MARKER).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths allocated by ``new_scratch_path`` inside the block."""
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        folder = Folder(spark, get_scratch_root(spark))
        for name in tracked_paths:
            folder.remove(name)
