"""Create a Spark session and run independent jobs on it concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results, so the jobs also run on an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets adaptive query execution detect skewed blocks when there are thousands of shuffle partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A load compiles hundreds of small plans; cache the generated code for the next load or micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If omitted, ``master`` is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("roadledger").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def compilable_code(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the whole-stage codegen method size, so code for wide rows can still be JIT-compiled.

    This does not affect results. A limit already set on the session is left unchanged.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is not None:
        yield
        return
    spark.conf.set(METHOD_LIMIT_SETTING, HUGE_METHOD_LIMIT)
    try:
        yield
    finally:
        spark.conf.unset(METHOD_LIMIT_SETTING)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order.

    A load writes many tables of very different sizes. Submitting them together lets the small writes use cores that
    the large ones leave idle. Waits for all steps to finish before returning or raising.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
