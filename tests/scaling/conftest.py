"""Source and warehouse fixtures with automatic broadcast joins disabled, so every table is planned as large."""

import pytest
from pyspark.sql import DataFrame

from roadledger.plans.warehouse import corporate, mart
from roadledger.plans.warehouse.extract import extract_incremental
from roadledger.sources.inputs import ParquetFolder
from roadledger.sources.store import Store
from tests.scaling.plans import recorded_writes


@pytest.fixture(scope="package")
def large(spark, folders) -> ParquetFolder:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return ParquetFolder(session, folders["awkward"])


@pytest.fixture(scope="package")
def loaded(large) -> tuple[Store, dict[str, DataFrame]]:
    """Load the warehouse and return its store along with the DataFrame written to each table."""
    store = Store.temporary(large.spark, "warehouse")
    with recorded_writes() as writes:
        corporate.integrate(store, extract_incremental(large), "database", 1)
        mart.load_star_increment(store)
    return store, writes
