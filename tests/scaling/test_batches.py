"""Tests for filtering static tables to a batch of accidents."""

from roadledger.plans.transactional import SomeAccidents
from roadledger.sources.inputs import ACCIDENT_LAYOUTS
from roadledger.sources.store import Store


def test_batch_above_broadcast_threshold_reads_only_matching_child_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    source = Store.temporary(session, "source")
    source.replace(
        ACCIDENT_LAYOUTS,
        session.range(-9000, 9000).selectExpr("id AS accident_id", "'Curva' AS layout"),
    )
    layouts_df = SomeAccidents(
        source, session.range(-9000, 9000, 3).toDF("accident_id")
    ).read(ACCIDENT_LAYOUTS)
    assert sorted(row.accident_id for row in layouts_df.collect()) == list(
        range(-9000, 9000, 3)
    )
