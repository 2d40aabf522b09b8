"""Tests for column pruning when listing foreign key violations."""

from roadledger.operators.constraints import declared_foreign_keys, list_orphans
from roadledger.sources.table import Table, columns_of_type
from tests.scaling.plans import get_query_plan

NODES = Table("nodes", {"id": "bigint"}, key=("id",))
EDGES = Table(
    "arcs",
    columns_of_type("bigint", ["id", "sound", "loose"]),
    ("id",),
    references={"sound": NODES, "loose": NODES},
)


def test_only_columns_with_orphans_are_rescanned(spark, store):
    store.replace(NODES, spark.range(3))
    store.replace(
        EDGES, spark.range(3).selectExpr("id", "id AS sound", "id + 1 AS loose")
    )
    orphans = list_orphans(store, declared_foreign_keys([EDGES]))
    assert "sound:bigint" not in get_query_plan(orphans)
    assert list(map(tuple, orphans.collect())) == [("arcs", "loose", 2, "3", 1)]
