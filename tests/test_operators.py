"""Test joins, row numbering, constraints and graph traversal on skewed data and edge cases."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from roadledger.operators import reachability
from roadledger.operators.constraints import (
    IntegrityError,
    declared_foreign_keys,
    validate_constraints,
)
from roadledger.operators.joins import lookup_join, chain_lookup_joins
from roadledger.operators.numbering import surrogate_key_expr, add_row_numbers
from roadledger.sources.scratch import materialize
from roadledger.sources.table import Table
from tests.compare import assert_tables_equal

EDGES = Table("arcs", {"node": "bigint", "next": "bigint"})


def skewed_rows(session):
    """Return a DataFrame where a third of the rows share one hot key and a sixth have a null key."""
    return session.range(60_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(unbroadcast, how):
    df = skewed_rows(unbroadcast)
    lookup_df = unbroadcast.range(30_000).selectExpr("id AS key", "-id AS value")
    assert_tables_equal(
        lookup_join(df, lookup_df, "key", how, spread_by="id"),
        df.join(lookup_df, "key", how),
    )


def test_salted_lookup_distributes_hot_and_null_keys_evenly(unbroadcast):
    joined_df = lookup_join(
        skewed_rows(unbroadcast),
        unbroadcast.range(30_000).toDF("key"),
        "key",
        spread_by="id",
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes) < 1.5 * sum(partition_sizes) / 8
    )


def test_chained_lookups_do_not_execute_joins_when_sampling(unbroadcast):
    # Any job that joins this table fails.
    failing_df = unbroadcast.range(30_000).selectExpr(
        "IF(id >= 0, raise_error('joined'), id) AS key"
    )
    steps = ((failing_df, "key", "inner"), (unbroadcast.range(30_000), "id", "inner"))
    assert chain_lookup_joins(
        skewed_rows(unbroadcast), *steps, spread_by="id"
    ).columns == ["id", "key"]


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_input_prefilters_large_lookup_with_semi_join(spark, capsys, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    df = session.range(-3, 9).selectExpr("id", "nullif(id DIV 2, 3) AS key")
    lookup_df = session.range(30_000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(df, lookup_df, "key", how, spread_by="id")
    joined_df.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
    assert_tables_equal(joined_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("splits", [1, 7])
def test_row_numbers_are_consecutive_for_any_partitioning(unbroadcast, splits):
    df = unbroadcast.range(5000).selectExpr(
        "IF(id < 3000, 'hot', 'rest') AS file", "id * id AS line", "id"
    )
    numbered_df = add_row_numbers(df.repartition(splits), ["file", "line"], "number")
    assert (
        numbered_df.count() == 5000 and numbered_df.filter("number <> id + 1").isEmpty()
    )


def test_row_numbers_restart_for_each_series(unbroadcast):
    numbered_df = add_row_numbers(
        unbroadcast.range(999), ["id"], "number", series="id % 3"
    )
    assert (
        numbered_df.count() == 999
        and numbered_df.filter("number <> id DIV 3 + 1").isEmpty()
    )


def test_surrogate_keys_are_unique_after_task_retries(unbroadcast, store):
    @F.udf("long")
    def fail_on_first_attempt(value):
        if value > 500 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        return value

    table = Table("keyed", {"key": "bigint", "id": "bigint"}, surrogate="key")
    df = (
        unbroadcast.range(1000)
        .repartition(4, "id")
        .select(fail_on_first_attempt("id").alias("id"))
    )
    written_rows = store.append(
        table, df.selectExpr("id", f"{surrogate_key_expr(40)} AS key")
    ).collect()
    assert sorted(row.id for row in written_rows) == list(range(1000))
    assert (
        len({row.key for row in written_rows}) == 1000
        and min(row.key for row in written_rows) > 40
    )


def test_validation_reports_all_constraint_violations(spark, store):
    parents = Table("parents", {"id": "bigint"}, key=("id",))
    children = Table(
        "children",
        {"id": "bigint", "parent": "bigint"},
        key=("id",),
        references={"parent": parents},
    )
    store.replace(parents, spark.range(3))
    store.replace(children, spark.range(4).selectExpr("id", "nullif(id, 3) AS parent"))
    validate_constraints(store, [parents, children], declared_foreign_keys([children]))
    store.append(children, spark.range(2).selectExpr("id", "9 AS parent"))
    with pytest.raises(
        IntegrityError,
        match=r"children\(id\): 2 repeated keys; children\(parent\): 2 rows without",
    ):
        validate_constraints(
            store, [parents, children], declared_foreign_keys([children])
        )


def breadth_first_search(starts, edges):
    visited, frontier, hops = {}, set(starts), 1
    while frontier:
        visited |= dict.fromkeys(frontier, hops)
        frontier = {
            (root, dst) for root, node in frontier for src, dst in edges if src == node
        } - visited.keys()
        hops += 1
    return {(*pair, hops) for pair, hops in visited.items()}


@pytest.mark.parametrize("session_name", ["spark", "unbroadcast"])
def test_reachability_finds_shortest_paths_with_cycles_hubs_and_long_chains(
    request, monkeypatch, session_name
):
    monkeypatch.setattr(reachability, "LONG_PATH", 2)
    monkeypatch.setattr(reachability, "MOST_PIECES", 3)
    session = request.getfixturevalue(session_name)
    rng = random.Random(3)
    edges = [(rng.choice([0, rng.randrange(40)]), rng.randrange(40)) for _ in range(90)]
    edges += [
        (5, 5),
        (5, 100),
        (5, 100),
        *((node, node + 1) for node in range(100, 200)),
        (150, 170),
        (200, 120),
    ]
    starts = [(-1, 5), (-2, 0), (-2, 39), (-3, 110), (-4, 999)]
    dfs = [
        EDGES.of(session, ({"node": a, "next": b} for a, b in pairs))
        for pairs in (starts, edges)
    ]
    reachable = reachability.find_reachable_nodes(
        dfs[0].toDF("root", "node"), dfs[1]
    ).collect()
    assert sorted(map(tuple, reachable)) == sorted(breadth_first_search(starts, edges))


def test_hub_edge_traversal_is_balanced_across_partitions(unbroadcast):
    edges_df = materialize(
        unbroadcast.range(110_000).selectExpr(
            "IF(id < 100000, 0, id) AS node", "id + 1 AS next"
        )
    )
    frontier_df = unbroadcast.range(60).selectExpr(
        "id AS root", "IF(id < 50, 0, id + 100000) AS node"
    )
    expanded_df = reachability.PartitionedEdges(edges_df).follow(
        frontier_df, spread_by="root"
    )
    partition_sizes = [
        size
        for _, size in expanded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 50 * 100_000 + 10
        and max(partition_sizes) < 1.5 * sum(partition_sizes) / 8
    )
