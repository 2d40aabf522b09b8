"""Test the mining job's settings, output tables and CSV exports."""

import csv

from roadledger.plans.mining import baskets, tables
from roadledger.plans.mining.baskets import RuleSettings
from roadledger.plans.mining.clusters import ClusterSettings
from roadledger.plans.mining.duckdb_sql import TRUE_PAIR_SUPPORTS
from roadledger.plans.mining.job import MiningSettings, mine, run_mining
from roadledger.plans.mining.profiles import ProfileSettings, city_profiles
from roadledger.plans.warehouse.star import SourceStar
from roadledger.sources.inputs import ParquetFolder
from tests.compare import run_sql


def test_run_always_overwrites_exports_and_optionally_tables(awkward, store, tmp_path):
    def read_segments(table):
        return {row.segment for row in store.read(table).collect()}

    def read_export_column(name, column):
        with (tmp_path / "store" / "exports" / f"{name}.csv").open(newline="") as file:
            return sorted(row[column] for row in csv.DictReader(file))

    star = SourceStar(awkward)
    run_mining(
        star,
        store,
        MiningSettings(
            clusters=ClusterSettings(k=3), rules=RuleSettings(max_items=3, top_n=4)
        ),
    )
    assert (
        read_segments(tables.CITY_SEGMENTS)
        == set(read_export_column("segment_profiles", "segment"))
        == {"0", "1", "2"}
    )
    assert sorted(
        row.rule_id for row in store.read(tables.SEGMENT_RULES).collect()
    ) == list(range(1, 13))
    assert read_export_column("silhouette_by_k", "k") == []
    cities = read_export_column("city_segments", "city")

    two_cluster_settings = MiningSettings(
        clusters=ClusterSettings(candidates=[2]), rules=RuleSettings(top_n=2)
    )
    run_mining(star, store, two_cluster_settings, write_tables=False)
    assert read_export_column("segment_rules", "segment") == ["0", "0", "1", "1"]
    assert read_export_column("city_segments", "city") == cities and set(
        read_export_column("city_segments", "segment")
    ) == {"0", "1"}
    assert (
        read_segments(tables.CITY_SEGMENTS)
        == read_segments(tables.SEGMENT_RULES)
        == {"0", "1", "2"}
    )
    assert read_export_column("silhouette_by_k", "k") == ["2"] and read_export_column(
        "silhouette_by_k", "chosen"
    ) == ["true"]
    assert len(list(tmp_path.rglob("*.csv"))) == 4


def test_falls_back_to_single_cluster_with_too_few_profiles(awkward):
    result = mine(
        SourceStar(awkward), MiningSettings(profiles=ProfileSettings(min_accidents=500))
    )
    assert [(row.city, row.segment) for row in result.cities.collect()] == [("Alta", 0)]
    assert result.scores.isEmpty() and result.rules.count() == 15


def test_share_metric_labels_are_configurable(awkward):
    settings = ProfileSettings(night_phases=(), rainy_weather=("Sol", "Chuva", "Névoa"))
    profiles = city_profiles(SourceStar(awkward), settings=settings).collect()
    assert profiles and all(
        row.night_share == 0 and row.rain_share > 0.7 for row in profiles
    )


def test_sampled_pair_supports_are_within_error_bound(spark, folders):
    pairs = run_sql(TRUE_PAIR_SUPPORTS, folders["given"]).to_pylist()
    exact_supports = {
        (pair["item_a"], pair["item_b"]): pair["support"] for pair in pairs
    }
    estimates_df = baskets.estimate_frequent_pairs(
        SourceStar(ParquetFolder(spark, folders["given"])), min_support=0.1, error=0.04
    )
    estimates = {(a, b): support for a, b, support in estimates_df.collect()}
    assert {
        pair for pair, support in exact_supports.items() if support >= 0.14
    } <= estimates.keys()
    assert (
        0
        < max(
            abs(support - exact_supports[pair]) for pair, support in estimates.items()
        )
        <= 0.04
    )
