"""Check clustering and approximate queries, which have no unique result, against their stated quality guarantees."""

from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from roadledger.plans.dashboard.duckdb_sql import CARDS_OF_GIVEN_CLUSTERS
from roadledger.plans.dashboard.queries import (
    cluster_cards_after_mining,
    cluster_risk_card,
)
from roadledger.plans.dictionary.queries import record_load_lineage
from roadledger.plans.mining import duckdb_sql as mining_sql
from roadledger.plans.mining import queries as mining
from roadledger.plans.mining.profiles import FEATURES
from roadledger.plans.quality import duckdb_sql as quality_sql
from roadledger.plans.quality import queries as quality
from roadledger.plans.warehouse.duckdb_sql import INITIAL_WAREHOUSE_LOAD
from roadledger.plans.warehouse.tables import ALL, STAR
from tests import brute_force
from tests.background import submit_selected_queries
from tests.compare import assert_tables_equal, run_sql

CITY = ["state", "city"]

pytestmark = pytest.mark.parametrize("tables", ["given", "awkward", "empty"])


def of(*queries):
    return pytest.mark.parametrize("query", queries)


@pytest.fixture(scope="module")
def results(request, spark, folders):
    yield from submit_selected_queries(request, spark, folders)


@pytest.fixture
def rows(results, query, tables) -> pa.Table:
    return results[query, tables].result()


@pytest.fixture
def sql(folders, tables):
    return lambda statement, **views: run_sql(statement, folders[tables], **views)


def profiles(sql, year=None):
    return sql(
        f"WITH {mining_sql.profiles(f'accident_year = {year}' if year else 'true')} FROM profiles"
    )


def sort_by_city(table):
    return table.to_pandas().sort_values(CITY, ignore_index=True)


def get_standardized_features(sql, year=None):
    features = sort_by_city(profiles(sql, year))[list(FEATURES)]
    return ((features - features.mean()) / features.std(ddof=0)).fillna(0).to_numpy()


def assert_good_clustering(points, labels, k):
    assert len(labels) == len(points)
    if len(points):
        labels = np.asarray(labels, dtype=int)
        assert set(labels) == set(range(k))
        assert brute_force.cost(points, labels) <= 1.1 * brute_force.cost(
            points, brute_force.fit_best_kmeans(points, k)
        )


def assert_near_optimal_k(points, labels):
    assert_good_clustering(points, labels, len(set(labels)))
    for k in range(2, min(9, len(points))):
        reference_score = brute_force.silhouette_scores(
            points, brute_force.fit_best_kmeans(points, k)
        ).mean()
        assert (
            brute_force.silhouette_scores(points, np.asarray(labels)).mean()
            >= reference_score - 0.05
        )


def get_cluster_association_rules(sql, cities, year=None):
    year_filter = f"WHERE accident_year = {year}" if year else ""
    baskets_sql = f"SELECT cluster_id AS segment, baskets.* FROM baskets JOIN clustered USING (state, city) {year_filter}"
    columns = "segment AS cluster_id, total AS accidents, antecedent, consequent, support, confidence, lift"
    return sql(
        f"WITH {mining_sql.pair_rule_ctes(baskets_sql)} SELECT {columns} FROM top_rules",
        clustered=cities,
    )


@of(mining.cluster_cities_fixed_k)
def test_fixed_k_clustering_quality_and_centroid_distances(rows, sql):
    points = get_standardized_features(sql)
    cities = sort_by_city(rows)
    assert_good_clustering(points, cities.cluster_id, 4)
    if len(points):
        distances = brute_force.pairwise_distances(
            points, brute_force.cluster_means(points, cities.cluster_id.to_numpy())
        )
        assert cities.distance.to_numpy() == pytest.approx(
            distances.min(axis=1), abs=1e-9
        )


@of(mining.choose_k_by_silhouette)
def test_scores_each_k_and_selects_highest_silhouette(rows, sql):
    points = get_standardized_features(sql)
    trials = sort_by_city(rows)
    assert set(trials.k) == set(range(2, min(9, len(points))))
    for k, trial in trials.groupby("k"):
        assert_good_clustering(points, trial.cluster_id, k)
        [score] = set(trial.silhouette)
        assert score == pytest.approx(
            brute_force.silhouette_scores(points, trial.cluster_id.to_numpy()).mean()
        )
        assert set(trial.chosen) == {score == trials.silhouette.max()}


@of(mining.kmeans_from_given_centres)
def test_kmeans_seeded_with_top_accident_cities_matches_reference(rows, sql):
    points = get_standardized_features(sql)
    cities = sort_by_city(rows)
    assert len(cities) == len(points)
    if len(points):
        seed_indices = (
            sort_by_city(profiles(sql))
            .sort_values("accidents", ascending=False, kind="stable")
            .index[:4]
        )
        labels, centroids = brute_force.run_lloyd(points, points[seed_indices], 20)
        assert list(cities.cluster_id) == list(labels)
        assert cities.distance.to_numpy() == pytest.approx(
            np.linalg.norm(points - centroids[labels], axis=1), abs=1e-9
        )


@of(mining.cluster_stability_across_years)
def test_cluster_label_alignment_maximizes_agreement_across_years(rows, sql):
    cities = sort_by_city(rows)
    for year in (2024, 2025):
        assert_good_clustering(
            get_standardized_features(sql, year), cities[f"cluster_{year}"].dropna(), 4
        )
    common_cities = cities.dropna(subset=["cluster_2024", "cluster_2025"])
    assert list(cities.moved.dropna()) == list(
        common_cities.cluster_2024 != common_cities.cluster_2025
    )
    labels_2025 = common_cities.cluster_2025.astype(int)
    match_counts = [
        (np.array(perm)[labels_2025] == common_cities.cluster_2024).sum()
        for perm in permutations(range(4))
    ]
    assert match_counts[0] == max(match_counts)


@of(mining.mine_clusters_and_rules)
def test_mines_clusters_and_rules_for_single_year(rows, sql):
    assert_tables_equal(rows, profiles(sql, 2024), free=["cluster_id", "rule_count"])
    cities = sort_by_city(rows)
    assert_near_optimal_k(get_standardized_features(sql, 2024), cities.cluster_id)
    rule_cluster_ids = get_cluster_association_rules(sql, rows, 2024)[
        "cluster_id"
    ].to_pylist()
    assert list(cities.rule_count) == [
        rule_cluster_ids.count(cluster_id) for cluster_id in cities.cluster_id
    ]


@of(mining.mine_all_years)
def test_mines_clusters_and_rules_for_all_years(rows, sql):
    cities, rules = (
        sql(f"FROM result WHERE row_kind = '{kind}'", result=rows)
        for kind in ("city", "rule")
    )
    assert_tables_equal(
        cities.select([*CITY, "accidents"]), profiles(sql).select([*CITY, "accidents"])
    )
    assert_near_optimal_k(
        get_standardized_features(sql), sort_by_city(cities).cluster_id
    )
    assert_tables_equal(
        rules, get_cluster_association_rules(sql, cities), free=["row_kind", *CITY]
    )


@of(cluster_risk_card)
def test_clusters_are_ranked_by_lethality(rows, tables):
    lethality = rows.to_pandas().query("metric == 'lethality'").sort_values("rank_no")
    assert rows.num_rows == 7 * len(lethality) and (len(lethality) >= 2) == (
        tables != "empty"
    )
    assert list(lethality.rank_no) == list(range(1, len(lethality) + 1))
    assert lethality.pct.is_monotonic_decreasing


@of(cluster_cards_after_mining)
def test_cards_match_published_clusters(rows, sql):
    cities = sql(
        "SELECT state, city, cluster_id FROM result WHERE row_kind = 'city'",
        result=rows,
    )
    assert_near_optimal_k(
        get_standardized_features(sql, 2024), sort_by_city(cities).cluster_id
    )
    assert_tables_equal(rows, sql(CARDS_OF_GIVEN_CLUSTERS, clustered=cities))


@of(mining.approx_silhouette)
def test_approx_silhouette_is_exact_for_small_segments(rows, sql):
    assert_tables_equal(rows, sql(mining_sql.TRUE_SEGMENT_SILHOUETTES))


@of(mining.approx_frequent_pairs)
def test_approx_frequent_pairs_are_exact_for_small_inputs(rows, sql):
    support_sql = f"SELECT item_a, item_b, support AS support_estimate FROM ({mining_sql.TRUE_PAIR_SUPPORTS})"
    assert_tables_equal(rows, sql(f"{support_sql} WHERE support >= 0.05"))


@pytest.mark.parametrize(
    ("query", "truth"),
    [
        pytest.param(
            quality.approx_column_cardinality,
            quality_sql.TRUE_COLUMN_CARDINALITY,
            id="columns",
        ),
        pytest.param(
            quality.approx_dimension_growth,
            quality_sql.TRUE_DIMENSION_GROWTH,
            id="dimensions",
        ),
    ],
)
def test_distinct_counts_are_within_five_percent(rows, sql, truth):
    exact_cols = [name for name in rows.column_names if not name.endswith("_estimate")]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols])
        for table in (rows, sql(truth))
    )
    assert_tables_equal(actual.select(exact_cols), expected.select(exact_cols))
    for name in set(rows.column_names) - set(exact_cols):
        assert actual[name].to_pylist() == pytest.approx(
            expected[name].to_pylist(), rel=0.05
        )


@of(record_load_lineage)
def test_load_records_direct_lineage_for_every_column(rows, sql):
    edges = rows.to_pandas()
    declared_cols = {(table.name, column) for table in ALL for column in table.columns}
    assert (
        set(zip(edges.target_table, edges.target_field, strict=True)) == declared_cols
    )
    in_star_schema = edges.target_table.isin([table.name for table in STAR])
    assert edges.origin[in_star_schema].str.startswith("DW: ").all()
    assert edges.origin.notna().all()
    assert not edges.origin[~in_star_schema].str.match("DW: (dim|fact)_").any()
    [place_edge] = edges.query(
        "target_table == 'fact_accidents' and target_field == 'place_key'"
    ).itertuples()
    states = sql(INITIAL_WAREHOUSE_LOAD)["state"]
    assert (place_edge.origin, place_edge.role) == ("DW: occurrences.place_key", "FK")
    assert (place_edge.stored_rows, place_edge.filled_rows) == (
        len(states),
        len(states) - states.null_count,
    )
    source_id_edges = edges.query(
        "target_table == 'occurrences' and target_field == 'source_id'"
    )
    assert set(source_id_edges.origin) == {
        "Transacional: accidents.accident_id",
        "DW: staged_accidents.accident_id",
    }
