"""Entry points that run the mining job, or its individual steps, on a directory of source tables.

Steps that accept an arbitrary segmentation use states as the segments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.domain import CITY_COLUMNS
from roadledger.operators import distances, kmeans, silhouette
from roadledger.operators.frames import union_all
from roadledger.operators.joins import lookup_join
from roadledger.plans.mining import baskets, clusters, profiles, tables
from roadledger.plans.mining.baskets import RuleSettings, segment_by_state
from roadledger.plans.mining.clusters import ClusterSettings
from roadledger.plans.mining.job import MiningSettings, mine
from roadledger.plans.mining.profiles import FEATURES, ProfileSettings
from roadledger.plans.mining.publishing import publish
from roadledger.plans.warehouse.star import Period, SourceStar
from roadledger.session import run_in_parallel
from roadledger.sources.exports import read_export, write_export
from roadledger.sources.inputs import ParquetFolder
from roadledger.sources.scratch import materialize
from roadledger.sources.store import Store

_RULE = ("antecedent", "consequent")
_MEASURES = ("support", "confidence", "lift")


def mine_clusters_and_rules(
    spark: SparkSession,
    data_dir: str,
    settings: MiningSettings = MiningSettings(year=2024),
) -> DataFrame:
    """Mine one year, publish the results, and return each city's profile, cluster and the cluster's rule count."""
    results = mine(_read_star(spark, data_dir), settings)
    store = Store.temporary(spark, "mining")
    results.publish(store)
    rule_counts = (
        store.read(tables.SEGMENT_RULES)
        .selectExpr("int(segment) AS segment")
        .groupBy("segment")
        .count()
    )
    cities = lookup_join(results.cities, rule_counts, "segment", spread_by="city")
    return cities.selectExpr(
        *CITY_COLUMNS,
        "segment AS cluster_id",
        "accidents",
        *FEATURES,
        "int(nvl(count, 0)) AS rule_count",
    )


def mine_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the full history, publish the results, and return the union of clustered cities and per-cluster rules."""
    results = mine(_read_star(spark, data_dir), MiningSettings())
    results.publish(Store.temporary(spark, "mining"))
    cities = results.cities.selectExpr(
        "'city' AS row_kind", "segment", *CITY_COLUMNS, "accidents"
    )
    rules = results.rules.selectExpr(
        "'rule' AS row_kind",
        "segment",
        "segment_baskets AS accidents",
        *_RULE,
        *_MEASURES,
    )
    return union_all([cities, rules]).withColumnRenamed("segment", "cluster_id")


def publish_mining_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-state profiles and rules twice to the same store, then read back the rule table."""
    return _publish_state_segments(spark, data_dir, times=2).read(tables.SEGMENT_RULES)


def published_city_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-state profiles and rules, then read back the city table with its fixed-precision decimals."""
    return _publish_state_segments(spark, data_dir).read(tables.CITY_SEGMENTS)


def exported_rules_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-state profiles and rules twice, then read back the unrounded CSV export of the rules."""
    return read_export(
        _publish_state_segments(spark, data_dir, times=2), tables.RULE_EXPORT
    )


def mining_input_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accidents and cities available for mining per year, and how many meet the minimum volume."""
    return profiles.build_input_report(_read_star(spark, data_dir))


def city_risk_profile(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    settings: ProfileSettings = ProfileSettings(),
) -> DataFrame:
    """Compute the nine risk features for each city that meets the minimum accident count."""
    return profiles.city_profiles(_read_star(spark, data_dir), year, settings)


def standardize_city_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the nine features to z-scores so that no single feature dominates the distance metric."""
    z_score_exprs = (
        f"features[{index}] AS {feature}" for index, feature in enumerate(FEATURES)
    )
    return _load_city_features(spark, data_dir).selectExpr(
        *CITY_COLUMNS, *z_score_exprs
    )


def cluster_cities_fixed_k(
    spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42
) -> DataFrame:
    """Assign cities to ``k`` clusters (best of ten initializations), with each city's distance to its centroid."""
    clustering = clusters.cluster_cities(
        _load_city_features(spark, data_dir), ClusterSettings(k=k, seed=seed)
    )
    return clustering.cities.select(*CITY_COLUMNS, "cluster_id", "distance")


def choose_k_by_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster assignments and silhouette scores for k from 2 to 8, and export the scores."""
    clustering = clusters.cluster_cities(
        _load_city_features(spark, data_dir), ClusterSettings()
    )
    write_export(
        Store.temporary(spark, "mining"), tables.SILHOUETTES, clustering.scores
    )
    return lookup_join(
        clustering.trials.select("k", *CITY_COLUMNS, "cluster_id"),
        clustering.scores,
        "k",
        "inner",
        spread_by="city",
    )


def kmeans_from_given_centres(
    spark: SparkSession, data_dir: str, k: int = 4, max_iterations: int = 20
) -> DataFrame:
    """Run deterministic k-means, initializing the centroids from the ``k`` cities with the most accidents."""
    city_features = _load_city_features(spark, data_dir)
    initial_centroids = [
        city.features
        for city in city_features.orderBy(F.desc("accidents"), *CITY_COLUMNS)
        .limit(k)
        .collect()
    ]
    models = (
        {k: kmeans.refine_centres(city_features, initial_centroids, max_iterations)}
        if initial_centroids
        else {}
    )
    return kmeans.label(city_features.select(*CITY_COLUMNS, "features"), models).select(
        *CITY_COLUMNS, "cluster_id", "distance"
    )


def assign_nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the state whose risk feature centroid is nearest to each city."""
    city_features = segment_by_state(_load_city_features(spark, data_dir))
    nearest = distances.find_nearest_centre(
        city_features, clusters.compute_segment_centres(city_features), CITY_COLUMNS
    )
    return nearest.withColumnRenamed("centre", "nearest_state")


def silhouette_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's exact Euclidean silhouette score, treating states as clusters."""
    scores = silhouette.compute_silhouettes(
        segment_by_state(_load_city_features(spark, data_dir)), CITY_COLUMNS
    )
    return scores.select(*CITY_COLUMNS, "own_distance", "other_distance", "silhouette")


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's mean silhouette score in time linear in the number of cities."""
    estimates = silhouette.estimate_silhouettes(
        segment_by_state(_load_city_features(spark, data_dir)), CITY_COLUMNS
    )
    return estimates.selectExpr(
        "segment", "members AS cities", "silhouette AS silhouette_estimate"
    )


def segment_heat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's mean risk features, both raw and min-max scaled across states."""
    return clusters.build_heatmap_table(
        segment_by_state(profiles.city_profiles(_read_star(spark, data_dir)))
    )


def cluster_stability_across_years(
    spark: SparkSession,
    data_dir: str,
    earlier: int = 2024,
    later: int = 2025,
    k: int = 4,
) -> DataFrame:
    """Cluster two years independently and align the cluster labels to show which cities change risk group."""

    def cluster_year(year: int) -> DataFrame:
        return clusters.cluster_cities(
            _load_city_features(spark, data_dir, year), ClusterSettings(k=k)
        ).cities

    aligned = clusters.align_cluster_labels(
        *run_in_parallel(
            spark, lambda: cluster_year(earlier), lambda: cluster_year(later)
        ),
        k,
    )
    return aligned.withColumnsRenamed(
        {"earlier": f"cluster_{earlier}", "later": f"cluster_{later}"}
    )


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted basket of informative labels and layouts for each accident in a profiled city."""
    return _build_state_baskets(spark, data_dir).selectExpr(
        "accident_id", *CITY_COLUMNS, "sort_array(basket) AS basket"
    )


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    settings: RuleSettings = RuleSettings(max_items=None),
) -> DataFrame:
    """Mine frequent itemsets of labels and layouts per state, with no size limit by default."""
    return baskets.mine_segment_itemsets(
        _build_state_baskets(spark, data_dir), settings
    ).selectExpr(
        "segment",
        "array_join(items, ', ') AS itemset",
        "size(items) AS item_count",
        "baskets",
        "baskets / segment_baskets AS support",
    )


def association_rules_three_items(
    spark: SparkSession,
    data_dir: str,
    settings: RuleSettings = RuleSettings(max_items=3),
) -> DataFrame:
    """Mine association rules of up to three items per state, including two-item antecedents and consequents."""
    return baskets.mine_segment_rules(
        _build_state_baskets(spark, data_dir), settings
    ).select("segment", *_RULE, *_MEASURES)


def top_rules_per_segment(
    spark: SparkSession, data_dir: str, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the top 15 one-to-one rules per state, keeping one direction of each item pair."""
    star = _read_star(spark, data_dir)
    rules = baskets.top_rules(star, _build_state_segments(star), Period(), settings)
    return rules.select("segment", *_RULE, "rank_no", "segment_baskets", *_MEASURES)


def rules_segment_versus_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's top rules with the global rules to show which ones unsegmented mining would miss."""
    star = _read_star(spark, data_dir)
    return baskets.compare_with_global_rules(
        star, _build_state_segments(star), Period(), RuleSettings()
    )


def rule_stability_across_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of years in which each one-to-one rule holds and the variation in its lift."""
    return baskets.compute_yearly_stability(_read_star(spark, data_dir), RuleSettings())


def approx_frequent_pairs(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Estimate the frequent item pairs across the full history as a low-cost preview."""
    return baskets.estimate_frequent_pairs(_read_star(spark, data_dir), seed=seed)


def _read_star(spark: SparkSession, data_dir: str) -> SourceStar:
    return SourceStar(ParquetFolder(spark, data_dir))


def _load_city_features(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    return clusters.build_city_features(city_risk_profile(spark, data_dir, year))


def _build_state_segments(star: SourceStar) -> DataFrame:
    return materialize(segment_by_state(profiles.eligible_cities(star, Period())))


def _build_state_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    star = _read_star(spark, data_dir)
    return baskets.segment_baskets(star, _build_state_segments(star), Period())


def _publish_state_segments(
    spark: SparkSession, data_dir: str, times: int = 1
) -> Store:
    star = _read_star(spark, data_dir)
    store = Store.temporary(spark, "mining")
    cities = materialize(segment_by_state(profiles.city_profiles(star)))
    rules = materialize(baskets.top_rules(star, cities, Period(), RuleSettings()))
    for _ in range(times):
        publish(store, cities, rules)
    return store
