"""The mining job: profile the cities, cluster them, and mine association rules per cluster."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadledger.plans.mining.baskets import RuleSettings, top_rules
from roadledger.plans.mining.clusters import (
    ClusterSettings,
    build_city_features,
    cluster_cities,
)
from roadledger.plans.mining.profiles import ProfileSettings, city_profiles
from roadledger.plans.mining.publishing import publish
from roadledger.plans.warehouse.star import Period, Star
from roadledger.sources.scratch import materialize, scratch_scope
from roadledger.sources.store import Store


@dataclass(frozen=True)
class MiningSettings:
    """The year to mine (None for all years) and the settings for each step."""

    year: int | None = None
    profiles: ProfileSettings = ProfileSettings()
    clusters: ClusterSettings = ClusterSettings()
    rules: RuleSettings = RuleSettings()


@dataclass(frozen=True)
class MiningResults:
    """Unrounded profiles with their cluster as ``segment``, ranked rules per cluster, and silhouette scores per k."""

    cities: DataFrame
    rules: DataFrame
    scores: DataFrame

    def publish(self, store: Store, write_tables: bool = True) -> None:
        """Overwrite the previous run's exports and, if ``write_tables`` is true, its tables."""
        publish(store, self.cities, self.rules, self.scores, write_tables)


def mine(star: Star, settings: MiningSettings) -> MiningResults:
    """Run profiling, clustering and rule mining. Results are deterministic for the same facts and settings."""
    selection = cluster_cities(
        build_city_features(city_profiles(star, settings.year, settings.profiles)),
        settings.clusters,
    )
    cities = selection.cities.withColumnRenamed("cluster_id", "segment")
    rules = top_rules(star, cities, Period.of_year(settings.year), settings.rules)
    return MiningResults(cities, materialize(rules), selection.scores)


def run_mining(
    star: Star, store: Store, settings: MiningSettings, write_tables: bool = True
) -> None:
    """Run the mining job and publish the results. Only publishing takes the lock, so mining does not block loads."""
    with scratch_scope(store.spark):
        mine(star, settings).publish(store, write_tables)
