"""K-means clustering of city risk profiles, and cluster summaries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from roadledger.domain import CITY_COLUMNS
from roadledger.functions.sql import commas, alias_columns
from roadledger.operators import kmeans
from roadledger.operators.silhouette import estimate_silhouettes
from roadledger.operators.vectors import standardize
from roadledger.plans.mining.profiles import FEATURES, RISK_FEATURES
from roadledger.plans.mining.tables import SILHOUETTES
from roadledger.sources.scratch import materialize


@dataclass(frozen=True)
class ClusterSettings:
    """A fixed ``k``, or None to select from ``candidates`` by silhouette score, and the initializations per k."""

    k: int | None = None
    candidates: Sequence[int] = range(2, 9)
    starts: int = 10
    seed: int = 42


@dataclass(frozen=True)
class ClusterSelection:
    """The candidate clusterings and the selected number of clusters ``k``.

    Attributes:
        trials: One row per city and candidate ``k``, with its ``cluster_id`` and ``distance``.
        scores: Each ``k``, its mean ``silhouette`` and whether it was ``chosen``. Empty if no selection was needed.
    """

    trials: DataFrame
    scores: DataFrame
    k: int

    @property
    def cities(self) -> DataFrame:
        """The cluster assignments for the selected ``k``, one row per city."""
        return self.trials.filter(f"k = {self.k}").drop("k")


def build_city_features(profiles: DataFrame) -> DataFrame:
    """Materialize the profiles for repeated reads and add a standardized ``features`` vector."""
    return standardize(materialize(profiles), FEATURES)


def cluster_cities(points: DataFrame, settings: ClusterSettings) -> ClusterSelection:
    """Cluster with the fixed k, or select the candidate with the highest silhouette score, breaking ties by lowest k.

    The score requires fewer clusters than distinct profiles. If no candidate qualifies, fall back to a single cluster.
    """
    spark = points.sparkSession
    if settings.k is not None:
        models = kmeans.fit(
            points, CITY_COLUMNS, [settings.k], settings.starts, settings.seed
        )
        return ClusterSelection(
            materialize(kmeans.label(points, models)),
            SILHOUETTES.empty(spark),
            max(models, default=0),
        )
    distinct_count = (
        points.select("features").distinct().limit(max(settings.candidates) + 1).count()
    )
    candidates = [k for k in settings.candidates if k < distinct_count]
    if not candidates:
        return cluster_cities(points, ClusterSettings(k=1, starts=1))
    trials = materialize(
        kmeans.label(
            points,
            kmeans.fit(
                points, CITY_COLUMNS, candidates, settings.starts, settings.seed
            ),
        )
    )
    cluster_scores = estimate_silhouettes(
        trials.withColumnRenamed("cluster_id", "segment"), CITY_COLUMNS, ["k"]
    )
    mean_scores = cluster_scores.groupBy("k").agg(
        *alias_columns(silhouette="round(sum(silhouette * members) / sum(members), 10)")
    )
    scores = dict(sorted(mean_scores.collect()))
    best_k = max(scores, key=scores.get)
    rows = (
        {"k": k, "silhouette": score, "chosen": k == best_k}
        for k, score in scores.items()
    )
    return ClusterSelection(trials, SILHOUETTES.of(spark, rows).coalesce(1), best_k)


def compute_segment_centres(points: DataFrame) -> DataFrame:
    """Return each segment's centroid (the mean of its cities' ``features``), keyed by ``centre``."""
    mean_exprs = commas(f"avg(features[{index}])" for index in range(len(FEATURES)))
    return (
        points.groupBy("segment")
        .agg(*alias_columns(features=f"array({mean_exprs})"))
        .withColumnRenamed("segment", "centre")
    )


def build_heatmap_table(cities: DataFrame) -> DataFrame:
    """Return the mean of each risk feature per segment, both raw and min-max ``scaled`` across segments."""
    means = cities.groupBy("segment").agg(
        *alias_columns(cities="count(*)", **{f: f"avg({f})" for f in RISK_FEATURES})
    )
    unpivoted = means.unpivot(
        ["segment", "cities"], list(RISK_FEATURES), "feature", "mean_value"
    )
    min_expr, max_expr = (
        f"{agg_func}(mean_value) OVER (PARTITION BY feature)"
        for agg_func in ("min", "max")
    )
    scaled_expr = (
        f"(mean_value - {min_expr}) / ({max_expr} - {min_expr} + 1e-9) AS scaled"
    )
    return unpivoted.selectExpr(
        "segment", "feature", "cities", "mean_value", scaled_expr
    )


def align_cluster_labels(earlier: DataFrame, later: DataFrame, k: int) -> DataFrame:
    """Return each city's ``earlier`` and ``later`` cluster, relabeling the later clusters to maximize agreement."""
    earlier = earlier.selectExpr(*CITY_COLUMNS, "cluster_id AS earlier")
    joined = materialize(
        earlier.join(
            later.selectExpr(*CITY_COLUMNS, "cluster_id AS later"),
            list(CITY_COLUMNS),
            "full",
        )
    )
    overlap_counts = {
        (earlier_id, later_id): count
        for earlier_id, later_id, count in joined.groupBy("earlier", "later")
        .count()
        .collect()
    }
    new_labels = commas(map(str, _find_best_label_mapping(overlap_counts, k)))
    relabeled = joined.selectExpr(
        *CITY_COLUMNS, "earlier", f"get(array({new_labels}), later) AS later"
    )
    return relabeled.selectExpr("*", "earlier <> later AS moved")


def _find_best_label_mapping(
    overlap_counts: Mapping[tuple[int, int], int], k: int
) -> tuple[int, ...]:
    """Return the later clusters' labels that maximize overlap, given city counts per (earlier, later) cluster pair."""

    @cache
    def solve_assignment(unused_labels: frozenset[int]) -> tuple[int, tuple[int, ...]]:
        """Return the maximum overlap and the corresponding assignment of ``unused_labels`` to the remaining clusters."""
        cluster, candidates = k - len(unused_labels), []
        for label in unused_labels:
            overlap, assignment = solve_assignment(unused_labels - {label})
            candidates.append(
                (
                    overlap + overlap_counts.get((label, cluster), 0),
                    (label, *assignment),
                )
            )
        return max(candidates, default=(0, ()))

    return solve_assignment(frozenset(range(k)))[1]
