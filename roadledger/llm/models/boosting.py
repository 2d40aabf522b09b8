"""Gradient-boosted trees for binary classification, with probabilities calibrated by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_BINS = 64
NUM_FOLDS = 3


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for model size and regularisation.

    Attributes:
        feature_share: Fraction of features sampled per tree, so the model does not rely on a single feature.
        ridge: L2 regularisation term added to each leaf's Hessian, which shrinks leaves with few rows.
        monotone: Whether the probability of class 1 is constrained to be non-decreasing in every feature.
    """

    trees: int = 50
    depth: int = 4
    learning_rate: float = 0.25
    feature_share: float = 0.5
    ridge: float = 1.0
    monotone: bool = False
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored one per array row, with the children of node ``n`` at ``2n + 1`` and ``2n + 2``."""

    base: float
    split_features: np.ndarray
    split_values: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, settings: BoostingSettings
    ) -> BoostedTrees:
        """Minimise logistic loss with Newton boosting, using level-wise, histogram-based split finding."""
        bin_edges = np.array([_compute_bin_edges(column) for column in features.T])
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ],
            np.uint8,
        )
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        margins = np.full(len(labels), base_margin)
        rng = np.random.default_rng(settings.seed)
        trees = []
        for _ in range(settings.trees):
            probs = 1 / (1 + np.exp(-margins))
            sampled_features = rng.permutation(len(bins))[
                : max(round(settings.feature_share * len(bins)), 1)
            ]
            gradients = probs - labels
            hessians = probs * (1 - probs)
            split_features, split_bins, leaf_values, leaf_indices = _grow_tree(
                bins[sampled_features], gradients, hessians, settings
            )
            trees.append(
                (
                    sampled_features[split_features],
                    bin_edges[sampled_features[split_features], split_bins],
                    leaf_values,
                )
            )
            margins += leaf_values[leaf_indices]
        return cls(base_margin, *map(np.array, zip(*trees)))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 for each row."""
        num_trees, num_internal_nodes = self.split_features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(features), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                features, self.split_features[tree_ids, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.split_values[tree_ids, nodes])
        return self.base + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return ``NUM_BINS`` ascending upper edges, spread evenly over distinct values since most features are sparse."""
    distinct = np.unique(values).astype(np.float64)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, NUM_BINS - 1).astype(np.int64)
        ]
    return np.pad(midpoints, (0, NUM_BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return its split features, split bins, leaf values and the leaf index of each row.

    Rows at or below the split bin go left. A node with no beneficial split uses the last bin, sending every row left.
    Under a monotonic constraint, the midpoint of a split's two child values is an upper bound for all leaves in the
    left subtree and a lower bound for all leaves in the right subtree.
    """
    rows = np.arange(bins.shape[1])
    nodes = np.zeros(bins.shape[1], np.int64)
    lower_bounds = np.array([-np.inf])
    upper_bounds = np.array([np.inf])
    split_features = []
    split_bins = []
    for level in range(settings.depth):
        histogram_indices = nodes * NUM_BINS + bins
        grad_sums, hess_sums = (
            _compute_split_sums(histogram_indices, weights, 1 << level)
            for weights in (gradients, hessians)
        )
        steps = np.clip(
            -grad_sums / (hess_sums + settings.ridge),
            lower_bounds[:, None],
            upper_bounds[:, None],
        )
        gains = -(steps * (2 * grad_sums + steps * (hess_sums + settings.ridge))).sum(
            axis=0
        )
        is_valid_split = (hess_sums > 0).all(axis=0) & (
            (steps[0] <= steps[1]) | (not settings.monotone)
        )
        gains[:, :-1][~is_valid_split[:, :-1]] = -np.inf
        level_nodes = np.arange(1 << level)
        best_splits = gains.argmax(axis=1)
        (best_features, best_bins), child_values = (
            np.divmod(best_splits, NUM_BINS),
            steps[:, level_nodes, best_splits],
        )
        midpoints = np.where(
            settings.monotone & is_valid_split[level_nodes, best_splits],
            child_values.mean(axis=0),
            np.nan,
        )
        lower_bounds = np.column_stack(
            [lower_bounds, np.fmax(lower_bounds, midpoints)]
        ).ravel()
        upper_bounds = np.column_stack(
            [np.fmin(upper_bounds, midpoints), upper_bounds]
        ).ravel()
        nodes = 2 * nodes + (bins[best_features[nodes], rows] > best_bins[nodes])
        split_features.append(best_features)
        split_bins.append(best_bins)
    return (
        np.concatenate(split_features),
        np.concatenate(split_bins),
        settings.learning_rate * child_values.T.ravel(),
        nodes,
    )


def _compute_split_sums(
    histogram_indices: np.ndarray, weights: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Sum the weights left and right of every split, with shape ``(2, num_nodes, num_features * NUM_BINS)``."""
    histograms = [
        np.bincount(indices, weights, num_nodes * NUM_BINS).reshape(num_nodes, NUM_BINS)
        for indices in histogram_indices
    ]
    left_sums = np.stack(histograms, axis=1).cumsum(axis=2)
    return np.stack([left_sums, left_sums[:, :, -1:] - left_sums]).reshape(
        2, num_nodes, -1
    )


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing map from scores to probabilities, linear between knots and constant outside their range."""

    scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit by least squares with the pool adjacent violators algorithm. Empty input maps every score to 0."""
        distinct, inverse, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float, int]] = []
        for score, positives, count in zip(
            distinct.tolist(), np.bincount(inverse, labels).tolist(), counts.tolist()
        ):
            min_score = score
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                min_score, _, prev_positives, prev_count = pools.pop()
                positives, count = positives + prev_positives, count + prev_count
            pools.append((min_score, score, positives, count))
        knots = {
            bound: positives / count
            for *bounds, positives, count in pools
            for bound in bounds
        } or {0.0: 0.0}
        return cls(np.array(list(knots)), np.array(list(knots.values())))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)


@dataclass(frozen=True)
class CalibratedTrees:
    """An ensemble of one boosted model per fold, whose mean margin is calibrated to a probability."""

    models: tuple[BoostedTrees, ...]
    calibration: IsotonicCalibrator

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of class 1 for each row."""
        return self.calibration(
            np.mean([model.margins(features) for model in self.models], axis=0)
        )


def fit_calibrated(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> tuple[CalibratedTrees, np.ndarray]:
    """Fit a calibrated classifier and return it with each row's out-of-fold probability.

    Each model is trained with one of ``NUM_FOLDS`` stratified folds held out. The calibrator is fitted on out-of-fold
    margins, because margins on a model's own training rows are overconfident.
    """
    folds = np.empty(len(labels), np.int64)
    folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % NUM_FOLDS
    models, oof_margins = [], np.empty(len(labels))
    for fold in range(NUM_FOLDS):
        models.append(
            BoostedTrees.fit(features[folds != fold], labels[folds != fold], settings)
        )
        oof_margins[folds == fold] = models[-1].margins(features[folds == fold])
    calibrator = IsotonicCalibrator.fit(oof_margins, labels)
    return CalibratedTrees(tuple(models), calibrator), calibrator(oof_margins)
