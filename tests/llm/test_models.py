"""Tests for the models on synthetic data with known ground truth."""

import numpy as np
import pytest

from roadledger.llm.models.boosting import (
    BoostingSettings,
    IsotonicCalibrator,
    fit_calibrated,
)
from roadledger.llm.models.quantiser import (
    fit_quantiser,
    learn_rotation,
    normalise_rows,
)
from roadledger.llm.models.svm import OneVersusOne


def test_boosted_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((9000, 4)).astype(np.float32)
    true_probs = np.where((features[:, 0] > 0.4) != (features[:, 1] > 0.7), 0.85, 0.1)
    labels = (rng.random(len(features)) < true_probs).astype(float)
    model, _ = fit_calibrated(
        features[:6000], labels[:6000], BoostingSettings(trees=20, feature_share=1)
    )
    assert np.abs(model.chances(features[6000:]) - true_probs[6000:]).mean() < 0.04


def test_boosted_trees_respect_monotonic_constraint():
    rng = np.random.default_rng(5)
    features = rng.random((3000, 3)).astype(np.float32)
    labels = (
        rng.random(3000) < (features[:, 0] > 0.5) * np.sin(3 * features[:, 1])
    ).astype(float)
    model, _ = fit_calibrated(
        features, labels, BoostingSettings(trees=15, monotone=True)
    )
    increased_features = (
        features
        + rng.random((3000, 3)).astype(np.float32) * np.eye(3)[rng.integers(0, 3, 3000)]
    )
    assert (model.chances(increased_features) >= model.chances(features) - 1e-12).all()
    assert np.ptp(model.chances(features)) > 0.6


@pytest.mark.parametrize("labels", [[0], [1], [0] * 9, [1] * 9])
def test_single_class_model_always_predicts_that_class(labels):
    features = np.arange(len(labels), dtype=np.float32)[:, None]
    assert set(fit_calibrated(features, np.array(labels))[0].chances(features)) == {
        labels[0]
    }


def test_isotonic_regression_matches_minimax_formula():
    rng = np.random.default_rng(1)
    scores = rng.integers(0, 25, 200)
    labels = rng.random(200) < scores / 25
    levels = np.unique(scores)

    def mean_label(low: int, high: int) -> float:
        return labels[(scores >= low) & (scores <= high)].mean()

    expected = [
        max(
            min(mean_label(low, high) for high in levels[levels >= level])
            for low in levels[levels <= level]
        )
        for level in levels
    ]
    assert IsotonicCalibrator.fit(scores, labels)(levels) == pytest.approx(expected)


def test_one_vs_one_svm_separates_four_classes():
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 4, 800)
    features = (np.eye(4)[labels] + 0.15 * rng.normal(size=(800, 4))).astype(np.float32)
    classifier = OneVersusOne.fit(features, labels, np.arange(400))
    predicted, probabilities = classifier.predict(features[400:])
    assert len(classifier.pairs) == 6 and (predicted == labels[400:]).mean() > 0.99
    assert (
        0.9 < probabilities.mean() <= 1
        and classifier.predict(np.array([[0.5, 0.5, 0, 0]]))[1] < 0.7
    )


def test_learned_rotation_reduces_quantisation_loss():
    vectors = np.random.default_rng(3).normal(size=(2000, 16)) * np.linspace(3, 0.2, 16)
    initial_rotation, learned_rotation = (
        learn_rotation(vectors, np.random.default_rng(0), steps) for steps in (0, 20)
    )
    assert learned_rotation @ learned_rotation.T == pytest.approx(np.eye(16))
    assert (
        np.abs(vectors @ learned_rotation).sum()
        > np.abs(vectors @ initial_rotation).sum()
    )


@pytest.mark.parametrize(
    ("dimensions", "offset"), [(64, 0), (200, 0), (32, 1.5), (3, 0)]
)
def test_hash_codes_are_balanced_and_collide_for_unseen_similar_pairs(
    dimensions, offset
):
    rng = np.random.default_rng(4)
    train, held_out = normalise_rows(
        rng.normal(size=(4000, dimensions)) + offset
    ).reshape(2, 2000, -1)
    quantiser = fit_quantiser(train, similarity=0.95, recall=0.99, key_bits=12)
    assert (
        np.abs(
            ((held_out - quantiser.centre) @ quantiser.planes > 0).mean(axis=0) - 0.5
        ).max()
        < 0.08
    )

    noise = rng.normal(size=held_out.shape)
    neighbours = 0.95 * held_out + np.sqrt(1 - 0.95**2) * normalise_rows(
        noise - (noise * held_out).sum(1, keepdims=True) * held_out
    )
    assert (quantiser.codes(held_out) == quantiser.codes(neighbours)).any(
        axis=1
    ).mean() > 0.97
