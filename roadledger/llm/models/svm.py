"""Linear support vector machines with squared hinge loss, trained by dual coordinate descent (Hsieh et al., 2008)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

COST = 4.0
MAX_EPOCHS = 50
TOLERANCE = 0.05


@dataclass(frozen=True)
class OneVersusOne:
    """A classifier with one binary SVM per pair of ``classes``. A positive margin votes for the pair's first class."""

    classes: np.ndarray
    pairs: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, train_indices: np.ndarray
    ) -> OneVersusOne:
        """Train on the rows at ``train_indices``, fitting each SVM only on the rows of its two classes."""
        classes, class_ids = np.unique(labels[train_indices], return_inverse=True)
        pairs = np.array(list(combinations(range(len(classes)), 2)), np.int64).reshape(
            -1, 2
        )
        weights = np.zeros((len(pairs), features.shape[1]), np.float32)
        biases = np.zeros(len(pairs))
        for pair_idx, (pos_class, neg_class) in enumerate(pairs):
            in_pair = (class_ids == pos_class) | (class_ids == neg_class)
            weights[pair_idx], biases[pair_idx] = fit_binary_svm(
                features,
                train_indices[in_pair],
                np.where(class_ids[in_pair] == pos_class, 1, -1),
            )
        return cls(classes, pairs, weights, biases)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its minimum pairwise probability (1 if there is only one class).

        Ties are broken by that probability, then by class order. Under squared hinge loss, a margin ``m`` gives the
        probability estimate ``(1 + m) / 2``.
        """
        probs = np.clip((1 + features @ self.weights.T + self.biases) / 2, 0, 1)
        votes = np.zeros((len(self.classes), len(features)))
        min_probs = np.ones_like(votes)
        for (pos_class, neg_class), prob in zip(self.pairs, probs.T):
            for class_id, class_prob in ((pos_class, prob), (neg_class, 1 - prob)):
                votes[class_id] += class_prob > 0.5
                min_probs[class_id] = np.minimum(min_probs[class_id], class_prob)
        predicted = (votes + min_probs / 2).argmax(axis=0)
        return self.classes[predicted], min_probs[predicted, np.arange(len(features))]


def fit_binary_svm(
    features: np.ndarray, train_indices: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a soft-margin SVM on the rows at ``train_indices`` and their +1/-1 ``labels``; return weights and bias."""
    examples = [
        (features[row], label)
        for row, label in zip(train_indices.tolist(), labels.tolist())
    ]
    ridge = 1 / (2 * COST)
    hessian_diag = [float(example @ example) + 1 + ridge for example, _ in examples]
    weights = np.zeros(features.shape[1], features.dtype)
    bias = 0.0
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(examples)).tolist():
            example, label = examples[i]
            gradient = label * (float(example @ weights) + bias) - 1 + ridge * alphas[i]
            if step := max(-gradient / hessian_diag[i], -alphas[i]):
                alphas[i] += step
                weights += step * label * example
                bias += step * label
                max_violation = max(max_violation, abs(gradient))
        if max_violation < TOLERANCE:
            break
    return weights, bias
