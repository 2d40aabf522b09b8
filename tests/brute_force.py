"""Brute-force reference implementations of k-means and clustering metrics."""

import numpy as np


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def cost(points: np.ndarray, labels: np.ndarray) -> float:
    return np.square(points - cluster_means(points, labels)[labels]).sum()


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final labels and the centroids after their last update."""
    labels = None
    for _ in range(max_iterations):
        previous_labels, labels = labels, pairwise_distances(points, centroids).argmin(
            axis=1
        )
        clusters = (points[labels == label] for label in range(len(centroids)))
        centroids = np.array(
            [
                cluster.mean(axis=0) if len(cluster) else centroid
                for cluster, centroid in zip(clusters, centroids)
            ]
        )
        if np.array_equal(previous_labels, labels):
            break
    return labels, centroids


def fit_best_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Run k-means++ ten times and return the labels with the lowest cost."""
    rng, runs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        runs.append(
            np.unique(run_lloyd(points, centroids, 300)[0], return_inverse=True)[1]
        )
    return min(runs, key=lambda labels: cost(points, labels))


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(points))
    masks = {label: labels == label for label in set(labels)}
    for index, point_label in enumerate(labels):
        distances = np.linalg.norm(points - points[index], axis=1)
        inter_cluster_distances = [
            distances[mask].mean()
            for label, mask in masks.items()
            if label != point_label
        ]
        if inter_cluster_distances and masks[point_label].sum() > 1:
            a = distances[masks[point_label]].sum() / (masks[point_label].sum() - 1)
            b = min(inter_cluster_distances)
            scores[index] = (b - a) / max(a, b) if a or b else 0
    return scores
