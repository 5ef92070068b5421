"""Spherical k-means (Dhillon and Modha, 2001) for the rows of a small training sample."""

import numpy as np

_NUM_RESTARTS = 10
_MAX_ITERATIONS = 25


def _init_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to ``num_clusters`` initial centroids by k-means++ seeding, weighted by squared cosine distance."""
    centroids = []
    distances = np.square(points).sum(axis=1)
    while (
        len(centroids) < num_clusters
        and (weights := np.square(distances.round(9))).any()
    ):
        centroids.append(points[rng.choice(len(points), p=weights / weights.sum())])
        distances = np.minimum(distances, 1 - points @ centroids[-1])
    return np.array(centroids)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(
        min=np.finfo(np.float64).tiny
    )


def cluster_rows(matrix: np.ndarray, num_clusters: int, min_size: int) -> np.ndarray:
    """Cluster rows by cosine similarity and return their labels, numbered from 0 by descending cluster size.

    Clusters smaller than ``min_size`` are dropped and their rows reassigned. The largest cluster is always kept.
    """
    if not matrix.any():
        return np.zeros(len(matrix), np.int64)
    points = _normalize_rows(matrix)
    rng = np.random.default_rng(0)
    trials = []
    for _ in range(_NUM_RESTARTS):
        centroids = _init_centroids(points, num_clusters, rng)
        for _ in range(_MAX_ITERATIONS):
            labels = (points @ centroids.T).argmax(axis=1)
            sizes = np.bincount(labels)
            top_clusters = np.argsort(-sizes, kind="stable")[
                : max(1, np.count_nonzero(sizes >= min_size))
            ]
            centroids = _normalize_rows((labels == top_clusters[:, None]) @ points)
        trials.append(points @ centroids.T)
    return max(trials, key=lambda similarities: similarities.max(axis=1).sum()).argmax(
        axis=1
    )
