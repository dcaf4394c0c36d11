"""Brute-force reference implementations of the metrics and models, written directly from their definitions."""

from fractions import Fraction
from itertools import combinations

import numpy as np


def roc_auc(y, score, weight=None) -> float:
    y, score, weight = _to_arrays(y, score, weight)
    concordance = np.sign(score[y == 1][:, None] - score[y == 0]) / 2 + 0.5
    return np.average(concordance, weights=np.outer(weight[y == 1], weight[y == 0]))


def average_precision(y, score, weight=None) -> float:
    y, score, weight = _to_arrays(y, score, weight)
    precisions = [
        np.average(y[score >= threshold], weights=weight[score >= threshold])
        for threshold in score[y == 1]
    ]
    return np.average(precisions, weights=weight[y == 1])


def f1(y, score, threshold, weight=None) -> float:
    y, score, weight = _to_arrays(y, score, weight)
    y_pred = score >= threshold
    return 2 * (weight @ (y * y_pred)) / (weight @ y + weight @ y_pred)


def candidate_thresholds(score) -> list[float]:
    ordered = sorted(score)
    ordered.append(ordered[-1])
    positions = (
        divmod(
            (Fraction(2, 100) + Fraction(96, 100) * step / 159) * (len(score) - 1), 1
        )
        for step in range(160)
    )
    return sorted(
        {
            ordered[i] + float(frac) * (ordered[i + 1] - ordered[i])
            for i, frac in positions
        }
    )


def best_threshold(y, score, weight=None) -> float:
    return max(
        candidate_thresholds(score),
        key=lambda threshold: f1(y, score, threshold, weight),
    )


def adjusted_rand_index(labels_a, labels_b) -> float:
    pairs = np.array(
        [
            (a == c, b == d)
            for (a, b), (c, d) in combinations(zip(labels_a, labels_b, strict=True), 2)
        ]
    )
    if (pairs[:, 0] == pairs[:, 1]).all():
        return 1.0
    expected = pairs.sum(axis=0).prod() / len(pairs)
    return (pairs.all(axis=1).sum() - expected) / (pairs.sum() / 2 - expected)


def silhouettes(points, labels) -> np.ndarray:
    points, labels = np.asarray(points), np.asarray(labels)
    scores = []
    for point, label in zip(points, labels, strict=True):
        distances = np.linalg.norm(points - point, axis=1)
        n_peers = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(n_peers, 1)
        inter_dist = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if n_peers and max(intra_dist, inter_dist)
            else 0.0
        )
    return np.array(scores)


def within_ss(points, labels) -> float:
    points, labels = np.asarray(points), np.asarray(labels)
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def best_kmeans_cost(points, k: int, n_init: int = 80) -> float:
    points, rng, costs = np.asarray(points), np.random.default_rng(0), []
    for _ in range(n_init):
        centroids, labels = points[rng.choice(len(points), k, replace=False)], None
        while not np.array_equal(
            labels,
            labels := ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1),
        ):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(within_ss(points, labels))
    return min(costs)


def ward_cost(points, k: int) -> float:
    means = np.array(points, float)
    labels = np.arange(len(points))
    sizes = np.ones(len(points))

    def compute_merge_costs(cluster):
        costs = (
            ((means - means[cluster]) ** 2).sum(axis=1)
            * sizes
            * sizes[cluster]
            / (sizes + sizes[cluster])
        )
        return np.where(
            (labels == np.arange(len(labels))) & (labels != cluster), costs, np.inf
        )

    merge_costs = np.array([compute_merge_costs(cluster) for cluster in labels])
    for _ in range(len(labels) - k):
        pair = first, second = list(divmod(merge_costs.argmin(), len(labels)))
        means[first], sizes[first] = (
            np.average(means[pair], axis=0, weights=sizes[pair]),
            sizes[pair].sum(),
        )
        labels[labels == second] = first
        merge_costs[second] = merge_costs[:, second] = np.inf
        merge_costs[first] = merge_costs[:, first] = compute_merge_costs(first)
    return within_ss(points, labels)


def sigmoid(logit):
    return 1 / (1 + np.exp(-logit))


def ridge_fit(
    features, y, weight, penalty: float, poisson: bool
) -> tuple[float, np.ndarray]:
    """Fit the intercept and coefficients by iteratively reweighted least squares. The intercept is not penalised."""
    y = np.asarray(y, float)
    weight = np.asarray(weight, float)
    design = np.column_stack([np.ones(len(y)), features])
    penalty_rows = np.sqrt(penalty) * np.eye(design.shape[1])[1:]
    linear_predictor = np.log(y + 0.5) if poisson else np.zeros(len(y))
    for _ in range(50):
        mean = np.exp(linear_predictor) if poisson else sigmoid(linear_predictor)
        variance = np.maximum(mean if poisson else mean * (1 - mean), 1e-12)
        sqrt_weight = np.sqrt(weight * variance)
        targets = np.r_[
            sqrt_weight * (linear_predictor + (y - mean) / variance),
            np.zeros(len(penalty_rows)),
        ]
        solution = np.linalg.lstsq(
            np.vstack([design * sqrt_weight[:, None], penalty_rows]), targets
        )[0]
        linear_predictor = design @ solution
    return solution[0], solution[1:]


def _to_arrays(y, score, weight):
    return (
        np.asarray(y),
        np.asarray(score),
        np.ones(len(y)) if weight is None else np.asarray(weight, float),
    )
