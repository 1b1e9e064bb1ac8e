from __future__ import annotations

import hashlib
import itertools
import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from tests.support import read_rows

PANEL = [12, 57, 140, 203, 288]


@dataclass
class Cohort:
    ids: np.ndarray
    plates: np.ndarray
    y: np.ndarray
    x: np.ndarray

    @property
    def labels(self) -> np.ndarray:
        return np.where(self.y, "poor", "good")

    @property
    def panel(self) -> np.ndarray:
        x = self.x[:, np.subtract(PANEL, 1)]
        return (x - x.mean(0)) / x.std(0, ddof=1)

    def shuffled(self, mask: np.ndarray, seed: int) -> list[int]:
        return sorted(
            np.flatnonzero(mask),
            key=lambda i: hashlib.md5(f"{seed}:{self.ids[i]}".encode()).hexdigest(),
        )

    def folds(self, k: int, rep: int = 1) -> np.ndarray:
        folds = np.zeros(len(self.y), int)
        for class_mask in (self.y, ~self.y):
            folds[self.shuffled(class_mask, rep)] = 1 + np.arange(class_mask.sum()) % k
        return folds


@cache
def load(folder: str) -> Cohort:
    rows = [
        (row["sample_id"], row["plate_id"], row["label"] == "poor", row["features"])
        for row in read_rows(folder, "gene_samples")
        if row["label"] in ("good", "poor")
        and len(row["features"] or ()) == 320
        and all(value is not None and math.isfinite(value) for value in row["features"])
    ]
    return Cohort(*map(np.array, zip(*sorted(rows))))


def entropy(*columns: np.ndarray) -> float:
    counts = np.bincount(
        np.ravel_multi_index(
            [np.int64(c) for c in columns], [int(c.max()) + 1 for c in columns]
        )
    )
    probabilities = counts[counts > 0] / counts.sum()
    return float(-probabilities @ np.log(probabilities))


def rank_by_score(scores: np.ndarray) -> list[int]:
    return sorted(
        range(len(scores)),
        key=lambda j: math.inf if np.isnan(scores[j]) else -round(scores[j], 9),
    )


def kruskal(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    n = len(y)
    ranks = pd.DataFrame(x).rank().to_numpy()
    h = 12 / (n * (n + 1)) * sum(
        ranks[mask].sum(0) ** 2 / mask.sum() for mask in (y, ~y)
    ) - 3 * (n + 1)
    ties = np.array(
        [
            (t**3 - t).sum()
            for t in (np.unique(column, return_counts=True)[1] for column in x.T)
        ]
    )
    return h / np.where(np.ptp(x, axis=0) > 0, 1 - ties / (n**3 - n), np.nan)


def _bits(positives: np.ndarray, n: np.ndarray) -> np.ndarray:
    return -sum(
        p * np.log2(np.where(p > 0, p, 1)) for p in (positives / n, 1 - positives / n)
    )


def _mdl_cuts(values: np.ndarray, y: np.ndarray) -> list[float]:
    n = len(y)
    n_left = np.flatnonzero(np.diff(values)) + 1
    if not len(n_left):
        return []
    left_positives = y.cumsum()[n_left - 1]
    e = _bits(y.sum(), n)
    e1 = _bits(left_positives, n_left)
    e2 = _bits(y.sum() - left_positives, n - n_left)
    gains = e - (n_left * e1 + (n - n_left) * e2) / n
    best = gains.round(12).argmax()
    split = n_left[best]
    k = len(set(y))
    k1 = len(set(y[:split]))
    k2 = len(set(y[split:]))
    if n * gains[best] <= math.log2(n - 1) + math.log2(3**k - 2) - (
        k * e - k1 * e1[best] - k2 * e2[best]
    ):
        return []
    return [
        *_mdl_cuts(values[:split], y[:split]),
        values[split],
        *_mdl_cuts(values[split:], y[split:]),
    ]


def symmetrical_uncertainty(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of MDL bins and the symmetrical uncertainty of each feature."""
    results = []
    for column in x.T:
        bins = np.digitize(column, _mdl_cuts(np.sort(column), y[column.argsort()]))
        entropy_sum = entropy(bins) + entropy(y)
        results.append(
            (bins.max() + 1, 2 * (entropy_sum - entropy(bins, y)) / entropy_sum)
        )
    return tuple(map(np.array, zip(*results)))


def jmim(x: np.ndarray, y: np.ndarray, num_features: int) -> dict[int, float]:
    ranges = np.ptp(x, axis=0)
    bins = (
        np.minimum(9, np.floor(10 * (x - x.min(0)) / np.where(ranges > 0, ranges, 1)))
        .astype(int)
        .T.copy()
    )
    scores, selected = (
        np.array([entropy(b) + entropy(y) - entropy(b, y) for b in bins]),
        {},
    )
    while len(selected) < num_features:
        best = next(j for j in rank_by_score(scores) if j not in selected)
        selected[best] = scores[best]
        joint_mi = np.array(
            [entropy(b, bins[best]) - entropy(b, bins[best], y) for b in bins]
        ) + entropy(y)
        scores = joint_mi if len(selected) == 1 else np.minimum(scores, joint_mi)
    return selected


def relief(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    ranges = np.where(np.ptp(x, axis=0) > 0, np.ptp(x, axis=0), 1)
    scores = np.zeros(x.shape[1])
    for i in range(len(y)):
        diffs = np.abs(x - x[i]) / ranges
        order = np.linalg.norm(diffs, axis=1).argsort(kind="stable")
        order = order[order != i]
        scores += diffs[order[y[order] != y[i]][:5]].mean(0) - diffs[
            order[y[order] == y[i]][:5]
        ].mean(0)
    return scores / len(y)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -z))


def _standardize(x: np.ndarray, x_test: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    varying = np.ptp(x, axis=0) > 0
    return tuple(
        (split[:, varying] - x[:, varying].mean(0)) / x[:, varying].std(0, ddof=1)
        for split in (x, x_test)
    )


def naive_bayes(x: np.ndarray, y: np.ndarray, x_test: np.ndarray) -> np.ndarray:
    varying = (np.ptp(x[y], axis=0) > 0) & (np.ptp(x[~y], axis=0) > 0)

    def joint_log_likelihood(x_class: np.ndarray) -> np.ndarray:
        mean, sd = x_class.mean(0), x_class.std(0, ddof=1)
        return math.log(len(x_class)) - (
            np.log(sd) + ((x_test[:, varying] - mean) / sd) ** 2 / 2
        ).sum(1)

    return _sigmoid(
        joint_log_likelihood(x[y][:, varying]) - joint_log_likelihood(x[~y][:, varying])
    )


def lda(x: np.ndarray, y: np.ndarray, x_test: np.ndarray, ddof: int = 2) -> np.ndarray:
    x, x_test = _standardize(x, x_test)
    m1, m0 = x[y].mean(0), x[~y].mean(0)
    residuals = x - np.where(y[:, None], m1, m0)
    precision = np.linalg.pinv(
        residuals.T @ residuals / (len(y) - ddof), rcond=1e-8, hermitian=True
    )
    return _sigmoid(
        (x_test - (m1 + m0) / 2) @ precision @ (m1 - m0)
        + math.log(y.sum() / (~y).sum())
    )


def knn(x: np.ndarray, y: np.ndarray, x_test: np.ndarray) -> np.ndarray:
    x, x_test = _standardize(x, x_test)
    probabilities = []
    for query in x_test:
        d = np.linalg.norm(x - query, axis=1)
        nbrs = d.round(9).argsort(kind="stable")[:8]
        weights = (
            1 - d[nbrs[:7]] / d[nbrs[7]]
            if len(nbrs) == 8 and d[nbrs[0]] < d[nbrs[7]]
            else np.ones(len(nbrs[:7]))
        )
        probabilities.append(math.fsum(weights[y[nbrs[:7]]]) / math.fsum(weights))
    return np.array(probabilities)


def ranked_knn(x: np.ndarray, y: np.ndarray, x_test: np.ndarray) -> np.ndarray:
    x, x_test = _standardize(x, x_test)
    p, rank = x.shape[1], np.arange(1, 8)
    weights = (
        1
        + p / 2
        - p / (2 * 7 ** (2 / p)) * (rank ** (1 + 2 / p) - (rank - 1) ** (1 + 2 / p))
    ) / 7
    return np.array(
        [
            y[np.linalg.norm(x - row, axis=1).round(9).argsort(kind="stable")[:7]]
            @ weights
            for row in x_test
        ]
    )


def confusion_counts(prob: np.ndarray, y: np.ndarray) -> np.ndarray:
    y_pred = prob > 0.5
    return np.array(
        [
            (y_pred & y).sum(),
            (y_pred & ~y).sum(),
            (~y_pred & ~y).sum(),
            (~y_pred & y).sum(),
        ]
    )


def classification_metrics(prob: np.ndarray, y: np.ndarray) -> np.ndarray:
    tp, fp, tn, fn = confusion_counts(prob, y)
    return np.array([(tp + tn) / len(y), fp / (fp + tn), fn / (fn + tp)])


def fold_metrics(
    cohort: Cohort, classifier, test_mask: np.ndarray, features
) -> np.ndarray:
    x = cohort.x[:, sorted(features)]
    return classification_metrics(
        classifier(x[~test_mask], cohort.y[~test_mask], x[test_mask]),
        cohort.y[test_mask],
    )


def roc_auc(prob: np.ndarray, y: np.ndarray) -> float:
    return (pd.Series(prob).rank()[y].mean() - (y.sum() + 1) / 2) / (~y).sum()


def distances(x: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(x - row, axis=1) for row in x])


def merges(
    x: np.ndarray, complete: bool = False
) -> list[tuple[list[int], list[int], float]]:
    """Cluster with Ward or complete linkage and return `(left members, right members, height)` for each merge."""
    d = distances(x)
    members = {i: [i] for i in range(len(x))}
    linkage = []
    while len(members) > 1:
        rounded = d.round(9).tolist()
        i, j = min(
            itertools.combinations(members, 2),
            key=lambda pair: rounded[pair[0]][pair[1]],
        )
        linkage.append((members[i], members[j], d[i, j]))
        ni, nj = len(members[i]), len(members[j])
        for k, nk in [
            (k, len(group)) for k, group in members.items() if k not in (i, j)
        ]:
            ward = ((ni + nk) * d[i, k] + (nj + nk) * d[j, k] - nk * d[i, j]) / (
                ni + nj + nk
            )
            d[i, k] = d[k, i] = max(d[i, k], d[j, k]) if complete else ward
        members[i] = members[i] + members.pop(j)
    return linkage


def ward_clusters(x: np.ndarray, k: int) -> np.ndarray:
    """Return Ward cluster labels using the nearest-neighbour chain algorithm, for inputs too large for `merges`."""
    d = distances(x)
    size = np.ones(len(x))
    chain = []
    linkage = []
    np.fill_diagonal(d, np.inf)
    while len(linkage) < len(x) - 1:
        chain = chain or [int(size.argmax())]
        i = chain[-1]
        if len(chain) == 1 or d[i].min() < d[i, chain[-2]]:
            chain.append(int(d[i].argmin()))
            continue
        j, chain = chain[-2], chain[:-2]
        linkage.append((d[i, j], i, j))
        weighted = (size[i] + size) * d[i] + (size[j] + size) * d[j] - size * d[i, j]
        d[i] = d[:, i] = weighted / (size[i] + size[j] + size)
        d[:, j], size[i], size[j] = np.inf, size[i] + size[j], 0
    labels = np.arange(len(x))
    for _, i, j in sorted(linkage)[: len(x) - k]:
        labels[labels == labels[j]] = labels[i]
    return labels


def leaf_places(x: np.ndarray) -> np.ndarray:
    leaf_orders = {i: [i] for i in range(len(x))}
    for left, right, _ in merges(x, complete=True):
        a = leaf_orders[left[0]]
        b = leaf_orders.pop(right[0])
        leaf_orders[left[0]] = b + a if x[right].sum() < x[left].sum() - 1e-9 else a + b
    return np.argsort(leaf_orders[0]) + 1


def components(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first two principal component scores of centred data and their explained variance ratios."""
    _, singular_values, axes = np.linalg.svd(x, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    return x @ axes.T, singular_values[:2] ** 2 / np.sum(singular_values**2)


def best_wss(x: np.ndarray, k: int) -> float:
    rng, results = np.random.default_rng(5), []
    for _ in range(10):
        centroids = rng.choice(x, k, replace=False)
        prev_centroids = None
        while not np.array_equal(centroids, prev_centroids):
            sq_distances = np.square(x[:, None] - centroids).sum(2)
            labels = sq_distances.argmin(1)
            prev_centroids = centroids
            centroids = np.array([x[labels == c].mean(0) for c in np.unique(labels)])
        results.append(sq_distances.min(1).sum())
    return min(results)


def silhouette(d: np.ndarray, labels: np.ndarray) -> float:
    membership = labels[:, None] == np.unique(labels)
    sums, sizes = d @ membership, membership.sum(0)
    own_size = membership @ sizes
    a = sums[membership] / np.maximum(own_size - 1, 1)
    b = np.where(membership, np.inf, sums / sizes).min(1)
    return float(np.where(own_size > 1, (b - a) / np.maximum(a, b), 0).mean())


def adjusted_rand(a: np.ndarray, b: np.ndarray) -> float:
    table = pd.crosstab(a, b).to_numpy()
    cell_pairs, col_pairs, row_pairs = (
        (n * (n - 1) / 2).sum() for n in (table, table.sum(0), table.sum(1))
    )
    expected = col_pairs * row_pairs / math.comb(len(a), 2)
    return (cell_pairs - expected) / ((col_pairs + row_pairs) / 2 - expected)


def weighted_densities(x: np.ndarray, weights, means, covariances) -> np.ndarray:
    densities = []
    for weight, mean, covariance in zip(weights, means, covariances):
        diffs = x - mean
        covariance = np.reshape(covariance, (len(mean), -1))
        mahalanobis_sq = (diffs * np.linalg.solve(covariance, diffs.T).T).sum(1)
        densities.append(
            weight
            * np.exp(-mahalanobis_sq / 2)
            / math.sqrt(np.linalg.det(2 * math.pi * covariance))
        )
    return np.array(densities).T
