"""Single-machine reference implementations used to validate the distributed models."""

import hashlib

import numpy as np

from tests.support import get_holdout_keys


def build_design_matrices(df, features, label, stratified):
    """Return training features, training labels and test features.

    Features are standardised, with an intercept column of ones appended.
    """
    labels = df[label].to_dict() if stratified else dict.fromkeys(df.index, 0)
    is_test = df.index.isin(get_holdout_keys(labels))
    train = df[features][~is_test]
    x = ((df[features] - train.mean()) / train.std(ddof=0).replace(0, 1)).assign(one=1)
    return x[~is_test].to_numpy(), df[label][~is_test].to_numpy(), x[is_test]


def fit_ridge_weights(x, y, alpha):
    penalty = np.sqrt(alpha) * np.eye(x.shape[1])[:-1]
    return np.linalg.lstsq(
        np.vstack([x, penalty]), np.append(y, np.zeros(len(penalty)))
    )[0]


def softmax(margins):
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def fit_logistic_weights(x, y, classes):
    """Fit logistic regression with Newton's method, returning one weight column per class.

    With two classes, each column is half the binary weight vector, with opposite signs.
    """
    targets = y[:, None] == np.array(classes)
    penalty = np.append(np.ones(x.shape[1] - 1), 0) * (2 if len(classes) == 2 else 1)
    weights = np.zeros((x.shape[1], len(classes)))
    for _ in range(40):
        p = softmax(x @ weights)
        gradient = x.T @ (p - targets) + penalty[:, None] * weights
        covariance = p[:, :, None] * (np.eye(len(classes)) - p[:, None, :])
        hessian = np.einsum("ni,nj,nab->iajb", x, x, covariance).reshape(
            weights.size, -1
        )
        hessian += np.diag(np.repeat(penalty, len(classes)))
        weights -= np.linalg.lstsq(hessian, gradient.ravel(), rcond=1e-12)[0].reshape(
            weights.shape
        )
    return weights


def find_greedy_tree_leaves(x, target, weight, depth, min_leaf=1, rows=None):
    """Return the row indices in each leaf of a greedy tree built by exhaustive split search."""

    def squared_error(idx):
        return (
            weight[idx]
            @ (target[idx] - np.average(target[idx], weights=weight[idx])) ** 2
        )

    rows = np.arange(len(x)) if rows is None else rows
    splits = [
        (rows[values <= threshold], rows[values > threshold])
        for values in x[rows].T
        for threshold in np.unique(values)
    ]
    splits = [
        pair
        for pair in splits
        if depth and min(len(set(side)) for side in pair) >= min_leaf
    ]
    best_split = min(
        splits, key=lambda sides: sum(map(squared_error, sides)), default=None
    )
    if (
        best_split is None
        or sum(map(squared_error, best_split)) > squared_error(rows) - 1e-12
    ):
        return [rows]
    return [
        leaf
        for side in best_split
        for leaf in find_greedy_tree_leaves(
            x, target, weight, depth - 1, min_leaf, side
        )
    ]


def adaboost_margins(x, y, n_trees, depth, learning_rate=0.1):
    weight = np.ones(len(y))
    margins = np.zeros(len(y))
    for _ in range(n_trees):
        predictions = np.zeros(len(y), bool)
        for leaf in find_greedy_tree_leaves(x, y, weight, depth):
            predictions[leaf] = np.average(y[leaf], weights=weight[leaf]) > 0.5
        error = np.average(predictions != y, weights=weight)
        tree_weight = learning_rate * np.log((1 - error) / error)
        weight = weight * np.exp(tree_weight * (predictions != y))
        margins += np.where(predictions, tree_weight, -tree_weight)
    return margins


def gradient_boosting_margins(x, y, n_trees, depth, learning_rate=0.1):
    margins = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    for _ in range(n_trees):
        p = sigmoid(margins)
        for leaf in find_greedy_tree_leaves(
            x, y - p, np.ones(len(y)), depth, min_leaf=2
        ):
            margins[leaf] += (
                learning_rate * (y - p)[leaf].sum() / (p * (1 - p))[leaf].sum()
            )
    return margins


def find_best_split(x, target, weight, min_leaf, features):
    """Return the feature and midpoint threshold that minimise squared error.

    Sort each feature to evaluate all of its midpoints. Return ``None`` if no split is valid.
    """
    deviation = target - np.average(target, weights=weight)
    deviation -= np.average(deviation, weights=weight)
    candidates = []
    for feature in features:
        order = np.argsort(x[:, feature])
        values = x[order, feature]
        n_left = np.arange(1, len(x))
        left_weight, left_sum = (
            stat[order].cumsum()[:-1] for stat in (weight, weight * deviation)
        )
        gains = left_sum**2 / left_weight + left_sum**2 / (weight.sum() - left_weight)
        is_valid = (values[:-1] < values[1:]) & (
            np.minimum(n_left, len(x) - n_left) >= min_leaf
        )
        midpoints = values[:-1] / 2 + values[1:] / 2
        candidates.append(
            np.stack([gains, np.full_like(gains, feature), midpoints])[:, is_valid]
        )
    gains, features, midpoints = np.hstack([np.empty((3, 0)), *candidates])
    if not len(gains):
        return None
    best_idx = np.argmax(gains >= gains.max() - 1e-9 * weight @ deviation**2)
    return int(features[best_idx]), midpoints[best_idx]


def fit_exact_tree(x, target, weight, depth, min_leaf, path="T"):
    """Fit a tree by evaluating every midpoint; return its splits and leaf means, keyed by path."""
    can_split = depth and target.min() < target.max()
    split = (
        find_best_split(x, target, weight, min_leaf, range(x.shape[1]))
        if can_split
        else None
    )
    if split is None:
        return {}, {path: np.average(target, weights=weight)}
    splits = {path: split}
    leaves = {}
    left_mask = x[:, split[0]] <= split[1]
    for side, mask in (("L", left_mask), ("R", ~left_mask)):
        subtree = fit_exact_tree(
            x[mask], target[mask], weight[mask], depth - 1, min_leaf, path + side
        )
        splits = splits | subtree[0]
        leaves = leaves | subtree[1]
    return splits, leaves


def predict_tree(tree, x, path="T"):
    splits, leaves = tree
    predictions = np.full(len(x), leaves.get(path, np.nan))
    if path in splits:
        left_mask = x[:, splits[path][0]] <= splits[path][1]
        for side, mask in (("L", left_mask), ("R", ~left_mask)):
            predictions[mask] = predict_tree(tree, x[mask], path + side)
    return predictions


def fit_predict_boosted_trees(x, y, x_test, n_trees):
    """Fit least-squares boosting with exact depth-3 trees and predict on ``x_test``."""
    fitted = np.full(len(x), y.mean())
    predictions = np.full(len(x_test), y.mean())
    for _ in range(n_trees):
        tree = fit_exact_tree(x, y - fitted, np.ones(len(x)), 3, 2)
        fitted += 0.1 * predict_tree(tree, x)
        predictions += 0.1 * predict_tree(tree, x_test)
    return predictions


def find_nearest_neighbours(x, k, scales):
    """Return the indices of each row's k nearest neighbours by brute force, excluding itself."""
    distances = (((x[:, None] - x) / scales) ** 2).sum(axis=2) + np.diag(
        np.full(len(x), np.inf)
    )
    return np.argsort(distances, kind="stable")[:, : min(k, len(x) - 1)]


def generate_smote_rows(x, y):
    """Generate synthetic minority rows with SMOTE. Input rows must be sorted by key."""
    minority = x[y == 1]
    neighbours = find_nearest_neighbours(
        minority, 5, np.where(x.std(axis=0), x.std(axis=0), 1)
    )
    round_idx, base_idx = np.divmod(
        np.arange(len(x) - 2 * len(minority)), len(minority)
    )
    steps = [
        [hashlib.md5(f"42:{j}".encode()).digest()[0] / 256]
        for j in range(len(base_idx))
    ]
    return (
        minority[base_idx]
        + (minority[neighbours[base_idx, round_idx % 5]] - minority[base_idx]) * steps
    )
