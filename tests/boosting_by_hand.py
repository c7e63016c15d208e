"""An independent NumPy reference implementation of gradient boosting, used to validate the library's models."""

import numpy as np


def reference_boosting(
    features, target, is_train, max_depth=5, learning_rate=0.1, n_trees=100
):
    """Return all log predictions and the mean gain per feature, with 80% row/feature sampling and L2 penalty 1."""
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    edges = np.quantile(
        features[is_train], np.linspace(0, 1, 65)[1:-1], axis=0, method="lower"
    ).T
    bins = np.column_stack(
        [
            np.searchsorted(np.unique(cuts), column)
            for cuts, column in zip(edges, features.T)
        ]
    )
    preds = np.full(len(target), target[is_train].mean())
    gains = np.zeros(n_features)
    n_splits = np.zeros(n_features)
    for _ in range(n_trees):
        residual, row_mask = target - preds, is_train & (rng.random(len(target)) < 0.8)
        feature_mask = rng.random(n_features) < 0.8
        stack = [(np.arange(len(target)), 0)]
        while stack:
            rows, depth = stack.pop()
            sampled_rows = rows[row_mask[rows]]
            total = residual[sampled_rows].sum()
            n = len(sampled_rows)
            gain = np.zeros(1)
            if depth < max_depth:
                flat_bins = (bins[sampled_rows] + 64 * np.arange(n_features)).ravel()
                left_sum, n_left = (
                    np.bincount(flat_bins, weights, 64 * n_features)
                    .reshape(n_features, 64)
                    .cumsum(axis=1)
                    for weights in (residual[sampled_rows].repeat(n_features), None)
                )
                gain = (
                    left_sum**2 / (n_left + 1)
                    + (total - left_sum) ** 2 / (n - n_left + 1)
                    - total**2 / (n + 1)
                )
                gain[~feature_mask] = 0
            if gain.max() < 1e-9:
                preds[rows] += learning_rate * total / (n + 1)
                continue
            feature, split_bin = divmod(gain.argmax(), 64)
            gains[feature] += gain.max()
            n_splits[feature] += 1
            is_left = bins[rows, feature] <= split_bin
            stack += [(rows[is_left], depth + 1), (rows[~is_left], depth + 1)]
    return preds, gains / np.maximum(n_splits, 1)
