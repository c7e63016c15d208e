"""Exact Shapley values of a tree ensemble for a batch of claims (path-dependent TreeSHAP, Lundberg et al., 2020)."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from lossframe.kernels.trees import Tree, columns_by_feature


class Condition(NamedTuple):
    """Bounds on one feature along the path to a leaf, and the fraction of claims passing the splits on that feature."""

    low: float = -np.inf
    high: float = np.inf
    share: float = 1.0


class Leaf(NamedTuple):
    value: float
    conditions: Mapping[str, Condition]


def count_visits(
    trees: Sequence[Tree], features: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the claims (``n``) reaching each ``node`` of each ``tree`` per batch, including missing child nodes."""
    for batch in filter(len, batches):
        inputs = columns_by_feature(features, batch["cats"], batch["conts"])
        counts = []
        stack = [
            (tree_index, 1, np.ones(len(batch), bool))
            for tree_index in range(len(trees))
        ]
        while stack:
            tree_index, node, mask = stack.pop()
            counts.append(
                {"tree": tree_index, "node": node, "n": int(np.count_nonzero(mask))}
            )
            feature, threshold = trees[tree_index].get(node, (None, None))
            if feature is not None:
                left_mask = mask & (inputs.get(feature, 0.0) < threshold)
                stack += [
                    (tree_index, 2 * node, left_mask),
                    (tree_index, 2 * node + 1, mask ^ left_mask),
                ]
        if counts:
            yield pa.RecordBatch.from_pylist(counts)


def compute_shapley_values(
    leaves: Sequence[Leaf],
    players: Sequence[str],
    features: Sequence[str],
    cats: pa.ListArray,
    conts: pa.ListArray,
) -> pa.ListArray:
    """Compute each claim's Shapley value for every feature in ``players``.

    A leaf's weight is a product of one factor per feature: an indicator of whether the claim meets the condition if the
    feature is in the coalition, otherwise the condition's ``share``. A feature's Shapley value for that product is an
    integral of the other factors as they are interpolated between the two cases. The integrand is a polynomial, so
    Gauss-Legendre quadrature is exact with a few points.
    """
    inputs = columns_by_feature(features, cats, conts)
    default_values = np.zeros(len(cats))
    shap_values = np.zeros((len(players), len(cats)))
    values_by_player = dict(zip(players, shap_values))
    max_conditions = max((len(leaf.conditions) for leaf in leaves), default=0)
    points, weights = np.polynomial.legendre.leggauss(max_conditions // 2 + 1)
    inclusion_prob = (points[:, None, None] + 1) / 2
    for leaf_value, conditions in leaves:
        bitmasks = np.zeros(len(cats), np.int64)
        for bit, (feature, (low, high, _)) in enumerate(conditions.items()):
            x = inputs.get(feature, default_values)
            bitmasks += ((low <= x) & (x < high)) << bit
        bitmask_indices, unique_bitmasks = pd.factorize(bitmasks, size_hint=32)
        satisfied = (unique_bitmasks >> np.arange(len(conditions))[:, None]) & 1
        shares = np.array([condition.share for condition in conditions.values()])[
            :, None
        ]
        factors = inclusion_prob * satisfied + (1 - inclusion_prob) * shares
        other_factors = factors.prod(axis=1, keepdims=True) / np.where(
            factors > 0, factors, 1
        )
        for feature, contributions in zip(
            conditions,
            leaf_value
            * (satisfied - shares)
            * np.tensordot(weights / 2, other_factors, 1),
        ):
            values_by_player[feature] += contributions[bitmask_indices]
    return pa.ListArray.from_arrays(
        np.arange(len(cats) + 1, dtype=np.int32) * len(players), shap_values.T.ravel()
    )
