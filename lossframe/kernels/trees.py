"""Vectorised decision tree evaluation for a batch of claims."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa

# A tree maps node ids to (feature, threshold), or to (None, value) for a leaf.
Tree = Mapping[int, tuple[str | None, float]]


def sum_leaf_values(
    trees: Sequence[Tree],
    features: Sequence[str],
    cats: pa.ListArray,
    conts: pa.ListArray,
) -> pa.Array:
    """Sum each claim's leaf values over all trees. ``cats`` and ``conts`` together hold the ``features`` in order."""
    return pa.array(
        sum(_evaluate_trees(trees, features, cats, conts), np.zeros(len(cats)))
    )


def squared_errors_by_tree(
    trees: Sequence[Tree], features: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each batch's sum of squared errors at every stage: the initial tree plus ``n_trees`` more."""
    for batch in batches:
        staged_predictions = accumulate(
            _evaluate_trees(trees, features, batch["cats"], batch["conts"])
        )
        sse = np.array(
            [
                np.square(batch["log_loss"].to_numpy() - prediction).sum()
                for prediction in staged_predictions
            ]
        )
        n_trees = np.arange(len(sse), dtype=np.int32)
        yield pa.record_batch(
            {"n_trees": n_trees, "n": np.full(len(sse), len(batch)), "squares": sse}
        )


def columns_by_feature(
    features: Sequence[str], *list_arrays: pa.ListArray
) -> dict[str, np.ndarray]:
    """Unpack list arrays into one column per feature. The batch must not be empty."""
    blocks = [
        lists.flatten().to_numpy().reshape(len(lists), -1).T.astype(float, order="C")
        for lists in list_arrays
    ]
    return dict(zip(features, chain(*blocks), strict=True))


def _evaluate_trees(
    trees: Sequence[Tree], features: Sequence[str], *list_arrays: pa.ListArray
) -> Iterator[np.ndarray]:
    default_values = np.zeros(len(list_arrays[0]))
    if len(default_values):
        inputs = columns_by_feature(features, *list_arrays)
        yield from (_evaluate_tree(tree, inputs, default_values) for tree in trees)


def _evaluate_tree(
    tree: Tree, inputs: Mapping[str, np.ndarray], default_values: np.ndarray
) -> np.ndarray:
    """Evaluate every split on every row, since arithmetic on small leaf indices is faster than branching."""
    leaf_values = []
    index_type = np.min_scalar_type(len(tree) + 1).type

    def get_leaf_indices(node: int) -> np.ndarray:
        feature, value = tree.get(node, (None, 0.0))
        if feature is None:
            leaf_values.append(value)
            return index_type(len(leaf_values) - 1)
        left = get_leaf_indices(2 * node)
        right = get_leaf_indices(2 * node + 1)
        return right - (inputs.get(feature, default_values) < value).view(np.uint8) * (
            right - left
        )

    leaf_indices = get_leaf_indices(1)
    return np.take(leaf_values, leaf_indices)
