"""Logistic regression on dense or sparse features, fitted on a bounded sample with the truncated Newton method.

Each Newton step is solved by conjugate gradients, which only needs matrix-vector products. The cost therefore scales
with the number of stored entries, and the Hessian is never materialized.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, exp, negative

_MAX_NEWTON_STEPS = 50
_MAX_CG_ITERATIONS = 100
_TOLERANCE_PER_ROW = 1e-6
_CG_RELATIVE_TOLERANCE = 0.1
_INTERCEPT_PENALTY = 1e-3
_ENTRIES_PER_BATCH = 1 << 19


class SparseMatrix:
    """A sparse matrix with ``width`` columns, built from each row's ``values`` and column indices (``slots``).

    If ``slots`` is omitted, values fill each row from column 0. Values with duplicate indices are summed, indices past
    the last column are dropped, and null rows and values are treated as 0.
    """

    # Make NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __init__(self, width: int, values: pa.Array, slots: pa.Array | None = None):
        self.shape = len(values), width
        lengths = pc.list_value_length(values).fill_null(0).to_numpy()
        offsets = np.append(0, np.cumsum(lengths))
        data = pc.list_flatten(values).fill_null(0).to_numpy()
        if slots is None:
            indices = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
        else:
            indices = pc.list_flatten(slots).to_numpy().astype(np.intp)
        if len(out_of_bounds := np.flatnonzero(indices >= width)):
            offsets -= np.searchsorted(out_of_bounds, offsets)
            data = np.delete(data, out_of_bounds)
            indices = np.delete(indices, out_of_bounds)

        # Split the rows into blocks to limit temporary memory use during multiplication.
        block_starts = np.searchsorted(
            offsets, np.arange(0, offsets[-1], _ENTRIES_PER_BATCH)
        )
        self._blocks = []
        for start, end in pairwise(sorted({*block_starts, len(values)})):
            entries = slice(offsets[start], offsets[end])
            indptr = offsets[start : end + 1] - offsets[start]
            self._blocks.append(
                (
                    slice(start, end),
                    indptr[:-1],
                    np.diff(indptr),
                    data[entries],
                    indices[entries],
                )
            )

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        result = np.zeros(self.shape[0])
        for rows, starts, lengths, values, indices in self._blocks:
            result[rows][lengths > 0] = np.add.reduceat(
                weights.take(indices) * values, starts[lengths > 0]
            )
        return result

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        result = np.zeros(self.shape[1])
        for rows, _, lengths, values, indices in self._blocks:
            result += np.bincount(
                indices, np.repeat(vector[rows], lengths) * values, self.shape[1]
            )
        return result


class LogisticModel(NamedTuple):
    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray | SparseMatrix) -> np.ndarray:
        return features @ self.weights + self.intercept

    def log_odds_of(self, *values_and_slots: str) -> Column:
        """Return a log-odds column for vectors in :class:`SparseMatrix` format. Weights are shipped to every task."""

        @arrow_udf("double")
        def log_odds(*arrays: pa.Array) -> pa.Array:
            return pa.array(self.log_odds(SparseMatrix(len(self.weights), *arrays)))

        return log_odds(*values_and_slots)

    def then(self, scaling: LogisticModel) -> LogisticModel:
        """Compose this model with a single-feature model that rescales its log odds."""
        slope = scaling.weights.item()
        return LogisticModel(
            slope * self.weights, slope * self.intercept + scaling.intercept
        )


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    labels: np.ndarray,
    penalty: float,
    start: LogisticModel | None = None,
    counted: np.ndarray | bool = True,
) -> LogisticModel:
    """Minimise the total log loss over rows in the ``counted`` mask, plus ``penalty / 2`` times the squared L2 norm.

    With no rows, the model predicts a probability of 0.5 for every input.
    """
    penalties = np.append(np.full(features.shape[1], penalty), _INTERCEPT_PENALTY)

    def matvec(vector: np.ndarray) -> np.ndarray:
        return features @ vector[:-1] + vector[-1]

    def rmatvec(vector: np.ndarray) -> np.ndarray:
        return np.append(vector @ features, vector.sum())

    def loss(params: np.ndarray, logits: np.ndarray) -> float:
        return (
            np.sum(counted * (np.logaddexp(0, logits) - labels * logits))
            + _deterministic_dot(penalties, params**2) / 2
        )

    weights = np.append(*start) if start else np.zeros(len(penalties))
    logits = matvec(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = (1 + np.tanh(logits / 2)) / 2
        gradient = rmatvec(counted * (probs - labels)) + penalties * weights
        variance = counted * probs * (1 - probs)
        step = _solve_conjugate_gradient(
            lambda v: rmatvec(variance * matvec(v)) + penalties * v, gradient
        )
        logit_step = matvec(step)
        current_loss = loss(weights, logits)
        while loss(weights - step, logits - logit_step) > current_loss:
            step, logit_step = step / 2, logit_step / 2
        weights, logits = weights - step, logits - logit_step
        if _deterministic_dot(gradient, step) <= _TOLERANCE_PER_ROW * len(labels):
            break
    return LogisticModel(weights[:-1], float(weights[-1]))


def sigmoid(log_odds: Column | str) -> Column:
    return 1 / (1 + exp(negative(log_odds)))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs``, where ``matvec`` is a positive definite linear operator."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    sq_norm = _deterministic_dot(residual, residual)
    threshold = _CG_RELATIVE_TOLERANCE**2 * sq_norm
    for _ in range(_MAX_CG_ITERATIONS):
        if sq_norm <= threshold:
            break
        product = matvec(direction)
        step_size = sq_norm / _deterministic_dot(direction, product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = _deterministic_dot(residual, residual), sq_norm
        direction = residual + sq_norm / prev_sq_norm * direction
    return solution


def _deterministic_dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product. Unlike with ``@``, the summation order does not depend on the number of cores."""
    return float(np.einsum("i,i", left, right))
