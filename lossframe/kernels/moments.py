"""Centred Gram matrices: sufficient statistics for least squares that can be merged across tasks and folds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MOMENTS_SCHEMA = "fold int, n bigint, mean array<double>, scatter array<double>"


class Moments(NamedTuple):
    """Row count, column means and scatter matrix (sums of products of deviations from the means)."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        # Shift by the first row so that a constant column has deviations of exactly 0.
        shifted = rows - rows[0]
        deviations = shifted - shifted.mean(axis=0)
        return cls(len(rows), rows[0] + shifted.mean(axis=0), deviations.T @ deviations)

    def merged(self, other: Moments) -> Moments:
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def by_fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the moments of the ``values`` column for each ``fold`` in a partition."""
    fold_moments = {}
    for batch in filter(len, batches):
        folds = batch["fold"].to_numpy()
        rows = lists_to_matrix(batch["values"])
        for fold in np.unique(folds).tolist():
            batch_moments = Moments.of(rows[folds == fold])
            fold_moments[fold] = (
                fold_moments[fold].merged(batch_moments)
                if fold in fold_moments
                else batch_moments
            )
    yield from (
        _to_record_batch(fold, moments) for fold, moments in fold_moments.items()
    )


def of_claims(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the moments of a partition's ``cats``, ``conts`` and ``log_loss`` as a single fold."""
    moments = None
    for batch in filter(len, batches):
        batch_moments = Moments.of(
            np.column_stack(
                [
                    lists_to_matrix(batch["cats"]),
                    lists_to_matrix(batch["conts"]),
                    batch["log_loss"].to_numpy(),
                ]
            )
        )
        moments = moments.merged(batch_moments) if moments else batch_moments
    if moments:
        yield _to_record_batch(0, moments)


def merge_fold(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Incrementally merge the partial moments of one fold."""
    yield _to_record_batch(
        key[0].as_py(),
        reduce(
            Moments.merged,
            (moments for batch in batches for moments in unpack_moments(batch)),
        ),
    )


def unpack_moments(rows: pa.RecordBatch | pa.Table) -> Iterator[Moments]:
    for n, mean, scatter in zip(rows["n"], rows["mean"], rows["scatter"]):
        yield Moments(
            n.as_py(),
            mean.values.to_numpy(),
            scatter.values.to_numpy().reshape(len(mean), -1),
        )


def _to_record_batch(fold: int, moments: Moments) -> pa.RecordBatch:
    list_columns = {"mean": [moments.mean], "scatter": [moments.scatter.ravel()]}
    return pa.record_batch(
        {"fold": pa.array([fold], pa.int32()), "n": [moments.n], **list_columns}
    )
