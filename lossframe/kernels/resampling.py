"""Poisson bootstrap sums, with each row's weights drawn from its own random stream."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_COUNTS_PER_BATCH = 1 << 16

# SplitMix64 constants: the increment, and the shift and multiplier of each mixing round.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def build_poisson_table() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps each 16-bit integer to a Poisson(1) count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return cdf.searchsorted((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)


def random_uint16(streams: np.ndarray, n: int) -> np.ndarray:
    """Generate the first ``n`` 16-bit integers of each random stream."""
    state = streams.view(np.uint64)[:, None] + np.arange(
        math.ceil(n / 4), dtype=np.uint64
    ) * np.uint64(_SPLITMIX_INCREMENT)
    for shift, multiplier in _SPLITMIX_ROUNDS:
        state = (state ^ state >> np.uint64(shift)) * np.uint64(multiplier)
    return state.astype("<u8", copy=False).view("<u2")[:, :n]


def partial_sums(
    batches: Iterable[pa.RecordBatch], resamples: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row per ``resample``, with the weighted sum of every column except ``stream``."""
    poisson_table, chunk_size, sums, value_columns = (
        build_poisson_table(),
        max(_COUNTS_PER_BATCH // resamples, 1),
        0.0,
        None,
    )
    for batch in filter(len, batches):
        streams, value_columns = (
            batch["stream"].to_numpy(),
            batch.drop_columns("stream").column_names,
        )
        values = np.array([batch[name].to_numpy() for name in value_columns])
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(batch), chunk_size)
        ):
            sums = sums + values[:, chunk] @ poisson_table.take(
                random_uint16(streams[chunk], resamples)
            )
    if value_columns:
        yield pa.record_batch(
            {"resample": np.arange(1, resamples + 1), **dict(zip(value_columns, sums))}
        )
