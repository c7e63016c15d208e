"""Pool adjacent violators algorithm (PAVA): merge adjacent groups until their means are strictly increasing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

POOLS_SCHEMA = (
    "slice double, place bigint, low double, high double, n bigint, total double"
)


def find_pool_starts(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the index of the first group in each pool.

    Vectorised passes merge all non-increasing runs while that shrinks the input enough. A stack-based pass finishes.
    """
    starts, prev_count = np.arange(len(n)), np.inf
    while 0 < len(starts) < 0.8 * prev_count:
        mean, prev_count = total / n, len(starts)
        run_starts = np.flatnonzero(np.append(True, mean[1:] > mean[:-1]))
        starts = starts[run_starts]
        n = np.add.reduceat(n, run_starts)
        total = np.add.reduceat(total, run_starts)
    pools = []
    for start, pool_size, pool_total in zip(
        starts.tolist(), n.tolist(), total.tolist()
    ):
        while pools and pools[-1][2] / pools[-1][1] >= pool_total / pool_size:
            start, prev_size, prev_total = pools.pop()
            pool_size = pool_size + prev_size
            pool_total = pool_total + prev_total
        pools.append((start, pool_size, pool_total))
    return np.array([start for start, _, _ in pools], np.int64)


def pool_slices(
    batches: Iterable[pa.RecordBatch], max_pools: int
) -> Iterator[pa.RecordBatch]:
    """Incrementally pool sorted groups (low, high, n, total), flushing a slice once it has at least ``max_pools``.

    ``slice`` identifies each slice by its lowest value, and ``place`` is a pool's zero-based index within it.
    """

    def to_record_batch(pools: dict[str, np.ndarray]) -> pa.RecordBatch:
        positions = np.arange(len(pools["n"]))
        return pa.record_batch(
            {
                "slice": np.full(len(positions), pools["low"][0]),
                "place": positions,
                **pools,
            }
        )

    buffer = {}
    for batch in filter(len, batches):
        groups = {
            name: batch[name].to_numpy() for name in ("low", "high", "n", "total")
        }
        low, high, n, total = (
            np.append(buffer[name], values) if buffer else values
            for name, values in groups.items()
        )
        starts = find_pool_starts(n, total)
        sums = {
            "n": np.add.reduceat(n, starts),
            "total": np.add.reduceat(total, starts),
        }
        buffer = {"low": low[starts], "high": np.maximum.reduceat(high, starts), **sums}
        if len(starts) >= max_pools:
            yield to_record_batch(buffer)
            buffer = {}
    if buffer:
        yield to_record_batch(buffer)
