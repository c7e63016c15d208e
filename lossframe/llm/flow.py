"""Allocate words from document pools to per-source quotas while minimising repetition.

This is a min-cost flow problem. A pool is all documents that belong to the same set of sources. Drawing ``x`` words
from a pool of ``n`` costs ``x * x / n``, approximated as piecewise linear. Pool-to-source edges have zero cost, and
each source is capped at its quota. The network has one node per pool and per source, regardless of corpus size.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping

Source = str | None
Pool = tuple[Source, ...]

COST_SEGMENTS_PER_EPOCH = 16

# Pool-to-source edges, each marked as increasing (+1) or decreasing (-1) the flow.
_AugmentingPath = list[tuple[Pool, Source, int]]


def solve_min_cost_flow(
    supplies: Mapping[Pool, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pool, dict[Source, int]]:
    """Return the word count each pool allocates to each of its sources, maximising total flow at minimum cost.

    Uses successive shortest paths. Only the first edge of a path has a cost, which is the same for the k-th segment
    of every pool and increases with k, so processing segments in order always augments along a shortest path.
    """
    remaining_quota = Counter(quotas)
    outflow = Counter()
    flows: dict[Source, Counter] = defaultdict(Counter)
    active_pools = list(supplies)
    for segment in range(1, max_epochs * COST_SEGMENTS_PER_EPOCH + 1):
        capacity = {
            pool: supplies[pool] * segment // COST_SEGMENTS_PER_EPOCH
            for pool in active_pools
        }
        for pool in active_pools:
            while outflow[pool] < capacity[pool] and (
                path := _find_augmenting_path(pool, flows, remaining_quota)
            ):
                end_source = path[-1][1]
                reverse_capacities = [
                    flows[source][supplier]
                    for supplier, source, sign in path
                    if sign < 0
                ]
                bottleneck = min(
                    capacity[pool] - outflow[pool],
                    remaining_quota[end_source],
                    *reverse_capacities,
                )
                for supplier, source, sign in path:
                    flows[source][supplier] += sign * bottleneck
                outflow[pool] += bottleneck
                remaining_quota[end_source] -= bottleneck
        # Once a pool has no augmenting path, it never gains one later.
        active_pools = [
            pool for pool in active_pools if outflow[pool] == capacity[pool]
        ]
    return {pool: {source: flows[source][pool] for source in pool} for pool in supplies}


def _find_augmenting_path(
    pool: Pool, flows: Mapping[Source, Counter], remaining_quota: Counter
) -> _AugmentingPath:
    """Search breadth-first from ``pool`` for a source with remaining quota, rerouting other pools' flow if needed."""
    paths = {source: [(pool, source, 1)] for source in pool}
    queue = deque(pool)
    while queue:
        source = queue.popleft()
        if remaining_quota[source] > 0:
            return paths[source]
        for supplier, flow in flows[source].items():
            for next_source in supplier:
                if flow and next_source not in paths:
                    paths[next_source] = [
                        *paths[source],
                        (supplier, source, -1),
                        (supplier, next_source, 1),
                    ]
                    queue.append(next_source)
    return []
