"""Byte-pair encoding (BPE) of word fragments, split at boundaries that no merge can cross.

A *symbol* is a byte, with the ``WORD_END`` flag set if it ends a word. Every merge produces a vocabulary token, so
two symbols that are never adjacent in any token cannot be merged, and the input can safely be split between them.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

WORD_END = 256
N_SYMBOLS = 512

# Fragments up to this length are merged together in vectorized passes; longer ones are merged individually.
_MAX_SHORT_LENGTH = 48

_SLOT_BITS = 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """BPE merge rules and the lookup tables used to apply them.

    ``initial_ids`` maps each symbol to its token ID, and ``merges`` lists (left, right, merged) IDs in rank order.
    ``joinable[a, b]`` is true if symbol ``b`` directly follows ``a`` in some token.
    """

    def __init__(
        self,
        initial_ids: Sequence[int],
        merges: Sequence[tuple[int, int, int]],
        joinable: np.ndarray,
    ):
        self._first_ids = np.array(initial_ids, np.int64)
        self._joinable = joinable
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        self._never = len(merges)
        self._pairs, self._ranks = np.array(
            [*sorted(self._rank_of.items()), (2**63 - 1, self._never)]
        ).T.copy()

    def fragments(self, words: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
        """Return the fragments' symbols as binary values, and the index of each word's first fragment."""
        word_offsets, data = _get_offsets_and_data(words, np.uint8)
        symbols = data.astype(np.uint16)
        symbols[word_offsets[word_offsets > 0] - 1] |= WORD_END
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[symbols[:-1], symbols[1:]]
        offsets = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(symbols.itemsize * offsets),
            pa.py_buffer(symbols),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ), offsets.searchsorted(word_offsets)

    def encode(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-word offsets. Fragments are deduplicated before merging."""
        fragments, fragment_offsets = self.fragments(words)
        dict_array = fragments.dictionary_encode()
        encoded = self._merge(
            *_get_offsets_and_data(dict_array.dictionary, np.uint16)
        ).take(dict_array.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[fragment_offsets]

    def _merge(self, offsets: np.ndarray, symbols: np.ndarray) -> pa.LargeListArray:
        """Return each fragment's token IDs. A merge writes its token to the left position and -1 to the right."""
        ids = self._first_ids[symbols]
        lengths = np.diff(offsets)
        for i in np.flatnonzero(lengths > _MAX_SHORT_LENGTH):
            fragment_slice = slice(offsets[i], offsets[i + 1])
            ids[fragment_slice] = self._merge_by_heap(ids[fragment_slice].tolist())
        fragment_ids = np.repeat(np.arange(len(lengths)), lengths)
        short_positions = np.flatnonzero(lengths[fragment_ids] <= _MAX_SHORT_LENGTH)
        self._merge_in_step(ids, short_positions, fragment_ids[short_positions])
        is_token = ids >= 0
        return pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(is_token))[offsets], ids[is_token].astype(np.int32)
        )

    def _merge_in_step(
        self, ids: np.ndarray, positions: np.ndarray, fragment_ids: np.ndarray
    ) -> None:
        """Merge ``ids`` in place. Each pass applies every fragment's lowest-rank merge, taking the leftmost on ties."""
        ranks = np.empty(len(positions), np.int64)
        stale = np.arange(len(positions))
        while len(positions):
            is_last = np.append(fragment_ids[1:] != fragment_ids[:-1], True)
            stale = stale[~is_last[stale]]
            ranks[stale], ranks[is_last] = (
                self._rank(ids[positions[stale]], ids[positions[stale + 1]]),
                self._never,
            )
            bounds = np.append(0, np.flatnonzero(is_last) + 1)
            best_rank, best = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), bounds[:-1]),
                1 << 32,
            )
            has_merge = best_rank < self._never
            best = best[has_merge]
            ids[positions[best]], ids[positions[best + 1]] = (
                self._merged[best_rank[has_merge]],
                -1,
            )

            is_active = np.repeat(has_merge, np.diff(bounds))
            is_dirty = np.zeros(len(positions), bool)
            is_active[best + 1], is_dirty[best - 1], is_dirty[best] = False, True, True
            positions = positions[is_active]
            fragment_ids = fragment_ids[is_active]
            ranks = ranks[is_active]
            stale = np.flatnonzero(is_dirty[is_active])

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Apply the same merges as :meth:`_merge_in_step` to a single fragment, using a heap for O(n log n) time."""
        size = len(ids)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [None] * size
        heap = []

        def push_pair(left: int) -> None:
            if left >= 0 and next_pos[left] < size:
                ranks[left] = self._rank_of.get(ids[left] << 32 | ids[next_pos[left]])
                if ranks[left] is not None:
                    heapq.heappush(heap, ranks[left] * size + left)

        for pos in range(size):
            push_pair(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if ranks[pos] == rank:
                right = next_pos[pos]
                ids[pos], ids[right], ranks[pos], ranks[right] = (
                    int(self._merged[rank]),
                    -1,
                    None,
                    None,
                )
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return ids

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._slots[_hash_to_slot(pairs)]
        collisions = np.flatnonzero(indices < 0)
        indices[collisions] = self._pairs.searchsorted(pairs[collisions])
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._never
        )

    @cached_property
    def _slots(self) -> np.ndarray:
        """Hash table of indices into the sorted pairs, with -1 in the few slots that have collisions."""
        slots = np.zeros(1 << _SLOT_BITS, np.int32)
        pair_slots = _hash_to_slot(self._pairs)
        slots[pair_slots] = np.where(
            np.bincount(pair_slots)[pair_slots] > 1, -1, np.arange(len(pair_slots))
        )
        return slots


def _hash_to_slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - _SLOT_BITS)).view(
        np.int64
    )


def _get_offsets_and_data(
    values: pa.Array, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data of a large string or large binary array. The array must not be a slice."""
    if not len(values):
        return np.zeros(1, np.int64), np.empty(0, dtype)
    _, offsets, data = values.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64, len(values) + 1) // np.dtype(dtype).itemsize
    )
    return offsets, np.frombuffer(data, dtype, offsets[-1])
