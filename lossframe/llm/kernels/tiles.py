"""Score a block of anchors against a block of rows and keep the top-k candidates per anchor.

Both tables have ``id``, ``label`` and an integer ``vector`` column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CANDIDATES_SCHEMA = "anchor_id bigint, slot bigint, id bigint, score bigint"

_SCORES_PER_BATCH = 1 << 21

# Narrowest dtype first. A dot product is exact if the sum of its absolute terms does not exceed the dtype's bound.
_MAX_EXACT_INT_BY_DTYPE = {np.float32: 2**24, np.float64: 2**53, np.int64: 2**62}


def best_positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows with each anchor's label, excluding the anchor itself, all in slot 0."""
    tile, candidates = _Tile(anchors, rows), []
    for anchor_group, row_group in tile.by_label():
        for batch, scores in tile.scores(anchor_group, row_group):
            # Use the top k + 1, since the anchor itself may be among them.
            cutoff = np.partition(scores, max(len(row_group) - k - 1, 0))[
                :, [max(len(row_group) - k - 1, 0)]
            ]
            anchor, row = np.nonzero(
                (scores >= cutoff)
                & (tile.anchor_ids[batch, None] != tile.row_ids[row_group])
            )
            candidates.append(
                tile.best(
                    batch[anchor],
                    np.zeros_like(anchor),
                    row_group[row],
                    scores[anchor, row],
                    k,
                )
            )
    return _to_candidates_table(candidates)


def best_in_slots(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows with a different label for each anchor and slot (score bucket).

    Each anchor's ``limits`` are in descending order. Slot i covers scores in ``(limits[i + 1], limits[i]]``, and the
    last slot extends down to ``floor``, inclusive.
    """
    tile, candidates = _Tile(anchors, rows), []
    limits = _to_padded_matrix(anchors["limits"], np.iinfo(np.int64).min)
    floors = anchors["floor"].to_numpy()
    for batch, scores in tile.scores(np.arange(len(anchors)), np.arange(len(rows))):
        in_range = (scores <= limits[batch, :1]) & (scores >= floors[batch, None])
        anchor, row = np.nonzero(
            in_range & (tile.anchor_labels[batch, None] != tile.row_labels)
        )
        score = scores[anchor, row]
        slot = (score[:, None] <= limits[batch[anchor], 1:]).sum(axis=1)
        candidates.append(tile.best(batch[anchor], slot, row, score, k))
    return _to_candidates_table(candidates)


class _Tile:
    def __init__(self, anchors: pa.Table, rows: pa.Table):
        labels = pc.unique(anchors["label"])
        self.anchor_ids = anchors["id"].to_numpy()
        self.row_ids = rows["id"].to_numpy()
        self.anchor_labels, self.row_labels = (
            pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
            for table in (anchors, rows)
        )
        vectors = _to_padded_matrix(anchors["vector"], 0), _to_padded_matrix(
            rows["vector"], 0
        )
        score_bound = np.prod(
            [np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in vectors]
        )
        dtype = next(
            (
                dtype
                for dtype, max_exact in _MAX_EXACT_INT_BY_DTYPE.items()
                if score_bound < max_exact
            ),
            None,
        )
        if dtype is None:
            raise OverflowError(
                "Inner products may not fit 64 bits; normalise the vectors or lower the scale."
            )
        n_dims = min(matrix.shape[1] for matrix in vectors)
        self._anchors, self._rows = (
            matrix[:, :n_dims].astype(dtype) for matrix in vectors
        )

    def by_label(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return the anchor indices and row indices for each label that has anchors."""
        n_labels = self.anchor_labels.max(initial=-1) + 1

        def group_indices(labels: np.ndarray) -> list[np.ndarray]:
            order = np.argsort(labels)
            return np.split(order, labels[order].searchsorted(np.arange(n_labels)))[1:]

        return zip(group_indices(self.anchor_labels), group_indices(self.row_labels))

    def scores(
        self, anchors: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of anchor indices, each with its score matrix against the given rows."""
        if len(rows):
            row_vectors = self._rows[rows].T
            batch_size = max(_SCORES_PER_BATCH // len(rows), 1)
            for batch in (
                anchors[start : start + batch_size]
                for start in range(0, len(anchors), batch_size)
            ):
                yield batch, (self._anchors[batch] @ row_vectors).astype(np.int64)

    def best(
        self,
        anchor: np.ndarray,
        slot: np.ndarray,
        row: np.ndarray,
        score: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return the top ``k`` per anchor and slot. Slots are monotonic in score, so one sort orders both."""
        order = np.lexsort((self.row_ids[row], -score, anchor))
        is_top_k = np.ones(len(order), bool)
        is_top_k[k:] = (anchor[order[k:]] != anchor[order[:-k]]) | (
            slot[order[k:]] != slot[order[:-k]]
        )
        top_k = order[is_top_k]
        return np.array(
            [
                self.anchor_ids[anchor[top_k]],
                slot[top_k],
                self.row_ids[row[top_k]],
                score[top_k],
            ]
        )


def _to_padded_matrix(lists: pa.ChunkedArray, fill_value: int) -> np.ndarray:
    """Convert lists to matrix rows, right-padded to the length of the longest list."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lengths), lengths.max(initial=0)), fill_value, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def _to_candidates_table(candidates: list[np.ndarray]) -> pa.Table:
    return pa.table(
        list(np.hstack([np.empty((4, 0), np.int64), *candidates])),
        ["anchor_id", "slot", "id", "score"],
    )
