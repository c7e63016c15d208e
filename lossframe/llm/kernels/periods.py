"""Detect periodic runs (tandem repeats) of words in a batch of texts.

The words of all texts are dictionary-encoded into one flat array. A *segment* is a contiguous range of that array
whose boundaries no run can cross. Initially, each text is one segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lossframe.llm.kernels.batches import rebatch_by_text_bytes

_CHUNK_BYTES = 2 << 20

# Cap the pruning depth, since adversarial input may lose only a few words per level. The lag scan is exact on any
# segment, so it handles whatever remains.
_MAX_DEPTH = 100


def find_and_collapse(
    batches: Iterable[pa.RecordBatch], min_repeats: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Find and collapse periodic runs in ``text``, yielding ``doc_id``, ``n_words``, ``runs`` and ``collapsed``."""
    for batch in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
        tokens = pc.ascii_split_whitespace(
            batch["text"].cast(pa.binary()).view(pa.string())
        )
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        words = tokens.values.filter(is_word)
        offsets = _counts_to_offsets(is_word)[tokens.offsets.to_numpy()]
        word_ids, text_ids = _dictionary_encode(words), np.repeat(
            np.arange(len(batch)), np.diff(offsets)
        )

        positions, segment_ids = find_candidate_segments(
            word_ids, text_ids, min_repeats, min_words
        )
        start, length, period = scan_lags(
            word_ids[positions], segment_ids, min_repeats, min_words
        )
        start = positions[start]

        n_starts, n_ends = (
            np.bincount(bound, minlength=len(word_ids) + 1)
            for bound in (start + period, start + length)
        )
        keep_mask = np.cumsum(n_starts - n_ends)[:-1] == 0
        collapsed = pc.binary_join(
            _to_list_array(
                _counts_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
            ),
            " ",
        )
        runs = pa.StructArray.from_arrays(
            [start - offsets[text_ids[start]], length, period],
            ["start", "length", "period"],
        )
        columns = {
            "n_words": np.diff(offsets),
            "runs": _to_list_array(start.searchsorted(offsets), runs),
            "collapsed": collapsed,
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})


def find_candidate_segments(
    word_ids: np.ndarray, segment_ids: np.ndarray, min_repeats: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the words that could belong to a run, and their zero-based segment IDs.

    Every word in a run occurs at least ``min_repeats`` times, so a segment can be split at any word that occurs less
    often in it. Splitting lowers the counts, so this repeats until every segment is either unchanged or too short.
    """
    positions = np.arange(len(word_ids))
    is_candidate = np.zeros(len(word_ids), bool)
    text_ids = segment_ids
    for _ in range(_MAX_DEPTH):
        if not len(positions):
            break
        segment_word_ids = _dictionary_encode(segment_ids << 32 | word_ids[positions])
        is_rare = np.bincount(segment_word_ids)[segment_word_ids] < min_repeats
        is_split = np.bincount(segment_ids, is_rare)[segment_ids] > 0
        is_candidate[positions[~is_split]] = True
        positions = positions[is_split & ~is_rare]
        segment_ids = _label_consecutive_ranges(positions, text_ids)
        has_min_words = np.bincount(segment_ids)[segment_ids] >= min_words
        positions = positions[has_min_words]
        segment_ids = segment_ids[has_min_words]
    is_candidate[positions] = True
    positions = np.flatnonzero(is_candidate)
    return positions, _label_consecutive_ranges(positions, text_ids)


def scan_lags(
    word_ids: np.ndarray, segment_ids: np.ndarray, min_repeats: int, min_words: int
) -> np.ndarray:
    """Return all runs as an array with rows (start, length, period), sorted by start and then period.

    For each lag q, a segment is scanned in blocks of q words. A run with that period covers at least
    ``min_repeats - 1`` equal blocks and extends less than one block beyond them. ``window_ids[k]`` gives equal IDs to
    equal windows of 2 ** k words (prefix doubling), so comparing two blocks takes two lookups and scanning all lags
    of n words takes O(n log n).
    """
    sizes = np.bincount(segment_ids)
    offsets = _counts_to_offsets(sizes)
    window_ids = [word_ids]
    runs_by_level = [np.empty((3, 0), np.int64)]
    for level in range(int(sizes.max(initial=0) // min_repeats).bit_length()):
        width = 1 << level
        if level:
            window_ids.append(
                _dictionary_encode(
                    window_ids[-1][: -width // 2].astype(np.int64) << 32
                    | window_ids[-1][width // 2 :]
                )
            )
        segment, lag = _expand_counts(
            (sizes // min_repeats + 1).clip(width, 2 * width) - width
        )
        lag += width
        scan_ids, block = _expand_counts(sizes[segment] // lag - 1)
        segment, lag = segment[scan_ids], lag[scan_ids]
        head = offsets[segment] + block * lag
        tail = head + lag - width
        matches = np.flatnonzero(
            (window_ids[-1][head] == window_ids[-1][head + lag])
            & (window_ids[-1][tail] == window_ids[-1][tail + lag])
        )

        n_matches = np.bincount(_label_consecutive_ranges(matches, scan_ids))
        is_candidate = n_matches >= min_repeats - 2
        first_matches = matches[_counts_to_offsets(n_matches)[:-1][is_candidate]]
        segment = segment[first_matches]
        lag = lag[first_matches]
        start = head[first_matches]
        stop = start + (n_matches[is_candidate] + 1) * lag
        for power, level_ids in reversed(list(enumerate(window_ids))):
            step = 1 << power
            start -= step * (
                (start - step >= offsets[segment])
                & _matches_at_lag(level_ids, start - step, lag)
            )
            stop += step * (
                (stop + step <= offsets[segment + 1])
                & _matches_at_lag(level_ids, stop - lag, lag)
            )
        runs_by_level.append(
            np.array([start, stop - start, lag])[
                :, stop - start >= np.maximum(min_words, min_repeats * lag)
            ]
        )

    # Deduplicate by (start, length). Multiples of a run's period match the same range later, so keep the first.
    runs = np.hstack(runs_by_level)
    runs = runs[:, np.unique(runs[0] << 32 | runs[1], return_index=True)[1]]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _matches_at_lag(
    window_ids: np.ndarray, positions: np.ndarray, lag: np.ndarray
) -> np.ndarray:
    return window_ids.take(positions, mode="clip") == window_ids.take(
        positions + lag, mode="clip"
    )


def _label_consecutive_ranges(
    positions: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Assign an ID to each range of consecutive positions within a group. ``group_ids`` must be sorted ascending."""
    return np.cumsum(np.diff(positions + group_ids[positions], prepend=-2) > 1) - 1


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``0 <= j < counts[i]`` as two parallel arrays."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - _counts_to_offsets(counts)[index]


def _dictionary_encode(values: np.ndarray | pa.Array) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy()


def _counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(counts))


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
