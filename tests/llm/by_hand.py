"""Pure-Python reference implementations that follow the operators' definitions directly."""

import hashlib
import math

from tests.llm.support import words


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def find_periodic_runs(sequence, min_repeats=4, min_words=6):
    """Return (start, length, period) for every run, by brute force over all periods and positions."""
    runs = []
    for period in range(1, len(sequence) // min_repeats + 1):
        start = 0
        for pos in range(len(sequence) - period + 1):
            if pos + period == len(sequence) or sequence[pos] != sequence[pos + period]:
                length = pos + period - start
                if length >= max(min_words, min_repeats * period):
                    segment = sequence[start : start + length]
                    if not any(
                        segment[shift:] == segment[:-shift]
                        for shift in range(1, period)
                    ):
                        runs.append((start, length, period))
                start = pos + 1
    return sorted(runs)


def collapsed(sequence, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(sequence) if pos not in dropped_positions
    )


def run_digest(doc_id, text):
    runs = find_periodic_runs(words(text))
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
    exponent = 1000 * longest[1] // longest[2] if runs else None
    serialized_runs = "".join(",".join(map(str, run)) + "\n" for run in runs)
    return (
        doc_id,
        len(runs),
        *longest,
        exponent,
        sha256(serialized_runs),
        sha256(collapsed(words(text), runs)),
    )


def reference_triplets(
    rows, is_anchor, n_positives=5, n_negatives=3, min_pct=50, max_pct=95, scale=256
):
    """Mine hard-negative triplets from (id, vector, label) rows by ranking all rows for every anchor."""
    valid_rows = {
        vec_id: (label, [math.floor(scale * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor in filter(is_anchor, valid_rows):
        label, vector = valid_rows[anchor]
        scores = {
            row: sum(x * y for x, y in zip(vector, other))
            for row, (_, other) in valid_rows.items()
        }
        ranked = sorted(scores.keys() - {anchor}, key=lambda row: (-scores[row], row))
        for positive in [row for row in ranked if valid_rows[row][0] == label][
            :n_positives
        ]:
            low, high = min_pct * scores[positive], max_pct * scores[positive]
            negatives = [
                row
                for row in ranked
                if valid_rows[row][0] != label and low <= 100 * scores[row] <= high
            ]
            for rank, negative in enumerate(negatives[:n_negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)
