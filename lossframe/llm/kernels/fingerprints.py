"""SimHash text fingerprints (Charikar, "Similarity estimation techniques from rounding algorithms", 2002)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash

_SHINGLES_PER_BATCH = 1 << 15


def replace_texts(
    batches: Iterable[pa.RecordBatch], shingle_words: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with its SimHash ``fingerprint``."""
    for batch in batches:
        fingerprints = [
            _compute_simhash(text.as_py(), shingle_words, seed)
            for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _compute_simhash(text: bytes, shingle_words: int, seed: int) -> int:
    # bytes.lower() and bytes.split() only recognize ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[islice(words, i, None) for i in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
