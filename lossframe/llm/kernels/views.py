"""Extract two feature views of a page: its content and its crawl metadata.

The views use disjoint inputs. Content features use the word sequence and ignore tags and whitespace. Metadata features
use tags and line lengths and ignore the characters in each line.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from lossframe.llm.kernels.batches import rebatch_by_text_bytes

_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)

# Vector layout: dense features, then hash buckets for word shapes or tags, then word buckets (content view only).
_N_DENSE_FEATURES = 4
_SMALL_BUCKETS = 1 << 12
_FEATURIZE_BATCH_BYTES = 2 << 20

SparseVector = tuple[np.ndarray, np.ndarray]


def describe(
    batches: Iterable[pa.RecordBatch], word_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` and ``tags`` with sparse ``content`` and ``metadata`` vectors (values and slot indices)."""
    for batch in rebatch_by_text_bytes(batches, _FEATURIZE_BATCH_BYTES):
        texts, featurized = batch["text"].to_pylist(), batch.drop_columns(
            ["text", "tags"]
        )
        views = {
            "content": [
                _extract_content_features(text, word_buckets) for text in texts
            ],
            "metadata": list(
                map(_extract_metadata_features, texts, batch["tags"].to_pylist())
            ),
        }
        for view, vectors in views.items():
            values, indices = zip(*vectors)
            offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
            for name, arrays in ((view, values), (f"{view}_slots", indices)):
                featurized = featurized.append_column(
                    name, pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
                )
        yield featurized


def _extract_content_features(text: bytes, word_buckets: int) -> SparseVector:
    """Return word and bigram repetition ratios, hashed word shapes such as ``Aa,``, and hashed words."""
    words = text.lower().split()
    shapes = np.frombuffer(text.translate(_WORD_SHAPE_TABLE) + b" ", np.uint8)
    counts, n = Counter(words), max(len(words), 1)
    shape_counts = Counter(shapes[:-1][shapes[:-1] != shapes[1:]].tobytes().split())
    repetition = [
        1 - len(counts) / n,
        1 - len(set(zip(words, words[1:]))) / n,
        max(counts.values(), default=0) / n,
    ]
    return _assemble_vector(
        repetition,
        _hash_term_counts(shape_counts, _N_DENSE_FEATURES, _SMALL_BUCKETS),
        _hash_term_counts(counts, _N_DENSE_FEATURES + _SMALL_BUCKETS, word_buckets),
    )


def _extract_metadata_features(page: bytes, tags: list[bytes]) -> SparseVector:
    """Return hashed tags plus page size, line count and max/min line length, both log-scaled and in log2 bins."""
    line_lengths = list(map(len, page.split(b"\n")))
    stats = len(page), len(line_lengths), max(line_lengths), min(line_lengths)
    bins = [b"%d:%d" % (i, value.bit_length()) for i, value in enumerate(stats)]
    return _assemble_vector(
        np.log1p(stats) / 10,
        _hash_term_counts(Counter(tags + bins), _N_DENSE_FEATURES, _SMALL_BUCKETS),
    )


def _assemble_vector(
    dense_features: np.ndarray | list[float], *sparse_features: SparseVector
) -> SparseVector:
    values, indices = zip(
        (dense_features, np.arange(len(dense_features))), *sparse_features
    )
    return np.concatenate(values, dtype=np.float32), np.concatenate(
        indices, dtype=np.int32
    )


def _hash_term_counts(
    term_counts: Counter, offset: int, n_buckets: int
) -> SparseVector:
    """Return the square root of each term's relative frequency and its hash bucket, sorted by value for compression."""
    counts = np.fromiter(term_counts.values(), np.int64, len(term_counts))
    indices = (
        offset
        + np.fromiter(map(zlib.crc32, term_counts), np.int64, len(term_counts))
        % n_buckets
    )
    order = np.argsort(counts, kind="stable")
    return np.sqrt(counts[order] / max(counts.sum(), 1)), indices[order]
