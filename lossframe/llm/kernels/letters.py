"""Count hashed character n-grams by language and look them up in a bit-sliced Bloom filter.

Each filter shard stores one row of bytes per slot, with one bit per language. All of an n-gram's slots are in the
same shard, given by its hash modulo the number of shards.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from lossframe.llm.kernels.batches import rebatch_by_text_bytes

_SPACE = ord(" ")
_COUNT_BATCH_BYTES = 3 << 20
_HASH_BATCH_BYTES = 1 << 17
_BLOCK_BYTES = 2 << 20


def count_grams(
    batches: Iterable[pa.RecordBatch], lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield a partial ``count`` per ``lang`` and ``gram`` for each batch of a partition."""
    for batch in rebatch_by_text_bytes(batches, _COUNT_BATCH_BYTES):
        for lang in batch["lang"].unique():
            lang_batches = rebatch_by_text_bytes(
                [batch.filter(pc.equal(batch["lang"], lang))], _HASH_BATCH_BYTES
            )
            hashes = [
                ngrams
                for chunk in lang_batches
                for ngrams, _ in _hash_ngrams(chunk["text"], lengths)
            ]
            ngrams, counts = pa.chunked_array(hashes).value_counts().flatten()
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "count": counts}
            )


def make_shard(
    words: pa.Table, slots: int, width: int, n_languages: int, n_hashes: int
) -> pa.Table:
    """Build a shard's ``bits`` and per-language false-positive ``rates`` from its nonzero 64-bit words."""
    packed = np.zeros(slots * width // 8, "<i8")
    packed[words["word"].to_numpy()] = words["bits"].to_numpy()
    bits = packed.view(np.uint8).reshape(slots, width)
    rates = [
        (np.count_nonzero(bits[:, i // 8] & (1 << i % 8)) / slots) ** n_hashes
        for i in range(n_languages)
    ]
    return pa.table(
        {"shard": words["shard"][:1], "bits": [bits.tobytes()], "rates": [rates]}
    )


def count_hits(
    batches: Iterable[pa.RecordBatch],
    bits: Broadcast,
    n_languages: int,
    n_hashes: int,
    lengths: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its n-gram count (``n_grams``) and per-language Bloom filter ``hits``.

    ``bits`` is a broadcast of the entire filter, indexed by shard, slot and byte.
    """
    for batch in rebatch_by_text_bytes(batches, _HASH_BATCH_BYTES):
        yield _with_hit_counts(
            batch,
            lambda ngrams: _lookup_language_masks(bits.value, ngrams, n_hashes),
            n_languages,
            lengths,
        )


def make_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a partition into blocks and pack each one into a single row with a ``rows`` list column."""
    for batch in rebatch_by_text_bytes(batches, _BLOCK_BYTES):
        yield pa.record_batch(
            {
                "rows": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch.to_struct_array()
                )
            }
        )


def ask_shards(
    batches: Iterable[pa.RecordBatch], n_shards: int, lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield one lookup request per ``block`` and ``shard``, holding the block's distinct ``grams`` for that shard."""
    for batch in batches:
        for block, rows in zip(batch["block"], batch["rows"]):
            ngrams = _distinct_ngram_hashes(
                pa.RecordBatch.from_struct_array(rows.values), n_shards, lengths
            )
            shards, starts = np.unique(ngrams % n_shards, return_index=True)
            payloads = pa.array(
                [part.tobytes() for part in np.split(ngrams, starts)[1:]], pa.binary()
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(block, len(shards)),
                    "shard": shards,
                    "grams": payloads,
                }
            )


def answer_blocks(
    batches: Iterable[pa.RecordBatch], width: int, n_hashes: int
) -> Iterator[pa.RecordBatch]:
    """Look up the language ``masks`` of each request's ``grams``. A shard's ``bits`` row must precede its requests."""
    for batch in batches:
        responses = []
        for row in batch.to_pylist():
            if row["block"] is None:
                bits = np.frombuffer(row["bits"], np.uint8).reshape(1, -1, width)
            else:
                masks = _lookup_language_masks(
                    bits, np.frombuffer(row["grams"], np.int64), n_hashes
                )
                responses.append(
                    {
                        "block": row["block"],
                        "shard": row["shard"],
                        "masks": masks.tobytes(),
                    }
                )
        if responses:
            yield pa.RecordBatch.from_pylist(responses)


def count_answers(
    block: pa.Table,
    replies: pa.Table,
    n_shards: int,
    width: int,
    n_languages: int,
    lengths: Sequence[int],
) -> pa.Table:
    """Compute the same output as :func:`count_hits` for one block, using the shards' lookup responses."""
    batch = pa.RecordBatch.from_struct_array(block["rows"][0].values)
    requested = pa.array(_distinct_ngram_hashes(batch, n_shards, lengths))
    masks = np.frombuffer(
        b"".join(replies.sort_by("shard")["masks"].to_pylist()), np.uint8
    ).reshape(-1, width)
    result = _with_hit_counts(
        batch,
        lambda ngrams: masks[pc.index_in(ngrams, requested).to_numpy()],
        n_languages,
        lengths,
    )
    return pa.Table.from_batches([result])


def _lookup_language_masks(
    bits: np.ndarray, ngrams: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return each n-gram's language bitmask: the bitwise AND of all its slots."""
    n_shards, slots, width = bits.shape
    rows = bits.reshape(-1, width)
    offsets = ngrams % n_shards * slots if n_shards > 1 else 0
    masks = rows.take(offsets + (ngrams & (slots - 1)), axis=0)
    for i in range(1, n_hashes):
        masks &= rows.take(
            offsets + ((ngrams + i * ((ngrams >> 32) | 1)) & (slots - 1)), axis=0
        )
    return masks


def _with_hit_counts(
    batch: pa.RecordBatch,
    lookup_masks: Callable[[np.ndarray], np.ndarray],
    n_languages: int,
    lengths: Sequence[int],
) -> pa.RecordBatch:
    hits = np.zeros((batch.num_rows, n_languages), np.int64)
    n_grams = np.zeros(batch.num_rows, np.int64)
    for ngrams, counts_per_text in _hash_ngrams(batch["text"], lengths):
        masks = lookup_masks(ngrams)
        non_empty_rows = np.flatnonzero(counts_per_text)
        starts = (np.cumsum(counts_per_text) - counts_per_text)[non_empty_rows]
        for language in range(n_languages):
            is_hit = (masks[:, language // 8] >> (language % 8)) & 1
            hits[non_empty_rows, language] += np.add.reduceat(
                is_hit, starts, dtype=np.int64
            )
        n_grams += counts_per_text
    hit_lists = pa.ListArray.from_arrays(
        np.arange(0, hits.size + 1, n_languages, dtype=np.int32), hits.ravel()
    )
    return (
        batch.drop_columns("text")
        .append_column("n_grams", pa.array(n_grams))
        .append_column("hits", hit_lists)
    )


def _distinct_ngram_hashes(
    batch: pa.RecordBatch, n_shards: int, lengths: Sequence[int]
) -> np.ndarray:
    """Return the batch's distinct n-gram hashes, sorted by shard and then by value."""
    hashes = [
        ngrams
        for chunk in rebatch_by_text_bytes([batch], _HASH_BATCH_BYTES)
        for ngrams, _ in _hash_ngrams(chunk["text"], lengths)
    ]
    ngrams = np.sort(pa.chunked_array(hashes).unique().to_numpy())
    return ngrams[np.argsort(ngrams % n_shards, kind="stable")]


def _hash_ngrams(
    texts: pa.Array, lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the concatenated hashes of all texts and the n-gram count per text.

    Letters are lowercased, each text is padded with spaces, and every run of non-letters collapses to one space.
    """
    padded = [f" {text.decode(errors='replace')} " for text in texts.to_pylist()]
    sizes = np.array(list(map(len, padded)))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    char_map = np.bincount(code_points).astype(np.uint64)
    char_map[char_map > 0] = [
        _normalize_char(chr(code_point)) for code_point in np.flatnonzero(char_map)
    ]
    code_points = char_map[code_points]
    starts = np.cumsum(sizes) - sizes
    keep_mask = (code_points != _SPACE) | (np.roll(code_points, 1) != _SPACE)
    keep_mask[starts] = True
    code_points = code_points[keep_mask]
    sizes = np.add.reduceat(keep_mask, starts)

    hashes = np.zeros(len(code_points), np.uint64)
    in_bounds = np.ones(len(code_points), bool)
    for length in range(1, max(lengths) + 1):
        hashes = (hashes + np.roll(code_points, 1 - length)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        hashes ^= hashes >> np.uint64(29)
        if length in lengths:
            yield hashes[in_bounds].view(np.int64), np.maximum(sizes - length + 1, 0)
        in_bounds[(np.cumsum(sizes) - length)[sizes >= length]] = False


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )
