"""Katz backoff model kernels, each operating on one block of text or one shard of an n-gram table.

N-grams are keyed by a 64-bit hash and range-partitioned into shards. Rows are dicts with arrays serialized as bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from lossframe.llm.kernels.batches import rebatch_by_text_bytes

Row = dict[str, Any]

_SUM_COLUMN_DTYPES = {"counts": np.int64, "freed": np.float64, "covered": np.float64}


class _BlockNgrams(NamedTuple):
    """A block's distinct n-grams and the index of the one ending at each token (-1 if it crosses a text boundary)."""

    keys: np.ndarray
    at: np.ndarray

    def per_token(self, values: np.ndarray) -> np.ndarray:
        return np.append(values, 0)[self.at]


def compress_array(values: np.ndarray) -> bytes:
    """Compress 8-byte values with zstd after a byte shuffle that groups bytes by significance, lowest first."""
    return zstandard.compress(np.stack(values.view(np.uint8).reshape(-1, 8).T), 1)


def decompress_array(compressed: bytes, dtype: type = np.int64) -> np.ndarray:
    return (
        np.stack(
            np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(8, -1),
            axis=1,
        )
        .view(dtype)
        .ravel()
    )


def make_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of documents, with tokens dictionary-encoded against the block's word hashes."""
    for batch in rebatch_by_text_bytes(batches, block_bytes):
        # A trailing space produces an empty last word, which serves as the end token.
        trimmed = pc.ascii_trim_whitespace(
            pc.ascii_lower(batch["text"].view(pa.string()))
        )
        terminated = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(trimmed, "", " ")
        )
        tokens = pc.ascii_split_whitespace(terminated)
        encoded = tokens.flatten().view(pa.binary()).dictionary_encode()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        columns = {
            "doc_ids": pa.ListArray.from_arrays([0, batch.num_rows], batch["doc_id"]),
            "size": [len(encoded)],
            "lengths": [
                compress_array(tokens.value_lengths().to_numpy().astype(np.int64))
            ],
            "words": [word_hashes.tobytes()],
            "tokens": [compress_array(encoded.indices.to_numpy().astype(np.int64))],
        }
        yield pa.record_batch(columns)


def list_ngrams(
    block: Row, orders: Sequence[int], shards: int, span: int, counted: bool
) -> Iterator[Row]:
    """Yield the block's distinct n-grams as one request per order and group of ``span`` shards."""
    for n, (keys, in_bounds) in enumerate(_keys(block, max(orders)), 1):
        if n in orders:
            keys, counts = np.unique(keys[in_bounds], return_counts=True)
            for partition in _partition_by_shard(
                keys, shards, span, **({"counts": counts} if counted else {})
            ):
                yield {"block": block["block"], "n": n, **partition}


def pass_on(pieces: list[Row], shards: int, span: int) -> Iterator[Row]:
    """Merge a relay's input rows, sum their values by key, and repartition them for the next, narrower ``span``."""
    keys, key_indices = _merge(pieces)
    sums = {
        name: _sum_by_key(pieces, key_indices, name, len(keys))
        for name in _SUM_COLUMN_DTYPES
        if pieces[0].get(name)
    }
    for partition in _partition_by_shard(keys, shards, span, **sums):
        yield {"block": pieces[0]["relay"], "n": pieces[0]["n"], **partition}


def hand_back(rows: list[Row]) -> Iterator[Row]:
    """Fan out the responses a relay received, yielding one response for each request it merged."""
    requests = [row for row in rows if row["keys"]]
    responses = sorted(
        (row for row in rows if not row["keys"]), key=lambda row: row["shard"]
    )
    n = rows[0]["n"]
    columns = {
        name: _concat_responses(responses, n, name)
        for name in ("counts", "weights")
        if responses[0][name]
    }
    for request, indices in zip(requests, _merge(requests)[1]):
        routing_fields = {name: request[name] for name in ("block", "n", "shard")}
        yield routing_fields | {
            name: compress_array(values[indices]) for name, values in columns.items()
        }


def add_up_counts(requests: list[Row], n_frequencies: int) -> Iterator[Row]:
    """Yield a count table shard with its counts of counts, then the global counts of each request's n-grams."""
    keys, key_indices = _merge(requests)
    counts = _sum_by_key(requests, key_indices, "counts", len(keys))
    shard_key = {"n": requests[0]["n"], "shard": requests[0]["shard"]}
    frequencies = [
        int(np.count_nonzero(counts == count)) for count in range(1, n_frequencies + 1)
    ]
    stats = {"types": len(keys), "total": int(counts.sum()), "frequencies": frequencies}
    yield {
        **shard_key,
        **stats,
        "keys": _compress_keys(keys),
        "counts": compress_array(counts),
    }
    for request, indices in zip(requests, key_indices):
        yield {
            **shard_key,
            "block": request["block"],
            "counts": compress_array(counts[indices]),
        }


def sum_contexts(
    rows: list[Row],
    discounts: Sequence[Sequence[float]],
    total: int,
    shards: int,
    span: int,
) -> Iterator[Row]:
    """For each context, yield the block's two partial sums over the words observed after that context.

    ``freed`` is the probability mass that discounting removes from those words, and ``covered`` is the mass that the
    next lower order assigns to them. Each occurrence is weighted by 1 / count, so every n-gram contributes exactly
    once across all blocks.
    """
    block, responses = _split_block_and_responses(rows)
    contexts = lower_order_probs = None
    context_counts = total
    for n, ngrams in enumerate(_extract_ngrams(block, len(discounts)), 1):
        counts = np.maximum(
            ngrams.per_token(_concat_responses(responses, n, "counts")), 1
        )
        discount = _lookup_discounts(discounts[n - 1], counts)
        if contexts is not None:
            in_bounds = ngrams.at >= 0
            context_indices = np.roll(contexts.at, 1)[in_bounds]
            freed = np.bincount(
                context_indices,
                (discount / counts / context_counts)[in_bounds],
                len(contexts.keys),
            )
            covered = np.bincount(
                context_indices,
                (lower_order_probs / counts)[in_bounds],
                len(contexts.keys),
            )
            has_mass = freed > 0
            for partition in _partition_by_shard(
                contexts.keys[has_mass],
                shards,
                span,
                freed=freed[has_mass],
                covered=covered[has_mass],
            ):
                yield {"block": block["block"], "n": n - 1, **partition}
        contexts = ngrams
        lower_order_probs = (counts - discount) / context_counts
        context_counts = np.roll(counts, 1)


def weigh_contexts(parts: list[Row]) -> Iterator[Row]:
    """Yield a backoff table shard with the log10 weights that normalize each context's probabilities to sum to 1."""
    keys, key_indices = _merge(parts)
    freed, covered = (
        _sum_by_key(parts, key_indices, name, len(keys))
        for name in ("freed", "covered")
    )
    weights = np.log10(freed / np.maximum(1 - covered, np.finfo(float).eps))
    yield {
        "n": parts[0]["n"],
        "shard": parts[0]["shard"],
        "keys": _compress_keys(keys),
        "weights": compress_array(weights),
    }


def answer_requests(rows: list[Row]) -> Iterator[Row]:
    """Look up the counts and backoff weights for each request to a shard. Missing n-grams default to 0."""
    tables = {
        name: (np.zeros(1, np.uint64), np.zeros(1, np.int64))
        for name in ("counts", "weights")
    }
    for row in rows:
        if row["block"] is None:
            name = "counts" if row["counts"] else "weights"
            tables[name] = _decompress_keys(row["keys"]), decompress_array(row[name])
    for request in (row for row in rows if row["block"] is not None):
        lookup_keys = _decompress_keys(request["keys"])
        response = {name: request[name] for name in ("block", "n", "shard")}
        for name, (keys, values) in tables.items():
            indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
            response[name] = compress_array(
                np.where(keys[indices] == lookup_keys, values[indices], 0)
            )
        yield response


def score_block(
    rows: list[Row],
    discounts: Sequence[Sequence[float]],
    total: int,
    types: int,
    unknown: float,
    smoothing: float,
) -> Iterator[Row]:
    """Yield per-document metrics as lists. Seen n-grams use their discounted probability; unseen ones back off."""
    block, responses = _split_block_and_responses(rows)
    lengths = decompress_array(block["lengths"])

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(lengths) - lengths)

    result = {"doc_id": block["doc_ids"], "n_tokens": lengths}
    log_probability = np.log10(unknown)
    context_counts = total
    backoff = 0.0
    for n, ngrams in enumerate(_extract_ngrams(block, len(discounts)), 1):
        counts = ngrams.per_token(_concat_responses(responses, n, "counts"))
        if n == 1:
            result["n_known"] = sum_by_document(counts > 0)
            result["base_score"] = sum_by_document(
                np.log10((counts + smoothing) / (total + smoothing * (types + 1)))
            )
        probs = (counts - _lookup_discounts(discounts[n - 1], counts)) / np.maximum(
            context_counts, 1
        )
        log_probability = np.log10(
            probs,
            out=np.zeros(len(probs)) + backoff + log_probability,
            where=counts > 0,
        )
        if n < len(discounts):
            context_counts = np.roll(counts, 1)
            backoff = np.roll(
                ngrams.per_token(
                    _concat_responses(responses, n, "weights", np.float64)
                ),
                1,
            )
    yield {**result, "score": sum_by_document(log_probability)}


def _keys(block: Row, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1 to ``order``, yield the hash of the n-gram ending at each token and whether it lies within one text.

    The previous text's end token doubles as the start symbol. The first text wraps around to the block's last token.
    """
    word_hashes = np.frombuffer(block["words"], np.uint64)[
        decompress_array(block["tokens"])
    ]
    lengths = decompress_array(block["lengths"])
    keys = word_hashes
    in_bounds = np.ones(len(word_hashes), bool)
    for n in range(1, order + 1):
        if n > 1:
            keys = np.roll(keys, 1) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(32)
            keys += word_hashes
        if n > 2:
            in_bounds = np.roll(in_bounds, 1)
            in_bounds[np.cumsum(lengths) - lengths] = False
        yield keys, in_bounds


def _extract_ngrams(block: Row, order: int) -> Iterator[_BlockNgrams]:
    for keys, in_bounds in _keys(block, order):
        indices = np.full(len(keys), -1, np.int32)
        indices[in_bounds], distinct_keys = pd.factorize(
            keys[in_bounds], sort=True, size_hint=1 << 16
        )
        yield _BlockNgrams(distinct_keys, indices)


def _lookup_discounts(
    discounts_by_count: Sequence[float], counts: np.ndarray
) -> np.ndarray:
    return np.take(discounts_by_count, counts, mode="clip")


def _partition_by_shard(
    keys: np.ndarray, shards: int, span: int, **columns: np.ndarray
) -> Iterator[Row]:
    """Range-partition sorted keys and their values into one row per ``span`` shards, keyed by the first shard."""
    if not len(keys):
        return
    shard_width = (2**64 - 1) // shards
    min_shard, max_shard = (
        min(int(key) // shard_width, shards - 1) for key in keys[[0, -1]]
    )
    start_shards = np.arange(
        min_shard - min_shard % span, max_shard + 1, span, dtype=np.uint64
    )
    offsets = np.append(
        np.searchsorted(keys, start_shards * np.uint64(shard_width)), len(keys)
    )
    for i in np.flatnonzero(np.diff(offsets)):
        key_slice = slice(offsets[i], offsets[i + 1])
        compressed = {
            name: compress_array(values[key_slice]) for name, values in columns.items()
        }
        yield {
            "shard": int(start_shards[i]),
            "keys": _compress_keys(keys[key_slice]),
            **compressed,
        }


def _sum_by_key(
    pieces: list[Row], key_indices: list[np.ndarray], column: str, n_keys: int
) -> np.ndarray:
    sums = np.zeros(n_keys, _SUM_COLUMN_DTYPES[column])
    for row, indices in zip(pieces, key_indices):
        sums[indices] += decompress_array(row[column], sums.dtype)
    return sums


def _merge(pieces: list[Row]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys of all rows, and each row's indices into them."""
    keys_per_row = [_decompress_keys(row["keys"]) for row in pieces]
    sorted_keys = np.sort(np.concatenate(keys_per_row))
    keys = sorted_keys[np.append(True, sorted_keys[1:] != sorted_keys[:-1])]
    return keys, [np.searchsorted(keys, row_keys) for row_keys in keys_per_row]


def _split_block_and_responses(rows: list[Row]) -> tuple[Row, list[Row]]:
    """Return the block row and its lookup responses, sorted by shard so that they follow key order."""
    [block] = [row for row in rows if row["shard"] is None]
    return block, sorted(
        (row for row in rows if row is not block), key=lambda row: row["shard"]
    )


def _concat_responses(
    responses: list[Row], n: int, column: str, dtype: type = np.int64
) -> np.ndarray:
    return np.concatenate(
        [
            np.empty(0, dtype),
            *[
                decompress_array(row[column], dtype)
                for row in responses
                if row["n"] == n
            ],
        ]
    )


def _compress_keys(keys: np.ndarray) -> bytes:
    return compress_array(np.diff(keys, prepend=np.uint64(0)))


def _decompress_keys(compressed: bytes) -> np.ndarray:
    return np.cumsum(decompress_array(compressed, np.uint64))
