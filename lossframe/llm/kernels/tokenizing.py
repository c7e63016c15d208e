"""Batch tokenization with the ``tokenizers`` library, using a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import string
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer, models, pre_tokenizers

# The piece cache takes 32 MiB for a vocabulary of 16-bit ids. Pieces too large for a slot are not cached.
_SLOT_BITS = 20
_KEY_BYTES = 15
_IDS_PER_SLOT = 7

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PIECES_PER_CALL = 256


class Encoder:
    """Caching encoder whose ids match tokenizing whole texts without special tokens, padding or truncation.

    In plain byte-level BPE, a token never spans certain byte pairs. Texts are split into pieces at those pairs and
    looked up in a direct-mapped cache with ``2 ** slot_bits`` slots; only cache misses are sent to the tokenizer.
    For any other tokenizer, texts are not split.
    """

    def __init__(self, tokenizer: Tokenizer, slot_bits: int = _SLOT_BITS):
        self._tokenizer = tokenizer
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cuts = _cuts(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        # Each cache entry holds a piece's token ids, with their count in the last element.
        self._slot_shift = np.uint64(64 - slot_bits)
        self._keys = np.zeros((1 << slot_bits, (_KEY_BYTES + 1) // 8), np.uint64)
        self._entries = np.zeros(
            (1 << slot_bits, _IDS_PER_SLOT + 1),
            np.min_scalar_type(len(self._token_bytes) - 1),
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's end offset. Malformed UTF-8 is replaced with U+FFFD."""
        texts = [
            text if text.isascii() else text.decode(errors="replace").encode()
            for text in texts
        ]
        joined = b"".join(texts)
        text_ends = np.cumsum(list(map(len, texts)))
        is_boundary = np.ones(len(joined) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(
            np.ndarray(max(len(joined) - 1, 0), ">u2", joined, 0, (1,))
        )
        is_boundary[text_ends] = True
        offsets = np.flatnonzero(is_boundary)
        pieces = _to_binary_array(offsets, joined).dictionary_encode()
        id_offsets, ids = _get_offsets_and_data(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return ids.view(np.uint32), id_offsets[np.searchsorted(offsets, text_ends)] // 4

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct pieces. Caching a new piece evicts the entry in its slot."""
        keys, key_fits = _keys(pieces)
        hashes = reduce(
            lambda acc, word: (acc + word) * _GOLDEN_RATIO, keys.T, np.uint64(0)
        )
        slots = (hashes >> self._slot_shift).astype(np.intp)
        is_hit = reduce(np.logical_and, (self._keys.take(slots, axis=0) == keys).T)
        entries = self._entries.take(slots[is_hit], axis=0)
        new_ids, new_counts = self._tokenize(pieces.filter(pa.array(~is_hit)))

        counts = np.empty(len(pieces), np.int64)
        counts[is_hit], counts[~is_hit] = entries[:, -1], new_counts
        offsets = np.append(0, np.cumsum(counts))
        from_cache = np.repeat(is_hit, counts)
        ids = np.empty(offsets[-1], np.uint32)
        ids[from_cache], ids[~from_cache] = (
            entries[_prefix_mask(entries[:, -1], _IDS_PER_SLOT + 1)],
            new_ids,
        )

        cacheable = np.flatnonzero(~is_hit & key_fits & (counts <= _IDS_PER_SLOT))
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        entries = _gather_windows(
            ids.astype(entries.dtype), offsets[to_cache], _IDS_PER_SLOT + 1
        )
        entries[:, -1] = counts[to_cache]
        self._keys[target_slots], self._entries[target_slots] = keys[to_cache], entries
        return _to_binary_array(4 * offsets, ids)

    def _tokenize(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each piece.

        Adjacent pieces that meet at a valid split point are batched into one tokenizer call. Their boundaries are
        then recovered from the token byte lengths.
        """
        offsets, data = _get_offsets_and_data(pieces)
        is_batch_boundary = np.ones(len(offsets), bool)
        is_batch_boundary[1:-1] = ~self._cuts[
            data[offsets[1:-1] - 1], data[offsets[1:-1]]
        ]
        is_batch_boundary[::_PIECES_PER_CALL] = True
        encoded = [np.empty(0, np.uint32)]
        id_offsets = np.zeros(len(offsets), np.int64)
        for start, stop in pairwise(np.flatnonzero(is_batch_boundary).tolist()):
            text = data[offsets[start] : offsets[stop]].tobytes().decode()
            [encoding] = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.uint32)
            splits = (
                self._token_bytes[ids]
                .cumsum()
                .searchsorted(offsets[start + 1 : stop] - offsets[start], "right")
            )
            id_offsets[start + 1 : stop], id_offsets[stop] = id_offsets[
                start
            ] + splits, id_offsets[start] + len(ids)
            encoded.append(ids)
        return np.concatenate(encoded), np.diff(id_offsets)


def _to_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _get_offsets_and_data(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a binary array, which must not be a slice of another array."""
    if not len(pieces):
        return np.zeros(1, np.int64), np.empty(0, np.uint8)
    _, offsets, data = pieces.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(pieces) + 1)
    return offsets, np.frombuffer(data, np.uint8, offsets[-1])


def _keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's cache key (prefix and length, packed into 64-bit words) and whether the whole piece fits."""
    (offsets, data), width = _get_offsets_and_data(pieces), _KEY_BYTES + 1
    lengths = np.minimum(np.diff(offsets), width)
    keys = _gather_windows(data, offsets[:-1], width) * _prefix_mask(lengths, width)
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < width


def _gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a window of ``width`` values at each start index, zero-padded past the end."""
    return sliding_window_view(np.pad(values, (0, width)), width)[starts]


def _prefix_mask(counts: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask in which the first ``counts[i]`` elements of row i are true."""
    return np.tri(width + 1, width, -1, bool).take(counts, axis=0)


def _cuts(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of byte pairs that are safe to split: at the start of whitespace, or letter-punctuation."""
    can_split = np.zeros((256, 256), bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and (pre_tokenizer.use_regex, pre_tokenizer.add_prefix_space) == (True, False)
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and all(
            t.content.isascii() and not (t.lstrip or t.rstrip or t.single_word)
            for t in added_tokens
        )
    ):
        can_split[:, list(b" \t\n\r")] = True
        can_split[
            [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
        ] = False
        can_split[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for token in added_tokens:
            can_split[
                list(token.content[:-1].encode()), list(token.content[1:].encode())
            ] = False
    return can_split
