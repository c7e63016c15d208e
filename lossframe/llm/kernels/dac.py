"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks, least significant first. Level k stores the k-th chunk of every value that has one,
plus a continuation bitmap. A position's rank (the number of set bits before it) is the value's index in the next level.

All integers are little-endian. The header holds the number of levels and each level's width and length as 64-bit
integers. Each level then stores its chunks, its bitmap, and a 32-bit rank sample for every 512 bits. The last level
stores only chunks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_RANK_BLOCK_BITS = 512
_BITS_PER_FLAG = 1 + 32 / _RANK_BLOCK_BITS

# The widest chunk that fits in four bytes at any bit offset.
_MAX_WIDTH = 25


def encode(values: np.ndarray) -> bytes:
    """Encode uint32 values with the chunk widths that minimize size. Requires fewer than 2**32 values."""
    widths = find_optimal_widths(values)
    header, parts = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        parts.append(_pack_bits(values & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            values = values >> np.uint32(width)
            flags = np.pad(values > 0, (0, -len(values) % _RANK_BLOCK_BITS))
            popcounts = np.count_nonzero(flags.reshape(-1, _RANK_BLOCK_BITS), axis=1)
            parts += [
                np.packbits(flags, bitorder="little").tobytes(),
                (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes(),
            ]
            values = values[np.flatnonzero(flags)]
    return b"".join([np.array(header, "<u8").tobytes(), *parts])


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize encoded size, by dynamic programming from the most significant bit down."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        n = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                n * (high - low + (high < n_bits) * _BITS_PER_FLAG) + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, min(low + _MAX_WIDTH, n_bits) + 1)
        )
    return best[0][1]


class DacReader:
    """Random-access reader for DAC-encoded values, backed by a ``read_at(n_bytes, offset)`` callable."""

    def __init__(self, read_at: Callable[[int, int], bytes]):
        self._read_at, self._levels = read_at, []
        n_levels = int.from_bytes(read_at(8, 0), "little")
        chunks_offset = 8 + 16 * n_levels
        for width, length in (
            np.frombuffer(read_at(16 * n_levels, 8), "<u8").reshape(-1, 2).tolist()
        ):
            n_blocks = -(-length // _RANK_BLOCK_BITS)
            bitmap_offset = chunks_offset + -(-length // 8) * width
            ranks_offset = bitmap_offset + n_blocks * _RANK_BLOCK_BITS // 8
            self._levels.append((width, chunks_offset, bitmap_offset, ranks_offset))
            chunks_offset = ranks_offset + 4 * n_blocks
        self.n_bytes = bitmap_offset

    def between(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """Decode the non-empty range ``[start, stop)``. A single value reads fewer than 100 bytes per level."""
        width, chunks_offset, bitmap_offset, ranks_offset = self._levels[level]
        group, skip = divmod(start, 8)
        packed = self._read_at(
            (-(-stop // 8) - group) * width, chunks_offset + group * width
        )
        values = _unpack_bits(packed, width)[skip : skip + stop - start]
        if level + 1 < len(self._levels):
            block, skip = divmod(start, _RANK_BLOCK_BITS)
            packed = self._read_at(
                -(-(skip + stop - start) // 8),
                bitmap_offset + block * _RANK_BLOCK_BITS // 8,
            )
            flags = np.unpackbits(
                np.frombuffer(packed, np.uint8), bitorder="little"
            ).view(bool)
            continued = np.flatnonzero(flags[skip : skip + stop - start])
            if len(continued):
                rank = int.from_bytes(
                    self._read_at(4, ranks_offset + 4 * block), "little"
                ) + int(flags[:skip].sum())
                values[continued] |= self.between(
                    rank, rank + len(continued), level + 1
                ) << np.uint32(width)
        return values


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack each group of eight chunks into ``width`` bytes, least significant bit first."""
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), width + 4), np.uint8)
    for i in range(8):
        byte, bit = divmod(i * width, 8)
        packed[:, byte : byte + 4].view("<u4")[:, 0] |= groups[:, i] << np.uint32(bit)
    return packed[:, :width].tobytes()


def _unpack_bits(packed: bytes, width: int) -> np.ndarray:
    groups = np.empty((len(packed) // width, 8), np.uint32)
    padded = packed + bytes(4)
    for i in range(8):
        byte, bit = divmod(i * width, 8)
        groups[:, i] = np.ndarray(
            len(groups), "<u4", padded, byte, (width,)
        ) >> np.uint32(bit)
    return groups.ravel() & np.uint32((1 << width) - 1)
