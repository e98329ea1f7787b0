"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for sequences of small integers.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of
every value, and a continuation bitmap marks the values with more chunks. Level 1 stores their
second chunks, and so on. A value's position in the next level is its rank in the bitmap (the number
of preceding set bits), which a rank directory provides in constant time. This allows random access
to any value without decoding the others.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Bits per chunk in each level, 32 in total; each must divide 8.
CHUNK_BITS = (8, 4, 4, 8, 8)

_WORDS_PER_RANK_BLOCK = 8


class Level(NamedTuple):
    """Packed chunks, their continuation bitmap, and a rank directory sampled every 512 bits."""

    chunks: np.ndarray
    goes_on: np.ndarray
    directory: np.ndarray

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position."""
        word = positions >> 6
        bit = (positions & 63).astype(np.uint64)
        block, offset = np.divmod(word, _WORDS_PER_RANK_BLOCK)
        counts = np.bitwise_count(
            self.goes_on.reshape(-1, _WORDS_PER_RANK_BLOCK)[block]
        )
        in_block = (counts * (np.arange(_WORDS_PER_RANK_BLOCK) < offset[:, None])).sum(
            axis=1
        )
        in_word = np.bitwise_count(self.goes_on[word] & ((1 << bit) - 1))
        return (self.directory[block] + in_block + in_word).astype(np.int64)


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def encode(values: np.ndarray) -> list[Level]:
    """Encode values as one level per entry of `CHUNK_BITS`; unused levels are empty."""
    levels = []
    for bits in CHUNK_BITS:
        per_byte = 8 // bits
        chunks = _pad_to_multiple(values.astype(np.uint8) & ((1 << bits) - 1), per_byte)
        packed = sum(
            chunks[slot::per_byte] << (slot * bits) for slot in range(per_byte)
        )
        high_bits = values >> bits
        has_more = high_bits != 0
        bitmap = _pad_to_multiple(
            np.packbits(has_more, bitorder="little"), 8 * _WORDS_PER_RANK_BLOCK
        ).view("<u8")
        block_counts = (
            np.bitwise_count(bitmap).reshape(-1, _WORDS_PER_RANK_BLOCK).sum(axis=1)
        )
        levels.append(
            Level(
                packed, bitmap, (np.cumsum(block_counts) - block_counts).astype("<u4")
            )
        )
        values = high_bits[has_more]
    return levels


def _read_chunks(level: Level, bits: int, positions: np.ndarray) -> np.ndarray:
    byte, slot = np.divmod(positions, 8 // bits)
    return (level.chunks[byte] >> (slot * bits) & ((1 << bits) - 1)).astype(np.uint32)


def decode_at(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode the values at arbitrary positions, using one rank query per additional chunk."""
    values = np.zeros(len(positions), np.uint32)
    pending = np.arange(len(positions))
    shift = 0
    for level, bits in zip(levels, CHUNK_BITS):
        values[pending] |= _read_chunks(level, bits, positions) << shift
        has_more = (
            level.goes_on.view(np.uint8)[positions >> 3] >> (positions & 7) & 1 == 1
        )
        pending = pending[has_more]
        positions = level.rank(positions[has_more])
        shift = shift + bits
    return values


def decode_range(
    levels: Sequence[Level], start: int, count: int, depth: int = 0
) -> np.ndarray:
    """Decode a range of values. Its chunks are contiguous, so one rank query per level suffices."""
    if not count:
        return np.zeros(0, np.uint32)
    level = levels[depth]
    bits = CHUNK_BITS[depth]
    end = start + count
    per_byte = 8 // bits
    packed = level.chunks[start // per_byte : end // per_byte + 1]
    chunks = np.stack(
        [packed >> shift & ((1 << bits) - 1) for shift in range(0, 8, bits)], axis=1
    )
    values = chunks.ravel()[start % per_byte :][:count].astype(np.uint32)

    bitmap = level.goes_on.view(np.uint8)[start // 8 : end // 8 + 1]
    has_more = np.unpackbits(bitmap, bitorder="little").view(bool)
    pending = np.flatnonzero(has_more[start % 8 :][:count])
    next_start = int(level.rank(np.array([start]))[0])
    values[pending] |= decode_range(levels, next_start, len(pending), depth + 1) << bits
    return values
