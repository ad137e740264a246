"""Vectorized 64-bit hashing of words and sliding windows over batches of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from creditloom.llm.arrays import sizes_to_offsets, concat_ranges

WHITESPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """The words of a batch of texts, in order. Positions are byte offsets within each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash each value and salt to a pseudorandom 64-bit integer using SplitMix64."""
    values = values + (np.atleast_1d(salt).astype(np.uint64) + 1) * _GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def eight_byte_keys(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a big-endian integer, which preserves sort order."""
    return np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,))


def split_words(texts: Sequence[bytes], separators: bytes = WHITESPACE) -> Words:
    """Split texts into words, defined as maximal runs of bytes not in ``separators``."""
    data = separators[:1].join([b"", *texts, b""])
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.translate(word_byte_table), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    word_counts = np.diff(np.searchsorted(starts, text_starts))
    base = np.repeat(text_starts[:-1], word_counts)
    return Words(
        _hash_spans(data, starts, ends - starts),
        starts - base,
        ends - base,
        word_counts,
    )


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    keys = eight_byte_keys(data)
    excess_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
    hashes = mix64(keys[starts] >> excess_bits, sizes)
    # Hash bytes beyond the first eight in 8-byte blocks, working back from the end of the span.
    long_spans = np.flatnonzero(sizes > 8)
    block_counts = (sizes[long_spans] - 1) // 8
    blocks_from_end = concat_ranges(1, block_counts)
    tail_hashes = mix64(
        keys[
            np.repeat(starts[long_spans] + sizes[long_spans], block_counts)
            - 8 * blocks_from_end
        ],
        -blocks_from_end,
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(block_counts)[:-1]
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * _GOLDEN_GAMMA
        combined += hashes[step:]
        combined ^= combined >> 29
        combined *= _MIX_MULTIPLIER_1
        hashes = combined
        current_width = current_width + step
    return hashes


def minimisers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in every sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties go to the first occurrence. Identical windows
    select the same relative offset regardless of their position.
    """
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & 0xFFFFFFFF).view(np.int64)
