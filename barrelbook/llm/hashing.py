"""Vectorized rolling hashes over bytes and words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def roll(hashes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word."""
    return mix64(hashes) + next_words


BYTE_HASHES = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint32)


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window of ``width`` values in O(log width) passes.

    ``combine(left, right, step)`` merges windows that start ``step`` positions apart. Windows in
    the final pass overlap unless ``width`` is a power of two.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], step)
        current_width += step
    return values
