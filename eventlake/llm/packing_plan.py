"""Compute sequence packing patterns and their repeat counts from a histogram of chunk lengths.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost depends on the window
size, not on the number of chunks.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """The chunk lengths in a sequence, and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(
    histogram: np.ndarray, depth: int = 3, bins: int = 256
) -> list[PackingPattern]:
    """Return patterns using exactly ``histogram[n]`` chunks of each length n from 1 to the window (the last index).

    Lengths are rounded up into at most ``bins`` bins, and non-negative least squares gives a repeat count for
    each combination of up to ``depth`` bins that fills the window. The counts are rounded and applied while
    chunks are available. Leftover chunks, and any capacity left by rounding, are packed greedily.
    """
    window = len(histogram) - 1
    bin_width = -(-window // bins)
    counts = histogram.copy()
    patterns = []
    for combination, repeats in _solve_repeat_counts(histogram, bin_width, depth):
        while repeats and (lengths := _longest_in_bins(counts, combination, bin_width)):
            patterns.append(
                _allocate_pattern(counts, _fill_sequence(counts, lengths), repeats)
            )
            repeats -= patterns[-1].repeats
    while counts.any():
        patterns.append(
            _allocate_pattern(
                counts,
                _fill_sequence(counts, [int(np.flatnonzero(counts)[-1])]),
                int(counts.max()),
            )
        )
    return patterns


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``||matrix @ x - target||`` subject to x >= 0, using the Lawson-Hanson active-set method.

    The solution has at most as many positive entries as the matrix has rows, so rounding adds little error.
    """
    x = np.zeros(matrix.shape[1])
    residual = target.astype(float)
    tolerance = 1e-10 * np.abs(target @ matrix).max()
    while (neg_gradient := residual @ matrix).max() > tolerance:
        passive_set = np.union1d(np.flatnonzero(x), neg_gradient.argmax())
        while (solution := _least_squares(matrix[:, passive_set], target)).min() < 0:
            step_sizes = np.where(
                solution < 0,
                x[passive_set] / (x[passive_set] - solution.clip(max=-1e-300)),
                np.inf,
            )
            x[passive_set] += step_sizes.min() * (solution - x[passive_set])
            x[passive_set[step_sizes.argmin()]] = 0
            passive_set = np.delete(passive_set, step_sizes.argmin())
        x[passive_set] = solution
        prev_residual = residual
        residual = target - matrix[:, passive_set] @ solution
        if residual @ residual >= prev_residual @ prev_residual:
            break
    return x


def _least_squares(independent_columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.solve(
        independent_columns.T @ independent_columns, target @ independent_columns
    )


def _solve_repeat_counts(
    histogram: np.ndarray, bin_width: int, depth: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return (bin combination, repeat count) pairs, starting with those that hold the longest chunks."""
    capacity = (len(histogram) - 1) // bin_width
    combinations = list(_integer_partitions(capacity, depth, capacity))
    matrix = np.column_stack(
        [
            np.bincount(combination, minlength=capacity + 1)[1:]
            for combination in combinations
        ]
    )
    bin_counts = (
        histogram[1 : capacity * bin_width + 1].reshape(capacity, bin_width).sum(axis=1)
    )
    # Weight residuals by token count, since short leftover chunks are the easiest to place.
    weights = np.arange(1.0, capacity + 1)
    repeats = np.rint(
        nonnegative_least_squares(matrix * weights[:, None], bin_counts * weights)
    )
    return [
        (combinations[column], int(repeats[column]))
        for column in np.flatnonzero(repeats)
    ]


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield the descending partitions of ``total`` into at most ``max_parts`` integers from 1 to ``max_value``."""
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(min(total, max_value), (total - 1) // max_parts, -1):
            yield from (
                (first, *rest)
                for rest in _integer_partitions(total - first, max_parts - 1, first)
            )


def _longest_in_bins(
    counts: np.ndarray, combination: tuple[int, ...], bin_width: int
) -> list[int]:
    """Return the longest available length for each bin in a combination, or an empty list if any is exhausted."""
    remaining, lengths = counts.copy(), []
    for bin_number in combination:
        min_length = (bin_number - 1) * bin_width + 1
        available = np.flatnonzero(remaining[min_length : min_length + bin_width])
        if not available.size:
            return []
        lengths.append(min_length + int(available[-1]))
        remaining[lengths[-1]] -= 1
    return lengths


def _fill_sequence(counts: np.ndarray, lengths: list[int]) -> list[int]:
    """Fill a sequence greedily, preferring an exact fit of one or two chunks over the longest chunk that fits."""
    remaining = counts - np.bincount(lengths, minlength=len(counts))
    free_capacity = len(counts) - 1 - sum(lengths)
    lengths = list(lengths)
    while (fits := remaining[: free_capacity + 1] > 0).any():
        fits[0] = True
        exact_fits = fits & fits[::-1]
        lengths.append(
            int(np.flatnonzero(exact_fits if exact_fits.any() else fits)[-1])
        )
        remaining[lengths[-1]] -= 1
        free_capacity -= lengths[-1]
    return lengths


def _allocate_pattern(
    counts: np.ndarray, lengths: list[int], max_repeats: int
) -> PackingPattern:
    """Repeat a pattern as often as ``counts`` allows, up to ``max_repeats``, and decrement ``counts`` in place."""
    required = Counter(lengths)
    repeats = min(
        max_repeats,
        *(int(counts[length]) // count for length, count in required.items()),
    )
    for length, count in required.items():
        counts[length] -= count * repeats
    return PackingPattern(tuple(sorted(lengths, reverse=True)), repeats)
