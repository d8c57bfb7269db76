"""Helpers for processing Arrow data in size-bounded batches within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes total at most ``max_size``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - sizes[start] + max_size,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def text_batch_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int
) -> Iterator[slice]:
    """Batch texts into consecutive slices of at most ``max_bytes``. Texts must be non-null and are never split."""
    return batch_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given ``sizes``, which must be positive."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)
