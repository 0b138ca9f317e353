"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in slices of this size, which keeps temporary arrays small and in the cache.
SLICE_BYTES = 1 << 19


def counts_to_offsets(counts) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def build_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """The values, cut into lists at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def compute_slice_bounds(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Consecutive slices that each hold about `size` bytes. A text is never cut."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[:-1]
    cuts = [*np.flatnonzero(np.diff(starts // size, prepend=-1)).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in zip(cuts, cuts[1:])]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose `text` column holds about `size` bytes."""
    for batch in batches:
        for bounds in compute_slice_bounds(batch["text"], size):
            yield batch[bounds]


def batch_by_size(items: Iterable, size: int, weigh=len) -> Iterator[list]:
    """Consecutive items, in lists that end as soon as they weigh `size`."""
    held, weight = [], 0
    for item in items:
        held.append(item)
        weight += weigh(item)
        if weight >= size:
            yield held
            held, weight = [], 0
    if held:
        yield held


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which any of the keys differs from the position before."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(starts)
