"""Aggregate event counts over a DataFrame into a fixed-size array."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridtally.llm.batches import build_list_array

_CHUNK_CELLS = 1 << 10
_CHUNK_SCHEMA = "strip long, counts array<double>"


def _to_record_batch(chunk_ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(chunk_ids) + 1) * _CHUNK_CELLS
    return pa.record_batch(
        {"strip": chunk_ids, "counts": build_list_array(offsets, counts.ravel())}
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        counts = batch["counts"].flatten().to_numpy().reshape(-1, _CHUNK_CELLS)
        yield from zip(batch["strip"].to_pylist(), counts)


def _sum_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk_id, chunks in groupby(_iter_chunks(batches), lambda chunk: chunk[0]):
        yield _to_record_batch(
            np.array([chunk_id]), sum(counts for _, counts in chunks)
        )


def distributed_bincount(
    df: DataFrame,
    index_fn: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Count the flat indices that `index_fn` yields from the batches of `df` into an array.

    Each task computes partial counts for its partition. These are split into chunks, shuffled by
    chunk ID (`strip`) and summed, so the driver collects one array regardless of the task count.
    """
    size = math.prod(shape)
    chunked_shape = (math.ceil(size / _CHUNK_CELLS), _CHUNK_CELLS)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(chunked_shape)
        for indices in index_fn(batches):
            np.add.at(counts.ravel(), indices, 1.0)
        nonzero_chunk_ids = np.flatnonzero(counts.any(axis=1))
        yield _to_record_batch(nonzero_chunk_ids, counts[nonzero_chunk_ids])

    partials = (
        df.mapInArrow(count_partition, _CHUNK_SCHEMA)
        .repartition("strip")
        .sortWithinPartitions("strip")
    )
    totals = np.zeros(chunked_shape)
    for chunk_id, counts in _iter_chunks(
        partials.mapInArrow(_sum_chunks, _CHUNK_SCHEMA).toArrow().to_batches()
    ):
        totals[chunk_id] = counts
    return totals.ravel()[:size].reshape(shape)
