"""MinHash signatures and an LSH forest built on them (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by eight MinHash values, so that neighbours share long prefixes.
Documents with the same first four values form a region (an LSH bucket). That prefix is sufficient
in a sparse region; in a dense one it is extended until few documents share it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

from gridtally.llm.batches import batch_by_size, build_list_array, find_run_starts
from gridtally.llm.words import hash_ngrams, mix64
from gridtally.storage import materialize

_REGION_DIGITS = 4
_TAIL_DIGITS = 4
_DIGIT_BITS = 16
_SHINGLE_BATCH_SIZE = 512
_ENTRY_BATCH_SIZE = 100_000
_CANDIDATE_SCHEMA = (
    "doc_id long, n_shingles long, partner long, partner_shingles long, region long"
)


@dataclass(frozen=True)
class LshForest:
    """An LSH forest that generates candidate pairs from MinHash signatures.

    Two sets with Jaccard similarity s share no region with probability ``(1 - s ** 4) ** trees``,
    or 5 in a million at 0.75 with 32 trees. `leaf_size` only shifts work between pipeline steps.
    """

    trees: int = 32
    leaf_size: int = 8

    def labels(self, shingle_sets: list[np.ndarray]) -> dict[str, pa.ListArray]:
        """Compute the label (`region` and `tail`) in each tree for each set of 64-bit hashes."""
        n_digits = _REGION_DIGITS + _TAIL_DIGITS
        seeds = mix64(np.arange(1, n_digits * self.trees + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        signatures = np.full(
            (len(shingle_sets), len(multipliers)), 2**32 - 1, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            values = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                permuted = values[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)

        digits = (
            mix64(signatures + seeds)
            .reshape(len(shingle_sets), n_digits, self.trees)
            .swapaxes(0, 1)
        )
        regions = hash_ngrams(digits[:_REGION_DIGITS], _REGION_DIGITS)
        tails = np.zeros_like(regions)
        for digit in digits[_REGION_DIGITS:]:
            tails = tails << np.uint64(_DIGIT_BITS) | digit >> np.uint64(
                64 - _DIGIT_BITS
            )
        offsets = np.arange(len(shingle_sets) + 1) * self.trees
        return {
            "region": build_list_array(offsets, regions.ravel().view(np.int64)),
            "tail": build_list_array(offsets, tails.ravel().view(np.int64)),
        }

    def _neighbours(self, region: np.ndarray, tail: np.ndarray, ids: np.ndarray):
        """Return candidate index pairs and unresolved indices for a sorted chunk of entries.

        Each entry is paired with the other entries in its leaf, and with the smallest id under its
        longest prefix shared by more than `leaf_size` entries. Entries in dense regions are
        unresolved, as are those in the first and last regions, which may span chunk boundaries.
        """
        indices = np.arange(len(ids))
        is_active = np.ones(len(ids), bool)
        representatives = indices.copy()
        pairs = []
        for depth in range(_TAIL_DIGITS + 1):
            starts = find_run_starts(
                region, tail >> (64 - _DIGIT_BITS * depth) if depth else region
            )
            sizes = np.diff(starts, append=len(ids))
            in_leaf = is_active & np.repeat(sizes <= self.leaf_size, sizes)
            is_active &= ~in_leaf
            if depth == 0:
                is_unresolved = (
                    is_active | (region == region[0]) | (region == region[-1])
                )

            rank = np.where(in_leaf, indices - np.repeat(starts, sizes), 0)
            for lag in range(1, self.leaf_size):
                pair_ends = np.flatnonzero(rank >= lag)
                pairs.append([pair_ends, pair_ends - lag])

            is_min_id = ids == np.repeat(np.minimum.reduceat(ids, starts), sizes)
            min_id_indices = np.repeat(
                np.maximum.reduceat(indices * is_min_id, starts), sizes
            )
            representatives = np.where(
                is_active & ~is_min_id, min_id_indices, representatives
            )
        members = np.flatnonzero(representatives != indices)
        return np.concatenate(
            [*pairs, [members, representatives[members]]], axis=1
        ), np.flatnonzero(is_unresolved)

    def walk(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan sorted entries for candidate pairs (null `region`) and unresolved entries (non-null)."""
        for chunk in batch_by_size(batches, _ENTRY_BATCH_SIZE):
            entries = pa.Table.from_batches(chunk)
            ids, sizes, region, tail = (column.to_numpy() for column in entries.columns)
            (left, right), unresolved = self._neighbours(region, tail, ids)
            doc_indices = np.append(left, unresolved)
            partner_indices = np.append(right, unresolved)
            yield pa.record_batch(
                {
                    "doc_id": ids[doc_indices],
                    "n_shingles": sizes[doc_indices],
                    "partner": ids[partner_indices],
                    "partner_shingles": sizes[partner_indices],
                    "region": pa.array(
                        region[doc_indices], mask=doc_indices != partner_indices
                    ),
                }
            )


def search(labelled_df: DataFrame, forest: LshForest) -> tuple[DataFrame, DataFrame]:
    """Generate candidate pairs from rows with `doc_id`, `n_shingles` and the `labels` columns.

    Returns the candidates (`doc_id`, `n_shingles`, `partner`, `partner_shingles`), a few per
    document and tree, and the members (`region`, `doc_id`, `n_shingles`) of unresolved regions,
    where the candidates may not cover every pair. The trees are range-partitioned, so a dense
    region is spread over multiple tasks to avoid skew.
    """
    sort_cols = ["region", "tail", "doc_id"]
    results_df = materialize(
        labelled_df.select("doc_id", "n_shingles", inline(arrays_zip("region", "tail")))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(forest.walk, _CANDIDATE_SCHEMA),
        "forest",
    )
    return (
        results_df.filter("region IS NULL").drop("region"),
        results_df.filter("region IS NOT NULL").select(
            "region", "doc_id", "n_shingles"
        ),
    )
