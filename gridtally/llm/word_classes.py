"""Assign words to classes by exchange clustering (Martin, Liermann and Ney, 1998).

Each word is moved to the class that maximises the corpus likelihood under a class bigram model.

Moving one of the most frequent words changes the class statistics, so these words are reassigned
sequentially until convergence. During that phase all other words are bucketed by suffix and move
together, which keeps the corpus bigram matrix at a fixed size. The remaining words are then
reassigned independently and in parallel, since each has little effect on the class statistics.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from gridtally.llm.batches import (
    batch_by_size,
    build_list_array,
    find_run_starts,
    split_text_batches,
)
from gridtally.llm.tallies import distributed_bincount
from gridtally.llm.words import Words, mix64
from gridtally.storage import materialize

# Class ID and unit ID reserved for the start and end of a text. Never assigned to a word.
BOUNDARY_ID = 0

_NUM_SUFFIX_BUCKETS = 512
_SUFFIX_TO_BUCKET = (
    mix64(np.arange(1 << 16, dtype=np.uint64)) % _NUM_SUFFIX_BUCKETS
).astype(np.int64)
_TOKEN_BATCH_SIZE = 2_000_000


@dataclass(frozen=True)
class ClusteringUnits:
    """Units for sequential clustering, in ID order: boundary, suffix buckets, frequent words."""

    frequent: pd.Index

    def __len__(self) -> int:
        return 1 + _NUM_SUFFIX_BUCKETS + len(self.frequent)

    def of(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return the unit ID of each word."""
        rank = self.frequent.get_indexer(hashes)
        return 1 + np.where(
            rank < 0, _SUFFIX_TO_BUCKET[words.endings()], _NUM_SUFFIX_BUCKETS + rank
        )


@dataclass(frozen=True)
class WordClasses:
    """The result of word clustering.

    `vocabulary` has one row per training word: its 64-bit hash (`word`), `count`, `word_class` and
    the class of its unit (`unit_class`). Out-of-vocabulary words use the class of their unit.
    """

    n_classes: int
    n_texts: int
    units: ClusteringUnits
    unit_classes: np.ndarray
    vocabulary: DataFrame


def hash_words(words: Words) -> np.ndarray:
    """Return word hashes as signed 64-bit integers, matching Spark's long type."""
    return words.hashes().view(np.int64)


def _neighbours(values: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and next value for each word, using `BOUNDARY_ID` at text boundaries."""
    non_empty = words.counts() > 0
    prev_values = np.roll(values, 1)
    next_values = np.roll(values, -1)
    prev_values[words.offsets[:-1][non_empty]] = BOUNDARY_ID
    next_values[words.offsets[1:][non_empty] - 1] = BOUNDARY_ID
    return prev_values, next_values


def _get_most_frequent_words(rows: DataFrame, top_n: int) -> pd.Index:
    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_arrays = (
            hash_words(Words.cut(batch["text"]))
            for batch in split_text_batches(batches)
        )
        for chunk in batch_by_size(hash_arrays, 2 * _TOKEN_BATCH_SIZE):
            words, counts = np.unique(np.concatenate(chunk), return_counts=True)
            yield pa.record_batch({"word": words, "n": counts})

    partial_counts = rows.mapInArrow(count_words, "word long, n long")
    counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    return pd.Index(
        [row.word for row in counts.orderBy(desc("n"), "word").take(top_n)], np.int64
    )


def _count_unit_bigrams(rows: DataFrame, units: ClusteringUnits) -> np.ndarray:
    def encode_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_text_batches(batches):
            words = Words.cut(batch["text"])
            unit_ids = np.insert(
                units.of(words, hash_words(words)), words.offsets, BOUNDARY_ID
            )
            yield unit_ids[:-1] * len(units) + unit_ids[1:]

    return distributed_bincount(rows, encode_bigrams, (len(units), len(units)))


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def aggregate_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def run_exchange_clustering(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Return each unit's class from a square bigram count matrix. Likelihood never decreases."""
    counts = bigrams.sum(axis=1)
    sorted_units = 1 + np.argsort(-counts[1:], kind="stable")
    classes = np.full(len(bigrams), BOUNDARY_ID)
    classes[sorted_units] = 1 + np.arange(len(sorted_units)) % (n_classes - 1)
    class_bigrams = aggregate_class_bigrams(bigrams, classes, n_classes)

    for _ in range(max_sweeps):
        prev_classes = classes.copy()
        for unit in sorted_units[counts[sorted_units] > 0]:
            class_id = classes[unit]
            self_count = bigrams[unit, unit]
            outgoing = np.bincount(classes, bigrams[unit], n_classes)
            incoming = np.bincount(classes, bigrams[:, unit], n_classes)
            outgoing[class_id] -= self_count
            incoming[class_id] -= self_count
            class_bigrams[class_id] -= outgoing
            class_bigrams[:, class_id] -= incoming
            class_bigrams[class_id, class_id] -= self_count

            baseline = _x_log_x(class_bigrams)
            diag = class_bigrams.diagonal()
            sizes = class_bigrams.sum(axis=1) + incoming
            gain = (_x_log_x(class_bigrams + outgoing) - baseline).sum(axis=1)
            gain += (_x_log_x(class_bigrams + incoming[:, None]) - baseline).sum(axis=0)
            gain += _x_log_x(diag + outgoing + incoming + self_count) + _x_log_x(diag)
            gain -= _x_log_x(diag + outgoing) + _x_log_x(diag + incoming)
            gain -= 2 * (_x_log_x(sizes + counts[unit]) - _x_log_x(sizes))

            class_id = classes[unit] = 1 + gain[1:].argmax()
            class_bigrams[class_id] += outgoing
            class_bigrams[:, class_id] += incoming
            class_bigrams[class_id, class_id] += self_count
        if (classes == prev_classes).all():
            break
    return classes.astype(np.uint8)


def _count_contexts(
    rows: DataFrame, units: ClusteringUnits, unit_classes: np.ndarray, n_classes: int
) -> DataFrame:
    """Count `contexts` per word and chunk, indexed by preceding classes, then following classes."""

    def extract_token_features(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = Words.cut(batch["text"])
        hashes = hash_words(words)
        classes = unit_classes[units.of(words, hashes)]
        return hashes, classes, *_neighbours(classes, words)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = map(extract_token_features, split_text_batches(batches))
        for chunk in batch_by_size(
            features, _TOKEN_BATCH_SIZE, lambda columns: len(columns[0])
        ):
            hashes, classes, prev_classes, next_classes = map(
                np.concatenate, zip(*chunk)
            )
            chunk.clear()
            encoded = pa.array(hashes).dictionary_encode()
            codes = encoded.indices.to_numpy()
            class_by_code = np.zeros(len(encoded.dictionary), np.int32)
            class_by_code[codes] = classes
            row_starts = codes * (2 * n_classes)
            flat_indices = np.concatenate(
                [row_starts + prev_classes, row_starts + n_classes + next_classes]
            )
            flat_indices, counts = np.unique(flat_indices, return_counts=True)
            offsets = np.append(
                find_run_starts(flat_indices // (2 * n_classes)), len(flat_indices)
            )
            yield pa.record_batch(
                {
                    "word": encoded.dictionary,
                    "unit_class": class_by_code,
                    "contexts": build_list_array(
                        offsets, (flat_indices % (2 * n_classes)).astype(np.int16)
                    ),
                    "counts": build_list_array(offsets, counts.astype(np.int32)),
                }
            )

    schema = "word long, unit_class int, contexts array<short>, counts array<int>"
    return rows.mapInArrow(count_partition, schema)


def _merge_word_contexts(
    batches: Iterable[pa.RecordBatch], n_contexts: int
) -> Iterator[list[np.ndarray]]:
    """Merge batches sorted by word, yielding words, unit classes and one row of counts per word."""
    pending = None
    for batch in batches:
        starts = find_run_starts(batch["word"].to_numpy())
        group_ids = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(batch))
        )
        flat_indices = np.repeat(
            group_ids * n_contexts, batch["contexts"].value_lengths()
        )
        flat_indices += batch["contexts"].flatten().to_numpy()
        counts = np.bincount(
            flat_indices, batch["counts"].flatten(), len(starts) * n_contexts
        )
        merged = [batch[name].to_numpy()[starts] for name in ("word", "unit_class")]
        merged.append(counts.reshape(-1, n_contexts))
        if pending and pending[0][0] == merged[0][0]:
            merged[2][0] += pending[2][0]
        elif pending:
            yield pending
        yield [column[:-1] for column in merged]
        pending = [column[-1:] for column in merged]
    if pending:
        yield pending


def _reassign_word_classes(
    contexts: DataFrame,
    units: ClusteringUnits,
    class_bigrams: np.ndarray,
    min_count: int,
):
    # First-order log-likelihood gain per class from one additional bigram in each context.
    smoothed = class_bigrams + 0.5
    gains = np.log(np.vstack([smoothed, smoothed.T]) / smoothed.sum(axis=0))
    penalties = np.where(class_bigrams.sum(axis=0) > 0, 0, np.inf)
    penalties[BOUNDARY_ID] = np.inf

    def reassign_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words, unit_classes, context_counts in _merge_word_contexts(
            batches, len(gains)
        ):
            counts = context_counts.sum(axis=1).astype(np.int64) // 2
            eligible = (counts >= min_count) & (units.frequent.get_indexer(words) < 0)
            classes = unit_classes.copy()
            classes[eligible] = (
                (context_counts[eligible] @ gains - penalties).round(6).argmax(axis=1)
            )
            yield pa.record_batch(
                {
                    "word": words,
                    "count": counts,
                    "word_class": classes,
                    "unit_class": unit_classes,
                }
            )

    return (
        contexts.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(
            reassign_partition, "word long, count long, word_class int, unit_class int"
        )
    )


def cluster_words(
    rows: DataFrame,
    n_classes: int = 64,
    sequential_words: int = 1_000,
    max_sweeps: int = 8,
    min_count: int = 20,
) -> WordClasses:
    """Count and cluster all words in the `text` column, which must not contain nulls.

    The `sequential_words` most frequent words are reassigned sequentially. Other words seen fewer
    than `min_count` times are too rare to classify reliably and keep their suffix bucket's class.
    """
    if not 2 <= n_classes <= 256:
        raise ValueError("n_classes must be from 2 to 256")
    rows = rows.select("text")
    units = ClusteringUnits(_get_most_frequent_words(rows, sequential_words))
    bigrams = _count_unit_bigrams(rows, units)
    unit_classes = run_exchange_clustering(bigrams, n_classes, max_sweeps)
    vocabulary = _reassign_word_classes(
        _count_contexts(rows, units, unit_classes, n_classes),
        units,
        aggregate_class_bigrams(bigrams, unit_classes, n_classes),
        min_count,
    )
    n_texts = int(bigrams[BOUNDARY_ID].sum())
    vocabulary = materialize(vocabulary, "vocabulary")
    return WordClasses(n_classes, n_texts, units, unit_classes, vocabulary)
