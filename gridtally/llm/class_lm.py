"""Score texts with a class-based n-gram model (Brown et al., 1992).

A token's probability is the transition probability of its class given the preceding classes, times
the emission probability of the word given its class. Transitions use Witten-Bell smoothing. Each
class reserves its number of singletons plus one as the count for out-of-vocabulary (OOV) words.
Each OOV word gets a count of 0.5, so that gibberish is less likely than the rarest known words.

The vocabulary is a table of all training words. A bounded number of frequent words is broadcast
and looked up map-side to avoid shuffle skew; the remaining words are resolved with a join.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    rint,
    struct,
    when,
    zeroifnull,
)

from gridtally.llm.batches import (
    build_list_array,
    counts_to_offsets,
    compute_slice_bounds,
    split_text_batches,
)
from gridtally.llm.frames import limit_batch_bytes, text_or_empty
from gridtally.llm.tallies import distributed_bincount
from gridtally.llm.word_classes import (
    BOUNDARY_ID,
    WordClasses,
    cluster_words,
    hash_words,
)
from gridtally.llm.words import Words
from gridtally.storage import materialize

_UNSEEN_COUNT = 0.5
_LOOKUP_SCHEMA = (
    "doc_id long, is_training boolean, classes binary, n_known long, log_counts double, "
    "log_emission double, others array<struct<word: long, position: int>>"
)


class _EmissionModel:
    """Vocabulary totals and each word's log10 emission probability given its class."""

    def __init__(self, classes: WordClasses):
        # Bucket words into log-scale frequency bands; counts in a band differ by less than 10%.
        self.bands = (
            classes.vocabulary.groupBy(
                "word_class", floor(8 * log2("count")).alias("band")
            )
            .agg(
                count("*").alias("words"),
                F.sum("count").alias("tokens"),
                count_if(col("count") == 1).alias("singles"),
                F.max("count").alias("most"),
            )
            .toArrow()
            .to_pandas()
        )
        class_stats = self.bands.groupby("word_class").sum()
        class_stats = class_stats.reindex(range(classes.n_classes), fill_value=0)
        class_totals = (class_stats["tokens"] + class_stats["singles"] + 1).to_numpy(
            float
        )
        self.unseen = np.log10(_UNSEEN_COUNT / class_totals)
        self.n_tokens = int(class_stats["tokens"].sum()) + classes.n_texts
        self.n_distinct = int(class_stats["words"].sum()) + (classes.n_texts > 0)
        self.words = classes.vocabulary.withColumns(
            {
                "log_count": log10(col("count") + 1),
                "emission": log10(col("count") / lit(class_totals)[col("word_class")]),
            }
        )

    def frequent(self, max_words: int) -> DataFrame:
        """Return up to `max_words` non-singleton words, all more frequent than the rest."""
        bands = self.bands.groupby("band").agg({"words": "sum", "most": "max"})[::-1]
        excluded_max_counts = bands["most"][bands["words"].cumsum() > max_words]
        return self.words.where(
            col("count") > max(excluded_max_counts.tolist(), default=1)
        )


def _look_up_frequent_words(
    df: DataFrame, classes: WordClasses, emissions: _EmissionModel, max_words: int
):
    """Compute each text's classes and sums, treating all but the frequent words as OOV.

    Words missing from the broadcast lookup are listed in `others`, to be resolved by a join.
    """
    frequent_df = emissions.frequent(max_words).select(
        "word", "word_class", "log_count", "emission"
    )
    frequent_hashes, *columns = (
        column.to_numpy() for column in frequent_df.toArrow().columns
    )
    # A lookup miss returns index -1, which selects the zero appended to each column.
    lookup_broadcast = df.sparkSession.sparkContext.broadcast(
        [pd.Index(frequent_hashes), *[np.append(column, 0) for column in columns]]
    )
    units = classes.units
    unit_classes = classes.unit_classes
    oov_emission = emissions.unseen

    def look_up_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, word_class, log_count, emission = lookup_broadcast.value
        for batch in split_text_batches(batches):
            words = Words.cut(batch["text"])
            hashes = hash_words(words)
            vocab_indices = index.get_indexer(hashes)
            is_known, miss_indices = vocab_indices >= 0, np.flatnonzero(
                vocab_indices < 0
            )
            class_ids = np.where(
                is_known,
                word_class[vocab_indices],
                unit_classes[units.of(words, hashes)],
            )
            token_emissions = np.where(
                is_known, emission[vocab_indices], oov_emission[class_ids]
            )
            doc_indices = np.repeat(np.arange(len(batch)), words.counts())
            n_known, log_counts, log_emission = (
                np.bincount(doc_indices, values, len(batch)).astype(float)
                for values in (is_known, log_count[vocab_indices], token_emissions)
            )
            positions = (
                miss_indices - words.offsets[doc_indices[miss_indices]]
            ).astype(np.int32)
            misses = pa.StructArray.from_arrays(
                [hashes[miss_indices], positions], ["word", "position"]
            )
            sequences = np.split(class_ids.astype(np.uint8), words.offsets[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "is_training": batch["is_training"],
                    "classes": [sequence.tobytes() for sequence in sequences],
                    "n_known": n_known.astype(np.int64),
                    "log_counts": log_counts,
                    "log_emission": log_emission,
                    "others": build_list_array(
                        np.searchsorted(miss_indices, words.offsets), misses
                    ),
                }
            )

    return df.mapInArrow(look_up_batches, _LOOKUP_SCHEMA)


def _build_class_sequences(
    df: DataFrame, classes: WordClasses, emissions: _EmissionModel, max_words: int
):
    """Return each text's full-vocabulary sums, its `classes` and their corrections (`moves`)."""
    tokens_df = _look_up_frequent_words(df, classes, emissions, max_words)
    tokens_df = materialize(
        tokens_df.withColumn("row", monotonically_increasing_id()), "tokens"
    )
    oov_emission = lit(emissions.unseen)[col("unit_class")]
    class_correction = when(
        col("word_class") != col("unit_class"), struct("position", "word_class")
    )
    corrections_df = (
        tokens_df.select("row", inline("others"))
        .join(emissions.words, "word")
        .groupBy("row")
        .agg(
            count("*").alias("more_n_known"),
            _fixed_point_sum(col("log_count")).alias("more_log_counts"),
            _fixed_point_sum(col("emission") - oov_emission).alias("more_log_emission"),
            collect_list(class_correction).alias("moves"),
        )
    )
    sum_cols = [
        (col(name) + zeroifnull(f"more_{name}")).alias(name)
        for name in ("n_known", "log_counts", "log_emission")
    ]
    joined_df = tokens_df.join(corrections_df, "row", "left")
    return materialize(
        joined_df.select("doc_id", "is_training", "classes", "moves", *sum_cols),
        "classes",
    )


def _fixed_point_sum(values: Column) -> Column:
    """Sum in fixed point so that the result does not depend on row order after a shuffle."""
    return F.sum(rint(values * 2.0**32).cast("long")) / 2.0**32


def _encode_class_ngrams(
    batch: pa.RecordBatch, n_classes: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-encoded class n-gram ending at each token, and the text offsets."""
    sequences = batch["classes"].to_pylist()
    boundary = bytes([BOUNDARY_ID])
    padded = (boundary * (order - 1) + sequence + boundary for sequence in sequences)
    class_ids = np.frombuffer(b"".join(padded), np.uint8).astype(np.int64)
    offsets = counts_to_offsets([len(sequence) + 1 for sequence in sequences])
    padding = (order - 1) * np.arange(1, len(batch) + 1)

    positions, corrected_classes = (
        field.to_numpy() for field in batch["moves"].flatten().flatten()
    )
    starts = np.repeat(
        offsets[:-1] + padding, batch["moves"].value_lengths().fill_null(0)
    )
    class_ids[starts + positions] = corrected_classes

    ends = np.arange(offsets[-1]) + np.repeat(padding, np.diff(offsets))
    return sum(class_ids[ends - lag] * n_classes**lag for lag in range(order)), offsets


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[bounds]
        for batch in batches
        for bounds in compute_slice_bounds(batch["classes"])
    )


def smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to smoothed probabilities of the last axis given the other axes."""
    lower_order_probs = (
        smooth_witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    n_types = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_types * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + n_types
    )


def _add_transition_scores(
    sequences_df: DataFrame, n_classes: int, order: int
) -> DataFrame:
    """Fit transitions on the training rows and sum their log10 probabilities for every row."""
    counts = distributed_bincount(
        sequences_df.where("is_training").select("classes", "moves"),
        lambda batches: (
            _encode_class_ngrams(batch, n_classes, order)[0]
            for batch in _split_batches(batches)
        ),
        (n_classes,) * order,
    )
    log_probs_broadcast = sequences_df.sparkSession.sparkContext.broadcast(
        np.log10(smooth_witten_bell(counts)).ravel()
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            ngrams, offsets = _encode_class_ngrams(batch, n_classes, order)
            log_transitions = np.add.reduceat(
                log_probs_broadcast.value[ngrams], offsets[:-1]
            )
            yield (
                batch.drop_columns(["classes", "moves"])
                .append_column("n_tokens", pa.array(np.diff(offsets)))
                .append_column("log_transition", pa.array(log_transitions))
            )

    passthrough_fields = [
        f"{name} {dtype}"
        for name, dtype in sequences_df.drop("classes", "moves").dtypes
    ]
    return sequences_df.mapInArrow(
        score_batches,
        ", ".join([*passthrough_fields, "n_tokens long, log_transition double"]),
    )


def score_texts(
    docs: DataFrame,
    training: Column | None = None,
    order: int = 3,
    broadcast_words: int = 500_000,
    **clustering_options,
) -> DataFrame:
    """Train on the rows where `training` is true (all rows by default) and score every row.

    To score one corpus with a model trained on another, pass their union. `order` is the class
    n-gram length, and `clustering_options` are forwarded to `cluster_words`. `broadcast_words` does
    not affect the result.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    A null or empty text therefore has one token, and texts are never truncated. Returns `doc_id`,
    `is_training`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `score` (log10
    probability of the text), `perplexity` (per token) and `base_score` (log10 probability under a
    unigram model with add-one smoothing). Duplicate rows and rows with a null id are each counted
    and scored. Without training rows every token is OOV, and empty input returns no rows.
    """
    limit_batch_bytes(docs.sparkSession)
    is_training = lit(True) if training is None else training.eqNullSafe(True)
    texts_df = docs.select(
        col("doc_id").cast("long"),
        is_training.alias("is_training"),
        text_or_empty().alias("text"),
    )
    classes = cluster_words(texts_df.where("is_training"), **clustering_options)
    if not 1 < classes.n_classes**order <= 1 << 24:
        raise ValueError("There must be from 2 to 2 ** 24 class n-grams")
    emissions = _EmissionModel(classes)
    sequences_df = _build_class_sequences(texts_df, classes, emissions, broadcast_words)

    score = col("log_transition") + col("log_emission")
    log_total = math.log10(emissions.n_tokens + emissions.n_distinct + 1)
    log_counts = col("log_counts") + math.log10(classes.n_texts + 1)
    return _add_transition_scores(sequences_df, classes.n_classes, order).select(
        "doc_id",
        "is_training",
        "n_tokens",
        (col("n_known") + int(classes.n_texts > 0)).alias("n_known"),
        lit(emissions.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )
