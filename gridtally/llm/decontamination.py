"""Find benchmark passages in training documents by winnowing (Schleimer et al., 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of every word window.
Two texts that share a window therefore share a fingerprint, so joining on fingerprints finds every
shared window. Each fingerprint carries its context words, so candidate matches can be extended and
verified against the actual words without shuffling the full text.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from gridtally.llm.batches import build_list_array, split_text_batches
from gridtally.llm.frames import (
    limit_batch_bytes,
    text_key,
    select_texts,
    text_or_empty,
    anti_join_docs,
)
from gridtally.llm.words import PUNCTUATION_SPLIT_TABLE, Words, hash_ngrams
from gridtally.storage import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FINGERPRINTS_TYPE = (
    "array<struct<fingerprint: long, position: int, context: array<string>>>"
)


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width += step
    return values


def winnow(
    hashes: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the minimum k-gram in every `window` consecutive words.

    Windows never cross text boundaries, and k is half the window size, rounded up. All k-grams that
    tie for a window's minimum are selected.
    """
    if len(hashes) < window:
        return np.empty(0, np.int64), hashes[:0]
    kgram_size = (window + 1) // 2
    width = window - kgram_size + 1
    kgram_hashes = hash_ngrams(hashes, kgram_size) | np.uint64(1)
    window_mins = _sliding_extreme(np.minimum, kgram_hashes, width).copy()
    cross_text_starts = (offsets[1:, None] - np.arange(1, window)).ravel()
    window_mins[
        cross_text_starts[
            (cross_text_starts >= 0) & (cross_text_starts < len(window_mins))
        ]
    ] = 0
    positions = np.flatnonzero(
        _sliding_extreme(np.maximum, np.pad(window_mins, width - 1), width)
        == kgram_hashes
    )
    return positions, kgram_hashes[positions]


def _extract_fingerprints(
    words: Words, windows: list[int], radius: int, bitmap: np.ndarray | None
) -> pa.ListArray:
    """Return each text's fingerprints with `radius` context words on either side.

    If `bitmap` is given, only fingerprints whose bit is set are returned.
    """
    hashes = words.hashes()
    winnowed = [winnow(hashes, words.offsets, window) for window in windows]
    positions, fingerprints = map(np.concatenate, zip(*winnowed))
    if bitmap is not None:
        bit_indices = (fingerprints.view(np.int64) >> 1) & (64 * len(bitmap) - 1)
        is_candidate = (bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)
        positions = positions[is_candidate]
        fingerprints = fingerprints[is_candidate]
    order = np.argsort(positions, kind="stable")
    positions = positions[order]
    fingerprints = fingerprints[order]

    doc_indices = np.searchsorted(words.offsets, positions, side="right") - 1
    context_indices = positions[:, None] + np.arange(-radius, radius + 1)
    out_of_bounds = (context_indices < words.offsets[doc_indices, None]) | (
        context_indices >= words.offsets[doc_indices + 1, None]
    )
    contexts = build_list_array(
        np.arange(len(positions) + 1) * context_indices.shape[1],
        words.spellings(context_indices.ravel(), out_of_bounds.ravel()),
    )
    relative_positions = (positions - words.offsets[doc_indices]).astype(np.int32)
    fingerprint_structs = pa.StructArray.from_arrays(
        [fingerprints.view(np.int64), relative_positions, contexts],
        ["fingerprint", "position", "context"],
    )
    return build_list_array(
        np.searchsorted(positions, words.offsets), fingerprint_structs
    )


def _add_fingerprints(
    df: DataFrame, windows: list[int], radius: int, bitmap: Broadcast | None = None
) -> DataFrame:
    """Replace the `text` column with its word count (`n_words`) and fingerprints (`marks`)."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words.cut(batch["text"], PUNCTUATION_SPLIT_TABLE)
            fingerprints = _extract_fingerprints(
                words, windows, radius, bitmap.value if bitmap else None
            )
            output_batch = batch.drop_columns("text").append_column(
                "n_words", pa.array(words.counts())
            )
            yield output_batch.append_column("marks", fingerprints)

    passthrough_fields = [f"{name} {dtype}" for name, dtype in df.drop("text").dtypes]
    return df.mapInArrow(
        fingerprint_batches,
        ", ".join([*passthrough_fields, "n_words long", f"marks {_FINGERPRINTS_TYPE}"]),
    )


def _fingerprint_benchmark(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """Return the benchmark items' distinct fingerprints and the window sizes used.

    An item shorter than `window` uses its word count, rounded down to a power of two.
    """
    n_words = regexp_count(text_or_empty(), lit(_WORD_PATTERN))
    short_item_window = expr("shiftleft(1, length(bin(needed)) - 1)")
    items_df = (
        benchmark.filter(n_words > 0)
        .select(
            col("item_id").cast("string"),
            text_or_empty().alias("text"),
            least(n_words, lit(window)).alias("needed"),
        )
        .withColumn(
            "window", when(col("needed") < window, short_item_window).otherwise(window)
        )
    )
    windows = sorted({window, *items_df.agg(collect_set("window")).first()[0]})
    fingerprints_df = reduce(
        DataFrame.union,
        [
            _add_fingerprints(
                items_df.filter(col("window") == size), [size], window - 1
            )
            for size in windows
        ],
    )
    fingerprints_df = fingerprints_df.select(
        "item_id", "needed", inline("marks")
    ).select("item_id", "needed", "fingerprint", col("context").alias("item_context"))
    return materialize(fingerprints_df.distinct(), "item-fingerprints"), windows


def _broadcast_bitmap_filter(
    item_fingerprints_df: DataFrame, sieve_bits: int
) -> Broadcast:
    """Broadcast a fixed-size bitmap with a bit set for each benchmark fingerprint."""
    cells = (
        item_fingerprints_df.selectExpr(
            f"shiftright(fingerprint, 1) & {2**sieve_bits - 1} AS bit"
        )
        .groupBy(expr("shiftright(bit, 6)").alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(2**sieve_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return item_fingerprints_df.sparkSession.sparkContext.broadcast(bitmap)


def _extend_matches(candidates_df: DataFrame, window: int) -> DataFrame:
    """Extend each candidate over matching context words and drop matches that are too short."""
    word_matches = expr(
        "zip_with(context, item_context, (ours, theirs) -> (ours = theirs) IS TRUE)"
    )
    return (
        candidates_df.withColumn("same", word_matches)
        .withColumn(
            "before", expr(f"reverse(slice(same, 1, {window - 1})) || array(false)")
        )
        .withColumn("after", expr(f"slice(same, {window}, {window}) || array(false)"))
        .withColumn("start", expr("position - array_position(before, false) + 1"))
        .withColumn("stop", expr("position + array_position(after, false) - 1"))
        .filter("stop - start >= needed")
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    sieve_bits: int = 26,
) -> DataFrame:
    """Measure each document's overlap with the `text` of benchmark items (`item_id`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word
    matches if it is part of `window` consecutive words that also occur in an item, or of a full
    occurrence of a shorter item. Returns `doc_id`, `text_key`, `n_words`, `n_hit` (matched words),
    `item_ids` (sorted strings), `spans` (matched word ranges, `start` inclusive, `stop` exclusive)
    and `contaminated`, which is true if at least one word and at least `min_percent` percent of the
    words match.

    Only a bitmap of ``2 ** sieve_bits`` bits is broadcast, so the benchmark can be of any size. The
    bitmap filters out most fingerprints before the join and never affects the result.

    Texts are never truncated, and a null text has no words. Every input row gets a result,
    including duplicates and rows with a null id. Items that share an id count as one; an item with
    a null id still matches but is omitted from `item_ids`. Either input may be empty.
    """
    limit_batch_bytes(docs.sparkSession)
    item_fingerprints_df, windows = _fingerprint_benchmark(benchmark, window)
    texts_df = select_texts(docs).withColumn("text_key", text_key())
    doc_fingerprints_df = _add_fingerprints(
        texts_df,
        windows,
        window - 1,
        _broadcast_bitmap_filter(item_fingerprints_df, sieve_bits),
    )
    doc_fingerprints_df = materialize(
        doc_fingerprints_df.withColumn("row", monotonically_increasing_id()),
        "fingerprints",
    )

    candidates_df = doc_fingerprints_df.select("row", inline("marks")).join(
        item_fingerprints_df, "fingerprint"
    )
    # Merge overlapping or adjacent matches into spans. Each window partition is one document.
    doc_window = Window.partitionBy("row").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_df = (
        _extend_matches(candidates_df, window)
        .select(
            "row",
            "item_id",
            "start",
            "stop",
            (col("start") > prev_max_stop).alias("is_apart"),
        )
        .withColumn("span", count_if("is_apart").over(doc_window))
        .groupBy("row", "span")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "bounds"
            ),
            collect_set("item_id").alias("item_ids"),
        )
        .groupBy("row")
        .agg(
            F.sum(col("bounds.stop") - col("bounds.start")).alias("n_hit"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
            sort_array(collect_list("bounds")).alias("spans"),
        )
    )
    n_hit = zeroifnull("n_hit")
    return doc_fingerprints_df.join(overlap_df, "row", "left").select(
        "doc_id",
        "text_key",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that `measure_contamination` flags as contaminated."""
    return anti_join_docs(
        docs, measure_contamination(docs, benchmark, **options).filter("contaminated")
    )
