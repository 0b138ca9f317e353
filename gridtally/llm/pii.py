"""Detect and redact PII using regex patterns plus a trained character-level tagger.

The tagger scans every character of every text. It catches what the patterns miss, such as a card
number with an invalid check digit, or any other PII kind that has labelled spans.
"""

import random
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col
from pyspark.sql.pandas.types import from_arrow_schema

from gridtally.llm.batches import split_text_batches
from gridtally.llm.frames import limit_batch_bytes, select_texts, text_or_empty
from gridtally.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from gridtally.llm.tagger import MARGIN, PADDING, WIDTH, Tagger, text_to_symbols
from gridtally.storage import materialize

_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}
_DETECTED_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS | {"by_pattern": pa.bool_()}))
_EXAMPLE_SCHEMA = pa.schema(
    {
        "stratum": pa.string(),
        "draw": pa.int64(),
        "padding": pa.int32(),
        "excerpt": pa.string(),
        "spans": pa.list_(pa.struct(_SPAN_FIELDS)),
    }
)
# Windows are sampled around unlabelled matches of these patterns to provide negative examples.
_NEGATIVE_SAMPLE_PATTERNS = {
    "any": re.compile(r".", re.DOTALL),
    "digit": re.compile(r"[0-9]"),
    "sign": re.compile(r"[!-+\-/:-@]"),
}


@dataclass(frozen=True)
class PiiModel:
    """Tagger weights and the names of the PII kinds they predict."""

    kinds: list[str]
    weights: dict[str, np.ndarray]


def _drop_overlapping_spans(spans: Iterable[Span], text_length: int) -> list[Span]:
    """Sort spans, clip them to the text, and drop any that overlap an earlier span."""
    valid_spans = []
    for start, end, kind in sorted(
        spans, key=lambda span: (span[0], -span[1], span[2])
    ):
        if (valid_spans[-1][1] if valid_spans else 0) <= start < min(end, text_length):
            valid_spans.append((start, min(end, text_length), kind))
    return valid_spans


def _iter_training_windows(text: str, spans: list[Span]) -> Iterator[dict]:
    """Yield a randomly offset window around each span and around a few unlabelled characters."""
    rng = random.Random(zlib.crc32(text.encode()))
    starts = [span[0] for span in spans]
    ends = [span[1] for span in spans]
    anchors = [
        (f"span of {kind}", rng.randrange(start, end)) for start, end, kind in spans
    ]
    for name, pattern in _NEGATIVE_SAMPLE_PATTERNS.items():
        match = pattern.search(text, rng.randrange(-WIDTH, len(text)))
        if match and bisect_right(starts, match.start()) == bisect_right(
            ends, match.start()
        ):
            anchors.append((name, match.start()))
    for stratum, anchor in anchors:
        offset = max(anchor - rng.randrange(MARGIN, WIDTH - MARGIN), -MARGIN)
        window_spans = spans[
            bisect_right(ends, offset) : bisect_left(starts, offset + WIDTH)
        ]
        yield {
            "stratum": stratum,
            "draw": rng.getrandbits(62),
            "padding": max(-offset, 0),
            "excerpt": text[max(offset, 0) : offset + WIDTH],
            "spans": [
                (start - offset, end - offset, kind)
                for start, end, kind in window_spans
            ],
        }


def _sample_training_windows(
    df: DataFrame, label_fn: Callable[[dict], list[Span]], size: int
) -> list[dict]:
    """Collect a stratified sample of at most `size` distinct windows, balanced across strata."""

    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            labelled = ((row["text"], label_fn(row)) for row in batch.to_pylist())
            windows = (
                _iter_training_windows(text, _drop_overlapping_spans(spans, len(text)))
                for text, spans in labelled
            )
            yield pa.RecordBatch.from_pylist(
                [*chain.from_iterable(windows)], _EXAMPLE_SCHEMA
            )

    limit_batch_bytes(df.sparkSession)
    windows_df = materialize(
        df.mapInArrow(extract_windows, from_arrow_schema(_EXAMPLE_SCHEMA)),
        "tagger-windows",
    )
    counts_df = windows_df.groupBy("stratum").agg(
        approx_count_distinct("draw").alias("windows")
    )
    # Estimate each window's rank within its stratum from its random draw to avoid a sort.
    approx_rank = col("draw") / 2.0**62 * col("windows")
    candidates_df = (
        windows_df.join(materialize(counts_df, "strata"), "stratum")
        .where(approx_rank <= size)
        .distinct()
    )
    return (
        candidates_df.orderBy(approx_rank, *windows_df.columns)
        .limit(size)
        .toArrow()
        .to_pylist()
    )


def _train(examples: list[dict], hidden_size: int, steps: int) -> PiiModel:
    kinds = sorted({span["kind"] for example in examples for span in example["spans"]})
    windows = np.full((len(examples), WIDTH), PADDING, np.uint8)
    tags = np.zeros((len(examples), WIDTH), np.int64)
    for symbols, window_tags, example in zip(windows, tags, examples):
        symbols[example["padding"] :][: len(example["excerpt"])] = text_to_symbols(
            example["excerpt"]
        )
        for span in example["spans"]:
            window_tags[max(span["start"], 0) : span["end"]] = (
                2 * kinds.index(span["kind"]) + 2
            )
            if span["start"] >= 0:
                window_tags[span["start"]] -= 1
    tagger = Tagger.untrained(len(kinds), hidden_size)
    if kinds:
        tagger.train(windows.T, tags.T, steps)
    return PiiModel(kinds, tagger.weights)


def fit(
    labelled_df: DataFrame,
    sample_windows: int = 4_000,
    hidden_size: int = 8,
    steps: int = 300,
) -> PiiModel:
    """Train a tagger on rows of `text` and `spans`, where each span has `start`, `end` and `kind`.

    Training uses at most `sample_windows` windows of 160 characters, sampled across all rows. The
    tagger has `hidden_size` units per direction. A null `spans` array is treated as empty, spans
    with a null field are ignored, and the first span is kept when several overlap. If there are
    no spans at all, the tagger detects nothing.
    """

    def get_labelled_spans(row: dict) -> list[Span]:
        spans = (
            tuple(map(span.get, _SPAN_FIELDS)) for span in row["spans"] or () if span
        )
        return [span for span in spans if None not in span]

    training_df = labelled_df.select(text_or_empty().alias("text"), "spans")
    return _train(
        _sample_training_windows(training_df, get_labelled_spans, sample_windows),
        hidden_size,
        steps,
    )


def fit_to_patterns(
    docs_df: DataFrame,
    sample_windows: int = 4_000,
    hidden_size: int = 8,
    steps: int = 300,
) -> PiiModel:
    """Train a tagger on unlabelled texts, using pattern matches as weak labels.

    Check digits are not validated when labelling. See `fit` for the parameters.
    """

    def get_pattern_spans(row: dict) -> list[Span]:
        return find_pattern_spans(row["text"], check_digit=False)

    training_df = docs_df.select(text_or_empty().alias("text"))
    return _train(
        _sample_training_windows(training_df, get_pattern_spans, sample_windows),
        hidden_size,
        steps,
    )


def _combine_spans(
    text: str, tagger_spans: list[Span]
) -> list[tuple[int, int, str, bool]]:
    spans = [(*span, True) for span in find_pattern_spans(text)]
    if tagger_spans:
        covered = np.zeros(len(text), bool)
        for start, end, _, _ in spans:
            covered[start:end] = True
        spans += [
            (*span, False)
            for span in tagger_spans
            if not covered[span[0] : span[1]].all()
        ]
    priority = {kind: index for index, kind in enumerate(PII_KINDS)}
    return sorted(
        spans, key=lambda span: (span[0], priority.get(span[2], len(priority)), span[1])
    )


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for start, end, kind, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def detect_pii(docs_df: DataFrame, model: PiiModel, redact: bool = False) -> DataFrame:
    """Return `doc_id` and the PII `spans` found in each row's full text, regardless of length.

    Each span has `start` and exclusive `end` offsets in code points, a `kind`, and a `by_pattern`
    flag. All pattern matches are included; tagger spans are added unless pattern matches fully
    cover them. Spans are sorted by start, then in `PII_KINDS` order. If `redact` is set, the result
    also includes `text`, with each run of overlapping spans replaced by a placeholder for the
    first span's kind, such as ``<email>``.

    Null text is treated as empty. Rows are processed independently without a shuffle, so duplicate
    rows, null ids and empty tables need no special handling.
    """
    fields = {"doc_id": pa.int64(), "spans": _DETECTED_SPANS_TYPE}
    if redact:
        fields["text"] = pa.string()

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(model.weights)
        for batch in split_text_batches(batches):
            texts = batch["text"].to_pylist()
            spans = [
                _combine_spans(
                    text,
                    [
                        (start, end, model.kinds[kind])
                        for start, end, kind in tagger_spans
                    ],
                )
                for text, tagger_spans in zip(texts, tagger.tag(texts))
            ]
            columns = {"doc_id": batch["doc_id"], "spans": spans}
            if redact:
                columns["text"] = [*map(_redact_spans, texts, spans)]
            yield pa.record_batch(columns, schema=pa.schema(fields))

    limit_batch_bytes(docs_df.sparkSession)
    return select_texts(docs_df).mapInArrow(
        scan_batches, from_arrow_schema(pa.schema(fields))
    )
