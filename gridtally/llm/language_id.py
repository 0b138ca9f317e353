"""Language identification with error-correcting output codes.

Each language is assigned a codeword. Each bit is predicted by a separate logistic regression on
hashed byte n-grams, and decoding picks the codeword with the lowest weighted loss, which tolerates
a few bit errors. See Dietterich and Bakiri (1995), and Escalera, Pujol and Radeva (2008) for
loss-weighted decoding.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    lit,
    row_number,
    when,
    xxhash64,
)

from gridtally.llm.batches import (
    build_list_array,
    counts_to_offsets,
    split_text_batches,
)
from gridtally.llm.frames import limit_batch_bytes

UNDETERMINED = "und"

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
# Odd multipliers shifted left by 24, 16, 8 or 0 bits hash the first 1 to 4 bytes of a 4-byte window.
_NGRAM_HASH_MULTIPLIERS = np.array(
    [[0x9D000000], [0x85EB0000], [0xC2B2AF00], [0x27D4EB2F]], np.uint32
)
_BLOCK_BYTES = 1 << 16
# Augment each training text with excerpts of these lengths so that the model handles short texts.
_EXCERPT_CHARS = (12, 40, 160)
_BATCH_ROWS = 64
_LEARNING_RATE = 0.5
_EXAMPLE_SCHEMA = "lang string, turn double, features array<short>, values array<float>"
_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _ngram_profile(text: str) -> np.ndarray:
    """Return the square roots of the hashed 1- to 4-gram relative frequencies (unit L2 norm)."""
    data = f" {text.lower()}   ".encode()
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    counts = np.zeros(_NUM_FEATURES, np.float32)
    for start in range(0, len(windows), _BLOCK_BYTES):
        hashes = windows[start : start + _BLOCK_BYTES].copy() * _NGRAM_HASH_MULTIPLIERS
        hashes >>= 32 - _FEATURE_BITS
        counts += np.bincount(hashes.ravel(), minlength=_NUM_FEATURES).astype(
            np.float32
        )
    counts *= 1 / (len(_NGRAM_HASH_MULTIPLIERS) * len(windows))
    return np.sqrt(counts, out=counts)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a code matrix with one +1/-1 row per language.

    Uses an exhaustive code for up to six languages, and otherwise the random code with the largest
    minimum Hamming distance among those sampled.
    """
    if n_languages <= 6:
        splits = np.arange(1, max(2 ** (n_languages - 1), 2), dtype=np.int64)
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2.0 - 1, n_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    `code` holds one codeword per language, `weights` one column of coefficients per bit, and
    `trust` the decoding weight of each bit for each language.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert rows of per-bit margins to language probabilities by loss-weighted decoding."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.code > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.code < 0)).T
        # The bits are correlated (same input text), so count only those needed to encode a language.
        effective_bits = math.log2(len(self.languages) + 1)
        odds = np.exp((losses.min(axis=1, keepdims=True) - losses) * effective_bits)
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array, min_score_gap: float) -> pa.StructArray:
        """Return `lang_pred`, `score` and `ambiguous` for each text. Null texts are undetermined."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        ambiguous = np.zeros(len(texts), bool)
        valid_rows = np.flatnonzero(texts.is_valid())
        if self.languages and len(valid_rows):
            margins = np.array(
                [
                    _ngram_profile(texts[row].as_py()) @ self.weights
                    for row in valid_rows
                ]
            )
            probs = self.decode(margins.astype(float))
            sorted_probs = np.sort(np.pad(probs, [(0, 0), (1, 0)]), axis=1)
            predictions[valid_rows] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[valid_rows] = sorted_probs[:, -1].round(6)
            ambiguous[valid_rows] = (
                sorted_probs[:, -1] - sorted_probs[:, -2] < min_score_gap
            )
        columns = [pa.array(predictions, pa.string()), scores, ambiguous]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])


def _stratified_sample(labelled_df: DataFrame, sample_rows: int) -> DataFrame:
    """Sample distinct texts deterministically by hash, with an equal quota per language."""
    hashed_df = labelled_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    lang_counts = (
        hashed_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(sample_rows + 1)
    )
    if len(lang_counts) > sample_rows:
        raise ValueError(
            f"There are more languages than the {sample_rows} rows to learn from"
        )
    if not lang_counts:
        return labelled_df
    quota = sample_rows // len(lang_counts)
    # Downsample during the scan so that little more than the quota is shuffled.
    rates = [
        lit(value)
        for lang, count in lang_counts
        for value in (lang, (1.5 * quota + 20) / count)
    ]
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return (
        hashed_df.filter(col("draw") <= create_map(*rates)[col("lang")])
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= quota)
        .select("lang", "text")
    )


def _build_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield sparse n-gram profiles for each full text and a few random excerpts of it."""
    for batch in split_text_batches(batches):
        langs, sort_keys, features, values = [], [], [], []
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            rng = np.random.default_rng(zlib.crc32(text.encode()))
            for length in (len(text), *_EXCERPT_CHARS):
                start = rng.integers(max(len(text) - length, 0) + 1)
                profile = _ngram_profile(text[start : start + length])
                langs.append(lang)
                sort_keys.append(rng.random())
                features.append(np.flatnonzero(profile).astype(np.int16))
                values.append(profile[features[-1]])
        offsets = counts_to_offsets([len(indices) for indices in features])
        yield pa.record_batch(
            {
                "lang": langs,
                "turn": sort_keys,
                "features": build_list_array(offsets, np.concatenate(features)),
                "values": build_list_array(offsets, np.concatenate(values)),
            }
        )


def _iter_dense_batches(
    examples: list[pa.StructScalar],
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(examples), _BATCH_ROWS):
        rows = slice(start, start + _BATCH_ROWS)
        profiles = np.zeros((len(examples[rows]), _NUM_FEATURES), np.float32)
        for profile, example in zip(profiles, examples[rows]):
            profile[example["features"].values.to_numpy()] = example[
                "values"
            ].values.to_numpy()
        yield rows, profiles


def fit(docs: DataFrame, sample_rows: int = 2_000, epochs: int = 3) -> LanguageModel:
    """Train on the `text` and `lang` of at most `sample_rows` rows, stratified by language.

    Allow a few hundred rows per language. Rows with a null language or no letters are skipped, and
    duplicate texts count once. Executors reduce the texts to n-gram profiles, so the bound on
    driver memory does not depend on text length. The model is independent of row order and
    partitioning.
    """
    labelled_df = docs.select(col("lang").cast("string"), col("text").cast("string"))
    labelled_df = labelled_df.filter(col("lang").isNotNull() & _has_letter(col("text")))
    limit_batch_bytes(docs.sparkSession)
    table = (
        _stratified_sample(labelled_df, sample_rows)
        .mapInArrow(_build_examples, _EXAMPLE_SCHEMA)
        .toArrow()
    )
    order = pc.sort_indices(
        table, [("turn", "ascending"), ("lang", "ascending")]
    ).to_numpy()
    unordered = [
        example for batch in table.to_batches() for example in batch.to_struct_array()
    ]
    examples = [unordered[row] for row in order]
    languages, labels = np.unique(
        np.array(table["lang"], object)[order], return_inverse=True
    )
    code = build_codewords(len(languages))
    targets = code[labels].astype(np.float32)

    weights = np.zeros((_NUM_FEATURES, code.shape[1]), np.float32)
    grad_sq_sum = np.full_like(weights, 1e-3)
    for _ in range(epochs):
        for rows, profiles in _iter_dense_batches(examples):
            gradient = profiles.T @ (np.tanh(profiles @ weights / 2) - targets[rows])
            grad_sq_sum += gradient**2
            weights -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)

    n_correct = np.ones_like(code)
    for rows, profiles in _iter_dense_batches(examples):
        np.add.at(n_correct, labels[rows], profiles @ weights * targets[rows] > 0)
    return LanguageModel(
        list(languages), code, weights, n_correct / n_correct.sum(axis=1, keepdims=True)
    )


def _prediction_column(
    spark: SparkSession, model: LanguageModel, min_score_gap: float
) -> Column:
    limit_batch_bytes(spark)
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return LanguageModel(**broadcast_model.value).predict(texts, min_score_gap)

    text = col("text").cast("string")
    return predict(when(_has_letter(text), text))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (0 to 1) and `ambiguous` per row, using its full text.

    A text is ambiguous if its top two scores differ by less than `min_score_gap`; ties are broken
    by language name. Texts that are null or have no letters get ``und`` with score 0, as do all
    texts if the model had no training data. Rows are scored independently, so duplicate rows, null
    ids and empty inputs need no special handling.
    """
    prediction = _prediction_column(docs.sparkSession, model, min_score_gap)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Keep rows whose text contains a letter and is not ambiguous. Requires no shuffle."""
    ambiguous = _prediction_column(docs.sparkSession, model, min_score_gap)["ambiguous"]
    return docs.filter(_has_letter(col("text").cast("string")) & ~ambiguous)
