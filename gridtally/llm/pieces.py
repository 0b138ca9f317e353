"""Encode texts as their N-best SentencePiece id sequences, and decode ids back to text.

Each text is split into segments at boundaries that no piece can span, roughly one per word.
Segments are deduplicated within a batch, so each is solved once. A text's N-best paths differ from
its best path only in the N - 1 segments with the smallest margin over their second-best path, so
the N-best search is limited to those segments.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from gridtally.llm.batches import (
    build_list_array,
    counts_to_offsets,
    split_text_batches,
)
from gridtally.llm.frames import limit_batch_bytes, select_texts
from gridtally.llm.piece_lattice import INFINITE_COST, SCORE_SCALE, Lattice, Trie

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_DECODE_BATCH_ROWS = 256
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "stop": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVE_PATHS_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "ids": pa.list_(pa.int32()),
        "score": pa.float64(),
        "runners_up": _ALTERNATIVE_PATHS_TYPE,
        "lossless": pa.bool_(),
    }
)


def _log_probabilities(scores: np.ndarray, ids: list[int]) -> np.ndarray:
    """Return the log probability of each piece.

    Unigram scores are returned unchanged. BPE models only have ranks, so their probabilities are
    estimated with Zipf's law.
    """
    if (scores[ids] != np.rint(scores[ids])).any():
        return scores
    zipf_weights = 1 / np.arange(1, len(ids) + 1)
    log_probs = np.zeros_like(scores)
    log_probs[sorted(ids)] = np.log(zipf_weights / zipf_weights.sum())
    return log_probs


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. `spans` flags the byte pairs that can occur inside a piece."""

    processor: sentencepiece.SentencePieceProcessor
    trie: Trie
    spans: np.ndarray
    surfaces: pa.Array
    prefix: str

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a local model file, defaulting to `DEFAULT_MODEL` in ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        vocab, byte_to_id, surfaces = {}, {}, []
        spans = np.zeros(1 << 16, bool)
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_to_id[surfaces[-1]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece_bytes := piece.encode())
                if not processor.is_unused(piece_id):
                    vocab[piece] = piece_id
                    for first, second in zip(piece_bytes, piece_bytes[1:]):
                        spans[first | second << 8] = True
        # Never split before a UTF-8 continuation byte, which would break up a character.
        spans[0x8000:0xC000] = True

        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(processor))]
        )
        byte_ids = (
            np.array([byte_to_id[byte] for byte in sorted(byte_to_id)])
            if byte_to_id
            else None
        )
        scores = _log_probabilities(scores, list(vocab.values()))
        trie = Trie.of(vocab, scores, byte_ids, processor.unk_id())
        prefix = " " * processor.normalize("a").startswith(_SPACE_MARK)
        return cls(
            processor, trie, spans, pa.array(surfaces, pa.large_binary()), prefix
        )

    def _normalized(self, text: str) -> str:
        normalized = self.processor.normalize(text).replace(_SPACE_MARK, " ")
        # Keep literal space marks distinct from spaces if normalization changed nothing else.
        if _SPACE_MARK in text and normalized == self.prefix + text.replace(
            _SPACE_MARK, " "
        ):
            return self.prefix + text
        return normalized

    def _segments(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded segments of all texts and each text's offset into them."""
        encoded = [self._normalized(text).encode() for text in texts]
        byte_offsets = counts_to_offsets([*map(len, encoded)])
        data = b"".join([b" ", *encoded, b" "])
        is_boundary = ~self.spans[np.ndarray(len(data) - 1, "<u2", data, strides=(1,))]
        is_boundary[byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)[1:]
        )
        return segments.dictionary_encode(), np.searchsorted(boundaries, byte_offsets)

    def encode(self, texts: list[str], n_best: int) -> dict[str, pa.Array]:
        """Encode texts into the `ids`, `score` and `runners_up` columns."""
        segments, offsets = self._segments(texts)
        lattice = Lattice(self.trie, segments.dictionary)
        segment_ids = segments.indices.to_numpy()
        best_ids = lattice.best_ids.take(segment_ids)
        id_offsets = best_ids.offsets.to_numpy()
        scores = np.diff(counts_to_offsets(lattice.best_scores[segment_ids])[offsets])
        alternatives = [
            _find_alternative_paths(
                lattice,
                segment_ids[start:stop],
                id_offsets[start : stop + 1],
                score,
                n_best,
            )
            for start, stop, score in zip(offsets, offsets[1:], scores.tolist())
        ]
        return {
            "ids": build_list_array(id_offsets[offsets], best_ids.values),
            "score": pa.array(scores / SCORE_SCALE),
            "runners_up": pa.array(alternatives, _ALTERNATIVE_PATHS_TYPE),
        }

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
            flat_ids,
            self.trie.unknown_id,
        )
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0))
        surfaces = build_list_array(offsets, self.surfaces.take(flat_ids))
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist()
        return [
            (
                data.decode(errors="replace").removeprefix(self.prefix)
                if is_valid
                else None
            )
            for data, is_valid in zip(joined, ids.is_valid().to_pylist())
        ]


def _find_alternative_paths(
    lattice: Lattice,
    segment_ids: np.ndarray,
    id_offsets: np.ndarray,
    best_score: int,
    n_best: int,
) -> list[tuple]:
    """Return the next-best paths for one text as (score, edits to the best path) tuples."""
    gaps = lattice.gaps[segment_ids]
    candidates = np.argsort(gaps, kind="stable")[: n_best - 1].tolist()
    positions = sorted(
        position for position in candidates if gaps[position] < INFINITE_COST // 2
    )
    if not positions:
        return []
    selected = segment_ids[positions].tolist()
    best_path = [
        lattice.best_ids[segment].values.to_numpy().tolist() for segment in selected
    ]
    starts = (id_offsets[positions] - id_offsets[0]).tolist()
    alternatives = (
        (cost, path) for cost, path in lattice.paths(selected) if path != best_path
    )
    return [
        (
            (best_score - cost) / SCORE_SCALE,
            [
                (start, start + len(old), new)
                for start, old, new in zip(starts, best_path, path)
                if old != new
            ],
        )
        for cost, path in islice(alternatives, n_best - 1)
    ]


def _broadcast_model(spark: SparkSession, model: PieceModel) -> Broadcast:
    return spark.sparkContext.broadcast(vars(model) | {"trie": vars(model.trie)})


def _model_from_broadcast(broadcast: Broadcast) -> PieceModel:
    return PieceModel(**broadcast.value | {"trie": Trie(**broadcast.value["trie"])})


def encode(docs_df: DataFrame, model: PieceModel, n_best: int = 4) -> DataFrame:
    """Encode each row's full text as its top `n_best` segmentations, or all if there are fewer.

    Returns `doc_id`, the best path's `ids` and `score`, `runners_up` in descending score order,
    and `lossless`, which is true if the ids decode to exactly the original text. Each runner-up
    holds a `score` and a list of `edits` to the best path; use `get_segmentation` to reconstruct
    its ids. Ties go to the path with the shortest trailing pieces. Out-of-vocabulary characters
    fall back to bytes, or to the unknown piece if the model has no byte pieces. For a BPE model
    the best path is a valid encoding, but may differ from the result of applying the merges.

    Null or empty text yields no ids and a score of 0. Rows are encoded independently without a
    shuffle, so duplicate rows, null ids and empty tables need no special handling.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    limit_batch_bytes(docs_df.sparkSession)
    broadcast = _broadcast_model(docs_df.sparkSession, model)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = _model_from_broadcast(broadcast)
        for batch in split_text_batches(batches):
            texts = batch["text"].to_pylist()
            encoded = local_model.encode(texts, n_best)
            lossless = [
                text == decoded
                for text, decoded in zip(texts, local_model.decode(encoded["ids"]))
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **encoded, "lossless": lossless}
            )

    return select_texts(docs_df).mapInArrow(
        encode_batches, from_arrow_schema(_ENCODED_SCHEMA)
    )


def get_segmentation(rank: int) -> Column:
    """Return the ids of an encoded row's path at `rank` (1 is best), or null if there is none."""
    if rank == 1:
        return col("ids")
    return expr(
        f"""aggregate(reverse(get(runners_up, {rank - 2}).edits), ids, (done, edit) ->
            slice(done, 1, edit.start) || edit.ids || slice(done, edit.stop + 1, size(done)))"""
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`.

    A null `ids` array yields null text. Null or out-of-range ids decode as the unknown piece,
    control pieces produce no output, and invalid UTF-8 bytes become replacement characters.
    """
    limit_batch_bytes(encoded_df.sparkSession)
    broadcast = _broadcast_model(encoded_df.sparkSession, model)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = _model_from_broadcast(broadcast)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                chunk = batch.slice(start, _DECODE_BATCH_ROWS)
                decoded = pa.array(local_model.decode(chunk["ids"]), pa.string())
                yield pa.record_batch({"doc_id": chunk["doc_id"], "text": decoded})

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")
