import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gridtally.llm import pieces
from gridtally.llm.piece_lattice import SCORE_SCALE
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load()


@pytest.fixture(scope="module")
def unigram_model(tmp_path_factory):
    """Build a unigram model with synthetic scores from a manually serialized protobuf."""

    def serialize_piece(text, score, piece_type=1):
        data = text.encode()
        fields = bytes([0x0A, len(data)]) + data + b"\x15" + struct.pack("<f", score)
        return bytes([0x0A, len(fields) + 2]) + fields + bytes([0x18, piece_type])

    rng = random.Random(1)
    texts = "▁ a b c ▁a ▁b ab ba bc aa abc ▁ab cab a▁b".split()
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    messages = [
        serialize_piece("<unk>", 0, piece_type=2),
        *(serialize_piece(text, -rng.uniform(1, 5)) for text in texts),
    ]
    path.write_bytes(b"".join(messages))
    return pieces.PieceModel.load(str(path))


def get_n_best_paths(model, text, n_best):
    """Return (score, ids) for the n-best paths, asserting that batching does not affect them."""
    filler_text = " ".join("ab" * length for length in range(1, 14))
    _, row, _ = pa.table(model.encode([filler_text, text, "c"], n_best)).to_pylist()
    assert pa.table(model.encode([text], n_best)).to_pylist() == [row]
    paths = [(row["score"], row["ids"])]
    for alternative in row["runners_up"]:
        ids = list(row["ids"])
        for edit in reversed(alternative["edits"]):
            ids[edit["start"] : edit["stop"]] = edit["ids"]
        paths.append((alternative["score"], ids))
    return paths


def enumerate_all_paths(model, text):
    if not text:
        yield 0, ()
    for length in range(1, len(text) + 1):
        piece_id = model.processor.piece_to_id(text[:length])
        if piece_id != model.processor.unk_id():
            for score, ids in enumerate_all_paths(model, text[length:]):
                yield model.trie.scores[piece_id] / SCORE_SCALE + score, (
                    piece_id,
                    *ids,
                )


@settings(deadline=None)
@given(text=st.text("at heé.", min_size=1, max_size=11), n_best=st.integers(1, 12))
def test_n_best_matches_exhaustive_search(model, text, n_best):
    all_scores = {
        ids: score
        for score, ids in enumerate_all_paths(model, model.processor.normalize(text))
    }
    n_best_scores = {
        tuple(ids): score for score, ids in get_n_best_paths(model, text, n_best)
    }
    assert n_best_scores.items() <= all_scores.items()
    assert (
        list(n_best_scores.values())
        == sorted(all_scores.values(), reverse=True)[:n_best]
    )


@settings(deadline=None)
@given(text=st.text("abc ", max_size=30).map("a{}".format))
def test_unigram_scores_match_sentencepiece_n_best(unigram_model, text):
    processor = unigram_model.processor
    paths = processor.nbest_encode(text, nbest_size=6)
    expected = pytest.approx(
        [sum(map(processor.get_score, ids)) for ids in paths], rel=1e-5
    )
    assert [score for score, _ in get_n_best_paths(unigram_model, text, 6)] == expected


@settings(deadline=None)
@given(text=st.text(st.characters(codec="utf-8") | st.sampled_from(" ▁\n<s>")))
def test_every_path_decodes_to_original_text(model, text):
    paths = [ids for _, ids in get_n_best_paths(model, text, 3)]
    assert set(model.decode(pa.array(paths, pa.list_(pa.int32())))) == {text}
    assert {model.processor.decode(ids) for ids in paths} == {text}


def test_edge_case_rows_round_trip_with_best_and_third_best_segmentations(
    documents, model
):
    encoded_df = pieces.encode(documents(EDGE_CASE_ROWS), model).cache()
    assert encoded_df.filter("lossless").count() == len(EDGE_CASE_ROWS)
    assert_same_rows(
        pieces.decode(encoded_df, model),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )
    third_best_df = encoded_df.filter("size(runners_up) > 1").withColumn(
        "ids", pieces.get_segmentation(3)
    )
    non_blank_rows = [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]
    assert_same_rows(pieces.decode(third_best_df, model), non_blank_rows)
    assert encoded_df.filter(pieces.get_segmentation(3) == col("ids")).isEmpty()


def test_handles_invalid_ids_and_empty_input(table, documents, model):
    letter_id, invalid_byte_id = model.processor.piece_to_id(["▁a", "<0xFF>"])
    rows = enumerate(
        [
            None,
            [],
            [1, letter_id, 2],
            [letter_id, invalid_byte_id],
            [letter_id, None, -1, 10**6],
        ]
    )
    decoded_df = pieces.decode(table("doc_id long, ids array<int>", rows), model)
    assert_same_rows(decoded_df, enumerate([None, "", "a", "a\ufffd", "a" + " ⁇ " * 3]))
    assert pieces.decode(pieces.encode(documents([]), model), model).isEmpty()


def test_long_run_is_tokenized_identically_alone_and_batched():
    piece_model = pieces.PieceModel.load()
    runs = [
        unit * 1_500
        for unit in ("xxx", "ana", "ere", "===", "   ", "ion", "sta", "ост")
    ]
    batched = piece_model.encode([*runs, *(run[3:] for run in runs)], 4)
    for i, run in enumerate(runs):
        for name, unbatched in piece_model.encode([run], 4).items():
            assert unbatched[0] == batched[name][i]
