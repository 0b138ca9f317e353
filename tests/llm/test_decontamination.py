import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridtally.llm import decontamination
from gridtally.llm.words import mix64
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

ITEM_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(rows, items):
    ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ids_by_ngram.setdefault(words[start : start + 13], set()).add(str(item_id))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if ids := ids_by_ngram.get(words[start : start + size]):
                    hit_positions |= set(range(start, start + size))
                    matched_ids |= ids - {"None"}
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@given(st.data(), st.integers(1, 16))
def test_shared_window_yields_common_fingerprint(data, window):
    word_ids = st.integers(1, 3)
    shared = data.draw(st.lists(word_ids, min_size=window, max_size=window))

    def draw_fingerprints():
        prefix, suffix, other_doc = (data.draw(st.lists(word_ids)) for _ in range(3))
        hashes = mix64(np.array(other_doc + prefix + shared + suffix, np.uint64))
        offsets = np.array([0, len(other_doc), len(hashes)])
        positions, fingerprints = decontamination.winnow(hashes, offsets, window)
        return set(zip(positions - len(other_doc + prefix), fingerprints))

    assert any(
        0 <= position < window
        for position, _ in draw_fingerprints() & draw_fingerprints()
    )


@pytest.mark.parametrize("sieve_bits", [6, 20])
def test_hits_match_brute_force_reference(documents, table, sieve_bits):
    rng = random.Random(1)
    items = [(size, generate_text(size, size)) for size in [*range(1, 16), 30, 60, 100]]
    items += [
        (200, "la " * 40),
        (30, generate_text("again", 20)),
        (201, None),
        (202, "?"),
        (None, "row"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (500, "la " * 12),
        *[(501, "La, " * 300)] * 2,
        (None, "la " * 13),
    ]
    for doc_id in range(150):
        parts = []
        for _, text in rng.choices(items[:20], k=rng.randint(0, 3)):
            words = text.split()[rng.choice([0, 0, 1, 9]) :][
                : rng.choice([12, 13, 14, 99])
            ]
            parts += [
                generate_text(rng.random(), rng.choice([0, 1, 150])),
                "_\n".join(words).title(),
            ]
        rows.append((doc_id, " ".join(parts).replace("Ñ", "ñ")))
    benchmark_df = table(ITEM_SCHEMA, items)
    result_df = decontamination.measure_contamination(
        documents(rows), benchmark_df, sieve_bits=sieve_bits
    )
    assert_same_rows(
        result_df.select(RESULT_COLUMNS), reference_contamination(rows, items)
    )


def test_drops_documents_at_five_percent_overlap(documents, table):
    item = generate_text("item", 13)
    docs_df = documents(
        [
            (1, f"{item} {generate_text(1, 247)}"),
            (1, f"{generate_text(2, 248)} {item}"),
            (2, None),
        ]
    )
    benchmark_df = table(ITEM_SCHEMA, [(7, item)])
    spans_df = decontamination.measure_contamination(docs_df, benchmark_df).selectExpr(
        "inline(spans)"
    )
    assert_same_rows(spans_df, [(0, 13), (248, 261)])
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert_same_rows(
        clean_df,
        [row for row in docs_df.collect() if not (row.text or "").startswith(item)],
    )


def test_handles_empty_benchmark_or_documents(documents, table):
    result_df = decontamination.measure_contamination(
        documents([(1, "a b")]), table(ITEM_SCHEMA, [])
    )
    assert_same_rows(result_df.select(RESULT_COLUMNS), [(1, 2, 0, [], False)])
    assert decontamination.measure_contamination(
        documents([]), table(ITEM_SCHEMA, [(1, "a")])
    ).isEmpty()
