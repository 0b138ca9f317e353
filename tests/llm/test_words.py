import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from gridtally.llm.batches import compute_slice_bounds
from gridtally.llm.words import PUNCTUATION_SPLIT_TABLE, WHITESPACE_SPLIT_TABLE, Words

FRAGMENTS = [*"aB ,_\n\x00\x1cÉé\u00a0😀", "x" * 7, "x" * 31]
TEXTS = st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
WORD_PATTERNS = {
    WHITESPACE_SPLIT_TABLE: r"[^\x20\x09-\x0D]+",
    PUNCTUATION_SPLIT_TABLE: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@given(TEXTS, st.sampled_from(list(WORD_PATTERNS)))
def test_tokenization_matches_regex_without_hash_collisions(texts, split_table):
    expected = [
        re.findall(WORD_PATTERNS[split_table], text.encode().lower().decode())
        for text in texts
    ]
    flat_words = sum(expected, [])
    words = Words.cut(pa.array(texts, pa.string()), split_table)
    assert words.counts().tolist() == [*map(len, expected)]
    assert (
        words.spellings(
            np.arange(len(flat_words)), np.zeros(len(flat_words), bool)
        ).to_pylist()
        == flat_words
    )
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


@given(TEXTS)
def test_slices_cover_every_text_once(texts):
    bounds = compute_slice_bounds(pa.array(texts, pa.string()), size=20)
    assert sum((texts[batch_slice] for batch_slice in bounds), []) == texts
    assert all(
        len("".join(texts[batch_slice][:-1]).encode()) < 20 for batch_slice in bounds
    )
