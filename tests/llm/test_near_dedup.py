import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridtally.llm import near_dedup
from gridtally.llm.lsh_forest import LshForest
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text


def reference_duplicate_groups(rows):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    labels = [doc_id for doc_id, _ in rows]
    for left, right in combinations(
        [i for i, label in enumerate(labels) if label is not None], 2
    ):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted([labels[left], labels[right]])
            labels = [low if label == high else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        yield doc_id, len(shingles), label, doc_id == label


def generate_edge_case_texts():
    rng = random.Random(1)
    base, passage, chain = (
        generate_text(name, 600).split() for name in ("base", "passage", "chain")
    )
    # Many variants of one text: some match only the original, and some match nothing.
    yield " ".join(base[:150])
    for seed in range(250):
        changed_positions = set(rng.sample(range(150), rng.randint(1, 7)))
        yield " ".join(
            f"v{seed}" if i in changed_positions else base[i] for i in range(150)
        )
    # Texts with a shared passage, which match only when their unique suffixes are short.
    for seed in range(120):
        yield " ".join(passage[:100] + generate_text(seed, rng.randint(8, 60)).split())
    # A transitive chain of matches whose first and last texts do not overlap.
    for start in range(0, 500, 12):
        yield " ".join(chain[start : start + 100])
    yield from ["Few words", "few \n WORDS", "few words more", *["copy " * 30] * 30]


@pytest.mark.parametrize("leaf_size", [1, 8])
def test_groups_match_brute_force_pairwise_comparison(documents, leaf_size):
    texts = list(generate_edge_case_texts())
    random.Random(2).shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]
    groups_df = near_dedup.near_copy_groups(
        documents(rows), forest=LshForest(leaf_size=leaf_size)
    )
    assert_same_rows(groups_df.drop("text_key"), reference_duplicate_groups(rows))


def test_jaccard_threshold_is_inclusive_and_keeps_one_document_per_group(documents):
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 104).split()
    docs = documents(
        enumerate(map(" ".join, [words_a, words_a[:79], words_b, words_b[:78], [], []]))
    )
    assert_same_rows(near_dedup.drop_near_duplicates(docs), docs.filter("doc_id != 1"))


def test_dense_region_yields_bounded_candidates_per_document():
    count = 5_000
    tails = np.sort(
        np.random.default_rng(0).integers(0, 3, (count, 4)) @ [2**48, 2**32, 2**16, 1]
    )
    entries = pa.record_batch(
        [np.arange(count), *[np.ones(count, int)] * 2, tails], list("abcd")
    )
    (result,) = LshForest().walk([entries])
    assert count - 1 <= result["region"].null_count <= 8 * count


def test_empty_input_returns_no_groups(documents):
    assert near_dedup.near_copy_groups(documents([])).isEmpty()
