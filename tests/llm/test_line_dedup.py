import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridtally.llm.cuckoo import CuckooFilter
from gridtally.llm.line_dedup import LineIndex
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS


def reference_line_dedup(rows, indexed_rows, min_documents=3):
    def normalize(line):
        return line.encode().strip().lower()

    documents = {(doc_id, text or "") for doc_id, text in indexed_rows}
    counts = Counter(
        key
        for _, text in documents
        for key in set(map(normalize, text.split("\n")))
        if key
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if counts[normalize(line)] < min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def generate_random_rows(ids):
    rng = random.Random(ids[0])
    templates = ["line {}", " LINE {}\r", "\u00a0line {}", "É{}", "é{}", "", " "]
    for doc_id in ids:
        lines = [
            rng.choice(templates).format(rng.randint(1, 30)) for _ in range(doc_id % 9)
        ]
        yield doc_id, "\n".join(lines)


def test_cuckoo_filter_has_no_false_negatives_after_growth_and_deletes():
    rng, cuckoo, live_keys = random.Random(1), CuckooFilter(), []
    for step in range(60):
        # Half the keys share a small set of fingerprints and buckets to force collisions.
        new_keys = [rng.randbytes(16) for _ in range(40)]
        new_keys += [
            key[:8] + bytes([key[8] % 3, 0, 0, 0, key[9], key[10] % 2, 0, 0])
            for key in new_keys
        ]
        cuckoo.insert(new_keys)
        live_keys += new_keys
        rng.shuffle(live_keys)
        cuckoo.delete([live_keys.pop() for _ in range(step % 50)])
        cuckoo = CuckooFilter(cuckoo.tables())
        assert cuckoo.contains(live_keys).all()
    assert cuckoo.contains([rng.randbytes(16) for _ in range(20_000)]).mean() < 0.003
    cuckoo.delete(live_keys)
    assert cuckoo.tables() == []


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, documents, tmp_path):
    first_batch = [
        *generate_random_rows(range(40)),
        *EDGE_CASE_ROWS,
        (41, "line 1\n" * 20_000),
    ]
    second_batch = [*generate_random_rows(range(50, 90)), *EDGE_CASE_ROWS]
    docs = documents(first_batch + second_batch)

    def open_index():
        return LineIndex(spark, str(tmp_path), min_documents=3, shards=4)

    assert_same_rows(
        open_index().clean(docs), reference_line_dedup(first_batch + second_batch, [])
    )
    open_index().insert(documents(first_batch))
    open_index().insert(documents(second_batch))
    expected = list(
        reference_line_dedup(first_batch + second_batch, first_batch + second_batch)
    )
    assert_same_rows(open_index().clean(docs), expected)
    assert_same_rows(open_index().clean(docs, max_filter_bytes=200), expected)

    open_index().delete(
        documents((doc_id, None) for doc_id in [*range(45, 95), 50, None])
    )
    open_index().compact()
    assert_same_rows(
        open_index().clean(docs),
        reference_line_dedup(first_batch + second_batch, first_batch),
    )

    open_index().delete(docs)
    assert (
        open_index().reference_counts().isEmpty() and open_index().filters().isEmpty()
    )


def test_failed_commit_leaves_index_unchanged(spark, documents, tmp_path, monkeypatch):
    docs = documents([(1, "a\nb"), (2, "a")])
    index = LineIndex(spark, str(tmp_path), min_documents=2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(index, "_commit", lambda generation: 1 / 0)
        index.insert(docs)
    assert index.reference_counts().isEmpty()
    index.insert(docs)
    assert index.reference_counts().agg(F.sum("n_documents")).first()[0] == 3
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, str(tmp_path), min_documents=5)


def test_handles_empty_input(spark, documents, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    index.insert(documents([]))
    assert index.clean(documents([])).isEmpty()
