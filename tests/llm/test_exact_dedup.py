import hashlib

import pytest
from pyspark.sql.functions import length

from gridtally.llm import exact_dedup
from gridtally.llm.frames import MAX_BROADCAST_ROWS_KEY
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS

ROWS = [
    *enumerate(["same", "Same", "same ", "same", "é", "e\u0301", *["hot"] * 40]),
    (None, "same"),
    *EDGE_CASE_ROWS,
]
RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def reference_duplicate_groups(rows):
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        yield doc_id, keep_id, len(ids), doc_id == keep_id


def test_keeps_max_id_per_duplicate_group(documents):
    digests = [hashlib.sha256((text or "").encode()).hexdigest() for _, text in ROWS]
    groups_df = exact_dedup.copy_groups(documents(ROWS, partitions=5), salts=2)
    expected = [
        (*group, digest)
        for group, digest in zip(reference_duplicate_groups(ROWS), digests)
    ]
    assert_same_rows(groups_df.select(*RESULT_COLUMNS, "digest"), expected)


def test_hash_collisions_do_not_merge_distinct_texts(documents):
    groups_df = exact_dedup.copy_groups(
        documents(ROWS), digest=lambda text: length(text) % 7
    )
    assert_same_rows(groups_df.select(RESULT_COLUMNS), reference_duplicate_groups(ROWS))


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_keeps_one_row_per_text_and_preserves_schema(
    documents, settings, broadcast_rows
):
    settings(
        {
            MAX_BROADCAST_ROWS_KEY: broadcast_rows,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    docs_df = documents(ROWS)
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    expected = {
        (row[0], row[1] or "")
        for row, group in zip(ROWS, reference_duplicate_groups(ROWS))
        if group[-1]
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_has_no_groups(documents):
    assert exact_dedup.copy_groups(documents([])).isEmpty()
