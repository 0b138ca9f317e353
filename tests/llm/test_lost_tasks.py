"""Check that operators return the same rows when every task reading their input is retried."""

import pytest
from pyspark import TaskContext

from gridtally.llm import decontamination, exact_dedup, line_dedup, near_dedup, warc
from gridtally.storage import materialize, new_scratch_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text

ROWS = [
    (n, f"{generate_text(n % 7, 60)}\n{generate_text('common', 20)}\n{n % 3}")
    for n in range(40)
]


def inject_one_time_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure that is made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def without_common_lines(docs):
    index = line_dedup.LineIndex(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "index")
    )
    index.insert(docs)
    return index.clean(docs)


def overlap_with_one_of_them(docs):
    benchmark_df = docs.filter("doc_id = 1").selectExpr("doc_id AS item_id", "text")
    return decontamination.measure_contamination(docs, benchmark_df)


def through_archives(docs):
    archive_dir = new_scratch_path(docs.sparkSession, "archives")
    pages = docs.selectExpr("doc_id AS page_id", "NULL AS url", "text AS html")
    warc.write_archives(pages, archive_dir, segment_bytes=300)
    return warc.read_archives(docs.sparkSession, archive_dir).drop("file")


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.copy_groups,
        near_dedup.near_copy_groups,
        without_common_lines,
        overlap_with_one_of_them,
        through_archives,
    ],
)
def test_task_retry_does_not_drop_or_duplicate_rows(documents, operator):
    docs = materialize(documents(ROWS), "documents")
    assert_same_rows(operator(inject_one_time_failure(docs)), operator(docs))
