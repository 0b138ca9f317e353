from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from gridtally.llm.__main__ import main
from gridtally.llm.builds import CorpusBuild
from gridtally.runtime import JOB_ERRORS
from gridtally.storage import SUCCESS_MARKER
from tests.comparing import assert_same_rows

SAMPLE_ROWS = [(1, "a"), (2, None), (2, None), (3, "long"), (None, "longer"), (4, "a")]


@pytest.fixture
def data_dir(documents, tmp_path):
    documents(SAMPLE_ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


@pytest.fixture
def calls():
    return []


@pytest.fixture
def build(spark, data_dir, calls):
    def make_filter_stage(name, condition):
        def run_stage(spark, docs, data_dir):
            calls.append(name)
            return docs.filter(condition)

        return name, run_stage

    def make_build(is_short="length(text) = 1"):
        stages = [
            make_filter_stage("filled", "text IS NOT NULL"),
            make_filter_stage("short", is_short),
        ]
        return CorpusBuild(spark, stages, data_dir, f"{data_dir}/build")

    return make_build


def test_resumed_build_reruns_only_failed_stage(build, calls):
    with pytest.raises(JOB_ERRORS):
        build(raise_error(col("text")).cast("boolean")).run()
    assert list(build().finished()) == ["filled"]
    for _ in range(2):
        assert_same_rows(build().run().select("doc_id"), [(1,), (4,)])
    assert calls == ["filled", "short", "short"]


def test_rerunning_stage_reruns_downstream_stages(build, calls):
    build().run()
    Path(build().finished()["filled"], SUCCESS_MARKER).unlink()
    assert not build().finished()
    build().run()
    assert calls == ["filled", "short"] * 2
    assert build().finished()["short"].endswith("000004-short")


def test_reports_dropped_rows_per_stage(build):
    assert build().funnel().isEmpty() and build().dropped().isEmpty()
    build().run()
    assert_same_rows(
        build().funnel().drop("folder"), [("filled", 6, 4), ("short", 4, 2)]
    )
    assert_same_rows(
        build().dropped(), [*[(2, "filled")] * 2, (3, "short"), (None, "short")]
    )


def test_cli_writes_output_and_refuses_to_overwrite(spark, data_dir):
    argv = ["exact_copies", "--tables", data_dir, "--output", f"{data_dir}/copies"]
    main(argv)
    with pytest.raises(SystemExit, match="already"):
        main(argv)
    duplicates_df = spark.read.parquet(argv[-1]).filter("NOT kept")
    assert_same_rows(duplicates_df.select("doc_id", "keep_id"), [(1, 4)])
