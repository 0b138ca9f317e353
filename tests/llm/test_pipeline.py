import pytest

import corpus_pipeline
from gridtally.llm import pieces
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
BENCHMARK_ITEM_TEXT = generate_text("item", 30)


@pytest.fixture
def data_dir(table, tmp_path):
    table("item_id long, text string", [(1, BENCHMARK_ITEM_TEXT)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, table, data_dir):
    clean_rows = [(n, generate_text(n, 80), "aa") for n in range(10, 30)]
    clean_rows += [
        (n, generate_text(n, 80, "ве жу ко ля"), "bb") for n in range(30, 50)
    ]
    clean_rows += [
        (50, f"{generate_text(50, 700)} {BENCHMARK_ITEM_TEXT}", None),
        (None, generate_text(51, 80), None),
    ]
    rejected_rows = [
        (1, "123 !", "aa"),
        (2, None, None),
        (3, clean_rows[0][1], "aa"),
        clean_rows[1],
        (60, clean_rows[2][1] + " more", "aa"),
        (61, f"{generate_text(61, 100)} {BENCHMARK_ITEM_TEXT}", "aa"),
    ]
    table(DOCUMENT_SCHEMA, clean_rows + rejected_rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    decoded_df = pieces.decode(
        corpus_pipeline.run(spark, data_dir), pieces.PieceModel.load()
    )
    assert_same_rows(decoded_df, [row[:2] for row in clean_rows])


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", 4),
        ("exact_dedup", 3),
        ("near_dedup", 0),
        ("decontamination", 0),
        ("sentencepiece", 0),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, table, data_dir, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = table(DOCUMENT_SCHEMA, [(*row, None) for row in EDGE_CASE_ROWS])
    result = stage(spark, docs, data_dir).collect()
    assert len(result) == len(EDGE_CASE_ROWS) - dropped
    assert name == "sentencepiece" or set(result) <= set(docs.collect())
    assert stage(spark, table(DOCUMENT_SCHEMA, []), data_dir).isEmpty()


def test_cli_writes_stage_outputs_and_prints_row_counts(
    table, data_dir, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[::4])
    docs = table(DOCUMENT_SCHEMA, [(1, "some words", "aa"), (2, "123", "aa")])
    docs.write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.main(["--tables", data_dir, "--output", f"{data_dir}/build"])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|language_id|2|1|" in stdout and "|sentencepiece|1|1|" in stdout
