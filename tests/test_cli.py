"""End-to-end tests of the CLI commands against a publication directory tree."""

import pyarrow.parquet as pq
import pytest

from gridtally.cli import main
from gridtally.selection import Selection
from gridtally.sources import delimited
from gridtally.sources.publications import PublicationTree
from tests import golden_month as golden
from tests.builders import (
    make_arrow_table,
    to_raw_files,
    make_raw_file,
    make_request,
    write_tree,
)
from tests.comparing import assert_same_rows

RAW_FILES = [
    *to_raw_files(golden.READINGS, golden.FACTORS),
    make_raw_file("precio0501.TxF", "HORA;VALOR\n1;3.5"),
    make_raw_file("precio0502.TxF", 'VALOR;HORA;"A;B"\n4;1;ñ'),
    make_raw_file("precio0503.TxF", ""),
    make_raw_file("_año 01.TxR", "K\n1", agent="Ñ 2", period="histórico"),
    make_raw_file("leeme.txt", "not a table"),
    make_raw_file("copia/aenc0501.TxF", "stray"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    tree_dir = tmp_path_factory.mktemp("tree")
    (tree_dir / "NO_MONTHS").mkdir()
    (tree_dir / "loose.txt").touch()
    return write_tree(tree_dir, RAW_FILES)


def test_publication_tree_matches_raw_files_table(spark, frames, root):
    columns = [
        "path",
        "agent",
        "period",
        "family",
        "serial",
        "version",
        "published_at",
        "content",
    ]
    for selection in (Selection(), Selection(agents=["Ñ 2"], periods=["histórico"])):
        assert_same_rows(
            PublicationTree(spark, root).files(selection).select(columns),
            selection.apply(frames.files(RAW_FILES)).select(columns),
        )


@pytest.mark.parametrize("part_bytes", [1, 7])
def test_large_files_are_read_in_byte_ranges(spark, frames, tmp_path, part_bytes):
    text = (
        "\n\r\n" * 4
        + "A;B\r\n"
        + "".join(f"{n};ñ{'x' * n}\r\n\n" for n in range(12))
        + "\r"
    )
    files = [
        make_raw_file("x01.TxF", text),
        make_raw_file("x02.TxF", "\n" * 20),
        make_raw_file("x03.TxF", ""),
    ]
    parts_df = PublicationTree(spark, write_tree(tmp_path, files), part_bytes).files()
    assert parts_df.filter("length(content) > 30").isEmpty()
    actual_df, expected_df = (
        delimited.parse_records(files_df, {"b": "B"}).select(
            "path", "row_in_file", "record_text", "b"
        )
        for files_df in (parts_df, frames.files(files))
    )
    assert_same_rows(actual_df, expected_df)
    assert parts_df.select("path").distinct().count() == len(files)


def test_report(root, warehouse, tmp_path):
    export_dir = tmp_path / "out"
    args = ["--tree", root, "--warehouse", warehouse.root, "--export", str(export_dir)]
    assert main(["report", *args, "--agent", "DEMO", "--version", "TxF"]) == 0
    assert_same_rows(
        warehouse.monthly.read().select(golden.MONTHLY_COLUMNS),
        golden.EXPECTED_MONTHLY_ROWS,
    )
    lines = (
        (export_dir / "DEMO/Consumo_Mes_aenc_2021_05_TxF.csv").read_text().splitlines()
    )
    assert lines[1:3] == ["frta;I;50.0;100.0", "frtb;I;8.0;16.0"]


def test_missing_version_or_tree_exits_with_error(root, warehouse, capsys):
    assert (
        main(
            [
                "report",
                "--tree",
                root,
                "--warehouse",
                warehouse.root,
                "--version",
                "txf",
            ]
        )
        == 1
    )
    assert "version 'txf'" in capsys.readouterr().err
    assert main(["summary", "--tree", f"{root}/nowhere"]) == 1


def test_summary(root, capsys):
    assert main(["summary", "--tree", root, "--family", "precio"]) == 0
    stdout = capsys.readouterr().out
    assert "0501 - 0503" in stdout and "aenc" not in stdout


def test_consolidate(root, warehouse, tmp_path):
    args = ["--tree", root, "--warehouse", warehouse.root, "--export", str(tmp_path)]
    assert main(["consolidate", *args, "--family", "precio"]) == 0
    assert (tmp_path / "DEMO/precio_2021_05_TxF.csv").read_text(
        "utf-8"
    ).splitlines() == [
        'source_file;row_in_file;HORA;VALOR;"A;B"',
        "precio0501.TxF;0;1;3.5;",
        "precio0502.TxF;0;1;4;ñ",
    ]


def test_consolidate_with_types(spark, root, warehouse):
    args = [
        "--tree",
        root,
        "--warehouse",
        warehouse.root,
        "--family",
        "precio",
        "--typed",
    ]
    assert main(["consolidate", *args]) == 0
    stored_df = spark.read.parquet(warehouse.family_path("precio", typed=True)).select(
        "HORA", "VALOR"
    )
    assert stored_df.dtypes == [("HORA", "bigint"), ("VALOR", "double")]
    assert_same_rows(stored_df, [(1, 3.5), (1, 4.0)])


def test_audit_fails_until_reports_are_written(root, warehouse, capsys):
    args = ["--tree", root, "--warehouse", warehouse.root]
    assert [main([command, *args]) for command in ("audit", "report", "audit")] == [
        1,
        0,
        0,
    ]
    assert "files disagree: 1." in capsys.readouterr().err


def test_downstream_commands_read_from_loaded_warehouse(root, warehouse, capsys):
    assert main(["load", "--tree", root, "--warehouse", warehouse.root]) == 0
    assert main(["backfill", "--warehouse", warehouse.root]) == 0
    assert_same_rows(
        warehouse.monthly.read().select(golden.MONTHLY_COLUMNS),
        golden.EXPECTED_MONTHLY_ROWS,
    )

    for since, scope_count in [("2021-06-05", 1), ("2021-06-06", 0)]:
        assert main(["refresh", "--warehouse", warehouse.root, "--since", since]) == 0
        assert f"Refreshed scopes: {scope_count}." in capsys.readouterr().out
    assert_same_rows(
        warehouse.monthly.read().select(golden.MONTHLY_COLUMNS),
        golden.EXPECTED_MONTHLY_ROWS,
    )

    assert main(["query", "factor_coverage", "--tables", warehouse.root]) == 0
    assert "ambiguous" in capsys.readouterr().out


def test_requests(root, warehouse, tmp_path):
    queue_path = str(tmp_path / "queue.parquet")
    pq.write_table(
        make_arrow_table("job_requests", [make_request(1, "1"), make_request(2, "9")]),
        queue_path,
    )
    assert (
        main(
            [
                "requests",
                "--tree",
                root,
                "--warehouse",
                warehouse.root,
                "--queue",
                queue_path,
            ]
        )
        == 0
    )
    log_df = warehouse.request_log.read().select("status", "output_rows")
    assert_same_rows(
        log_df, [("ok", len(golden.EXPECTED_MONTHLY_ROWS)), ("bad_choice", None)]
    )

    args = [
        "--warehouse",
        warehouse.root,
        "--queue",
        queue_path,
        "--export",
        str(tmp_path / "out"),
    ]
    assert main(["requests", "--tree", root, *args]) == 0
    lines = (
        (tmp_path / "out/DEMO/Consumo_Mes_aenc_2021_05_TxF.csv")
        .read_text()
        .splitlines()
    )
    assert len(lines) == 1 + len(golden.EXPECTED_MONTHLY_ROWS)


def test_query_accepts_and_validates_parameters(spark, market_dir, tmp_path, capsys):
    def run_query(name, *params):
        output_path = str(tmp_path / name)
        args = ["--tables", market_dir, "--output", output_path, "--set", *params]
        exit_code = main(["query", name, *args])
        return exit_code or spark.read.parquet(output_path)

    assert run_query("top_meters", "places=2").selectExpr("max(place)").first()[0] == 2
    assert (
        run_query("file_version_diff", "old=TxF", "new=TxF")
        .selectExpr("every(same_bytes)")
        .first()[0]
    )
    assert (
        run_query("top_meters", "places=two")
        == run_query("top_meters", "version=TxF")
        == 1
    )
    assert "takes places=..., not 'version'" in capsys.readouterr().err


def test_queries_are_listed_and_run_by_name(spark, market_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "list_periods" in capsys.readouterr().out
    output_path = str(tmp_path / "periods")
    assert (
        main(["query", "list_periods", "--tables", market_dir, "--output", output_path])
        == 0
    )
    assert not spark.read.parquet(output_path).isEmpty()
