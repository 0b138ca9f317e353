"""Tests for the names and contents of the exported files that downstream consumers receive."""

import csv

from pyarrow.fs import LocalFileSystem

from gridtally.jobs import delivery, export
from gridtally.sinks import sorted_files
from tests.builders import (
    to_raw_files,
    make_factor,
    make_raw_file,
    make_reading,
    make_request,
)
from tests.comparing import assert_same_rows


def read_lines_by_file(directory):
    files = (file for file in directory.rglob("*") if file.is_file())
    return {
        str(file.relative_to(directory)): file.read_text("utf-8").splitlines()
        for file in files
    }


def test_reexport_overwrites_monthly_and_daily_files_for_scope(frames, tmp_path):
    factors_df = frames.factors([make_factor("0501", "ñ", 2.0)])
    export.export_reports(
        frames.readings([make_reading("0501", "earlier")]), factors_df, str(tmp_path)
    )
    readings = [
        make_reading("0502", "Ñ"),
        make_reading("0501", "ñ"),
        make_reading("0501", " a;b", "E"),
    ]
    export.export_reports(frames.readings(readings), factors_df, str(tmp_path))
    assert read_lines_by_file(tmp_path) == {
        "DEMO/Consumo_Mes_aenc_2021_05_TxF.csv": [
            "CODIGO SIC;IMPO - EXPO;CONSUMO_REFERIDO_OR;CONSUMO_REFERIDO_STN",
            '" a;b";E;;24.0',
            "ñ;I;24.0;48.0",
        ],
        "DEMO/Consumo_Mes_dia_aenc_2021_05_TxF.csv": [
            "CODIGO SIC;IMPO - EXPO;FECHA;CONSUMO_REFERIDO_OR",
            '" a;b";E;2021-05-01;',
            "ñ;I;2021-05-01;12.0",
            "ñ;I;2021-05-02;12.0",
        ],
    }


def test_export_prevents_path_traversal_and_file_name_collisions(frames, tmp_path):
    scopes = [{"agent": ".."}, {"agent": "../up"}, {"agent": ""}, {}]
    scopes += [{"period": "2021-05-x"}, {"period": "2021-05_x"}, {"version": "x_TxF"}]
    readings_df = frames.readings(
        make_reading("0501", "a", **scope) for scope in scopes
    )
    export_dir = tmp_path / "out + más"
    exported_df = export.export_reports(
        readings_df, frames.factors([]), str(export_dir)
    )
    assert (
        len(read_lines_by_file(export_dir))
        == len(read_lines_by_file(tmp_path))
        == 2 * len(scopes)
    )
    assert export.read_reports(exported_df, str(export_dir)).count() == 2 * len(scopes)


def test_special_characters_in_file_names_and_fields_round_trip(frames, tmp_path):
    codes = sorted(
        ["a%25b", "%0a", 'say "hi"', "two\nlines", "cr\r", "crlf\r\n;", "", " ñ "]
    )
    readings_df = frames.readings(
        make_reading("0501", code, version="Tx ñ%25:*+") for code in codes
    )
    exported_df = export.export_reports(readings_df, frames.factors([]), str(tmp_path))
    lines = export.read_reports(exported_df, str(tmp_path)).sort("row_no").collect()
    for prefix in ("Consumo_Mes_aenc", "Consumo_Mes_dia_aenc"):
        report_name = f"{prefix}_2021_05_Tx ñ%25:*+"
        with open(
            tmp_path / "DEMO" / f"{report_name}.csv", encoding="utf-8", newline=""
        ) as file:
            assert [
                row["CODIGO SIC"] for row in csv.DictReader(file, delimiter=";")
            ] == codes
        assert [
            line.meter_id for line in lines if line.report_name == report_name
        ] == codes


def test_single_partition_file_is_moved_not_copied(tmp_path):
    part_file = tmp_path / "piece"
    target_file = tmp_path / "a/b.csv"
    part_file.write_text("line")
    inode = part_file.stat().st_ino
    for _ in range(2):
        sorted_files._commit_file(LocalFileSystem(), [str(part_file)], str(target_file))
    assert target_file.stat().st_ino == inode


def test_single_file_is_written_and_read_by_multiple_tasks(spark, tmp_path):
    row_count = 20_000
    ids_df = (
        spark.range(-1, row_count).repartition(5).selectExpr("nullif(id, -1) AS id")
    )
    lines_df = ids_df.selectExpr(
        "'a/large.csv' file", "id", "coalesce(string(id), 'N') line"
    )
    sections_df = sorted_files.write_sorted_files(lines_df, ["id"], str(tmp_path))
    assert (
        sorted_files.count_written_files(sections_df) == 1 and sections_df.count() > 2
    )
    assert read_lines_by_file(tmp_path) == {
        "a/large.csv": ["N", *map(str, range(row_count))]
    }

    actual_df = sorted_files.read_sorted_files(sections_df, str(tmp_path))
    assert (
        actual_df.filter(
            "file = 'a/large.csv' AND string(row_no - 1) = cells[0]"
        ).count()
        == row_count
    )


def test_failed_requests_do_not_block_other_deliveries(frames, warehouse, tmp_path):
    overlong_family = "w" * 300
    files = [
        *to_raw_files([make_reading("0501", None)], [make_factor("0501", "a", 2.0)]),
        make_raw_file("x01-b.TxF", 'C;A\n"c;";NA'),
        make_raw_file("x01.TxF", "B;A\n1;2\n1;2;3\n1;2"),
        make_raw_file("x01.TxR", "ELSEWHERE\n1"),
        make_raw_file("empty01.TxF", ""),
        make_raw_file("broken01.TxF", "A;B\r1;2\r3;4"),
        make_raw_file(f"{overlong_family}01.TxF", "A\n1"),
    ]
    families = ["x", "x", "empty", "broken", overlong_family, "absent"]
    queue = [
        make_request(request_id, "3", family=family)
        for request_id, family in enumerate(families)
    ]
    export_dir = tmp_path / "out"
    (export_dir / "DEMO").mkdir(parents=True)
    for name in ("x_2021_05_TxF.csv", "x_2021_05_TxR.csv"):
        (export_dir / "DEMO" / name).write_text("earlier")

    queue = frames.requests([*queue, make_request(6, "1"), make_request(7, "2")])
    delivery.deliver_requests(queue, frames.files(files), warehouse, str(export_dir))

    monthly_path, daily_path = (
        f"DEMO/Consumo_Mes{suffix}_aenc_2021_05_TxF.csv" for suffix in ("", "_dia")
    )
    assert read_lines_by_file(export_dir) == {
        "DEMO/x_2021_05_TxF.csv": [
            "source_file;row_in_file;B;A;C",
            "x01.TxF;0;1;2;",
            "x01.TxF;2;1;2;",
            'x01-b.TxF;0;;;"c;"',
        ],
        "DEMO/x_2021_05_TxR.csv": ["earlier"],
        "DEMO/empty_2021_05_TxF.csv": ["source_file;row_in_file"],
        monthly_path: [
            "CODIGO SIC;IMPO - EXPO;CONSUMO_REFERIDO_OR;CONSUMO_REFERIDO_STN"
        ],
        daily_path: ["CODIGO SIC;IMPO - EXPO;FECHA;CONSUMO_REFERIDO_OR"],
    }
    assert_same_rows(
        warehouse.delivery_log.read().drop("error"),
        [
            (0, "ok", ["DEMO/x_2021_05_TxF.csv"]),
            (1, "ok", ["DEMO/x_2021_05_TxF.csv"]),
            (2, "ok", ["DEMO/empty_2021_05_TxF.csv"]),
            (3, "failed", []),
            (4, "failed", []),
            (5, "no_family", []),
            (6, "ok", [monthly_path, daily_path]),
            (7, "ok", []),
        ],
    )
    assert_same_rows(
        warehouse.overlong_records.read().select("record_text"), [("1;2;3",)]
    )
