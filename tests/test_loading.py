"""Tests for parsing and loading delimited files. The malformed records are synthetic test data."""

from gridtally.sources import delimited
from tests.builders import make_raw_file
from tests.comparing import assert_same_rows

HEADER = "CODIGO SIC;IMPO - EXPO;HORA 01"


def test_parses_latin_1_with_mixed_line_endings(frames):
    files_df = frames.files(
        [make_raw_file("x01.TxF", "\r\nLUGAR\r\nNariño\r\n\nCúcuta\nBogotá")]
    )
    records_df = delimited.parse_records(files_df, {"place": "LUGAR"})
    assert_same_rows(
        records_df.select("row_in_file", "place"),
        [(0, "Nariño"), (1, "Cúcuta"), (2, "Bogotá")],
    )


def test_splitting_into_blocks_preserves_row_numbers(frames):
    files_df = frames.files(
        make_raw_file(
            f"x{row_count}.TxF", "\n".join(["N", *map(str, range(row_count))])
        )
        for row_count in (6, 7, 8, 50)
    )
    records_df = delimited.parse_blocks(
        delimited.blocks(files_df, size=7), {"number": "N"}
    )
    assert_same_rows(
        records_df.select("serial", "row_in_file", "number"),
        [
            (str(row_count), row_no, str(row_no))
            for row_count in (6, 7, 8, 50)
            for row_no in range(row_count)
        ],
    )
