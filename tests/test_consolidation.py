"""Tests for unioning files with schema drift."""

import csv
import io

import pytest
from gridtally.plans import files as queries
from tests.builders import make_raw_file, write_tables
from tests.comparing import assert_same_rows

SCHEMA_DRIFT_FILES = [
    make_raw_file("x01.TxF", "K;A;B\n1;a;b\n2;too;many;cells"),
    make_raw_file("x02.TxF", "K;B;A\n3;b;a"),
    make_raw_file("x03.TxF", "K;A;C\nx;a;c"),
    make_raw_file("x04.TxF", "K;A;D\n"),
    make_raw_file("x05.TxF", ""),
]


def test_record_with_extra_delimiter_is_flagged_with_null_fields(spark, tmp_path):
    file_contents = {
        "aenc0501.TxF": "CODIGO SIC;NOMBRE;IMPO - EXPO;HORA 01\nm;Sede;Norte;I;5\nn;Sur;E;6",
        "tfroc0501.TxF": "CODIGO FRONTERA;FACTOR DE PERDIDAS\nm;1;5\nn;1.5",
    }
    data_dir = write_tables(
        tmp_path, raw_files=[make_raw_file(*file) for file in file_contents.items()]
    )
    for query, columns, valid_values in [
        (queries.scan_family, ["flow", "hour_01"], ("E", "6")),
        (queries.union_by_name, ["IMPO - EXPO", "HORA 01"], ("E", "6")),
        (queries.project_columns, ["meter_code", "loss_factor"], ("n", "1.5")),
    ]:
        actual_df = query(spark, data_dir).select("row_in_file", "overlong", *columns)
        assert_same_rows(actual_df, [(0, True, None, None), (1, False, *valid_values)])
