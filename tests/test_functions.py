"""Unit tests for column expressions."""

from datetime import date

from pyspark.sql.functions import col, explode, expr, lit

from gridtally.functions import cells, dates, energy
from gridtally.operators.catalog import build_file_catalog
from tests.builders import make_listing_entry
from tests.comparing import assert_same_rows


def evaluate_expression(spark, expression, inputs):
    """Evaluate the expression with each input as column `x` and return a dict of input to result."""
    input_df = spark.range(1).select(explode(lit(list(inputs))).alias("x"))
    return dict(input_df.select("x", expression).collect())


def test_file_catalog_parses_file_names(frames):
    expected = [
        ("aenc0501.TxF", "aenc", "0501", "TxF", True),
        ("aenc0501.txf", "aenc", "0501", "txf", True),
        ("aenc0501_b.TxF", "aenc", "0501_b", "TxF", True),
        ("dsp2c0501.TxF", "dsp", "2c0501", "TxF", True),
        ("all05.TxF", "all", "05", "TxF", True),
        ("aenc0501.TxF.zip", "aenc", "0501", "TxF", False),
        ("aenc0501.", "aenc", "0501", "", False),
        ("0501.TxF", "", "0501", "TxF", False),
        ("leeme.txt", "leeme", "", "txt", False),
        ("sub", "sub", "", None, False),
    ]
    listing_df = frames.table(
        "file_listing", [make_listing_entry(name) for name, *_ in expected]
    )
    assert_same_rows(
        build_file_catalog(listing_df).drop("path", "agent", "period"), expected
    )


def test_reading_date_uses_only_year_from_period(spark):
    expected = {
        "0501": date(2024, 5, 1),
        "0601": date(2024, 6, 1),
        "0229": date(2024, 2, 29),
        "05r15": date(2024, 5, 15),
        "05": date(2024, 5, 5),
        **dict.fromkeys(["0231", "1301", "0515_b", "5", "05 1", "051 "]),
    }
    assert (
        evaluate_expression(
            spark, dates.reading_date(lit("2024-05_old"), "x"), expected
        )
        == expected
    )


def test_parse_day_first_rejects_month_first_and_malformed_dates(spark):
    expected = {
        "13-01-2024": date(2024, 1, 13),
        "01-13-2024": None,
        "1-1-2024": None,
        "": None,
    }
    assert (
        evaluate_expression(spark, dates.parse_day_first(col("x")), expected)
        == expected
    )


def test_month_start_is_null_for_malformed_periods(spark):
    expected = {"2024-02": date(2024, 2, 1)}
    expected |= dict.fromkeys(
        ["2024-13", "2024-2", "2024-02 ", "2024", "2024-02-01", "histórico"]
    )
    assert evaluate_expression(spark, dates.month_start("x"), expected) == expected


def test_split_cells_unquotes_without_trimming(spark):
    expected = {
        "a; b ;;": ["a", " b ", "", ""],
        '"a;b";"say ""hi""";""': ["a;b", 'say "hi"', ""],
        'a"b;"open;c': ['a"b', '"open', "c"],
        'x""y;"z"': ['x""y', "z"],
        '"' + 'long ""text"" ' * 20_000 + '"': ['long "text" ' * 20_000],
    }
    assert evaluate_expression(spark, cells.split_cells(col("x")), expected) == expected


def test_numeric_checks_accept_only_decimal_point_and_scientific_notation(spark):
    expected = dict.fromkeys(["1", " -1.50 ", "+.5", "6.", "1e-3", "007"], True)
    expected |= dict.fromkeys(
        ["1,5", ".", " ", "1e", "1d", "0x1", "Infinity", "1 2", "\t1"], False
    )
    assert evaluate_expression(spark, cells.is_number(col("x")), expected) == expected
    assert (
        evaluate_expression(spark, cells.all_numeric_or_null(["x", "x"]), expected)
        == expected
    )


def test_round_energy_rounds_half_away_from_zero(spark):
    expected = {
        2.0005: 2.001,
        -2.0005: -2.001,
        2.0004999999999997: 2.0,
        5e12: 5e12,
        -1e-4: 0.0,
    }
    assert (
        evaluate_expression(spark, expr(energy.round_energy_sql("x")), expected)
        == expected
    )
