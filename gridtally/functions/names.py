"""Parse publication paths and build output names.

Paths have the form ``<agent>/SIC/COMERCIA/<period>/<family><serial>.<version>``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    regexp_extract,
    split,
    substring_index,
    translate,
)

from gridtally.schema import PUBLICATION_SUBPATH

_MONTH_FOLDER_PATTERN = rf"\A[^/]+/{PUBLICATION_SUBPATH}/[^/]+/"
_FILE_NAME_PATTERN = r"[^/0-9.]+[0-9][^/.]*\.[^/.]+"


def is_in_month_folder(path: Column) -> Column:
    """Check whether the path is a direct child of a company's month folder."""
    return path.rlike(rf"{_MONTH_FOLDER_PATTERN}[^/]+\z")


def is_valid_file(path: Column) -> Column:
    """Check whether the path is in a month folder and has a family, a serial and one version."""
    return path.rlike(rf"{_MONTH_FOLDER_PATTERN}{_FILE_NAME_PATTERN}\z")


def name_stem(file_name: Column) -> Column:
    """Extract the part of the file name before the first dot."""
    return substring_index(file_name, ".", 1)


def name_version(file_name: Column) -> Column:
    """Extract the version between the first and second dot, or null if there is no dot."""
    return get(split(file_name, r"\."), 1)


def stem_family(stem: Column) -> Column:
    """Extract the family: the part of the stem before the first digit."""
    return regexp_extract(stem, r"\A[^0-9]*", 0)


def stem_serial(stem: Column) -> Column:
    """Extract the serial: the stem from the first digit on, or empty if there is no digit."""
    return regexp_extract(stem, r"(?s)[0-9].*", 0)


def parse_path_columns(path: Column) -> dict[str, Column]:
    """Parse a path inside a month folder into named columns."""
    file_name = substring_index(path, "/", -1)
    stem = name_stem(file_name)
    return {
        "agent": substring_index(path, "/", 1),
        "period": substring_index(substring_index(path, "/", -2), "/", 1),
        "file_name": file_name,
        "family": stem_family(stem),
        "serial": stem_serial(stem),
        "version": name_version(file_name),
    }


def period_year(period: Column | str = "period") -> Column:
    """Extract the year: the part of the period before the first dash."""
    return substring_index(period, "-", 1)


def period_month(period: Column | str = "period") -> Column:
    """Extract the month between the first and second dash, or null if there is no dash."""
    return get(split(period, "-"), 1)


def serial_range(first: Column | str, last: Column | str) -> Column:
    """Format a serial range label, such as ``0501 - 0531``."""
    return concat_ws(" - ", first, last)


def output_name(prefix: Column) -> Column:
    """Build a scope's output name, such as ``contrato_2024_01_TxF``."""
    return concat_ws("_", prefix, translate("period", "-", "_"), "version")


def quoted(column: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return f"`{column.replace('`', '``')}`"
