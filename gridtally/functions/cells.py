"""Parse the published files (semicolon-delimited Latin-1 text) into lines and cells."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    concat,
    concat_ws,
    decode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

ENCODING = "ISO-8859-1"
SEPARATOR = ";"

# Tokens that represent a missing value in the source files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null")

# Possessive quantifiers prevent backtracking, so matching stays linear in the cell length.
_NUMBER_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
_INTEGER_PATTERN = r" *+[+-]?+[0-9]{1,18}+ *+"
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIRST_LINE_PATTERN = r"\A(?:\r?\n)*+([^\n]+?)(?:\r?\n|\z)"


def lines(content: Column | str) -> Column:
    """Split file content into non-empty lines, without line terminators."""
    text = replace(decode(content, ENCODING), lit("\r\n"), lit("\n"))
    return array_remove(split(text, "\n"), "")


def extract_first_line(content: Column | str) -> Column:
    """Return a file's first non-empty line, or an empty string if there is none."""
    return regexp_extract(decode(content, ENCODING), _FIRST_LINE_PATTERN, 1)


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(
        cell.startswith('"') & cell.rlike(rf"\A{_QUOTED_PATTERN}\z"), unquoted
    ).otherwise(cell)


def _null_if_empty(cell: Column) -> Column:
    return when(cell != "", cell)


def split_cells(line: Column, bare_empty_is_null: bool = False) -> Column:
    """Split a line into unquoted, untrimmed cells. Only lines with a quote need the full regex."""
    plain = split(line, SEPARATOR)
    quoted = regexp_extract_all(
        concat(line, lit(SEPARATOR)),
        lit(rf"({_QUOTED_PATTERN}|[^{SEPARATOR}]*+){SEPARATOR}"),
    )
    if bare_empty_is_null:
        plain = transform(plain, _null_if_empty)
        quoted = transform(quoted, _null_if_empty)
    return when(line.contains('"'), transform(quoted, _unquote)).otherwise(plain)


def place(header: Column, name: Column) -> Column:
    """Return the zero-based index of the first occurrence of `name` in `header`, or -1."""
    return (array_position(header, name) - 1).cast("int")


def header_layout(header: Column) -> Column:
    """Return a header's distinct names in ascending order, as (`column_name`, `place`) structs."""
    return transform(
        sort_array(array_distinct(header)),
        lambda name: struct(
            name.alias("column_name"), place(header, name).alias("place")
        ),
    )


def null_if_missing_sql(cell: str) -> str:
    """Build SQL that replaces missing-value tokens in the expression `cell` with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return f"CASE WHEN {cell} NOT IN ({tokens}) THEN {cell} END"


def is_number(cell: Column) -> Column:
    """Check whether the cell is a decimal number. Decimal commas are not accepted."""
    return cell.rlike(rf"\A{_NUMBER_PATTERN}\z")


def all_numeric_or_null(columns: list[str]) -> Column:
    """Check whether every column is null or numeric, using one regex match per row."""
    return concat_ws("\n", *columns).rlike(rf"\A(?:{_NUMBER_PATTERN}(?:\n|\z))*+\z")


def is_integer(cell: Column) -> Column:
    """Check whether the cell is an integer short enough to fit a bigint."""
    return cell.rlike(rf"\A{_INTEGER_PATTERN}\z")


def is_boolean(cell: Column) -> Column:
    """Check whether the cell is ``true`` or ``false``, ignoring case."""
    return cell.rlike(r"\A(?i:true|false)\z")
