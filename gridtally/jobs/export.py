"""Export reports and consolidations as named CSV files, one per scope, in a folder per company."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    substring_index,
    when,
)

from gridtally import storage
from gridtally.functions.dates import month_start
from gridtally.functions.names import output_name, quoted
from gridtally.operators import consumption
from gridtally.schema import (
    DAILY_REPORT_PREFIX,
    MONTHLY_REPORT_PREFIX,
    REPORT_HEADERS,
    SCOPE_KEY,
)
from gridtally.sinks import sorted_files
from gridtally.sinks.sorted_files import escape_path_segment, text_cell

REPORT_ORDER = ["meter_id", "flow", "reading_date"]
_REPORT_TYPES = {
    "meter_id": "string",
    "flow": "string",
    "reading_date": "date",
    "energy_or": "double",
    "energy_stn": "double",
}


def _output_path(prefix: Column, *subfolders: Column) -> Column:
    """Build the path of a scope's output file within the company's folder.

    Periods that are not valid months get subfolders, since their file names could collide.
    """
    scope_dirs = [
        when(month_start().isNull(), escape_path_segment(name))
        for name in ("period", "version")
    ]
    file_name = escape_path_segment(concat(output_name(prefix), lit(".csv")))
    return concat_ws(
        "/", escape_path_segment("agent"), *scope_dirs, *subfolders, file_name
    )


def family_file_path(family: Column) -> Column:
    """Build the path of a scope's consolidated file.

    A family named after a report prefix goes in a subfolder to avoid a name collision.
    """
    is_report_name = family.isin(MONTHLY_REPORT_PREFIX, DAILY_REPORT_PREFIX)
    return _output_path(family, when(is_report_name, "families"))


def file_stem() -> Column:
    """Extract the base name from the `file` column, without folder or extension."""
    return expr("substring_index(left(file, length(file) - length('.csv')), '/', -1)")


def _format_line(df: DataFrame, columns: list[str]) -> Column:
    dtypes = dict(df.dtypes)
    cells = [
        (
            text_cell(col(quoted(column)))
            if dtypes[column] == "string"
            else col(quoted(column))
        )
        for column in columns
    ]
    return sorted_files.format_line(cells).alias("line")


def _build_header_lines(
    scopes: DataFrame, file_path: Column, header_names: list[str]
) -> DataFrame:
    line = sorted_files.format_line(text_cell(lit(name)) for name in header_names)
    return scopes.select(file_path.alias("file"), line.alias("line"))


@dataclass(frozen=True)
class _ReportLayout:
    prefix: str
    columns: list[str]

    def file(self) -> Column:
        return _output_path(lit(self.prefix))

    def lines(self, df: DataFrame, scopes: DataFrame) -> DataFrame:
        """Build a header per scope and a data line per row, reusing any existing `file` column."""
        file_path = col("file") if "file" in df.columns else self.file().alias("file")
        sort_columns = [column for column in REPORT_ORDER if column in self.columns]
        headers = _build_header_lines(
            scopes, self.file(), [REPORT_HEADERS[name] for name in self.columns]
        )
        data_lines = df.select(file_path, *sort_columns, _format_line(df, self.columns))
        return data_lines.unionByName(headers, allowMissingColumns=True)

    def cell(self, column: str) -> Column:
        if column not in self.columns:
            return lit(None)
        matches_prefix = substring_index("file", "/", -1).startswith(self.prefix)
        return when(matches_prefix, get("cells", self.columns.index(column)))


_MONTHLY_LAYOUT = _ReportLayout(
    MONTHLY_REPORT_PREFIX, ["meter_id", "flow", "energy_or", "energy_stn"]
)
_DAILY_LAYOUT = _ReportLayout(
    DAILY_REPORT_PREFIX, ["meter_id", "flow", "reading_date", "energy_or"]
)


def report_file_paths() -> Column:
    """Return the paths of a scope's monthly and daily report files."""
    return array(_MONTHLY_LAYOUT.file(), _DAILY_LAYOUT.file())


def build_report_lines(
    daily: DataFrame, monthly: DataFrame, scopes: DataFrame
) -> DataFrame:
    """Build the lines of both report files for distinct `scopes`, to sort by `REPORT_ORDER`."""
    return _DAILY_LAYOUT.lines(daily, scopes).unionByName(
        _MONTHLY_LAYOUT.lines(monthly, scopes), allowMissingColumns=True
    )


def parse_report_values(is_data: Column) -> list[Column]:
    """Parse the `cells` of a report `file` into typed columns, null unless `is_data` is true."""
    raw_values = {
        name: coalesce(_MONTHLY_LAYOUT.cell(name), _DAILY_LAYOUT.cell(name))
        for name in _REPORT_TYPES
    }
    return [
        when(is_data, raw_values[name]).cast(_REPORT_TYPES[name]).alias(name)
        for name in raw_values
    ]


def write_reports(daily: DataFrame, monthly: DataFrame, output_dir: str) -> int:
    """Write both report files per scope, overwriting existing ones, and return the file count."""
    lines = build_report_lines(daily, monthly, monthly.select(*SCOPE_KEY).distinct())
    return sorted_files.count_written_files(
        sorted_files.write_sorted_files(lines, REPORT_ORDER, output_dir)
    )


def export_reports(
    readings: DataFrame, factors: DataFrame, output_dir: str
) -> DataFrame:
    """Compute and write both reports from loaded rows. Returns the file sections and scopes."""
    calendar = storage.materialize(
        consumption.build_report_calendar(readings, factors), "calendar"
    )
    scopes = calendar.select(*SCOPE_KEY).distinct()
    # Compute the file path once per series, before it is exploded into daily rows.
    daily = consumption.calendar_to_daily_report(
        calendar.withColumn("file", _DAILY_LAYOUT.file()), "file"
    )
    lines = build_report_lines(
        daily, consumption.calendar_to_monthly_report(calendar), scopes
    )
    sections = sorted_files.write_sorted_files(lines, REPORT_ORDER, output_dir)
    sorted_files.count_written_files(sections)
    return sections.join(
        scopes.withColumn("file", explode(report_file_paths())), "file"
    )


def read_reports(sections: DataFrame, output_dir: str) -> DataFrame:
    """Read back all data lines written by `export_reports`, as a downstream consumer would."""
    return (
        sorted_files.read_sorted_files(sections, output_dir)
        .filter("row_no > 0")
        .select(
            *SCOPE_KEY,
            file_stem().alias("report_name"),
            (col("row_no") - 1).alias("row_no"),
            *parse_report_values(lit(True)),
        )
    )


def write_family(df: DataFrame, family: str, output_dir: str) -> int:
    """Write a consolidated table as one file per scope, in source order. Returns the file count."""
    columns = [column for column in df.columns if column not in SCOPE_KEY]
    file_path = family_file_path(lit(family))
    sort_columns = ["source_file", "row_in_file"]
    lines = df.select(
        file_path.alias("file"), *sort_columns, _format_line(df, columns)
    ).unionByName(
        _build_header_lines(df.select(*SCOPE_KEY).distinct(), file_path, columns),
        allowMissingColumns=True,
    )
    return sorted_files.count_written_files(
        sorted_files.write_sorted_files(lines, sort_columns, output_dir)
    )
