"""Date expressions. Publications encode dates only in their folder and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    dayofmonth,
    expr,
    last_day,
    length,
    lit,
    reverse,
    split,
    substring,
    when,
)

from gridtally.functions.names import period_year

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _parse_iso_date(text: Column) -> Column:
    # The cast alone would also accept padding, one-digit parts and trailing text.
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day_first(text: Column) -> Column:
    """Parse a ``DD-MM-YYYY`` date, or return null if invalid. Day and month are never swapped."""
    return _parse_iso_date(array_join(reverse(split(text, "-")), "-"))


def serial_month(serial: Column | str = "serial") -> Column:
    """Extract the month part of the serial (its first two characters)."""
    return substring(serial, 1, 2)


def serial_day(serial: Column | str = "serial") -> Column:
    """Extract the day part of the serial (its last two characters)."""
    return substring(serial, -2, 2)


def reading_date(
    period: Column | str = "period", serial: Column | str = "serial"
) -> Column:
    """Build a file's reading date from the folder's year and the serial's month and day.

    Returns null unless these form a valid date. The date may fall outside the folder's month.
    """
    return _parse_iso_date(
        concat_ws("-", period_year(period), serial_month(serial), serial_day(serial))
    )


def month_start(period: Column | str = "period") -> Column:
    """Return the first day of a ``YYYY-MM`` period, or null if it is not a valid month."""
    return _parse_iso_date(concat(period, lit("-01")))


def daily_file_date() -> Column:
    """Return a file's date if its serial is exactly ``MMDD`` in the folder's month, else null."""
    is_daily_file = (length("serial") == 4) & (
        serial_month() == substring("period", 6, 2)
    )
    return when(is_daily_file, _parse_iso_date(concat_ws("-", "period", serial_day())))


def days_in_month(date: Column | str) -> Column:
    """Return the number of days in the date's calendar month."""
    return dayofmonth(last_day(date))


def aggregate_by_day(agg_func: str, value_expr: str) -> Column:
    """Aggregate the SQL `value_expr` per `day` of the month into a 31-element array.

    Days without rows are null. Producing one row instead of 31 shrinks all downstream shuffles.
    """
    day_exprs = (
        f"{agg_func}(IF(day = {day}, {value_expr}, NULL))" for day in range(1, 32)
    )
    return expr(f"array({', '.join(day_exprs)})")


def day_type(date: Column | str = "reading_date") -> Column:
    """Classify a date as ``weekday``, ``saturday`` or ``sunday``. Holidays are ignored."""
    weekday = F.weekday(date)
    return (
        when(weekday == 5, "saturday").when(weekday == 6, "sunday").otherwise("weekday")
    )
