"""Column expressions for meters and their 24 hourly energy columns.

Expressions over all hours are built as SQL strings. This takes one JVM call per column instead of
one per operator, so plans with hundreds of terms stay fast to build.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, try_divide, when

from gridtally.schema import EMBEDDED_FLOW, ENERGY_TOLERANCE, HOURS, HOURS_PER_DAY


def meter_id(meter_code: Column | str = "meter_code") -> Column:
    """Return the join key between readings and factors: the lowercased, untrimmed meter code."""
    return lower(meter_code)


def is_not_embedded() -> Column:
    """Check whether the row's flow differs from `EMBEDDED_FLOW`. True for a null flow."""
    return ~col("flow").eqNullSafe(EMBEDDED_FLOW)


def _render_hour_exprs(template: str) -> list[str]:
    return [
        template.format(hour=hour, bit=1 << index) for index, hour in enumerate(HOURS)
    ]


def build_hour_columns(template: str, prefix: str = "") -> list[Column]:
    """Build one column per hour, named after it. `template` is SQL with ``{hour}`` placeholders."""
    return [
        F.expr(f"{expr} AS {prefix}{hour}")
        for expr, hour in zip(_render_hour_exprs(template), HOURS)
    ]


def hour_array(template: str = "{hour}") -> Column:
    """Build an array of the 24 hour columns, optionally applying a SQL `template` to each."""
    return F.expr(f"array({', '.join(_render_hour_exprs(template))})")


def sum_hours() -> Column:
    """Sum the hour columns into the daily energy, treating nulls as zero."""
    return F.expr(" + ".join(_render_hour_exprs("coalesce({hour}, 0D)")))


def count_hours(condition: str = "{hour} IS NOT NULL") -> Column:
    """Count the hours that meet a SQL `condition`."""
    return F.expr(" + ".join(_render_hour_exprs(f"IF({condition}, 1, 0)")))


def hour_bitmask(condition: str) -> Column:
    """Build a bitmask of the hours that meet a SQL `condition`. Hour 1 is the lowest bit."""
    return F.expr(" + ".join(_render_hour_exprs(f"IF({condition}, {{bit}}, 0)")))


def unpivot_hours(**templates: str) -> Column:
    """Unpivot each row into 24 rows, with `hour_no` and one column per named SQL template."""
    rows = zip(
        range(1, HOURS_PER_DAY + 1), *map(_render_hour_exprs, templates.values())
    )
    values = ", ".join(str(value) for row in rows for value in row)
    return F.expr(
        f"stack({HOURS_PER_DAY}, {values}) AS (hour_no, {', '.join(templates)})"
    )


def round_energy_sql(energy: str) -> str:
    """Build SQL that rounds an energy value to three decimals, half away from zero."""
    return f"round({energy}, 3)"


def divide_by_factor(energy: Column | str, factor: Column | str) -> Column:
    """Remove transport losses from published energy. Returns null for a zero or null factor."""
    return try_divide(energy, factor)


def energies_differ(left: Column, right: Column) -> Column:
    """Check whether two energy values differ by more than the tolerance, or only one is null."""
    return coalesce(
        F.abs(left - right) > ENERGY_TOLERANCE, left.isNull() != right.isNull()
    )


def energy_ratio(energy: Column, base: Column) -> Column:
    """Divide `energy` by `base`. Returns null where `base` is within the tolerance of zero."""
    return when(F.abs(base) > ENERGY_TOLERANCE, try_divide(energy, base))
