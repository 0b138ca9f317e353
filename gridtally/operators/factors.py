"""Loss-factor snapshots: latest state, change detection and conflicts.

The operator publishes a daily snapshot of the metering points. If a snapshot lists a meter code
more than once, the row with the greatest attributes is kept, so results do not depend on row order.
The latest row is selected with a max over a struct rather than a window, which allows partial
aggregation before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    dense_rank,
    element_at,
    expr,
    lag,
    lead,
    lpad,
    row_number,
    struct,
    when,
)

from gridtally.functions import dates
from gridtally.functions.energy import meter_id
from gridtally.operators.repeats import find_duplicate_key_rows, estimate_task_count
from gridtally.schema import FACTOR_ATTRIBUTES, SCOPE_KEY, METER_CODE_KEY


def _attributes_struct() -> Column:
    """Pack the factor attributes into a struct for null-safe, field-by-field comparison."""
    return struct(*FACTOR_ATTRIBUTES)


def clean_factors(factors: DataFrame) -> DataFrame:
    """Add `meter_id` and replace NaN loss factors with null."""
    return factors.withColumns(
        {"loss_factor": expr("nanvl(loss_factor, NULL)"), "meter_id": meter_id()}
    )


def get_usable_factors(factors: DataFrame) -> DataFrame:
    """Return the cleaned factor rows with a non-null `meter_code`."""
    return clean_factors(factors).filter("meter_code IS NOT NULL")


def latest_factors(
    factors: DataFrame, attributes: list[str] = FACTOR_ATTRIBUTES
) -> DataFrame:
    """Return the latest row, with its `serial`, for each scope and exact meter code.

    The whole row is selected: a later null overwrites an earlier value, and a code missing from
    later snapshots keeps its last row. Pass a prefix of `FACTOR_ATTRIBUTES` as `attributes` to
    read fewer columns.
    """
    return (
        get_usable_factors(factors)
        .groupBy(*METER_CODE_KEY)
        .agg(F.max(struct("serial", *attributes)).alias("latest"))
        .select(*METER_CODE_KEY, "latest.*")
    )


def prune_superseded_factors(factors: DataFrame) -> DataFrame:
    """Reduce the factors to a few (`serial`, `loss_factor`) rows per meter code.

    The result of `compute_meter_factors` is unchanged. Among serials that differ only in their day
    suffix, the latest is kept; serials without a day suffix are all kept. Days are compared as
    numbers, so a task holds one row per code and does not need to sort its whole input.
    """
    suffix = dates.serial_day()
    has_day = suffix.isin([f"{day:02d}" for day in range(1, 32)])
    prefix = when(has_day, expr("left(serial, length(serial) - 2)")).otherwise(
        col("serial")
    )
    last_day = F.max("day")
    last_suffix = when(col("has_day"), lpad(last_day, 2, "0")).otherwise("")
    # A serial without a day suffix forms its own group, so any placeholder day works.
    day = when(has_day, suffix.cast("int")).otherwise(1)
    return (
        get_usable_factors(factors)
        .withColumns({"start": prefix, "has_day": has_day, "day": day})
        .groupBy(*METER_CODE_KEY, "start", "has_day")
        .agg(
            concat("start", last_suffix).alias("serial"),
            element_at(dates.aggregate_by_day("max", "loss_factor"), last_day).alias(
                "loss_factor"
            ),
        )
        .drop("start", "has_day")
    )


def sum_variant_factors(latest_factors: DataFrame) -> DataFrame:
    """Sum the latest factors of each meter's code variants into `factor`, null if any is null.

    `spellings` is the number of variants. Other attributes in `latest_factors` are passed through
    for meters with a single variant.
    """
    variant_count = count("*")
    extra_attributes = [
        name for name in FACTOR_ATTRIBUTES[1:] if name in latest_factors.columns
    ]
    return latest_factors.groupBy(*SCOPE_KEY, meter_id().alias("meter_id")).agg(
        when(count("loss_factor") == variant_count, F.sum("loss_factor")).alias(
            "factor"
        ),
        variant_count.alias("spellings"),
        *(
            when(variant_count == 1, F.max(name)).alias(name)
            for name in extra_attributes
        ),
    )


def compute_meter_factors(factors: DataFrame) -> DataFrame:
    """Compute each meter's `factor` for the reports and its code variant count (`spellings`)."""
    return sum_variant_factors(latest_factors(factors, ["loss_factor"]))


def _deduplicate_snapshots(factors: DataFrame) -> DataFrame:
    return (
        get_usable_factors(factors)
        .groupBy(*METER_CODE_KEY, "serial")
        .agg(F.max(_attributes_struct()).alias("attributes"))
    )


def detect_factor_changes(factors: DataFrame) -> DataFrame:
    """Detect each snapshot's inserts and updates relative to the prior state of its scope."""
    lagged_attributes = lag("attributes").over(
        Window.partitionBy(*METER_CODE_KEY).orderBy("serial")
    )
    previous = col("previous")
    return (
        _deduplicate_snapshots(factors)
        .withColumn("previous", lagged_attributes)
        .filter(~previous.eqNullSafe(col("attributes")))
        .select(
            *METER_CODE_KEY,
            "serial",
            when(previous.isNull(), "insert").otherwise("update").alias("change_kind"),
            "attributes.*",
            previous["loss_factor"].alias("previous_factor"),
        )
    )


def factor_history(factors: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each meter code's attributes, across months.

    Each row is an interval of unchanged attributes. The latest interval is open-ended.
    """
    history_key = ["agent", "version", "meter_code"]
    code_window = Window.partitionBy(*history_key)
    ordered_window = code_window.orderBy("period", "serial")
    interval_starts = (
        _deduplicate_snapshots(factors)
        .withColumns(
            {
                "previous": lag("attributes").over(ordered_window),
                "snapshot_no": row_number().over(ordered_window),
                "all_snapshots": count("*").over(code_window),
            }
        )
        .filter("NOT previous <=> attributes")
    )
    next_start = coalesce(
        lead("snapshot_no").over(ordered_window), col("all_snapshots") + 1
    )
    return interval_starts.select(
        *history_key,
        col("period").alias("from_period"),
        col("serial").alias("from_serial"),
        lead("period").over(ordered_window).alias("until_period"),
        lead("serial").over(ordered_window).alias("until_serial"),
        "attributes.*",
        (next_start - col("snapshot_no")).alias("snapshots"),
    )


def deduplicate_factor_rows(factors: DataFrame) -> DataFrame:
    """Deduplicate rows across each scope's snapshots, including rows with a null `meter_code`."""
    return (
        clean_factors(factors)
        .groupBy(*METER_CODE_KEY, *FACTOR_ATTRIBUTES)
        .agg(
            count("*").alias("occurrences"),
            F.min("serial").alias("first_serial"),
            F.max("serial").alias("last_serial"),
        )
    )


def factor_conflicts(factors: DataFrame) -> DataFrame:
    """Find meters listed more than once in a snapshot, and summarize how their rows differ."""
    snapshot_meter_key = [*SCOPE_KEY, "serial", "meter_id"]
    factor_rows = get_usable_factors(factors).select(
        *snapshot_meter_key, "meter_code", *FACTOR_ATTRIBUTES
    )
    meter_window = Window.partitionBy(*snapshot_meter_key)
    # The max dense rank is the distinct count. Two distinct aggregates would expand and shuffle rows.
    rank_columns = {
        "spelling": dense_rank().over(meter_window.orderBy("meter_code")),
        "variant": dense_rank().over(meter_window.orderBy(*FACTOR_ATTRIBUTES)),
    }
    return (
        find_duplicate_key_rows(
            factor_rows, snapshot_meter_key, estimate_task_count(factors)
        )
        .withColumns(rank_columns)
        .groupBy(*snapshot_meter_key)
        .agg(
            F.sum("copies").alias("row_count"),
            F.max("spelling").cast("bigint").alias("spellings"),
            F.max("variant").cast("bigint").alias("variants"),
            F.min("loss_factor").alias("least_factor"),
            F.max("loss_factor").alias("greatest_factor"),
        )
    )


def get_latest_serials(factors: DataFrame) -> DataFrame:
    """Return the `serial` of each scope's latest snapshot."""
    snapshots = get_usable_factors(factors).select(*SCOPE_KEY, "serial").distinct()
    return snapshots.groupBy(*SCOPE_KEY).agg(F.max("serial").alias("serial"))


def classify_upserts(state: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `incoming` rows (one per meter code) to upsert into `state`, with their `outcome`.

    The outcome is ``inserted``, ``updated`` or ``unchanged``. Rows with a lower serial than the
    stored one are dropped, so a late-arriving snapshot never overwrites a newer one.
    """
    existing = state.select(
        *METER_CODE_KEY,
        col("serial").alias("known_serial"),
        _attributes_struct().alias("known"),
    )
    outcome = (
        when(col("known").isNull(), "inserted")
        .when(col("known") == _attributes_struct(), "unchanged")
        .otherwise("updated")
    )
    return (
        incoming.join(existing, METER_CODE_KEY, "left")
        .filter("known_serial IS NULL OR serial >= known_serial")
        .select(*METER_CODE_KEY, "serial", *FACTOR_ATTRIBUTES, outcome.alias("outcome"))
    )
