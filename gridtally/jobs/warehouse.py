"""Table definitions for the warehouse that the batch jobs maintain under one root directory."""

from urllib.parse import quote

from pyspark.sql import SparkSession

from gridtally import storage
from gridtally.schema import FILE_KEY, METER_CODE_KEY
from gridtally.sinks.keyed import KeyedTable
from gridtally.sinks.partitioned import SCOPE_PARTITION_COLUMNS, PartitionedTable
from gridtally.sources.tables import HOUR_COLUMNS_DDL

_SCOPE_SCHEMA = "agent string, period string, version string"
_SERIES_SCHEMA = f"{_SCOPE_SCHEMA}, meter_id string, flow string"
_REPORT_VALUES_SCHEMA = "energy_or double, energy_stn double, factor_status string"
_ATTRIBUTES_SCHEMA = (
    "loss_factor double, voltage_level string, importer string, exporter string"
)

# Tables that only record anomalies are partitioned by month rather than by scope.
_PERIOD_PARTITION_COLS = ("period",)


def _table_property(
    name: str, schema: str, partition_by: tuple[str, ...] = SCOPE_PARTITION_COLUMNS
) -> property:
    return property(
        lambda self: PartitionedTable(self.spark, self.path(name), schema, partition_by)
    )


class Warehouse:
    """Names, schemas and partitioning of the warehouse tables, all stored as plain Parquet."""

    # Named after the input tables so the warehouse can be used as a query's data directory.
    readings = _table_property(
        "meter_readings.parquet",
        f"{_SCOPE_SCHEMA}, serial string, row_in_file bigint, reading_date date, meter_code string, "
        f"flow string, {HOUR_COLUMNS_DDL}, published_at timestamp_ntz",
    )
    factors = _table_property(
        "loss_factors.parquet",
        f"{_SCOPE_SCHEMA}, serial string, row_in_file bigint, meter_code string, {_ATTRIBUTES_SCHEMA}, "
        "published_at timestamp_ntz",
    )
    daily = _table_property(
        "daily_consumption",
        f"{_SERIES_SCHEMA}, reading_date date, {_REPORT_VALUES_SCHEMA}",
    )
    monthly = _table_property(
        "monthly_consumption", f"{_SERIES_SCHEMA}, {_REPORT_VALUES_SCHEMA}"
    )
    current_daily = _table_property(
        "current_daily_consumption",
        "agent string, period string, meter_id string, flow string, reading_date date, "
        "version string, energy_or double, factor_status string, "
        "version_published_at timestamp_ntz",
        ("period", "agent"),
    )
    factor_history = _table_property(
        "factor_history",
        "agent string, version string, meter_code string, from_period string, from_serial string, "
        f"until_period string, until_serial string, {_ATTRIBUTES_SCHEMA}, snapshots bigint",
        ("version", "agent"),
    )
    meter_sketches = _table_property(
        "meter_sketches",
        "version string, period string, reading_date date, reading_rows bigint, sketch binary",
        ("period", "version"),
    )
    catalog_summary = _table_property(
        "catalog_summary",
        f"{_SCOPE_SCHEMA}, family string, first_serial string, last_serial string, serial_range string, "
        "files bigint",
        _PERIOD_PARTITION_COLS,
    )
    family_columns = _table_property(
        "family_columns",
        f"{_SCOPE_SCHEMA}, family string, column_name string",
        _PERIOD_PARTITION_COLS,
    )

    rejected_records = _table_property(
        "quarantine/rejected_records",
        "path string, row_in_file bigint, family string, reason string, record_text string, "
        f"{_SCOPE_SCHEMA}, serial string",
        ("family", *_PERIOD_PARTITION_COLS),
    )
    overlong_records = _table_property(
        "quarantine/overlong_records",
        "path string, row_in_file bigint, family string, reason string, record_text string, "
        f"{_SCOPE_SCHEMA}",
        ("family", *_PERIOD_PARTITION_COLS),
    )
    unusable_rows = _table_property(
        "quarantine/unusable_rows",
        f"{_SCOPE_SCHEMA}, reason string, record string, copies bigint",
        _PERIOD_PARTITION_COLS,
    )
    unstored_families = _table_property(
        "quarantine/unstored_families",
        f"{_SCOPE_SCHEMA}, family string, reason string",
        _PERIOD_PARTITION_COLS,
    )
    report_disagreements = _table_property(
        "report_disagreements",
        f"{_SCOPE_SCHEMA}, files_stn double, monthly_stn double, daily_stn double, monthly_or double, "
        "daily_or double",
        _PERIOD_PARTITION_COLS,
    )
    scopes_without_factors = _table_property(
        "scopes_without_factors", _SCOPE_SCHEMA, _PERIOD_PARTITION_COLS
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the current run's scratch directory."""
        return cls(spark, storage.new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the directory of the named table."""
        return f"{self.root}/{name}"

    def family_path(self, family: str, typed: bool = False) -> str:
        """Return the directory of a family's consolidated table, with string or typed columns."""
        parent = "typed_families" if typed else "families"
        # Escape underscores: Spark treats directories that start with one as hidden.
        return self.path(f"{parent}/{quote(family, safe='').replace('_', '%5F')}")

    @property
    def factor_state(self) -> KeyedTable:
        """The latest row for each meter code, with the outcome of its last upsert."""
        schema = f"{_SCOPE_SCHEMA}, meter_code string, serial string, {_ATTRIBUTES_SCHEMA}, outcome string"
        return KeyedTable(self.spark, self.path("factor_state"), schema, METER_CODE_KEY)

    @property
    def finished_periods(self) -> KeyedTable:
        """The fully backfilled periods, with the attempt that completed each one."""
        schema = "period string, attempt int"
        return KeyedTable(self.spark, self.path("finished_periods"), schema, ["period"])

    @property
    def loaded_files(self) -> KeyedTable:
        """The ledger of loaded files. Loads are numbered by the upserts to this table."""
        schema = (
            f"{_SCOPE_SCHEMA}, family string, serial string, published_at timestamp_ntz"
        )
        return KeyedTable(self.spark, self.path("loaded_files"), schema, FILE_KEY)

    @property
    def reported_loads(self) -> KeyedTable:
        """The number of loads reflected in each period's stored reports."""
        schema = "period string, loads bigint"
        return KeyedTable(self.spark, self.path("reported_loads"), schema, ["period"])

    @property
    def column_types(self) -> KeyedTable:
        """The data type of each column in a family's typed table; null until a value is seen."""
        schema = "family string, stored_as string, stored_type string"
        return KeyedTable(
            self.spark, self.path("column_types"), schema, ["family", "stored_as"]
        )

    @property
    def delivery_log(self) -> KeyedTable:
        """The latest status of each file request, with the file paths in the export directory."""
        schema = "request_id bigint, status string, files array<string>, error string"
        return KeyedTable(self.spark, self.path("delivery_log"), schema, ["request_id"])

    @property
    def column_names(self) -> KeyedTable:
        """The mapping from header names to the columns of a family's consolidated table."""
        schema = "family string, column_name string, stored_as string, position int"
        return KeyedTable(
            self.spark, self.path("column_names"), schema, ["family", "column_name"]
        )

    @property
    def request_log(self) -> KeyedTable:
        """The latest status of each job request."""
        schema = (
            "request_id bigint, status string, output_name string, output_rows bigint"
        )
        return KeyedTable(self.spark, self.path("request_log"), schema, ["request_id"])
