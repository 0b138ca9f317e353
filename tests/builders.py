"""Builders for small test input tables. All companies, meters and values are synthetic."""

import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtally.operators.catalog import filter_valid_files
from gridtally.runtime import create_local_df
from gridtally.schema import FACTOR_HEADERS, HOURS, READING_HEADERS
from gridtally.sources.tables import SCHEMAS

DEFAULT_SCOPE = {"agent": "DEMO", "period": "2021-05", "version": "TxF"}
DEFAULT_PUBLISHED_AT = datetime(2021, 6, 5, 8)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_reading(
    serial: str, meter_code: str | None, flow: str | None = "I", hours=1.0, **overrides
) -> dict:
    """Build a reading row. `hours` is one value for every hour, or a list padded with nulls."""
    values = hours if isinstance(hours, list) else [hours] * len(HOURS)
    row = {
        "serial": serial,
        "meter_code": meter_code,
        "flow": flow,
        "published_at": DEFAULT_PUBLISHED_AT,
    }
    return DEFAULT_SCOPE | row | dict(zip(HOURS, values)) | overrides


def make_factor(
    serial: str, meter_code: str | None, loss_factor: float | None, **overrides
) -> dict:
    row = {"serial": serial, "meter_code": meter_code, "loss_factor": loss_factor}
    attributes = {"voltage_level": "1", "importer": "DEMO", "exporter": "PEER"}
    return (
        DEFAULT_SCOPE
        | row
        | attributes
        | {"published_at": DEFAULT_PUBLISHED_AT}
        | overrides
    )


def make_path(file_name: str, agent: str = "DEMO", period: str = "2021-05") -> str:
    return f"{agent}/SIC/COMERCIA/{period}/{file_name}"


def make_listing_entry(
    file_name: str, published_at: datetime = DEFAULT_PUBLISHED_AT, size=1, **path_kwargs
) -> dict:
    return {
        "path": make_path(file_name, **path_kwargs),
        "size_bytes": size,
        "published_at": published_at,
    }


def make_raw_file(file_name: str, text: str, **path_kwargs) -> dict:
    content = text.encode("latin-1")
    return {
        "path": make_path(file_name, **path_kwargs),
        "published_at": DEFAULT_PUBLISHED_AT,
        "content": content,
    }


def make_request(request_id: int, choice: str | None, **overrides) -> dict:
    return (
        DEFAULT_SCOPE
        | {
            "request_id": request_id,
            "requested_at": DEFAULT_PUBLISHED_AT,
            "choice": choice,
        }
        | overrides
    )


def _family_to_raw_files(
    rows: Iterable[dict], family: str, headers: Mapping[str, str]
) -> list[dict]:
    lines_by_file: dict[tuple, list[str]] = {}
    for row in rows:
        file_key = (
            f"{family}{row['serial']}.{row['version']}",
            row["agent"],
            row["period"],
        )
        cells = [
            "" if row.get(column) is None else str(row[column]) for column in headers
        ]
        lines_by_file.setdefault(file_key, [";".join(headers.values())]).append(
            ";".join(cells)
        )
    return [
        make_raw_file(name, "\r\n".join(lines), agent=agent, period=period)
        for (name, agent, period), lines in lines_by_file.items()
    ]


def to_raw_files(readings: Iterable[dict], factors: Iterable[dict] = ()) -> list[dict]:
    """Serialize reading and loss factor rows into raw files in the published format."""
    reading_files = _family_to_raw_files(readings, "aenc", READING_HEADERS)
    return reading_files + _family_to_raw_files(factors, "tfroc", FACTOR_HEADERS)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_tree(root: Path, files: Iterable[dict]) -> str:
    """Write raw files to their paths under `root`."""
    for file in files:
        target = root / file["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(file["content"])
        mtime = file["published_at"].replace(tzinfo=timezone.utc).timestamp()
        os.utime(target, (mtime, mtime))
    return str(root)


def list_parquet_files(directory: str) -> set[Path]:
    """List Parquet files recursively. Each write uses new file names, so rewrites are visible."""
    files = set(Path(directory).rglob("*.parquet"))
    assert files, f"nothing is stored in {directory}"
    return files


class DataFrameFactory:
    """Builds DataFrames from rows using the input table schemas."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def rows(self, schema: str, rows: Iterable[tuple]) -> DataFrame:
        return create_local_df(self.spark, list(rows), StructType.fromDDL(schema))

    def table(self, name: str, rows: Iterable[dict]) -> DataFrame:
        return self.spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])

    def readings(self, rows: Iterable[dict]) -> DataFrame:
        return self.table("meter_readings", rows)

    def factors(self, rows: Iterable[dict]) -> DataFrame:
        return self.table("loss_factors", rows)

    def requests(self, rows: Iterable[dict]) -> DataFrame:
        return self.table("job_requests", rows)

    def files(self, rows: Iterable[dict]) -> DataFrame:
        return filter_valid_files(self.table("raw_files", rows))

    def sightings(self, rows: Iterable[dict]) -> DataFrame:
        return filter_valid_files(self.table("file_listing", rows))
