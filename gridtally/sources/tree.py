"""List and read the publication directory tree on shared storage.

These functions return the same columns as the `file_listing` and `raw_files` tables, so every job
accepts either source. Executors list the directories level by level, which scales beyond what a
single machine could list and includes files that Spark's file sources skip: empty files and names
that start with an underscore.
"""

import io
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    greatest,
    lit,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from gridtally import storage
from gridtally.schema import PUBLICATION_SUBPATH
from gridtally.selection import SELECT_ALL, Selection

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_BYTES = 32 << 20

_ENTRY_SCHEMA = (
    "path string, is_file boolean, size_bytes bigint, modified_micros bigint"
)
_BYTES_PER_TASK = 128 << 20


def _list_folders(
    folders_df: DataFrame,
    file_system: arrow_fs.FileSystem,
    root: str,
    spread: bool = True,
) -> DataFrame:
    """List the entries of each directory in the `path` column. Missing directories yield no rows."""
    arrow_schema = pa.schema(
        {
            "path": pa.string(),
            "is_file": pa.bool_(),
            "size_bytes": pa.int64(),
            "modified_micros": pa.int64(),
        }
    )

    def list_batches(batches):
        for batch in batches:
            for folder in batch["path"].to_pylist():
                selector = arrow_fs.FileSelector(
                    f"{root}/{folder}", allow_not_found=True
                )
                entries = [
                    {
                        "path": f"{folder}/{file_info.base_name}".removeprefix("/"),
                        "is_file": file_info.is_file,
                        "size_bytes": file_info.size,
                        "modified_micros": (file_info.mtime_ns or 0) // 1000,
                    }
                    for file_info in file_system.get_file_info(selector)
                ]
                yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    if spread:
        folders_df = folders_df.repartition(
            folders_df.sparkSession.sparkContext.defaultParallelism, "path"
        )
    return folders_df.mapInArrow(list_batches, _ENTRY_SCHEMA)


def _filter_subfolders(entries_df: DataFrame, names: Sequence[str] | None) -> DataFrame:
    folders_df = entries_df.filter(~col("is_file")).select("path")
    if names is None:
        return folders_df
    return folders_df.filter(substring_index("path", "/", -1).isin(list(names)))


def list_tree(
    spark: SparkSession, root: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """List the files for the selected companies and months without opening them.

    `path` is relative to `root`, and `published_at` is the modification time in UTC.
    """
    if not storage.exists(spark, root):
        raise FileNotFoundError(f"No publication tree at {root}")
    fs_and_root = storage.resolve_arrow_filesystem(spark, root)
    root_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    agents_df = _filter_subfolders(
        _list_folders(root_df, *fs_and_root, spread=False), selection.agents
    )
    period_parents_df = agents_df.select(
        concat("path", lit(f"/{PUBLICATION_SUBPATH}")).alias("path")
    )
    periods_df = _filter_subfolders(
        _list_folders(period_parents_df, *fs_and_root), selection.periods
    )
    published_at_sql = "timestampadd(MICROSECOND, modified_micros, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    files_df = _list_folders(periods_df, *fs_and_root).filter("is_file")
    # Materialize so every step of a job sees the same snapshot while new files are being published.
    return storage.materialize(
        files_df.selectExpr(
            "path", "size_bytes", f"{published_at_sql} AS published_at"
        ),
        "listing",
    )


def _read_lines(file: pa.NativeFile, start: int, stop: int | None) -> bytes:
    """Read the complete lines that start within a byte range."""
    stream = io.BufferedReader(file)
    if start:
        stream.seek(start - 1)
        stream.readline()
    lines = stream.read(-1 if stop is None else max(stop - stream.tell(), 0))
    return lines + stream.readline() if lines and not lines.endswith(b"\n") else lines


def _read_header(file: pa.NativeFile) -> bytes:
    return next(
        line for line in io.BufferedReader(file) if line not in (b"\n", b"\r\n")
    )


def _repartition_by_size(parts_df: DataFrame, total_bytes: int) -> DataFrame:
    num_partitions = max(
        parts_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    return parts_df.repartition(num_partitions, "path", "start")


def _split_into_byte_ranges(
    files_df: DataFrame, root: str, part_bytes: int, total_bytes: int
) -> DataFrame:
    """Split files into byte ranges and count the non-empty lines preceding each range."""
    file_system, base_path = storage.resolve_arrow_filesystem(
        files_df.sparkSession, root
    )

    @arrow_udf("bigint")
    def count_lines(paths: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        counts = []
        for path, start, stop in zip(
            paths.to_pylist(), starts.to_pylist(), stops.to_pylist()
        ):
            with file_system.open_input_file(f"{base_path}/{path}") as file:
                lines = (
                    _read_lines(file, start, stop).replace(b"\r\n", b"\n").split(b"\n")
                )
            counts.append(len(lines) - lines.count(b""))
        return pa.array(counts, pa.int64())

    stop = col("start") + part_bytes
    ranges_df = files_df.selectExpr(
        "*", f"explode(sequence(0L, size_bytes - 1, {part_bytes})) AS start"
    )
    ranges_df = ranges_df.withColumn("stop", when(stop < col("size_bytes"), stop))
    cumulative_lines = F.sum("lines").over(Window.partitionBy("path").orderBy("start"))
    return storage.materialize(
        _repartition_by_size(ranges_df, total_bytes)
        .withColumn("lines", count_lines("path", "start", "stop"))
        .withColumn("lines_before", cumulative_lines - col("lines"))
        .filter("lines > 0 OR start = 0")
        .drop("lines"),
        "file-parts",
    )


def with_content(
    listing_df: DataFrame, root: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Add a `content` column with the bytes of each listed file. Supports streaming DataFrames.

    The column is evaluated lazily, so it is not read for files filtered out by name or when only
    names are selected. In batch mode, a file larger than `part_bytes` is read in parallel as
    several rows, each with the header, a chunk of complete lines and a `rows_before` offset.
    """
    file_system, base_path = storage.resolve_arrow_filesystem(
        listing_df.sparkSession, root
    )

    @arrow_udf("binary")
    def read_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Yield one part per batch so a task holds at most one part in memory.
        for batch in batches:
            for part in batch.to_pylist():
                path, header = f"{base_path}/{part['path']}", b""
                if part["lines_before"]:
                    with file_system.open_input_file(path) as file:
                        header = _read_header(file)
                with file_system.open_input_file(path) as file:
                    lines = _read_lines(file, part["start"], part["stop"])
                yield pa.array([header + lines], pa.binary())

    parts_df = listing_df.selectExpr(
        "*", "0L AS start", "bigint(NULL) AS stop", "0L AS lines_before"
    )
    total_bytes = 0
    is_large = col("size_bytes") > part_bytes
    if not listing_df.isStreaming:
        size_aggs = F.sum("size_bytes"), F.sum(when(is_large, col("size_bytes")))
        total_bytes, large_bytes = listing_df.agg(*map(zeroifnull, size_aggs)).first()
        if large_bytes:
            ranges_df = _split_into_byte_ranges(
                listing_df.filter(is_large), root, part_bytes, large_bytes
            )
            parts_df = parts_df.filter(~is_large).unionByName(ranges_df)
    range_columns = ["start", "stop", "lines_before"]
    return (
        _repartition_by_size(parts_df, total_bytes)
        .withColumn("rows_before", greatest(col("lines_before") - 1, lit(0)))
        .withColumn("content", read_parts(struct("path", *range_columns)))
        .drop(*range_columns)
    )
