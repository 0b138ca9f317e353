"""Write sorted, delimited files with explicit file names, for delivery to end users.

Spark's writers generate their own file names and cannot share a file between tasks. This module
range-partitions the lines, then sorts and encodes them in parallel, so many tasks can work on one
very large file. A file within a single partition is written once and renamed; a file that spans
partitions is concatenated from its part files.

Files are UTF-8 and semicolon-delimited, with standard CSV quoting. A null is written as an empty
cell and an empty string as a pair of quotes.
"""

import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    lit,
    regexp_replace,
    replace,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gridtally import storage
from gridtally.functions import cells
from gridtally.runtime import JOB_SETTINGS, default_settings

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COPY_BUFFER_BYTES = 8 << 20
_BYTES_PER_TASK = 128 << 20
_STAGED_SCHEMA = (
    "file string, part long, piece string, start long, size long, lines long"
)
_SECTION_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "size": pa.int64(),
        "first_line": pa.int64(),
        "error": pa.string(),
    }
)


def escape_path_segment(text: Column | str) -> Column:
    """Escape a string for use as a single file or directory name, changing it only if necessary."""
    escaped = regexp_replace(text, "%(?=(25)*+(2F|00))", "%25")
    for character, escape in {"/": "%2F", "\0": "%00"}.items():
        escaped = replace(escaped, lit(character), lit(escape))
    return regexp_replace(escaped, r"\A(?=~*+\.{0,2}\z)", "~")


def text_cell(text: Column) -> Column:
    """Format a string as a CSV cell, quoting it if necessary."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(rf'\A\z|["\r\n{cells.SEPARATOR}]'), quoted).otherwise(text)


def format_line(values: Iterable[Column]) -> Column:
    """Join numbers, dates and `text_cell` values into a delimited line."""
    string_values = (coalesce(value.cast("string"), lit("")) for value in values)
    return concat_ws(cells.SEPARATOR, *string_values)


def format_text_array(values: Column) -> Column:
    """Format an array of strings as a delimited line."""
    return array_join(transform(values, text_cell), cells.SEPARATOR, "")


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        run_ends = runs.run_ends.to_pylist()
        for file, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield file, batch[start:end]


def _write_staged_parts(
    file_system: FileSystem, staging: str, batches
) -> Iterator[pa.RecordBatch]:
    """Stage a partition's lines as one part file per output file. Unique names make retries safe."""
    for file, file_batches in groupby(
        _split_batches_by_file(batches), lambda item: item[0]
    ):
        part_path = f"{staging}/{uuid.uuid4().hex}"
        sections = []
        with file_system.open_output_stream(part_path) as output:
            for _, batch in file_batches:
                partition_id = batch["part"][0].as_py()
                location = dict(
                    file=file, part=partition_id, piece=part_path, start=output.tell()
                )
                size = output.write(
                    b"\n".join([*batch["line"].to_numpy(zero_copy_only=False), b""])
                )
                sections.append(location | dict(size=size, lines=len(batch)))
        yield pa.RecordBatch.from_pylist(sections)


def _commit_file(
    file_system: FileSystem, part_paths: list[str], target_path: str
) -> None:
    staged_path = part_paths[0]
    if len(part_paths) > 1:
        staged_path = f"{staged_path}-{uuid.uuid4().hex}"
        with file_system.open_output_stream(staged_path) as output:
            for part_path in part_paths:
                with file_system.open_input_stream(part_path) as source:
                    shutil.copyfileobj(source, output, _COPY_BUFFER_BYTES)
    # If the staged file is missing, an earlier attempt of this task has already moved it.
    if file_system.get_file_info(staged_path).is_file:
        file_system.create_dir(target_path.rsplit("/", 1)[0])
        file_system.move(staged_path, target_path)


def _commit_files(
    file_system: FileSystem, root: str, batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for file, sections in zip(
            batch["file"].to_pylist(), batch["sections"].to_pylist()
        ):
            start, first_line, error = 0, 0, None
            try:
                part_paths = dict.fromkeys(section["piece"] for section in sections)
                _commit_file(file_system, list(part_paths), f"{root}/{file}")
            except OSError as exc:
                error = str(exc)
            for section in sections:
                size = section["size"]
                rows.append(
                    dict(
                        zip(
                            _SECTION_SCHEMA.names,
                            (file, start, size, first_line, error),
                        )
                    )
                )
                start = start + size
                first_line = first_line + section["lines"]
        yield pa.RecordBatch.from_pylist(rows, _SECTION_SCHEMA)


def write_sorted_files(
    lines_df: DataFrame, sort_columns: list[str], folder: str
) -> DataFrame:
    """Write each `line` to its `file` under `folder`, ordered by `sort_columns`.

    Nulls sort first, so a header is a line whose sort columns are all null. Once all lines are
    staged, each file atomically replaces any previous version. Returns one row per line-aligned
    section: `file`, `start` and `size` in bytes, and `first_line`. A file that fails to commit, for
    example because its name is too long, has its `error` set and does not block the other files.
    """
    spark = lines_df.sparkSession
    file_system, root = storage.resolve_arrow_filesystem(spark, folder)
    staging = f"{root}/.staging-{uuid.uuid4().hex}"
    sections_df = (
        lines_df.sort("file", *sort_columns)
        .selectExpr("file", "binary(line) AS line", "spark_partition_id() AS part")
        .mapInArrow(partial(_write_staged_parts, file_system, staging), _STAGED_SCHEMA)
        .groupBy("file")
        .agg(
            expr(
                "sort_array(collect_list(struct(part, start, size, lines, piece))) sections"
            )
        )
        .mapInArrow(
            partial(_commit_files, file_system, root),
            from_arrow_schema(_SECTION_SCHEMA),
        )
    )
    file_system.create_dir(staging)
    try:
        with default_settings(spark, JOB_SETTINGS):
            return storage.materialize(sections_df, "sections")
    finally:
        file_system.delete_dir(staging)


def count_written_files(sections_df: DataFrame) -> int:
    """Return the number of files written. Raises `OSError` if any file failed to commit."""
    file_count, error = sections_df.agg(
        count_if(col("start") == 0), F.max("error")
    ).first()
    if error:
        raise OSError(error)
    return file_count


def _split_lines(data: pa.Buffer) -> pa.Array:
    """Split a buffer on line feeds, ignoring those inside quotes."""
    characters = np.frombuffer(data, np.uint8)
    in_quotes = np.logical_xor.accumulate(characters == ord('"'))
    offsets = np.append(0, np.flatnonzero((characters == ord("\n")) & ~in_quotes) + 1)
    lines = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), data
    )
    return pc.utf8_slice_codeunits(lines, 0, -1).cast(pa.string())


def _read_sections(
    file_system: FileSystem, root: str, batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough_batch = batch.drop_columns(_SECTION_SCHEMA.names[1:])
        for index, section in enumerate(
            batch.select(_SECTION_SCHEMA.names).to_pylist()
        ):
            with file_system.open_input_file(f"{root}/{section['file']}") as file:
                file.seek(section["start"])
                lines = _split_lines(file.read_buffer(section["size"]))
            yield (
                passthrough_batch.take(np.full(len(lines), index))
                .append_column(
                    "row_no", pa.array(section["first_line"] + np.arange(len(lines)))
                )
                .append_column("line", lines)
            )


def read_sorted_files(sections_df: DataFrame, folder: str) -> DataFrame:
    """Read back the sections returned by `write_sorted_files`, passing through any extra columns.

    Returns one row per line with its `file`, the extra columns, a zero-based `row_no` and its
    `cells` as strings. Sections make a file splittable even when quoted cells contain newlines.
    """
    spark = sections_df.sparkSession
    sections_df = sections_df.where("error IS NULL")
    total_bytes = sections_df.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
    )
    passthrough_schema = sections_df.drop(*_SECTION_SCHEMA.names[1:]).schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL("row_no long, line string")]
    )
    return (
        sections_df.repartition(num_partitions, "file", "start")
        .mapInArrow(
            partial(_read_sections, *storage.resolve_arrow_filesystem(spark, folder)),
            schema,
        )
        .withColumn("cells", cells.split_cells(col("line"), bare_empty_is_null=True))
        .drop("line")
    )
