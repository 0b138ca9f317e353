"""Parse delimited files into records, resolving columns by name from each file's own header.

Spark's CSV source maps columns by position across files, which silently swaps values when the
header order changes. This module parses every file against its own header, in a single scan
regardless of the number of layouts, using only built-in expressions.

`files_df` holds the file bytes in `content`; other columns are passed through. A large file may
span several rows, each with the header, a chunk of complete lines and a `rows_before` offset.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    when,
)

from gridtally.functions import cells
from gridtally.schema import SCOPE_KEY

# Records per block. Files are split into blocks so that large ones can be parsed in parallel.
BLOCK_RECORDS = 5_000


def extract_headers(files_df: DataFrame) -> DataFrame:
    """Extract the `header_line` of each non-empty file."""
    first_line = array_remove(array(cells.extract_first_line("content")), "")
    return files_df.withColumn("header_line", F.explode(first_line)).drop("content")


def blocks(
    files_df: DataFrame, size: int = BLOCK_RECORDS, by_scope: bool = True
) -> DataFrame:
    """Split files into blocks of lines. A file with no records yields one empty block.

    With `by_scope`, a single shuffle distributes the blocks of large files and co-locates each
    scope's small files, so records can be written partitioned by scope without another shuffle.
    Jobs that keep little of each record should skip the shuffle and parse the blocks in place.
    """
    block_indices_sql = f"sequence(0, int(greatest(size(lines) - 2, 0) div {size}))"
    row_offset_sql = "rows_before" if "rows_before" in files_df.columns else "0"
    block_sql = (
        f"struct(get(lines, 0) AS header_line, {row_offset_sql} + number * {size}L AS first_row, "
        f"slice(lines, 2 + number * {size}, {size}) AS block)"
    )
    # Emit the header from the generator too; otherwise a filter on it would decode the file again.
    blocks_df = (
        files_df.withColumn("lines", cells.lines("content"))
        .selectExpr(
            "*", f"inline(transform({block_indices_sql}, number -> {block_sql}))"
        )
        .drop("content", "lines")
    )
    return (
        blocks_df.hint("rebalance", *SCOPE_KEY, "first_row") if by_scope else blocks_df
    )


def parse_blocks(
    blocks_df: DataFrame,
    columns: Mapping[str, str] | None = None,
    keep_empty_files: bool = False,
) -> DataFrame:
    """Parse blocks into one row per record.

    Args:
        blocks_df: the output of `blocks`.
        columns: a mapping from output column name to header name. Each output column is a string,
            and is null if the cell is missing or the file's header lacks that name.
        keep_empty_files: emit one row with a null `row_in_file` for each file with no records.

    Returns:
        The file's `header_line` and `layout`, a zero-based `row_in_file`, `record_text`, `cells`,
        `overlong` (more cells than the header) and the mapped `columns`.
    """
    columns = columns or {}
    requested_headers = lit(list(columns.values())).cast("array<string>")
    header_metadata = {
        "width": F.size("names"),
        "layout": cells.header_layout(col("names")),
        "places": transform(
            requested_headers, lambda name: cells.place(col("names"), name)
        ),
    }
    column_exprs = [
        f"{cells.null_if_missing_sql(f'get(cells, places[{index}])')} AS {column}"
        for index, column in enumerate(columns)
    ]
    explode = posexplode_outer if keep_empty_files else posexplode
    return (
        blocks_df.withColumn("names", cells.split_cells(col("header_line")))
        .withColumns(header_metadata)
        .select("*", explode("block").alias("row_in_block", "record_text"))
        # Use a generator: a plain projection would be inlined into each term of a downstream filter.
        .withColumn("cells", F.explode(array(cells.split_cells(col("record_text")))))
        .selectExpr(
            "*",
            "first_row + row_in_block AS row_in_file",
            "cells IS NOT NULL AND size(cells) > width AS overlong",
            *column_exprs,
        )
        .drop("names", "places", "width", "first_row", "block", "row_in_block")
    )


def mask_ambiguous_columns(columns: Iterable[str]) -> list[Column]:
    """Return `columns` and `overlong`, nulling `columns` where extra cells make them ambiguous."""
    overlong = col("overlong")
    return [
        *(when(~overlong, col(column)).alias(column) for column in columns),
        overlong,
    ]


def parse_records(
    files_df: DataFrame,
    columns: Mapping[str, str] | None = None,
    keep_empty_files: bool = False,
) -> DataFrame:
    """Parse files into one row per record. See `parse_blocks`."""
    return parse_blocks(blocks(files_df), columns, keep_empty_files)
