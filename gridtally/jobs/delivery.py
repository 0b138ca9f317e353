"""Run a queue of requests and export the requested files.

A report request produces the scope's monthly and daily files. A consolidation request produces
one file with the family's records, using only that scope's header columns. A summary request
produces no file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, explode, expr, lit, when

from gridtally.jobs import export
from gridtally.jobs.requests import FAILED, run_requests
from gridtally.jobs.warehouse import Warehouse
from gridtally.operators import consolidation
from gridtally.operators.joins import attach, build_key_filter
from gridtally.operators.requests import CONSOLIDATION, JOB, REPORT, as_jobs
from gridtally.schema import SCOPE_KEY
from gridtally.sinks import sorted_files
from gridtally.sources import delimited
from gridtally.storage import materialize

_RECORD_ORDER = ["serial", "row_in_file"]


def _build_consolidated_lines(jobs: DataFrame, files: DataFrame) -> DataFrame:
    requested_keys = jobs.select(*SCOPE_KEY, "family")
    files = files.transform(build_key_filter(requested_keys))
    layouts = materialize(
        consolidation.scope_layouts(delimited.extract_headers(files)), "layouts"
    )
    file_path = export.family_file_path(col("family")).alias("file")

    header_names = concat(
        lit(["source_file", "row_in_file"]), coalesce("columns", array())
    )
    headers = requested_keys.join(layouts, requested_keys.columns, "left").select(
        file_path, sorted_files.format_text_array(header_names).alias("line")
    )
    cells = concat(array("file_name", col("row_in_file").cast("string")), "cells")
    records = consolidation.aligned_records(delimited.blocks(files), layouts).select(
        file_path, *_RECORD_ORDER, sorted_files.format_text_array(cells).alias("line")
    )
    return records.unionByName(headers, allowMissingColumns=True)


def deliver_requests(
    requests: DataFrame, files: DataFrame, warehouse: Warehouse, output_dir: str
) -> DataFrame:
    """Run the requests, write their files under `output_dir`, and log them in `delivery_log`.

    Duplicate requests share their files, and files of other requests are left untouched. A request
    whose file cannot be written is logged as ``failed``. Returns the written file sections, to be
    passed to `read_delivered_files`.
    """
    outcomes = as_jobs(requests).join(
        run_requests(requests, files, warehouse), "request_id"
    )
    is_report = col("choice") == REPORT
    is_ok = col("status") == "ok"
    paths = when(is_report, export.report_file_paths()).when(
        col("choice") == CONSOLIDATION, array(export.family_file_path(col("family")))
    )
    jobs = outcomes.filter(is_ok).select(*JOB).distinct().withColumn("files", paths)
    jobs = materialize(jobs.filter("files IS NOT NULL"), "deliveries")

    scopes = jobs.filter(is_report).select(*SCOPE_KEY)
    stored_reports = (
        table.within(scopes).read() for table in (warehouse.daily, warehouse.monthly)
    )
    lines = export.build_report_lines(*stored_reports, scopes).unionByName(
        _build_consolidated_lines(jobs.filter(~is_report), files),
        allowMissingColumns=True,
    )
    sections = sorted_files.write_sorted_files(
        lines, export.REPORT_ORDER + _RECORD_ORDER, output_dir
    )
    sections = sections.join(jobs.select(*JOB, explode("files").alias("file")), "file")

    job_results = sections.groupBy(*JOB).agg(
        expr("sort_array(collect_set(IF(error IS NULL, file, NULL))) AS files"),
        F.max("error").alias("error"),
    )
    log_entries = attach(outcomes, job_results, JOB, "left").withColumns(
        {
            "status": when(col("error").isNull(), col("status")).otherwise(FAILED),
            "files": coalesce("files", array()),
        }
    )
    warehouse.delivery_log.upsert(log_entries, warehouse.delivery_log.next_number())
    return sections


def read_delivered_files(sections: DataFrame, output_dir: str) -> DataFrame:
    """Read all delivered lines: report data rows as typed columns, all other lines as `cells`."""
    is_report_data = (col("choice") == REPORT) & (col("row_no") > 0)
    return sorted_files.read_sorted_files(sections, output_dir).select(
        *SCOPE_KEY,
        "choice",
        export.file_stem().alias("file_stem"),
        "row_no",
        when(~is_report_data, col("cells")).alias("cells"),
        *export.parse_report_values(is_report_data),
    )
