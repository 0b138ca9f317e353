"""Command-line interface: ``python -m gridtally <command>``."""

import argparse
import dataclasses
import difflib
import inspect
import shlex
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridtally import storage
from gridtally.jobs import (
    audit,
    backfill,
    consolidate,
    delivery,
    export,
    load,
    reports,
    requests,
)
from gridtally.jobs.warehouse import Warehouse
from gridtally.operators import catalog
from gridtally.plans.registry import QUERIES
from gridtally.runtime import JOB_SETTINGS, build_session, default_settings
from gridtally.schema import FACTORS_FAMILY, READINGS_FAMILY, SCOPE_KEY
from gridtally.selection import NoFilesError, Selection
from gridtally.sources import tables
from gridtally.sources.publications import PublicationTables, PublicationTree

_SCALAR_TYPES = str | int | float | None


class _CommandError(Exception):
    """Raised when a command fails fully or partially. The message is shown to the user."""


def _build_selection(options: argparse.Namespace) -> Selection:
    return Selection(options.agent, options.period, options.version)


def _get_source(
    spark: SparkSession, options: argparse.Namespace
) -> PublicationTree | PublicationTables:
    if options.tree:
        return PublicationTree(spark, options.tree)
    return PublicationTables(spark, options.tables)


def _read_report_inputs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    selection = dataclasses.replace(
        _build_selection(options), families=[READINGS_FAMILY, FACTORS_FAMILY]
    )
    return _get_source(spark, options).files(selection)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the daily and monthly consumption reports from published files."""
    selection = _build_selection(options)
    warehouse = Warehouse(spark, options.warehouse)
    files = _read_report_inputs(spark, options)
    dataclasses.replace(selection, families=[READINGS_FAMILY]).require(files)
    daily, monthly = reports.report_from_files(files, warehouse)
    unadjusted_count = selection.apply(warehouse.scopes_without_factors.read()).count()
    rejected_count = selection.apply(warehouse.rejected_records.read()).count()
    print(
        f"Stored the reports. Scopes without factors: {unadjusted_count}. Refused records: {rejected_count}."
    )
    if options.export:
        file_count = export.write_reports(daily, monthly, options.export)
        print(f"Files written to {options.export}: {file_count}.")


def _run_summary(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show which serials are published per company, month, version and family."""
    selection = dataclasses.replace(_build_selection(options), families=options.family)
    summary = catalog.summarize_catalog(_get_source(spark, options).names(selection))
    _write_or_show(summary.sort(*SCOPE_KEY, "family"), options)


def _run_consolidate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Consolidate the files of the selected families into one table per family."""
    warehouse = Warehouse(spark, options.warehouse)
    selection = dataclasses.replace(_build_selection(options), families=options.family)
    files = _get_source(spark, options).files(selection)
    selection.require(files)
    family_tables = consolidate.consolidate(files, warehouse)
    typed_tables = consolidate.update_typed(
        files, family_tables, warehouse, create=options.typed
    )
    for family, table in (typed_tables if options.typed else family_tables).items():
        print(f"Stored {family} in {table.path}.")
        if options.export:
            export.write_family(table.read(), family, options.export)
    failures = selection.apply(warehouse.unstored_families.read()).select(
        "family", "reason"
    )
    if messages := [
        f"{family}: {reason}" for family, reason in failures.distinct().collect()
    ]:
        raise _CommandError("\n".join(["These families were not stored.", *messages]))


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load reading and loss-factor files into typed tables."""
    warehouse = Warehouse(spark, options.warehouse)
    load.load_files(_read_report_inputs(spark, options), warehouse)
    print(f"Stored {warehouse.readings.path} and {warehouse.factors.path}.")


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the reports of all loaded months that are not finished yet."""
    warehouse = Warehouse(spark, options.warehouse)
    periods = backfill.backfill(
        warehouse.readings.read(), warehouse.factors.read(), warehouse
    )
    print(f"Finished periods: {', '.join(periods) or 'none were left'}.")


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute both reports for scopes with files loaded since their last report run."""
    since = options.since and str(options.since)
    scopes = reports.refresh_loaded(Warehouse(spark, options.warehouse), since)
    print(f"Refreshed scopes: {scopes.count()}.")


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reconcile all published readings with the stored reports, and fail on any mismatch."""
    warehouse = Warehouse(spark, options.warehouse)
    _write_or_show(
        audit.audit_reports(_read_report_inputs(spark, options), warehouse).sort(
            *SCOPE_KEY
        ),
        options,
    )
    table = warehouse.report_disagreements
    if mismatch_count := _build_selection(options).apply(table.read()).count():
        raise _CommandError(
            f"Scopes whose reports and files disagree: {mismatch_count}. See {table.path}."
        )


def _run_requests(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate and run a queue of job requests."""
    queue = spark.read.schema(tables.SCHEMAS["job_requests"]).parquet(options.queue)
    files = _get_source(spark, options).files()
    warehouse = Warehouse(spark, options.warehouse)
    if options.export:
        upsert_no = warehouse.delivery_log.next_number()
        delivery.deliver_requests(queue, files, warehouse, options.export)
        log = warehouse.delivery_log.written_by(upsert_no)
    else:
        log = requests.run_requests(queue, files, warehouse)
    log.groupBy("status").count().sort("status").show()


def _get_query_defaults(query: Callable) -> dict[str, object]:
    """Return the query parameters that can be set on the command line, with their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if isinstance(param.default, _SCALAR_TYPES)
    }


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the built-in queries on a folder of tables."""
    query, kwargs = QUERIES[options.name], {}
    defaults = _get_query_defaults(query)
    for name, separator, value in (setting.partition("=") for setting in options.set):
        if name not in defaults or not separator:
            valid_params = (
                ", ".join(f"{param}=..." for param in defaults) or "no parameter"
            )
            raise _CommandError(f"{options.name} takes {valid_params}, not {name!r}.")
        try:
            kwargs[name] = (
                value if defaults[name] is None else type(defaults[name])(value)
            )
        except ValueError as error:
            raise _CommandError(
                f"{name} must be a number such as {defaults[name]}."
            ) from error
    _write_or_show(query(spark, options.tables, **kwargs), options)


def _validate_query_name(name: str) -> str:
    if name not in QUERIES:
        suggestion = (
            " or ".join(difflib.get_close_matches(name, QUERIES))
            or "the queries command"
        )
        raise argparse.ArgumentTypeError(f"no query {name!r}; try {suggestion}")
    return name


def _build_parser() -> argparse.ArgumentParser:
    source_args = argparse.ArgumentParser(add_help=False)
    source_group = source_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tree", help="root folder of the published files")
    source_group.add_argument(
        "--tables", help="folder with raw_files.parquet and file_listing.parquet"
    )

    scope_args = argparse.ArgumentParser(add_help=False)
    for name in SCOPE_KEY:
        scope_args.add_argument(
            f"--{name}", nargs="+", help=f"only these {name}s (default: all)"
        )

    family_args = argparse.ArgumentParser(add_help=False)
    family_args.add_argument(
        "--family", nargs="+", help="only these file families (default: all)"
    )

    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )

    export_args = argparse.ArgumentParser(add_help=False)
    export_args.add_argument(
        "--export", help="also write one named file per scope to this folder"
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=100, help="rows to show without --output"
    )

    parser = argparse.ArgumentParser("gridtally")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "report", _run_report, source_args, scope_args, warehouse_args, export_args
    )
    add_command(
        "summary", _run_summary, source_args, scope_args, family_args, output_args
    )
    consolidate_parser = add_command(
        "consolidate",
        _run_consolidate,
        source_args,
        scope_args,
        family_args,
        warehouse_args,
        export_args,
    )
    consolidate_parser.add_argument(
        "--typed",
        action="store_true",
        help="from now on, also keep a table with typed columns",
    )
    add_command("load", _run_load, source_args, scope_args, warehouse_args)
    add_command("backfill", _run_backfill, warehouse_args)
    refresh_parser = add_command("refresh", _run_refresh, warehouse_args)
    refresh_parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="also all scopes published from this time on",
    )
    add_command(
        "audit", _run_audit, source_args, scope_args, warehouse_args, output_args
    )
    requests_parser = add_command(
        "requests", _run_requests, source_args, warehouse_args, export_args
    )
    requests_parser.add_argument(
        "--queue", required=True, help="Parquet table of job requests"
    )
    query_parser = add_command("query", _run_query, output_args)
    query_parser.add_argument(
        "name", type=_validate_query_name, help="see the queries command"
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--set",
        nargs="+",
        action="extend",
        default=[],
        metavar="NAME=VALUE",
        help="its parameters",
    )
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.run is None:
        for name, query in QUERIES.items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
            if settings := [
                f"{key}={value}" for key, value in _get_query_defaults(query).items()
            ]:
                print(f"{'':34}--set {shlex.join(settings)}")
        return 0

    spark = build_session()
    for path in (vars(options).get(name) for name in ("tree", "tables", "queue")):
        if path and not storage.exists(spark, path):
            print(f"There is nothing at {path}.", file=sys.stderr)
            return 1
    try:
        with storage.scratch_space(spark), default_settings(spark, JOB_SETTINGS):
            options.run(spark, options)
    except (NoFilesError, _CommandError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
