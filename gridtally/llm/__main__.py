"""Command-line interface for the corpus operators: ``python -m gridtally.llm QUERY``."""

import argparse
import inspect
from collections.abc import Sequence

from gridtally.llm import queries
from gridtally.runtime import build_session
from gridtally.storage import exists, literal, scratch_space


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("gridtally.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument(
                "--tables", required=True, help="folder of the input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator on its entire input table and write the result as Parquet."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    # Fail fast: most of the work runs before the write would detect an existing output path.
    if exists(spark, literal(args.output)):
        raise SystemExit(f"There is already something at {args.output}.")
    with scratch_space(spark):
        args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
