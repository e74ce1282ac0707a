"""Command that runs a built-in query against a data directory."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtide.cli import options
from tagtide.plans import (
    ingestion,
    messages,
    network,
    places,
    predictions,
    streams,
    trends,
)


def add_commands(commands: options.Commands) -> None:
    command = options.add_command(commands, "query", _query)
    subparsers = command.add_subparsers(required=True, metavar="NAME")
    for query in list_builtin_queries():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        parser = subparsers.add_parser(
            query.__name__, help=summary, description=description
        )
        parser.add_argument(
            "data_dir", help="a folder with one NAME.parquet per input table"
        )
        parser.add_argument(
            "--output", metavar="PATH", help="a new folder for the result"
        )
        parser.set_defaults(query=query)


def list_builtin_queries() -> list[Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in ``tagtide.plans``."""
    return [
        function
        for module in (
            ingestion,
            messages,
            streams,
            trends,
            network,
            places,
            predictions,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query and show its first rows or write the full result as Parquet."""
    result = args.query(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
