"""Command-line interface. Configure Spark through ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import logging
import shlex
from collections.abc import Sequence
from logging.handlers import WatchedFileHandler

from pyspark.sql import SparkSession

from tagtide.cli import ingest, queries, streams, tables
from tagtide.streaming.monitoring import ProgressLogger

log = logging.getLogger(__name__)


class _ConfigFileArgumentParser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        """Split a config file line into arguments using shell syntax."""
        return shlex.split(arg_line, comments=True)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets a ``run(spark, args)`` handler."""
    parser = _ConfigFileArgumentParser(
        prog="tagtide",
        description="Tag trends by place and time. @FILE stands for the options in FILE.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--log-file", metavar="PATH", help="also append the log to this file"
    )
    parser.add_argument(
        "--log-batches", action="store_true", help="log every batch of a stream"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (ingest, streams, tables, queries):
        module.add_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = build_parser().parse_args(argv)
    _configure_logging(args.log_file)
    with SparkSession.builder.appName(f"tagtide {args.command}").getOrCreate() as spark:
        execute(spark, args)


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command. On failure, log the exception and exit with status 1."""
    if args.log_batches:
        spark.streams.addListener(ProgressLogger())
    try:
        args.run(spark, args)
    except Exception as error:
        log.exception("The command %s failed.", args.command)
        raise SystemExit(1) from error


def _configure_logging(path: str | None) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if path:
        handlers.append(WatchedFileHandler(path))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("tagtide").setLevel(logging.INFO)
