"""Shared CLI option groups and helpers that build settings from the parsed arguments."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from typing import Any, Protocol

from pyspark.sql import SparkSession

from tagtide.settings import TOP_K, IngestPolicy, Windows
from tagtide.sources.topics import FolderTopic, KafkaTopic, Topic
from tagtide.streaming.sinks import StreamRun


class Commands(Protocol):
    """Interface of the object returned by ``ArgumentParser.add_subparsers``."""

    def add_parser(self, name: str, **kwargs: Any) -> ArgumentParser:
        """Add a subcommand parser."""


def add_command(
    commands: Commands,
    name: str,
    run: Callable[[SparkSession, Namespace], None],
    *groups: Callable[[ArgumentParser], None],
    **paths: str,
) -> ArgumentParser:
    """Register a subcommand with option ``groups`` and required ``paths`` (name to help text)."""
    parser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    for option, help_text in paths.items():
        parser.add_argument(
            f"--{option}", required=True, metavar="PATH", help=help_text
        )
    for add_group in groups:
        add_group(parser)
    return parser


def add_topic(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topic", required=True, help="a folder or, with --kafka, a topic name"
    )
    parser.add_argument(
        "--kafka", metavar="HOST:PORT", help="Kafka's bootstrap servers"
    )
    _add_key_value_arg(parser, "--kafka-option", "a Kafka client property")
    _add_key_value_arg(
        parser, "--stream-option", "an option of Spark's source, such as a rate limit"
    )


def topic(args: Namespace) -> Topic:
    if args.kafka is None:
        return FolderTopic(args.topic, dict(args.stream_option))
    return KafkaTopic(
        args.kafka, args.topic, dict(args.kafka_option), dict(args.stream_option)
    )


def add_lateness(parser: ArgumentParser) -> None:
    _add_seconds_arg(
        parser,
        "--lateness",
        Windows.lateness,
        "how long a stream waits for late photos",
    )


def add_windows(parser: ArgumentParser) -> None:
    _add_seconds_arg(parser, "--window", Windows.length, "the length of a window")
    _add_seconds_arg(
        parser, "--slide", Windows.slide, "the time from one window's start to the next"
    )
    _add_seconds_arg(
        parser, "--offset", Windows.offset, "how long after the epoch a window starts"
    )
    add_lateness(parser)


def build_windows(args: Namespace) -> Windows:
    return Windows(args.window, args.slide, args.lateness, args.offset)


def add_stream_run(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="where the stream keeps its progress",
    )
    parser.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running and look for input this often; without it, stop when caught up",
    )


def build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.every)


def add_policy(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-attempts",
        type=int,
        default=IngestPolicy.max_attempts,
        help="how often a search call is tried (%(default)s)",
    )
    parser.add_argument(
        "--default-cursor",
        default=IngestPolicy.default_cursor,
        metavar="TIME",
        help="where an area without a usable cursor starts (%(default)s)",
    )


def build_ingest_policy(args: Namespace) -> IngestPolicy:
    return IngestPolicy(
        max_attempts=args.max_attempts, default_cursor=args.default_cursor
    )


def add_top(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--top", type=int, default=TOP_K, help="tags per ranking (%(default)s)"
    )


def _add_key_value_arg(parser: ArgumentParser, option: str, help_text: str) -> None:
    parser.add_argument(
        option,
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help=f"{help_text}; may be repeated",
    )


def _add_seconds_arg(
    parser: ArgumentParser, option: str, default: int, help_text: str
) -> None:
    parser.add_argument(
        option,
        type=int,
        default=default,
        metavar="SECONDS",
        help=f"{help_text} (%(default)s)",
    )
