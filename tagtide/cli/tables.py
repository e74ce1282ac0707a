"""Batch commands that transform, maintain and inspect stored tables."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagtide import schemas
from tagtide.cli import options
from tagtide.jobs import count_tables, end_to_end, ingestion, report, triage
from tagtide.jobs.seen_set import SeenIdTable
from tagtide.operators.count_store import from_day
from tagtide.operators.events import deduplicate_events
from tagtide.settings import Windows
from tagtide.sources.datasets import read_parquet
from tagtide.streaming import activity, boards, first_sightings, monitoring
from tagtide.streaming.tag_counts import RunningCounts


def add_commands(commands: options.Commands) -> None:
    add = partial(options.add_command, commands, output="the folder to write to")
    add("report", _report, _add_counts_args, options.add_top).add_argument(
        "--skip-empty-tag",
        action="store_true",
        help="do not rank the tag of untagged photos",
    )
    add("backfill", _backfill, options.add_windows, events="the event archive")
    add(
        "recount",
        _recount,
        options.add_windows,
        options.add_top,
        events="the event archive",
        counts="the count table to replace",
    ).add_argument(
        "--first-only", action="store_true", help="count each photo's first event only"
    )
    add("compact", _compact_counts, _add_counts_args, options.add_windows)
    add("merge", _merge, options.add_windows, messages="a Parquet table of messages")
    add("downsample", _downsample, _add_counts_args, options.add_windows)
    add("quarantine", _quarantine, messages="a Parquet table of messages")
    tidy_parser = options.add_command(commands, "tidy", _compact_seen_ids)
    tidy_parser.add_argument(
        "kind", choices=["seen", "first-events"], help="what the table holds"
    )
    tidy_parser.add_argument(
        "path", help="the table, such as the folder 'seen' of an ingestion state"
    )
    show_parser = options.add_command(
        commands, "show", _show_table, options.add_windows
    )
    show_parser.add_argument(
        "kind", choices=_get_table_readers(Windows()), help="what the table holds"
    )
    show_parser.add_argument("path", help="the folder that another command wrote to")
    show_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print (%(default)s)"
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Show the top tags per stored window and location, and write them as CSV."""
    counts = _read_counts(spark, args)
    if args.skip_empty_tag:
        counts = counts.filter(counts["tag"] != "")
    report_path = report.write_report(counts, args.output, args.top)
    print(f"The report is in {report_path}.")


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a count table from the full event archive."""
    events = read_parquet(spark, args.events, schemas.EVENT)
    count_tables.backfill(events, args.output, options.build_windows(args))


def _recount(spark: SparkSession, args: Namespace) -> None:
    """Recompute counts from the event archive, replacing the count table and the report."""
    events = read_parquet(spark, args.events, schemas.ARCHIVED_EVENTS)
    events = deduplicate_events(events) if args.first_only else events
    end_to_end.recount(
        events, args.counts, args.output, options.build_windows(args), args.top
    )


def _compact_seen_ids(spark: SparkSession, args: Namespace) -> None:
    """Compact a table of seen photos into one directory. Stop the job that writes it first."""
    if args.kind == "seen":
        SeenIdTable(spark, args.path).compact()
    else:
        first_sightings.compact_first_events(spark, args.path)


def _compact_counts(spark: SparkSession, args: Namespace) -> None:
    """Compact a count table into daily partitions, removing duplicates caused by restarts."""
    counts = _read_counts(spark, args)
    count_tables.CompactedCounts(
        spark, args.output, options.build_windows(args)
    ).compact(counts)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge counts from late messages into a compacted count table."""
    messages = read_parquet(spark, args.messages, schemas.MESSAGES)
    count_tables.CompactedCounts(spark, args.output, options.build_windows(args)).merge(
        messages
    )


def _downsample(spark: SparkSession, args: Namespace) -> None:
    """Downsample window counts into an hourly history table."""
    count_tables.downsample(
        _read_counts(spark, args), args.output, options.build_windows(args)
    )


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split messages into accepted events and quarantined messages with a rejection reason."""
    messages = read_parquet(spark, args.messages, schemas.MESSAGES)
    triage.quarantine(messages, args.output).groupBy("reason").count().show()


def _show_table(spark: SparkSession, args: Namespace) -> None:
    """Preview the current contents of a table maintained by another command."""
    read_table = _get_table_readers(options.build_windows(args))[args.kind]
    read_table(spark, args.path).show(args.rows, truncate=False)


def _add_counts_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--counts", required=True, metavar="PATH", help="the count table"
    )
    parser.add_argument(
        "--from-day",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="skip earlier windows",
    )


def _read_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    counts = count_tables.read_counts(spark, args.counts)
    return counts if args.from_day is None else from_day(counts, args.from_day)


def _get_table_readers(
    windows: Windows,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        "counts": count_tables.read_counts,
        "history": count_tables.read_history,
        "report": report.read_report,
        "running": lambda spark, path: RunningCounts(spark, path, windows).read(),
        "live-board": boards.read_live_board,
        "rankings": boards.read_rankings,
        "moods": activity.read_moods,
        "health": monitoring.read_topic_health,
        "first-events": first_sightings.read_first_events,
        "pages": lambda spark, state_dir: ingestion.page_report_table(
            spark, state_dir
        ).read(),
        "cursors": lambda spark, state_dir: ingestion.cursor_table(
            spark, state_dir
        ).read(),
    }
