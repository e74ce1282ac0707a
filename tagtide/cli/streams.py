"""Commands that run streaming queries over the topic or the count table."""

from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtide import schemas
from tagtide.cli import options
from tagtide.operators.events import drop_future_events
from tagtide.operators.messages import decode_messages
from tagtide.sources.datasets import read_parquet, stream_parquet
from tagtide.streaming import activity, boards, first_sightings, monitoring, tag_counts
from tagtide.streaming.batch_log import BatchLog
from tagtide.streaming.pane_counts import start_pane_counts
from tagtide.streaming.sinks import await_all


def add_commands(commands: options.Commands) -> None:
    add = partial(options.add_command, commands, output="the table to write")
    count_parser = add(
        "count", _count, _add_source_args, options.add_windows, _add_count_output_args
    )
    count_parser.add_argument(
        "--drop-resent", action="store_true", help="count equal events once"
    )
    add(
        "count-bulk",
        _count_bulk,
        _add_source_args,
        options.add_windows,
        _add_count_output_args,
    )
    options.add_command(
        commands,
        "count-report",
        _show_count_progress,
        _add_source_args,
        options.add_windows,
    )
    add(
        "live-board",
        _stream_leaderboard,
        _add_source_args,
        options.add_windows,
        options.add_top,
    )
    add(
        "moods",
        _stream_moods,
        _add_source_args,
        options.add_windows,
        words="the mood word list",
    )
    add("bursts", _stream_burst_alerts, _add_source_args, options.add_lateness)
    add("episodes", _stream_tag_sessions, _add_source_args, options.add_lateness)
    add("first-events", _stream_first_events, _add_source_args)
    add("health", _stream_health_metrics, _add_source_args)
    add(
        "rankings",
        _stream_rankings,
        options.add_stream_run,
        options.add_top,
        counts="the count table",
    )


def _count(spark: SparkSession, args: Namespace) -> None:
    """Count tags per location in sliding windows, and append the closed windows to a table."""
    events = _read_event_stream(spark, args)
    run = options.build_stream_run(args)
    windows = options.build_windows(args)
    observed_events = monitoring.observe_arrivals(events)
    batch_log = BatchLog(spark, run)
    with batch_log.recording():
        closed_windows_query = tag_counts.start_tag_counts(
            observed_events, args.output, run, windows, args.drop_resent, args.by_day
        )
        await_all(closed_windows_query, *_start_running_counts(events, args))
    batch_log.late_input(
        _decode_messages(_read_stored_messages(spark, args), args), windows
    )


def _count_bulk(spark: SparkSession, args: Namespace) -> None:
    """Write the same closed windows as ``count``, optimized for large batches."""
    events = _read_event_stream(spark, args)
    run = options.build_stream_run(args)
    windows = options.build_windows(args)
    closed_windows_query = start_pane_counts(
        events, args.output, run, windows, args.by_day
    )
    await_all(closed_windows_query, *_start_running_counts(events, args))


def _start_running_counts(events: DataFrame, args: Namespace) -> list[StreamingQuery]:
    run = options.build_stream_run(args)
    windows = options.build_windows(args)
    queries = []
    if args.console:
        queries.append(
            tag_counts.start_console_counts(events, run.beside("console"), windows)
        )
    if args.running:
        running_counts = tag_counts.RunningCounts(
            events.sparkSession, args.running, windows
        )
        queries.append(running_counts.start(events, run.beside("running")))
    return queries


def _show_count_progress(spark: SparkSession, args: Namespace) -> None:
    """Show latency, backlog and late messages for the latest micro-batches of ``count``."""
    batch_log = BatchLog(spark, options.build_stream_run(args))
    messages = _read_stored_messages(spark, args)
    late_counts = batch_log.late_input(
        _decode_messages(messages, args), options.build_windows(args)
    )
    report = batch_log.latency(messages).join(
        late_counts.drop("messages"), "batch_id", "left"
    )
    report.orderBy("batch_id", ascending=False).show()


def _stream_leaderboard(spark: SparkSession, args: Namespace) -> None:
    """Maintain a leaderboard of the top tags in each location's latest window."""
    boards.start_live_board(
        _read_event_stream(spark, args),
        args.output,
        options.build_stream_run(args),
        options.build_windows(args),
        args.top,
    ).awaitTermination()


def _stream_moods(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of moods per location and window."""
    lexicon = read_parquet(spark, args.words, schemas.TAG_MOODS)
    activity.start_moods(
        _read_event_stream(spark, args),
        lexicon,
        args.output,
        options.build_stream_run(args),
        options.build_windows(args),
    ).awaitTermination()


def _stream_burst_alerts(spark: SparkSession, args: Namespace) -> None:
    """Append an alert when a tag's count at a location spikes from one minute to the next."""
    activity.start_burst_alerts(
        _read_event_stream(spark, args),
        args.output,
        options.build_stream_run(args),
        lateness=args.lateness,
    ).awaitTermination()


def _stream_tag_sessions(spark: SparkSession, args: Namespace) -> None:
    """Append closed sessions per tag and location, using a one-minute inactivity gap."""
    activity.start_episodes(
        _read_event_stream(spark, args),
        args.output,
        options.build_stream_run(args),
        lateness=args.lateness,
    ).awaitTermination()


def _stream_first_events(spark: SparkSession, args: Namespace) -> None:
    """Append the first message for each photo to a table."""
    first_sightings.start_first_events(
        _read_event_stream(spark, args), args.output, options.build_stream_run(args)
    ).awaitTermination()


def _stream_health_metrics(spark: SparkSession, args: Namespace) -> None:
    """Maintain per-minute counts of malformed, undated, delayed and on-time messages."""
    monitoring.start_topic_health(
        _read_event_stream(spark, args), args.output, options.build_stream_run(args)
    ).awaitTermination()


def _stream_rankings(spark: SparkSession, args: Namespace) -> None:
    """Refresh the top tags per window and location as rows are appended to the count table."""
    counts = stream_parquet(spark, args.counts, schemas.TAG_COUNTS)
    run = options.build_stream_run(args)
    boards.start_ranking_refresh(counts, args.output, run, args.top).awaitTermination()


def _add_count_output_args(parser: ArgumentParser) -> None:
    parser.add_argument("--by-day", action="store_true", help="divide the table by day")
    parser.add_argument(
        "--console", action="store_true", help="also print the running counts"
    )
    parser.add_argument(
        "--running", metavar="PATH", help="also keep the running counts in a table"
    )


def _add_source_args(parser: ArgumentParser) -> None:
    options.add_topic(parser)
    parser.add_argument(
        "--parquet",
        action="store_true",
        help="the topic is a Parquet table of messages",
    )
    parser.add_argument(
        "--max-ahead",
        type=int,
        metavar="SECONDS",
        help="ignore photos dated this long after their arrival, which would close windows early",
    )
    parser.add_argument(
        "--spread",
        action="store_true",
        help="share each batch among all cores before decoding",
    )
    options.add_stream_run(parser)


def _read_event_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.parquet:
        messages = stream_parquet(
            spark, args.topic, schemas.MESSAGES, **dict(args.stream_option)
        )
    else:
        messages = options.topic(args).stream(spark)
    return _decode_messages(
        tag_counts.spread(messages) if args.spread else messages, args
    )


def _read_stored_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.parquet:
        return spark.read.schema(schemas.MESSAGES).parquet(
            args.topic, recursiveFileLookup=True
        )
    return options.topic(args).read(spark)


def _decode_messages(messages: DataFrame, args: Namespace) -> DataFrame:
    events = decode_messages(messages)
    return (
        events if args.max_ahead is None else drop_future_events(events, args.max_ahead)
    )
