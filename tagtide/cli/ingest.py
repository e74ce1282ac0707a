"""Commands that ingest new photos and publish their events to the topic."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from tagtide import schemas
from tagtide.cli import options
from tagtide.jobs import end_to_end, publishing, recovery
from tagtide.jobs.ingestion import Ingestion, IngestionState, summarize_polling_runs
from tagtide.jobs.seen_filter import (
    DEFAULT_CAPACITY,
    DEFAULT_ERROR_RATE,
    BloomFilterConfig,
    ScalableBloomFilter,
)
from tagtide.operators import pages
from tagtide.operators.messages import decode_messages
from tagtide.sources import replies
from tagtide.sources.datasets import read_parquet, stream_parquet
from tagtide.streaming.first_sightings import start_page_ingestion


def add_commands(commands: options.Commands) -> None:
    options.add_command(
        commands,
        "run",
        _run_all,
        _add_pages_args,
        _add_ingestion_args,
        options.add_windows,
        options.add_top,
    )
    options.add_command(
        commands, "ingest", _ingest, _add_pages_args, _add_ingestion_args
    )
    options.add_command(
        commands,
        "follow-pages",
        _ingest_stream,
        _add_pages_args,
        _add_ingestion_args,
        options.add_stream_run,
    )
    options.add_command(
        commands,
        "ingest-catalog",
        _ingest_catalog,
        _add_ingestion_args,
        catalog="the photos to search",
    )
    options.add_command(
        commands, "publish", _publish, options.add_topic, events="the event archive"
    ).add_argument(
        "--deliveries", metavar="PATH", help="a new folder for each message's outcome"
    )
    options.add_command(
        commands,
        "new-ids",
        _list_new_ids,
        _add_pages_args,
        _add_filter_size_args,
        filter="where the filter is kept",
        output="a new folder for the ids",
    )
    options.add_command(
        commands,
        "rebuild-state",
        _rebuild_state,
        _add_ingestion_args,
        events="the event archive",
    )
    options.add_command(
        commands,
        "polling-runs",
        _show_polling_runs,
        _add_pages_args,
        _add_initial_state_args,
        options.add_policy,
    )


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Ingest landed pages, count their tags and write the top-tag report."""
    report_path = end_to_end.run_all(
        _read_pages(spark, args),
        _read_areas(spark, args),
        args.state,
        seen=_read_optional_table(spark, args.seen, schemas.SEEN_PHOTOS),
        saved_cursors=_read_optional_table(spark, args.cursors, schemas.AREA_CURSORS),
        topic=options.topic(args),
        policy=options.build_ingest_policy(args),
        filter_size=_get_filter_config(args),
        windows=options.build_windows(args),
        k=args.top,
    )
    print(f"The report is in {report_path}.")


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish new photos from stored search responses."""
    _build_ingestion(spark, args).ingest_pages(
        _read_pages(spark, args), _read_areas(spark, args)
    )


def _ingest_stream(spark: SparkSession, args: Namespace) -> None:
    """Publish new photos from a stream of search responses."""
    if args.raw_replies:
        page_stream = replies.stream_response_files(spark, args.pages)
    else:
        page_stream = stream_parquet(spark, args.pages, schemas.SEARCH_PAGES)
    start_page_ingestion(
        page_stream,
        _read_areas(spark, args),
        _build_ingestion(spark, args),
        options.build_stream_run(args),
    ).awaitTermination()


def _ingest_catalog(spark: SparkSession, args: Namespace) -> None:
    """Search a photo catalog for every area and publish the new photos."""
    catalog = read_parquet(spark, args.catalog, schemas.CATALOG)
    _build_ingestion(spark, args).ingest_catalog(catalog, _read_areas(spark, args))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Republish archived events."""
    events = read_parquet(spark, args.events, schemas.EVENT)
    topic = options.topic(args)
    if args.deliveries:
        publishing.publish_with_report(events, topic).write.parquet(args.deliveries)
    else:
        publishing.publish_events(events, topic)


def _list_new_ids(spark: SparkSession, args: Namespace) -> None:
    """Write the fetched photo ids missing from a persisted Bloom filter, then add them to it."""
    seen_filter = ScalableBloomFilter(
        spark, args.filter, args.capacity, args.error_rate
    )
    entries = pages.valid_entries(pages.parse_pages(_read_pages(spark, args)))
    seen_filter.unseen(entries.select("photo_id").distinct()).write.parquet(args.output)
    seen_filter.add(read_parquet(spark, args.output, schemas.SEEN_PHOTOS))


def _rebuild_state(spark: SparkSession, args: Namespace) -> None:
    """Rebuild seen ids and cursors from the archive and the topic without publishing."""
    archived_events = read_parquet(spark, args.events, schemas.ARCHIVED_EVENTS)
    topic_events = decode_messages(options.topic(args).read(spark)).select(
        *archived_events.columns
    )
    recovery.rebuild_state(
        IngestionState(spark, args.state, _get_filter_config(args)),
        archived_events.union(topic_events),
        _read_table_or_empty(spark, args.seen, schemas.SEEN_PHOTOS),
        _read_areas(spark, args),
        options.build_ingest_policy(args),
    ).show(truncate=False)


def _show_polling_runs(spark: SparkSession, args: Namespace) -> None:
    """Show published photo counts and cursor changes for the latest polling runs."""
    seen_ids = _read_table_or_empty(spark, args.seen, schemas.SEEN_PHOTOS)
    cursors = _read_table_or_empty(spark, args.cursors, schemas.AREA_CURSORS)
    runs = summarize_polling_runs(
        _read_pages(spark, args), seen_ids, cursors, options.build_ingest_policy(args)
    )
    runs.orderBy("finished_at", ascending=False).show(truncate=False)


def _add_filter_size_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--capacity",
        type=int,
        default=DEFAULT_CAPACITY,
        help="ids that a new filter holds (%(default)s)",
    )
    parser.add_argument(
        "--error-rate",
        type=float,
        default=DEFAULT_ERROR_RATE,
        help="the share of new photos that may be skipped (%(default)s)",
    )


def _add_pages_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--pages", required=True, metavar="PATH", help="the landed search replies"
    )
    parser.add_argument(
        "--raw-replies",
        action="store_true",
        help=f"they are not a Parquet table but files named {replies.FILE_NAME_FORMAT}",
    )


def _add_ingestion_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--areas", required=True, metavar="PATH", help="the search areas"
    )
    parser.add_argument(
        "--state", required=True, metavar="PATH", help="where runs keep state"
    )
    parser.add_argument(
        "--seen-filter",
        action="store_true",
        help="keep sent ids in a Bloom filter, not a list",
    )
    for add_group in (
        _add_filter_size_args,
        _add_initial_state_args,
        options.add_topic,
        options.add_policy,
    ):
        add_group(parser)


def _add_initial_state_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--seen", metavar="PATH", help="ids that the first run counts as sent"
    )
    parser.add_argument(
        "--cursors", metavar="PATH", help="cursors that the first run starts from"
    )


def _get_filter_config(args: Namespace) -> BloomFilterConfig | None:
    return (
        BloomFilterConfig(args.capacity, args.error_rate) if args.seen_filter else None
    )


def _build_ingestion(spark: SparkSession, args: Namespace) -> Ingestion:
    topic = options.topic(args)
    policy = options.build_ingest_policy(args)
    ingestion = Ingestion(spark, args.state, topic, policy, _get_filter_config(args))
    ingestion.adopt(
        _read_optional_table(spark, args.seen, schemas.SEEN_PHOTOS),
        _read_optional_table(spark, args.cursors, schemas.AREA_CURSORS),
    )
    return ingestion


def _read_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.raw_replies:
        return replies.read_response_files(spark, args.pages)
    return read_parquet(spark, args.pages, schemas.SEARCH_PAGES)


def _read_areas(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.areas, schemas.AREAS)


def _read_optional_table(
    spark: SparkSession, path: str | None, schema: str
) -> DataFrame | None:
    return None if path is None else read_parquet(spark, path, schema)


def _read_table_or_empty(
    spark: SparkSession, path: str | None, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(*filter(None, [path]))
