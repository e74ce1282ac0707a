"""The ingestion job: publish one message for each photo that has not been published before."""

import logging
import posixpath
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions.times import parse_time
from tagtide.jobs.seen_filter import BloomFilterConfig, ScalableBloomFilter
from tagtide.jobs.seen_set import SeenIdTable
from tagtide.operators import cursors, pages, search
from tagtide.operators.joins import filter_by_batch_keys
from tagtide.operators.messages import encode_events
from tagtide.settings import IngestPolicy
from tagtide.sources.topics import Topic
from tagtide.storage import files
from tagtide.storage.scratch import Workspace, cached, materialize_with_metric
from tagtide.storage.tables import VersionedTable
from tagtide.storage.upserts import KeyedTable

log = logging.getLogger(__name__)

_PAGE_SIZES_SCHEMA = (
    "page_id bigint, disposition string, listed bigint, rejected bigint"
)
_PAGE_REPORT_SCHEMA = f"{_PAGE_SIZES_SCHEMA}, new_photos bigint, repeats bigint"
_RUN_EVENTS_SCHEMA = f"{schemas.EVENT}, page_id bigint"


class IngestionState:
    """Ingestion state stored under ``path``: the ``seen`` ids, ``page_report`` and ``cursors``.

    With ``filter_size``, the ids are stored in a Bloom filter, which is far smaller than the exact
    set but skips a few new photos as false positives. Existing state cannot switch between the two.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        filter_size: BloomFilterConfig | None = None,
    ):
        self._spark = spark
        subpath = partial(posixpath.join, path)
        self._runs_path = subpath("runs")
        if files.exists(spark, subpath("seen" if filter_size else "seen-filter")):
            raise ValueError(
                f"{path} keeps its ids the other way; changing would send them again"
            )
        self.seen = (
            ScalableBloomFilter(spark, subpath("seen-filter"), *filter_size)
            if filter_size
            else SeenIdTable(spark, subpath("seen"))
        )
        self.page_report = page_report_table(spark, path)
        self.cursors = cursor_table(spark, path)

    def next_run(self) -> int:
        return (self.cursors.versions.latest() or 0) + 1

    def run_path(self, run: int, *output: str) -> str:
        """Return the path of a run's directory, or of an output in it such as ``events``."""
        return posixpath.join(self._runs_path, str(run), *output)

    def has_prepared(self, run: int, *output: str) -> bool:
        return files.exists(self._spark, self.run_path(run, *output))


class Ingestion(IngestionState):
    """Ingestion runs that share a topic and the state saved under ``state_path``.

    A run has three steps. *Prepare* writes all its outputs to ``runs/N``. *Publish* sends its
    events. *Save* commits its state: the ``seen`` set, the ``page_report`` and, last, the
    ``cursors``. The last two steps use only the prepared outputs and are idempotent, and any
    unfinished run is completed before a new one starts, so a crash never loses or resends a photo.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_path: str,
        topic: Topic,
        policy: IngestPolicy = IngestPolicy(),
        filter_size: BloomFilterConfig | None = None,
    ):
        super().__init__(spark, state_path, filter_size)
        self._topic = topic
        self._policy = policy

    def adopt(
        self, seen_ids: DataFrame | None, saved_cursors: DataFrame | None = None
    ) -> None:
        """Import the state of a legacy system. Does nothing if this job already has state."""
        if not self.cursors.exists():
            if seen_ids is not None:
                self.seen.merge(seen_ids)
            self.cursors.replace(
                self.cursors.read() if saved_cursors is None else saved_cursors, 0
            )

    def ingest_pages(
        self,
        raw_pages: DataFrame,
        areas: DataFrame,
        order_by: Sequence[str] = pages.FETCH_ORDER,
    ) -> int | None:
        """Ingest the unprocessed pages and return the run number, or None if there are none."""
        self.finish()
        self.prepare_pages(raw_pages, areas, order_by)
        return self.finish()

    def ingest_catalog(self, catalog: DataFrame, areas: DataFrame) -> int:
        """Ingest a catalog incrementally from each area's cursor and return the run number."""
        self.finish()
        self.prepare_catalog(catalog, areas)
        return self.finish()

    def prepare_pages(
        self,
        raw_pages: DataFrame,
        areas: DataFrame,
        order_by: Sequence[str] = pages.FETCH_ORDER,
    ) -> None:
        """Prepare a run from pages, keeping the first entry of each new photo by ``order_by``."""
        unprocessed_pages = self._unhandled(raw_pages)
        if unprocessed_pages is None:
            return
        parsed = pages.clear_ok_page_bodies(
            pages.parse_pages(unprocessed_pages, self._policy)
        )
        with cached(parsed):
            entries = pages.valid_entries(parsed)
            unseen = self.seen.first_unseen(entries, order_by)
            self._prepare(
                events=pages.with_location(unseen, areas).select(
                    *schemas.EVENT_FIELDS, "page_id"
                ),
                cursors=self._cursors_after(areas, pages.explode_page_entries(parsed)),
                pages=pages.page_sizes(parsed),
                retries=pages.retry_list(parsed),
                dead_letters=pages.dead_letters(parsed),
                rejected=pages.rejected_entries(parsed),
            )

    def prepare_catalog(self, catalog: DataFrame, areas: DataFrame) -> None:
        """Prepare a run that assigns each new photo to the matching area with the smallest id."""
        search_areas = cursors.with_cursor(areas, self.cursors.read(), self._policy)
        matches = search.find_matching_photos(catalog, search_areas).select(
            "area_id", *schemas.EVENT_FIELDS
        )
        with cached(matches):
            unseen = self.seen.first_unseen(matches, ["area_id"])
            self._prepare(
                events=unseen.fillna("", "tags"),
                cursors=self._cursors_after(areas, matches),
            )

    def publish(self) -> int | None:
        """Publish the prepared run unless already published. Return its number, if there is one."""
        run = self.next_run()
        if not self.has_prepared(run):
            return None
        if not self.has_prepared(run, "published"):
            label = files.read_text_file(self._spark, self.run_path(run, "label"))
            self._topic.publish(
                encode_events(self._prepared(run, "events", _RUN_EVENTS_SCHEMA)), label
            )
            files.write_text_file(self._spark, self.run_path(run, "published"), label)
        return run

    def finish(self) -> int | None:
        """Publish and save the prepared run, if there is one, and return its number."""
        resumed = self.has_prepared(self.next_run(), "published")
        run = self.publish()
        if run is not None:
            self._save(run, resumed)
            sent_count = self._prepared(run, "events", _RUN_EVENTS_SCHEMA).count()
            log.info(
                "Ingestion run %d has sent %d photos; see %s.",
                run,
                sent_count,
                self.run_path(run),
            )
        return run

    def _unhandled(self, raw_pages: DataFrame) -> DataFrame | None:
        """Return pages missing from the report, or None. Finding their id range reads no bodies."""
        if not self.page_report.exists():
            return None if raw_pages.isEmpty() else raw_pages
        processed_pages = filter_by_batch_keys(
            self.page_report.history(), raw_pages, ["page_id"]
        )
        unprocessed_pages = raw_pages.join(processed_pages, "page_id", "left_anti")
        min_id, max_id = unprocessed_pages.agg(
            F.min("page_id"), F.max("page_id")
        ).first()
        if min_id is None:
            return None
        # Pages usually arrive in order, so a range filter suffices and avoids joining page bodies.
        in_range = F.col("page_id").between(min_id, max_id)
        is_interleaved = not self.page_report.history().filter(in_range).isEmpty()
        return (unprocessed_pages if is_interleaved else raw_pages).filter(in_range)

    def _cursors_after(self, areas: DataFrame, photos: DataFrame) -> DataFrame:
        saved = self.cursors.read()
        advanced = cursors.advance_cursors(
            cursors.with_cursor(areas, saved, self._policy), photos
        )
        return cursors.upsert_cursors(saved, advanced)

    def _prepare(self, **outputs: DataFrame) -> None:
        run = self.next_run()

        def write_outputs(directory: str) -> None:
            label = f"run-{run}-{uuid.uuid4().hex}"
            files.write_text_file(
                self._spark, posixpath.join(directory, "label"), label
            )
            self._side_by_side(
                partial(df.write.parquet, posixpath.join(directory, name))
                for name, df in outputs.items()
            )

        files.AtomicDirectoryWriter(self._spark, self._runs_path).commit(
            str(run), write_outputs
        )

    def _save(self, run: int, resumed: bool) -> None:
        """Commit a published run's state. If ``resumed``, the seen set may already have its ids."""
        events = self._prepared(run, "events", _RUN_EVENTS_SCHEMA)
        writes = [partial(self.seen.merge if resumed else self.seen.add, events)]
        if self.has_prepared(run, "pages"):
            report = pages.page_yields(
                self._prepared(run, "pages", _PAGE_SIZES_SCHEMA), events
            )
            writes.append(partial(self.page_report.upsert, report))
        self._side_by_side(writes)
        self.cursors.replace(self._prepared(run, "cursors", schemas.AREA_CURSORS), run)

    def _prepared(self, run: int, output: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(self.run_path(run, output))

    def _side_by_side(self, writes: Iterable[Callable[[], None]]) -> None:
        """Run independent Spark jobs concurrently, so that small ones use idle cores."""
        with_session = inheritable_thread_target(self._spark)
        with ThreadPoolExecutor() as pool:
            for future in [pool.submit(with_session(write)) for write in writes]:
                future.result()


def page_report_table(spark: SparkSession, state_path: str) -> KeyedTable:
    """Return the table of rejected, new and duplicate photo counts per processed page."""
    return KeyedTable(
        spark, posixpath.join(state_path, "pages"), _PAGE_REPORT_SCHEMA, ["page_id"]
    )


def cursor_table(spark: SparkSession, state_path: str) -> VersionedTable:
    """Return the table of per-area cursors, versioned by run number."""
    return VersionedTable(
        spark, posixpath.join(state_path, "cursors"), schemas.AREA_CURSORS
    )


def summarize_polling_runs(
    raw_pages: DataFrame,
    seen_ids: DataFrame,
    saved_cursors: DataFrame,
    policy: IngestPolicy = IngestPolicy(),
) -> DataFrame:
    """Return the finish time, new photo count and cursor for each area and polling run."""
    run_keys = ["area_id", "run_id"]
    page_columns = ["page_id", "fetched_at"]
    with Workspace() as workspace:
        entries = workspace.save(
            pages.explode_page_entries(pages.parse_pages(raw_pages, policy)).drop(
                "tags"
            )
        )
        sent_photos = pages.new_photos(
            entries.filter(F.col("fault").isNull()), seen_ids
        )
        max_taken_at = F.max(parse_time(F.col("date_taken"))).alias("latest")
        runs = (
            raw_pages.select(*run_keys, *page_columns)
            .join(entries.groupBy("page_id").agg(max_taken_at), "page_id", "left")
            .join(sent_photos.groupBy("page_id").count(), "page_id", "left")
            .groupBy(*run_keys)
            .agg(
                F.max("fetched_at").alias("finished_at"),
                F.zeroifnull(F.sum("count")).alias("sent_photos"),
                F.max("latest").alias("latest"),
            )
        )
        report, sent_count = materialize_with_metric(
            cursors.compute_cursors_per_run(runs, saved_cursors, policy),
            F.zeroifnull(F.sum("sent_photos")),
        )
    log.info("The polling runs have sent %d photos.", sent_count)
    return report


def parse_run_number(label: Column) -> Column:
    """Extract the ingestion run number from a message label."""
    return F.regexp_extract(label, r"^run-(\d+)-", 1).try_cast("int")
