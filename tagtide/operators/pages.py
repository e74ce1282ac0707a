"""Parse search API responses ("pages"), classify their status and extract their photos."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions.evaluation import evaluate_once
from tagtide.functions.strict_json import parse_object
from tagtide.operators.ranking import first_per_key
from tagtide.settings import IngestPolicy

# Photo search error codes: transient errors that may succeed on retry, and permanent errors.
RETRYABLE_CODES = (10, 105, 106)
FATAL_CODES = (100, 111, 112, 114, 115, 116)

FETCH_ORDER = ("fetched_at", "page_id", "entry_no")
LANDING_ORDER = ("page_id", "entry_no")

_CALL_KEYS = ("area_id", "run_id", "call_no")
_RAW_ENTRIES_BODY_SCHEMA = "stat string, code int, photos struct<photo array<string>>"


def parse_pages(pages: DataFrame, policy: IngestPolicy = IngestPolicy()) -> DataFrame:
    """Add each page's ``disposition``, its error ``code`` and, on success, its ``entries``.

    The disposition is ``ok``; ``retry`` (``exhausted`` after the last attempt) for a malformed
    body or a transient error; ``stop`` for a fatal error; or ``unhandled`` for an unknown one.
    """
    response = F.col("reply")
    is_failed = response["stat"].eqNullSafe("fail")
    is_ok = response.isNotNull() & ~is_failed
    code = F.when(is_failed, response["code"])
    retry_disposition = F.when(
        F.col("attempt") < policy.max_attempts, "retry"
    ).otherwise("exhausted")
    disposition = (
        F.when(is_ok, "ok")
        .when(code.isNull() | code.isin(*RETRYABLE_CODES), retry_disposition)
        .when(code.isin(*FATAL_CODES), "stop")
        .otherwise("unhandled")
    )
    return pages.withColumn("reply", evaluate_once(_parse_body(F.col("body")))).select(
        *pages.columns,
        code.alias("code"),
        disposition.alias("disposition"),
        F.when(is_ok, response["photos"]["photo"]).alias("entries"),
    )


def is_ok_page() -> Column:
    """Return whether a parsed page's disposition is ``ok``."""
    return F.col("disposition") == "ok"


def clear_ok_page_bodies(parsed_pages: DataFrame) -> DataFrame:
    """Null out the bodies of successful pages, which need no inspection and dominate table size."""
    return parsed_pages.withColumn("body", F.when(~is_ok_page(), F.col("body")))


def strip_entry_details(parsed_pages: DataFrame) -> DataFrame:
    """Return successful pages with entry tags and dates nulled out, as counting needs neither."""
    null_string = F.lit(None).cast("string")
    entries = F.transform(
        "entries",
        lambda entry: entry.withField("tags", null_string).withField(
            "datetaken", null_string
        ),
    )
    return parsed_pages.filter(is_ok_page()).drop("body").withColumn("entries", entries)


def retry_list(parsed_pages: DataFrame) -> DataFrame:
    """Return the calls to retry."""
    return parsed_pages.filter(F.col("disposition") == "retry").drop("body", "entries")


def dead_letters(parsed_pages: DataFrame) -> DataFrame:
    """Return the failed pages that will not be retried, including their bodies."""
    return parsed_pages.filter(~F.col("disposition").isin("ok", "retry")).drop(
        "entries"
    )


def explode_page_entries(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per photo in a successful page, with any rejection reason in ``fault``."""
    entry = F.col("entry")
    return parsed_pages.select(
        "*", F.posexplode("entries").alias("position", "entry")
    ).select(
        "page_id",
        "area_id",
        "fetched_at",
        (F.col("position") + 1).alias("entry_no"),
        entry["id"].alias("photo_id"),
        entry["owner"].alias("owner"),
        F.coalesce(entry["tags"], F.lit("")).alias("tags"),
        entry["datetaken"].alias("date_taken"),
        _rejection_reason(entry).alias("fault"),
    )


def valid_entries(parsed_pages: DataFrame) -> DataFrame:
    """Return the entries that have both an id and an owner."""
    return (
        explode_page_entries(parsed_pages).filter(F.col("fault").isNull()).drop("fault")
    )


def rejected_entries(parsed_pages: DataFrame) -> DataFrame:
    """Return the entries that are missing an id or an owner."""
    return explode_page_entries(parsed_pages).filter(F.col("fault").isNotNull())


def with_location(entries: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the centre of each entry's area as ``lat`` and ``lon``; null for an unknown area."""
    return entries.join(
        areas.select("area_id", *schemas.LOCATION_KEYS), "area_id", "left"
    )


def new_photos(
    photos: DataFrame, seen: DataFrame, order_by: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Deduplicate photos by id, keeping the first by ``order_by``, and exclude those in ``seen``."""
    deduplicated = first_per_key(photos, "photo_id", order_by)
    return deduplicated.join(
        seen.select("photo_id").distinct(), "photo_id", "left_anti"
    )


def page_sizes(parsed_pages: DataFrame) -> DataFrame:
    """Count the ``listed`` and ``rejected`` entries of each page."""
    invalid_entries = F.filter(
        "entries", lambda entry: _rejection_reason(entry).isNotNull()
    )
    return parsed_pages.select(
        "page_id",
        "disposition",
        F.zeroifnull(F.array_size("entries")).cast("long").alias("listed"),
        F.zeroifnull(F.array_size(invalid_entries)).cast("long").alias("rejected"),
    )


def page_yields(entry_counts: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Split each page's count of valid entries into ``new_photos`` and duplicates (``repeats``)."""
    new_counts = new_entries.groupBy("page_id").agg(F.count("*").alias("new_photos"))
    return (
        entry_counts.join(new_counts, "page_id", "left")
        .fillna(0, "new_photos")
        .withColumn(
            "repeats", F.col("listed") - F.col("rejected") - F.col("new_photos")
        )
    )


def call_outcomes(parsed_pages: DataFrame) -> DataFrame:
    """Count the calls per area that succeeded on the first attempt, on a retry, or not at all."""
    calls = parsed_pages.groupBy(*_CALL_KEYS).agg(
        F.bool_or(is_ok_page() & (F.col("attempt") == 1)).alias("at_once"),
        F.max(F.when(is_ok_page(), F.col("fetched_at"))).alias("succeeded_at"),
    )
    succeeded = F.col("succeeded_at").isNotNull()
    return calls.groupBy("area_id").agg(
        F.count("*").alias("calls"),
        F.count_if("at_once").alias("first_try"),
        F.count_if(succeeded & ~F.col("at_once")).alias("recovered"),
        F.count_if(~succeeded).alias("lost"),
        F.max("succeeded_at").alias("last_success"),
    )


def open_retries(
    parsed_pages: DataFrame, policy: IngestPolicy = IngestPolicy()
) -> DataFrame:
    """Return calls whose pages are all marked ``retry``, with the next attempt number and due time.

    ``retry_list`` evaluates pages independently, so it also includes calls resolved by a later
    response.
    """
    delay = F.lit(timedelta(seconds=policy.retry_delay))
    calls = parsed_pages.groupBy(*_CALL_KEYS).agg(
        F.bool_and(F.col("disposition") == "retry").alias("is_open"),
        (F.max("attempt").cast("long") + 1).alias("next_attempt"),
        (F.max("fetched_at") + delay).alias("due_at"),
    )
    return calls.filter("is_open").drop("is_open")


def _rejection_reason(entry: Column) -> Column:
    return F.when(entry["id"].isNull(), "no_id").when(
        entry["owner"].isNull(), "no_owner"
    )


def _parse_body(body: Column) -> Column:
    """Parse a response body, returning null if it is not a JSON object.

    Nearly all bodies match the schema and are parsed once. The rest are reparsed entry by entry,
    so that a value of the wrong type becomes null without affecting other values.
    """

    def parse_entry(text: Column, variant: Column) -> Column:
        # As text, an object is indistinguishable from a string containing the same JSON.
        is_string = F.schema_of_variant(variant).eqNullSafe("STRING")
        return F.when(~is_string, parse_object(text, schemas.PAGE_ENTRY))

    def with_parsed_entries(raw_response: Column) -> Column:
        variants = F.try_variant_get(
            F.try_parse_json(body), "$.photos.photo", "array<variant>"
        )
        entries = F.zip_with(
            raw_response["photos"]["photo"],
            F.coalesce(variants, F.array()),
            parse_entry,
        )
        return raw_response.withField("photos.photo", entries)

    fallback = F.transform(
        F.array(F.from_json(body, _RAW_ENTRIES_BODY_SCHEMA)), with_parsed_entries
    )
    is_well_formed = parse_object(body, "stat string").isNotNull()
    return F.coalesce(
        parse_object(body, schemas.PAGE_BODY), F.when(is_well_formed, fallback[0])
    )
