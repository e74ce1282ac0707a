"""Schemas for messages, search responses and the input tables."""

LOCATION_KEYS = ("lat", "lon")

EVENT_FIELDS = ("photo_id", "owner", "tags", "lat", "lon", "date_taken")
EVENT = ", ".join(f"{field} string" for field in EVENT_FIELDS)

PAGE_ENTRY = "id string, owner string, tags string, datetaken string"
PAGE_BODY = f"stat string, code int, photos struct<photo array<struct<{PAGE_ENTRY}>>>"

AREAS = "area_id bigint, lat string, lon string, radius_km int, geo_context int"
AREA_CURSORS = "area_id bigint, min_taken_date string"
SEARCH_PAGES = (
    "page_id bigint, run_id bigint, area_id bigint, call_no int, attempt int, "
    "fetched_at timestamp, body string"
)
SEEN_PHOTOS = "photo_id string"
MESSAGES = "message_id bigint, arrived_at timestamp, value binary"
ARCHIVED_EVENTS = f"{EVENT}, arrived_at timestamp"
TAG_COUNTS = (
    "window_start string, window_end string, lat string, lon string, tag string, "
    "tag_count bigint, time_window struct<start timestamp, end timestamp>"
)
CATALOG = (
    "photo_id string, owner string, title string, tags string, latitude double, "
    "longitude double, geo_context int, date_taken string, uploaded_at timestamp"
)
MOOD_LABELS = "photo_id string, happy boolean"
TAG_MOODS = "tag string, score int"

WINDOW_KEY = ("window_start", *LOCATION_KEYS)
COUNT_KEY = (*WINDOW_KEY, "tag")

# Partition column for streaming output tables with one partition per micro-batch.
BATCH_COLUMN = "batch"
