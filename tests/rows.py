"""Helpers for building test inputs and collecting results."""

import io
import itertools
import json
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.operators.messages import decode_messages, encode_events
from tagtide.settings import Windows
from tagtide.sources.datasets import TABLE_SCHEMAS, table_path
from tagtide.sources.topics import FolderTopic
from tagtide.streaming.sinks import StreamRun

BASE_TIME = datetime(2024, 4, 1, 12, tzinfo=UTC)


def datetime_at(seconds: float = 0) -> datetime:
    """Return the datetime ``seconds`` after ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=seconds)


def time_string_at(seconds: int = 0) -> str:
    """Return the timestamp ``seconds`` after ``BASE_TIME`` in the wire format."""
    return str(datetime_at(seconds).replace(tzinfo=None))


def make_event(tags: str | None = "sun", seconds: int = 0, **fields) -> dict:
    """Build an event for a photo taken ``seconds`` after ``BASE_TIME``."""
    return (
        dict(
            zip(
                schemas.EVENT_FIELDS,
                ("1", "o", tags, "1.5", "2.5", time_string_at(seconds)),
            )
        )
        | fields
    )


def make_message(message_id: int, fields: dict, seconds: float = 0) -> dict:
    value = json.dumps(fields).encode()
    return {
        "message_id": message_id,
        "arrived_at": datetime_at(seconds),
        "value": value,
    }


def make_photo_entry(photo_id: str | None, seconds: int = 0, **fields) -> dict:
    """Build a photo entry for a search response."""
    return {
        "id": photo_id,
        "owner": "o",
        "tags": "sun",
        "datetaken": time_string_at(seconds),
    } | fields


def make_page(page_id: int, *entries: dict, **fields) -> dict:
    """Build a successful search page for area 1, fetched ``page_id`` seconds after ``BASE_TIME``."""
    request_fields = {"run_id": 1, "area_id": 1, "call_no": 1, "attempt": 1}
    body = json.dumps({"stat": "ok", "photos": {"photo": entries}})
    return {
        "page_id": page_id,
        **request_fields,
        "fetched_at": datetime_at(page_id),
        "body": body,
    } | fields


def failure(code: int | None) -> str:
    """Return the JSON body of an error response."""
    return json.dumps({"stat": "fail", "code": code})


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def make_counts_df(spark: SparkSession, *counts: tuple[int, str, int]) -> DataFrame:
    """Create a tag counts DataFrame for one location from ``(start, tag, count)`` tuples.

    ``start`` is the window start in seconds after ``BASE_TIME``.
    """
    rows = [
        (
            time_string_at(start),
            time_string_at(start + 60),
            "1.5",
            "2.5",
            tag,
            count,
            (datetime_at(start), datetime_at(start + 60)),
        )
        for start, tag, count in counts
    ]
    return make_df(spark, rows, schemas.TAG_COUNTS)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write every table to ``data_dir`` as Parquet, leaving unspecified tables empty."""
    for table, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(table, []), schema),
            table_path(str(data_dir), table),
        )
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, selecting only ``columns`` if given."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    """Collect one column's values, sorted with nulls first."""
    return [value for (value,) in collect_sorted(df, column)]


def get_plan_text(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode=mode)
    return stdout.getvalue()


def compute_expected_counts(
    tag_events: Iterable[tuple[str, int]], windows: Windows = Windows()
) -> list[tuple]:
    """Compute the expected ``(window_start, tag, tag_count)`` rows in plain Python.

    Each event is a pair of space-separated tags and seconds after ``BASE_TIME``.
    """
    counts = Counter(
        (time_string_at(start), tag)
        for tags, seconds in tag_events
        for start in range(seconds - windows.length + 1, seconds + 1)
        if (datetime_at(start).timestamp() - windows.offset) % windows.slide == 0
        for tag in tags.split(" ")
    )
    return sorted((*key, count) for key, count in counts.items())


class TopicFeeder:
    """Publishes batches of test events to a topic and exposes the decoded stream."""

    def __init__(self, spark: SparkSession, topic: FolderTopic):
        self._spark = spark
        self._topic = topic
        self._numbers = itertools.count()
        self.events = decode_messages(topic.stream(spark))

    def send(self, *events: dict) -> None:
        messages_df = encode_events(
            make_df(self._spark, events, schemas.EVENT)
        ).coalesce(1)
        self._topic.publish(messages_df, f"shipment-{next(self._numbers)}")


def delete_last_commit(run: StreamRun) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the batch committed."""
    commits_dir = Path(run.checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _to_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
