"""Encoding, decoding and quarantining messages. The malformed payloads are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.jobs.triage import quarantine
from tagtide.operators.events import (
    get_first_event_per_photo,
    explode_tags_with_position,
)
from tagtide.operators.messages import decode_messages, encode_events
from tagtide.plans.messages import encode_photo_messages
from tagtide.schemas import EVENT_FIELDS
from tagtide.sources.datasets import read_table
from tests.odd_tables import MALFORMED_PAYLOADS
from tests.rows import (
    make_event,
    make_df,
    datetime_at,
    make_message,
    collect_sorted,
    values,
)

MALFORMED_JSON = [
    b"{'tags': 'sun'}",
    b'{"tags": "sun",}',
    b'{"tags": "sun"} x',
    b'{"tags": "sun"}, {}',
    b'{"tags": "sun"}]}',
    b'{"tags": "sun"}, null]}',
    b'{"photo_id":"1"},null],"x":[1',
    b'{"photo_id":"1"},{"seal":"guessed"}],"x":[1',
    b'{"tags": "raw\nbreak"}',
    b'{"lat": NaN}',
    b'{"tags": "\xe9"}',
    b'"sun"',
    b"12",
]


def decoded(spark, *payloads):
    return decode_messages(
        make_df(spark, [(payload,) for payload in payloads], "value binary")
    )


def test_payload_other_than_single_json_object_decodes_to_nulls(spark):
    decoded_df = decoded(spark, *MALFORMED_PAYLOADS, *MALFORMED_JSON)
    assert values(decoded_df.filter("well_formed"), "value") == []
    assert set(collect_sorted(decoded_df, *EVENT_FIELDS)) == {(None,) * 6}


def test_non_string_values_decode_to_json_text(spark):
    payload = b' {"lat": 12.5, "tags": ["a", "b"], "owner": null, "photo_id": 7, "Lon": "1"}\n'
    assert collect_sorted(
        decoded(spark, payload, b"{}"), "well_formed", *EVENT_FIELDS
    ) == [
        (True, None, None, None, None, None, None),
        (True, "7", None, '["a","b"]', "12.5", None, None),
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(*[st.none() | st.text()] * 6), min_size=20))
def test_events_round_trip_through_encode_and_decode(spark, rows):
    events_df = make_df(spark, rows, schemas.EVENT)
    encoded_df = encode_events(events_df).select(
        F.col("message").cast("binary").alias("value")
    )
    assert collect_sorted(decode_messages(encoded_df), *EVENT_FIELDS) == collect_sorted(
        events_df
    )


def test_archived_events_encode_as_single_line_json_with_all_fields(spark, data_dir):
    messages = collect_sorted(encode_photo_messages(spark, data_dir))
    records = [
        json.loads(payload) | {"arrived_at": arrived_at}
        for _, arrived_at, payload in messages
    ]
    assert all(list(record) == [*EVENT_FIELDS, "arrived_at"] for record in records)
    assert not any("\n" in payload or "\r" in payload for _, _, payload in messages)
    archive_df = read_table(spark, data_dir, "photo_events")
    assert collect_sorted(
        make_df(spark, records, schemas.ARCHIVED_EVENTS)
    ) == collect_sorted(archive_df)


def test_tags_split_only_on_spaces_and_keep_empty_tokens(spark):
    tag_strings = [None, "", " a  b\tc"]
    events_df = make_df(
        spark, [make_event(tags, photo_id=tags) for tags in tag_strings], schemas.EVENT
    )
    tokens = [
        row[1:]
        for row in collect_sorted(
            explode_tags_with_position(events_df), "photo_id", "tag_no", "tag"
        )
    ]
    assert tokens == [(1, ""), (1, ""), (2, "a"), (3, ""), (4, "b\tc")]


def test_first_event_per_photo_selects_whole_row_with_nulls_last(spark):
    rows = [
        make_event("later", owner="a", arrived_at=datetime_at(1)),
        make_event("nobody's", owner=None, arrived_at=datetime_at(0)),
        make_event("kept", owner="z", arrived_at=datetime_at(0)),
        make_event(photo_id=None, arrived_at=datetime_at(0)),
    ]
    result_df = get_first_event_per_photo(make_df(spark, rows, schemas.ARCHIVED_EVENTS))
    assert collect_sorted(result_df, "owner", "tags", "copies") == [("z", "kept", 3)]


def test_quarantine_preserves_raw_bytes_and_accepts_valid_messages(spark, output):
    rows = [
        make_message(1, make_event("")),
        make_message(2, {}) | {"value": b"\xff"},
        make_message(3, make_event(None, date_taken="today")),
        make_message(4, make_event(None, photo_id=None)),
        make_message(5, make_event(photo_id=None, lat=None)),
        make_message(6, make_event(lon=None)),
    ]
    quarantined_df = quarantine(make_df(spark, rows, schemas.MESSAGES), output)
    assert collect_sorted(quarantined_df, "message_id", "reason", "countable") == [
        (2, "malformed", False),
        (3, "bad_date", False),
        (4, "no_tags", False),
        (5, "no_photo_id", True),
        (6, "no_location", True),
    ]
    assert values(quarantined_df, "value") == sorted(row["value"] for row in rows[1:])
    accepted_df = spark.read.parquet(f"{output}/verdict=accepted")
    assert collect_sorted(accepted_df, *EVENT_FIELDS) == [
        tuple(make_event("").values())
    ]
