"""Small test tables covering many edge cases. All data, including malformed text, is synthetic."""

import json
import math
from random import Random

from tagtide.functions.times import DAY, HOUR
from tests.rows import (
    time_string_at,
    make_photo_entry,
    make_event,
    failure,
    datetime_at,
    make_message,
    make_page,
)

# The last two tags sort differently by code point than by UTF-16 code unit.
TAGS = [
    *("sun", "Sun", "sea", "rain", "fog", "", "café", "café", "CAFÉ", "a,b"),
    *(
        '"quoted"',
        "back\\slash",
        "tab\there",
        "two\nlines",
        "no break",
        "～",
        "\U0001f33f",
    ),
]
LOCATIONS = [("1.5", "2.5")] * 4 + [
    ("1.50", "2.5"),
    (None, "2.5"),
    (None, None),
    ("", ""),
]
INVALID_TIMES = [
    *(
        None,
        "",
        "0000-00-00 00:00:00",
        "2023-02-29 10:00:00",
        "2024-04-01T12:00:00",
        "2024-04-01",
    ),
    *(
        "2024-04-01 12:00:00.5",
        " 2024-04-01 12:00:00",
        "2024-04-01 12:00:00\n",
        "2024-4-1 1:2:3",
    ),
]
HISTORICAL_TIMES = [
    *("1969-12-31 23:59:58", "1970-01-01 00:00:02", "1888-06-01 08:00:00"),
    *("1582-10-10 12:00:00", "0001-01-02 12:00:00"),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[]",
    b'[{"tags":"sun"}]',
    b'{"tags":"su',
    b"\xff{}",
    b"{} {}",
]

MIDNIGHT_OFFSET = 12 * HOUR
# Daylight saving time starts in New York within 24 hours after this offset.
DST_START_DAY_OFFSET = -22 * DAY - 7 * HOUR

AREAS = [
    (1, "1.5", "2.5", 10, 2),
    (2, "1.50", "2.5", 10, 2),
    (3, "1.55", "2.55", 12, 1),
    (4, "-20", "179.99", 10, 2),
    (5, "-20", "-179.95", 10, 2),
    (6, "89.97", "10", 10, 2),
    (7, "0", "0", 0, 2),
    (8, "40", "-100", 9000, 2),
    (9, "91", "0", 10, 2),
    (10, "north", "", 10, 2),
    (11, "-60", "60", -1, 2),
]
CURSORS = [
    (1, f" \t{time_string_at(-10)}\r\n"),
    (2, "2024-04-01 12:0"),
    (3, None),
    (4, ""),
    (5, "2031-01-01 00:00:00"),
    (99, time_string_at(0)),
]
COORDINATES = [
    (1.5, 2.5),
    (1.52, 2.52),
    (-20.0, 179.99),
    (-20.0, -179.99),
    (89.98, -170.0),
    (0.0, 0.0),
]
INVALID_COORDINATES = [
    (None, 2.5),
    (1.5, None),
    (90.5, 0.0),
    (0.0, -181.0),
    (math.nan, 2.5),
    (1.5, math.inf),
]
BOUNDARY_COORDINATES = [(0.0, 0.0), (90.0, 180.0), (-90.0, -180.0), (-20.0, 180.0)]
MOODS = [("sun", 4), ("rain", -3), ("café", 1), ("Sun", -5), ("", 2), ("unused", 5)]


def make_edge_case_tables() -> dict[str, list]:
    """Return deterministic rows for every input table, keyed by table name."""
    rng = Random(7)
    catalog = _make_catalog(rng)
    labels = [True, False, None]
    return {
        "search_areas": AREAS,
        "area_cursors": CURSORS,
        "search_pages": _make_pages(rng),
        "seen_photos": [
            (photo_id,) for photo_id in ("1", "1", "2", "03", "17", "999999")
        ],
        "photo_messages": _make_messages(rng),
        "photo_events": _make_archived_events(rng),
        "stored_tag_counts": _make_stored_counts(rng),
        "photo_catalog": catalog,
        "mood_labels": [
            (photo["photo_id"], rng.choice(labels)) for photo in catalog[::2]
        ],
        "tag_moods": MOODS,
    }


def _random_tags(rng: Random) -> str | None:
    weights = [1 / rank for rank in range(1, len(TAGS) + 1)]
    tags = " ".join(rng.choices(TAGS, weights, k=rng.randint(0, 6)))
    return None if rng.random() < 0.08 else tags


def _random_time(rng: Random, offset_seconds: int) -> str | None:
    return (
        rng.choice(INVALID_TIMES + HISTORICAL_TIMES)
        if rng.random() < 0.15
        else time_string_at(offset_seconds)
    )


def _random_event(rng: Random, offset_seconds: int) -> dict:
    lat, lon = rng.choice(LOCATIONS)
    return make_event(
        _random_tags(rng),
        photo_id=rng.choice([None, "", *map(str, range(60))]),
        owner=rng.choice([None, "", "a", "a", "b", "c", "d"]),
        lat=lat,
        lon=lon,
        date_taken=_random_time(rng, offset_seconds),
    )


def _make_archived_events(rng: Random) -> list[dict]:
    base_offsets = [
        0,
        HOUR,
        MIDNIGHT_OFFSET,
        -DAY,
        -7 * DAY,
        -8 * DAY,
        DST_START_DAY_OFFSET,
        DST_START_DAY_OFFSET + 23 * HOUR,
    ]
    offsets = [rng.choice(base_offsets) + rng.randint(-70, 70) for _ in range(400)]
    rows = [
        _random_event(rng, offset) | {"arrived_at": datetime_at(offset // 50 * 50)}
        for offset in offsets
    ]
    many_tags = " ".join(f"t{i}" for i in range(40))
    chained_tag_pairs = [f"link{i} link{i + 1}" for i in range(3)]
    for tags in [many_tags, "sun link0", *chained_tag_pairs] * 3:
        rows.append(make_event(tags, arrived_at=datetime_at()))
    relocated_rows = [row | {"lat": str(i % 12)} for i, row in enumerate(rows[:40])]
    return rows + rows[:20] + relocated_rows


def _make_messages(rng: Random) -> list[dict]:
    ids = rng.sample(range(-50, 1000), 400)
    rows = []
    for _ in range(300):
        arrival_offset = MIDNIGHT_OFFSET + rng.randint(-150, 150)
        delay = rng.choice([0, 1, 2, 5, 5, 6, 30, 70, 400, 2 * DAY, -20])
        event = _random_event(rng, arrival_offset - delay)
        rows.append(
            make_message(ids.pop(), event, arrival_offset + rng.choice([0, 0.001]))
        )
    wrong_types_event = make_event(
        ["a", "b"],
        MIDNIGHT_OFFSET,
        photo_id=12,
        lat=12.5,
        owner=True,
        extra={"tags": "x"},
    )
    rows += [
        make_message(ids.pop(), event, MIDNIGHT_OFFSET)
        for event in (wrong_types_event, {}, {"TAGS": "sun"})
    ]
    rows += [
        make_message(ids.pop(), {}, MIDNIGHT_OFFSET) | {"value": payload}
        for payload in MALFORMED_PAYLOADS
    ]
    return rows + [row | {"message_id": ids.pop()} for row in rows[:30]]


def _make_pages(rng: Random) -> list[dict]:
    bodies = [
        *(
            None,
            "",
            "[]",
            '{"photos": {"photo": [{"id": "70", "own',
            "{}",
            '{"photos": 3}',
        ),
        *map(failure, (10, 105, 100, 116, 7, None, "105")),
        json.dumps(
            {"stat": "fail", "code": 106, "photos": {"photo": [make_photo_entry("71")]}}
        ),
        json.dumps(
            {
                "stat": "FAIL",
                "photos": {"photo": [make_photo_entry("72", MIDNIGHT_OFFSET + 400)]},
            }
        ),
        json.dumps(
            {
                "code": "x",
                "photos": {"photo": [5, None, make_photo_entry(73, tags=["a"])]},
            }
        ),
    ]
    rows = []
    for page_id in range(70):
        events = [
            _random_event(rng, MIDNIGHT_OFFSET + rng.randint(-90, 90))
            for _ in range(page_id % 5)
        ]
        entries = [
            row | {"id": row["photo_id"], "datetaken": row["date_taken"]}
            for row in events
        ]
        request_metadata = {
            "area_id": rng.choice([1, 1, 2, 4, 10, 99]),
            "run_id": rng.randint(1, 4),
            "call_no": rng.randint(1, 3),
            "attempt": rng.randint(1, 4),
            "fetched_at": datetime_at(MIDNIGHT_OFFSET + rng.randint(-5, 5)),
        }
        body_override = (
            {"body": bodies[page_id % len(bodies)]} if page_id < 2 * len(bodies) else {}
        )
        rows.append(make_page(page_id, *entries, **request_metadata, **body_override))
    return [*rows, make_page(70, run_id=5, body=failure(10))]


def _make_stored_counts(rng: Random) -> list[tuple]:
    def make_row(start: int, location: tuple, tag: str, count: int) -> tuple:
        window = {"start": datetime_at(start), "end": datetime_at(start + 60)}
        return (
            time_string_at(start),
            time_string_at(start + 60),
            *location,
            tag,
            count,
            window,
        )

    starts = [MIDNIGHT_OFFSET + 5 * step for step in (-9, -3, -2, -1, 0, 1, 2, 4)]
    choices = (starts, LOCATIONS, TAGS, [1, 2, 3])
    rows = [make_row(*map(rng.choice, choices)) for _ in range(400)]
    rows += [make_row(start, (None, None), "steady", 9) for start in starts]
    rows += [
        (invalid_time, *make_row(0, LOCATIONS[0], "sun", 1)[1:])
        for invalid_time in ("", "soon", "soon")
    ]
    return [*rows, make_row(-DAY, ("7", "7"), "stale", 2**40)]


def _make_catalog(rng: Random) -> list[dict]:
    jittered_coords = [
        tuple(degrees + rng.uniform(-0.01, 0.01) for degrees in rng.choice(COORDINATES))
        for _ in range(300)
    ]
    random_coords = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    coords = (
        jittered_coords + random_coords + INVALID_COORDINATES + BOUNDARY_COORDINATES
    )
    return [
        {
            "photo_id": str(i),
            "owner": rng.choice("abc"),
            "tags": _random_tags(rng),
            "latitude": latitude,
            "longitude": longitude,
            "geo_context": rng.choice([None, 0, 1, 2, 2, 2]),
            "date_taken": _random_time(rng, rng.choice([-11, -10, 0, 0, DAY])),
            "uploaded_at": datetime_at(rng.choice([0, -20 * DAY])),
        }
        for i, (latitude, longitude) in enumerate(coords)
    ]
