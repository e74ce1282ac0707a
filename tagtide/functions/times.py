"""Photo capture times: serialized as ``yyyy-MM-dd HH:mm:ss``, processed as epoch seconds.

All functions are independent of the session and system time zones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: Column) -> Column:
    """Parse a UTC timestamp in the exact wire format to epoch seconds; return null if invalid."""
    timestamp = F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    return (timestamp - _epoch()).cast("long")


def format_time(seconds: Column) -> Column:
    """Convert epoch seconds to a wire-format string."""
    return _to_utc_timestamp_ntz(seconds).cast("string")


def format_time_of_day(seconds: Column) -> Column:
    """Return ``HH:mm:ss`` with a leading space. Uses lookups, which are faster than formatting."""

    def lookup_part(template: str, unit: int, period: int) -> Column:
        labels = F.split(
            F.lit(",".join(map(template.format, range(period // unit)))), ","
        )
        return F.get(labels, (F.pmod(seconds, F.lit(period)) / unit).cast("int"))

    return F.concat(
        lookup_part(" {:02}:", HOUR, DAY),
        lookup_part("{:02}:", MINUTE, HOUR),
        lookup_part("{:02}", 1, MINUTE),
    )


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round ``number`` down to the nearest multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))


def period_index(seconds: Column, length: int) -> Column:
    """Return the index of the ``length``-second period containing a time, counted from the epoch."""
    return F.floor(seconds / length)


def to_utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(period_index(seconds, DAY).cast("int"))


def to_local_date(seconds: Column, timezone: str) -> Column:
    """Convert epoch seconds to the local date in ``timezone``."""
    return F.convert_timezone(
        F.lit("UTC"), F.lit(timezone), _to_utc_timestamp_ntz(seconds)
    ).cast("date")


def seconds_after(timestamp: Column, seconds: Column) -> Column:
    """Return the time from epoch time ``seconds`` to ``timestamp``, in fractional seconds."""
    return (F.unix_micros(timestamp) - seconds * 1_000_000) / 1_000_000


def _to_utc_timestamp_ntz(seconds: Column) -> Column:
    return _epoch() + seconds.cast("interval second")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01'")
