"""Settings shared by the jobs."""

from dataclasses import dataclass
from datetime import datetime

TOP_K = 5


@dataclass(frozen=True)
class Windows:
    """Settings for event-time windows ``[start, start + length)``, in seconds.

    A window starts every ``slide`` seconds, aligned to ``offset`` seconds after the epoch. It
    closes when the watermark (the maximum event time minus ``lateness``) reaches its end.
    """

    length: int = 60
    slide: int = 5
    lateness: int = 5
    offset: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length:
            raise ValueError(
                f"slide must be from 1 to the length {self.length}, not {self.slide}"
            )
        if self.lateness < 0:
            raise ValueError(f"lateness must not be negative, but is {self.lateness}")


@dataclass(frozen=True)
class IngestPolicy:
    """Retry policy for search calls: maximum attempts and retry delay in seconds.

    An area with a missing or invalid cursor starts at ``default_cursor``.
    """

    max_attempts: int = 3
    retry_delay: int = 5
    default_cursor: str = "2011-01-01 00:00:00"

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError(
                f"max_attempts must be at least 1, but is {self.max_attempts}"
            )
        if (
            str(datetime.strptime(self.default_cursor, "%Y-%m-%d %H:%M:%S"))
            != self.default_cursor
        ):
            raise ValueError(
                f"{self.default_cursor!r} is not written as yyyy-MM-dd HH:mm:ss"
            )
