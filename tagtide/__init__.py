"""Tag trends by place and time: photo ingestion, window counts and reports on Spark."""

from tagtide.settings import IngestPolicy, Windows

__all__ = ["IngestPolicy", "Windows"]
