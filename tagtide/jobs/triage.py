"""Jobs that quarantine invalid input for inspection. Each run writes to its own directory."""

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators import pages
from tagtide.operators.messages import decode_messages, validate_messages
from tagtide.settings import IngestPolicy
from tagtide.storage.scratch import materialize


def triage_pages(
    raw_pages: DataFrame, path: str, policy: IngestPolicy = IngestPolicy()
) -> DataFrame:
    """Write the tables ``retries`` and ``dead_letters``, and return every page's disposition."""
    parsed = pages.parse_pages(raw_pages, policy).drop("entries")
    parsed = materialize(pages.clear_ok_page_bodies(parsed))
    pages.retry_list(parsed).write.parquet(posixpath.join(path, "retries"))
    pages.dead_letters(parsed).write.parquet(posixpath.join(path, "dead_letters"))
    return parsed.select("page_id", "area_id", "attempt", "code", "disposition")


def quarantine(messages: DataFrame, path: str) -> DataFrame:
    """Partition messages into ``verdict=accepted`` and ``verdict=quarantined`` in one pass.

    Accepted messages are stored as decoded events. Quarantined ones keep their raw bytes, get a
    ``reason``, and are returned.
    """
    is_invalid = F.col("reason").isNotNull()
    validated = validate_messages(decode_messages(messages)).withColumns(
        {
            "value": F.when(is_invalid, F.col("value")),
            "verdict": F.when(is_invalid, "quarantined").otherwise("accepted"),
        }
    )
    validated.write.partitionBy("verdict").parquet(path)
    stored_messages = messages.sparkSession.read.schema(validated.schema).parquet(path)
    return stored_messages.filter(F.col("verdict") == "quarantined")
