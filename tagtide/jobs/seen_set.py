"""A persistent, exact set of the photo ids published so far."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagtide import schemas
from tagtide.operators.joins import filter_by_batch_keys
from tagtide.operators.pages import new_photos
from tagtide.storage.scratch import cached
from tagtide.storage.upserts import KeyedTable


class SeenIdTable:
    """An append-only table of ids under ``path``, written one sorted batch at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, schemas.SEEN_PHOTOS, ["photo_id"])

    def read(self) -> DataFrame:
        """Return each ``photo_id`` with the ``batch`` that added it."""
        return self._table.history()

    def among(self, photos: DataFrame) -> DataFrame:
        """Return the seen ids that occur in ``photos``. Small batches do not shuffle the table."""
        return filter_by_batch_keys(self.read(), photos, ["photo_id"])

    def first_unseen(self, photos: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the first row by ``order_by`` for each photo that is not in the table."""
        return new_photos(photos, self.among(photos), order_by)

    def add(self, new_ids: DataFrame) -> int:
        """Add ids that are known to be distinct and new, and return the batch number."""
        return self._table.upsert(new_ids.select("photo_id").orderBy("photo_id"))

    def merge(self, photos: DataFrame) -> int:
        """Add only the unseen ids in ``photos``, and return the batch number."""
        ids = photos.select("photo_id")
        if not self._table.exists():
            return self.add(ids.distinct())
        with cached(ids):
            return self.add(
                ids.distinct().join(self.among(ids), "photo_id", "left_anti")
            )

    def compact(self) -> None:
        """Compact the table into one sorted directory, so that a lookup opens fewer files."""
        self._table.compact()
