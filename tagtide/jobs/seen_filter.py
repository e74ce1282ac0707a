"""A persistent Bloom filter of seen photo ids that uses about three bytes per id."""

import dataclasses
import json
import logging
import posixpath
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from tagtide.operators import bloom
from tagtide.operators.ranking import first_per_key
from tagtide.storage import files
from tagtide.storage.scratch import materialize
from tagtide.storage.tables import Versions

log = logging.getLogger(__name__)

DEFAULT_CAPACITY = 10_000
DEFAULT_ERROR_RATE = 0.001

_METADATA_FILE = "_layers.json"
_GROWTH_FACTOR = 4
_TIGHTENING_RATIO = 0.9


class BloomFilterConfig(NamedTuple):
    """A filter's initial capacity in ids, and its maximum false positive rate."""

    capacity: int = DEFAULT_CAPACITY
    error_rate: float = DEFAULT_ERROR_RATE


@dataclasses.dataclass(frozen=True)
class _BloomFilterLayer:
    """Metadata for one fixed-size Bloom filter, including the version that stores its blocks."""

    capacity: int
    block_count: int
    ids: int = 0
    version: int | None = None
    checksum: int | None = None


class ScalableBloomFilter:
    """A scalable Bloom filter (Almeida et al., 2007) stored as tables under ``path``.

    When a layer is full, a larger one with a lower false positive rate is added, so the combined
    rate stays within ``error_rate``. If the saved filter is missing or corrupt, it starts empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        capacity: int = DEFAULT_CAPACITY,
        error_rate: float = DEFAULT_ERROR_RATE,
    ):
        if capacity < 1 or not 0 < error_rate < 1:
            raise ValueError("capacity must be positive and error_rate between 0 and 1")
        self._spark = spark
        self._capacity = capacity
        self._error_rate = error_rate
        self._versions = Versions(spark, path)
        self._layers = self._load()

    def is_empty(self) -> bool:
        return not self._layers

    def unseen(self, photos: DataFrame) -> DataFrame:
        """Return the unseen photos. About ``error_rate`` of them are dropped as false positives."""
        for layer in self._layers:
            photos = bloom.absent_ids(self._blocks(layer), photos, layer.block_count)
        return photos

    def first_unseen(self, photos: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the first row by ``order_by`` for each photo that is not in the filter."""
        return self.unseen(first_per_key(photos, "photo_id", order_by))

    def merge(self, photos: DataFrame) -> None:
        """Add only the unseen ids in ``photos``, so that duplicates do not use up capacity."""
        self.add(self.unseen(photos.select("photo_id").distinct()))

    def add(self, photos: DataFrame) -> None:
        """Add each ``photo_id`` and save the filter. Only the newest layer is rewritten."""
        count = photos.count()
        if not count:
            return
        *full_layers, layer = self._with_room_for(count)
        version = (self._versions.latest() or 0) + 1
        blocks = bloom.add_ids(self._blocks(layer), photos, layer.block_count)

        def write_version(directory: str) -> None:
            metrics = Observation()
            blocks.observe(metrics, bloom.checksum().alias("checksum")).write.parquet(
                directory
            )
            id_count = layer.ids + count
            checksum = metrics.get["checksum"]
            updated = dataclasses.replace(
                layer, ids=id_count, version=version, checksum=checksum
            )
            metadata = json.dumps(
                [dataclasses.asdict(entry) for entry in (*full_layers, updated)]
            )
            files.write_text_file(
                self._spark, posixpath.join(directory, _METADATA_FILE), metadata
            )

        self._layers = self._read_header(self._versions.add(write_version, version))

    def admit(self, photos: DataFrame) -> DataFrame:
        """Add the distinct unseen ids in ``photos`` to the filter and return them."""
        new_ids = materialize(self.unseen(photos.select("photo_id").distinct()))
        self.add(new_ids)
        return new_ids

    def _with_room_for(self, count: int) -> list[_BloomFilterLayer]:
        layers = self._layers
        if layers and layers[-1].ids + count <= layers[-1].capacity:
            return layers
        capacity = max(
            count, layers[-1].capacity * _GROWTH_FACTOR if layers else self._capacity
        )
        error_rate = (
            self._error_rate
            * (1 - _TIGHTENING_RATIO)
            * _TIGHTENING_RATIO ** len(layers)
        )
        return [
            *layers,
            _BloomFilterLayer(capacity, bloom.blocks_needed(capacity, error_rate)),
        ]

    def _load(self) -> list[_BloomFilterLayer]:
        version = self._versions.latest()
        if version is None:
            return []
        directory = self._versions.folder(version)
        layers = self._read_header(directory)
        if layers and all(map(self._is_intact, layers)):
            return layers
        log.warning("The seen filter in %s is damaged; starting a new one.", directory)
        return []

    def _read_header(self, directory: str) -> list[_BloomFilterLayer]:
        metadata = files.read_text_file(
            self._spark, posixpath.join(directory, _METADATA_FILE)
        )
        try:
            return [_BloomFilterLayer(**fields) for fields in json.loads(metadata)]
        except (TypeError, ValueError):
            return []

    def _is_intact(self, layer: _BloomFilterLayer) -> bool:
        if not files.exists(self._spark, self._versions.folder(layer.version)):
            return False
        readable_blocks = self._blocks(layer, ignoreCorruptFiles=True)
        return readable_blocks.agg(bloom.checksum()).first()[0] == layer.checksum

    def _blocks(self, layer: _BloomFilterLayer, **options: bool) -> DataFrame:
        paths = [] if layer.version is None else [self._versions.folder(layer.version)]
        return (
            self._spark.read.schema(bloom.BLOCK_SCHEMA)
            .options(**options)
            .parquet(*paths)
        )
