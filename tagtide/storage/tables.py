"""Versioned Parquet tables. Each write adds a version directory instead of overwriting one.

Commits are atomic, and a writer that is restarted with the same version number does not apply the
change twice. Each table supports a single writer at a time.
"""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtide.session import TABLE_DEFAULTS, session_defaults
from tagtide.storage import files

_VERSION_PREFIX = "version="
_RETAINED_VERSIONS = 5
_ROW_COUNT_FILE = "_receipt/rows"


class Versions:
    """Manages the ``version=N`` subdirectories of a path. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._writer = files.AtomicDirectoryWriter(spark, path)

    def numbers(self) -> list[int]:
        return sorted(
            map(
                _parse_version_number,
                files.list_paths(self._spark, self._path, f"{_VERSION_PREFIX}*"),
            )
        )

    def latest(self) -> int | None:
        return max(self.numbers(), default=None)

    def folder(self, version: int) -> str:
        return posixpath.join(self._path, f"{_VERSION_PREFIX}{version}")

    def add(self, write_fn: Callable[[str], None], version: int | None = None) -> str:
        """Commit a version (by default the next) using ``write_fn`` and return its directory."""
        if version is None:
            version = (self.latest() or 0) + 1
        with session_defaults(self._spark, TABLE_DEFAULTS):
            return self._writer.commit(f"{_VERSION_PREFIX}{version}", write_fn)

    def retire_old(self) -> None:
        """Delete versions written by this instance that fall outside the retention limit."""
        retained = self.numbers()[-_RETAINED_VERSIONS:]
        self._writer.retire_all_but(
            [f"{_VERSION_PREFIX}{version}" for version in retained]
        )


class VersionedTable:
    """A table in which each version is a full snapshot."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = schema
        self.versions = Versions(spark, path)

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        latest_paths = map(self.versions.folder, self.versions.numbers()[-1:])
        return self._spark.read.schema(self._schema).parquet(*latest_paths)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        self.versions.add(df.write.parquet, version)
        self.versions.retire_old()


class PartitionedTable:
    """A table partitioned by ``column``. Each partition is read from its latest version."""

    def __init__(self, spark: SparkSession, path: str, schema: str, column: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._column = column

    def exists(self) -> bool:
        return bool(self._current_folders())

    def read(self) -> DataFrame:
        """Read the current partitions, or return an empty DataFrame if there are none."""
        reader = self._spark.read.schema(self._schema)
        partition_paths = self._current_folders()
        if partition_paths:
            reader = reader.option("basePath", self._path)
        return reader.parquet(*partition_paths).drop("version")

    def replace_partitions(
        self, df: DataFrame, receipt: DataFrame | None = None
    ) -> None:
        """Atomically replace the partitions present in ``df``, leaving the others unchanged.

        ``receipt`` is metadata describing the inputs of this write, committed atomically with it.
        Superseded partitions then move to ``_replaced``, so a direct read sees only current rows.
        """

        def write_version(path: str) -> None:
            df.write.partitionBy(self._column).parquet(path)
            if receipt is not None:
                receipt.write.parquet(posixpath.join(path, _ROW_COUNT_FILE))

        Versions(self._spark, self._path).add(write_version)
        for stale_path in set(self._folders()).difference(self._current_folders()):
            version_name = posixpath.basename(posixpath.dirname(stale_path))
            archive_path = posixpath.join(self._path, files.REPLACED_DIR, version_name)
            files.move_into(self._spark, [stale_path], archive_path)

    def receipts(self) -> DataFrame | None:
        """Read the ``receipt`` metadata of all commits, or return None if there is none."""
        paths = files.list_paths(
            self._spark, self._path, f"{_VERSION_PREFIX}*/{_ROW_COUNT_FILE}"
        )
        return (
            self._spark.read.parquet(*paths, recursiveFileLookup=True)
            if paths
            else None
        )

    def _current_folders(self) -> list[str]:
        return list(
            {posixpath.basename(path): path for path in self._folders()}.values()
        )

    def _folders(self) -> list[str]:
        paths = files.list_paths(
            self._spark, self._path, f"{_VERSION_PREFIX}*/{self._column}=*"
        )
        return sorted(
            paths, key=lambda path: _parse_version_number(posixpath.dirname(path))
        )


def _parse_version_number(version_folder: str) -> int:
    return int(posixpath.basename(version_folder).removeprefix(_VERSION_PREFIX))
