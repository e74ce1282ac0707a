"""File and directory operations for any Hadoop-compatible file system."""

import posixpath
import time
import uuid
from collections.abc import Callable, Iterable
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Holds superseded output until its owner deletes it. Spark's readers skip this directory.
REPLACED_DIR = "_replaced"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List paths under ``folder`` that match a glob pattern; empty if ``folder`` is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, posixpath.join(folder, pattern))
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted base names of paths under ``folder`` that match a glob pattern."""
    return sorted(map(posixpath.basename, list_paths(spark, folder, pattern)))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if exists(spark, target):
        raise FileExistsError(target)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def move_into(spark: SparkSession, paths: Iterable[str], folder: str) -> None:
    """Move files or directories into ``folder``, preserving their base names."""
    make_dirs(spark, folder)
    for path in paths:
        rename(spark, path, posixpath.join(folder, posixpath.basename(path)))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, paths: Iterable[str]) -> None:
    """Set the modification time of all ``paths`` to the same current timestamp."""
    now_ms = time.time_ns() // 1_000_000
    for path in paths:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.setTimes(hadoop_path, now_ms, -1)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file. Return None if it is missing or fails checksum verification."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
            return None


class AtomicDirectoryWriter:
    """Writes subdirectories of ``parent`` atomically.

    Each is written to a hidden staging path and then renamed, so the file system must support
    atomic directory renames. The writer tracks the directories it created and deletes only those.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._made: set[str] = set()

    def commit(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a staging path that does not exist yet; rename it to ``name``."""
        staging_path = posixpath.join(self._parent, f"_staging-{uuid.uuid4().hex}")
        target_path = posixpath.join(self._parent, name)
        try:
            write_fn(staging_path)
            rename(self._spark, staging_path, target_path)
        except Exception:
            _delete_dir(self._spark, staging_path)
            raise
        self._made.add(name)
        return target_path

    def retire_all_but(self, names: list[str]) -> None:
        """Delete the subdirectories that this writer committed, except ``names``."""
        for name in self._made.difference(names):
            _delete_dir(self._spark, posixpath.join(self._parent, name))
        self._made.intersection_update(names)


class UniqueDirectory:
    """A subdirectory of ``parent`` with a generated unique name, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self._spark = spark
        self._path = posixpath.join(parent, f"{purpose}-{uuid.uuid4().hex}")

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        _delete_dir(self._spark, self._path)


def _delete_dir(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
