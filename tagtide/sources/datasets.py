"""Input table readers. Schemas are explicit, so an empty directory yields an empty DataFrame."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tagtide import schemas
from tagtide.storage import files

TABLE_SCHEMAS = {
    "search_areas": schemas.AREAS,
    "area_cursors": schemas.AREA_CURSORS,
    "search_pages": schemas.SEARCH_PAGES,
    "seen_photos": schemas.SEEN_PHOTOS,
    "photo_messages": schemas.MESSAGES,
    "photo_events": schemas.ARCHIVED_EVENTS,
    "stored_tag_counts": schemas.TAG_COUNTS,
    "photo_catalog": schemas.CATALOG,
    "mood_labels": schemas.MOOD_LABELS,
    "tag_moods": schemas.TAG_MOODS,
}


def table_path(data_dir: str, table: str) -> str:
    return posixpath.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table from ``data_dir``. The first micro-batch contains all existing rows."""
    return stream_parquet(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream Parquet files as they arrive under a directory, or stream a single file."""
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so match the file with a glob.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, "{" + file_name + "}")
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(path)
