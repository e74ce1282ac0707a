"""Read raw search responses, saved one per file by a poller, as a table of search pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FILE_NAME_FIELDS = {
    "page_id": "bigint",
    "run_id": "bigint",
    "area_id": "bigint",
    "call_no": "int",
    "attempt": "int",
}

FILE_NAME_FORMAT = "_".join(f"<{field}>" for field in _FILE_NAME_FIELDS) + ".json"

_READ_OPTIONS = {
    "wholetext": True,
    "recursiveFileLookup": True,
    "pathGlobFilter": "_".join("[0-9]*" for _ in _FILE_NAME_FIELDS) + ".json",
}


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files matching ``FILE_NAME_FORMAT`` under ``path``, using their mtime as ``fetched_at``."""
    return _responses_to_pages(spark.read.text(path, **_READ_OPTIONS))


def stream_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream files matching ``FILE_NAME_FORMAT`` as they arrive under ``path``."""
    return _responses_to_pages(spark.readStream.text(path, **_READ_OPTIONS))


def _responses_to_pages(responses: DataFrame) -> DataFrame:
    file_name_parts = F.split("_metadata.file_name", r"[_.]")
    file_name_columns = [
        file_name_parts[index].cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(_FILE_NAME_FIELDS.items())
    ]
    fetched_at = F.col("_metadata.file_modification_time")
    return responses.select(
        *file_name_columns, fetched_at.alias("fetched_at"), F.col("value").alias("body")
    )
