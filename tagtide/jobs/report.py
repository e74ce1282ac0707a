"""The report job: print the top tags per stored window and location, and write them as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.ranking import top_tags
from tagtide.operators.sizing import tasks_for_rows
from tagtide.schemas import COUNT_KEY, LOCATION_KEYS
from tagtide.session import session_defaults
from tagtide.settings import TOP_K
from tagtide.storage.replacing import ReplaceableFolder

COUNTS_VIEW = "photo_tags"

# A count row takes one or two bytes on disk, but about a hundred when buffered for a shuffle.
_SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}
_REPORT_SCHEMA = (
    "window_start string, lat string, lon string, tag string, tag_count bigint"
)
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null is written as an empty field and an empty string as "". Spark's reader distinguishes them
# only with a custom nullValue. This sentinel contains spaces, so it cannot collide with a tag.
_CSV_NULL_SENTINEL = " no value "


def select_top_tags(
    spark: SparkSession, k: int = TOP_K, view: str = COUNTS_VIEW
) -> DataFrame:
    """Return the top ``k`` stored rows per location and window, sorted by location, newest first.

    Range partitioning by location and time lets the ranking and the sort share one shuffle.
    """
    counts = spark.table(view).select(*COUNT_KEY, "tag_count")
    range_keys = [*LOCATION_KEYS, F.desc("window_start")]
    partitioned = counts.repartitionByRange(
        tasks_for_rows(spark, counts.count()), *range_keys
    )
    top_counts = top_tags(partitioned, [*LOCATION_KEYS, "window_start"], k).select(
        *counts.columns
    )
    return top_counts.orderBy(*range_keys, F.desc("tag_count"), "tag")


def write_report(
    counts: DataFrame,
    report_path: str,
    k: int = TOP_K,
    show_rows: int = 20,
    gzip: bool = False,
) -> str:
    """Overwrite the CSV report under ``report_path`` and return that path.

    The previous report is kept until the new one is complete. The counts stay registered as the
    temp view ``photo_tags``. With ``gzip``, the files are compressed and end in ``.csv.gz``.
    """
    spark = counts.sparkSession
    counts.createOrReplaceTempView(COUNTS_VIEW)
    report_dir = ReplaceableFolder(spark, report_path)
    with session_defaults(spark, _SMALL_SPLITS_CONF):
        writer = select_top_tags(spark, k).write.option(
            "compression", "gzip" if gzip else "none"
        )
        report_dir.replace(writer.options(**_CSV_OPTIONS).csv)
    if show_rows:
        counts.printSchema()
        _read_csv(spark, report_dir.current_files()[:1]).show(show_rows, truncate=False)
    return report_path


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Read the current report."""
    report_files = ReplaceableFolder(spark, report_path).current_files()
    if not report_files:
        raise FileNotFoundError(f"no report has been written to {report_path}")
    return _read_csv(spark, report_files)


def _read_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    reader = spark.read.schema(_REPORT_SCHEMA).options(**_CSV_OPTIONS)
    return reader.csv(paths, multiLine=True, nullValue=_CSV_NULL_SENTINEL)
