"""Corpus input tables, each stored as NAME.parquet in the corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.sources.datasets import read_parquet, table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read only a table's ``CORPUS_SCHEMAS`` columns. An empty directory yields no rows."""
    return read_parquet(spark, table_path(data_dir, table), CORPUS_SCHEMAS[table])


def in_fold(fold: int, of: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string modulo ``of`` is ``fold``. Null for null ids."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
