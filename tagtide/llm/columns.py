"""Column expressions and DataFrame helpers shared by the corpus operators."""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def document_key() -> Column:
    """Return a non-null join and sort key for documents, even with null or duplicate ids.

    Documents sort by id, nulls last, and then by text hash. Rows with the same id and text share
    a key.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    )


def select_with_document_key(docs: DataFrame, array_col: Column) -> DataFrame:
    """Select each document's ``key`` and an array column that the caller will explode.

    Both pass through a generator. Otherwise codegen may rehash the text for every element, and the
    filter inferred from the explode would evaluate the array twice.
    """
    return docs.select(
        F.inline(F.array(F.struct(document_key().alias("key"), array_col)))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, which is empty unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for n in itertools.count() if (name := f"{prefix}_{n}") not in existing
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing any column with the same name."""
    temp_col = unique_column_name(df, "result")
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``df`` on the ``key`` expression, adding its non-key columns.

    ``results`` must hold unique join keys in its ``key`` column. Unmatched rows get nulls.
    """
    key_col = unique_column_name(df, "key")
    result_col = unique_column_name(df, "found")
    nested_results = results.select(
        F.col("key").alias(key_col),
        F.struct(*results.drop("key").columns).alias(result_col),
    )
    joined = df.withColumn(key_col, key).join(nested_results, key_col, "left")
    return expand_struct(joined, F.col(result_col)).drop(key_col, result_col)
