"""Deduplicate passages across a corpus using sliding windows of consecutive lines.

Implemented entirely with DataFrame operations that run in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.columns import (
    document_key,
    select_with_document_key,
    let,
    index_range,
    unique_column_name,
    sanitized_text,
    join_results,
)
from tagtide.llm.groups import disable_broadcast, with_group_aggregates
from tagtide.storage.scratch import Workspace, materialize

_TRIM_CHARS = " \t\x0b\x0c\r"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate line windows from ``text``, after the first occurrence of each.

    Lines are split on line feeds and compared after trimming ASCII whitespace. Windows skip blank
    lines, which are removed only if they fall inside a removed window. Occurrences are ordered by
    ``doc_id`` and then by position, so duplicates within a document also count, and every distinct
    line is retained at least once. Null ids sort last, and ties are broken by text hash. Rows with
    the same id and text are treated as one document: all are retained and get the same result.

    Adds ``removed_lines`` (merged, zero-based, inclusive ranges from ``first`` to ``last``) and the
    line count ``n_removed_lines``. A text becomes empty if all its lines are removed. Null texts
    and texts shorter than one window are unchanged. Texts are shuffled once, to join the ranges.
    """
    joined_df = join_results(
        docs, document_key(), _find_duplicate_ranges(docs, window, "removed_lines")
    )
    ranges = F.coalesce("removed_lines", F.array())
    return joined_df.withColumns(
        {
            "text": _remove_line_ranges(F.col("removed_lines")),
            "removed_lines": ranges,
            "n_removed_lines": F.size(_ranges_to_line_numbers(ranges)).cast("long"),
        }
    )


def deduplicate_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows left blank by removal."""
    ranges_col = unique_column_name(docs, "ranges")
    joined_df = join_results(
        docs, document_key(), _find_duplicate_ranges(docs, window, ranges_col)
    )
    deduped_df = joined_df.withColumn("text", _remove_line_ranges(F.col(ranges_col)))
    return deduped_df.filter(
        F.col(ranges_col).isNull() | F.col("text").rlike(r"\S")
    ).drop(ranges_col)


def _find_duplicate_ranges(docs: DataFrame, window: int, output_col: str) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one line")
    with Workspace() as workspace:
        windows = workspace.save(_hash_line_windows(docs, window))
        return disable_broadcast(
            materialize(_find_ranges_to_remove(windows).toDF("key", output_col))
        )


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window with its document key, line range and 128-bit hash."""

    def hash_window(lines: Column, start: Column) -> Column:
        window_lines = [lines[start + offset]["line"] for offset in range(window)]
        return F.struct(
            F.xxhash64(*window_lines).alias("high"),
            F.xxhash64(F.lit(1), *window_lines).alias("low"),
            lines[start]["number"].alias("first"),
            lines[start + (window - 1)]["number"].alias("last"),
        )

    numbered_lines = F.transform(
        F.split(sanitized_text(), "\n"),
        lambda line, line_number: F.struct(
            F.btrim(line, F.lit(_TRIM_CHARS)).alias("line"), line_number.alias("number")
        ),
    )
    windows = let(
        F.filter(numbered_lines, lambda entry: entry["line"] != ""),
        lambda lines: F.transform(
            index_range(F.size(lines) - (window - 1)),
            lambda start: hash_window(lines, start),
        ),
    )
    return select_with_document_key(docs, windows.alias("windows")).select(
        "key", F.inline("windows")
    )


def _find_ranges_to_remove(windows: DataFrame) -> DataFrame:
    """Return the merged ranges to remove per document. Array size is bounded by its line count."""
    position = F.struct("key", "first")
    duplicates_df = with_group_aggregates(
        windows,
        ["high", "low"],
        [F.min(position).alias("earliest"), F.count("*").alias("occurrences")],
        spread=position,
        having=F.col("occurrences") > 1,
    )
    return (
        duplicates_df.filter(position != F.col("earliest"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("covered"))
        .select("key", let(F.col("covered"), _merge_ranges))
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. The input must be sorted."""

    def has_gap_before(index: Column) -> Column:
        has_gap = F.get(ranges, index)["first"] > F.get(ranges, index - 1)["last"] + 1
        return F.coalesce(has_gap, F.lit(True))

    return F.zip_with(
        F.filter(ranges, lambda _, index: has_gap_before(index)),
        F.filter(ranges, lambda _, index: has_gap_before(index + 1)),
        lambda first_range, last_range: F.struct(
            first_range["first"].alias("first"), last_range["last"].alias("last")
        ),
    )


def _ranges_to_line_numbers(ranges: Column) -> Column:
    return F.flatten(
        F.transform(ranges, lambda span: F.sequence(span["first"], span["last"]))
    )


def _remove_line_ranges(ranges: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            index_range(F.size(lines)), _ranges_to_line_numbers(ranges)
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(ranges.isNull(), F.col("text")).otherwise(
        let(F.split(sanitized_text(), "\n"), join_remaining_lines)
    )
