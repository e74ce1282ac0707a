"""Row numbers and running maxima for groups too large to sort in one task.

Rows are range-partitioned by the sort order. Each partition is processed independently, and one
summary row per partition carries its result forward to later partitions. The summaries are
materialized so that Spark knows they are small and joins them without reshuffling the rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tagtide.operators.joins import join_null_safe
from tagtide.session import get_shuffle_partitions
from tagtide.storage.scratch import Workspace, materialize


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: the 1-based row number within each group, ordered by ``order_by``."""
    position_columns = {
        "slice": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    # A sort samples its input first, so unmaterialized input would be computed twice.
    with Workspace() as workspace:
        partitioned = materialize(
            workspace.save(df).orderBy(*keys, *order_by).withColumns(position_columns)
        )
    preceding_count = F.sum("size").over(
        _preceding_rows_frame(Window.partitionBy(*keys).orderBy("slice"))
    )
    offsets = materialize(
        partitioned.groupBy(*keys, "slice")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first"))
        .select(
            *keys,
            "slice",
            (F.zeroifnull(preceding_count) + 1 - F.col("first")).alias("shift")
        )
    )
    return join_null_safe(partitioned, offsets, [*keys, "slice"]).select(
        *df.columns, (F.col("serial") + F.col("shift")).alias(output_col)
    )


def with_preceding_max(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the maximum ``value_col`` of all preceding rows, null for the first row."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )
    preceding_maxima = materialize(
        partitioned.groupBy("slice")
        .agg(F.max(value_col).alias("highest"))
        .select(
            "slice",
            F.max("highest")
            .over(_preceding_rows_frame(Window.orderBy("slice")))
            .alias("carried"),
        )
    )
    local_max = F.max(value_col).over(
        _preceding_rows_frame(Window.partitionBy("slice").orderBy(*order_by))
    )
    # Hash partitioning would assign several ranges to some tasks and none to others.
    return (
        partitioned.repartitionById(get_shuffle_partitions(df.sparkSession), "slice")
        .withColumn("within", local_max)
        .join(preceding_maxima, "slice")
        .select(*df.columns, F.greatest("within", "carried").alias(output_col))
    )


def _preceding_rows_frame(window_spec: WindowSpec) -> WindowSpec:
    return window_spec.rowsBetween(Window.unboundedPreceding, -1)
