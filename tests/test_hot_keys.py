"""Tests for operators that handle data skew by splitting a hot key across tasks."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tagtide.operators.joins import join_totals, filter_by_batch_keys
from tagtide.operators.ordering import with_preceding_max, with_row_number
from tests.rows import make_df, get_plan_text, collect_sorted


@pytest.fixture
def many_tasks(spark):
    """Return a session that keeps even small inputs in multiple shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_row_numbers_are_consecutive_across_partitions(many_tasks):
    group_sizes = [(None, 150), ("hot", 700), ("small", 3)]
    expected = [
        (key, 10 * row_number, row_number)
        for key, size in group_sizes
        for row_number in range(1, size + 1)
    ]
    df = make_df(
        many_tasks, Random(1).sample(expected, len(expected)), "key string, time int"
    )
    assert collect_sorted(with_row_number(df, ["key"], ["time"], "number")) == expected


def test_running_max_carries_across_partitions(many_tasks):
    rng = Random(2)
    levels = [time + rng.choice([0, 0, -50, 200]) for time in range(600)]
    df = make_df(
        many_tasks, rng.sample(list(enumerate(levels)), 600), "time int, level int"
    )
    result = collect_sorted(with_preceding_max(df, ["time"], "level", "highest"))
    assert [preceding_max for *_, preceding_max in result] == [
        None,
        *accumulate(levels[:-1], max),
    ]


def test_join_totals_uses_skew_join_for_hot_key(many_tasks):
    many_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    many_tasks.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    many_tasks.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    df = many_tasks.range(20_000).withColumn(
        "key", F.least("id", F.lit(100)).cast("string")
    )
    joined_df = (
        join_totals(df, df.groupBy("key").count(), "key")
        .groupBy("key", "count")
        .max("id")
    )
    assert max(joined_df.collect(), key=lambda row: row["count"]) == (
        "100",
        19_900,
        19_999,
    )
    assert "skew=true" in get_plan_text(joined_df)


@pytest.mark.parametrize("limit, is_broadcast", [(10_000, True), (100, False)])
def test_batch_is_broadcast_only_within_size_limit(spark, limit, is_broadcast):
    schema = "one string, two string"
    table_df = make_df(spark, [("a", None), ("a", "x"), ("b", "x"), ("c", "x")], schema)
    batch_df = make_df(spark, [("a", None), ("c", "x"), ("c", "x")], schema)
    matched_df = filter_by_batch_keys(table_df, batch_df, ["one", "two"], limit)
    assert collect_sorted(matched_df) == [("a", None), ("c", "x")]
    assert (
        "strategy=broadcast" in get_plan_text(matched_df, "extended")
    ) == is_broadcast
