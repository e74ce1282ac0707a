"""Accuracy of sketch-based approximations against exact results."""

import math

from pyspark.sql import functions as F

from tagtide.operators.sketches import heavy_hitter_tags, tag_reach
from tagtide.plans import trends, trends_sql
from tests.comparison import open_duckdb
from tests.rows import time_string_at, collect_sorted


def test_finds_all_heavy_hitters_within_error_bound(spark, data_dir):
    rows = open_duckdb(data_dir).sql(trends_sql.TAG_TOTALS_PER_LOCATION).fetchall()
    exact_counts = {(lat, lon, tag): count for lat, lon, tag, count, _ in rows}
    totals = {(lat, lon): total for lat, lon, _, _, total in rows}
    result = collect_sorted(trends.approx_heavy_tags(spark, data_dir))
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.01 * totals[key[:2]]
    }
    assert heavy_hitters <= {row[:3] for row in result}
    for lat, lon, tag, estimate, total in result:
        assert total == totals[lat, lon]
        assert (
            abs(estimate - exact_counts[lat, lon, tag])
            <= 0.005 * total
            <= exact_counts[lat, lon, tag]
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    tags = F.when(row_id % 100 == 0, "heavy").when(row_id % 250 == 1, "light")
    events_df = spark.range(200_000).select(
        F.lit("1").alias("lat"),
        F.lit("2").alias("lon"),
        F.coalesce(tags, row_id.cast("string")).alias("tags"),
    )
    ((tag, estimate),) = collect_sorted(
        heavy_hitter_tags(events_df), "tag", "approx_count"
    )
    assert tag == "heavy" and abs(estimate - 2000) <= 500


def test_weekly_reach_approximates_distinct_owner_count(spark, data_dir):
    rows = open_duckdb(data_dir).sql(trends_sql.WEEKLY_TAG_OWNERS).fetchall()
    owner_counts = {(tag, day): num_owners for tag, day, num_owners in rows}
    result = collect_sorted(trends.approx_weekly_tag_reach(spark, data_dir))
    assert [row[:2] for row in result] == sorted(owner_counts)
    for tag, day, estimate in result:
        exact_count = owner_counts[tag, day]
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_reach_stays_accurate_at_high_cardinality(spark):
    events_df = spark.range(300_000).select(
        (F.col("id") % 100_000).cast("string").alias("owner"),
        F.lit("sun").alias("tags"),
        F.lit(time_string_at()).alias("date_taken"),
    )
    ((estimate,),) = collect_sorted(tag_reach(events_df), "approx_owners")
    assert abs(estimate - 100_000) <= 5000


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    rows = open_duckdb(data_dir).sql(trends_sql.SORTED_DELAYS_PER_LOCATION).fetchall()
    delays_by_location = {(lat, lon): delays for lat, lon, delays in rows}
    result = collect_sorted(trends.approx_delay_percentiles(spark, data_dir))
    assert len(result) == len(delays_by_location)
    for lat, lon, count, *estimates in result:
        delays = delays_by_location[lat, lon]
        assert count == len(delays) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]
