"""The persistent Bloom filter."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tagtide.jobs.seen_filter import ScalableBloomFilter
from tagtide.plans.ingestion import approx_new_photos
from tagtide.plans.ingestion_sql import NEW_PHOTO_EVENTS
from tests.comparison import open_duckdb
from tests.rows import values


def make_photo_ids_df(spark, start, end):
    return spark.range(start, end).select(F.col("id").cast("string").alias("photo_id"))


def test_returns_only_new_photos_and_misses_few(spark, data_dir):
    new_ids = {row[0] for row in open_duckdb(data_dir).sql(NEW_PHOTO_EVENTS).fetchall()}
    admitted_ids = values(approx_new_photos(spark, data_dir), "photo_id")
    assert admitted_ids == sorted(new_ids.intersection(admitted_ids))
    assert len(new_ids) - len(admitted_ids) <= 3 + 0.002 * len(new_ids)


def test_admitted_ids_persist_across_runs(spark, output):
    assert (
        ScalableBloomFilter(spark, output).admit(make_photo_ids_df(spark, 0, 3)).count()
        == 3
    )
    assert values(
        ScalableBloomFilter(spark, output).admit(make_photo_ids_df(spark, 1, 5)),
        "photo_id",
    ) == ["3", "4"]
    assert (
        ScalableBloomFilter(spark, output)
        .admit(make_photo_ids_df(spark, 0, 5))
        .isEmpty()
    )


def test_false_positive_rate_stays_bounded_beyond_initial_capacity(spark, output):
    bloom_filter = ScalableBloomFilter(spark, output, capacity=1000)
    for start, end in [(0, 1000), (1000, 5000), (5000, 60_000)]:
        bloom_filter.add(make_photo_ids_df(spark, start, end))
    assert bloom_filter.unseen(make_photo_ids_df(spark, 0, 60_000)).isEmpty()
    assert bloom_filter.unseen(
        make_photo_ids_df(spark, 60_000, 260_000)
    ).count() >= 200_000 * (1 - 0.001)


@pytest.mark.parametrize("damaged", ["_layers.json", "part-*"])
def test_corrupt_filter_is_reset(spark, output, caplog, damaged):
    ScalableBloomFilter(spark, output).add(make_photo_ids_df(spark, 0, 3))
    for path in Path(output, "version=1").glob(damaged):
        path.write_bytes(b"made up to stand for a damaged file")
    assert (
        ScalableBloomFilter(spark, output).admit(make_photo_ids_df(spark, 0, 2)).count()
        == 2
    )
    assert "damaged" in caplog.text
    assert values(
        ScalableBloomFilter(spark, output).unseen(make_photo_ids_df(spark, 0, 3)),
        "photo_id",
    ) == ["2"]
