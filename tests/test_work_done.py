"""Tests for query scan and compute cost across all Spark jobs, including those before a checkpoint."""

import pytest
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.jobs.seen_set import SeenIdTable
from tagtide.plans import network, places
from tagtide.sources.datasets import read_table
from tagtide.storage import scratch
from tests.event_log import logging_events, rows_scanned
from tests.rows import make_df, values


@pytest.mark.parametrize(
    "query, scans", [(places.nearest_search_area, 2), (places.search_photos, 1)]
)
def test_catalog_scan_count(spark, sample_dir, tmp_path, query, scans):
    with logging_events(spark, tmp_path) as log:
        query(spark, sample_dir).toArrow()
    photo_count = read_table(spark, sample_dir, "photo_catalog").count()
    assert rows_scanned(log, "latitude") == scans * photo_count


def test_small_batches_avoid_full_scan_and_rewrite_of_seen_id_table(
    spark, output, tmp_path
):
    seen_table = SeenIdTable(spark, output)
    first_id = 5_000_000
    initial_count = 1_000_000
    ids_df = spark.range(first_id, first_id + initial_count).selectExpr(
        "string(id) AS photo_id"
    )
    seen_table.add(ids_df.repartition(4))
    initial_files = set(seen_table.read().inputFiles())
    with logging_events(spark, tmp_path) as log:
        for batch_index in range(20):
            new_ids = [
                str(first_id + initial_count + 100 * batch_index + offset)
                for offset in range(100)
            ]
            existing_ids = [
                str(first_id + 49_999 * batch_index),
                str(first_id + 12_345),
            ][: batch_index % 3]
            batch_df = make_df(
                spark,
                [(photo_id,) for photo_id in existing_ids + new_ids],
                schemas.SEEN_PHOTOS,
            )
            assert values(seen_table.among(batch_df), "photo_id") == sorted(
                existing_ids
            )
            seen_table.add(batch_df.filter(F.col("photo_id") >= new_ids[0]).coalesce(1))
    assert 0 < rows_scanned(log, "photo_id") < initial_count / 25
    assert initial_files < set(seen_table.read().inputFiles())
    seen_table.compact()
    assert (
        seen_table.read().count() == initial_count + 2000
        and initial_files.isdisjoint(seen_table.read().inputFiles())
    )


def test_iterative_query_cleans_up_intermediate_results(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    network.tag_centrality(spark, odd_dir).toArrow()
    assert len(list(tmp_path.iterdir())) == 1
