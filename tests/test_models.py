"""Model accuracy on held-out data and behaviour on edge cases."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tagtide import schemas
from tagtide.models.tag_classifier import TagClassifier
from tagtide.models.themes import daily_theme_mix
from tagtide.plans import predictions
from tagtide.sources.datasets import table_path
from tests.event_log import bytes_moved, logging_events
from tests.rows import make_event, make_df, collect_sorted


def table(data_dir, name):
    return pd.read_parquet(table_path(data_dir, name))


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / num_negatives
    )


def test_mood_prediction_meets_auc_threshold(spark, large_sample_dir):
    scored_pdf = predictions.predict_photo_mood(spark, large_sample_dir).toPandas()
    labelled_pdf = scored_pdf.merge(table(large_sample_dir, "mood_labels")).dropna()
    assert (
        compute_roc_auc(labelled_pdf.p_happy, labelled_pdf.happy.astype(bool)) >= 0.76
    )


def test_geo_context_prediction_meets_auc_threshold(spark, large_sample_dir):
    scored_pdf = predictions.predict_geo_context(spark, large_sample_dir).toPandas()
    labelled_pdf = scored_pdf[scored_pdf.geo_context.isin([1, 2])]
    assert (
        compute_roc_auc(labelled_pdf.p_outdoors, labelled_pdf.geo_context == 2) >= 0.8
    )


def test_scores_every_non_training_photo_from_tags_only(spark, data_dir):
    catalog_pdf = table(data_dir, "photo_catalog")
    is_held_out = catalog_pdf.uploaded_at >= predictions.TRAIN_UNTIL
    for query, probability_col, expected_mask in [
        (predictions.predict_photo_mood, "p_happy", is_held_out),
        (
            predictions.predict_geo_context,
            "p_outdoors",
            is_held_out | ~catalog_pdf.geo_context.isin([1, 2]),
        ),
    ]:
        scored_pdf = query(spark, data_dir).toPandas().merge(catalog_pdf, on="photo_id")
        assert sorted(scored_pdf.photo_id) == sorted(
            catalog_pdf.photo_id[expected_mask]
        )
        assert scored_pdf[probability_col].between(0, 1).all()
        assert (
            scored_pdf.groupby("tags", dropna=False)[probability_col].nunique() == 1
        ).all()


def test_single_class_training_data_gives_constant_probability(spark):
    training_df = make_df(
        spark, [("a", True), ("a b", True), ("c", None)], "tags string, label boolean"
    )
    photos_df = make_df(
        spark, enumerate(["a", "a b", "c", "", None]), "photo_id int, tags string"
    )
    assert (
        len(
            set(
                collect_sorted(
                    TagClassifier.fit(training_df).score(photos_df, "p"), "p"
                )
            )
        )
        == 1
    )


def hourly_events(data_dir):
    events_pdf = table(data_dir, "photo_events").dropna(
        subset=["lat", "lon", "date_taken"]
    )
    has_valid_timestamp = events_pdf.date_taken.str.fullmatch(
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    )
    hourly_pdf = events_pdf[has_valid_timestamp].assign(
        hour_start=lambda pdf: pdf.date_taken.str[:13] + ":00:00"
    )
    hourly_pdf = hourly_pdf.groupby(["lat", "lon", "hour_start"], as_index=False).size()
    return (
        hourly_pdf,
        hourly_pdf[hourly_pdf.hour_start.between("2024-03-02", "2024-03-23")],
    )


def test_forecast_covers_one_week_per_training_location(spark, data_dir):
    _, training_pdf = hourly_events(data_dir)
    forecast = collect_sorted(predictions.forecast_photo_volume(spark, data_dir))
    forecast_hours = pd.date_range("2024-03-23", periods=168, freq="h")
    locations = sorted(set(zip(training_pdf.lat, training_pdf.lon)))
    assert [row[:3] for row in forecast] == [
        (*location, str(hour)) for location in locations for hour in forecast_hours
    ]
    assert all(0 <= expected_events < np.inf for *_, expected_events in forecast)


def test_forecast_outperforms_location_mean_baseline(spark, large_sample_dir):
    hourly_pdf, training_pdf = hourly_events(large_sample_dir)
    baseline_pdf = (
        (training_pdf.groupby(["lat", "lon"])["size"].sum() / (21 * 24))
        .rename("flat")
        .reset_index()
    )
    forecast_pdf = predictions.forecast_photo_volume(spark, large_sample_dir).toPandas()
    evaluation_pdf = (
        forecast_pdf.merge(baseline_pdf)
        .merge(hourly_pdf, how="left")
        .fillna({"size": 0})
    )
    squared_errors = (
        evaluation_pdf[["expected_events", "flat"]]
        .sub(evaluation_pdf["size"], axis=0)
        .pow(2)
        .sum()
    )
    assert squared_errors.expected_events <= 0.95 * squared_errors.flat


def check_clusters(spark, data_dir):
    """Check squared distances to centroids; return the within-cluster and total sums of squares."""
    events_pdf = table(data_dir, "photo_events").dropna(subset=["lat", "lon", "tags"])
    tag_counts = Counter(
        ((lat, lon), tag)
        for lat, lon, tags in zip(events_pdf.lat, events_pdf.lon, events_pdf.tags)
        for tag in set(tags.split(" ")) - {""}
    )
    locations_per_tag = Counter(tag for _, tag in tag_counts)
    vocabulary = [
        tag for tag, num_locations in locations_per_tag.items() if num_locations >= 5
    ]
    locations = sorted(
        {location for location, tag in tag_counts if locations_per_tag[tag] >= 5}
    )
    features = np.array(
        [[tag_counts[location, tag] for tag in vocabulary] for location in locations],
        float,
    )
    features /= np.linalg.norm(features, axis=1, keepdims=True)

    result = collect_sorted(predictions.cluster_locations(spark, data_dir))
    assert [row[:2] for row in result] == locations
    clusters, squared_distances = np.array([row[2:] for row in result]).T
    assert set(clusters) <= set(range(8))
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    assert squared_distances == pytest.approx(
        ((features - centroids) ** 2).sum(axis=1), abs=1e-6
    )
    return squared_distances.sum(), ((features - features.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    "folder, share", [("odd_dir", 1), ("sample_dir", 0.95), ("large_sample_dir", 0.92)]
)
def test_clustering_cost_improves_on_single_cluster_baseline(
    spark, request, folder, share
):
    clustering_cost, baseline_cost = check_clusters(
        spark, request.getfixturevalue(folder)
    )
    assert clustering_cost <= share * baseline_cost + 1e-9


def test_themes_are_labelled_with_distinctive_tags(spark):
    rows = [
        make_event("a sea sand wave", lat="coast"),
        make_event("a snow peak ski", lat="alps"),
    ] * 100
    theme_mix = collect_sorted(
        daily_theme_mix(make_df(spark, rows, schemas.EVENT), themes=2)
    )
    top_tags = {
        lat: set(tags.split()[:3])
        for _, lat, _, _, tags, share, _ in theme_mix
        if share > 0.7
    }
    assert top_tags == {
        "coast": {"sea", "sand", "wave"},
        "alps": {"snow", "peak", "ski"},
    }


def test_finds_theme_of_rare_tags_in_large_vocabulary(spark):
    rng, rows = np.random.default_rng(1), []
    for theme, num_tags, tag_frequency in [
        ("city", 2560, 12),
        ("farm", 2560, 12),
        ("rare", 800, 8),
    ]:
        tag_ids_per_photo = np.concatenate(
            [rng.permutation(num_tags) for _ in range(tag_frequency)]
        ).reshape(-1, 8)
        rows += [
            make_event(" ".join(f"{theme}{n}" for n in tag_ids), lat=theme)
            for tag_ids in tag_ids_per_photo
        ]
    theme_mix = daily_theme_mix(make_df(spark, rows, schemas.EVENT)).collect()
    rare_theme_rows = [
        row
        for row in theme_mix
        if all(tag.startswith("rare") for tag in row.theme_tags.split())
    ]
    shares = Counter()
    for row in rare_theme_rows:
        shares[row.lat] += row.share
    assert shares["rare"] > 0.9 and max(shares["city"], shares["farm"]) < 0.1


def test_themes_match_with_and_without_broadcast(spark, monkeypatch):
    rows = [
        make_event(f"a{n % 5} b{n % 7} c{n % 2}", lat=str(n % 2)) for n in range(70)
    ]

    def compute_shares() -> dict:
        theme_mix_df = daily_theme_mix(
            make_df(spark, rows, schemas.EVENT), themes=2, steps=2
        )
        return {(row.lat, row.theme_no): row.share for row in theme_mix_df.collect()}

    broadcast_shares = compute_shares()
    monkeypatch.setattr("tagtide.models.themes.BROADCAST_LIMIT_BYTES", 0)
    assert len(broadcast_shares) == 4 and compute_shares() == pytest.approx(
        broadcast_shares
    )


def test_theme_shares_sum_to_one_per_day_and_location(spark, odd_dir):
    theme_mix_df = predictions.tag_topics(spark, odd_dir)
    totals = collect_sorted(
        theme_mix_df.groupBy("taken_day", "lat", "lon").sum("share")
    )
    assert totals and [row[-1] for row in totals] == pytest.approx([1] * len(totals))


@pytest.mark.parametrize(
    "query", [predictions.cluster_locations, predictions.tag_topics]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_extra_training_iterations_do_not_shuffle_documents(spark, tmp_path):
    rows = [make_event(f"a{n % 19} b{n % 17} c{n % 13}") for n in range(4000)]
    transferred_bytes = []
    for steps in (1, 3):
        (log_dir := tmp_path / str(steps)).mkdir()
        with logging_events(spark, log_dir) as event_log:
            daily_theme_mix(make_df(spark, rows, schemas.EVENT), themes=2, steps=steps)
        transferred_bytes.append(bytes_moved(event_log))
    assert transferred_bytes[1] - transferred_bytes[0] < 8 * len(rows)


def test_themes_are_independent_of_block_size_and_checkpoint_interval(
    spark, monkeypatch
):
    rows = [make_event(f"a{n % 5} b{n % 3} c{n % 2}", lat=str(n % 2)) for n in range(5)]

    def compute_shares() -> dict:
        theme_mix_df = daily_theme_mix(
            make_df(spark, rows, schemas.EVENT), themes=2, steps=3
        )
        return {(row.lat, row.theme_no): row.share for row in theme_mix_df.collect()}

    single_block_shares = compute_shares()
    monkeypatch.setattr("tagtide.models.themes._LARGE_BLOCK", 1)
    monkeypatch.setattr("tagtide.models.themes._STEPS_PER_SAVE", 2)
    monkeypatch.setattr("tagtide.models.themes.BROADCAST_LIMIT_BYTES", 0)
    assert len(single_block_shares) == 4 and compute_shares() == pytest.approx(
        single_block_shares
    )
