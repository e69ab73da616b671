"""Tests for the models, using held-out data or NumPy reference implementations."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, fetch_rows
from tests.tables import GATEWAYS, LOOKUP, time_at, make_df, record
from wiretally.functions.times import timestamp_ntz_literal
from wiretally.models import anomalies, categories, forecast, queries, segments
from wiretally.sources.catalog import Table
from wiretally.sources.datasets import load_all


def test_segments_are_compact_and_report_correct_centroid_distances(spark, medium_dir):
    counts = defaultdict(dict)
    sql = """SELECT radius_user_name, category, count(*) FROM category_records
        WHERE radius_user_name IS NOT NULL GROUP BY ALL"""
    for subscriber, category, hits in fetch_rows(medium_dir, sql):
        counts[subscriber][category] = hits
    rows = queries.subscriber_segments(spark, medium_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(s, sum(c.values())) for s, c in counts.items()]
    )

    category_names = sorted(
        {category for category_hits in counts.values() for category in category_hits}
    )
    shares = np.array(
        [
            [counts[row[0]].get(name, 0) / row.hits for name in category_names]
            for row in rows
        ]
    )
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [shares[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances.tolist())
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.6 * np.sum(
        (shares - shares.mean(axis=0)) ** 2
    )


def test_new_subscribers_are_assigned_using_saved_centroids(spark, database):
    def make_shares(*requests):
        edr = make_df(
            spark, "edr", [record(subscriber=s, header=h) for s, h in requests]
        )
        return segments.compute_category_shares(
            edr, make_df(spark, "content_types", LOOKUP)
        )

    table = Table(f"{database}.means")
    training_shares = make_shares(
        ("a", "text/css"), ("", "TEXT/HTML"), ("c", "video/mp4"), (None, "image/png")
    )
    assignments = {
        row[0]: row.segment
        for row in segments.learn_segments(training_shares, table).collect()
    }
    assert (
        assignments.keys() == {"a", "", "c"}
        and assignments["a"] == assignments[""] != assignments["c"]
    )

    new_shares = make_shares(
        *[("new", "video/mp4")] * 3, ("new", "font/woff"), ("new", None)
    )
    expected = [("new", 4, assignments["c"], math.hypot(0.25, 0.25))]
    assert_rows_equal(segments.assign_segments(new_shares, table.read(spark)), expected)


_CATEGORIES_BY_TYPE_SQL = (
    "SELECT content_type, list(category) FROM type_categories GROUP BY ALL"
)


def test_held_out_type_predictions_meet_accuracy_threshold(spark, small_dir):
    type_categories = dict(fetch_rows(small_dir, _CATEGORIES_BY_TYPE_SQL))
    rows = (
        queries.categorize_unknown_types(spark, small_dir)
        .filter("kind = 'held_out'")
        .collect()
    )
    assert (
        np.mean(
            [
                row.predicted_category in type_categories[row.content_type]
                for row in rows
            ]
        )
        >= 0.8
    )


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_held_out_and_unknown_types_get_category_seen_in_training(spark, data_dir):
    type_categories = fetch_rows(data_dir, _CATEGORIES_BY_TYPE_SQL)
    held_out = dict(sorted(type_categories)[4::5])
    training_categories = {
        category
        for key, labels in type_categories
        if key not in held_out
        for category in labels
    }
    known_types = {
        key for (key,) in fetch_rows(data_dir, "SELECT content_type FROM content_types")
    }
    sql = "SELECT content_type, count(*) FROM records WHERE content_type <> '' GROUP BY ALL"
    hits = dict(fetch_rows(data_dir, sql))

    rows = queries.categorize_unknown_types(spark, data_dir).collect()
    expected = [(key, "held_out", hits.get(key, 0)) for key in held_out]
    expected += [
        (key, "unknown", count) for key, count in hits.items() if key not in known_types
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(
        row.predicted_category in training_categories and 0 <= row.confidence <= 1
        for row in rows
    )


_LABELS_SQL = """SELECT record_id, category FROM records LEFT JOIN (
    SELECT content_type, min(category) AS category FROM type_categories
    GROUP BY ALL HAVING count(*) = 1
) USING (content_type)"""


def test_inferred_categories_halve_majority_class_baseline_errors(spark, small_dir):
    training_labels = [
        category
        for id_, category in fetch_rows(small_dir, _LABELS_SQL)
        if category and id_ % 5
    ]
    majority_class = max(set(training_labels), key=training_labels.count)
    predictions = queries.infer_missing_category(spark, small_dir).filter(
        "true_category is not null"
    )
    pairs = [
        (row.true_category, row.predicted_category) for row in predictions.collect()
    ]
    errors = sum(actual != predicted for actual, predicted in pairs)
    assert 2 * errors <= sum(actual != majority_class for actual, _ in pairs)


def test_non_training_records_get_category_seen_in_training(spark, awkward_dir):
    labels = fetch_rows(awkward_dir, _LABELS_SQL)
    training_categories = {
        category for id_, category in labels if category is not None and id_ % 5
    }
    rows = queries.infer_missing_category(spark, awkward_dir).collect()
    expected = [
        (id_, category) for id_, category in labels if category is None or id_ % 5 == 0
    ]
    assert_rows_equal([row[:2] for row in rows], expected)
    assert {row.predicted_category for row in rows} <= training_categories


def test_model_learns_rare_host_from_single_example(spark, tmp_path):
    common = make_df(
        spark, "edr", [record(1), record(1), record(1, header="video/mp4")]
    )
    common = common.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    ).drop("copy")
    rare_url = "http://rare.test/x"
    rare_records = [
        record(2, url=rare_url, header="video/mp4"),
        record(3, url=rare_url, header=None),
    ]
    edr = common.union(make_df(spark, "edr", [*rare_records, record(4, header=None)]))
    lookup = make_df(spark, "content_types", LOOKUP)
    model_path = str(tmp_path / "model")
    categories.train_category_model(edr, lookup, model_path)
    predictions = categories.infer_missing_category(edr, lookup, model_path)
    assert_rows_equal(predictions, [(3, None, "video"), (4, None, "text")])


def test_training_without_labels_raises_value_error(spark, tmp_path):
    edr = make_df(spark, "edr", [record()])
    lookup = make_df(spark, "content_types", [])
    with pytest.raises(ValueError, match="no labelled example"):
        categories.train_category_model(edr, lookup, str(tmp_path / "model"))


@pytest.mark.parametrize("data_dir", ["small", "medium"], indirect=True)
def test_forecast_error_is_within_tolerance_of_baseline(spark, data_dir):
    sql = "SELECT ggsn_name, hour_start, count(*) FROM gateway_records GROUP BY ALL"
    hits = {
        (name, hour): count for name, hour, count in fetch_rows(data_dir, sql) if hour
    }
    forecast_start = datetime(2024, 1, 3)
    expected = []
    for name in {name for name, hour in hits if hour < forecast_start}:
        for hour in (forecast_start + timedelta(hours=h) for h in range(24)):
            counts = [
                hits.get((name, hour - timedelta(days=lag)), 0) for lag in range(7)
            ]
            expected.append((name, hour, counts[0], sum(counts[1:]) / 6))

    rows = queries.gateway_load_forecast(spark, data_dir).collect()
    assert_rows_equal([row[:4] for row in rows], expected)
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    assert np.all(np.isfinite(predicted) & (predicted >= 0))
    assert np.sum((predicted - actual) ** 2) <= 1.25 * np.sum((baseline - actual) ** 2)


def test_forecast_ignores_records_on_or_after_forecast_date(spark, awkward_dir):
    edr, gateways = load_all(spark, awkward_dir, "edr", "gateways")
    forecast_date = date(2024, 3, 11)
    history = edr.filter(F.col("start_time") < timestamp_ntz_literal(forecast_date))
    with_future, without_future = (
        forecast.gateway_load_forecast(records, gateways, forecast_date).drop(
            "actual_hits"
        )
        for records in (edr, history)
    )
    assert_rows_equal(with_future, without_future)


def test_forecast_reproduces_constant_daily_pattern(spark):
    edr = make_df(
        spark, "edr", [record(start=time_at(days=-lag)) for lag in (1, 1, 2, 2, 3, 3)]
    )
    predictions = forecast.gateway_load_forecast(
        edr, make_df(spark, "gateways", GATEWAYS), time_at().date()
    )
    assert_rows_equal(
        predictions.filter("forecast_hits > 0"), [("gw-a", time_at(), 0, 1.0, 2.0)]
    )


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_scores_are_squared_mahalanobis_distances(spark, data_dir):
    daily_usage = fetch_rows(
        data_dir,
        """SELECT radius_user_name, usage_date, count(*), sum(greatest(down, 0)),
            sum(greatest(up, 0)), count(DISTINCT nullif(domain_name, ''))
        FROM records WHERE radius_user_name IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL""",
    )
    features = np.log1p(np.array([row[2:] for row in daily_usage], dtype=float))
    centred = features - features.mean(axis=0)
    scores = np.sum(
        centred @ np.linalg.inv(np.cov(features.T, bias=True)) * centred, axis=1
    )
    expected = [
        (*row[:2], score, score > 18.47)
        for row, score in zip(daily_usage, scores.tolist())
    ]
    assert_rows_equal(queries.unusual_subscribers(spark, data_dir), expected)


def test_singular_covariance_uses_pseudo_inverse(spark):
    edr = make_df(spark, "edr", [record(subscriber="a")] + [record(subscriber="b")] * 3)
    assert_rows_equal(
        anomalies.unusual_subscribers(edr).select("score"), [(1.0,), (1.0,)]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.subscriber_segments,
        queries.infer_missing_category,
        queries.gateway_load_forecast,
        queries.unusual_subscribers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert_rows_equal(query(spark, empty_dir), [])
