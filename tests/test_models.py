"""Tests for model accuracy on held-out days and for the absence of data leakage."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from statistics import fmean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when, year

from rollcall.functions.times import is_received_within
from rollcall.models import behaviour, delays, expiry, latency
from rollcall.plans import forecasts
from rollcall.plans.inputs import read_feeds
from tests.by_hand import ReferenceReplay
from tests.support import (
    WAIT_S,
    Arrival,
    at,
    to_multiset,
    dicts,
    make_df,
    rows,
    read_feed_records,
)

SPLIT = forecasts.HOLDOUT_START


def replay_within(data_dir: str, max_delay_s: int) -> ReferenceReplay:
    max_delay = timedelta(seconds=max_delay_s)
    timestamped = (row for row in read_feed_records(data_dir) if row.ts)
    return ReferenceReplay(
        row for row in timestamped if row.received_at <= row.ts + max_delay
    )


def get_on_time_waits(data_dir: str) -> dict[tuple, float]:
    replay = replay_within(data_dir, WAIT_S)
    incomplete = replay.missing()
    return {
        (ts, cube): max(
            0,
            *(
                (replay.first_receipt[ts, camera] - ts).total_seconds()
                for camera in cameras
            ),
        )
        for (ts, cube), cameras in replay.lists.items()
        if cameras and (ts, cube) not in incomplete
    }


def collect_by_key(result, column: str) -> dict:
    return {(row["ts"], row["cube_id"]): row[column] for row in dicts(result)}


def test_expiry_forecast_covers_manifests_pending_after_one_minute(spark, awkward_dir):
    on_time_receipts = replay_within(awkward_dir, WAIT_S).first_receipt

    predictions = forecasts.predict_expiry(spark, awkward_dir).toArrow()

    assert rows(predictions, "ts", "cube_id", "expired") == to_multiset(
        (
            ts,
            cube,
            any((ts, camera) not in on_time_receipts for camera in pending_cameras),
        )
        for (ts, cube), pending_cameras in replay_within(awkward_dir, 60)
        .missing()
        .items()
        if ts >= SPLIT
    )
    assert all(0 <= row["p_expired"] <= 1 for row in dicts(predictions))


def test_expiry_forecast_meets_holdout_auc_threshold(spark, medium_dir):
    predictions = pd.DataFrame(dicts(forecasts.predict_expiry(spark, medium_dir)))

    n_positive = predictions.expired.sum()
    n_negative = (~predictions.expired).sum()
    rank_sum = predictions.p_expired.rank()[predictions.expired].sum()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.8


def test_expiry_forecast_ignores_data_received_after_prediction_time(spark, small_dir):
    feeds = read_feeds(spark, small_dir)
    is_available = (col("ts") < SPLIT) | is_received_within(timedelta(minutes=1))

    baseline_df = expiry.predict_expiry(*feeds, SPLIT)
    as_of_df = expiry.predict_expiry(
        *(feed.where(is_available) for feed in feeds), SPLIT
    )

    assert collect_by_key(baseline_df, "p_expired")
    assert collect_by_key(as_of_df, "p_expired") == pytest.approx(
        collect_by_key(baseline_df, "p_expired")
    )


def test_forecasts_fall_back_without_training_data(spark, awkward_dir):
    feeds = [feed.where(year("ts") > 2000) for feed in read_feeds(spark, awkward_dir)]
    early_split = SPLIT.replace(year=2001)

    assert set(
        collect_by_key(expiry.predict_expiry(*feeds, early_split), "p_expired").values()
    ) == {0.5}
    predicted_waits = collect_by_key(
        latency.predict_latency(*feeds, early_split), "predicted_s"
    )
    assert predicted_waits and all(
        0 <= wait <= WAIT_S for wait in predicted_waits.values()
    )


def test_latency_forecast_covers_manifests_completed_on_time(spark, awkward_dir):
    predictions_df = forecasts.predict_completion_latency(spark, awkward_dir)

    holdout_waits = {
        key: wait
        for key, wait in get_on_time_waits(awkward_dir).items()
        if key[0] >= SPLIT
    }
    assert collect_by_key(predictions_df, "wait_s") == holdout_waits


def test_latency_forecast_beats_training_median_baseline(spark, medium_dir):
    train_median = median(
        wait for (ts, _), wait in get_on_time_waits(medium_dir).items() if ts < SPLIT
    )

    predictions = dicts(forecasts.predict_completion_latency(spark, medium_dir))

    log_mae = fmean(
        abs(math.log1p(row["predicted_s"]) - math.log1p(row["wait_s"]))
        for row in predictions
    )
    assert log_mae <= 0.8 * fmean(
        abs(math.log1p(train_median) - math.log1p(row["wait_s"])) for row in predictions
    )


def test_latency_forecast_ignores_holdout_delays(spark, small_dir):
    manifests, arrivals = read_feeds(spark, small_dir)
    masked_received_at = when(col("ts") >= SPLIT, col("ts")).otherwise(
        col("received_at")
    )

    baseline = collect_by_key(
        latency.predict_latency(manifests, arrivals, SPLIT), "predicted_s"
    )
    zero_delay_df = latency.predict_latency(
        manifests, arrivals.withColumn("received_at", masked_received_at), SPLIT
    )

    assert baseline
    assert {
        key: wait
        for key, wait in collect_by_key(zero_delay_df, "predicted_s").items()
        if key in baseline
    } == (pytest.approx(baseline))


def test_camera_clusters_are_a_fixed_point_of_k_means(spark, data_dir):
    records = read_feed_records(data_dir)
    replay = ReferenceReplay(records)
    deliveries = defaultdict(set)
    expected_tiles = defaultdict(set)
    for row in records:
        if isinstance(row, Arrival):
            deliveries[row.ts, row.camera_id].add(row.seq)
    for (ts, _), cameras in replay.lists.items():
        for camera in cameras:
            expected_tiles[camera].add((ts, camera))

    def get_tile_flags(tile: tuple) -> tuple[bool, bool, bool]:
        delay = replay.first_receipt.get(tile, tile[0]) - tile[0]
        return (
            not deliveries[tile],
            delay > timedelta(minutes=1),
            len(deliveries[tile]) > 1,
        )

    result = forecasts.cluster_camera_behaviour(spark, data_dir).toArrow()

    assert rows(result, "camera_id", *behaviour.FEATURE_COLUMNS) == to_multiset(
        (camera, *map(fmean, zip(*map(get_tile_flags, tiles))))
        for camera, tiles in expected_tiles.items()
        if len(tiles) >= 10
    )
    points = np.column_stack([result[feature] for feature in behaviour.FEATURE_COLUMNS])
    labels = result["cluster_no"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()


def test_distinct_profiles_get_separate_clusters_when_fewer_than_k(spark):
    profiles = [("a", 0.0, 0.0, 0.0), ("b", 0.5, 0.0, 0.1), ("c", 0.0, 0.0, 0.0)]

    clusters_df = behaviour.cluster_cameras(
        spark.createDataFrame(profiles, ["camera_id", *behaviour.FEATURE_COLUMNS])
    )

    assert rows(clusters_df, "camera_id", "cluster_no") == to_multiset(
        [("a", 0), ("b", 1), ("c", 0)]
    )


def test_flags_only_sustained_deviations_from_camera_baseline_delay(spark):
    rng = random.Random(11)

    def sample_delay_s(camera: str, second: int) -> float:
        base_delay = {
            "congested": 2,
            "always slow": 200,
            "one stray": 2,
            "mended": 300,
        }[camera]
        if camera == "congested" and 1800 <= second < 2700:
            base_delay = 120
        if camera == "one stray" and second == 900:
            base_delay = 5000
        if camera == "mended" and second >= 6900:
            base_delay = 1
        return round(base_delay * rng.uniform(0.7, 1.4), 3)

    arrivals = [
        Arrival(0, at(second + sample_delay_s(camera, second)), at(second), camera)
        for camera in ("congested", "always slow", "one stray", "mended")
        for second in range(0, 7200, 30)
    ]
    late_retries = [row._replace(received_at=at(99_999)) for row in arrivals[:100]]
    null_key_rows = [
        Arrival(0, at(0), None, "congested"),
        Arrival(0, at(9999), at(0), None),
    ]

    anomalies_df = delays.detect_delay_anomalies(
        make_df(spark, "arrivals", arrivals + late_retries + null_key_rows)
    )

    assert rows(
        anomalies_df, "camera_id", "direction", "first_ts", "last_ts", "tiles"
    ) == to_multiset(
        [
            ("congested", "slower", at(1800), at(2670), 30),
            ("mended", "faster", at(6900), at(7170), 10),
        ]
    )
