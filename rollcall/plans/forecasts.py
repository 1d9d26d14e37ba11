"""Queries that fit models to camera history. Predictions are made on the holdout period."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rollcall.models import behaviour, delays, expiry, latency
from rollcall.operators.join import tile_status
from rollcall.plans.inputs import read_arrivals, read_feeds
from rollcall.plans.shared_sql import RECONCILED_CTES

HOLDOUT_START = datetime(2024, 3, 9, tzinfo=UTC)


def predict_expiry(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the probability that a manifest still pending after a minute misses its deadline."""
    return expiry.predict_expiry(*read_feeds(spark, data_dir), holdout_start)


def predict_completion_latency(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Return each manifest's actual tile latency and the latency predicted from its camera list."""
    return latency.predict_latency(*read_feeds(spark, data_dir), holdout_start)


def tune_camera_deadlines(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Fit each camera's deadline to its p95 training delay and evaluate it on the holdout set."""
    return delays.fit_deadlines(read_arrivals(spark, data_dir), holdout_start)


TUNE_CAMERA_DEADLINES_SQL = f"""
WITH {RECONCILED_CTES}, delays AS (
    SELECT camera_id, epoch_ms(first_received_at) - epoch_ms(ts) AS delay_ms,
        ts >= TIMESTAMPTZ '{HOLDOUT_START}' AS held_out
    FROM tiles
), deadlines AS (
    SELECT camera_id, count(*) AS fit_tiles,
        list_sort(list(delay_ms))[(95 * count(*) + 99) // 100] AS deadline_ms
    FROM delays WHERE NOT held_out GROUP BY camera_id HAVING count(*) >= 20
)
SELECT camera_id, fit_tiles, deadline_ms, count(*) FILTER (held_out) AS test_tiles,
    count(*) FILTER (held_out AND delay_ms <= deadline_ms) / nullif(test_tiles, 0) AS test_coverage
FROM deadlines JOIN delays USING (camera_id) GROUP BY camera_id, fit_tiles, deadline_ms"""


def cluster_camera_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cameras into four clusters by tile loss, delay and duplication."""
    profiles = behaviour.build_camera_profiles(
        tile_status(*read_feeds(spark, data_dir))
    )
    return behaviour.cluster_cameras(profiles)


def camera_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals where a camera's delay deviates from its baseline."""
    return delays.detect_delay_anomalies(read_arrivals(spark, data_dir))
