"""Per-camera delivery delay models: deadline fitting and anomaly detection."""

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    max_by,
    percentile_approx,
    session_window,
    struct,
    when,
)

from rollcall.functions.times import MINUTE, delay_ms, to_interval_string, period_start
from rollcall.operators.feeds import delivered_tiles
from rollcall.operators.skew import exact_quantile, skew_aware_join
from rollcall.schemas import TILE_KEY
from rollcall.sources.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
IQR_SIGMAS = 1.349
# Lower bound on the spread of log delays, to avoid false positives for low-variance cameras.
MIN_SPREAD = 0.25


def tile_delays(arrivals: DataFrame) -> DataFrame:
    """Return each tile's ``delay_ms``, from its event time to its first receipt."""
    delay = delay_ms("first_received_at").alias("delay_ms")
    return delivered_tiles(arrivals).select(*TILE_KEY, delay)


def fit_deadlines(
    arrivals: DataFrame,
    split: datetime,
    coverage: Fraction = Fraction(95, 100),
    min_tiles: int = 20,
) -> DataFrame:
    """Fit each camera's deadline as the ``coverage`` quantile of its delays before ``split``.

    ``test_coverage`` is the fraction of its tiles from ``split`` onward that meet the deadline.
    """
    delays = materialize(tile_delays(arrivals))
    deadlines = materialize(
        exact_quantile(
            delays.filter(col("ts") < split), "camera_id", "delay_ms", coverage
        )
        .filter(col("value_count") >= min_tiles)
        .select(
            "camera_id",
            col("value_count").alias("fit_tiles"),
            col("quantile").alias("deadline_ms"),
        )
    )
    on_time_count = count_if(col("delay_ms") <= col("deadline_ms"))
    test_metrics = (
        delays.filter(col("ts") >= split)
        .join(deadlines, "camera_id")
        .groupBy("camera_id")
        .agg(
            count("*").alias("test_tiles"),
            (on_time_count / count("*")).alias("test_coverage"),
        )
    )
    return deadlines.join(test_metrics, "camera_id", "left").fillna({"test_tiles": 0})


def detect_delay_anomalies(
    arrivals: DataFrame,
    window: timedelta = 5 * MINUTE,
    threshold: float = 3.5,
    min_history: int = 20,
    min_tiles: int = 3,
) -> DataFrame:
    """Find the intervals in which a camera was much slower or faster than its baseline.

    Cameras with at least ``min_history`` tiles get a baseline that is robust to outliers: the
    median and IQR-based spread of their log delays. A window with at least ``min_tiles`` tiles is
    anomalous if its median is at least ``threshold`` spreads from the baseline, so a single outlier
    is not flagged. Adjacent anomalous windows with the same ``direction`` are merged into one
    interval; ``score`` is its largest absolute z-score, and ``delay_ms`` that window's median delay.
    """

    def log_delay(milliseconds: Column) -> Column:
        return log1p(greatest(milliseconds, lit(0)) / 1000)

    delays = tile_delays(arrivals)
    quartiles = percentile_approx("delay_ms", [0.25, 0.5, 0.75])
    spread = (log_delay(quartiles[2]) - log_delay(quartiles[0])) / IQR_SIGMAS
    baselines = (
        delays.groupBy("camera_id")
        .agg(
            count("*").alias("history"),
            quartiles[1].alias("usual_delay_ms"),
            greatest(spread, lit(MIN_SPREAD)).alias("spread"),
        )
        .filter(col("history") >= min_history)
    )
    window_stats = (
        delays.groupBy("camera_id", period_start("ts", window).alias("start"))
        .agg(
            count("*").alias("tiles"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            percentile_approx("delay_ms", 0.5).alias("delay_ms"),
        )
        .filter(col("tiles") >= min_tiles)
    )
    z_score = (log_delay(col("delay_ms")) - log_delay(col("usual_delay_ms"))) / col(
        "spread"
    )
    return (
        skew_aware_join(window_stats, baselines, ["camera_id"])
        .withColumn("score", F.abs(z_score))
        .withColumn("direction", when(z_score > 0, "slower").otherwise("faster"))
        .filter(col("score") >= threshold)
        .groupBy(
            "camera_id",
            "direction",
            session_window("start", to_interval_string(window * 1.5)),
        )
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("tiles").alias("tiles"),
            F.max("usual_delay_ms").alias("usual_delay_ms"),
            max_by("delay_ms", struct("score", "delay_ms")).alias("delay_ms"),
            F.max("score").alias("score"),
        )
        .drop("session_window")
    )
