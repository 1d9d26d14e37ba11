"""Prediction of a manifest's completion latency from its camera list alone."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    expm1,
    get,
    greatest,
    lit,
    log,
    log1p,
    size,
    zeroifnull,
    zip_with,
)

from rollcall.functions.times import SECOND, delay_ms, is_received_within
from rollcall.operators.feeds import delivered_tiles, get_latest_manifests
from rollcall.operators.join import count_remaining
from rollcall.operators.skew import skew_aware_join
from rollcall.schemas import DEFAULT_WAIT, MANIFEST_KEY
from rollcall.sources.scratch import materialize

GRID_STEPS = 32
# Weight, in tiles, of the average-camera prior used to smooth each camera's delay distribution.
PRIOR_TILES = 2.0


def predict_latency(
    manifests: DataFrame,
    arrivals: DataFrame,
    split: datetime,
    wait: timedelta = DEFAULT_WAIT,
) -> DataFrame:
    """Return actual and predicted latency for manifests from ``split`` on that completed in time.

    Each camera's delay CDF is estimated on a logarithmic grid from its tiles before ``split``. A
    manifest waits for its slowest camera, so its latency CDF is the product of its cameras' CDFs.
    The prediction is the median of that distribution.
    """
    step = math.log1p(wait / SECOND) / GRID_STEPS
    tiles = delivered_tiles(arrivals.filter(is_received_within(wait)))
    camera_cdfs, prior_cdf = _delay_distributions(tiles.filter(col("ts") < split), step)

    is_test = col("ts") >= split
    entries = get_latest_manifests(
        manifests.filter(is_test & is_received_within(wait))
    ).select(*MANIFEST_KEY, explode(array_distinct("cameras")).alias("camera_id"))
    completion_cdf = (
        exp(F.sum(log(coalesce(col("share_by_step")[n], lit(prior_cdf[n])))))
        for n in range(GRID_STEPS)
    )
    manifest_stats = count_remaining(
        skew_aware_join(entries, camera_cdfs, ["camera_id"], "left"),
        tiles.filter(is_test),
        F.max(_delay_seconds()).alias("wait_s"),
        array(lit(0.0), *completion_cdf).alias("done"),
    )
    lower_index = size(F.filter("done", lambda prob: prob < 0.5)) - 1
    lower_prob = get("done", lower_index)
    upper_prob = get("done", lower_index + 1)
    median = expm1(
        (lower_index + (0.5 - lower_prob) / (upper_prob - lower_prob)) * step
    )
    return manifest_stats.filter(col("remaining") == 0).select(
        *MANIFEST_KEY, "wait_s", median.alias("predicted_s")
    )


def _delay_distributions(
    tiles: DataFrame, step: float
) -> tuple[DataFrame, list[float]]:
    """Return per-camera delay CDFs and the average-camera prior, evaluated at each step's end."""
    inner_steps = range(GRID_STEPS - 1)
    cumulative_counts = (
        count_if(col("log_delay") <= (n + 1) * step) for n in inner_steps
    )
    counts = materialize(
        tiles.withColumn("log_delay", log1p(_delay_seconds()))
        .groupBy("camera_id")
        .agg(
            F.count("*").alias("tiles"),
            array(*cumulative_counts, F.count("*")).alias("came_by"),
        )
    )
    # Add a pseudo-camera that is uniform over the grid, so every CDF value is defined and positive.
    means = (
        (zeroifnull(F.sum(col("came_by")[n] / col("tiles"))) + (n + 1) / GRID_STEPS)
        / (F.count("*") + 1)
        for n in range(GRID_STEPS)
    )
    prior_cdf = list(counts.agg(*means).first())
    smoothed_cdf = zip_with(
        "came_by",
        lit(prior_cdf),
        lambda count, prior: (count + PRIOR_TILES * prior)
        / (col("tiles") + PRIOR_TILES),
    )
    return counts.select("camera_id", smoothed_cdf.alias("share_by_step")), prior_cdf


def _delay_seconds() -> Column:
    return greatest(delay_ms("first_received_at"), lit(0)) / 1000
