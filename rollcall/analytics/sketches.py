"""Approximate analytics using sketches whose size is independent of the input size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from rollcall.functions.times import delay_ms, to_utc_date, format_utc
from rollcall.operators.feeds import clean_arrivals

# 2^14 hashes per sketch: exact up to that many distinct values, about 0.8% error above that.
SKETCH_BITS = 14
SKETCH_COLUMNS = {
    "instants": ("ts",),
    "cameras": ("camera_id",),
    "tiles": ("ts", "camera_id"),
}

KIND_INSTANT = "instant"
KIND_CAMERA = "camera"
COUNTER_SCHEMA = "kind string, key_value string, counter bigint, total_rows bigint"


def build_daily_sketches(arrivals: DataFrame) -> DataFrame:
    """Return the arrival count and theta sketches of instants, cameras and tiles per UTC day.

    A theta sketch depends only on the set of values, so row order and duplicates do not affect it.
    """
    sketch_aggs = (
        theta_sketch_agg(xxhash64(*columns), SKETCH_BITS).alias(name)
        for name, columns in SKETCH_COLUMNS.items()
    )
    by_day = clean_arrivals(arrivals).groupBy(to_utc_date("ts").alias("ts_day"))
    return by_day.agg(count("*").alias("row_count"), *sketch_aggs)


def estimate_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from daily sketches, per day and across ``all`` the given days."""
    periods = explode(array(col("ts_day").cast("string"), lit("all"))).alias("period")
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in SKETCH_COLUMNS
    )
    by_period = sketches.select("*", periods).groupBy("period")
    return by_period.agg(F.sum("row_count").alias("row_count"), *estimates)


def compute_delay_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute daily delivery delay percentiles per feed, with rank error up to ``1 / accuracy``."""
    quantiles = percentile_approx(delay_ms(), [0.5, 0.95, 0.99], accuracy)
    return (
        log.filter(col("ts").isNotNull())
        .groupBy("feed", to_utc_date("ts").alias("ts_day"))
        .agg(
            count("*").alias("row_count"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p95_ms"),
            quantiles[2].alias("p99_ms"),
            F.max(delay_ms()).alias("max_ms"),
        )
    )


def count_keys(arrivals: DataFrame) -> DataFrame:
    """Count arrivals per instant and per camera, with ``kind`` identifying the key type."""
    kind = when(col("ts").isNotNull(), KIND_INSTANT).otherwise(KIND_CAMERA)
    key_value = coalesce("camera_id", format_utc("ts", " "))
    return (
        clean_arrivals(arrivals)
        .groupingSets([["ts"], ["camera_id"]], "ts", "camera_id")
        .agg(count("*").alias("counter"))
        .select(kind.alias("kind"), key_value.alias("key_value"), "counter")
    )


def merge_key_counts(summary: DataFrame, counts: DataFrame, capacity: int) -> DataFrame:
    """Merge the output of :func:`count_keys` into a Misra-Gries summary of the most frequent keys.

    Each ``kind`` keeps its top ``capacity + 1`` counters and, if over capacity, subtracts the
    smallest from all of them. A counter therefore never exceeds its key's true count, and
    underestimates it by at most ``total_rows / (capacity + 1)``.
    """
    previous_total = summary.agg(zeroifnull(F.max("total_rows")))
    batch_total = counts.filter(col("kind") == KIND_INSTANT).agg(
        zeroifnull(F.sum("counter"))
    )
    merged_counts = (
        summary.drop("total_rows")
        .unionByName(counts)
        .groupBy("kind", "key_value")
        .agg(F.sum("counter").alias("counter"))
    )
    top_instants, top_cameras = (
        merged_counts.filter(col("kind") == kind)
        .sort(desc("counter"), "key_value")
        .limit(capacity + 1)
        for kind in (KIND_INSTANT, KIND_CAMERA)
    )
    kind_window = Window.partitionBy("kind")
    decrement = when(
        count("*").over(kind_window) > capacity, F.min("counter").over(kind_window)
    )
    return (
        top_instants.union(top_cameras)
        .withColumn("counter", col("counter") - zeroifnull(decrement))
        .withColumn("total_rows", previous_total.scalar() + batch_total.scalar())
    )


def find_frequent_keys(
    summary: DataFrame, min_share: float, capacity: int
) -> DataFrame:
    """Return keys that may account for at least ``min_share`` of rows, with estimated counts."""
    upper_bound = col("counter") + col("total_rows") / (capacity + 1)
    return summary.filter(upper_bound >= min_share * col("total_rows")).select(
        "kind", "key_value", col("counter").alias("estimated_rows")
    )
