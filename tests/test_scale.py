"""Tests for skew-handling operators and physical plan structure."""

import math
import random
import re
import time
from bisect import bisect_left
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    timestamp_seconds,
    when,
)

from rollcall.analytics import feed_health
from rollcall.functions.arrays import count_below, find_sorted
from rollcall.operators import join, skew
from rollcall.operators.feeds import merge_feeds
from rollcall.plans import cameras, completion
from rollcall.plans import join as join_plans
from rollcall.session import session_settings
from tests.support import (
    Arrival,
    Manifest,
    at,
    to_multiset,
    make_feed_dfs,
    get_executed_plan,
    rows,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_blockwise_running_aggregates_match_per_key_scan(spark):
    rng = random.Random(1)
    records = [
        (key, n, rng.choice([None, None, *range(9)])) for key in "ab" for n in range(60)
    ]
    value_col = col("value")

    result_df = skew.with_running_aggregates(
        spark.createDataFrame(records, "key string, n int, value int"),
        ["key"],
        ["n"],
        floor(col("n") / 3),
        greatest=skew.max_before(value_col),
        smallest=skew.min_after(value_col),
        total=skew.sum_before(value_col),
    )

    expected = []
    for key, n, value in records:
        non_null = [(m, v) for k, m, v in records if k == key and v is not None]
        preceding = [v for m, v in non_null if m < n]
        following = [v for m, v in non_null if m > n]
        aggregates = (
            max(preceding, default=None),
            min(following, default=None),
            sum(preceding),
        )
        expected.append((key, n, value, *aggregates))
    assert rows(result_df) == to_multiset(expected)


def test_previous_row_lookup_crosses_blocks_only_within_lookback(spark):
    seconds = [-60, 0, 61, 3599, 3600, 3659]
    series_df = spark.createDataFrame(
        [("a", at(second)) for second in seconds], ["key", "ts"]
    )

    result_df = skew.with_previous(series_df, "key", timedelta(seconds=60))

    expected_previous = {0: at(-60), 3600: at(3599), 3659: at(3600)}
    assert rows(
        result_df.select("ts", col("previous.ts").alias("before"))
    ) == to_multiset((at(second), expected_previous.get(second)) for second in seconds)


def test_binary_search_across_array_lengths_and_positions(spark):
    cases = [
        ([(2 * (n // 2),) for n in range(length)], target)
        for length in range(18)
        for target in range(-1, length + 1)
    ]
    input_df = spark.createDataFrame(
        cases, "entries array<struct<key:int>>, wanted int"
    )
    search_args = ("entries", "key", col("wanted"))

    num_below = count_below(*search_args)
    entry = find_sorted(*search_args)
    result_df = input_df.select(
        "wanted", num_below.alias("below"), entry["key"].alias("key")
    )

    assert rows(result_df) == to_multiset(
        (
            target,
            bisect_left(entries, (target,)),
            target if (target,) in entries else None,
        )
        for entries, target in cases
    )


@pytest.mark.parametrize("share", [Fraction(1, 2), Fraction(95, 100), Fraction(1)])
def test_exact_quantiles(spark, share):
    rng = random.Random(2)
    values = {
        size: sorted(rng.choice([7, rng.randint(-50_000, 50_000)]) for _ in range(size))
        for size in (1, 2, 19, 20, 21, 60, 500)
    }
    records = [(size, value) for size, group in values.items() for value in group]

    result_df = skew.exact_quantile(
        spark.createDataFrame(records, ["key", "ms"]), "key", "ms", share
    )

    assert rows(result_df) == to_multiset(
        (size, group[math.ceil(share * size) - 1], size)
        for size, group in values.items()
    )


@pytest.mark.parametrize("settle", [join.settle, join.settle_and_time])
def test_tile_shared_by_all_cubes_triggers_skew_join(spark, settle):
    common_cols = (
        col("id").alias("seq"),
        lit(at(1)).alias("received_at"),
        lit(at(0)).alias("ts"),
    )
    unique_id = col("id").cast("string")
    cameras_col = array(lit("shared"), unique_id).alias("cameras")
    manifests = spark.range(30_000, numPartitions=8).select(
        *common_cols, unique_id.alias("cube_id"), cameras_col
    )
    arrivals = spark.range(10_000).select(
        *common_cols, explode(cameras_col).alias("camera_id")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }

    with session_settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        status_counts_df = settle(manifests, arrivals).groupBy("status").count()
        assert "skew=true" in get_executed_plan(status_counts_df)

    assert rows(status_counts_df) == to_multiset(
        [("complete", 10_000), ("incomplete", 20_000)]
    )


def test_feed_health_handles_burst_with_same_receipt_time(spark):
    seq = col("id").alias("seq")
    received_at = lit(at(0)).alias("received_at")
    # After 200,000 in-order rows, one lags by exactly 25 minutes and the next by one second more.
    offset_s = when(col("id") < 200_000, col("id")).otherwise(398_499 - col("id"))
    common_cols = (
        seq,
        received_at,
        timestamp_seconds(offset_s + int(at(0).timestamp())).alias("ts"),
    )
    manifests = spark.range(200_000).select(*common_cols, lit("x").alias("cube_id"))
    arrivals = spark.range(200_002).select(*common_cols, lit("a").alias("camera_id"))
    log_df = merge_feeds(manifests, arrivals)

    late_df = feed_health.find_late_rows(log_df)
    histogram_df = feed_health.compute_lag_histogram(log_df)

    assert rows(late_df) == to_multiset(
        [("arrival", 200_001, at(198_498), "a", at(199_999))]
    )
    assert rows(
        histogram_df, "feed", "bucket", "row_count", "max_lag_s"
    ) == to_multiset(
        [
            ("manifest", "in_order", 200_000, 0),
            ("arrival", "in_order", 200_000, 0),
            ("arrival", "to_25min", 1, 1500),
            ("arrival", "beyond", 1, 1501),
        ]
    )
    assert "collect_" not in get_executed_plan(late_df) + get_executed_plan(
        histogram_df
    )


def test_large_camera_list_is_processed_in_linear_time(spark):
    camera_ids = [f"hall.k{i}" for i in range(200_000)]
    arrivals = [Arrival(0, at(1), at(0), camera) for camera in camera_ids]
    feeds = make_feed_dfs(
        spark, [Manifest(0, at(1), at(0), "hall", camera_ids), *arrivals]
    )
    start_time = time.monotonic()

    completed = rows(join.completed(join.settle_and_time(*feeds)))

    assert completed == to_multiset(
        [(at(0), "hall", camera_ids, len(camera_ids), max(camera_ids))]
    )
    assert time.monotonic() - start_time < 90


@pytest.mark.parametrize(
    "query",
    [
        join_plans.completed_manifests,
        join_plans.incomplete_manifests,
        join_plans.missing_cameras,
        join_plans.camera_status,
        join_plans.countdown_trace,
        join_plans.late_recovery,
        completion.instant_readiness,
        completion.backlog_timeline,
        cameras.camera_clock_offsets,
    ],
)
def test_plan_scans_each_feed_once_and_stays_parallel_in_jvm(spark, small_dir, query):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(query(spark, small_dir))

    assert plan.count("FileScan") == 2
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Broadcast|Python|Pandas|Arrow", plan
    )


def test_deadline_sweep_scans_each_feed_once(spark, small_dir):
    assert (
        get_executed_plan(completion.deadline_sweep(spark, small_dir)).count("FileScan")
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [completion.cube_complete_runs, cameras.camera_outages, cameras.nearest_tiles],
)
def test_two_pass_scan_does_not_reread_source_feeds(spark, small_dir, query):
    result_df = query(spark, small_dir)

    assert not any(small_dir in path for path in result_df.inputFiles())
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


@pytest.mark.parametrize(
    "query", [join_plans.unclaimed_arrivals, cameras.camera_reliability]
)
def test_plan_does_not_collect_unused_cube_lists_per_tile(spark, small_dir, query):
    assert "collect_" not in get_executed_plan(query(spark, small_dir))
