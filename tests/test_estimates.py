"""Tests that sketches and samples stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, timestamp_seconds

from rollcall.analytics import sketches
from rollcall.functions.times import to_millis
from rollcall.jobs import export
from rollcall.operators.feeds import sample_instants
from rollcall.operators.join import settle
from rollcall.plans import feed_health, files
from rollcall.plans.inputs import read_feeds
from rollcall.schemas import ARRIVAL, MANIFEST
from tests.by_hand import clean_and_sort_records
from tests.support import Arrival, at, to_multiset, dicts, rows, read_feed_records


def read_valid_arrivals(data_dir: str) -> list[Arrival]:
    return [
        row
        for row in clean_and_sort_records(read_feed_records(data_dir))
        if isinstance(row, Arrival)
    ]


def test_small_cardinalities_are_exact(spark, data_dir):
    tiles_by_period = defaultdict(list)
    for row in read_valid_arrivals(data_dir):
        for period in (f"{row.ts:%Y-%m-%d}", "all"):
            tiles_by_period[period].append((row.ts, row.camera_id))

    assert rows(feed_health.approx_feed_cardinality(spark, data_dir)) == to_multiset(
        (
            period,
            len(tiles),
            *(len(set(column)) for column in zip(*tiles)),
            len(set(tiles)),
        )
        for period, tiles in tiles_by_period.items()
    )


def test_large_cardinalities_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    arrivals_df = spark.range(200_000).select(
        timestamp_seconds("id").alias("ts"),
        (col("id") % 60_000).cast("string").alias("camera_id"),
    )
    columns = ("period", "instants", "cameras", "tiles")

    baseline, with_duplicates = (
        rows(sketches.estimate_cardinality(sketches.build_daily_sketches(df)), *columns)
        for df in (arrivals_df, arrivals_df.union(arrivals_df).repartition(7))
    )

    assert baseline == with_duplicates
    overall = next(row[1:] for row in baseline if row[0] == "all")
    assert overall == pytest.approx((200_000, 60_000, 200_000), rel=0.03)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    delays = defaultdict(list)
    for row in read_feed_records(data_dir):
        if row.ts is not None:
            feed = ARRIVAL if isinstance(row, Arrival) else MANIFEST
            delays[feed, row.ts.date()].append(to_millis(row.received_at - row.ts))

    actual = dicts(feed_health.approx_delay_quantiles(spark, data_dir))

    assert len(actual) == len(delays)
    for row in actual:
        sorted_delays = sorted(delays[row["feed"], row["ts_day"]])
        assert (row["row_count"], row["max_ms"]) == (
            len(sorted_delays),
            sorted_delays[-1],
        )
        for quantile, value in [
            (0.5, row["p50_ms"]),
            (0.95, row["p95_ms"]),
            (0.99, row["p99_ms"]),
        ]:
            ranks = range(
                bisect_left(sorted_delays, value) + 1,
                bisect_right(sorted_delays, value) + 1,
            )
            rank_error = min(
                abs(rank - quantile * len(sorted_delays)) for rank in ranks
            )
            assert rank_error <= len(sorted_delays) / 1000 + 1


def assert_finds_heavy_hitters(
    actual: list[dict], arrivals: list[Arrival], min_fraction: float
) -> None:
    counts = Counter(("camera", row.camera_id) for row in arrivals)
    counts.update(("instant", f"{row.ts:%Y-%m-%d %H:%M:%S}") for row in arrivals)
    threshold = min_fraction * len(arrivals)
    estimates = {
        (row["kind"], row["key_value"]): row["estimated_rows"] for row in actual
    }
    assert {key for key, count in counts.items() if count >= threshold} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert counts[key] >= 0.9 * threshold
        assert 0 <= counts[key] - estimate <= 0.1 * threshold


def test_sample_keeps_expected_fraction_of_instants_with_all_their_rows(
    spark, medium_dir
):
    records = [row for row in read_feed_records(medium_dir) if row.ts is not None]
    row_counts = Counter((row.ts, isinstance(row, Arrival)) for row in records)
    num_instants = len({row.ts for row in records})

    sample = rows(files.sample_instants(spark, medium_dir))

    assert abs(len(sample) - num_instants / 10) <= math.sqrt(num_instants)
    assert sample == to_multiset(
        (ts, row_counts[ts, False], row_counts[ts, True]) for ts, _, _ in sample
    )


def test_join_on_sample_matches_sample_of_full_join(spark, awkward_dir, output):
    feeds = read_feeds(spark, awkward_dir)

    sample_dir = export.export_sample(*feeds, output, fraction=0.5, seed=4)

    sample_outcomes = rows(
        settle((sample_dir / "manifests").read(), (sample_dir / "arrivals").read())
    )
    assert sample_outcomes and sample_outcomes == rows(
        sample_instants(settle(*feeds), 0.5, seed=4)
    )
