"""Camera reliability reports: which cameras block manifests and which to repair first."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from rollcall.functions.records import has_status
from rollcall.functions.times import (
    HOUR,
    millis_between,
    period_index,
    is_received_within,
    to_utc_date,
)
from rollcall.operators.feeds import delivered_tiles
from rollcall.operators.join import count_remaining, explode_camera_lists
from rollcall.operators.skew import min_after, with_running_aggregates
from rollcall.schemas import DEFAULT_WAIT, INCOMPLETE, TILE_KEY
from rollcall.sources.scratch import materialized

REPAIR_SCHEMA = "round_no int, camera_id string, gained bigint, still_incomplete bigint"


def compute_camera_reliability(
    tiles: DataFrame, wait: timedelta = DEFAULT_WAIT
) -> DataFrame:
    """Count each camera's on-time, late, missing and unclaimed tiles in ``tile_status``."""
    is_required = col("cube_count") > 0
    has_arrived = col("arrived")
    is_on_time = is_received_within(wait, "first_received_at")
    return (
        tiles.groupBy("camera_id")
        .agg(
            count_if(is_required).alias("required_count"),
            count_if(is_required & is_on_time).alias("on_time"),
            count_if(is_required & ~is_on_time).alias("late"),
            count_if(is_required & ~has_arrived).alias("missing"),
            count_if(~is_required).alias("unclaimed"),
        )
        .withColumn("on_time_share", try_divide("on_time", "required_count"))
    )


def find_camera_outages(tiles: DataFrame) -> DataFrame:
    """Find each camera's runs of consecutive missing tiles in ``tile_status``, with recovery times."""
    required_tiles = tiles.filter(col("cube_count") > 0).select(
        *TILE_KEY, "cube_count", "arrived"
    )
    next_delivered_ts = min_after(when(col("arrived"), col("ts")))
    return (
        with_running_aggregates(
            required_tiles,
            ["camera_id"],
            ["ts"],
            period_index("ts", HOUR),
            recovered_ts=next_delivered_ts,
        )
        .filter(~col("arrived"))
        .groupBy("camera_id", "recovered_ts")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("missed_instants"),
            F.sum("cube_count").alias("blocked_manifests"),
        )
        .select(
            "camera_id",
            "first_ts",
            "last_ts",
            "missed_instants",
            "blocked_manifests",
            "recovered_ts",
        )
    )


def rank_sole_blocking_cameras(verdicts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` cameras per UTC day by number of manifests missing only that camera."""
    rank_window = Window.partitionBy("ts_day").orderBy(
        desc("blocked_manifests"), "camera_id"
    )
    return (
        verdicts.filter(size("missing") == 1)
        .groupBy(
            to_utc_date("ts").alias("ts_day"), get("missing", 0).alias("camera_id")
        )
        .agg(
            count("*").alias("blocked_manifests"),
            count_distinct("cube_id").alias("blocked_cubes"),
        )
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("ts_day", "rank_no", "camera_id", "blocked_manifests", "blocked_cubes")
    )


def compute_straggler_stats(manifests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compute how often each camera arrived last in a complete manifest, and the delay it added."""
    tiles_desc = sort_array(
        collect_set(struct("first_received_at", "camera_id")), asc=False
    )
    last_tile = get("tiles", 0)
    second_last_tile = get("tiles", 1)
    added_ms = millis_between(
        second_last_tile["first_received_at"], last_tile["first_received_at"]
    )
    return (
        count_remaining(
            explode_camera_lists(manifests),
            delivered_tiles(arrivals),
            tiles_desc.alias("tiles"),
        )
        .filter((col("remaining") == 0) & (size("tiles") > 1))
        .groupBy(last_tile["camera_id"].alias("camera_id"))
        .agg(
            count("*").alias("trigger_count"),
            F.sum(added_ms).alias("total_added_ms"),
            F.max(added_ms).alias("max_added_ms"),
        )
    )


def build_repair_plan(verdicts: DataFrame, max_repairs: int = 10) -> DataFrame:
    """Greedily select cameras to repair, each round picking the one that completes most manifests.

    Manifests are pre-aggregated by their set of missing cameras. Each round then runs a single
    aggregation over those sets and collects only the top row to the driver.
    """
    plan = []
    missing_set_counts = (
        verdicts.filter(has_status(INCOMPLETE)).groupBy("missing").count()
    )
    with materialized(missing_set_counts) as missing_sets:
        incomplete_count = missing_sets.agg(F.sum("count")).first()[0]
        for round_no in range(1, max_repairs + 1):
            repaired_ids = lit([camera_id for _, camera_id, _, _ in plan]).cast(
                "array<string>"
            )
            gain = when(size("left") == 1, col("count")).otherwise(0)
            best = (
                missing_sets.withColumn("left", array_except("missing", repaired_ids))
                .select(gain.alias("gain"), explode("left").alias("camera_id"))
                .groupBy("camera_id")
                .agg(F.sum("gain").alias("gained"))
                .orderBy(desc("gained"), "camera_id")
                .first()
            )
            if best is None:
                break
            incomplete_count -= best.gained
            plan.append((round_no, best.camera_id, best.gained, incomplete_count))
    return verdicts.sparkSession.createDataFrame(plan, REPAIR_SCHEMA)
