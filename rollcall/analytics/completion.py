"""Manifest completion metrics: rates, latency, consecutive runs and backlog."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bool_and,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from rollcall.functions.records import has_status
from rollcall.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    delay_ms,
    to_millis,
    period_index,
    period_start,
    is_received_within,
    add_duration,
)
from rollcall.operators.feeds import (
    clean_manifests,
    delivered_tiles,
    get_latest_manifests,
)
from rollcall.operators.join import (
    check_completion_with_trigger,
    count_remaining,
    match,
    explode_camera_lists,
)
from rollcall.operators.skew import (
    exact_quantile,
    max_before,
    with_running_aggregates,
    with_previous,
)
from rollcall.schemas import (
    ARRIVAL,
    COMPLETE,
    DEFAULT_WAIT,
    DELIVERY_ORDER,
    EMPTY,
    INCOMPLETE,
    MANIFEST,
    MANIFEST_KEY,
    TILE_KEY,
)
from rollcall.sources.scratch import materialize


def compute_completion_rollup(verdicts: DataFrame) -> DataFrame:
    """Count manifests by status per UTC hour and day. ``complete_share`` excludes empty ones."""
    count_columns = {
        f"{status}_count": status for status in (COMPLETE, INCOMPLETE, EMPTY)
    }
    hourly_counts = verdicts.groupBy(period_start("ts", HOUR).alias("hour")).agg(
        *(
            count_if(has_status(status)).alias(name)
            for name, status in count_columns.items()
        )
    )
    periods = create_map(lit("hour"), "hour", lit("day"), period_start("hour", DAY))
    complete_share = try_divide(
        "complete_count", col("complete_count") + col("incomplete_count")
    )
    return (
        hourly_counts.select(
            explode(periods).alias("grain", "period_start"), *count_columns
        )
        .groupBy("grain", "period_start")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumn("complete_share", complete_share)
    )


def compute_instant_readiness(manifests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Report per timestamp whether all cubes can be built and, if so, when the last tile arrived."""
    is_cube = col("cube_id").isNotNull()
    is_met = col("met")
    return (
        match(explode_camera_lists(manifests), delivered_tiles(arrivals))
        .groupingSets([MANIFEST_KEY, TILE_KEY], "ts", "cube_id", "camera_id")
        .agg(
            bool_and("arrived").alias("met"), F.max("first_received_at").alias("met_at")
        )
        .groupBy("ts")
        .agg(
            count_if(is_cube).alias("cube_count"),
            count_if(is_cube & is_met).alias("complete_count"),
            count_if(~is_cube).alias("cameras_required"),
            count_if(~is_cube & ~is_met).alias("cameras_missing"),
            bool_and(is_met).alias("ready"),
            when(bool_and(is_met), F.max("met_at")).alias("ready_at"),
        )
    )


def compute_completion_latency(manifests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compute each complete manifest's latency and the feed it waited for.

    A camera list is timed from its first delivery, so redelivery does not inflate the latency.
    """
    latest_manifests = (
        clean_manifests(manifests)
        .groupBy(*MANIFEST_KEY, "cameras")
        .agg(
            F.max(struct(*DELIVERY_ORDER)).alias("last_delivery"),
            F.min("received_at").alias("listed_at"),
        )
        .groupBy(*MANIFEST_KEY)
        .agg(max_by(struct("cameras", "listed_at"), "last_delivery").alias("in_force"))
        .select(*MANIFEST_KEY, "in_force.*")
    )
    completed_at = greatest("listed_at", "last_tile_at")
    waited_for = when(col("listed_at") > col("last_tile_at"), MANIFEST).otherwise(
        ARRIVAL
    )
    return (
        check_completion_with_trigger(latest_manifests, delivered_tiles(arrivals))
        .filter(has_status(COMPLETE))
        .select(
            *MANIFEST_KEY,
            completed_at.alias("completed_at"),
            delay_ms(completed_at).alias("latency_ms"),
            waited_for.alias("waited_for"),
        )
    )


def build_cube_scorecard(verdicts: DataFrame) -> DataFrame:
    """Report each cube's completion count, median wait and most frequently missing camera.

    ``verdicts`` must include the ``last_tile_at`` column.
    """
    outcomes = materialize(
        verdicts.filter(~has_status(EMPTY)).select(
            "cube_id", "missing", delay_ms("last_tile_at").alias("wait_ms")
        )
    )
    counts = outcomes.groupBy("cube_id").agg(
        count("*").alias("manifest_count"), count("wait_ms").alias("complete_count")
    )
    wait_times = outcomes.filter(col("wait_ms").isNotNull())
    medians = exact_quantile(wait_times, "cube_id", "wait_ms", Fraction(1, 2)).select(
        "cube_id", col("quantile").alias("median_wait_ms")
    )
    worst_cameras = (
        outcomes.select("cube_id", explode("missing").alias("camera_id"))
        .groupBy("cube_id", "camera_id")
        .count()
        .groupBy("cube_id")
        .agg(
            min_by("camera_id", struct(-col("count"), "camera_id")).alias(
                "worst_camera_id"
            )
        )
    )
    return counts.join(medians, "cube_id", "left").join(
        worst_cameras, "cube_id", "left"
    )


def find_complete_runs(verdicts: DataFrame, max_gap: timedelta = MINUTE) -> DataFrame:
    """Find each cube's clips: runs of consecutive complete manifests at most ``max_gap`` apart."""
    completion_flags = verdicts.select(
        *MANIFEST_KEY, has_status(COMPLETE).alias("complete")
    )
    continues_run = coalesce("previous.complete", lit(False))
    complete_manifests = (
        with_previous(completion_flags, "cube_id", max_gap, "complete")
        .filter("complete")
        .select(*MANIFEST_KEY, when(~continues_run, col("ts")).alias("start"))
    )
    return (
        with_running_aggregates(
            complete_manifests,
            ["cube_id"],
            ["ts"],
            period_index("ts", HOUR),
            begun=max_before(col("start")),
        )
        .groupBy("cube_id", coalesce("start", "begun").alias("first_ts"))
        .agg(F.max("ts").alias("last_ts"), count("*").alias("instants"))
    )


def compare_deadlines(
    manifests: DataFrame, arrivals: DataFrame, deadlines: Sequence[timedelta]
) -> DataFrame:
    """Evaluate the completion join under several deadlines in a single pass.

    A row's *tier* is the number of deadlines it misses. Each manifest version is active, and each
    requirement is unmet, over a range of tiers. The ranges pass through the join as bitmasks.
    """
    deadlines = sorted(set(deadlines))
    num_tiers = len(deadlines)
    if not 0 < num_tiers < 63:
        raise ValueError("give between 1 and 62 deadlines")

    def compute_tier(received_at_col: str) -> Column:
        missed_flags = (
            (~is_received_within(deadline, received_at_col)).cast("int")
            for deadline in deadlines
        )
        return coalesce(sum(missed_flags), lit(num_tiers))

    def mask_below(tier: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("long"), tier) - 1

    next_version_tier = lead("tier", default=num_tiers).over(
        Window.partitionBy(*MANIFEST_KEY).orderBy("tier")
    )
    requirements = (
        clean_manifests(manifests)
        .groupBy(*MANIFEST_KEY, compute_tier("received_at").alias("tier"))
        .agg(F.max(struct(*DELIVERY_ORDER, "cameras")).alias("last"))
        .withColumn("in_force", mask_below(next_version_tier) - mask_below(col("tier")))
        .select(*MANIFEST_KEY, "in_force", explode("last.cameras").alias("camera_id"))
    )
    unmet_mask = col("in_force").bitwiseAND(
        mask_below(compute_tier("first_received_at"))
    )
    masks = (
        match(requirements, delivered_tiles(arrivals))
        .withColumn("unmet", unmet_mask)
        .groupingSets([MANIFEST_KEY, TILE_KEY], "ts", "cube_id", "camera_id")
        .agg(bit_or("in_force").alias("in_force"), bit_or("unmet").alias("unmet"))
    )

    def summarize_tier(tier: int) -> Column:
        is_cube = col("cube_id").isNotNull()
        is_active, is_unmet = (
            bit_get(mask, lit(tier)) == 1 for mask in ("in_force", "unmet")
        )
        return struct(
            lit(deadlines[tier] // SECOND).cast("long").alias("deadline_s"),
            count_if(is_cube & is_active & ~is_unmet).alias("complete_count"),
            count_if(is_cube & is_unmet).alias("incomplete_count"),
            count_if(~is_cube & is_unmet).alias("missing_tiles"),
        )

    outcomes = masks.agg(
        array(*map(summarize_tier, range(num_tiers))).alias("outcomes")
    )
    return outcomes.select(inline("outcomes"))


def build_backlog_timeline(
    manifests: DataFrame, arrivals: DataFrame, wait: timedelta = DEFAULT_WAIT
) -> DataFrame:
    """Count pending manifests and their distinct timestamps at each minute boundary.

    A manifest is pending from the first delivery of its key until it completes or expires.
    """

    def ceil_to_minute_index(timestamp: Column | str) -> Column:
        return ceil(unix_millis(timestamp) / to_millis(MINUTE))

    latest_manifests = get_latest_manifests(
        manifests, F.min("received_at").alias("waiting_since")
    )
    requirements = latest_manifests.select(
        *MANIFEST_KEY, "waiting_since", explode("cameras").alias("camera_id")
    )
    wait_start = F.min("waiting_since")
    last_tile_at = F.max("first_received_at")
    wait_end = least(add_duration("ts", wait), when(bool_and("arrived"), last_tile_at))
    first_minute = col("first")
    last_minute = col("last")
    chunk_start = col("chunk")
    intervals = (
        count_remaining(
            requirements,
            delivered_tiles(arrivals),
            ceil_to_minute_index(wait_start).alias("first"),
            (ceil_to_minute_index(wait_end) - 1).alias("last"),
        )
        .filter(first_minute <= last_minute)
        .groupBy("ts", first_minute, last_minute)
        .count()
    )
    # A future-dated manifest can be pending for years, so explode intervals in one-day chunks.
    minutes_per_day = DAY // MINUTE
    return (
        intervals.withColumn(
            "chunk", explode(sequence(first_minute, last_minute, lit(minutes_per_day)))
        )
        .withColumn(
            "minute",
            explode(
                sequence(
                    chunk_start, least(chunk_start + minutes_per_day - 1, last_minute)
                )
            ),
        )
        .groupBy(timestamp_millis(col("minute") * to_millis(MINUTE)).alias("at_minute"))
        .agg(
            F.sum("count").alias("waiting_count"),
            count_distinct("ts").alias("instants"),
        )
    )
