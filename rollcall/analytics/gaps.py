"""Diagnose missing tiles and manifests, and find possible substitutes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    floor,
    get,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from rollcall.functions.records import normalize_id, has_status
from rollcall.functions.times import (
    HOUR,
    MINUTE,
    millis_between,
    period_index,
    to_utc_date,
)
from rollcall.operators.feeds import (
    clean_arrivals,
    delivered_tiles,
    get_latest_manifests,
)
from rollcall.operators.join import (
    check_completion,
    count_remaining,
    explode_camera_lists,
    tile_status,
)
from rollcall.operators.skew import (
    skew_aware_join,
    max_before,
    min_after,
    with_running_aggregates,
    with_previous,
)
from rollcall.schemas import COMPLETE, MANIFEST_KEY, TILE_KEY
from rollcall.sources.scratch import materialize

# A camera's timestamps are packed into 64-bit masks, one bit per second: a block plus two margins.
# The block length must divide a day evenly.
BLOCK_SECONDS = 32
MARGIN_SECONDS = 15


def find_nearest_tiles(tiles: DataFrame) -> DataFrame:
    """Find the camera's previous and next delivered tile for each missing tile in ``tile_status``.

    ``nearest_ts`` is the closer of the two; ties go to the earlier one.
    """
    delivered_ts = when(col("arrived"), col("ts"))
    neighbours = with_running_aggregates(
        tiles.select(*TILE_KEY, "arrived"),
        ["camera_id"],
        ["ts"],
        period_index("ts", HOUR),
        previous_ts=max_before(delivered_ts),
        next_ts=min_after(delivered_ts),
    )
    next_is_closer = millis_between("ts", "next_ts") < millis_between(
        "previous_ts", "ts"
    )
    nearest_ts = coalesce(
        when(next_is_closer, col("next_ts")), "previous_ts", "next_ts"
    )
    return neighbours.filter(~col("arrived")).select(
        *TILE_KEY, "previous_ts", "next_ts", nearest_ts.alias("nearest_ts")
    )


def estimate_clock_offsets(
    manifests: DataFrame, arrivals: DataFrame, max_offset_s: int = 5
) -> DataFrame:
    """Find the cameras and UTC days for which a clock offset would match more required tiles.

    Each camera's required and delivered timestamps are encoded as bitmasks, so all offsets are
    scored in one aggregation without a join. Ties go to the smallest absolute offset, then to the
    negative one.
    """
    if not 0 < max_offset_s <= MARGIN_SECONDS:
        raise ValueError(
            f"the greatest offset must be between 1 and {MARGIN_SECONDS} seconds"
        )
    epoch_s = unix_seconds("ts")
    bit_position = (epoch_s - col("block") * BLOCK_SECONDS + MARGIN_SECONDS).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), bit_position)

    def to_block_masks(df: DataFrame, margin_s: int, mask_col: str) -> DataFrame:
        first_block, last_block = (
            floor((epoch_s + shift) / BLOCK_SECONDS) for shift in (-margin_s, margin_s)
        )
        blocks = df.withColumn("block", explode(sequence(first_block, last_block)))
        return blocks.select("camera_id", "block", bit.alias(mask_col))

    def count_matches(offset: int) -> Column:
        shifted_back = shiftright("delivered", MARGIN_SECONDS + offset)
        return F.sum(
            bit_count(
                col("required").bitwiseAND(shiftleft(shifted_back, MARGIN_SECONDS))
            )
        )

    offsets_by_priority = sorted(
        range(-max_offset_s, max_offset_s + 1), key=lambda n: (abs(n), n)
    )
    best_position = array_position("scores", array_max("scores")).cast("int")
    return (
        to_block_masks(explode_camera_lists(manifests), 0, "required")
        .unionByName(
            to_block_masks(clean_arrivals(arrivals), max_offset_s, "delivered"),
            allowMissingColumns=True,
        )
        .groupBy("camera_id", "block")
        .agg(
            *(
                zeroifnull(bit_or(mask_col)).alias(mask_col)
                for mask_col in ("required", "delivered")
            )
        )
        .withColumn(
            "ts_day", to_utc_date(timestamp_seconds(col("block") * BLOCK_SECONDS))
        )
        .groupBy("camera_id", "ts_day")
        .agg(
            F.sum(bit_count("required")).alias("required_count"),
            array(*map(count_matches, offsets_by_priority)).alias("scores"),
        )
        .select(
            "camera_id",
            "ts_day",
            element_at(lit(offsets_by_priority), best_position).alias("offset_s"),
            "required_count",
            get("scores", 0).alias("matched_now"),
            array_max("scores").alias("matched_shifted"),
        )
        .filter(col("offset_s") != 0)
    )


def find_misspelled_ids(tiles: DataFrame) -> DataFrame:
    """Join missing and unclaimed tiles in ``tile_status`` on timestamp and normalized camera ID."""
    is_unclaimed = col("cube_count") == 0
    unmatched = materialize(
        tiles.filter(is_unclaimed | ~col("arrived")).select(
            *TILE_KEY, "cube_count", normalize_id("camera_id").alias("folded")
        )
    ).filter(col("folded") != "")
    missing = unmatched.filter(~is_unclaimed).withColumnsRenamed(
        {"camera_id": "listed_id", "cube_count": "blocked_cubes"}
    )
    unclaimed = unmatched.filter(is_unclaimed).withColumnRenamed(
        "camera_id", "arrived_id"
    )
    return missing.join(unclaimed, ["ts", "folded"]).select(
        "ts", "listed_id", "arrived_id", "blocked_cubes"
    )


def find_salvageable_manifests(manifests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Find incomplete manifests whose missing tiles all arrived with a wrong ID or timestamp.

    These cubes can be built without refetching data. ``respelled`` lists the cameras matched by
    :func:`find_misspelled_ids`. ``retimed`` lists the rest, whose tiles exist at the daily offset
    from :func:`estimate_clock_offsets`. Each retimed camera includes its offset and the supporting
    daily counts, which distinguish clock skew from a single outlier tile.
    """
    tiles = materialize(
        tile_status(manifests, arrivals).select(*TILE_KEY, "cube_count", "arrived")
    )
    missing = tiles.filter(~col("arrived"))
    id_matches = find_misspelled_ids(tiles).select(
        "ts", col("listed_id").alias("camera_id")
    )
    offsets = estimate_clock_offsets(manifests, arrivals)
    delivered = tiles.filter("arrived").withColumnRenamed("ts", "stamped")
    offset_stats = struct(
        "camera_id", "offset_s", "required_count", "matched_now", "matched_shifted"
    )
    offset_matches = (
        skew_aware_join(
            missing.withColumn("ts_day", to_utc_date("ts")),
            offsets,
            ["camera_id", "ts_day"],
        )
        .withColumn("stamped", timestamp_seconds(unix_seconds("ts") + col("offset_s")))
        .join(delivered, ["stamped", "camera_id"], "left_semi")
        .select(*TILE_KEY, offset_stats.alias("shift"))
    )
    recoverable_tiles = (
        id_matches.withColumn("is_respelled", lit(True))
        .unionByName(
            offset_matches.withColumn("is_respelled", lit(False)),
            allowMissingColumns=True,
        )
        .groupBy(*TILE_KEY)
        .agg(
            bool_or("is_respelled").alias("is_respelled"), F.max("shift").alias("shift")
        )
    )

    def collect_sorted_if(condition: Column, column: str) -> Column:
        return sort_array(collect_set(when(condition, col(column))))

    unmet_requirements = skew_aware_join(
        explode_camera_lists(manifests), missing, TILE_KEY, "left_semi"
    )
    id_corrections = collect_sorted_if(col("is_respelled"), "camera_id").alias(
        "respelled"
    )
    clock_corrections = collect_sorted_if(~col("is_respelled"), "shift").alias("shifts")
    return (
        count_remaining(
            unmet_requirements, recoverable_tiles, id_corrections, clock_corrections
        )
        .filter(col("remaining") == 0)
        .select(
            *MANIFEST_KEY,
            "respelled",
            col("shifts.camera_id").alias("retimed"),
            "shifts.offset_s",
            "shifts.required_count",
            "shifts.matched_now",
            "shifts.matched_shifted",
        )
    )


def find_lost_manifests(
    manifests: DataFrame, arrivals: DataFrame, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Find timestamps at which a cube's manifest was probably lost.

    These fall between two consecutive manifests at most ``max_gap`` apart, and have tiles from all
    of the earlier manifest's cameras. Candidates are limited to timestamps at which its first
    camera delivered; the completion join then checks each against the full camera list.
    """
    latest_manifests = get_latest_manifests(manifests).select(*MANIFEST_KEY, "cameras")
    blocks = sequence(period_index("previous.ts", max_gap), period_index("ts", max_gap))
    gaps = (
        with_previous(latest_manifests, "cube_id", max_gap, "cameras")
        .filter(size("previous.cameras") > 0)
        .select(
            "cube_id",
            col("previous.ts").alias("previous_ts"),
            col("ts").alias("next_ts"),
            "previous.cameras",
            get("previous.cameras", 0).alias("camera_id"),
            explode(blocks).alias("block"),
        )
    )
    # Timestamps are whole seconds, so each set has at most one entry per second of the block.
    arrivals_by_block = (
        clean_arrivals(arrivals)
        .groupBy("camera_id", period_index("ts", max_gap).alias("block"))
        .agg(collect_set("ts").alias("instants"))
    )
    timestamps_in_gap = F.filter(
        "instants", lambda ts: (col("previous_ts") < ts) & (ts < col("next_ts"))
    )
    candidates = skew_aware_join(
        gaps, arrivals_by_block, ["camera_id", "block"]
    ).select(
        explode(timestamps_in_gap).alias("ts"),
        "cube_id",
        "previous_ts",
        "next_ts",
        "cameras",
    )
    verdicts = check_completion(candidates, delivered_tiles(arrivals))
    return verdicts.filter(has_status(COMPLETE)).select(candidates.columns)
