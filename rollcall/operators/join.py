"""Batch completion join: find which manifests are complete and which cameras the rest are missing.

An entry in a manifest's camera list matches any arrival with exactly the same timestamp and camera.
One arrival satisfies every cube that lists it, and duplicate arrivals count once.

Rows are shuffled by tile key or manifest key, never by timestamp alone, so a hot timestamp is
distributed across the cluster. Resends and retries are deduplicated before each shuffle, and the
skew-aware join splits hot tiles that many cubes list. The ``*_by_instant`` functions measure skew
first and use this strategy only for hot timestamps.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    inline,
    isnull,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from rollcall.functions.arrays import evaluate_once, find_sorted
from rollcall.functions.records import has_status, sort_prefix, derive_status
from rollcall.functions.times import add_duration
from rollcall.operators.feeds import (
    clean_arrivals,
    clean_manifests,
    delivered_tiles,
    get_latest_manifests,
)
from rollcall.operators.instants import match_by_instant
from rollcall.operators.skew import skew_aware_join
from rollcall.schemas import (
    COMPLETE,
    DEFAULT_WAIT,
    DELIVERY_ORDER,
    INCOMPLETE,
    MANIFEST_KEY,
    TILE_KEY,
)


@dataclass(frozen=True)
class JoinKeys:
    """Key column names for a completion join.

    ``instant`` is the timestamp, ``item`` the entity to complete and ``part`` what it requires.
    """

    instant: str
    item: str
    part: str


CAMERA_KEYS = JoinKeys(instant="ts", item="cube_id", part="camera_id")


def match(
    required: DataFrame, delivered: DataFrame, keys: JoinKeys = CAMERA_KEYS
) -> DataFrame:
    """Left join requirements to their deliveries and add an ``arrived`` flag.

    ``delivered`` must have one row per timestamp and part.
    """
    flagged = delivered.withColumn("arrived", lit(True))
    matched = skew_aware_join(required, flagged, [keys.instant, keys.part], "left")
    return matched.withColumn("arrived", col("arrived").isNotNull())


def count_remaining(
    required: DataFrame,
    delivered: DataFrame,
    *extra_aggs: Column,
    keys: JoinKeys = CAMERA_KEYS
) -> DataFrame:
    """Count the ``required`` and ``remaining`` parts per timestamp and item.

    ``required`` has one row per part that an item needs, and ``delivered`` one row per timestamp
    and part. ``extra_aggs`` are additional aggregates over each item's rows from :func:`match`.
    """
    return (
        match(required, delivered, keys)
        .groupBy(keys.instant, keys.item)
        .agg(
            count(keys.part).alias("required"),
            count(when(~col("arrived"), col(keys.part))).alias("remaining"),
            *extra_aggs,
        )
    )


def check_completion(camera_lists: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compute the completion status of each camera list from the delivered tiles.

    ``camera_lists`` has one row per timestamp and cube. The result keeps its columns and adds
    ``required``, ``remaining``, the sorted ``missing`` cameras and ``status``. Only the few
    unmatched entries are shuffled back to their lists.
    """
    shortfalls = (
        skew_aware_join(_explode_entries(camera_lists), tiles, TILE_KEY, "left_anti")
        .groupBy(*MANIFEST_KEY)
        .agg(count("*").alias("remaining"), collect_set("camera_id").alias("missing"))
    )
    return _join_shortfalls(camera_lists, shortfalls)


def check_completion_with_trigger(
    camera_lists: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Like :func:`check_completion`, but also report the last camera to arrive for complete lists.

    Adds that camera as ``trigger_camera_id`` and its first receive time as ``last_tile_at``. This
    is more expensive because it aggregates every entry.
    """
    missing = collect_set(when(~col("arrived"), col("camera_id"))).alias("missing")
    last_tile = F.max(struct("first_received_at", "camera_id")).alias("last_tile")
    return _join_shortfalls(
        camera_lists,
        count_remaining(_explode_entries(camera_lists), tiles, missing, last_tile),
        *_trigger_columns(),
    )


def check_completion_by_instant(
    camera_lists: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Like :func:`check_completion_with_trigger`, but shuffle entries only for hot timestamps.

    A cube may have several lists, provided that other columns distinguish them.
    """
    is_list = isnull("camera_id")
    unmatched_camera = when(isnull("arrived"), col("camera_id"))

    def aggregate_matches(matched: DataFrame) -> DataFrame:
        return matched.groupBy(*camera_lists.drop("cameras").columns).agg(
            F.max("cameras").alias("cameras"),
            count(unmatched_camera).alias("remaining"),
            collect_set(unmatched_camera).alias("missing"),
            F.max(when(~is_list, struct("first_received_at", "camera_id"))).alias(
                "last_tile"
            ),
        )

    tiles = clean_arrivals(arrivals).select(
        *TILE_KEY,
        col("received_at").alias("first_received_at"),
        lit(True).alias("arrived"),
    )
    return match_by_instant(camera_lists, tiles, aggregate_matches).select(
        *camera_lists.columns, *_status_columns(), *_trigger_columns()
    )


def _trigger_columns() -> list[Column]:
    trigger = when(col("remaining") == 0, col("last_tile"))
    return [
        trigger["camera_id"].alias("trigger_camera_id"),
        trigger["first_received_at"].alias("last_tile_at"),
    ]


def _explode_entries(camera_lists: DataFrame) -> DataFrame:
    return camera_lists.select(*MANIFEST_KEY, explode("cameras").alias("camera_id"))


def _join_shortfalls(
    camera_lists: DataFrame, shortfalls: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Left join ``remaining`` and ``missing`` to each list, defaulting to 0 and an empty array."""
    joined = camera_lists.join(shortfalls, list(MANIFEST_KEY), "left")
    return joined.select(*camera_lists.columns, *_status_columns(), *extra_cols)


def _status_columns() -> list[Column]:
    required = size("cameras").cast("long")
    remaining = zeroifnull("remaining")
    return [
        required.alias("required"),
        remaining.alias("remaining"),
        coalesce(sort_array("missing"), array()).alias("missing"),
        derive_status(required, remaining).alias("status"),
    ]


def settle(manifests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Run :func:`check_completion` on the latest manifests, counting tiles however late they are."""
    return check_completion(get_latest_manifests(manifests), delivered_tiles(arrivals))


def reconcile_by_instant(
    manifests: DataFrame,
    arrivals: DataFrame,
    then: Callable[[DataFrame], DataFrame] = lambda verdicts: verdicts,
) -> DataFrame:
    """Return the same result as :func:`settle`, with far less shuffle but more scans of the feeds.

    ``then`` transforms the results in the partitions that produce them, so it can regroup those of
    a non-skewed timestamp without another shuffle. It must not combine rows from different
    timestamps.
    """

    def aggregate_matches(matched: DataFrame) -> DataFrame:
        is_list = isnull("camera_id")
        latest_list = F.max(when(is_list, struct(*DELIVERY_ORDER, "cameras"))).alias(
            "last"
        )
        unmatched = sort_array(collect_set(when(~is_list, struct("camera_id")))).alias(
            "unmet"
        )
        missing_entries = evaluate_once(lacking=F.filter("last.cameras", is_unmatched))
        required, remaining = (
            size(name).cast("long") for name in ("cameras", "lacking")
        )
        return then(
            matched.filter(is_list | isnull("arrived"))
            .withColumn("_cube_code", sort_prefix("cube_id"))
            .groupBy("_cube_code", *MANIFEST_KEY)
            .agg(latest_list, unmatched)
            .select(*MANIFEST_KEY, "last.*", missing_entries)
            .select(
                *camera_lists.columns,
                required.alias("required"),
                remaining.alias("remaining"),
                sort_array(array_distinct("lacking")).alias("missing"),
                derive_status(required, remaining).alias("status"),
            )
        )

    def is_unmatched(camera: Column) -> Column:
        return (size("unmet") > 0) & find_sorted(
            "unmet", "camera_id", camera
        ).isNotNull()

    camera_lists = clean_manifests(manifests).select(
        *MANIFEST_KEY, *DELIVERY_ORDER, "cameras"
    )
    tiles = clean_arrivals(arrivals).select(*TILE_KEY, lit(True).alias("arrived"))
    return match_by_instant(camera_lists, tiles, aggregate_matches)


def settle_and_time(manifests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Run :func:`check_completion_with_trigger` on the latest manifests."""
    return check_completion_with_trigger(
        get_latest_manifests(manifests), delivered_tiles(arrivals)
    )


def completed(verdicts: DataFrame) -> DataFrame:
    """Return complete manifests with their trigger camera, which ``verdicts`` must include."""
    return verdicts.filter(has_status(COMPLETE)).select(
        *MANIFEST_KEY, "cameras", "required", "trigger_camera_id"
    )


def incomplete(verdicts: DataFrame, wait: timedelta = DEFAULT_WAIT) -> DataFrame:
    """Return incomplete manifests with their missing cameras and expiry time."""
    expires_at = add_duration("ts", wait).alias("expires_at")
    return verdicts.filter(has_status(INCOMPLETE)).select(
        *MANIFEST_KEY, "cameras", "required", "remaining", "missing", expires_at
    )


def blocking_cameras(verdicts: DataFrame) -> DataFrame:
    """Return each ``missing`` tile in ``verdicts`` with the cubes that it blocks."""
    return index_cubes_by_tile(
        verdicts.select(*MANIFEST_KEY, explode("missing").alias("camera_id"))
    )


def with_blocking_cameras(verdicts: DataFrame) -> DataFrame:
    """Return ``verdicts`` and their :func:`blocking_cameras` as one table, in a single pass.

    Verdict rows have a null ``camera_id``, and tile rows have a null ``cube_id``.
    """
    is_tile = col("camera_id").isNotNull()
    details = struct(*verdicts.drop(*MANIFEST_KEY).columns)
    # arrays_zip pads the shorter array with nulls, which avoids copying the details to every tile.
    zipped = arrays_zip(concat(array(lit(None)), "missing"), array(details))
    blocked_cubes = sort_array(collect_set(when(is_tile, col("cube_id"))))
    verdict_cube_id = when(~is_tile, col("_subject")).alias("cube_id")
    return (
        verdicts.select(*MANIFEST_KEY, inline(zipped).alias("camera_id", "_details"))
        .withColumn("_subject", coalesce("camera_id", "cube_id"))
        # Omit the sort prefix so that similar IDs stay adjacent and compress better.
        .groupBy("ts", "_subject", "camera_id")
        .agg(first("_details").alias("_details"), blocked_cubes.alias("cubes"))
        .select("ts", verdict_cube_id, "_details.*", "camera_id", "cubes")
    )


def explode_camera_lists(manifests: DataFrame) -> DataFrame:
    """Explode the latest manifests into one row per camera entry, with its zero-based position."""
    entries = posexplode("cameras").alias("pos", "camera_id")
    return get_latest_manifests(manifests).select(*MANIFEST_KEY, entries)


def index_cubes_by_tile(required: DataFrame) -> DataFrame:
    """Build an inverted index from each required tile to the sorted ``cubes`` that need it."""
    return required.groupBy(*TILE_KEY).agg(
        sort_array(collect_set("cube_id")).alias("cubes")
    )


def match_requirements(manifests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return every requirement with its ``arrived`` flag and earliest matching delivery."""
    first_delivery = F.min(struct(*DELIVERY_ORDER))
    tiles = (
        clean_arrivals(arrivals)
        .groupBy(*TILE_KEY)
        .agg(
            first_delivery["received_at"].alias("first_received_at"),
            first_delivery["seq"].alias("first_seq"),
        )
    )
    return match(explode_camera_lists(manifests), tiles).select(
        *MANIFEST_KEY, "pos", "camera_id", "arrived", "first_received_at", "first_seq"
    )


def missing_cameras(manifests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return each required tile that never arrived, with the cubes that it blocks."""
    unmatched = skew_aware_join(
        explode_camera_lists(manifests),
        delivered_tiles(arrivals),
        TILE_KEY,
        "left_anti",
    )
    return index_cubes_by_tile(unmatched)


def tile_status(manifests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return one row per tile that is required, delivered or both.

    Columns: the sorted ``cubes`` that list it, their ``cube_count``, whether it ``arrived``, its
    ``first_received_at``, and whether it was ``retried`` under another ``seq``. Spark prunes the
    ``cubes`` aggregation unless that column is selected.
    """
    required = get_latest_manifests(manifests).select(
        *MANIFEST_KEY, explode(array_distinct("cameras")).alias("camera_id")
    )
    return (
        required.unionByName(clean_arrivals(arrivals), allowMissingColumns=True)
        .groupBy(*TILE_KEY)
        .agg(
            sort_array(collect_list("cube_id")).alias("cubes"),
            count("cube_id").alias("cube_count"),
            F.min("received_at").isNotNull().alias("arrived"),
            F.min("received_at").alias("first_received_at"),
            (~F.min("seq").eqNullSafe(F.max("seq"))).alias("retried"),
        )
    )


def unclaimed_arrivals(manifests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return delivered tiles that none of the latest manifests reference."""
    unreferenced = tile_status(manifests, arrivals).filter(col("cube_count") == 0)
    return unreferenced.select(*TILE_KEY, "first_received_at")


def countdown_trace(manifests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return one row per matched requirement, with its manifest's remaining count after it."""
    manifest_window = Window.partitionBy(*MANIFEST_KEY)
    arrival_window = manifest_window.orderBy(
        asc_nulls_last("first_received_at"), "camera_id", "pos"
    )
    remaining_after = count("*").over(manifest_window) - row_number().over(
        arrival_window
    )
    return (
        match(explode_camera_lists(manifests), delivered_tiles(arrivals))
        .withColumn("remaining_after", remaining_after)
        .filter("arrived")
        .select(
            *MANIFEST_KEY, "pos", "camera_id", "first_received_at", "remaining_after"
        )
    )
