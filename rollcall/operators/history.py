"""Manifest version history, and status changes caused by late-arriving data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from rollcall.functions.records import has_status, derive_status
from rollcall.functions.times import SECOND, period_index, is_received_within
from rollcall.operators.feeds import (
    clean_manifests,
    delivered_tiles,
    get_latest_manifests,
)
from rollcall.operators.join import match, settle, check_completion_by_instant
from rollcall.operators.sieve import prefilter_by_keys
from rollcall.operators.skew import (
    skew_aware_join,
    max_before,
    min_after,
    with_running_aggregates,
    sum_before,
)
from rollcall.schemas import (
    ABSENT,
    COMPLETE,
    DEFAULT_WAIT,
    DELIVERY_ORDER,
    MANIFEST_KEY,
    TILE_KEY,
)
from rollcall.sources.scratch import materialize


def manifest_versions(manifests: DataFrame) -> DataFrame:
    """Return each manifest version with its validity interval and the cameras added and removed.

    A delivery starts a new version unless it repeats the previous camera list. Most manifests are
    never revised and need only one aggregation; only the revised ones are sorted.
    """
    deliveries = clean_manifests(manifests)
    summary = materialize(
        deliveries.groupBy(*MANIFEST_KEY).agg(
            F.min("received_at").alias("received_at"),
            F.min("cameras").alias("cameras"),
            (F.min("cameras") != F.max("cameras")).alias("revised"),
        )
    )
    revised_keys = summary.filter("revised").select(*MANIFEST_KEY)
    candidates = prefilter_by_keys(deliveries, revised_keys, MANIFEST_KEY)
    revised = _numbered_versions(
        skew_aware_join(candidates, revised_keys, MANIFEST_KEY, "left_semi")
    )
    unrevised = summary.filter(~col("revised")).withColumn("earlier_versions", lit(0))
    previous_cameras = coalesce("previous.cameras", array())
    return unrevised.unionByName(revised, allowMissingColumns=True).select(
        *MANIFEST_KEY,
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        "cameras",
        col("received_at").alias("valid_from"),
        "valid_to",
        sort_array(array_except("cameras", previous_cameras)).alias("added"),
        sort_array(array_except(previous_cameras, "cameras")).alias("removed"),
    )


def _numbered_versions(deliveries: DataFrame) -> DataFrame:
    window_args = (MANIFEST_KEY, DELIVERY_ORDER, period_index("received_at", SECOND))
    delivery = struct(*DELIVERY_ORDER, "cameras")
    version_starts = with_running_aggregates(
        deliveries, *window_args, previous=max_before(delivery)
    ).filter(~col("cameras").eqNullSafe(col("previous.cameras")))
    return with_running_aggregates(
        version_starts,
        *window_args,
        earlier_versions=sum_before(lit(1)),
        valid_to=min_after(col("received_at")),
    )


def completion_events(manifests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compute the streaming join's output in batch, for backfills and audits.

    Returns one row per manifest version whose tiles all arrived before it was superseded.
    """
    versions = materialize(manifest_versions(manifests).drop("added", "removed"))
    last_tile_at = col("last_tile_at")
    superseded_at = col("valid_to")
    return (
        check_completion_by_instant(versions, arrivals)
        .filter(
            has_status(COMPLETE)
            & (superseded_at.isNull() | (last_tile_at < superseded_at))
        )
        .select(
            *MANIFEST_KEY,
            "version_no",
            "required",
            "trigger_camera_id",
            greatest("valid_from", last_tile_at).alias("completed_at"),
        )
    )


def find_overturned_statuses(
    manifests: DataFrame, arrivals: DataFrame, wait: timedelta = DEFAULT_WAIT
) -> DataFrame:
    """Return the manifests whose status at the deadline differs from their final status.

    ``deadline_status`` is ``absent`` if no manifest for the key had arrived by the deadline. A key's
    deadline and final camera lists go through the same join, so each feed is read once.
    """
    on_time_delivery = when(
        is_received_within(wait), struct(*DELIVERY_ORDER, "cameras")
    )
    latest_manifests = get_latest_manifests(
        manifests, F.max(on_time_delivery)["cameras"].alias("deadline_list")
    )
    all_cameras = array_union("cameras", coalesce("deadline_list", "cameras"))
    entries = latest_manifests.select(
        *MANIFEST_KEY, explode(all_cameras).alias("camera_id")
    )
    overdue = (
        match(entries, delivered_tiles(arrivals))
        .filter(~col("arrived") | ~is_received_within(wait, "first_received_at"))
        .groupBy(*MANIFEST_KEY)
        .agg(
            collect_list("camera_id").alias("unmet_then"),
            collect_list(when(~col("arrived"), col("camera_id"))).alias("unmet_now"),
        )
    )

    def status_expr(cameras_col: str, missing_col: str) -> Column:
        missing_cameras = array_intersect(cameras_col, coalesce(missing_col, array()))
        status = derive_status(size(cameras_col), size(missing_cameras))
        return when(col(cameras_col).isNull(), ABSENT).otherwise(status)

    return (
        latest_manifests.join(overdue, list(MANIFEST_KEY), "left")
        .select(
            *MANIFEST_KEY,
            status_expr("deadline_list", "unmet_then").alias("deadline_status"),
            status_expr("cameras", "unmet_now").alias("final_status"),
        )
        .filter(col("deadline_status") != col("final_status"))
    )


def find_status_changes(
    manifests: DataFrame,
    arrivals: DataFrame,
    new_manifests: DataFrame,
    new_arrivals: DataFrame,
) -> DataFrame:
    """Return ``old_status`` and ``new_status`` for manifests whose status the new rows change.

    ``old_status`` is ``absent`` for a new key. Only manifests that the new rows can affect are
    recomputed, and only against the tiles they list.
    """

    def explode_cameras(manifests_df: DataFrame) -> DataFrame:
        return manifests_df.select(*MANIFEST_KEY, explode("cameras").alias("camera_id"))

    def compute_statuses(
        manifests_df: DataFrame, arrivals_df: DataFrame, output_col: str
    ) -> DataFrame:
        return settle(manifests_df, arrivals_df).select(
            *MANIFEST_KEY, col("status").alias(output_col)
        )

    matched_entries = skew_aware_join(
        explode_cameras(manifests), delivered_tiles(new_arrivals), TILE_KEY, "left_semi"
    )
    affected_keys = (
        matched_entries.select(*MANIFEST_KEY)
        .union(new_manifests.select(*MANIFEST_KEY))
        .distinct()
    )
    old_manifests = materialize(
        skew_aware_join(manifests, affected_keys, MANIFEST_KEY, "left_semi")
    )
    combined_manifests = old_manifests.unionByName(new_manifests)
    required_tiles = explode_cameras(combined_manifests).select(*TILE_KEY).distinct()
    old_arrivals = materialize(
        skew_aware_join(arrivals, required_tiles, TILE_KEY, "left_semi")
    )
    return (
        compute_statuses(
            combined_manifests, old_arrivals.unionByName(new_arrivals), "new_status"
        )
        .join(
            compute_statuses(old_manifests, old_arrivals, "old_status"),
            list(MANIFEST_KEY),
            "left",
        )
        .fillna({"old_status": ABSENT})
        .filter(col("old_status") != col("new_status"))
        .select(*MANIFEST_KEY, "old_status", "new_status")
    )
