"""Feed-level operators: cleaning, merging into a log, and deduplication."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    shiftrightunsigned,
    size,
    struct,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from rollcall.functions.records import clean_camera_list, is_from_feed
from rollcall.operators.skew import skew_aware_join
from rollcall.schemas import (
    ARRIVAL,
    DELIVERY_ORDER,
    FEED_COLUMNS,
    MANIFEST,
    MANIFEST_KEY,
    TILE_KEY,
)


def clean_manifests(manifests: DataFrame) -> DataFrame:
    """Drop manifests with a null ``ts`` or ``cube_id``, and remove nulls from camera lists."""
    valid_manifests = manifests.filter(
        col("ts").isNotNull() & col("cube_id").isNotNull()
    )
    return valid_manifests.withColumn("cameras", clean_camera_list())


def clean_arrivals(arrivals: DataFrame) -> DataFrame:
    """Drop arrivals with a null ``ts`` or ``camera_id``."""
    return arrivals.filter(col("ts").isNotNull() & col("camera_id").isNotNull())


def with_event_time(df: DataFrame, column: str = "ts") -> DataFrame:
    """Add ``event_ms``: the event time in epoch milliseconds, or 0 if it is null."""
    return df.withColumn("event_ms", zeroifnull(unix_millis(column)))


def with_required_count(manifests: DataFrame) -> DataFrame:
    """Add ``required``: the number of camera list entries, which is the initial remaining count."""
    return manifests.withColumn("required", size(clean_camera_list()).cast("long"))


def merge_feeds(manifests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Union both feeds into one log. ``feed`` identifies the source; missing columns are null."""
    return manifests.select(lit(MANIFEST).alias("feed"), "*").unionByName(
        arrivals.select(lit(ARRIVAL).alias("feed"), "*"), allowMissingColumns=True
    )


def extract_feed(log: DataFrame, feed: str) -> DataFrame:
    """Select one feed's rows and columns from a merged log."""
    return log.filter(is_from_feed(feed)).select(*FEED_COLUMNS[feed])


def get_latest_manifests(manifests: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest manifest for each event time and cube, which supersedes earlier ones.

    ``extra_aggs`` are additional aggregates computed over all deliveries of the key.
    """
    last_delivery = F.max(struct(*DELIVERY_ORDER, "cameras")).alias("_last")
    latest = (
        clean_manifests(manifests)
        .groupBy(*MANIFEST_KEY)
        .agg(last_delivery, *extra_aggs)
    )
    return latest.select("*", "_last.*").drop("_last")


def delivered_tiles(arrivals: DataFrame) -> DataFrame:
    """Return one row per delivered tile, with its ``first_received_at``."""
    first_received_at = F.min("received_at").alias("first_received_at")
    return clean_arrivals(arrivals).groupBy(*TILE_KEY).agg(first_received_at)


def deduplicate_deliveries(arrivals: DataFrame) -> DataFrame:
    """Drop duplicates replayed by a reader restart. Retries have their own ``seq`` and are kept."""
    first_received_at = F.min("received_at").alias("received_at")
    return clean_arrivals(arrivals).groupBy(*TILE_KEY, "seq").agg(first_received_at)


def deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return one row per tile, with its first delivery and its number of ``deliveries``."""
    first_delivery = F.min(struct(*DELIVERY_ORDER))
    return (
        deduplicate_deliveries(arrivals)
        .groupBy(*TILE_KEY)
        .agg(
            first_delivery["received_at"].alias("first_received_at"),
            first_delivery["seq"].alias("first_seq"),
            count("*").alias("deliveries"),
        )
    )


def filter_cubes(manifests: DataFrame, cubes: DataFrame | Iterable[str]) -> DataFrame:
    """Filter manifests to ``cubes``: a DataFrame with ``cube_id``, or a small collection of IDs."""
    if isinstance(cubes, DataFrame):
        return manifests.join(cubes.select("cube_id"), "cube_id", "left_semi")
    return manifests.filter(col("cube_id").isin(list(cubes)))


def mask_other_cubes(log: DataFrame, cubes: DataFrame | Iterable[str]) -> DataFrame:
    """Null out ``cube_id`` and ``cameras`` in the manifests that :func:`filter_cubes` would drop.

    The join ignores masked rows, but their timestamps still advance their feed's watermark.
    """
    if isinstance(cubes, DataFrame):
        # Join only the manifests: every arrival has a null cube_id, which would skew the join.
        watched_cubes = cubes.select("cube_id", lit(True).alias("_watched")).distinct()
        flagged = skew_aware_join(
            log.filter(is_from_feed(MANIFEST)), watched_cubes, ["cube_id"], "left"
        ).unionByName(log.filter(~is_from_feed(MANIFEST)), allowMissingColumns=True)
    else:
        flagged = log.withColumn("_watched", col("cube_id").isin(list(cubes)))
    masked_columns = {
        name: when(col("_watched"), col(name)) for name in ("cube_id", "cameras")
    }
    return flagged.withColumns(masked_columns).select(*log.columns)


def sample_instants(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Deterministically sample a ``fraction`` of the event times, keeping all of their rows.

    Sampling hashes only the seed and ``ts``, so both feeds keep the same event times and the join
    gives the same results for them as it does on the full dataset.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), "ts"), 11) / 2**53
    return df.filter(col("ts").isNotNull() & (normalized_hash < fraction))
