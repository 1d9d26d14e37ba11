"""Buffer each timestamp's records until its deadline, so the batch join can resolve them once.

State is deduplicated to one row per active manifest and one per tile. All rows for a timestamp are
evicted in the same micro-batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from rollcall.functions.records import has_join_keys
from rollcall.operators.feeds import clean_arrivals, clean_manifests
from rollcall.operators.join import check_completion
from rollcall.schemas import DELIVERY_ORDER, MANIFEST_KEY, TILE_KEY
from rollcall.sources.folders import Folder
from rollcall.streaming.deadline import Deadline, watermark_window

BUFFER_KEY = ("ts", "cube_id", "camera_id")


def buffer_until_expiry(
    log_df: DataFrame, deadline: Deadline, period: timedelta | None = None
) -> DataFrame:
    """Emit the latest record for each key when its timestamp expires. Runs in append mode.

    If ``period`` is given, all timestamps in a period are emitted together after the last expires.
    """
    on_time_df = log_df.filter(has_join_keys() & deadline.admits()).select(
        *BUFFER_KEY, struct(*DELIVERY_ORDER, "cameras").alias("delivery")
    )
    return (
        deadline.watermarked(on_time_df, log_df)
        .groupBy(*BUFFER_KEY, watermark_window(period) if period else "mark")
        .agg(F.max("delivery").alias("delivery"))
        .select(*BUFFER_KEY, "delivery.*")
    )


def still_held(checkpoint: Folder) -> DataFrame:
    """Read the rows that :func:`buffer_until_expiry` has not yet emitted from its state store."""
    state_df = checkpoint.spark.read.format("statestore").load(checkpoint.path)
    return state_df.select(*(f"key.{name}" for name in BUFFER_KEY), "value.max.*")


def resolve_buffered_manifests(buffered_df: DataFrame) -> DataFrame:
    """Check manifest completion for emitted or still buffered rows, which are already unique."""
    manifests_df = clean_manifests(buffered_df).select(*MANIFEST_KEY, "cameras")
    return check_completion(manifests_df, clean_arrivals(buffered_df).select(*TILE_KEY))
