"""State for a join without expiry, stored as Parquet partitioned by the day of ``ts``.

A state store needs several reads and writes per entry of each camera list, which pays off when a
micro-batch is small relative to the state. In a backlog, each batch spans days and few of its rows
ever match a later row. Each batch is therefore stored as is and processed with a batch join that
includes only the earlier rows it affects. Day partitions absent from the batch are pruned.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from rollcall.functions.records import has_join_keys
from rollcall.functions.times import DAY, period_index
from rollcall.operators.feeds import (
    clean_arrivals,
    delivered_tiles,
    get_latest_manifests,
)
from rollcall.operators.sieve import prefilter_by_keys
from rollcall.schemas import LOG_COLUMNS, LOG_SCHEMA, MANIFEST_KEY, TILE_KEY
from rollcall.sources.folders import Folder
from rollcall.sources.scratch import materialize
from rollcall.sources.tables import read_folders, union_by_name, write_partitioned
from rollcall.streaming.latch import compute_cube_updates


class Archive:
    """Stores the rows with valid join keys from every micro-batch that a job has ingested."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._days = {
            batch_id: self._portion(batch_id).numbers("day")
            for batch_id in folder.committed("portion")
        }

    def append(self, log_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch unless it is already committed."""
        batch_dir = self._portion(batch_id)
        if not batch_dir.is_committed():
            valid_df = log_df.filter(has_join_keys()).select(*LOG_COLUMNS, "portion")
            with batch_dir.draft() as staging_dir:
                write_partitioned(
                    valid_df.withColumn("day", period_index("ts", DAY)),
                    "day",
                    staging_dir,
                )
        # Copy on write, since other threads may be reading the old mapping.
        self._days = self._days | {batch_id: batch_dir.numbers("day")}

    def updates(self, batch_id: int) -> DataFrame:
        """Compute the equivalent of ``latch.stream_cube_updates`` for a stored micro-batch.

        Use within a ``scratch_scope``.
        """
        days = set(self._days[batch_id])
        log_df = self._read((batch_id, day) for day in days)
        if prior_partitions := [
            (prior_id, day)
            for prior_id, day in self._parts()
            if prior_id < batch_id and day in days
        ]:
            log_df = union_by_name(
                log_df, *_select_affected_history(self._read(prior_partitions), log_df)
            )
        updates_df = compute_cube_updates(log_df.withColumn("expiring", lit(False)))
        return updates_df.filter(col("portion") == batch_id)

    def held(self) -> DataFrame:
        """Return the latest manifests and the delivered tiles."""
        log_df = self._read(self._parts())
        return union_by_name(get_latest_manifests(log_df), delivered_tiles(log_df))

    def _portion(self, batch_id: int) -> Folder:
        return self._folder / f"portion={batch_id}"

    def _parts(self) -> list[tuple[int, int]]:
        return [
            (batch_id, day) for batch_id, days in self._days.items() for day in days
        ]

    def _read(self, partitions: Iterable[tuple[int, int]]) -> DataFrame:
        folders = (
            self._portion(batch_id) / f"day={day}" for batch_id, day in partitions
        )
        return read_folders(self._folder.spark, f"{LOG_SCHEMA}, portion long", folders)


def get_archive_folder(job_dir: Folder) -> Folder:
    """Return the archive folder of the job in ``job_dir``. The folder may not exist."""
    return job_dir / "work" / "archive"


def _select_affected_history(
    history_df: DataFrame, new_df: DataFrame
) -> list[DataFrame]:
    """Select the earlier manifests of cubes affected by new rows, and the earlier tiles they list.

    The prefilter may let a few unaffected cubes through. These false positives also come with all
    their rows, so they show no change.
    """

    def filter_manifests(df: DataFrame) -> DataFrame:
        return df.filter(col("cube_id").isNotNull())

    def explode_cameras(df: DataFrame) -> DataFrame:
        return filter_manifests(df).select(
            *MANIFEST_KEY, explode("cameras").alias("camera_id")
        )

    overlapping_df = materialize(prefilter_by_keys(new_df, history_df, ["ts"]))
    if overlapping_df.isEmpty():
        return []
    matched_entries_df = prefilter_by_keys(
        explode_cameras(history_df), clean_arrivals(overlapping_df), TILE_KEY
    )
    affected_df = union_by_name(matched_entries_df, filter_manifests(overlapping_df))
    manifests_df = materialize(
        prefilter_by_keys(filter_manifests(history_df), affected_df, MANIFEST_KEY)
    )
    tiles_df = prefilter_by_keys(
        clean_arrivals(history_df),
        explode_cameras(manifests_df.union(overlapping_df)),
        TILE_KEY,
    )
    return [manifests_df, materialize(tiles_df)]
