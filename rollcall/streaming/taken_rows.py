"""Change detection that finds the new rows in a stored log without keeping a copy of it.

Each UTC day of receipt has a digest: its row count and the sum of its row hashes. Days with an
unchanged digest are skipped and new days are ingested in full, so neither needs a shuffle. Only
changed days are compared row by row against the hashes of previously ingested rows. Hashes are
retained only for the latest days, so the job's state does not grow with the total row count.
"""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    lit,
    xxhash64,
    zeroifnull,
)

from rollcall.functions.records import multiset_digest
from rollcall.functions.times import DAY, EPOCH, period_index
from rollcall.sources.folders import Folder
from rollcall.sources.tables import read_folders, write_partitioned
from rollcall.sources.working import WorkingFolders

# Rows with a null receipt time are assigned to 0001-01-01.
NULL_DAY = 1 - EPOCH.toordinal()


class DaySnapshot(NamedTuple):
    """A day's digest at its last ingestion, and the working folders that hold its row hashes."""

    digest: str
    folders: list[str]


class SealedDayError(ValueError):
    """Raised when a stored log changes on a day whose row hashes are no longer retained."""


class LogChanges:
    """The changes to a stored log since a job saved ``bookmark``."""

    def __init__(self, log_df: DataFrame, bookmark: Mapping, work_dir: Folder):
        self._log = log_df
        self._folders = WorkingFolders(work_dir)
        self._day = coalesce(period_index("received_at", DAY), lit(NULL_DAY)).alias(
            "day"
        )
        self._hash = xxhash64(*log_df.columns).alias("row_hash")
        self._taken = {int(day): DaySnapshot(*entry) for day, entry in bookmark.items()}
        current_digests = (
            log_df.groupBy(self._day).agg(multiset_digest(self._hash)).collect()
        )
        saved_digests = {
            (day, snapshot.digest) for day, snapshot in self._taken.items()
        }
        self.digests: dict[int, str] = dict(
            set(map(tuple, current_digests)) - saved_digests
        )

    def new_rows(self) -> DataFrame:
        """Return the rows not yet ingested, including additional duplicates of ingested rows."""
        changed_days = self.digests.keys() & self._taken.keys()
        if sealed_days := [day for day in changed_days if not self._taken[day].folders]:
            raise SealedDayError(
                f"the log has changed on {(EPOCH + min(sealed_days) * DAY).date()}, which is older than "
                "the days that this job can compare; leave that day out, or reconcile it in batch"
            )
        new_days_df = self._log.filter(self._on(self.digests.keys() - changed_days))
        return (
            new_days_df.union(self._added_to(changed_days))
            if changed_days
            else new_days_df
        )

    def remember(
        self, new_rows_df: DataFrame, open_days: int
    ) -> dict[int, DaySnapshot]:
        """Save the new rows' hashes for the latest ``open_days`` and return the next bookmark."""
        self._folders.keep_only(
            {name for snapshot in self._taken.values() for name in snapshot.folders}
        )
        snapshots = self._taken | {
            day: DaySnapshot(
                digest, self._taken[day].folders if day in self._taken else []
            )
            for day, digest in self.digests.items()
        }
        latest_days = sorted(snapshots, reverse=True)[:open_days]
        folder_name = self._folders.new()
        hashes_dir = self._folders.root / folder_name / "hashes"
        hashes_df = new_rows_df.filter(self._on(latest_days)).select(
            self._day, self._hash
        )
        write_partitioned(hashes_df, "day", hashes_dir)
        for day in hashes_dir.numbers("day"):
            snapshots[day] = snapshots[day]._replace(
                folders=[*snapshots[day].folders, folder_name]
            )
        return snapshots | {
            day: snapshots[day]._replace(folders=[])
            for day in snapshots.keys() - latest_days
        }

    def _on(self, days: Collection[int]) -> Column:
        return self._day.isin(list(days))

    def _added_to(self, days: Collection[int]) -> DataFrame:
        folders = (
            self._folders.root / name / f"hashes/day={day}"
            for day in days
            for name in self._taken[day].folders
        )
        hashes_df = read_folders(self._log.sparkSession, "row_hash long", folders)
        ingested_counts_df = hashes_df.groupBy("row_hash").agg(
            count("*").alias("taken")
        )
        num_new_copies = (col("count") - zeroifnull("taken")).cast("int")
        return (
            self._log.filter(self._on(days))
            .groupBy(*self._log.columns)
            .count()
            .select("*", self._hash)
            .join(ingested_counts_df, "row_hash", "left")
            .withColumn("copy", explode(array_repeat(lit(True), num_new_copies)))
            .select(*self._log.columns)
        )
