"""Write the completions of the prompt (low-latency) join and track manifest revisions.

A cube whose camera list never changes completes once, which the join state alone can detect. Each
revised list can complete again, depending on delivery order. A revised cube therefore keeps one
extra state row until its timestamp expires, holding the active version and the completion count.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, size, when

from rollcall.functions.times import DAY, period_index
from rollcall.operators.feeds import clean_manifests
from rollcall.operators.revisions import follow_revisions
from rollcall.operators.sieve import prefilter_by_keys
from rollcall.schemas import MANIFEST_KEY
from rollcall.sources.folders import Folder
from rollcall.sources.scratch import scratch_scope
from rollcall.sources.tables import AppendTable, read_folders
from rollcall.sources.working import Cursor, WorkingFolders
from rollcall.streaming.inbox import MicroBatch

COMPLETED_SCHEMA = """
    manifest_seq bigint, received_at timestamp, ts timestamp, cube_id string, cameras array<string>,
    required bigint, trigger_camera_id string, last_tile_at timestamp, emission_no int, run_no int,
    delivery_no int"""
COMPLETED_TABLE = "completed"
DAY_INDEX_FILE = "days.json"
# Maximum number of manifest deliveries for one cube that a single task sorts.
DELIVERIES_PER_BLOCK = 50_000


class ActiveVersionStore:
    """Stores the active version of each unexpired revised cube, partitioned by the day of ``ts``.

    A micro-batch overwrites only the partitions it affects, and the replaced files are cleaned up.
    """

    def __init__(self, root: Folder):
        self._root = root
        self._folders = WorkingFolders(root)
        self.cursor = Cursor(root, "followed")
        index_json = (
            (root / self.cursor.note / DAY_INDEX_FILE).read_text()
            if self.cursor.note
            else "[]"
        )
        self._holders: dict[int, str] = dict(json.loads(index_json))

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the active versions for all days, or only for ``days`` if given."""
        selected_days = self._holders.keys() & (self._holders if days is None else days)
        folders = (
            self._root / self._holders[day] / f"rows/to={day}" for day in selected_days
        )
        versions_df = read_folders(self._root.spark, COMPLETED_SCHEMA, folders)
        return versions_df.withColumnRenamed("manifest_seq", "seq")

    @contextmanager
    def rewriting(self, days: Collection[int], batch_id: int) -> Iterator[Folder]:
        """Yield an output folder whose ``to=day`` partitions replace ``days`` on success."""
        folder_name = self._folders.new()
        output_dir = self._root / folder_name / "rows"
        yield output_dir
        replaced_folders = {
            day: self._holders.pop(day) for day in self._holders.keys() & days
        }
        self._holders |= {
            day: folder_name for day in days if (output_dir / f"to={day}").exists()
        }
        (self._root / folder_name / DAY_INDEX_FILE).write_text(
            json.dumps(list(self._holders.items()))
        )
        self.cursor.advance(batch_id, folder_name)
        for day, old_folder_name in replaced_folders.items():
            self._folders.free(old_folder_name, f"rows/to={day}")
        self._folders.keep_only({folder_name, *self._holders.values()})


@dataclass(frozen=True)
class CompletionWriter:
    """Appends a row the first time a manifest version has all its tiles while it is active.

    ``emission_no`` numbers a cube's completions for one timestamp. Records apply in order of
    receipt, manifests first, even within a micro-batch. ``trigger_camera_id`` is the listed camera
    that arrived last, at ``last_tile_at``. ``run_no`` and ``delivery_no`` are 1-based and identify
    the run and the ingest that produced the completion.
    """

    completed: AppendTable
    versions: ActiveVersionStore
    run_no: int
    block_deliveries: int = DELIVERIES_PER_BLOCK

    def write(self, candidates_df: DataFrame, portion: MicroBatch) -> None:
        """Append a batch's completions, given its stored ``latch.stream_outcome_candidates``."""
        if portion.number <= self.versions.cursor.number:
            return
        unrevised_df = candidates_df.filter(col("last_tile").isNotNull()).select(
            *MANIFEST_KEY, "first.*", "last_tile", lit(1).alias("emission_no")
        )
        revised_df = candidates_df.filter("revised")
        day = period_index("ts", DAY)
        max_deliveries_by_day = dict(
            revised_df.groupBy(day).agg(F.max("deliveries")).collect()
        )
        if not (days := max_deliveries_by_day.keys()):
            self.completed.append(
                self._completions(unrevised_df, portion), portion.number
            )
            return

        with scratch_scope(), self.versions.rewriting(
            days, portion.number
        ) as output_dir:
            versions_df = follow_revisions(
                revised_df,
                self.versions.read(days),
                clean_manifests(
                    prefilter_by_keys(portion.rows(), revised_df, MANIFEST_KEY)
                ),
                in_blocks=max(max_deliveries_by_day.values()) > self.block_deliveries,
            )
            destinations = array(
                when(col("completes"), COMPLETED_TABLE),
                when(col("remains"), day.cast("string")),
            )
            routed_df = versions_df.withColumn(
                "to", explode(array_compact(destinations))
            ).unionByName(
                unrevised_df.withColumn("to", lit(COMPLETED_TABLE)),
                allowMissingColumns=True,
            )
            self._completions(routed_df, portion, "to").write.partitionBy("to").parquet(
                output_dir.path
            )
            self.completed.adopt(output_dir / f"to={COMPLETED_TABLE}", portion.number)

    def _completions(
        self, versions_df: DataFrame, portion: MicroBatch, *extra_columns: str
    ) -> DataFrame:
        return versions_df.select(
            col("seq").alias("manifest_seq"),
            *("received_at", *MANIFEST_KEY, "cameras"),
            size("cameras").cast("long").alias("required"),
            col("last_tile.camera_id").alias("trigger_camera_id"),
            col("last_tile.received_at").alias("last_tile_at"),
            "emission_no",
            lit(self.run_no).alias("run_no"),
            lit(portion.delivery.number + 1).alias("delivery_no"),
            *extra_columns,
        )
