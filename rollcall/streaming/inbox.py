"""The staging folder that feeds the queries of a streaming job.

An *ingest* (``delivery``) is all the data available from the feeds at one time. It is staged as
*micro-batches* (``portion``), which are released in order and cleaned up as soon as their results
are published. A backlog of any length therefore needs only one batch's state, and no copy of the
input is retained.

One small record per ingest commits its batches together with the feed clocks, the read position
and the job settings.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from rollcall.schemas import LOG_SCHEMA, QUARANTINE_SCHEMA
from rollcall.sources.folders import Folder
from rollcall.sources.scratch import materialize, scratch_scope
from rollcall.sources.tables import (
    AppendTable,
    read_folders,
    union_by_name,
    write_partitioned,
)
from rollcall.sources.working import Cursor, WorkingFolders
from rollcall.streaming import dispatch
from rollcall.streaming.deadline import END_OF_TIME_MS, START_OF_TIME_MS, Deadline
from rollcall.streaming.dispatch import TIMER_SCHEMA, PENDING_TIMERS, BATCH_SCHEMA
from rollcall.streaming.timetable import (
    INITIAL_PROGRESS_MS,
    BatchScheduler,
    PeriodStats,
    ScheduledBatch,
    progress,
)

logger = logging.getLogger(__name__)

SIDE_OUTPUT_SCHEMAS = {
    dispatch.QUARANTINE: QUARANTINE_SCHEMA,
    dispatch.LATE: LOG_SCHEMA,
}
# Maximum number of batches by which the queries may run ahead of post-processing.
MAX_PENDING_BATCHES = 3
# Up to this many batches, an ingest is not repartitioned, so each task may write a file per batch.
SMALL_BATCH_COUNT = 30


@dataclass(frozen=True)
class IngestRecord:
    """The commit record of an ingest. ``bookmark`` is the position at which the feeds resume."""

    number: int = -1
    folder: str = ""
    turns: list[ScheduledBatch] = field(default_factory=list)
    next_portion: int = 0
    clocks: Mapping[str, int] = field(default_factory=dict)
    bookmark: Mapping[str, Any] = field(default_factory=dict)
    settings: Mapping[str, str] = field(default_factory=dict)

    def reached(self) -> dict[int, int]:
        """Return the feeds' progress after each batch, keyed by batch ID."""
        progress_by_batch = {entry.portion: entry.after for entry in self.turns}
        return progress_by_batch | {
            entry.portion: progress(self.clocks) for entry in self.turns[-1:]
        }


@dataclass(frozen=True)
class MicroBatch:
    """The input of one micro-batch, and the ``folder`` of all that is kept until it is finished."""

    number: int
    turns: list[ScheduledBatch]
    delivery: IngestRecord
    folder: Folder

    @property
    def is_lead_in(self) -> bool:
        """Whether this batch contains only the heartbeat for the next batch."""
        return self.turns[-1].beginning == INITIAL_PROGRESS_MS

    def rows(self) -> DataFrame:
        """Read all rows as a static DataFrame, once the queries have consumed them."""
        data_dirs = filter(
            Folder.exists, [self.folder / "taken", self.folder / "transient"]
        )
        return read_folders(self.folder.spark, BATCH_SCHEMA, data_dirs)

    def transient(self) -> DataFrame | None:
        """Read the rows that bypassed the stream because their timestamps need no state, if any."""
        transient_dir = self.folder / "transient"
        return (
            read_folders(transient_dir.spark, BATCH_SCHEMA, [transient_dir])
            if transient_dir.exists()
            else None
        )


@dataclass(frozen=True)
class BatchSideTable:
    """An intermediate table that is written once per micro-batch and cleaned up with it."""

    name: str
    schema: StructType | str
    compact: bool = False

    def write(self, df: DataFrame, portion: MicroBatch) -> None:
        """Write a batch's rows unless they are already committed."""
        self._table(portion).append(df, portion.number)

    def read(self, portion: MicroBatch) -> DataFrame:
        """Read a batch's rows, or return an empty DataFrame if none were written."""
        return self._table(portion).read(portion.number)

    def _table(self, portion: MicroBatch) -> AppendTable:
        return AppendTable(
            portion.folder / f"{self.name}_notes", self.schema, compact=self.compact
        )


BatchHandler = Callable[[MicroBatch], None]


class Inbox:
    """Stages a job's ingests in ``work_dir``. Late and quarantined rows go to tables in ``output``.

    All queries of a job stream from the same folder, so they see the feeds interleaved identically.
    The job enables ``sets_alarms`` if any query needs timers, and ``diverts_transient`` if none
    needs transient rows. If ``window`` is set, the timestamps in each window are evicted from state
    together at the end of that window.
    """

    def __init__(self, work_dir: Folder, output: Folder, deadline: Deadline | None):
        self._spark = work_dir.spark
        self._output = output
        self._deadline = deadline
        self._records = work_dir / "deliveries"
        self._root = work_dir / "inbox"
        self._waiting = self._root / "waiting"
        self._folders, self._finished = WorkingFolders(self._root), Cursor(
            self._root, "finished"
        )
        self.sets_alarms = self.diverts_transient = False
        self.window: timedelta | None = None
        self._portions: dict[int, MicroBatch] = {}
        initial_clocks = dict.fromkeys(
            deadline.feeds if deadline else (), START_OF_TIME_MS
        )
        self.last = next(self._newest_first(), IngestRecord(clocks=initial_clocks))
        for ingest in self._newest_first():
            if ingest.next_portion <= self._finished.number + 1:
                break
            self._enqueue(ingest)

    def waits_for(self, feeds: Collection[str]) -> bool:
        """Return whether any of ``feeds`` still holds back expiry."""
        return any(
            self.last.clocks.get(feed, END_OF_TIME_MS) < END_OF_TIME_MS
            for feed in feeds
        )

    def stream(self) -> DataFrame:
        """Stream the released rows, heartbeats and timers, with their ascending ``portion`` IDs."""
        self._waiting.create()
        return self._spark.readStream.schema(BATCH_SCHEMA).parquet(
            (self._waiting / "*").path
        )

    def portion(self, batch_id: int) -> MicroBatch:
        """Return an unfinished batch by ID, which matches the micro-batch ID in every query."""
        return self._portions[batch_id]

    def stage(
        self,
        df: DataFrame,
        periods: list[PeriodStats],
        scheduler: BatchScheduler,
        final: bool,
        **metadata: Mapping,
    ) -> None:
        """Atomically stage the next ingest. All timestamps expire after a ``final`` ingest.

        ``df`` must have the period start in ``beginning``. ``metadata`` is saved in the record.
        """
        previous = self.last
        schedule, clocks = scheduler.schedule(
            periods, previous.clocks, previous.next_portion
        )
        clocks = dict.fromkeys(clocks, END_OF_TIME_MS) if final else clocks
        next_batch_id = schedule[-1].portion + 1 if schedule else previous.next_portion
        folder_name = self._folders.new()
        ingest = IngestRecord(
            previous.number + 1,
            folder_name,
            schedule,
            next_batch_id,
            clocks,
            **metadata,
        )
        if schedule:
            with scratch_scope():
                self._store(df, ingest)
        (self._records / f"delivery={ingest.number}").write_text(
            json.dumps(asdict(ingest))
        )
        self.last = ingest
        self._enqueue(ingest)

    def let_in(
        self,
        await_queries: Callable[[], None],
        prepare: BatchHandler,
        post_process: BatchHandler,
        before_ms: int,
    ) -> None:
        """Release the staged batches that begin before ``before_ms`` to the queries.

        ``await_queries`` blocks until the queries have consumed the available input. While they
        process later batches, ``prepare`` runs on each batch, then ``post_process`` in batch order.
        """

        def finalize_batch(portion: MicroBatch, dependencies: list[Future]) -> None:
            # Propagate any failure from this batch's preparation or from the previous batch.
            for future in dependencies:
                future.result()
            post_process(portion)
            self._free(portion)

        with ThreadPoolExecutor(
            1
        ) as serial_executor, ThreadPoolExecutor() as parallel_executor:
            pending_futures: list[Future] = []
            for _, portion in sorted(self._portions.items()):
                if portion.turns[-1].beginning >= before_ms:
                    break
                self._pass_through(portion, await_queries)
                prepare_future = parallel_executor.submit(prepare, portion)
                pending_futures.append(
                    serial_executor.submit(
                        finalize_batch, portion, [prepare_future, *pending_futures[-1:]]
                    )
                )
                if len(pending_futures) > MAX_PENDING_BATCHES:
                    pending_futures.pop(0).result()
            for future in pending_futures:
                future.result()
        folders_to_keep = {
            portion.delivery.folder for portion in self._portions.values()
        }
        if self._staged(self.last, PENDING_TIMERS).exists():
            folders_to_keep.add(self.last.folder)
        self._folders.keep_only(folders_to_keep)

    def _store(self, df: DataFrame, ingest: IngestRecord) -> None:
        progress_by_batch = ingest.reached()
        dispatcher = dispatch.Dispatcher(
            ingest.turns, progress_by_batch, self._deadline, self.window
        )
        routed_df = dispatcher.send(df)
        control_dfs = [dispatcher.heartbeats(self._spark)]
        if self._deadline and self.sets_alarms:
            pending_timers_df = self._staged_rows(
                self.last, PENDING_TIMERS, TIMER_SCHEMA
            )
            timers_df = materialize(
                pending_timers_df.union(
                    dispatch.get_pending_timers(routed_df)
                ).distinct()
            )
            control_dfs.append(dispatcher.alarms(timers_df))
            if self.diverts_transient:
                stateful_ts_df = materialize(timers_df.select("alarm.ts").distinct())
                routed_df = dispatch.route_transient_rows(routed_df, stateful_ts_df)
        output_df = union_by_name(routed_df, *control_dfs)
        if len(progress_by_batch) > SMALL_BATCH_COUNT:
            # Limit each batch to at most one file per state partition.
            max_files = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            file_index = pmod(xxhash64("seq", spark_partition_id()), lit(max_files))
            output_df = output_df.repartition("to", file_index)
        write_partitioned(output_df, "to", self._root / ingest.folder / "rows")

    def _pass_through(
        self, portion: MicroBatch, await_queries: Callable[[], None]
    ) -> None:
        """Release a batch and wait for the queries to consume it, unless they already have."""
        waiting_dir = self._waiting / str(portion.number)
        portion.folder.create()
        for prefix, target_dir in [
            (dispatch.TRANSIENT, portion.folder / "transient"),
            ("", waiting_dir),
        ]:
            if (
                staged_dir := self._staged(
                    portion.delivery, f"{prefix}{portion.number}"
                )
            ).exists():
                staged_dir.move_to(target_dir)
        if portion.number == portion.delivery.turns[0].portion:
            self._set_aside(portion.delivery)
        if waiting_dir.exists():
            await_queries()
            waiting_dir.move_to(portion.folder / "taken")

    def _set_aside(self, ingest: IngestRecord) -> None:
        for name, schema in SIDE_OUTPUT_SCHEMAS.items():
            table = AppendTable(
                self._output / name, schema, compact=name == dispatch.LATE
            )
            # The first ingest creates the tables, even if empty, so downstream readers find them.
            if ingest.number == 0 or self._staged(ingest, name).exists():
                table.append(self._staged_rows(ingest, name, schema), ingest.number)
                self._folders.free(ingest.folder, f"rows/to={name}")

    def _free(self, portion: MicroBatch) -> None:
        self._finished.advance(portion.number)
        self._folders.free(portion.delivery.folder, f"portion={portion.number}")
        del self._portions[portion.number]
        logger.info("finished portion %d", portion.number)

    def _enqueue(self, ingest: IngestRecord) -> None:
        for batch_id, entries in groupby(ingest.turns, lambda entry: entry.portion):
            if batch_id > self._finished.number:
                batch_dir = self._root / ingest.folder / f"portion={batch_id}"
                self._portions[batch_id] = MicroBatch(
                    batch_id, list(entries), ingest, batch_dir
                )

    def _newest_first(self) -> Iterator[IngestRecord]:
        for ingest_id in reversed(self._records.numbers("delivery")):
            ingest = IngestRecord(
                **json.loads((self._records / f"delivery={ingest_id}").read_text())
            )
            yield replace(
                ingest, turns=[ScheduledBatch(*entry) for entry in ingest.turns]
            )

    def _staged(self, ingest: IngestRecord, to: str) -> Folder:
        return self._root / ingest.folder / f"rows/to={to}"

    def _staged_rows(self, ingest: IngestRecord, to: str, schema: str) -> DataFrame:
        staged_dirs = filter(Folder.exists, [self._staged(ingest, to)])
        return read_folders(self._spark, schema, staged_dirs)
