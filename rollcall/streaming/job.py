"""Orchestration of streaming queries that share the same feeds and resume together."""

import json
from collections.abc import Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import asdict
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rollcall.functions.records import multiset_digest
from rollcall.operators.feeds import mask_other_cubes
from rollcall.operators.parsing import parse_lines, clear_valid_line_text
from rollcall.schemas import FEEDS, LOG_SCHEMA
from rollcall.sources.folders import Folder
from rollcall.sources.scratch import materialize, scratch_scope
from rollcall.sources.tables import AppendTable, create_empty_df
from rollcall.streaming.archive import Archive, get_archive_folder
from rollcall.streaming.deadline import ProgressClock, Deadline
from rollcall.streaming.dispatch import LATE, periods_of
from rollcall.streaming.inbox import Inbox, BatchSideTable, MicroBatch, BatchHandler
from rollcall.streaming.intake import FeedSource, Sink
from rollcall.streaming.settings import (
    DISABLE_NO_DATA_BATCHES_CONF,
    OutputMode,
    start_query,
)

PARSED_SCHEMA = f"{LOG_SCHEMA}, line string, reason string"


class SettingsMismatchError(ValueError):
    """Raised when a job resumes from state that was built with different settings."""


class StreamJob:
    """A group of queries over one parsed ``log`` of both feeds, writing tables under ``output``.

    Raw lines are parsed on ingestion. Invalid lines go to the ``quarantine`` table or, with
    ``strict``, fail the job. The optional ``deadline`` controls when the queries expire their
    state; rows that miss it go to the ``late`` table. ``cubes``, a DataFrame with a ``cube_id``
    column or a small collection of IDs, restricts the queries to manifests of those cubes. Up to
    ``show_rows`` rows of each append are printed.

    Checkpoints and staged rows are stored under ``home``, which defaults to ``output``. Only that
    folder needs atomic renames. Rerunning with the same ``home`` resumes the job, unless a setting
    that its state depends on has changed: the feeds, deadline, cubes, queries, or query parameters.
    """

    def __init__(
        self,
        feeds: FeedSource,
        output: str,
        deadline: Deadline | None = None,
        strict: bool = False,
        cubes: DataFrame | Iterable[str] | None = None,
        show_rows: int = 0,
        home: str | None = None,
    ):
        self.spark = feeds.spark
        self.output, self.home = Folder(self.spark, output), Folder(
            self.spark, home or output
        )
        self.work = self.home / "work"
        self.deadline = deadline
        self.inbox = Inbox(self.work, self.output, deadline)
        self.log = self.inbox.stream()
        self.late = AppendTable(self.output / LATE, LOG_SCHEMA)
        self.run_no = max(self.work.numbers("run"), default=0) + 1
        self._feeds = feeds
        self._strict = strict
        self._show_rows = show_rows
        self._cubes = (
            cubes if isinstance(cubes, DataFrame | None) else sorted(set(cubes))
        )
        self._settings = {
            "source": feeds.identity,
            **(asdict(deadline) if deadline else {}),
        }
        self._leaving_notes: set[str] = set()
        self._writers: dict[str, tuple[DataStreamWriter, OutputMode]] = {}
        self._preparations: list[BatchHandler] = []
        self._follow_ups: list[BatchHandler] = []
        self._running: list[StreamingQuery] = []
        self._threads = ThreadPoolExecutor()

    def table(
        self, name: str, schema: StructType | str, compact: bool = False
    ) -> AppendTable:
        """Return the job's output table with the given name."""
        return AppendTable(self.output / name, schema, self._show_rows, compact)

    def archive(self) -> Archive | None:
        """Return the archive that holds join state, or None if the state store is used instead.

        The archive is used for bulk feeds without a deadline. The first delivery fixes the choice,
        so later runs may use different batching.
        """
        saved_settings = self.inbox.last.settings
        if self.deadline or not (
            "archive" in saved_settings if saved_settings else self._feeds.come_in_bulk
        ):
            return None
        self._settings["archive"] = True
        return Archive(get_archive_folder(self.home))

    def add(
        self,
        name: str,
        df: DataFrame,
        sink: Sink,
        mode: OutputMode = OutputMode.APPEND,
        **query_params,
    ) -> None:
        """Register a query that passes each micro-batch to ``sink``, which must be idempotent.

        ``query_params`` are the values used to build the query. They must not change between runs.
        """
        self._writers[name] = (
            df.writeStream.outputMode(mode.output).foreachBatch(sink),
            mode,
        )
        self._settings |= {f"query {name}": mode.name, **query_params}

    def add_table(
        self,
        name: str,
        df: DataFrame,
        mode: OutputMode = OutputMode.APPEND,
        **query_params,
    ) -> AppendTable:
        """Register a query that appends its rows to the table ``name`` exactly once."""
        table = self.table(name, df.schema)
        self.add(name, df, table.append, mode, **query_params)
        return table

    def add_notes(
        self, name: str, df: DataFrame, mode: OutputMode, **query_params
    ) -> BatchSideTable:
        """Register a query that writes to a per-batch side table for follow-up handlers to publish.

        Its input log includes expiry timer rows (alarms) and may omit transient rows, which the
        follow-up handlers must then account for.
        """
        side_table = BatchSideTable(name, df.schema)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            side_table.write(batch_df, self.inbox.portion(batch_id))

        self.add(name, df, write_batch, mode, **query_params)
        self._leaving_notes.add(name)
        return side_table

    def add_preparation(self, handler: BatchHandler) -> None:
        """Register a handler to run on each micro-batch once the queries have processed it.

        Calls may run concurrently. The handler must be idempotent.
        """
        self._preparations.append(handler)

    def add_follow_up(self, handler: BatchHandler) -> None:
        """Register an idempotent handler to run on prepared micro-batches, one batch at a time."""
        self._follow_ups.append(handler)

    def run(self) -> None:
        """Start the queries, ingest the feeds, and stop when the input is exhausted."""
        self._settle_settings()
        self.inbox.sets_alarms = bool(self._leaving_notes)
        self.inbox.diverts_transient = self._leaving_notes.issuperset(self._writers)
        (self.work / f"run={self.run_no}").create()
        with self._threads, ExitStack() as stack:
            for name, (writer, mode) in self._writers.items():
                checkpoint = get_checkpoint_folder(self.home, name)
                query = start_query(
                    writer, checkpoint, DISABLE_NO_DATA_BATCHES_CONF | mode.settings
                )
                stack.callback(query.stop)
                self._running.append(query)
            self._work_off()
            self._feeds.deliver(self)
            self.end(FEEDS if self._feeds.final else self._feeds.closing)

    def end(self, feeds: Collection[str]) -> None:
        """Mark ``feeds`` as ended and expire any state that was waiting only on them."""
        if not self._feeds.stop_before and self.inbox.waits_for(feeds):
            empty_df = create_empty_df(self.spark, LOG_SCHEMA).withColumn(
                self._feeds.order, col("ts")
            )
            self.take(empty_df, self.inbox.last.bookmark, feeds)

    def take(
        self,
        df: DataFrame,
        bookmark: Mapping,
        closing: Collection[str] = (),
        final: bool = False,
    ) -> None:
        """Stage and process a delivery of raw or parsed rows, saving ``bookmark`` with it.

        Each feed in ``closing`` ends with its last row in the delivery. If ``final`` is set, both
        feeds end together after the delivery. Both options are ignored if the source has a
        ``stop_before`` time.
        """
        with scratch_scope():
            self._stage(df, bookmark, closing, final)
        self._work_off()

    def _stage(
        self, df: DataFrame, bookmark: Mapping, closing: Collection[str], final: bool
    ) -> None:
        feeds, deadline = self._feeds, self.deadline
        if feeds.stop_before:
            closing, final = (), False
        time_cols = {"beginning": feeds.beginning()}
        if deadline:
            time_cols["reading"] = deadline.reading()
        is_raw = "line" in df.columns
        parsed_df = (
            clear_valid_line_text(parse_lines(df, self._strict)) if is_raw else df
        )
        if is_raw and deadline:
            # Materialize to avoid reparsing: the clocks and expiry timers each need their own scan.
            parsed_df = materialize(parsed_df)
        parsed_df = parsed_df.unionByName(
            create_empty_df(self.spark, PARSED_SCHEMA), allowMissingColumns=True
        )
        parsed_df = parsed_df.withColumns(time_cols)
        # Parsing is not needed for receipt times, or for the period of an unsplit delivery.
        is_split_by_ts = feeds.order == "ts" and feeds.are_cut_by_time
        needs_ts = is_split_by_ts or (
            deadline and deadline.clock == ProgressClock.EVENT
        )
        timing_df = parsed_df
        if is_raw and not needs_ts:
            timing_df = df.withColumn("ts", lit(None).cast("timestamp")).withColumns(
                time_cols
            )
        self.inbox.stage(
            (
                parsed_df
                if self._cubes is None
                else mask_other_cubes(parsed_df, self._cubes)
            ),
            periods_of(timing_df, deadline.feeds if deadline else ()),
            feeds.pace(closing),
            final,
            bookmark=bookmark,
            settings=self._settings,
        )

    def _settle_settings(self) -> None:
        """Serialize the settings and raise if they differ from those of the last delivery."""
        settings = self._settings | {"cubes": _hash_cubes(self._cubes)}
        self._settings = current = {
            name: str(value) for name, value in settings.items()
        }
        saved = self.inbox.last.settings or current
        changes = [
            f"{name} was {saved.get(name)} and is {current.get(name)}"
            for name in sorted({*saved, *current})
            if saved.get(name) != current.get(name)
        ]
        if changes:
            raise SettingsMismatchError(
                f"cannot resume in {self.home.path}: {'; '.join(changes)}"
            )

    def _work_off(self) -> None:
        prepare = partial(self._side_by_side, self._preparations)
        follow_up = partial(self._side_by_side, self._follow_ups)
        self.inbox.let_in(
            self._catch_up, prepare, follow_up, self._feeds.pace().stop_before
        )

    def _side_by_side(self, handlers: list[BatchHandler], portion: MicroBatch) -> None:
        if not portion.is_lead_in:
            for future in [
                self._threads.submit(handler, portion) for handler in handlers
            ]:
                future.result()

    def _catch_up(self) -> None:
        for query in self._running:
            query.processAllAvailable()
            if not query.isActive:
                raise RuntimeError(
                    f"a query of the job in {self.output.path} was stopped"
                )


def get_checkpoint_folder(home: Folder, name: str) -> Folder:
    """Return the folder that holds the offsets and state of query ``name`` under ``home``."""
    return home / "work" / "checkpoints" / name


def _hash_cubes(cubes: DataFrame | list[str] | None) -> str | None:
    if isinstance(cubes, DataFrame):
        cube_ids_df = cubes.select("cube_id").dropna().distinct()
        return cube_ids_df.agg(multiset_digest(xxhash64("cube_id"))).first()[0]
    return None if cubes is None else sha256(json.dumps(cubes).encode()).hexdigest()
