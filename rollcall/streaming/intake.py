"""Input sources for streaming jobs: a stored log, a backlog of files, or watched folders.

Every source tracks which input it has ingested rather than a timestamp high-water mark. A row that
arrives later is therefore never skipped, whatever its timestamps: the job processes it, writes it
to the ``late`` table, or fails.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from threading import Lock
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.times import (
    DAY,
    EPOCH,
    SECOND,
    to_interval_string,
    to_millis,
    period_index,
)
from rollcall.schemas import FEEDS
from rollcall.sources import feed_files
from rollcall.sources.feed_files import FileFormat
from rollcall.sources.folders import Folder
from rollcall.streaming.deadline import END_OF_TIME_MS, START_OF_TIME_MS, ProgressClock
from rollcall.streaming.settings import get_last_planned_batch_id, start_query
from rollcall.streaming.taken_rows import LogChanges
from rollcall.streaming.timetable import BatchScheduler

if TYPE_CHECKING:
    from rollcall.streaming.job import StreamJob

# An empty marker file with this name signals that a feed's folder will receive no more files.
END_MARKER = "_END"

Sink = Callable[[DataFrame, int], None]


@dataclass(frozen=True, kw_only=True)
class FeedSource:
    """Base source for a job's two feeds, defining how they are batched and when they end.

    Rows are ingested in deliveries. Each delivery is processed by its ``order`` timestamp, in
    epoch-aligned periods of ``portion_length``; if that is None, the delivery is a single period.
    Each period is one micro-batch, except that small periods are combined until the batch has
    ``min_portion_rows``, which does not affect the results. Rows at or after ``stop_before`` are
    left for the next run, which processes them without rereading the source.

    An idle feed delays expiry. An ended feed does not, and its later rows go to ``late``. ``ends``
    maps a feed to its end time, or to None if it ends with its last available row. If ``final`` is
    set, both feeds end together after all available input.
    """

    portion_length: timedelta | None = DAY
    min_portion_rows: int = 1000
    stop_before: datetime | None = None
    ends: Mapping[str, datetime | None] = field(default_factory=dict)
    final: bool = True

    def __post_init__(self):
        if self.portion_length is not None and self.portion_length <= timedelta(0):
            raise ValueError("a portion must cover some time")
        if unknown_feeds := set(self.ends).difference(FEEDS):
            raise ValueError(
                f"there is no feed {min(unknown_feeds)!r}; choose from {FEEDS}"
            )

    @property
    def clock(self) -> ProgressClock:
        """The clock used to measure this source's progress."""
        return ProgressClock.RECEIPT

    @property
    def identity(self) -> str:
        """The source identifier. A job cannot resume from its saved offsets if this changes."""
        raise NotImplementedError

    @property
    def come_in_bulk(self) -> bool:
        """Whether micro-batches cover whole days or whole deliveries of existing data."""
        return self.portion_length is None or self.portion_length >= DAY

    @property
    def are_cut_by_time(self) -> bool:
        """Whether a delivery can be split into multiple periods."""
        return any([self.portion_length, self.stop_before, *self.ends.values()])

    @property
    def closing(self) -> set[str]:
        """The feeds that end after the rows available at the start of the run."""
        return {feed for feed, end_time in self.ends.items() if end_time is None}

    def deliver(self, job: StreamJob) -> None:
        """Pass the job all rows it has not yet ingested."""
        raise NotImplementedError

    def pace(self, closing_feeds: Collection[str] = ()) -> BatchScheduler:
        """Build the scheduler for a delivery in which ``closing_feeds`` end."""
        stop_ms = (
            to_millis(self.stop_before - EPOCH) if self.stop_before else END_OF_TIME_MS
        )
        ends_ms = {
            feed: to_millis(time - EPOCH) for feed, time in self.ends.items() if time
        }
        return BatchScheduler(self.min_portion_rows, stop_ms, ends_ms, closing_feeds)

    def beginning(self) -> Column:
        """Return the start time of each row's period, in epoch milliseconds.

        The stop time and each feed's end time also start a new period. Rows with a null timestamp
        fall in the earliest period.
        """
        scheduler = self.pace()
        length = self.portion_length
        start = (
            period_index(self.order, length) * to_millis(length)
            if length
            else lit(None)
        )
        cutoffs = (scheduler.stop_before, *scheduler.ends.values())
        reached = (
            when(unix_millis(self.order) >= cutoff, cutoff) for cutoff in cutoffs
        )
        return greatest(start, *reached, lit(START_OF_TIME_MS))


@dataclass(frozen=True)
class StoredLogSource(FeedSource):
    """A stored log, raw or parsed, replayed in ascending ``order`` regardless of file order.

    Later runs ingest new rows incrementally. These may fall on any new day, or on the latest
    ``open_days`` days already seen; a change to an older day raises an error. Days that have been
    removed from the log are ignored.
    """

    log: DataFrame
    order: str = "received_at"
    open_days: int = 7

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the feeds."""
        return self.log.sparkSession

    @property
    def identity(self) -> str:
        """An identifier built from the log's columns and ordering column."""
        return f"a log of {self.log.columns} by {self.order}"

    def deliver(self, job: StreamJob) -> None:
        """Pass the job all rows it has not yet ingested, as a single delivery."""
        changes = LogChanges(self.log, job.inbox.last.bookmark, job.work / "intake")
        if changes.digests:
            new_df = changes.new_rows()
            job.take(
                new_df,
                changes.remember(new_df, self.open_days),
                self.closing,
                self.final,
            )


@dataclass(frozen=True)
class FileBacklogSource(FeedSource):
    """Folders of text files, processed a few at a time in file name order.

    Each delivery is the next ``files_per_portion`` files of each feed, manifests first and in line
    order. Its results are published before later files are opened, so the backlog never has to be
    sorted or copied up front, whatever its size. If ``final`` is set, each feed ends with its last
    file.
    """

    spark: SparkSession
    paths: Mapping[str, str]
    files_per_portion: int = 1
    portion_length: timedelta | None = field(default=None, kw_only=True)
    order = "ts"
    clock = ProgressClock.EVENT

    def __post_init__(self):
        super().__post_init__()
        if self.files_per_portion < 1:
            raise ValueError("a portion must have a file of each feed")

    @property
    def identity(self) -> str:
        """An identifier built from the folder paths."""
        return f"the backlog in {sorted(self.paths.items())}"

    def deliver(self, job: StreamJob) -> None:
        """Pass the job the files after each feed's saved offset, one delivery at a time."""
        bookmark = dict(job.inbox.last.bookmark)
        unread = {
            feed: self._unread(feed, *bookmark.get(feed, (0, "")))
            for feed in self.paths
        }
        while any(unread.values()):
            files = {}
            for feed in filter(unread.get, self.paths):
                names = unread[feed][: self.files_per_portion]
                del unread[feed][: self.files_per_portion]
                files[feed] = [
                    feed_files.escape_glob(f"{self.paths[feed]}/{name}")
                    for name in names
                ]
                bookmark[feed] = bookmark.get(feed, [0])[0] + len(names), names[-1]
            closing_feeds = self.paths if self.final else self.closing
            exhausted_feeds = [feed for feed in closing_feeds if not unread[feed]]
            text_df = feed_files.load_raw(self.spark.read, files, FileFormat.TEXT)
            prev_stamp = bookmark.get("last_stamp", 0)
            with feed_files.stamped(text_df, feed_files.ORDER_BY_NAME, prev_stamp) as (
                lines_df,
                last_stamp,
            ):
                bookmark["last_stamp"] = last_stamp
                job.take(lines_df, dict(bookmark), exhausted_feeds)

    def _unread(self, feed: str, num_ingested: int, last_name: str) -> list[str]:
        folder = Folder(self.spark, self.paths[feed])
        if not folder.exists() or folder.is_file():
            raise NotADirectoryError(
                f"the {feed} backlog {folder.path} is not a folder"
            )
        names = sorted(folder.names("[^._]*"))
        unread = [name for name in names if name > last_name]
        if len(names) - len(unread) > num_ingested:
            raise ValueError(
                f"{folder.path} has gained a file that sorts before {last_name}"
            )
        return unread


@dataclass(frozen=True)
class WatchedFileSource(FeedSource):
    """Raw feeds whose files are ingested as they appear under each feed's path.

    Files discovered together form one delivery. Tables of raw lines are replayed by receipt time.
    Text files have no receipt times, so they are replayed by ``ts``, with line order breaking ties.

    With ``poll_every``, the job runs until it is stopped. Otherwise it finishes after the available
    files. A producer can end a feed by writing an ``_END`` marker after its last file. Files must
    not be modified once ingested.
    """

    spark: SparkSession
    paths: Mapping[str, str]
    file_format: FileFormat = FileFormat.PARQUET
    poll_every: timedelta | None = None
    final: bool = field(default=False, kw_only=True)

    def __post_init__(self):
        super().__post_init__()
        if self.final and self.poll_every is not None:
            raise ValueError("feeds that are polled have no end")

    @property
    def clock(self) -> ProgressClock:
        """Receipt time, or event time (``ts``) for text files, which have no receipt times."""
        return (
            ProgressClock.EVENT
            if self.file_format == FileFormat.TEXT
            else ProgressClock.RECEIPT
        )

    @property
    def come_in_bulk(self) -> bool:
        """Whether input arrives in bulk. Polled feeds do not, as each poll returns few rows."""
        return self.poll_every is None and super().come_in_bulk

    @property
    def order(self) -> str:
        """The timestamp column that corresponds to ``clock``."""
        return "ts" if self.clock == ProgressClock.EVENT else "received_at"

    @property
    def identity(self) -> str:
        """An identifier built from the file format and paths."""
        return f"{self.file_format} files in {sorted(self.paths.items())}"

    def deliver(self, job: StreamJob) -> None:
        """Pass the job each set of new files as one delivery."""
        work_dir = job.work / "intake"
        closing_feeds = self._finished()
        ingest_lock = Lock()
        finished_at_start = set(closing_feeds)
        last_staged_id = job.inbox.last.bookmark.get("batch", -1)
        last_planned_id = get_last_planned_batch_id(work_dir / "checkpoint")

        def ingest_batch(lines_df: DataFrame, batch_id: int) -> None:
            # Spark replays a batch if the job failed during it. More files may have arrived since,
            # so a feed's end only applies to batches planned after that end was detected.
            with ingest_lock:
                if batch_id > last_planned_id:
                    job.take(lines_df, {"batch": batch_id}, closing_feeds, self.final)
                elif batch_id > last_staged_id:
                    job.take(lines_df, {"batch": batch_id})
                closing_feeds.update(self._finished())

        def end_finished_feeds(query: StreamingQuery) -> None:
            if job.inbox.waits_for(finished_feeds := self._finished()):
                query.processAllAvailable()
                with ingest_lock:
                    job.end(finished_feeds if query.isActive else ())

        self.watch(ingest_batch, work_dir, between_polls=end_finished_feeds)
        if self.poll_every is None:
            job.end(finished_at_start)

    def watch(
        self,
        sink: Sink,
        work_dir: Folder,
        files_per_batch: int | None = None,
        between_polls: Callable[[StreamingQuery], None] | None = None,
    ) -> None:
        """Stream the lines of new files to ``sink``, checkpointing progress in ``work_dir``."""

        def stamp_and_write(text_df: DataFrame, batch_id: int) -> None:
            prev_file, current_file = (
                work_dir / f"last_stamp={i}" for i in (batch_id - 1, batch_id)
            )
            prev_stamp = int(prev_file.read_text()) if prev_file.exists() else 0
            stamped = feed_files.stamped(
                text_df, feed_files.ORDER_BY_APPEARANCE, prev_stamp, self.spark
            )
            with stamped as (lines_df, last_stamp):
                if not current_file.exists():
                    current_file.write_text(str(last_stamp))
                sink(lines_df, batch_id)

        paths = {
            feed: feed_files.to_stream_path(self.spark, path)
            for feed, path in self.paths.items()
        }
        reader = feed_files.create_stream_reader(self.spark, files_per_batch)
        run_file_stream(
            feed_files.load_raw(reader, paths, self.file_format),
            stamp_and_write if self.file_format == FileFormat.TEXT else sink,
            work_dir / "checkpoint",
            self.poll_every,
            between_polls,
        )

    def _finished(self) -> set[str]:
        """Return the feeds that are known to receive no more files."""
        markers = {
            feed: Folder(self.spark, path) / END_MARKER
            for feed, path in self.paths.items()
        }
        return self.closing | {
            feed for feed, marker in markers.items() if marker.exists()
        }


def run_file_stream(
    stream_df: DataFrame,
    sink: Sink,
    checkpoint: Folder,
    poll_interval: timedelta | None = None,
    between_polls: Callable[[StreamingQuery], None] | None = None,
) -> None:
    """Run a file stream until stopped or, without ``poll_interval``, over the available files."""
    writer = stream_df.writeStream.foreachBatch(sink)
    if poll_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=to_interval_string(poll_interval))
    query = start_query(writer, checkpoint)
    try:
        while (
            between_polls
            and poll_interval
            and not query.awaitTermination(poll_interval / SECOND)
        ):
            between_polls(query)
        query.awaitTermination()
    finally:
        query.stop()
