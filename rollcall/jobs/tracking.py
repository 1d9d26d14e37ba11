"""Streaming completion join jobs that emit completions immediately and reports at expiry."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from rollcall.functions.records import is_from_feed, has_status, has_join_keys
from rollcall.functions.times import DAY, period_start, add_duration
from rollcall.operators.feeds import merge_feeds
from rollcall.operators.join import (
    blocking_cameras,
    incomplete,
    reconcile_by_instant,
    with_blocking_cameras,
)
from rollcall.operators.sieve import prefilter_by_keys
from rollcall.schemas import (
    ARRIVAL,
    COMPLETE,
    DEFAULT_WAIT,
    FEED_COLUMNS,
    FEEDS,
    INCOMPLETE,
    LOG_SCHEMA,
    MANIFEST,
    MANIFEST_KEY,
    TILE_KEY,
)
from rollcall.sources.feed_files import FileFormat
from rollcall.sources.folders import Folder
from rollcall.sources.scratch import materialize, materialized, scratch_scope
from rollcall.sources.tables import (
    AppendTable,
    KeyedTable,
    collect_epoch_days,
    create_empty_df,
    union_by_name,
)
from rollcall.streaming import expiry, latch
from rollcall.streaming.archive import Archive, get_archive_folder
from rollcall.streaming.completions import (
    DELIVERIES_PER_BLOCK,
    COMPLETED_SCHEMA,
    CompletionWriter,
    ActiveVersionStore,
)
from rollcall.streaming.deadline import Deadline
from rollcall.streaming.inbox import BatchSideTable, MicroBatch
from rollcall.streaming.intake import (
    FeedSource,
    FileBacklogSource,
    StoredLogSource,
    WatchedFileSource,
)
from rollcall.streaming.job import StreamJob, get_checkpoint_folder
from rollcall.streaming.settings import OutputMode, get_last_planned_batch_id

logger = logging.getLogger(__name__)

INCOMPLETE_SCHEMA = """
    ts timestamp, cube_id string, cameras array<string>, required bigint, remaining bigint,
    missing array<string>, expires_at timestamp"""
MISSING_CAMERA_SCHEMA = (
    "ts timestamp, camera_id string, cubes array<string>, expires_at timestamp"
)
COMBINED_REPORT_SCHEMA = """
    ts timestamp, cube_id string, cameras array<string>, required bigint, remaining bigint,
    missing array<string>, camera_id string, cubes array<string>"""
PROGRESS_SCHEMA = """
    period_start timestamp, manifest_rows bigint, arrival_rows bigint, complete_count bigint,
    waiting_count bigint"""
EXPIRY_QUERY = "expiry"
COMPLETION_QUERY = "completed"


@dataclass(frozen=True)
class ExpiryReports:
    """The tables that a join with a deadline writes in addition to its completions."""

    incomplete: AppendTable
    missing_camera: AppendTable
    late: AppendTable
    wait: timedelta

    @classmethod
    def of(cls, job: StreamJob) -> "ExpiryReports":
        """Return the report tables for a job."""
        incomplete_table = job.table("incomplete", INCOMPLETE_SCHEMA, compact=True)
        missing_camera_table = job.table(
            "missing_camera", MISSING_CAMERA_SCHEMA, compact=True
        )
        return cls(incomplete_table, missing_camera_table, job.late, job.deadline.wait)

    def append(
        self, manifests: DataFrame, batch_id: int, tiles: DataFrame | None = None
    ) -> None:
        """Append manifests that expired while incomplete, along with their missing tiles.

        If ``tiles`` is not provided, computing it requires a shuffle.
        """
        expires_at = add_duration("ts", self.wait)
        self.incomplete.append(manifests.withColumn("expires_at", expires_at), batch_id)
        missing_tiles = tiles or blocking_cameras(self.incomplete.read(batch_id))
        self.missing_camera.append(
            missing_tiles.withColumn("expires_at", expires_at), batch_id
        )

    def late_counts(self) -> dict[str, int]:
        """Return the number of rows per feed that arrived too late to be processed."""
        counts = (count_if(is_from_feed(feed)).alias(feed) for feed in FEEDS)
        return self.late.read().agg(*counts).first().asDict()


def watch_raw_feeds(
    spark: SparkSession,
    manifest_path: str,
    arrival_path: str,
    file_format: FileFormat = FileFormat.PARQUET,
    final: bool = True,
    **pace,
) -> WatchedFileSource:
    """Create a file source for two raw feeds. Unless ``final``, later runs may find new files."""
    paths = {MANIFEST: manifest_path, ARRIVAL: arrival_path}
    return WatchedFileSource(spark, paths, file_format, final=final, **pace)


def create_text_backlog(
    spark: SparkSession,
    manifest_folder: str,
    arrival_folder: str,
    files_per_portion: int = 1,
) -> FileBacklogSource:
    """Create a source that reads two static folders of text files in filename order.

    Each micro-batch reads ``files_per_portion`` files from each folder.
    """
    paths = {MANIFEST: manifest_folder, ARRIVAL: arrival_folder}
    return FileBacklogSource(spark, paths, files_per_portion)


def track_completions(feeds: FeedSource, output: str, **options) -> AppendTable:
    """Append each manifest to ``completed`` as soon as all its cameras have arrived.

    The job has no deadline, so its state is unbounded; see :func:`track_outcomes`.
    Here and in the functions below, ``options`` are passed to :class:`StreamJob`.
    """
    job = StreamJob(feeds, output, **options)
    completed = add_completions(job)
    job.run()
    return completed


def report_expiries(
    feeds: FeedSource, output: str, deadline: Deadline | None = None, **options
) -> ExpiryReports:
    """Report the incomplete manifests and missing cameras of each timestamp when it expires.

    The timestamp's state is then evicted, and any further rows for it go to ``late``. The default
    deadline is 25 minutes on the source's clock.
    """
    job = StreamJob(feeds, output, deadline or Deadline(clock=feeds.clock), **options)
    reports = add_expiry_reports(job)
    job.run()
    logger.info("late rows by feed: %s", reports.late_counts())
    return reports


def track_outcomes(
    feeds: FeedSource, output: str, deadline: Deadline | None = None, **options
) -> tuple[AppendTable, ExpiryReports]:
    """Emit completions immediately and both reports at expiry, using shared, bounded state."""
    job = StreamJob(feeds, output, deadline or Deadline(clock=feeds.clock), **options)
    completed, reports = add_outcomes(job)
    job.run()
    logger.info("late rows by feed: %s", reports.late_counts())
    return completed, reports


def read_open_manifests(
    spark: SparkSession, home: str, wait: timedelta = DEFAULT_WAIT
) -> DataFrame:
    """Read the unexpired manifests and their missing cameras from a job's saved state."""
    checkpoint = get_checkpoint_folder(Folder(spark, home), COMPLETION_QUERY)
    read_state = latch.still_held
    if not checkpoint.exists():
        checkpoint = get_checkpoint_folder(Folder(spark, home), EXPIRY_QUERY)
        read_state = expiry.still_held
    has_no_batches = checkpoint.exists() and get_last_planned_batch_id(checkpoint) < 0
    if (archive_folder := get_archive_folder(Folder(spark, home))).exists():
        buffered = Archive(archive_folder).held()
    else:
        buffered = (
            create_empty_df(spark, LOG_SCHEMA)
            if has_no_batches
            else read_state(checkpoint)
        )
    return expiry.resolve_buffered_manifests(buffered).select(
        *MANIFEST_KEY,
        "required",
        "remaining",
        "missing",
        add_duration("ts", wait).alias("expires_at"),
    )


def track_status(feeds: FeedSource, output: str) -> KeyedTable:
    """Continuously upsert each manifest's remaining count and status into the ``status`` table."""
    job = StreamJob(feeds, output)
    updates = latch.stream_status_updates(job.log)
    status_table = KeyedTable(job.output / "status", MANIFEST_KEY, updates.schema)

    def upsert_from_archive(batch: DataFrame, batch_id: int) -> None:
        archive.append(batch, batch_id)
        with scratch_scope():
            status_table.upsert(
                latch.extract_status_updates(archive.updates(batch_id)), batch_id
            )

    if archive := job.archive():
        job.add("status", job.log, upsert_from_archive)
    else:
        job.add("status", updates, status_table.upsert, OutputMode.CHAINED_UPDATE)
    job.run()
    return status_table


def recover_open_manifests(
    manifests: DataFrame, arrivals: DataFrame, backfill: DataFrame, output: str
) -> AppendTable:
    """Stream backfilled tiles against stored history and emit the manifests they complete.

    The history is reconciled in batch. The join is seeded with only the incomplete manifests, each
    reduced to its missing cameras, so a completion's ``cameras`` are the backfilled ones.
    """
    open_manifests = reconcile_by_instant(manifests, arrivals).filter(
        has_status(INCOMPLETE)
    )
    seed_manifests = open_manifests.withColumn("cameras", col("missing")).select(
        *FEED_COLUMNS[MANIFEST]
    )
    # Manifests get a null time, which sorts first.
    streamed_at = when(is_from_feed(ARRIVAL), col("received_at"))
    # The job scans its log several times, so materialize to avoid reconciling on every pass.
    with materialized(seed_manifests) as materialized_manifests:
        log = merge_feeds(materialized_manifests, backfill).withColumn(
            "streamed_at", streamed_at
        )
        return track_completions(StoredLogSource(log, order="streamed_at"), output)


def process_backlog(
    log: DataFrame, output: str, portion: timedelta = DAY
) -> AppendTable:
    """Replay a stored log through the join in receipt-time windows of length ``portion``.

    Before the next window is read, a row in ``progress`` records the input row counts and how many
    manifests are complete and waiting so far. These running totals are updated incrementally, using
    the difference between the changed statuses and their previously stored values.
    """
    feeds = StoredLogSource(
        log.filter(has_join_keys()), portion_length=portion, min_portion_rows=0
    )
    job = StreamJob(feeds, output)
    progress = job.table("progress", PROGRESS_SCHEMA)
    status_table = KeyedTable(job.output / "status", MANIFEST_KEY)

    def to_status_deltas(statuses: DataFrame, sign: int) -> DataFrame:
        return statuses.select(
            when(has_status(COMPLETE), sign).alias("complete_count"),
            when(has_status(INCOMPLETE), sign).alias("waiting_count"),
        )

    def to_input_counts(df: DataFrame) -> DataFrame:
        return df.select(
            period_start("received_at", portion).alias("period_start"),
            is_from_feed(MANIFEST).cast("int").alias("manifest_rows"),
            is_from_feed(ARRIVAL).cast("int").alias("arrival_rows"),
        )

    def record_progress(
        batch_counts: DataFrame, changed: DataFrame, batch_id: int
    ) -> None:
        previous_totals = progress.read(batch_id - 1).select(
            "complete_count", "waiting_count"
        )
        count_dfs = [batch_counts, previous_totals, to_status_deltas(changed, 1)]
        if status_table.exists():
            existing = prefilter_by_keys(
                status_table.read(collect_epoch_days(changed)), changed, MANIFEST_KEY
            )
            count_dfs.append(
                to_status_deltas(
                    existing.join(changed, list(MANIFEST_KEY), "left_semi"), -1
                )
            )
        combined = union_by_name(*count_dfs)
        sums = (zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:])
        totals = combined.agg(F.max("period_start").alias("period_start"), *sums)
        progress.append(totals, batch_id)
        status_table.upsert(changed, batch_id)

    def record_from_archive(batch: DataFrame, batch_id: int) -> None:
        archive.append(batch, batch_id)
        with scratch_scope():
            changed = materialize(
                latch.extract_status_updates(archive.updates(batch_id))
            )
            record_progress(to_input_counts(batch), changed, batch_id)

    def record_from_state(batch: DataFrame, batch_id: int) -> None:
        with materialized(batch, job.spark) as batch_df:
            changed = batch_df.filter(col("status").isNotNull()).select(
                *updates.columns
            )
            record_progress(batch_df.select(*input_counts.columns), changed, batch_id)

    if archive := job.archive():
        job.add("progress", job.log, record_from_archive, portion=portion)
    else:
        updates = latch.stream_status_updates(job.log)
        input_counts = to_input_counts(job.log)
        combined_stream = updates.unionByName(input_counts, allowMissingColumns=True)
        job.add(
            "progress",
            combined_stream,
            record_from_state,
            OutputMode.CHAINED_UPDATE,
            portion=portion,
        )
    job.run()
    return progress


def add_completions(
    job: StreamJob,
    branches: int = latch.NUM_SALT_BUCKETS,
    block_deliveries: int = DELIVERIES_PER_BLOCK,
) -> AppendTable:
    """Configure a job to append each completion to its ``completed`` table as it occurs."""
    return _add_completion_sink(
        job, _add_completion_join(job, branches), block_deliveries
    )


def add_outcomes(job: StreamJob) -> tuple[AppendTable, ExpiryReports]:
    """Like :func:`add_completions`, but also write both expiry reports from the same state."""
    read_candidates = _add_completion_join(job, latch.NUM_SALT_BUCKETS, reports=True)
    reports = ExpiryReports.of(job)

    def write_reports(portion: MicroBatch) -> None:
        incomplete_df = read_candidates(portion).filter(col("shortfall").isNotNull())
        reports.append(
            incomplete_df.select(*MANIFEST_KEY, "shortfall.*"), portion.number
        )

    job.add_follow_up(write_reports)
    return _add_completion_sink(job, read_candidates, DELIVERIES_PER_BLOCK), reports


def add_expiry_reports(
    job: StreamJob, instants: AppendTable | None = None
) -> ExpiryReports:
    """Configure a job to append to ``incomplete`` and ``missing_camera`` as timestamps expire.

    This does not track completions, so it needs much less state than :func:`add_outcomes`. If an
    ``instants`` table is provided, each expired ``ts`` is appended to it.
    """
    reports = ExpiryReports.of(job)
    expiry_stream = expiry.buffer_until_expiry(job.log, job.deadline)
    expired_table = job.add_notes(
        EXPIRY_QUERY, expiry_stream, OutputMode.APPEND, instants=bool(instants)
    )
    report_table = BatchSideTable("reports", COMBINED_REPORT_SCHEMA, compact=True)

    def read_expired(portion: MicroBatch) -> DataFrame:
        return union_by_name(
            *filter(None, [expired_table.read(portion), portion.transient()])
        )

    def build_combined_report(results: DataFrame) -> DataFrame:
        return with_blocking_cameras(
            incomplete(results, reports.wait).drop("expires_at")
        )

    def reconcile_expired(portion: MicroBatch) -> None:
        expired_df = read_expired(portion)
        report_table.write(
            reconcile_by_instant(expired_df, expired_df, build_combined_report), portion
        )

    def write_reports(portion: MicroBatch) -> None:
        report_df = report_table.read(portion)
        is_tile = col("camera_id").isNotNull()
        manifests = report_df.filter(~is_tile).drop("camera_id", "cubes")
        reports.append(
            manifests,
            portion.number,
            report_df.filter(is_tile).select(*TILE_KEY, "cubes"),
        )
        if instants:
            instants.append(
                read_expired(portion).select("ts").distinct(), portion.number
            )

    job.add_preparation(reconcile_expired)
    job.add_follow_up(write_reports)
    return reports


def _add_completion_join(
    job: StreamJob, branches: int, **parameters
) -> Callable[[MicroBatch], DataFrame]:
    """Add the join for both stateful and transient timestamps.

    Returns a function that reads a micro-batch's outcome candidates.
    """
    candidates = latch.stream_outcome_candidates(job.log, job.deadline, branches)
    if archive := job.archive():
        return _add_archived_join(
            job, archive, BatchSideTable(COMPLETION_QUERY, candidates.schema)
        )
    stateful_table = job.add_notes(
        COMPLETION_QUERY,
        candidates,
        OutputMode.CHAINED_UPDATE,
        branches=branches,
        **parameters,
    )
    transient_table = BatchSideTable("transient", candidates.schema)

    def join_transient(portion: MicroBatch) -> None:
        if transient_df := portion.transient():
            transient_table.write(
                latch.compute_outcome_candidates(transient_df), portion
            )

    job.add_preparation(join_transient)
    return lambda portion: stateful_table.read(portion).union(
        transient_table.read(portion)
    )


def _add_archived_join(
    job: StreamJob, archive: Archive, candidate_table: BatchSideTable
) -> Callable[[MicroBatch], DataFrame]:
    def write_candidates(portion: MicroBatch) -> None:
        with scratch_scope():
            candidate_table.write(
                latch.news_of(archive.updates(portion.number)), portion
            )

    job.add(COMPLETION_QUERY, job.log, archive.append, OutputMode.APPEND)
    job.add_preparation(write_candidates)
    return candidate_table.read


def _add_completion_sink(
    job: StreamJob,
    read_candidates: Callable[[MicroBatch], DataFrame],
    block_deliveries: int,
) -> AppendTable:
    completed = job.table("completed", COMPLETED_SCHEMA)
    version_store = ActiveVersionStore(job.output / "work" / "revisions")
    writer = CompletionWriter(completed, version_store, job.run_no, block_deliveries)
    job.add_follow_up(lambda portion: writer.write(read_candidates(portion), portion))
    return completed
