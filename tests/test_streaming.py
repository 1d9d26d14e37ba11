"""Tests for streaming join output timing, state eviction and checkpoint recovery."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import to_json
from rollcall.functions.times import HOUR, SECOND
from rollcall.jobs import ingest, tracking
from rollcall.plans import streams
from rollcall.plans.inputs import line_paths, read_log
from rollcall.plans.shared_sql import (
    WITHIN_DEADLINE_PREDICATE,
    LINES_RECONCILED_WITHIN_DEADLINE_CTES,
)
from rollcall.schemas import ARRIVAL, MANIFEST
from rollcall.sources.feed_files import FileFormat, read_lines
from rollcall.sources.folders import Folder
from rollcall.sources.tables import AppendTable
from rollcall.streaming import latch
from rollcall.streaming.completions import ActiveVersionStore
from rollcall.streaming.deadline import ProgressClock, Deadline
from rollcall.streaming.intake import END_MARKER
from rollcall.streaming.job import StreamJob
from tests.by_hand import ReferenceReplay, clean_and_sort_records
from tests.streams import (
    LandingZone,
    StoredFeeds,
    collect_by_batch,
    dying_after,
    get_state_timestamps,
    read_operator_states,
)
from tests.support import (
    WAIT_S,
    Arrival,
    Manifest,
    at,
    to_multiset,
    dicts,
    make_log_df,
    rows,
    run_sql,
    parse_scenario,
    read_feed_records,
)

WAIT = timedelta(seconds=WAIT_S)


@pytest.fixture(params=list(FileFormat))
def landing(request, spark, tmp_path) -> LandingZone:
    """Create a landing zone per file format: tables use receipt time and text uses ``ts``."""
    return LandingZone(spark, tmp_path, request.param)


@pytest.fixture
def text_landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path, FileFormat.TEXT)


def test_timestamp_expires_when_both_feeds_are_strictly_past_deadline(
    spark, landing, output
):
    landing.add(MANIFEST, 0, "x,2,a,b")
    landing.add(ARRIVAL, 0, "a")
    landing.reach(WAIT_S, MANIFEST)
    landing.reach(3600, ARRIVAL)
    reports = tracking.report_expiries(landing.feeds(), output)

    assert not rows(reports.incomplete.read())
    open_df = tracking.read_open_manifests(spark, output)
    assert rows(open_df, "ts", "missing") == to_multiset(
        [(at(0), ["b"]), (at(WAIT_S), [])]
    )

    landing.reach(WAIT_S + 1, MANIFEST)
    tracking.report_expiries(landing.feeds(), output)

    assert rows(reports.incomplete.read(), "cube_id", "expires_at") == to_multiset(
        [("x", at(WAIT_S))]
    )
    assert rows(reports.missing_camera.read(), "camera_id", "cubes") == to_multiset(
        [("b", ["x"])]
    )
    assert at(0) not in get_state_timestamps(spark, output, "expiry")

    landing.add(ARRIVAL, 0, "b", "b")
    landing.add(MANIFEST, 0, "y,1,c")
    tracking.report_expiries(landing.feeds(final=True), output)

    assert rows(reports.incomplete.read(), "cube_id") == to_multiset([("x",)])
    assert reports.late_counts() == {MANIFEST: 1, ARRIVAL: 2}
    assert not get_state_timestamps(spark, output, "expiry")


def test_restart_restores_state_and_emits_each_completion_once(spark, landing, output):
    landing.add(MANIFEST, 0, "x,2,a,b", "y,1,a", "z,2,a,c")
    landing.add(ARRIVAL, 0, "a")
    landing.reach(600)
    completed, reports = tracking.track_outcomes(landing.feeds(), output)

    assert rows(completed.read(), "cube_id", "run_no") == to_multiset([("y", 1)])
    open_df = tracking.read_open_manifests(spark, output).filter("required > 0")
    assert rows(open_df, "cube_id", "missing") == to_multiset(
        [("x", ["b"]), ("y", []), ("z", ["c"])]
    )

    landing.add(ARRIVAL, 0, "a", "b", "a", received=601)
    tracking.track_outcomes(landing.feeds(final=True), output)

    assert rows(completed.read(), "cube_id", "run_no") == to_multiset(
        [("y", 1), ("x", 2)]
    )
    assert rows(reports.missing_camera.read(), "camera_id", "cubes") == to_multiset(
        [("c", ["z"])]
    )
    assert not get_state_timestamps(spark, output, "completed")


def test_polling_job_emits_results_while_running(spark, text_landing, output):
    def wait_for_rows(table_name: str, expected: list[tuple]) -> None:
        table = AppendTable(Folder(spark, output) / table_name, "cube_id string")
        timeout_at = time.monotonic() + 180
        while rows(table.read()) != to_multiset(expected):
            assert not job_future.done() and time.monotonic() < timeout_at
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as executor:
        feeds = text_landing.feeds(poll_every=SECOND)
        job_future = executor.submit(tracking.track_outcomes, feeds, output)
        try:
            text_landing.add(MANIFEST, 0, "x,1,a", "y,1,b")
            text_landing.add(ARRIVAL, 0, "a")
            wait_for_rows("completed", [("x",)])
            text_landing.reach(WAIT_S + 1)
            wait_for_rows("incomplete", [("y",)])
            text_landing.add(MANIFEST, WAIT_S, "z,1,c")
            text_landing.reach(3 * WAIT_S, MANIFEST)
            text_landing.add(ARRIVAL, WAIT_S, "last").with_name(END_MARKER).touch()
            wait_for_rows("incomplete", [("y",), ("z",)])
        finally:
            for query in spark.streams.active:
                query.stop()


def test_crash_after_write_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, output, monkeypatch
):
    feeds = tracking.watch_raw_feeds(
        spark, *line_paths(awkward_dir).values(), min_portion_rows=0
    )
    paths = [
        "deliveries/delivery=0",
        "completed_notes/_commits/batch=1",
        "completed/batch=1",
    ]

    for crash_path in (
        *paths,
        "completed/_commits/batch=2",
        "incomplete/_commits/batch=3",
    ):
        with dying_after(monkeypatch, f"/{crash_path}"):
            tracking.track_outcomes(feeds, output)
    completed, reports = tracking.track_outcomes(feeds, output)

    expected = run_sql(awkward_dir, streams.JOB_RESUME_FROM_CHECKPOINT_SQL)
    assert rows(completed.read(), "manifest_seq") == rows(expected, "manifest_seq")
    assert_reports_complete(reports, awkward_dir)


def test_restart_midway_through_timestamp_does_not_change_reports(
    spark, awkward_dir, output
):
    lines_df = read_lines(spark, line_paths(awkward_dir))

    tracking.report_expiries(
        StoredFeeds(lines_df, stop_before=streams.RESTART_AT), output
    )
    reports = tracking.report_expiries(StoredFeeds(lines_df), output)

    assert_reports_complete(reports, awkward_dir)


def assert_reports_complete(reports: tracking.ExpiryReports, data_dir: str) -> None:
    def get_expected_rows(query: str):
        return rows(
            run_sql(data_dir, f"WITH {LINES_RECONCILED_WITHIN_DEADLINE_CTES} {query}")
        )

    assert rows(
        reports.incomplete.read(), "ts", "cube_id", "missing"
    ) == get_expected_rows(
        "SELECT ts, cube_id, missing FROM verdicts WHERE remaining > 0"
    )
    assert rows(
        reports.missing_camera.read(), "ts", "camera_id", "cubes"
    ) == get_expected_rows(
        "SELECT ts, camera_id, cubes FROM listed_tiles WHERE NOT arrived"
    )
    assert rows(reports.late.read(), "feed", "seq") == get_expected_rows(
        f"SELECT feed, seq FROM parsed WHERE reason IS NULL AND NOT {WITHIN_DEADLINE_PREDICATE}"
    )


@pytest.mark.parametrize(("portion", "branches"), [(None, 1), (3 * HOUR, 2)])
def test_completions_are_independent_of_batch_interval_and_salting(
    spark, awkward_dir, output, portion, branches
):
    job = StreamJob(
        StoredFeeds(read_log(spark, awkward_dir), portion_length=portion), output
    )
    completed = tracking.add_completions(job, branches)

    job.run()

    columns = (
        "manifest_seq",
        "ts",
        "cube_id",
        "cameras",
        "trigger_camera_id",
        "emission_no",
    )
    assert rows(completed.read(), *columns) == to_multiset(
        ReferenceReplay(read_feed_records(awkward_dir)).completions
    )


def test_processes_rows_added_at_or_before_last_receipt_time(spark, output):
    records = parse_scenario("x:a,b y:c a")
    records += [Arrival(3, at(2), at(0), "b"), Arrival(4, at(-5), at(0), "c")]

    tracking.track_outcomes(
        StoredFeeds(make_log_df(spark, records[:3]), final=False), output
    )
    completed, reports = tracking.track_outcomes(
        StoredFeeds(make_log_df(spark, records)), output
    )

    assert rows(completed.read(), "cube_id", "run_no") == to_multiset(
        [("x", 2), ("y", 2)]
    )
    assert not rows(reports.incomplete.read()) and not rows(reports.late.read())


def test_rows_added_after_final_run_are_processed_or_recorded_as_late(
    spark, tmp_path, output
):
    landing = LandingZone(spark, tmp_path, FileFormat.PARQUET)
    landing.add(MANIFEST, 0, "x,2,a,b")
    landing.add(ARRIVAL, 0, "a")
    tracking.track_completions(landing.feeds(final=True), f"{output}/prompt")
    tracking.report_expiries(landing.feeds(final=True), f"{output}/expiring")

    os.utime(landing.add(ARRIVAL, 0, "b"), (0, 0))
    completed = tracking.track_completions(
        landing.feeds(final=True), f"{output}/prompt"
    )
    reports = tracking.report_expiries(landing.feeds(final=True), f"{output}/expiring")

    assert rows(completed.read(), "cube_id", "run_no") == to_multiset([("x", 2)])
    assert rows(reports.late.read(), "camera_id") == to_multiset([("b",)])
    assert rows(reports.incomplete.read(), "cube_id") == to_multiset([("x",)])


def test_results_are_independent_of_file_order_and_batch_interval(
    spark, landing, output
):
    for hour in (3, 0, 2, 1):
        landing.add(MANIFEST, 3600 * hour, "x,1,a", "y,1,b")
        landing.add(ARRIVAL, 3600 * hour, "a")

    completed, reports = tracking.track_outcomes(
        landing.feeds(final=True, portion_length=HOUR), output
    )

    assert collect_by_batch(completed, "ts") == [[at(3600 * hour)] for hour in range(4)]
    assert rows(reports.incomplete.read(), "cube_id") == to_multiset("yyyy")
    assert not rows(reports.late.read())


def test_each_batch_evicts_expired_state(spark, output):
    records = [
        record
        for minute in range(180)
        for record in parse_scenario("x:a a", second=60 * minute)
    ]

    tracking.report_expiries(
        StoredFeeds(make_log_df(spark, records), portion_length=HOUR), output
    )

    for hour in (1, 2):
        state_timestamps = get_state_timestamps(spark, output, "expiry", batchId=hour)
        assert state_timestamps == {
            at(60 * minute) for minute in range(60 * hour - 26, 60 * hour)
        }


def test_hot_tile_is_salted_and_redelivery_is_idempotent(spark, output):
    manifests = [
        Manifest(i, at(0), at(0), f"cube{i}", ["hot", "b"]) for i in range(50_000)
    ]
    arrivals = [Arrival(second, at(second), at(0), "hot") for second in (0, 1)]
    new_manifest = Manifest(50_000, at(2), at(0), "new", ["hot"])
    feeds = StoredFeeds(
        make_log_df(spark, [*manifests, *arrivals, new_manifest]), portion_length=SECOND
    )

    status = tracking.track_status(feeds, output)

    counts_df = status.read().groupBy("version", "remaining").count()
    assert rows(counts_df) == to_multiset([(0, 1, 50_000), (2, 0, 1)])
    hot_state_df = read_operator_states(spark, output, "status")[1].filter(
        "key.camera_id = 'hot'"
    )
    assert hot_state_df.count() > latch.NUM_SALT_BUCKETS / 2


def test_cube_state_size_stays_bounded_across_revisions(spark, output):
    camera_lists = [["a"], ["b"], ["b"], ["a", "c"]]
    records = [
        Manifest(i, at(i // 400), at(0), "x", camera_lists[i % 4]) for i in range(1200)
    ]
    records += [Arrival(0, at(0), at(0), "a"), Arrival(1, at(0), at(0), "b")]
    feeds = StoredFeeds(make_log_df(spark, records), portion_length=SECOND)

    completed = tracking.track_completions(feeds, output)

    columns = (
        "manifest_seq",
        "ts",
        "cube_id",
        "cameras",
        "trigger_camera_id",
        "emission_no",
    )
    assert rows(completed.read(), *columns) == to_multiset(
        ReferenceReplay(records).completions
    )
    state_dfs = [
        df.select(to_json("value"))
        for df in read_operator_states(spark, output, "completed")
    ]
    assert sum(len(value) for df in state_dfs for (value,) in df.collect()) < 2500
    assert (
        ActiveVersionStore(Folder(spark, output) / "work/revisions").read().count() == 1
    )


def test_revision_order_is_preserved_across_dst_fall_back(spark, output):
    ts = datetime(2024, 11, 3, 4, tzinfo=UTC)
    records = [
        Manifest(0, ts, ts, "x", ["a"]),
        Manifest(1, ts + HOUR * 2 / 3, ts, "x", ["b"]),
    ]
    records += [Arrival(0, ts + HOUR / 3, ts, "a"), Arrival(1, ts + HOUR, ts, "b")]

    completed = tracking.track_completions(
        StoredFeeds(make_log_df(spark, records)), output
    )

    assert rows(completed.read(), "manifest_seq", "emission_no") == to_multiset(
        [(0, 1), (1, 2)]
    )


def test_cubes_outside_watchlist_advance_clock_without_storing_state(spark, output):
    records = parse_scenario("x:a,b y:a a") + parse_scenario("y:a a", second=WAIT_S + 1)
    feeds = StoredFeeds(make_log_df(spark, records), final=False)
    watchlist_df = spark.createDataFrame([("x",), ("x",), (None,)], "cube_id string")

    reports = tracking.report_expiries(
        feeds, output, Deadline(clock=ProgressClock.EVENT), cubes=watchlist_df
    )

    assert rows(reports.incomplete.read(), "cube_id") == to_multiset([("x",)])
    assert not rows(tracking.read_open_manifests(spark, output))


def test_completion_is_appended_in_triggering_batch(spark, output):
    log_df = make_log_df(spark, parse_scenario("x:a a x:a,b x:a b x:a,b"))

    completed = tracking.track_completions(
        StoredFeeds(log_df, portion_length=SECOND), output
    )

    emitted_df = completed.folder.read()
    assert rows(emitted_df, "batch", "manifest_seq", "emission_no") == to_multiset(
        [(1, 0, 1), (3, 3, 2), (5, 5, 3)]
    )


def test_far_future_event_time_does_not_advance_receipt_clock(spark, output):
    next_year = at(365 * 86400)
    records = [
        Manifest(1, at(0), next_year, "future", ["a"]),
        Arrival(1, at(0), next_year, "b"),
        *parse_scenario("x:a,b a c b", second=1),
    ]
    feeds = StoredFeeds(make_log_df(spark, records), portion_length=SECOND)

    reports = tracking.report_expiries(feeds, output)

    assert rows(reports.incomplete.read(), "cube_id") == to_multiset([("future",)])
    assert not rows(reports.late.read())


def test_event_time_mode_drops_only_rows_behind_watermark(spark, awkward_dir, output):
    feeds = StoredFeeds(read_log(spark, awkward_dir), portion_length=3 * HOUR)

    reports = tracking.report_expiries(
        feeds, output, Deadline(clock=ProgressClock.EVENT)
    )

    late_keys = rows(reports.late.read(), "feed", "seq")
    accepted_records, high_watermarks = [], {}
    for record in clean_and_sort_records(read_feed_records(awkward_dir)):
        feed = MANIFEST if isinstance(record, Manifest) else ARRIVAL
        if (feed, record.seq) in late_keys:
            assert (
                len(high_watermarks) == 2
                and min(high_watermarks.values()) > record.ts + WAIT
            )
        else:
            accepted_records.append(record)
        high_watermarks[feed] = max(high_watermarks.get(feed, record.ts), record.ts)
    assert late_keys
    assert rows(reports.incomplete.read(), "ts", "cube_id", "missing") == to_multiset(
        (*key, sorted(cameras))
        for key, cameras in ReferenceReplay(accepted_records).missing().items()
    )


def test_event_time_reports_match_reference_for_timestamps_without_late_rows(
    spark, small_dir
):
    records = clean_and_sort_records(read_feed_records(small_dir))
    delayed_ts = {
        record.ts for record in records if record.received_at - record.ts > WAIT * 0.9
    }
    missing = {
        key: cameras
        for key, cameras in ReferenceReplay(records).missing().items()
        if key[0] not in delayed_ts
    }

    by_manifest = dicts(streams.stream_incomplete_manifests(spark, small_dir))
    by_camera = dicts(streams.stream_missing_cameras(spark, small_dir))

    expected = to_multiset(
        (*key, camera) for key, cameras in missing.items() for camera in cameras
    )
    assert expected
    assert expected == to_multiset(
        (row["ts"], row["cube_id"], camera)
        for row in by_manifest
        if row["ts"] not in delayed_ts
        for camera in row["missing"]
    )
    assert expected == to_multiset(
        (row["ts"], cube, row["camera_id"])
        for row in by_camera
        if row["ts"] not in delayed_ts
        for cube in row["cubes"]
    )


def test_invalid_lines_are_quarantined_unless_strict(
    spark, text_landing, tmp_path, output
):
    # The second line is intentionally malformed.
    text_landing.add(MANIFEST, 0, "x,1,a", "y,many,a")
    text_landing.add(ARRIVAL, 0, "a")

    completed = tracking.track_completions(text_landing.feeds(), output)
    with pytest.raises(StreamingQueryException, match="y,many,a"):
        tracking.track_completions(
            text_landing.feeds(), str(tmp_path / "strict"), strict=True
        )

    assert rows(completed.read(), "cube_id") == to_multiset([("x",)])
    assert rows(spark.read.parquet(f"{output}/quarantine"), "reason") == to_multiset(
        [("bad_count",)]
    )
    assert not list((tmp_path / "strict").glob("completed/batch=*"))


def test_incremental_ingestion_stores_each_line_once(landing, output):
    landing.add(MANIFEST, 0, "x,1,a")
    landing.add(ARRIVAL, 0, "a")
    ingest.ingest_feeds(landing.feeds(), output)
    landing.add(ARRIVAL, 0, "b", "")
    landing.add(ARRIVAL, 0, "a")

    tables = ingest.ingest_feeds(landing.feeds(), output, files_per_batch=1)

    assert sorted(collect_by_batch(tables["arrivals"], "camera_id")) == [
        ["a"],
        ["a"],
        ["b"],
    ]
    assert len(rows(tables["arrivals"].read(), "seq")) == 3
    assert rows(tables["manifests"].read(), "cameras") == to_multiset([(["a"],)])
    assert rows(tables["quarantine"].read(), "reason") == to_multiset(
        [("too_few_fields",)]
    )


def test_status_table_is_updated_after_each_delivery(text_landing, output):
    def ingest_and_read_status(feed: str, fields: str):
        text_landing.add(feed, 0, fields)
        table = tracking.track_status(text_landing.feeds(), output)
        return rows(table.read(), "remaining", "status")

    assert ingest_and_read_status(MANIFEST, "x,2,a,a") == to_multiset(
        [(2, "incomplete")]
    )
    assert ingest_and_read_status(ARRIVAL, "a") == to_multiset([(0, "complete")])
    assert ingest_and_read_status(MANIFEST, "x,2,a,b") == to_multiset(
        [(1, "incomplete")]
    )


def test_status_update_is_idempotent_on_batch_replay(spark, output, monkeypatch):
    feeds = StoredFeeds(
        make_log_df(spark, parse_scenario("x:a,b a b")), portion_length=SECOND
    )

    with dying_after(monkeypatch, "/status/version=1"):
        tracking.track_status(feeds, output)
    status = tracking.track_status(feeds, output)

    assert rows(status.read(), "cube_id", "status", "version") == to_multiset(
        [("x", "complete", 2)]
    )


def test_progress_is_recorded_after_each_batch(spark, output):
    log_df = make_log_df(spark, parse_scenario("x:a y:a,b a c x:d y:"))

    progress = tracking.process_backlog(log_df, output, portion=timedelta(seconds=2))

    assert rows(progress.read()) == to_multiset(
        [(at(0), 2, 0, 0, 2), (at(2), 0, 2, 1, 1), (at(4), 2, 0, 0, 1)]
    )
    assert collect_by_batch(progress, "period_start") == [[at(0)], [at(2)], [at(4)]]
