"""Tests that long-running or restarted streaming jobs stay correct with bounded state."""

from datetime import timedelta
from pathlib import Path

import pytest

from rollcall.functions.times import HOUR
from rollcall.jobs import tracking
from rollcall.jobs.expiry_log import run_expiry_log
from rollcall.schemas import ARRIVAL, MANIFEST
from rollcall.sources.feed_files import FileFormat
from rollcall.sources.folders import Folder
from rollcall.streaming.completions import ActiveVersionStore
from rollcall.streaming.deadline import ProgressClock, Deadline
from rollcall.streaming.intake import END_MARKER
from rollcall.streaming.job import SettingsMismatchError, StreamJob
from rollcall.streaming.taken_rows import LogChanges, SealedDayError
from tests.by_hand import ReferenceReplay, clean_and_sort_records
from tests.streams import (
    LandingZone,
    StoredFeeds,
    collect_by_batch,
    get_state_timestamps,
)
from tests.support import (
    WAIT_S,
    Manifest,
    at,
    to_multiset,
    get_executed_plan,
    make_log_df,
    rows,
    parse_scenario,
    read_feed_records,
)

DAY_S = 86_400


def test_work_dir_size_stays_bounded_over_thirty_days(spark, output, monkeypatch):
    def get_work_dir_bytes() -> int:
        return sum(
            file.stat().st_size for file in Path(output, "work").rglob("*.parquet")
        )

    def deliver_six_day_batches(_, job):
        days = [
            parse_scenario("x:a a x:a,b y:a", second=day * DAY_S) for day in range(30)
        ]
        for start in range(0, 30, 6):
            job.take(make_log_df(spark, sum(days[start : start + 6], [])), {})
            sizes.append(get_work_dir_bytes())

    feeds = StoredFeeds(make_log_df(spark, []), min_portion_rows=100)
    sizes = []
    monkeypatch.setattr(type(feeds), "deliver", deliver_six_day_batches)

    completed, reports = tracking.track_outcomes(feeds, output)

    assert 0 < max(sizes) < 1.2 * sizes[0] and get_work_dir_bytes() == 0
    assert rows(completed.read(), "cube_id") == to_multiset("xy" * 30)
    assert rows(reports.incomplete.read(), "cube_id") == to_multiset("x" * 30)


def test_shared_state_emits_each_outcome_in_its_triggering_batch(
    spark, tmp_path, output
):
    records = parse_scenario("x:a y:a,b z:a z:c a") + parse_scenario(
        "w:d e", second=3000
    )
    records += parse_scenario("v:f f", second=3600) + parse_scenario(
        "u:g g", second=7200
    )
    feeds = StoredFeeds(make_log_df(spark, records), portion_length=HOUR)
    home = tmp_path / "home"

    completed, reports = tracking.track_outcomes(feeds, output, home=str(home))

    assert collect_by_batch(completed, "cube_id") == [["x"], ["v"], ["u"]]
    assert rows(
        reports.incomplete.folder.read(), "batch", "cube_id", "missing"
    ) == to_multiset([(1, "y", ["b"]), (1, "z", ["c"]), (3, "w", ["d"])])
    assert collect_by_batch(reports.missing_camera, "camera_id") == [["b", "c"], ["d"]]
    assert [path.name for path in home.glob("work/checkpoints/*")] == ["completed"]
    assert not rows(ActiveVersionStore(Folder(spark, output) / "work/revisions").read())


def test_outcomes_match_reference_when_timers_span_runs(spark, awkward_dir, output):
    records = clean_and_sort_records(read_feed_records(awkward_dir))
    for quarters in range(1, 5):
        log_df = make_log_df(spark, records[: len(records) * quarters // 4])
        options = {
            "portion_length": HOUR / 2,
            "min_portion_rows": 150,
            "final": quarters == 4,
        }
        completed, reports = tracking.track_outcomes(
            StoredFeeds(log_df, **options), output
        )

    on_time = [
        row for row in records if (row.received_at - row.ts).total_seconds() <= WAIT_S
    ]
    replay = ReferenceReplay(on_time)
    columns = (
        "manifest_seq",
        "ts",
        "cube_id",
        "cameras",
        "trigger_camera_id",
        "emission_no",
    )
    assert rows(completed.read(), *columns) == to_multiset(replay.completions)
    assert rows(reports.incomplete.read(), "ts", "cube_id", "missing") == to_multiset(
        (*key, sorted(cameras)) for key, cameras in replay.missing().items()
    )
    assert reports.late.read().count() == len(records) - len(on_time)


def test_state_stays_bounded_after_idle_feed_is_marked_ended(spark, tmp_path, output):
    landing = LandingZone(spark, tmp_path, FileFormat.PARQUET)
    landing.add(ARRIVAL, 0, "a")
    for hour in range(3):
        landing.add(MANIFEST, 3600 * hour, "x,2,a,b")
    tracking.report_expiries(landing.feeds(), output)

    assert len(get_state_timestamps(spark, output, "expiry")) == 3

    landing.add(ARRIVAL, 0, "b")
    (tmp_path / ARRIVAL / END_MARKER).touch()
    tracking.report_expiries(landing.feeds(), output)

    assert get_state_timestamps(spark, output, "expiry") == {at(7200)}

    landing.add(MANIFEST, 10_800, "x,1,a")
    landing.add(ARRIVAL, 10_800, "a")
    reports = tracking.report_expiries(landing.feeds(), output)

    assert get_state_timestamps(spark, output, "expiry") == {at(10_800)}
    assert rows(reports.incomplete.read(), "ts") == to_multiset(
        [(at(3600),), (at(7200),)]
    )
    assert rows(reports.late.read(), "ts", "camera_id") == to_multiset(
        [(at(10_800), "a")]
    )


def test_expiry_log_records_when_each_instant_expired(spark, output):
    records = (
        parse_scenario("x:a,b a")
        + parse_scenario("x:a", second=3600)
        + parse_scenario("x:a a", second=7200)
    )
    records += [
        *parse_scenario("y:c,d", second=7200 + WAIT_S),
        Manifest(-1, at(10_800), at(60), "z", []),
    ]
    feeds = StoredFeeds(
        make_log_df(spark, records), portion_length=HOUR, ends={ARRIVAL: at(7200)}
    )

    expiry_log = run_expiry_log(feeds, output, Deadline(clock=ProgressClock.EVENT))

    assert rows(expiry_log.by_instant()) == to_multiset(
        [
            (at(0), at(7200), 1, 1, 0),
            (at(60), at(7200), 0, 0, 1),
            (at(3600), at(7200), 1, 1, 0),
            (at(7200), None, 1, 1, 1),
            (at(7200 + WAIT_S), None, 1, 2, 0),
        ]
    )


def test_outlier_dates_add_few_batches_and_do_not_change_results(
    spark, tmp_path, output
):
    landing = LandingZone(spark, tmp_path, FileFormat.TEXT)
    landing.add(MANIFEST, 0, "x,1,a", "y,1,b")
    outlier_lines = [
        f"{at(DAY_S * day):%Y-%m-%d%H:%M:%S},stray" for day in range(-500, 500)
    ]
    file = landing.add(ARRIVAL, 0, "a")
    file.write_text("\n".join([file.read_text(), *outlier_lines]))

    feeds = landing.feeds(final=True, min_portion_rows=600)
    completed, reports = tracking.track_outcomes(feeds, output)

    assert reports.incomplete.batch_ids() == [1, 2]
    assert rows(completed.read(), "cube_id") == to_multiset("x")
    assert rows(reports.incomplete.read(), "cube_id") == to_multiset("y")
    assert not rows(reports.late.read())


def test_lateness_is_evaluated_per_period_within_a_batch(spark, output):
    records = parse_scenario("x:a,b a") + parse_scenario("y:a a", second=3600)
    records += [
        row._replace(seq=-1, received_at=at(7200)) for row in parse_scenario("b")
    ]
    feeds = StoredFeeds(
        make_log_df(spark, records), portion_length=HOUR, min_portion_rows=100
    )

    reports = tracking.report_expiries(
        feeds, output, Deadline(clock=ProgressClock.EVENT)
    )

    assert reports.incomplete.batch_ids() == [1]
    assert rows(reports.incomplete.read(), "cube_id") == to_multiset("x")
    assert rows(reports.late.read(), "camera_id") == to_multiset("b")


def test_resume_rejects_incompatible_settings(spark, output):
    def make_watchlist(cube_ids: str):
        return spark.createDataFrame(list(zip(cube_ids)), "cube_id string")

    log_df = make_log_df(spark, parse_scenario("x:a"))
    feeds = StoredFeeds(log_df, final=False)
    cubes = make_watchlist("xy")
    tracking.report_expiries(feeds, output, cubes=cubes)

    for setting, run_job, overrides in [
        (
            "wait",
            tracking.report_expiries,
            {"deadline": Deadline(timedelta(minutes=5))},
        ),
        (
            "clock",
            tracking.report_expiries,
            {"deadline": Deadline(clock=ProgressClock.EVENT)},
        ),
        ("cubes", tracking.report_expiries, {"cubes": make_watchlist("xz")}),
        ("cubes", tracking.report_expiries, {"cubes": None}),
        ("source", tracking.report_expiries, {"feeds": StoredFeeds(log_df, "ts")}),
        ("query completed", tracking.track_outcomes, {}),
    ]:
        with pytest.raises(SettingsMismatchError, match=f"{setting} was"):
            run_job(**{"feeds": feeds, "output": output, "cubes": cubes} | overrides)

    hourly_feeds = StoredFeeds(log_df, final=False, portion_length=HOUR)
    tracking.report_expiries(
        hourly_feeds, output, cubes=make_watchlist("yxx"), strict=True
    )
    assert StreamJob(feeds, output).inbox.last.number == 0


def test_change_detection_compares_only_modified_days(spark, output):
    def detect_changes(records, bookmark):
        return LogChanges(make_log_df(spark, records), bookmark, Folder(spark, output))

    def make_day(day_index: int, scenario: str = "x:a a"):
        return parse_scenario(scenario, second=day_index * DAY_S)

    history = [*make_day(0), *make_day(1), *make_day(2)]
    initial = detect_changes(history, {})
    bookmark = initial.remember(initial.new_rows(), open_days=2)

    assert len(list(Path(output).glob("*/hashes/day=*"))) == 2
    assert (
        not detect_changes(history[::-1], bookmark).digests
        and not detect_changes(make_day(1), bookmark).digests
    )

    appended_df = detect_changes([*history, *make_day(3, "b")], bookmark).new_rows()
    assert rows(appended_df, "camera_id") == to_multiset(
        "b"
    ) and "Exchange" not in get_executed_plan(appended_df)

    modified = detect_changes(
        [*history, history[-1], make_day(2, "x:a a c")[-1]], bookmark
    )
    assert len(modified.digests) == 1 and rows(
        modified.new_rows(), "camera_id"
    ) == to_multiset("ac")

    with pytest.raises(SealedDayError, match="2024-05-06"):
        detect_changes([*history, history[0]], bookmark).new_rows()
