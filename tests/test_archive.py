"""Tests that a backlog with no deadline is joined against archived rows without a state store."""

from pathlib import Path

from pyspark.sql.functions import lit, nullif

from rollcall.functions.times import SECOND
from rollcall.jobs import tracking
from rollcall.operators import sieve
from rollcall.session import session_settings
from tests.by_hand import ReferenceReplay
from tests.streams import StoredFeeds, dying_after
from tests.support import at, to_multiset, make_log_df, rows, parse_scenario

DAY_S = 86_400


def make_daily_records(*scenarios: str) -> list:
    """Build records that share an event time, with each scenario received a day after the last."""
    return [
        row._replace(seq=100 * day + offset, received_at=at(day * DAY_S + offset))
        for day, scenario in enumerate(scenarios)
        for offset, row in enumerate(parse_scenario(scenario))
    ]


def has_state_store(output: str) -> bool:
    return any(Path(output).glob("work/checkpoints/*/state/*"))


def test_undersized_key_filter_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 4)
    df = spark.range(1000).select(nullif("id", lit(7)).alias("id"))

    candidates, unmatched = map(
        rows, sieve.split_by_key_filter(df, df.filter("id % 20 = 0"), ["id"])
    )

    assert candidates > to_multiset(zip(range(0, 1000, 20))) and len(unmatched) > 700
    assert candidates + unmatched == rows(df)


def test_daily_progress_counts_late_rows_without_state_store(spark, output):
    log_df = make_log_df(spark, make_daily_records("x:a,b y:a a", "b a z:a,c", "y:d"))

    progress_df = tracking.process_backlog(log_df, output).read()

    assert rows(progress_df.drop("period_start")) == to_multiset(
        [(2, 1, 1, 1), (1, 2, 2, 1), (1, 0, 1, 2)]
    )
    assert not has_state_store(output)


def test_completions_resume_from_archive_with_different_batch_interval(spark, output):
    records = make_daily_records("x:a,b y:a a w:e", "y:c b", "c")
    tracking.track_completions(StoredFeeds(make_log_df(spark, records[:-1])), output)

    source = StoredFeeds(make_log_df(spark, records), portion_length=SECOND)
    completed = tracking.track_completions(source, output)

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
    open_manifests_df = tracking.read_open_manifests(spark, output)
    assert rows(open_manifests_df, "cube_id", "missing") == to_multiset(
        [("x", []), ("y", []), ("w", ["e"])]
    )
    assert not has_state_store(output)


def test_overlapping_session_settings_restore_original_config(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    first, second = (session_settings(spark, {conf_key: value}) for value in "12")

    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "2"

    assert spark.conf.get(conf_key, None) is None


def test_daily_statuses_recover_from_crash_and_ignore_redelivery(
    spark, output, monkeypatch
):
    source = StoredFeeds(
        make_log_df(spark, make_daily_records("x:a,b y:a z:a a", "b a z:c"))
    )

    with dying_after(monkeypatch, "/archive/_commits/portion=1"):
        tracking.track_status(source, output)
    status = tracking.track_status(source, output)

    assert rows(status.read(), "cube_id", "status", "version") == to_multiset(
        [("x", "complete", 1), ("y", "complete", 0), ("z", "incomplete", 1)]
    )
    assert not has_state_store(output)
