"""Tests for tracking missing-tile cases from the deadline through to resolution."""

from pathlib import Path

from rollcall.jobs.missing_tiles import MissingTileCases
from rollcall.sources.ordered_files import read_with_row_numbers
from tests.streams import dying_after
from tests.support import (
    WAIT_S,
    Arrival,
    Manifest,
    at,
    to_multiset,
    make_feed_dfs,
    rows,
    parse_scenario,
)


def test_case_resolution_recovers_from_crash_and_is_idempotent(
    spark, output, monkeypatch
):
    late_ts, next_day = at(WAIT_S + 1), at(86_400)
    late_records = [
        Arrival(9, late_ts, at(0), "late"),
        Manifest(9, late_ts, at(0), "y", ["passing"]),
    ]
    feeds = make_feed_dfs(
        spark,
        parse_scenario("x:a,late,found,lost,lost y:lost,dropped a") + late_records,
    )
    recovered = [Arrival(1, at(5), at(0), "late"), Arrival(2, next_day, at(0), "found")]
    corrections = make_feed_dfs(
        spark, [Manifest(1, next_day, at(0), "y", ["a", "added"]), *recovered]
    )
    cases = MissingTileCases(spark, output)
    cases.follow(*feeds)

    with dying_after(monkeypatch, "lists/_commits/version=1"):
        cases.correct(*corrections)
    cases.correct(*corrections)

    assert rows(cases.read().drop("ts")) == to_multiset(
        [
            ("late", 1, 1, at(5), "came_late"),
            ("found", 1, 1, next_day, "recovered"),
            ("dropped", 1, 0, None, "withdrawn"),
            ("lost", 2, 1, None, "open"),
            ("added", 0, 1, None, "open"),
        ]
    )
    fetch_list_df = read_with_row_numbers(cases.publish_fetch_list())
    assert rows(fetch_list_df, "row_no", "camera_id") == to_multiset(
        [(1, "added"), (2, "lost")]
    )

    files_before = set(Path(output, "cases").rglob("*.parquet"))
    cases.follow(*feeds)
    cases.correct(*corrections)
    assert set(Path(output, "cases").rglob("*.parquet")) == files_before
