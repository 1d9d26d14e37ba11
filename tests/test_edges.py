"""Edge case tests with hand-computed results for each query: exactly 60 s, 25 minutes, and ties."""

from datetime import date, datetime

import pytest

from rollcall.plans import cameras, completion, feed_health, join, streams
from tests.by_hand import ReferenceReplay
from tests.support import (
    Arrival,
    Manifest,
    at,
    to_multiset,
    rows,
    read_feed_records,
    write_tables,
)

TODAY = date(2024, 5, 6)
MIDNIGHT_S = 12 * 3600


def parse_timed_records(scenario: dict[int, str]) -> list[Manifest | Arrival]:
    """Parse records from a mapping of event time, in seconds, to space-separated tokens.

    ``x:a,b@1`` is a manifest and ``a@2.5`` is an arrival. The optional ``@`` suffix is the
    delay in seconds between event time and receipt.
    """
    records = []
    for second, tokens in scenario.items():
        for token in tokens.split():
            payload, _, delay = token.partition("@")
            cube_id, is_manifest, camera_ids = payload.partition(":")
            common_fields = (len(records), at(second + float(delay or 0)), at(second))
            if is_manifest:
                records.append(
                    Manifest(
                        *common_fields,
                        cube_id,
                        camera_ids.split(",") if camera_ids else [],
                    )
                )
            else:
                records.append(Arrival(*common_fields, payload))
    return records


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query, scenario=None, **tables):
        records = parse_timed_records(scenario or {})
        feeds = {
            "manifests": [record for record in records if isinstance(record, Manifest)],
            "arrivals": [record for record in records if isinstance(record, Arrival)],
        }
        return rows(query(spark, write_tables(tmp_path, **feeds | tables)))

    return run_query


def test_tagged_union_keeps_invalid_and_duplicate_rows(ask):
    manifests = [(1, at(0), None, None, [None])]
    arrivals = [(1, at(1), at(0), "")] * 2

    assert ask(
        join.tagged_union, manifests=manifests, arrivals=arrivals
    ) == to_multiset(
        [("manifest", 1, at(0), None, 0, None, [None], None)]
        + [("arrival", 1, at(1), at(0), 1_714_996_800_000, None, None, "")] * 2
    )


def test_required_count_includes_duplicates_and_empty_ids_but_not_nulls(ask):
    manifests = [
        (1, at(0), None, "x", ["a", "a", "", None]),
        (2, at(0), at(0), None, None),
    ]

    assert ask(join.required_count, manifests=manifests) == to_multiset(
        [(1, None, "x", 3), (2, at(0), None, 0)]
    )


def test_deduplication_keeps_earliest_received_arrival_over_lowest_seq(ask):
    arrivals = parse_timed_records({0: "a@5 a@2 a@2 A@9"})

    assert ask(join.distinct_arrivals, arrivals=arrivals + arrivals[:1]) == to_multiset(
        [(at(0), "a", at(2), 1, 3), (at(0), "A", at(9), 3, 1)]
    )


def test_requirements_match_on_event_time_regardless_of_delay(ask):
    actual = ask(join.match_requirements, {0: "x:z x:a,b,a,c a@-9 a c@99999", 1: "b"})

    assert actual == to_multiset(
        [
            (at(0), "x", 0, "a", True, at(-9), 2),
            (at(0), "x", 1, "b", False, None, None),
            (at(0), "x", 2, "a", True, at(-9), 2),
            (at(0), "x", 3, "c", True, at(99999), 4),
        ]
    )


def test_camera_status_ignores_superseded_manifests(ask):
    assert ask(join.camera_status, {0: "y:a,a x:old x:a,b a a c"}) == to_multiset(
        [
            (at(0), "a", ["x", "y"], True),
            (at(0), "b", ["x"], False),
            (at(0), "c", [], True),
        ]
    )


def test_reordered_or_reverted_camera_list_creates_new_version(ask):
    assert ask(
        join.manifest_history, {0: "x:a,b x:a,b@1 x:b,a@2 x:c@2 x:a,b@3"}
    ) == to_multiset(
        [
            (at(0), "x", 1, ["a", "b"], at(0), at(2), ["a", "b"], []),
            (at(0), "x", 2, ["b", "a"], at(2), at(2), [], []),
            (at(0), "x", 3, ["c"], at(2), at(3), ["c"], ["a", "b"]),
            (at(0), "x", 4, ["a", "b"], at(3), None, ["a", "b"], ["c"]),
        ]
    )


def test_manifest_update_precedes_arrival_received_at_same_time(ask):
    assert ask(
        join.completion_events, {0: "x:a a@5 x:b@5 y:a y:b@5.001"}
    ) == to_multiset([(at(0), "y", 1, 1, "a", at(5))])


def test_completion_events_match_reference_replay(spark, awkward_dir):
    events_df = join.completion_events(spark, awkward_dir)

    assert rows(
        events_df, "ts", "cube_id", "required", "trigger_camera_id"
    ) == to_multiset(
        (ts, cube_id, len(camera_ids), trigger)
        for _, ts, cube_id, camera_ids, trigger, _ in ReferenceReplay(
            read_feed_records(awkward_dir)
        ).completions
    )


def test_premature_completion_requires_countdown_at_exactly_zero_before_manifest_update(
    ask,
):
    scenario = {
        0: "x:a,b a@1 a@2 b@3",
        10: "x:a,a,b a@1 a@2",
        20: "a@-1 x:a,b,c a@1 b@2 b@3",
        30: "x:a,b a@1 a@2 x:a,b@2",
        40: "x:a,b a a b",
        50: "x:a,b a b a",
    }

    assert ask(join.premature_completions, scenario) == to_multiset(
        [
            (0, at(0), "x", at(2), ["b"], at(3)),
            (8, at(20), "x", at(23), ["c"], None),
            (16, at(40), "x", at(40), ["b"], at(40)),
        ]
    )


def test_25_minute_deadline_is_inclusive(ask):
    scenario = {0: "w:a a@1500 x:b b@1500.001 y:a y:c@1500.001 z:@1501"}

    assert ask(join.late_recovery, scenario) == to_multiset(
        [
            (at(0), "x", "incomplete", "complete"),
            (at(0), "y", "complete", "incomplete"),
            (at(0), "z", "absent", "empty"),
        ]
    )


def test_supplier_arrival_matches_all_orders_on_same_date(ask):
    first_date = datetime(1999, 1, 1)
    second_date = datetime(1999, 1, 2)
    orders = [(1, first_date), (2, first_date), (3, second_date), (4, None)]
    line_items = [
        (1, 7, "R"),
        (1, 7, "R"),
        (2, 7, "r"),
        (2, 8, None),
        (3, 7, "R"),
        (4, 8, "N"),
    ]

    assert ask(
        join.order_supplier_completion, orders=orders, lineitem=line_items
    ) == to_multiset([(1, 1, 0, True), (2, 2, 1, False), (3, 1, 1, False)])


def test_warm_start_emits_only_cubes_completed_by_backfill(ask):
    backfill = parse_timed_records({0: "c@70 b@70 b@90000 a@80"})

    actual = ask(
        streams.stream_warm_start, {0: "x:c,a,b y:a z:b,d a"}, arrival_backfill=backfill
    )

    assert actual == to_multiset([(at(0), "x", ["b", "c"], "c", at(70))])


def test_rollup_by_utc_hour_and_day(ask):
    assert ask(
        completion.completion_rate_rollup, {3599: "x:a a y:b", 3600: "x:"}
    ) == to_multiset(
        [
            ("hour", at(0), 1, 1, 0, 0.5),
            ("hour", at(3600), 0, 0, 1, None),
            ("day", at(-MIDNIGHT_S), 1, 1, 1, 0.5),
        ]
    )


def test_readiness_ignores_empty_manifests_and_unmatched_tiles(ask):
    scenario = {0: "x:a,b y:b z: a@3 a@9 b@2 c@50", 1: "x:a,b y:a a", 2: "z:"}

    assert ask(completion.instant_readiness, scenario) == to_multiset(
        [(at(0), 2, 2, 2, 0, True, at(3)), (at(1), 2, 1, 2, 1, False, None)]
    )


def test_latency_is_attributed_to_manifest_only_if_strictly_later(ask):
    assert ask(
        completion.completion_latency, {0: "a@-2 x:a@-2 x:b x:a@9 y:a@-1.999"}
    ) == to_multiset(
        [
            (at(0), "x", at(-2), -2000, "arrival"),
            (at(0), "y", at(-1.999), -1999, "manifest"),
        ]
    )


def test_scorecard_uses_lower_median_and_breaks_worst_camera_ties_by_id(ask):
    scenario = {0: "x:a a@1 y:d", 1: "x:a a@4", 2: "x:c,c,b", 3: "x:"}

    assert ask(completion.cube_scorecard, scenario) == to_multiset(
        [("x", 3, 2, 1000, "b"), ("y", 1, 0, None, "d")]
    )


def test_complete_runs_split_on_gap_over_60_seconds_or_empty_manifest(ask):
    scenario = {0: "x:a a", 60: "x:a a", 121: "x:a a", 122: "x:", 123: "x:a a"}

    assert ask(completion.cube_complete_runs, scenario) == to_multiset(
        [
            ("x", at(0), at(60), 2),
            ("x", at(121), at(121), 1),
            ("x", at(123), at(123), 1),
        ]
    )


def test_deadline_sweep_limits_are_inclusive(ask):
    scenario = {0: "x:a@10.001 y:a@60 a@300 y:b,c@1500 b@3600 c@86400.001"}

    assert ask(completion.deadline_sweep, scenario) == to_multiset(
        [
            (10, 0, 0, 0),
            (60, 0, 2, 1),
            (300, 2, 0, 0),
            (1500, 1, 1, 2),
            (3600, 1, 1, 1),
            (86400, 1, 1, 1),
        ]
    )


def test_backlog_interval_includes_start_and_excludes_end(ask):
    assert ask(
        completion.backlog_timeline, {0: "x:a@60 a@180 y:b@1440 z:b@1500"}
    ) == to_multiset([(at(60), 1, 1), (at(120), 1, 1), (at(1440), 1, 1)])


def test_camera_reliability_at_deadline_boundary(ask):
    scenario = {
        0: "x:a y:a a@1500",
        1: "x:a a@1500.001",
        2: "x:a",
        3: "x:a a",
        4: "a b b",
    }

    assert ask(cameras.camera_reliability, scenario) == to_multiset(
        [("a", 4, 2, 1, 1, 1, 0.5), ("b", 0, 0, 0, 0, 1, None)]
    )


def test_sole_blockers_return_top_ten_with_ties_broken_by_id(ask):
    scenario = {
        0: " ".join(f"{camera_id}:{camera_id}" for camera_id in "abcdefghijk"),
        1: "k:k,k x:a,b",
    }

    assert ask(cameras.sole_blockers, scenario) == to_multiset(
        [(TODAY, 1, "k", 2, 1)]
        + [
            (TODAY, rank, camera_id, 1, 1)
            for rank, camera_id in enumerate("abcdefghi", 2)
        ]
    )


def test_tied_straggler_adds_no_wait_time(ask):
    scenario = {0: "x:b,a y:a,a a@1 b@1", 1: "x:a,b,c a@1 c@2 b@4.5 a@9"}

    assert ask(cameras.straggler_cameras, scenario) == to_multiset(
        [("b", 2, 2500, 2500)]
    )


def test_outage_ends_only_on_required_arrival(ask):
    scenario = {0: "x:a,a y:a", 5: "a", 90000: "x:a", 90001: "x:a a", 90002: "x:a"}

    assert ask(cameras.camera_outages, scenario) == to_multiset(
        [
            ("a", at(0), at(90000), 2, 3, at(90001)),
            ("a", at(90002), at(90002), 1, 1, None),
        ]
    )


def test_nearest_tiles_prefer_earlier_tile_on_tie(ask):
    assert ask(
        cameras.nearest_tiles, {0: "a", 5: "x:a,b,c", 10: "a", 90000: "b"}
    ) == to_multiset(
        [
            (at(5), "a", at(0), at(10), at(0)),
            (at(5), "b", None, at(90000), at(90000)),
            (at(5), "c", None, None, None),
        ]
    )


def test_clock_offsets_prefer_smallest_then_negative_offset_across_midnight(ask):
    day_end = MIDNIGHT_S - 1
    scenario = {
        day_end - 2: "a",
        day_end: "x:a,b,c,d d",
        day_end + 2: "a d",
        day_end + 5: "a b",
        day_end + 6: "c",
    }

    assert ask(cameras.camera_clock_offsets, scenario) == to_multiset(
        [("a", TODAY, -2, 1, 0, 1), ("b", TODAY, 5, 1, 0, 1)]
    )


def test_misspelled_ids_differ_only_in_case_and_whitespace(ask):
    arrivals = [
        (seq, at(0), at(0), camera_id)
        for seq, camera_id in enumerate(["\tÉ\xa0", "é", "B"])
    ]

    actual = ask(cameras.misspelled_camera_ids, {0: "x:é,b y:é z:B"}, arrivals=arrivals)

    assert actual == to_multiset([(at(0), "é", "\tÉ\xa0", 2)])


def test_salvageable_manifests_distinguish_clock_skew_from_one_off_match(ask):
    scenario = {0: "x:a y:b,c C z:a,d", 2: "a", 4: "b", 100: "x:a", 102: "a"}

    assert ask(cameras.salvageable_manifests, scenario) == to_multiset(
        [
            (at(0), "x", [], ["a"], [2], [2], [0], [2]),
            (at(100), "x", [], ["a"], [2], [2], [0], [2]),
            (at(0), "y", ["c"], ["b"], [4], [1], [0], [1]),
        ]
    )


def test_lost_manifest_requires_adjacent_manifests_at_most_60_seconds_apart(ask):
    scenario = {0: "x:b,a", 1: "a", 59: "a b b", 60: "x:a a b", 90: "a", 121: "x:a"}

    assert ask(cameras.lost_manifests, scenario) == to_multiset(
        [(at(59), "x", at(0), at(60), ["b", "a"])]
    )


def test_line_can_be_both_late_and_duplicate(ask):
    # The last line is intentionally malformed.
    lines = [
        (1, at(1500), "2024-05-0612:00:00,a"),
        (2, at(3600), "2024-05-0612:00:00,a,more"),
    ]

    assert ask(
        feed_health.feed_quality_report, arrival_lines=[*lines, (3, at(3599), "a")]
    ) == to_multiset(
        [("arrival", at(0), 2, 1, 0, 0, 0.5), ("arrival", at(3600), 1, 0, 1, 1, 0.0)]
    )


def test_row_is_late_only_when_both_feeds_are_over_25_minutes_ahead(ask):
    scenario = {1501: "x:a a@1", 0: "early@1501.5 y:a@1502 b@1502", 1: "c@1600"}

    assert ask(feed_health.late_data, scenario) == to_multiset(
        [("arrival", 4, at(0), "b", at(1501))]
    )


def test_duplicate_deliveries_distinguish_retries_from_replays(ask):
    arrivals = parse_timed_records({0: "a a b", 1: "a"})

    actual = ask(feed_health.duplicate_deliveries, arrivals=arrivals + arrivals[:1])

    assert actual == to_multiset([("a", 2, 1, 1, 3)])


def test_out_of_order_buckets_include_upper_bound(ask):
    scenario = {-lag: f"a@{lag}" for lag in (0, 10, 11, 60, 61, 1500, 1501, 9000)}

    assert ask(feed_health.feed_disorder_profile, scenario) == to_multiset(
        [
            ("arrival", "in_order", 1, 0, 0.125),
            ("arrival", "to_10s", 1, 10, 0.125),
            ("arrival", "to_60s", 2, 60, 0.25),
            ("arrival", "to_25min", 2, 1500, 0.25),
            ("arrival", "beyond", 2, 9000, 0.25),
        ]
    )


def test_stall_requires_gap_over_60_seconds_with_other_feed_row_strictly_inside(ask):
    scenario = {0: "x: x:@60 x:@120.001 x:@200 a@30 a@60 a@61 a@120.001"}

    assert ask(feed_health.feed_stalls, scenario) == to_multiset(
        [("manifest", at(60), at(120.001), 1)]
    )


def test_hot_instants_return_top_twenty_with_ties_broken_by_timestamp(ask):
    scenario = {**dict.fromkeys(range(21), "a"), 50: "x:a x:a a a"}

    assert ask(feed_health.hot_instants, scenario) == to_multiset(
        [(1, at(50), 2, 2, 1, 0.16)]
        + [(second + 2, at(second), 0, 1, 1, 0.04) for second in range(19)]
    )
