"""Tests for completion join semantics in batch and streaming modes."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.jobs import tracking
from rollcall.operators import feeds, join
from rollcall.streaming.intake import StoredLogSource
from tests.by_hand import ReferenceReplay
from tests.support import (
    Arrival,
    Manifest,
    at,
    to_multiset,
    dicts,
    make_feed_dfs,
    make_log_df,
    rows,
    parse_scenario,
)

# Input records in delivery order, and the expected outcomes. "done x by b" gives the trigger camera,
# "open x 1" the remaining entry count, and "miss b x" the cubes blocked by a missing camera.
CASES = {
    "manifest first": ("x:a,b a b", ["done x by b"]),
    "arrivals first": ("b a x:a,b", ["done x by a"]),
    "one missing": ("x:a,b a", ["open x 1", "miss b x"]),
    "unclaimed": ("a", []),
    "shared": ("x:a y:a a", ["done x by a", "done y by a"]),
    "shared and missing": ("x:a y:a", ["open x 1", "open y 1", "miss a x y"]),
    "empty list": ("x:", []),
    "listed twice": ("x:a,a a", ["done x by a"]),
    "listed twice and early": ("a x:a,a", ["done x by a"]),
    "listed twice and missing": ("x:a,b,b a", ["open x 2", "miss b x"]),
    "sent twice": ("x:a,b a a", ["open x 1", "miss b x"]),
    "retried after the last": ("x:a,b a b a", ["done x by b"]),
    "shared and early": ("a x:a y:a", ["done x by a", "done y by a"]),
    "shared in between": ("x:a,b a y:a", ["done y by a", "open x 1", "miss b x"]),
    "replaced": ("x:a,b x:a a", ["done x by a"]),
    "resent": ("x:a a x:a", ["done x by a"]),
    "other case": ("x:a A", ["open x 1", "miss a x"]),
}
SECOND_BY_CASE = {name: index for index, name in enumerate(CASES)}
RECORDS = [
    record
    for name, (text, _) in CASES.items()
    for record in parse_scenario(text, SECOND_BY_CASE[name])
]


def format_outcomes(completed, incomplete, missing) -> list[tuple]:
    return [
        *(
            (row["ts"], "done {cube_id} by {trigger_camera_id}".format(**row))
            for row in completed
        ),
        *(
            (row["ts"], "open {cube_id} {remaining}".format(**row))
            for row in incomplete
        ),
        *(
            (row["ts"], " ".join(["miss", row["camera_id"], *row["cubes"]]))
            for row in missing
        ),
    ]


@pytest.fixture(
    scope="module", params=["tables", "one micro-batch", "a micro-batch per step"]
)
def outcomes(request, spark, tmp_path_factory) -> list[tuple]:
    if request.param == "tables":
        feed_dfs = make_feed_dfs(spark, RECORDS)
        status_df = join.settle_and_time(*feed_dfs)
        tables = (
            join.completed(status_df),
            join.incomplete(status_df),
            join.missing_cameras(*feed_dfs),
        )
        return format_outcomes(*map(dicts, tables))
    aligned_records = [
        record._replace(received_at=at(60 + record.seq % 1000)) for record in RECORDS
    ]
    batch_interval = (
        timedelta(hours=1)
        if request.param == "one micro-batch"
        else timedelta(seconds=1)
    )
    source = StoredLogSource(
        make_log_df(spark, aligned_records),
        portion_length=batch_interval,
        min_portion_rows=0,
    )
    completed, reports = tracking.track_outcomes(
        source, str(tmp_path_factory.mktemp("outcomes"))
    )
    tables = completed, reports.incomplete, reports.missing_camera
    return format_outcomes(*(dicts(table.read()) for table in tables))


@pytest.mark.parametrize("case", CASES)
def test_outcome(outcomes, case):
    actual = [text for ts, text in outcomes if ts == at(SECOND_BY_CASE[case])]

    assert sorted(actual) == sorted(CASES[case][1])


def test_arrival_one_second_off_is_unmatched(spark):
    feed_dfs = make_feed_dfs(
        spark, parse_scenario("x:a") + parse_scenario("a", second=1)
    )

    assert rows(join.missing_cameras(*feed_dfs)) == to_multiset([(at(0), "a", ["x"])])
    assert rows(join.unclaimed_arrivals(*feed_dfs)) == to_multiset(
        [(at(1), "a", at(1))]
    )


def test_latest_manifest_is_selected_by_received_at_then_seq(spark):
    manifests_df, _ = make_feed_dfs(
        spark,
        [
            Manifest(9, at(1), at(0), "x", ["early"]),
            Manifest(2, at(5), at(0), "x", ["last", None]),
            Manifest(1, at(5), at(0), "x", ["tied"]),
        ],
    )

    assert rows(
        feeds.get_latest_manifests(manifests_df), "seq", "cameras"
    ) == to_multiset([(2, ["last"])])


def test_countdown_decrements_once_per_entry(spark):
    trace_df = join.countdown_trace(
        *make_feed_dfs(spark, parse_scenario("x:a,b,a,c b a b"))
    )

    assert rows(trace_df, "pos", "remaining_after") == to_multiset(
        [(1, 3), (0, 2), (2, 1)]
    )


def test_filters_cubes_by_id_list(spark):
    manifests_df, _ = make_feed_dfs(spark, parse_scenario("x:a y:a X:a"))

    assert rows(feeds.filter_cubes(manifests_df, ["x", "z"]), "cube_id") == to_multiset(
        [("x",)]
    )


def test_supports_custom_join_keys(spark):
    keys = join.JoinKeys(instant="day", item="report", part="source")
    requirements = [(1, "sales", "shop"), (1, "sales", "web"), (2, "sales", "shop")]
    required_df = spark.createDataFrame(
        requirements, "day int, report string, source string"
    )
    delivered_df = spark.createDataFrame(
        [(1, "shop"), (2, "shop")], "day int, source string"
    )

    counts_df = join.count_remaining(required_df, delivered_df, keys=keys)

    assert rows(counts_df) == to_multiset([(1, "sales", 2, 1), (2, "sales", 1, 0)])


_times = st.integers(0, 2).map(at)
_cameras = st.sampled_from(["a", "b", "c", "", None])
_lists = st.none() | st.lists(_cameras, max_size=4)
_cubes = st.sampled_from(["x", "y", None])
_manifests = st.builds(Manifest, st.just(0), _times, _times, _cubes, _lists)
_arrivals = st.builds(Arrival, st.just(0), _times, _times | st.none(), _cameras)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(_manifests | _arrivals, min_size=8, max_size=30))
def test_join_matches_reference_replay_and_ignores_later_duplicates(
    spark, generated_records
):
    records = [record._replace(seq=seq) for seq, record in enumerate(generated_records)]
    duplicates = [
        record._replace(seq=100 + record.seq, received_at=at(9))
        for record in records
        if isinstance(record, Arrival)
    ]
    replay = ReferenceReplay(records)

    status_df = join.settle(*make_feed_dfs(spark, records + duplicates))

    assert rows(status_df, "ts", "cube_id", "cameras", "missing") == to_multiset(
        (*key, cameras, sorted(replay.missing().get(key, [])))
        for key, cameras in replay.lists.items()
    )
