"""Brute-force checks of connected components, groups, incidents, pairs and the repair plan."""

import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from rollcall.analytics import co_failures, similarity
from rollcall.analytics.cameras import build_repair_plan
from rollcall.operators import skew
from rollcall.operators.components import connected_components
from rollcall.operators.join import settle
from rollcall.plans import cameras
from rollcall.sources.scratch import materialize
from tests.by_hand import ReferenceReplay, find_connected_components
from tests.support import (
    Manifest,
    at,
    to_multiset,
    dicts,
    make_feed_dfs,
    rows,
    parse_scenario,
    read_feed_records,
)


def test_connected_components_of_chains_and_stars_spanning_many_tasks(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-(10**15), 10**15), 900)
    chain = ids[:500]
    star = ids[500:800]
    pair_nodes = ids[800:]
    ascending_chain = list(range(300))
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    star_edges = [(star[0], leaf) for leaf in star]
    edges = [*pairwise(chain), *pairwise(ascending_chain), *star_edges, *pairs, *pairs]

    labels_df = connected_components(
        spark.createDataFrame(edges, "node bigint, neighbour bigint"),
        max_task_edges=100,
    )

    members = defaultdict(list)
    for row in dicts(labels_df):
        members[row["component"]].append(row["node"])
    assert to_multiset(map(sorted, members.values())) == to_multiset(
        map(sorted, [chain, ascending_chain, star, *pairs])
    )
    assert all(label in nodes for label, nodes in members.items())


def test_independent_cube_groups(spark, data_dir):
    manifests_by_ts = defaultdict(dict)
    for (ts, cube_id), camera_ids in ReferenceReplay(
        read_feed_records(data_dir)
    ).lists.items():
        if camera_ids:
            manifests_by_ts[ts][cube_id] = frozenset(camera_ids)

    expected = [
        (
            ts,
            cube_id,
            min(group)[0],
            len(group),
            len(set().union(*(camera_ids for _, camera_ids in group))),
        )
        for ts, cameras_by_cube in manifests_by_ts.items()
        for group in find_connected_components(
            cameras_by_cube.items(), lambda left, right: bool(left[1] & right[1])
        )
        for cube_id, _ in group
    ]

    assert rows(cameras.independent_cube_groups(spark, data_dir)) == to_multiset(
        expected
    )


def test_outage_incidents(spark, data_dir):
    blocked_cubes = defaultdict(set)
    for (ts, cube_id), missing_cameras in (
        ReferenceReplay(read_feed_records(data_dir)).missing().items()
    ):
        for camera_id in missing_cameras:
            blocked_cubes[ts, camera_id].add((ts, cube_id))

    def is_connected(left: tuple, right: tuple) -> bool:
        same_outage = left[1] == right[1] and abs(left[0] - right[0]) <= timedelta(
            seconds=60
        )
        return same_outage or bool(blocked_cubes[left] & blocked_cubes[right])

    expected = [
        (
            *min(tiles),
            max(tiles)[0],
            len({camera_id for _, camera_id in tiles}),
            len(tiles),
            len(set().union(*map(blocked_cubes.get, tiles))),
        )
        for tiles in find_connected_components(blocked_cubes, is_connected)
    ]

    assert rows(cameras.outage_incidents(spark, data_dir)) == to_multiset(expected)


def test_repair_plan_matches_greedy_reference(spark, data_dir):
    incomplete = list(ReferenceReplay(read_feed_records(data_dir)).missing().values())
    expected = []
    while incomplete and len(expected) < 10:
        best_camera = max(
            sorted(set().union(*incomplete)),
            key=lambda camera_id: incomplete.count({camera_id}),
        )
        num_completed = incomplete.count({best_camera})
        incomplete = [
            missing - {best_camera}
            for missing in incomplete
            if missing != {best_camera}
        ]
        expected.append(
            (len(expected) + 1, best_camera, num_completed, len(incomplete))
        )

    assert rows(cameras.camera_repair_plan(spark, data_dir)) == to_multiset(expected)


def test_repair_plan_continues_past_zero_gain_steps_and_stops_when_complete(spark):
    plan_df = build_repair_plan(
        settle(*make_feed_dfs(spark, parse_scenario("x:b,c y:b,c z:a,c")))
    )

    assert rows(plan_df) == to_multiset(
        [(1, "a", 0, 3), (2, "c", 1, 2), (3, "b", 2, 0)]
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(1)])
def test_similar_cubes_are_exactly_the_pairs_meeting_jaccard_threshold(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(skew, "LANE_ROWS", 3)
    rng = random.Random(5)
    camera_sets = {
        f"cube{n}": {"hot", *rng.sample("abcdefgh", rng.randint(0, 8))}
        for n in range(90)
    }
    records = [
        Manifest(0, at(0), at(0), cube_id, list(camera_ids))
        for cube_id, camera_ids in camera_sets.items()
    ]
    manifests_df, _ = make_feed_dfs(spark, records)

    overlaps = [
        (
            left,
            right,
            len(camera_sets[left] & camera_sets[right]),
            len(camera_sets[left] | camera_sets[right]),
        )
        for left, right in combinations(sorted(camera_sets), 2)
    ]

    assert rows(similarity.find_similar_cubes(manifests_df, threshold)) == to_multiset(
        (left, right, intersection_size, intersection_size / union_size)
        for left, right, intersection_size, union_size in overlaps
        if Fraction(intersection_size, union_size) >= threshold
    )


def test_mass_failure_is_counted_without_generating_all_camera_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "LANE_ROWS", 2)
    large_manifest = Manifest(
        0, at(5), at(5), "hall", [*"abcde", *map(str, range(50_000))]
    )
    records = [
        large_manifest,
        *parse_scenario("x:a,b,c y:d z:e", second=1),
        *parse_scenario("x:a,b", second=9),
    ]

    pairs_df = co_failures.find_co_failing_pairs(settle(*make_feed_dfs(spark, records)))

    assert rows(pairs_df, "camera_a", "camera_b", "together") == to_multiset(
        [("a", "b", 3), ("a", "c", 2), ("b", "c", 2)]
    )


@pytest.mark.parametrize("company", [1, 2])
def test_large_manifest_avoids_pair_explosion_even_when_another_instant_is_larger(
    spark, monkeypatch, company
):
    hall_cameras = [f"hall.k{i}" for i in range(50_000)]
    other_cameras = [f"other.k{i}" for i in range(50_001)]
    records = [
        Manifest(0, at(0), at(0), "hall", hall_cameras),
        Manifest(1, at(9), at(9), "other", other_cameras),
    ]
    records += [
        Manifest(
            2 + start,
            at(9),
            at(9),
            hall_cameras[start],
            hall_cameras[start : start + company],
        )
        for start in range(0, len(hall_cameras), company)
    ]
    materialized_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(co_failures, "materialize", materialize_and_count)

    pairs_df = co_failures.find_co_failing_pairs(settle(*make_feed_dfs(spark, records)))

    assert pairs_df.count() == (company - 1) * 25_000
    assert sum(materialized_counts) < 5 * len(hall_cameras)
