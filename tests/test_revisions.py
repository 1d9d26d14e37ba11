"""Tests for tracking cube revisions in the JVM, splitting heavily revised cubes into blocks."""

from pyspark.sql.functions import array, col, count_if, floor, lit, struct, when

from rollcall.functions.times import SECOND
from rollcall.jobs import tracking
from rollcall.operators import skew
from rollcall.operators.revisions import follow_revisions
from rollcall.session import session_settings
from rollcall.sources.scratch import materialize
from rollcall.streaming.job import StreamJob
from tests.by_hand import ReferenceReplay
from tests.streams import StoredFeeds
from tests.support import (
    Arrival,
    Manifest,
    at,
    to_multiset,
    dicts,
    get_executed_plan,
    make_log_df,
    rows,
)


def make_flapping_cube(spark, num_deliveries: int, in_blocks: bool):
    """Return the versions of a cube whose camera list alternates between [a] and [b].

    All manifests are received at the same time, after the tile from camera a.
    """

    def make_camera_list(camera):
        return array(camera).alias("cameras")

    common_cols = {"ts": lit(at(0)), "cube_id": lit("x"), "received_at": lit(at(1))}
    manifests = spark.range(num_deliveries).toDF("seq").withColumns(common_cols)
    manifests = manifests.select(
        "*", make_camera_list(when(col("seq") % 2 == 0, "a").otherwise("b"))
    )
    tile = struct(
        lit("a").alias("camera_id"), col("ts").alias("received_at"), "portion"
    )
    cube_df = (
        spark.range(1)
        .withColumns(common_cols | {"seq": col("id"), "portion": col("id")})
        .withColumn(
            "first", struct("portion", "received_at", "seq", make_camera_list(lit("a")))
        )
        .withColumns({"tiles": array(tile), "expiring": lit(False)})
    )
    empty_state_df = manifests.limit(0).withColumn("emission_no", lit(0))
    return follow_revisions(cube_df, empty_state_df, manifests, in_blocks)


def test_revisions_are_tracked_without_python_udfs(spark):
    versions_df = make_flapping_cube(spark, 4, in_blocks=False)

    assert rows(
        versions_df, "seq", "emission_no", "completes", "remains"
    ) == to_multiset(
        [
            (0, 1, True, False),
            (1, 1, False, False),
            (2, 2, True, False),
            (3, 2, False, True),
        ]
    )
    assert not any(
        keyword in get_executed_plan(versions_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_million_revisions_of_one_cube_are_split_across_tasks(spark, monkeypatch):
    max_block_sizes = []

    def materialize_and_measure(df):
        materialized_df = materialize(df)
        max_block_sizes.append(
            max(
                row["count"] for row in dicts(materialized_df.groupBy("_range").count())
            )
        )
        return materialized_df

    monkeypatch.setattr(skew, "materialize", materialize_and_measure)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        versions_df = make_flapping_cube(spark, 1_000_000, in_blocks=True)
        emission_no_matches = col("emission_no") == floor(col("seq") / 2) + 1
        counts = rows(
            versions_df.agg(
                *map(count_if, (emission_no_matches, "completes", "remains"))
            )
        )

    assert counts == to_multiset([(1_000_000, 500_000, 1)])
    assert len(max_block_sizes) == 3 and max(max_block_sizes) < 125_000


def test_blockwise_completions_match_reference_across_batches(spark, output):
    camera_lists = [["a"], ["b"], ["b"], ["a", "c"], [], ["a"], ["c", "c"]]
    records = [
        Manifest(seq, at(seq // 40), at(0), "xyx"[seq % 3], camera_lists[seq % 7])
        for seq in range(80)
    ]
    records += [Arrival(0, at(0), at(0), "a"), Arrival(1, at(1), at(0), "b")]
    job = StreamJob(
        StoredFeeds(make_log_df(spark, records), portion_length=SECOND), output
    )
    completed = tracking.add_completions(job, block_deliveries=1)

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
        ReferenceReplay(records).completions
    )
