"""Performance regression tests for shuffle volume, state size and recomputation."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    floor,
    lit,
    spark_partition_id,
    timestamp_millis,
)

from rollcall.analytics import feed_health
from rollcall.functions.records import sort_prefix
from rollcall.jobs import corrections, expiry_log, export, tracking
from rollcall.operators import history, instants, join, skew
from rollcall.operators.feeds import extract_feed, merge_feeds
from rollcall.session import session_settings
from rollcall.sources.feed_files import FileFormat, read_lines
from rollcall.sources.folders import Folder
from rollcall.sources.tables import AppendTable
from rollcall.streaming import completions, inbox, job, latch
from rollcall.streaming.deadline import ProgressClock, Deadline
from rollcall.streaming.taken_rows import LogChanges
from tests.streams import StoredFeeds
from tests.support import (
    WAIT_S,
    at,
    to_multiset,
    make_feed_dfs,
    get_executed_plan,
    make_log_df,
    rows,
    parse_scenario,
)

TWO_TIMESTAMP_RECORDS = parse_scenario(
    "x:a,b,b y:c y:a z: w:a,d a a d"
) + parse_scenario("x:a,e y:e e", second=60)
HOT_KEY_LIMITS = [(100, 9), (10, 9), (1, 9), (1, 1)]
LARGE_TILE_COUNT = 30_000


def spy(monkeypatch, target, name: str, capture) -> list:
    """Patch a function to record ``capture(*args)`` on each call before calling the original."""
    original, captured = getattr(target, name), []

    def wrapper(*args, **kwargs):
        captured.append(capture(*args))
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return captured


def shuffles(result) -> int:
    return get_executed_plan(result).count("- Exchange ")


@pytest.mark.parametrize(("busy_rows", "most_busy"), HOT_KEY_LIMITS)
def test_reconciliation_shuffles_once_without_hot_keys(
    spark, monkeypatch, busy_rows, most_busy
):
    monkeypatch.setattr(instants, "BUSY_ROWS", busy_rows)
    monkeypatch.setattr(instants, "MAX_BUSY_INSTANTS", most_busy)
    feed_dfs = make_feed_dfs(spark, TWO_TIMESTAMP_RECORDS)

    result_df = join.reconcile_by_instant(*feed_dfs)
    expected_df = join.settle(*feed_dfs)

    assert result_df.columns == expected_df.columns and rows(result_df) == rows(
        expected_df
    )
    assert rows(result_df.filter("cube_id = 'x'"), "ts", "remaining") == to_multiset(
        [(at(0), 2), (at(60), 1)]
    )
    assert (shuffles(result_df) == 1) == (busy_rows == 100)


def test_track_outcomes_shuffles_backlog_once(spark, output, monkeypatch):
    log_df = make_log_df(spark, TWO_TIMESTAMP_RECORDS)
    staging_shuffles = spy(
        monkeypatch,
        inbox,
        "write_partitioned",
        lambda df, *_: shuffles(df.drop("progress")),
    )
    join_shuffles = spy(
        monkeypatch, latch, "news_of", lambda df: 0 if df.isStreaming else shuffles(df)
    )

    completed, _ = tracking.track_outcomes(StoredFeeds(log_df), output)

    assert rows(completed.read(), "cube_id") == to_multiset("ywy")
    assert staging_shuffles == [0] and sum(join_shuffles) == 1


def test_warm_start_reconciles_history_once(spark, output, monkeypatch):
    history_dfs, (_, backfill_df) = make_feed_dfs(
        spark, TWO_TIMESTAMP_RECORDS
    ), make_feed_dfs(spark, parse_scenario("b"))
    log_shuffles = spy(
        monkeypatch, tracking, "track_completions", lambda feeds, _: shuffles(feeds.log)
    )

    completed = tracking.recover_open_manifests(*history_dfs, backfill_df, output)

    assert rows(completed.read(), "cube_id", "cameras") == to_multiset([("x", ["b"])])
    assert log_shuffles == [0]


@pytest.fixture
def streamed(monkeypatch) -> list:
    """Record the event timestamps processed by the stateful queries in each batch."""

    def get_processed_timestamps(_, batch) -> set:
        return {
            ts for (ts,) in rows((batch.folder / "taken").read().select("ts").dropna())
        }

    return spy(monkeypatch, inbox.Inbox, "_free", get_processed_timestamps)


def test_backfill_is_compared_only_with_matching_stored_tiles(
    spark, output, monkeypatch
):
    table = corrections.TileTable(spark, output)
    table.merge(make_feed_dfs(spark, parse_scenario("a b c"))[1])
    row_counts = spy(
        monkeypatch, corrections, "_beside_stored", lambda *args: args[1].count()
    )

    table.merge(make_feed_dfs(spark, parse_scenario("b d"))[1])

    assert rows(table.read(), "camera_id", "deliveries") == to_multiset(
        zip("abcd", [1, 2, 1, 1])
    )
    assert row_counts == [1, 1]


def test_join_with_deadline_parses_lines_once(spark, output, monkeypatch):
    payloads = [("manifest", "x,1,a"), ("arrival", "a")]
    lines = [
        (feed, 0, at(1), f"{at(0):%Y-%m-%d%H:%M:%S},{payload}")
        for feed, payload in payloads
    ]
    log_df = spark.createDataFrame(lines, ["feed", "seq", "received_at", "line"])
    parse_flags = spy(
        monkeypatch,
        inbox.Inbox,
        "stage",
        lambda *args: "split(" in get_executed_plan(args[1]),
    )

    completed, _ = tracking.track_outcomes(StoredFeeds(log_df), output)

    assert rows(completed.read(), "cube_id") == to_multiset("x") and parse_flags == [
        False
    ]


def test_expiry_reports_shuffle_once(spark, output, monkeypatch):
    feeds = StoredFeeds(make_log_df(spark, TWO_TIMESTAMP_RECORDS))
    join_shuffles = spy(monkeypatch, tracking, "incomplete", lambda df, _: shuffles(df))

    reports = tracking.report_expiries(
        feeds, output, Deadline(clock=ProgressClock.EVENT)
    )

    assert rows(reports.incomplete.read(), "ts", "remaining") == to_multiset(
        [(at(0), 2), (at(60), 1)]
    )
    assert rows(reports.missing_camera.read(), "camera_id") == to_multiset("ba")
    assert join_shuffles == [1]


def test_high_watermark_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 50)

    result_df = feed_health.with_high_watermarks(
        make_log_df(spark, parse_scenario("a " * 300) * 2)
    )

    rows_per_task = rows(
        result_df.select(spark_partition_id().alias("task"), "arrival"), "task"
    )
    assert rows_per_task.total() == 300 and max(rows_per_task.values()) < 140


def test_manifest_versions_join_tiles_in_one_shuffle(spark):
    result_df = history.completion_events(
        *make_feed_dfs(spark, parse_scenario("x:a a x:b x:a,c y: c b"))
    )

    assert rows(result_df, "version_no", "trigger_camera_id") == to_multiset(
        [(1, "a"), (3, "c")]
    )
    assert shuffles(result_df) == 1


def test_export_does_not_shuffle_camera_list_entries(spark, output, monkeypatch):
    join_shuffles = spy(monkeypatch, export, "materialize", shuffles)

    lines_df = export.export_results(
        *make_feed_dfs(spark, parse_scenario("x:a y:a,b a")), output
    )

    assert rows(lines_df, "subject_id") == to_multiset("xyb") and join_shuffles == [1]


def test_duplicates_are_counted_in_fixed_size_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 1)
    _, arrivals_df = make_feed_dfs(
        spark,
        parse_scenario("a a a b")
        + parse_scenario("a")
        + parse_scenario("a", second=60),
    )

    result_df = feed_health.find_duplicate_deliveries(arrivals_df)

    assert rows(result_df) == to_multiset([("a", 2, 2, 1, 4)])
    first_shuffle = get_executed_plan(result_df).rpartition("Exchange")[2]
    assert (
        ", 7), REPARTITION_BY_NUM" in first_shuffle and "Aggregate" not in first_shuffle
    )


def test_text_lines_are_numbered_without_being_shuffled(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("first\nsecond")

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lines_df = read_lines(spark, {"arrival": str(tmp_path)}, FileFormat.TEXT)
        assert "SortMergeJoin" not in get_executed_plan(lines_df)

    assert [row.line for row in lines_df.orderBy("seq").collect()] == [
        "first",
        "second",
    ]


def test_file_backlog_is_counted_without_parsing(spark, tmp_path, output, monkeypatch):
    folders = {tmp_path / "manifests": "x,1,a", tmp_path / "arrivals": "a"}
    for folder, payload in folders.items():
        folder.mkdir()
        (folder / "1.txt").write_text(f"{at(0):%Y-%m-%d%H:%M:%S},{payload}")
    parse_flags = spy(
        monkeypatch, job, "periods_of", lambda df, _: "split(" in get_executed_plan(df)
    )

    completed = tracking.track_completions(
        tracking.create_text_backlog(spark, *map(str, folders)), output
    )

    assert rows(completed.read(), "cube_id") == to_multiset("x") and parse_flags == [
        False
    ]


def get_leading_group_keys(result) -> set[str]:
    """Return the first grouping key of each ObjectHashAggregate, which can fall back to sorting."""
    return set(
        re.findall(r"ObjectHashAggregate\(keys=\[(\w+)", get_executed_plan(result))
    )


def test_sort_prefixes_are_distinct_and_ordered_by_timestamp(spark):
    cubes_df = spark.range(300).selectExpr(
        "timestamp_seconds(id % 3 - 1) AS ts", "string(id) AS id"
    )

    sorted_rows = sorted(rows(cubes_df.select(sort_prefix("id").alias("code"), "ts")))

    assert len(dict(sorted_rows)) == 300
    assert [ts for _, ts in sorted_rows] == sorted(ts for _, ts in sorted_rows)


def test_cube_updates_group_by_sort_prefix_and_tolerate_collisions(spark, monkeypatch):
    batch_columns = {"portion": lit(0), "expiring": lit(False)}
    log_df = make_log_df(spark, TWO_TIMESTAMP_RECORDS).withColumns(batch_columns)
    monkeypatch.setattr("rollcall.functions.records.ID_CODE_BITS", 1)

    updates_df = latch.compute_cube_updates(log_df)

    assert get_leading_group_keys(updates_df) == {"_cube_code"}
    assert rows(
        updates_df.select("cube_id", array_join("tiles.camera_id", ""))
    ) == to_multiset(zip("xyzwxy", ["a", "a", "", "ad", "e", "e"]))


def test_sorts_manifests_only_for_revised_cubes(spark, output, monkeypatch):
    revised_ids = spy(
        monkeypatch,
        completions,
        "follow_revisions",
        lambda *args: rows(args[2], "cube_id"),
    )

    completed = tracking.track_completions(
        StoredFeeds(make_log_df(spark, TWO_TIMESTAMP_RECORDS)), output
    )

    assert rows(completed.read(), "cube_id") == to_multiset("ywy")
    assert revised_ids == [to_multiset("yy")]


@pytest.mark.parametrize("busy_rows", [100, 10])
def test_reconciliation_tolerates_sort_prefix_collisions(spark, monkeypatch, busy_rows):
    monkeypatch.setattr(instants, "BUSY_ROWS", busy_rows)
    monkeypatch.setattr("rollcall.functions.records.ID_CODE_BITS", 1)
    feed_dfs = make_feed_dfs(spark, TWO_TIMESTAMP_RECORDS)

    result_df = join.reconcile_by_instant(*feed_dfs)

    assert get_leading_group_keys(result_df) == {"_cube_code"}
    assert rows(result_df) == rows(join.settle(*feed_dfs))


@pytest.fixture
def many_tiles(spark):
    """Build a log with ``LARGE_TILE_COUNT`` arrivals and one manifest missing camera ``b``."""
    start_ms = int(at(0).timestamp()) * 1000
    seq = col("id")
    arrivals_df = spark.range(LARGE_TILE_COUNT, numPartitions=1).select(
        seq.alias("seq"),
        timestamp_millis(start_ms + seq * 37).alias("received_at"),
        timestamp_millis(start_ms + floor(seq / 30) * 1000).alias("ts"),
        (seq % 30).cast("string").alias("camera_id"),
    )
    return merge_feeds(make_feed_dfs(spark, parse_scenario("x:1,b"))[0], arrivals_df)


@pytest.fixture
def staged_bytes(spark, output, monkeypatch):
    """Record the staged data size before each batch, using Spark's default INT96 timestamps."""

    def get_staged_size(*_) -> int:
        return sum(
            path.stat().st_size
            for path in Path(output).glob("work/inbox/*/rows/*/part-*")
        )

    with session_settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        yield spy(monkeypatch, inbox.Inbox, "_pass_through", get_staged_size)


def test_staged_rows_are_stored_compactly(many_tiles, output, staged_bytes):
    reports = tracking.report_expiries(
        StoredFeeds(many_tiles), output, Deadline(clock=ProgressClock.EVENT)
    )

    assert rows(reports.missing_camera.read(), "camera_id") == to_multiset("b")
    assert 0 < max(staged_bytes) < 7 * LARGE_TILE_COUNT


def test_processed_row_hashes_are_written_without_sorting(spark, output):
    log_df = make_log_df(
        spark, parse_scenario("x:a a") + parse_scenario("x:a b", second=86_400)
    )
    changes = LogChanges(log_df, {}, Folder(spark, output))

    bookmark = changes.remember(changes.new_rows(), open_days=7)

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    write_plan = executions.last().physicalPlanDescription()
    assert "/hashes" in write_plan and not re.search(r"\bSort\b", write_plan)
    assert [len(day.folders) for day in bookmark.values()] == [1, 1]


def test_rows_after_feed_end_are_staged_compactly_and_marked_late(
    many_tiles, output, staged_bytes
):
    feeds = StoredFeeds(many_tiles, ends={"arrival": at(0)})

    expiries = expiry_log.run_expiry_log(
        feeds, output, Deadline(clock=ProgressClock.EVENT)
    )

    assert expiries.reports.late_counts() == {
        "manifest": 0,
        "arrival": LARGE_TILE_COUNT,
    }
    assert 0 < max(staged_bytes) < 7 * LARGE_TILE_COUNT


@pytest.mark.parametrize(("busy_rows", "most_busy"), HOT_KEY_LIMITS)
def test_missing_camera_aggregation_reuses_reconciliation_partitioning(
    spark, monkeypatch, busy_rows, most_busy
):
    monkeypatch.setattr(instants, "BUSY_ROWS", busy_rows)
    monkeypatch.setattr(instants, "MAX_BUSY_INSTANTS", most_busy)
    # A cube and a camera may share an ID, and an ID may be empty.
    feed_dfs = make_feed_dfs(
        spark, TWO_TIMESTAMP_RECORDS + parse_scenario("a:a,b,,b b:a :a,", second=120)
    )

    result_df = join.reconcile_by_instant(*feed_dfs, then=join.with_blocking_cameras)

    reconciled_df = join.settle(*feed_dfs)
    blocking_df = join.blocking_cameras(reconciled_df)
    assert rows(result_df.filter("camera_id IS NULL"), *reconciled_df.columns) == rows(
        reconciled_df
    )
    assert rows(result_df.filter("cube_id IS NULL"), *blocking_df.columns) == rows(
        blocking_df
    )
    assert (shuffles(result_df) == 1) == (busy_rows == 100)


@pytest.mark.parametrize(("text", "tasks"), [("x:a,b a", 5), ("x:a,b,c", 9)])
def test_timestamp_without_arrivals_uses_more_partitions(
    spark, monkeypatch, text, tasks
):
    monkeypatch.setattr(skew, "TASK_ROWS", 1)

    result_df = join.reconcile_by_instant(*make_feed_dfs(spark, parse_scenario(text)))

    assert f", {tasks}), REPARTITION_BY_NUM" in get_executed_plan(result_df)


def test_reports_after_feed_end_need_no_extra_shuffle(spark, output, monkeypatch):
    log_df = make_log_df(
        spark, parse_scenario("x:a a") + parse_scenario("y:b,a,b x:a a", second=60)
    )
    feeds = StoredFeeds(log_df, ends={"arrival": at(60)})

    def count_report_shuffles(table, df, _) -> int:
        return shuffles(df) if "expires_at" in table.schema else 0

    append_shuffles = spy(monkeypatch, AppendTable, "append", count_report_shuffles)

    reports = expiry_log.run_expiry_log(
        feeds, output, Deadline(clock=ProgressClock.EVENT)
    ).reports

    expires_at = at(60 + WAIT_S)
    assert rows(reports.incomplete.folder.read().drop("batch")) == to_multiset(
        [
            (at(60), "x", ["a"], 1, 1, ["a"], expires_at),
            (at(60), "y", ["b", "a", "b"], 3, 3, ["a", "b"], expires_at),
        ]
    )
    assert rows(reports.missing_camera.folder.read().drop("batch")) == to_multiset(
        [(at(60), "a", ["x", "y"], expires_at), (at(60), "b", ["y"], expires_at)]
    )
    assert set(append_shuffles) == {0}


def test_reports_after_feed_end_are_stored_compactly(spark, many_tiles, output):
    arrivals_df = extract_feed(many_tiles, "arrival")
    cameras = array(*(concat("cube_id", lit(f".k{i}")) for i in range(4)))
    manifests_df = arrivals_df.withColumnRenamed("camera_id", "cube_id").withColumn(
        "cameras", cameras
    )
    feeds = StoredFeeds(merge_feeds(manifests_df, arrivals_df), ends={"arrival": at(0)})

    with session_settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        reports = expiry_log.run_expiry_log(
            feeds, output, Deadline(clock=ProgressClock.EVENT)
        ).reports

    tables = [reports.incomplete, reports.missing_camera, reports.late]
    files = (
        path
        for table in tables
        for path in Path(table.folder.path).glob("batch=*/part-*")
    )
    assert [table.read().count() for table in tables] == [
        LARGE_TILE_COUNT,
        4 * LARGE_TILE_COUNT,
        LARGE_TILE_COUNT,
    ]
    assert sum(path.stat().st_size for path in files) < 8 * LARGE_TILE_COUNT
