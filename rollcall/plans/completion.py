"""Report queries for manifest completion."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rollcall.analytics import completion
from rollcall.operators.join import settle, settle_and_time
from rollcall.plans.inputs import read_feeds
from rollcall.plans.shared_sql import RECONCILED_CTES, build_reconciled_ctes, utc_period

SWEEP_DEADLINE_SECONDS = (10, 60, 300, 1500, 3600, 86400)


def completion_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completion metrics by UTC hour and day for service-level reporting."""
    return completion.compute_completion_rollup(settle(*read_feeds(spark, data_dir)))


COMPLETION_RATE_ROLLUP_SQL = f"""
WITH {RECONCILED_CTES}
SELECT grain, period_start, count(*) FILTER (status = 'complete') AS complete_count,
    count(*) FILTER (status = 'incomplete') AS incomplete_count,
    count(*) FILTER (status = 'empty') AS empty_count,
    complete_count / nullif(complete_count + incomplete_count, 0) AS complete_share
FROM (
    SELECT 'hour' AS grain, {utc_period("ts", 3600)} AS period_start, status FROM verdicts
    UNION ALL
    SELECT 'day', {utc_period("ts", 86400)}, status FROM verdicts
)
GROUP BY grain, period_start"""


def instant_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per instant whether all cubes can be built and when the last tile arrived."""
    return completion.compute_instant_readiness(*read_feeds(spark, data_dir))


INSTANT_READINESS_SQL = f"""
WITH {RECONCILED_CTES}
SELECT ts, count(DISTINCT cube_id) AS cube_count,
    cube_count - count(DISTINCT cube_id) FILTER (NOT arrived) AS complete_count,
    count(DISTINCT camera_id) AS cameras_required,
    count(DISTINCT camera_id) FILTER (NOT arrived) AS cameras_missing,
    cameras_missing = 0 AS ready, if(ready, max(first_received_at), NULL) AS ready_at
FROM entries GROUP BY ts"""


def completion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manifest's completion latency and identify the feed it waited for."""
    return completion.compute_completion_latency(*read_feeds(spark, data_dir))


COMPLETION_LATENCY_SQL = f"""
WITH {RECONCILED_CTES}
SELECT ts, cube_id, greatest(listed_at, last_tile_at) AS completed_at,
    epoch_ms(completed_at) - epoch_ms(ts) AS latency_ms,
    if(listed_at > last_tile_at, 'manifest', 'arrival') AS waited_for
FROM verdicts
JOIN (SELECT ts, cube_id, cameras, min(received_at) AS listed_at FROM kept_manifests GROUP BY ALL)
    USING (ts, cube_id, cameras)
WHERE status = 'complete'"""


def cube_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cube's completion count, median wait and most frequently missing camera."""
    return completion.build_cube_scorecard(
        settle_and_time(*read_feeds(spark, data_dir))
    )


CUBE_SCORECARD_SQL = f"""
WITH {RECONCILED_CTES}, worst AS (
    SELECT cube_id, first(camera_id ORDER BY failures DESC, camera_id) AS worst_camera_id
    FROM (
        SELECT cube_id, camera_id, count(DISTINCT ts) AS failures
        FROM entries WHERE NOT arrived GROUP BY ALL
    )
    GROUP BY cube_id
)
SELECT cube_id, count(*) AS manifest_count, count(last_tile_at) AS complete_count,
    quantile_disc(epoch_ms(last_tile_at) - epoch_ms(ts), 0.5) AS median_wait_ms, worst_camera_id
FROM verdicts LEFT JOIN worst USING (cube_id) WHERE required > 0 GROUP BY ALL"""


def cube_complete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cube's consecutive runs of complete manifests, which form its usable clips."""
    return completion.find_complete_runs(settle(*read_feeds(spark, data_dir)))


CUBE_COMPLETE_RUNS_SQL = f"""
WITH {RECONCILED_CTES}, marked AS (
    SELECT ts, cube_id, status,
        lag(status) OVER by_time <> 'complete' OR epoch(ts) - epoch(lag(ts) OVER by_time) > 60
            AS after_break
    FROM verdicts WINDOW by_time AS (PARTITION BY cube_id ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY cube_id ORDER BY ts) AS run_no
    FROM marked
)
SELECT cube_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS instants
FROM numbered WHERE status = 'complete' GROUP BY cube_id, run_no"""


def deadline_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare completion counts for candidate deadlines from ten seconds to one day."""
    deadlines = [timedelta(seconds=seconds) for seconds in SWEEP_DEADLINE_SECONDS]
    return completion.compare_deadlines(*read_feeds(spark, data_dir), deadlines)


DEADLINE_SWEEP_SQL = " UNION ALL ".join(f"""(
WITH {build_reconciled_ctes(keep=f"received_at <= ts + INTERVAL {seconds} SECOND")}
SELECT {seconds}::BIGINT AS deadline_s, count(*) FILTER (status = 'complete') AS complete_count,
    count(*) FILTER (status = 'incomplete') AS incomplete_count,
    (SELECT count(*) FROM listed_tiles WHERE NOT arrived) AS missing_tiles
FROM verdicts)""" for seconds in SWEEP_DEADLINE_SECONDS)


def backlog_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending manifests at each minute, for sizing the join."""
    return completion.build_backlog_timeline(*read_feeds(spark, data_dir))


BACKLOG_TIMELINE_SQL = f"""
WITH {RECONCILED_CTES}, waits AS (
    SELECT ts, began, least(ts + INTERVAL 25 MINUTE, last_tile_at) AS ended
    FROM verdicts
    JOIN (SELECT ts, cube_id, min(received_at) AS began FROM kept_manifests GROUP BY ALL)
        USING (ts, cube_id)
    WHERE required > 0
)
SELECT at_minute, count(*) AS waiting_count, count(DISTINCT ts) AS instants
FROM (
    SELECT *, unnest(range({utc_period("began", 60)}, ended, INTERVAL 1 MINUTE)) AS at_minute
    FROM waits
)
WHERE at_minute >= began GROUP BY at_minute"""
