"""Queries that replay the stored feeds through the streaming join and return its output."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollcall.functions.records import has_join_keys
from rollcall.functions.times import to_utc_date
from rollcall.jobs import tracking
from rollcall.jobs.expiry_log import run_expiry_log
from rollcall.plans.inputs import (
    line_paths,
    new_output_dir,
    read_arrivals,
    read_feeds,
    read_log,
    table_path,
)
from rollcall.plans.shared_sql import (
    COMPLETION_CTES,
    LINES_RECONCILED_CTES,
    LINES_RECONCILED_WITHIN_DEADLINE_CTES,
    PARSED_CTES,
    RECONCILED_CTES,
    RECONCILED_WITHIN_DEADLINE_CTES,
    build_reconciled_ctes,
    utc_date,
)
from rollcall.schemas import (
    ARRIVAL,
    DEFAULT_MAX_OUT_OF_ORDERNESS,
    MANIFEST,
    MANIFEST_KEY,
)
from rollcall.sources.tables import AppendTable
from rollcall.streaming.deadline import ProgressClock, Deadline
from rollcall.streaming.intake import FeedSource, StoredLogSource

# Ten seconds into the weekly calibration, when the join's state is at its largest.
RESTART_AT = datetime(2024, 2, 28, 9, 30, 10, tzinfo=UTC)
ARRIVALS_END_AT = datetime(2024, 3, 9, tzinfo=UTC)

_COMPLETION_COLUMNS = (
    "manifest_seq",
    *MANIFEST_KEY,
    "cameras",
    "required",
    "trigger_camera_id",
)
_SELECT_COMPLETIONS = """
SELECT seq AS manifest_seq, ts, cube_id, cameras, len(cameras) AS required, trigger_camera_id
FROM completions"""
_SELECT_OUTCOMES = """
SELECT 'completed' AS outcome, ts, cube_id AS subject_id,
    row_number() OVER (PARTITION BY ts, cube_id ORDER BY version_no)::INTEGER AS emission_no,
    cameras AS related
FROM completions
UNION ALL
SELECT 'incomplete', ts, cube_id, 1, cameras FROM verdicts WHERE remaining > 0
UNION ALL
SELECT 'missing_camera', ts, camera_id, 1, cubes FROM listed_tiles WHERE NOT arrived"""


def job_stream_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completions from streaming the raw feeds with no deadline."""
    completions_table = tracking.track_completions(
        _read_raw_feeds(spark, data_dir), new_output_dir(spark)
    )
    return completions_table.read().select(*_COMPLETION_COLUMNS)


JOB_STREAM_COMPLETIONS_SQL = (
    f"WITH {LINES_RECONCILED_CTES}, {COMPLETION_CTES} {_SELECT_COMPLETIONS}"
)


def job_stream_expiry_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feeds' incomplete manifests and missing cameras as of the deadline."""
    reports = tracking.report_expiries(
        _read_raw_feeds(spark, data_dir), new_output_dir(spark)
    )
    return _union_reports(reports, "report").select(
        "report", "ts", "subject_id", "related", "remaining", "expires_at"
    )


JOB_STREAM_EXPIRY_REPORTS_SQL = f"""
WITH {LINES_RECONCILED_WITHIN_DEADLINE_CTES}
SELECT *, ts + INTERVAL 25 MINUTE AS expires_at
FROM (
    SELECT 'incomplete' AS report, ts, cube_id AS subject_id, cameras AS related, remaining
    FROM verdicts WHERE remaining > 0
    UNION ALL
    SELECT 'missing_camera', ts, camera_id, cubes, NULL FROM listed_tiles WHERE NOT arrived
)"""


def job_resume_from_checkpoint(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Stop the join at ``restart_at``, resume it, and return the completions tagged by run."""
    output_dir = new_output_dir(spark)
    source = _read_raw_feeds(spark, data_dir)
    tracking.track_outcomes(replace(source, stop_before=restart_at), output_dir)
    completions_table, _ = tracking.track_outcomes(source, output_dir)
    return completions_table.read().select(
        "manifest_seq", *MANIFEST_KEY, "required", "run_no"
    )


JOB_RESUME_FROM_CHECKPOINT_SQL = f"""
WITH {LINES_RECONCILED_WITHIN_DEADLINE_CTES}, {COMPLETION_CTES}
SELECT seq AS manifest_seq, ts, cube_id, len(cameras) AS required,
    if(greatest(received_at, last_tile_at) < TIMESTAMPTZ '{RESTART_AT}', 1, 2) AS run_no
FROM completions"""


def stream_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completions from streaming the typed feeds with no deadline."""
    source = StoredLogSource(read_log(spark, data_dir))
    return (
        tracking.track_completions(source, new_output_dir(spark))
        .read()
        .select(*_COMPLETION_COLUMNS)
    )


STREAM_COMPLETION_SQL = (
    f"WITH {RECONCILED_CTES}, {COMPLETION_CTES} {_SELECT_COMPLETIONS}"
)


def stream_completion_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three outcome types from streaming the typed feeds with a deadline."""
    source = StoredLogSource(read_log(spark, data_dir))
    return _union_outcomes(*tracking.track_outcomes(source, new_output_dir(spark)))


STREAM_COMPLETION_TTL_SQL = (
    f"WITH {RECONCILED_WITHIN_DEADLINE_CTES}, {COMPLETION_CTES} {_SELECT_OUTCOMES}"
)


def job_stream_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three outcome types for the watchlist cubes in the raw feeds.

    Records may be up to 60 seconds out of order.
    """
    watchlist_df = spark.read.parquet(table_path(data_dir, "cube_watchlist"))
    source = _read_raw_feeds(spark, data_dir)
    deadline = Deadline(disorder=DEFAULT_MAX_OUT_OF_ORDERNESS)
    outcomes = tracking.track_outcomes(
        source, new_output_dir(spark), deadline, cubes=watchlist_df
    )
    return _union_outcomes(*outcomes)


_WATCHLIST_RECONCILED_CTES = build_reconciled_ctes(
    "(FROM parsed_manifests SEMI JOIN cube_watchlist USING (cube_id))",
    "parsed_arrivals",
    keep="received_at <= ts + INTERVAL 26 MINUTE",
)
JOB_STREAM_WATCHLIST_SQL = f"WITH {PARSED_CTES}, {_WATCHLIST_RECONCILED_CTES}, {COMPLETION_CTES} {_SELECT_OUTCOMES}"


def stream_incomplete_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifests still incomplete when event time (``ts``) passes their deadline."""
    return _reports_by_event_time(spark, data_dir).incomplete.read()


def stream_missing_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tiles still missing when event time (``ts``) passes their deadline."""
    return _reports_by_event_time(spark, data_dir).missing_camera.read()


def job_stream_feed_end(
    spark: SparkSession, data_dir: str, arrivals_end_at: datetime = ARRIVALS_END_AT
) -> DataFrame:
    """Return the expiry date and counts for each ``ts`` when the arrival feed ends early.

    The counts cover incomplete manifests, missing tiles and unused rows.
    """
    log_df = read_log(spark, data_dir).filter(has_join_keys())
    source = StoredLogSource(log_df, ends={ARRIVAL: arrivals_end_at})
    expiries_df = run_expiry_log(
        source, new_output_dir(spark), Deadline(clock=ProgressClock.EVENT)
    ).by_instant()
    count_columns = ("incomplete_count", "missing_count", "unused_rows")
    return expiries_df.select(
        "ts", to_utc_date("expired_in").alias("expired_on"), *count_columns
    )


JOB_STREAM_FEED_END_SQL = f"""
WITH streamed AS (
    SELECT *, {utc_date("received_at")} AS day,
        day >= DATE '{ARRIVALS_END_AT.date()}' AS is_after_end
    FROM (FROM manifests UNION ALL BY NAME FROM arrivals)
    WHERE ts IS NOT NULL AND coalesce(cube_id, camera_id) IS NOT NULL
), clocks AS (
    SELECT day, is_after_end,
        max(max(ts) FILTER (cube_id IS NOT NULL)) OVER (ORDER BY day) AS manifest_clock,
        max(max(ts) FILTER (camera_id IS NOT NULL)) OVER (ORDER BY day) AS arrival_clock
    FROM streamed GROUP BY day, is_after_end
), advances AS (
    SELECT day,
        CASE WHEN is_after_end OR manifest_clock < arrival_clock THEN manifest_clock
            WHEN arrival_clock <= manifest_clock THEN arrival_clock
        END - INTERVAL 25 MINUTE AS expired_before
    FROM clocks
), judged AS (
    SELECT *, (is_after_end AND camera_id IS NOT NULL OR ts < expired_earlier) IS TRUE AS is_unused
    FROM streamed JOIN (
        SELECT day, lag(expired_before) OVER (ORDER BY day) AS expired_earlier FROM advances
    ) USING (day)
), {build_reconciled_ctes("judged", "judged", keep="NOT is_unused")}
SELECT ts, (SELECT min(day) FROM advances WHERE expired_before > instant.ts) AS expired_on,
    (SELECT count(*) FROM verdicts WHERE ts = instant.ts AND remaining > 0) AS incomplete_count,
    (SELECT count(*) FROM listed_tiles WHERE ts = instant.ts AND NOT arrived) AS missing_count,
    unused_rows
FROM (SELECT ts, count(*) FILTER (is_unused) AS unused_rows FROM judged GROUP BY ts) instant"""


def expire_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifests left in the join's saved state when it stops after the last row."""
    output_dir = new_output_dir(spark)
    source = StoredLogSource(read_log(spark, data_dir), final=False)
    tracking.report_expiries(source, output_dir, Deadline(clock=ProgressClock.EVENT))
    return tracking.read_open_manifests(spark, output_dir)


EXPIRE_STATE_SQL = f"""
WITH {RECONCILED_CTES}
SELECT ts, cube_id, required, remaining, missing, ts + INTERVAL 25 MINUTE AS expires_at
FROM verdicts
WHERE ((SELECT max(ts) FROM kept_manifests) > expires_at
    AND (SELECT max(ts) FROM kept_arrivals) > expires_at) IS NOT TRUE"""


def stream_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live status table after both feeds have been fully streamed."""
    source = StoredLogSource(read_log(spark, data_dir))
    return tracking.track_status(source, new_output_dir(spark)).read().drop("version")


STREAM_STATUS_UPSERT_SQL = f"""
WITH {RECONCILED_CTES} SELECT ts, cube_id, seq AS manifest_seq, required, remaining, status FROM verdicts"""


def stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open historical manifests that are completed by streaming ``arrival_backfill``."""
    backfill_df = read_arrivals(spark, data_dir, "arrival_backfill")
    historical_feeds = read_feeds(spark, data_dir)
    completions_table = tracking.recover_open_manifests(
        *historical_feeds, backfill_df, new_output_dir(spark)
    )
    return completions_table.read().select(
        *MANIFEST_KEY,
        col("cameras").alias("recovered"),
        "trigger_camera_id",
        col("last_tile_at").alias("completed_at"),
    )


STREAM_WARM_START_SQL = f"""
WITH {RECONCILED_CTES}, still_open AS (
    SELECT seq, ts AS received_at, ts, cube_id, missing AS cameras FROM verdicts
), {build_reconciled_ctes("still_open", "arrival_backfill", suffix="_after")}
SELECT ts, cube_id, cameras AS recovered, trigger_camera_id, last_tile_at AS completed_at
FROM verdicts_after WHERE status = 'complete'"""


def paced_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join's progress after each UTC day of the stored backlog."""
    progress_df = tracking.process_backlog(
        read_log(spark, data_dir), new_output_dir(spark)
    ).read()
    return progress_df.select(
        to_utc_date("period_start").alias("intake_day"), "*"
    ).drop("period_start")


PACED_INTAKE_SQL = f"""
WITH {RECONCILED_CTES}, {COMPLETION_CTES}, days AS (
    SELECT {utc_date("received_at")} AS intake_day, count(cube_id) AS manifest_rows,
        count(camera_id) AS arrival_rows
    FROM (FROM kept_manifests UNION ALL BY NAME FROM kept_arrivals) GROUP BY ALL
), lives AS (
    SELECT seq, {utc_date("received_at")} AS first_day, {utc_date("replaced_at")} AS replaced_day,
        max(coalesce({utc_date("first_received_at")}, 'infinity')) AS met_day
    FROM (SELECT seq, ts, received_at, replaced_at, unnest(cameras) AS camera_id FROM versions)
    LEFT JOIN tiles USING (ts, camera_id) GROUP BY ALL
)
SELECT days.*, count(*) FILTER (met_day <= intake_day) AS complete_count,
    count(*) FILTER (met_day > intake_day) AS waiting_count
FROM days LEFT JOIN lives
    ON first_day <= intake_day AND intake_day < coalesce(replaced_day, 'infinity')
GROUP BY ALL"""


def _read_raw_feeds(spark: SparkSession, data_dir: str) -> FeedSource:
    paths = line_paths(data_dir)
    return tracking.watch_raw_feeds(spark, paths[MANIFEST], paths[ARRIVAL])


def _reports_by_event_time(
    spark: SparkSession, data_dir: str
) -> tracking.ExpiryReports:
    source = StoredLogSource(read_log(spark, data_dir))
    return tracking.report_expiries(
        source, new_output_dir(spark), Deadline(clock=ProgressClock.EVENT)
    )


def _union_outcomes(
    completions_table: AppendTable, reports: tracking.ExpiryReports
) -> DataFrame:
    """Union the completions and both expiry reports, labeling each row with its ``outcome``."""
    label = lit("completed").alias("outcome")
    completions_df = _to_outcome_schema(
        completions_table.read(), label, "cube_id", "cameras"
    )
    expiries_df = _union_reports(reports, "outcome").withColumn("emission_no", lit(1))
    columns = ("outcome", "ts", "subject_id", "emission_no", "related")
    return completions_df.select(*columns).union(expiries_df.select(*columns))


def _union_reports(reports: tracking.ExpiryReports, label_col: str) -> DataFrame:
    """Union both expiry reports, recording each row's report type in ``label_col``."""
    incomplete_df = reports.incomplete.read()
    missing_df = reports.missing_camera.read()
    return _to_outcome_schema(
        incomplete_df, lit("incomplete").alias(label_col), "cube_id", "cameras"
    ).unionByName(
        _to_outcome_schema(
            missing_df, lit("missing_camera").alias(label_col), "camera_id", "cubes"
        ),
        allowMissingColumns=True,
    )


def _to_outcome_schema(
    df: DataFrame, label: Column, subject_col: str, related_col: str
) -> DataFrame:
    return df.select(label, "*").withColumnsRenamed(
        {subject_col: "subject_id", related_col: "related"}
    )
