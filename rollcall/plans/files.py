"""Queries that ingest feeds from raw lines or export feeds and results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from rollcall.functions.records import is_from_feed, subject_id
from rollcall.jobs import export, ingest
from rollcall.jobs.reconcile import reconcile
from rollcall.operators.feeds import extract_feed, merge_feeds
from rollcall.operators.history import find_status_changes
from rollcall.plans.inputs import line_paths, new_output_dir, read_feeds
from rollcall.plans.shared_sql import (
    LINES_RECONCILED_CTES,
    LOG_CTE,
    PARSED_CTES,
    RECONCILED_CTES,
)
from rollcall.schemas import ARRIVAL, FEEDS, MANIFEST, MANIFEST_KEY
from rollcall.sources.ordered_files import read_with_row_numbers
from rollcall.streaming.intake import WatchedFileSource


def load_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid manifest lines into a typed table and return it."""
    paths = {MANIFEST: line_paths(data_dir)[MANIFEST]}
    return ingest.load_feeds(spark, paths, new_output_dir(spark)).as_loaded(MANIFEST)


LOAD_MANIFESTS_SQL = f"WITH {PARSED_CTES} SELECT * FROM parsed_manifests"


def load_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid arrival lines into a typed table and return it."""
    paths = {ARRIVAL: line_paths(data_dir)[ARRIVAL]}
    return ingest.load_feeds(spark, paths, new_output_dir(spark)).as_loaded(ARRIVAL)


LOAD_ARRIVALS_SQL = f"WITH {PARSED_CTES} SELECT * FROM parsed_arrivals"


def invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines from both feeds, with the reason each failed to parse."""
    return ingest.validate_feeds(spark, line_paths(data_dir), new_output_dir(spark))


INVALID_RECORDS_SQL = f"""
WITH {PARSED_CTES} SELECT feed, seq, line, reason FROM parsed WHERE reason IS NOT NULL"""


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion on both raw feeds and return the typed rows."""
    tables = ingest.ingest_feeds(
        WatchedFileSource(spark, line_paths(data_dir)), new_output_dir(spark)
    )
    return merge_feeds(tables["manifests"].read(), tables["arrivals"].read())


STREAM_INGEST_FEEDS_SQL = f"""
WITH {PARSED_CTES}
SELECT 'manifest' AS feed, * FROM parsed_manifests
UNION ALL BY NAME
SELECT 'arrival' AS feed, * FROM parsed_arrivals"""


def job_batch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw feeds and return the published verdict for each manifest."""
    paths = line_paths(data_dir)
    output = reconcile(spark, paths[MANIFEST], paths[ARRIVAL], new_output_dir(spark))
    verdicts = (output / "verdicts").read()
    return verdicts.select(
        *MANIFEST_KEY, "status", "required", "remaining", "missing", "trigger_camera_id"
    )


JOB_BATCH_RECONCILE_SQL = f"""
WITH {LINES_RECONCILED_CTES}
SELECT ts, cube_id, status, required, remaining, missing, trigger_camera_id FROM verdicts"""


def job_readmit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess repairable quarantined lines and return the resulting status changes."""
    loaded_feeds = ingest.load_feeds(spark, line_paths(data_dir), new_output_dir(spark))
    loaded_feeds.readmit()
    reprocessed_feeds = (
        extract_feed(loaded_feeds.readmitted.read(), feed) for feed in FEEDS
    )
    return find_status_changes(*map(loaded_feeds.as_loaded, FEEDS), *reprocessed_feeds)


JOB_READMIT_QUARANTINE_SQL = rf"""
WITH {LINES_RECONCILED_CTES}, separated AS (
    SELECT *, string_split(if(',' IN line, line, replace(line, ';', ',')), ',') AS parts,
        regexp_replace(trim(parts[1], ' '), 'Z$', '') AS stamp
    FROM parsed
), repaired AS (
    SELECT feed, seq, received_at,
        array_to_string([regexp_replace(stamp, '^(.{{10}})[ T]', '\1')] || parts[2:], ',') AS line
    FROM separated
), afterwards AS (
    WITH manifest_lines AS (FROM repaired WHERE feed = 'manifest'),
        arrival_lines AS (FROM repaired WHERE feed = 'arrival'), {LINES_RECONCILED_CTES}
    FROM verdicts
)
SELECT ts, cube_id, coalesce(verdicts.status, 'absent') AS old_status,
    afterwards.status AS new_status
FROM afterwards LEFT JOIN verdicts USING (ts, cube_id)
WHERE old_status <> new_status"""


def order_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feeds in event-time order and return each record's row number in its feed."""
    output = export.export_in_event_order(
        *read_feeds(spark, data_dir), new_output_dir(spark)
    )
    log = merge_feeds(
        read_with_row_numbers(output / "manifests"),
        read_with_row_numbers(output / "arrivals"),
    )
    return log.select("feed", "row_no", "seq", "ts", subject_id().alias("subject_id"))


ORDER_BY_EVENT_TIME_SQL = f"""
WITH {LOG_CTE}
SELECT feed,
    row_number() OVER (PARTITION BY feed ORDER BY ts NULLS FIRST, received_at, seq) AS row_no,
    seq, ts, subject_id
FROM log"""


def export_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each typed record to a feed line, or null if the format cannot represent it."""
    return export.export_lines(*read_feeds(spark, data_dir), new_output_dir(spark))


EXPORT_FEED_LINES_SQL = rf"""
WITH {RECONCILED_CTES}, records AS (
    SELECT 'manifest' AS feed, seq, ts,
        [cube_id, len(cameras)::VARCHAR] || if(len(cameras) = 0, ['-'], cameras) AS fields
    FROM kept_manifests
    UNION
    SELECT 'arrival', seq, ts, [camera_id] FROM kept_arrivals
)
SELECT feed, seq,
    CASE WHEN fields[-1] <> '' AND NOT regexp_matches(array_to_string(fields, ''), '[,\r\n]')
        THEN strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d%X,') || array_to_string(fields, ',')
    END AS line
FROM records"""


def render_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export completions, incomplete manifests and missing cameras as human-readable lines."""
    return export.export_results(*read_feeds(spark, data_dir), new_output_dir(spark))


RENDER_RECORDS_SQL = f"""
WITH {RECONCILED_CTES}, instants AS (
    SELECT DISTINCT ts,
        '{{ts=' || strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%dT%X.%gZ') AS opening
    FROM verdicts
), texts AS (
    SELECT *, opening || ', cube=''' || cube_id || ''', cameraLst=['
        || array_to_string(cameras, ', ') || ']}}' AS text
    FROM verdicts JOIN instants USING (ts)
)
SELECT 'incomplete' AS kind, ts, cube_id AS subject_id, text AS line FROM texts WHERE remaining > 0
UNION ALL
SELECT 'completed', ts, cube_id,
    '(' || text || ',' || opening || ', cam=''' || trigger_camera_id || '''}})'
FROM texts WHERE status = 'complete'
UNION ALL
SELECT 'missing_camera', ts, camera_id,
    opening || ', cam=''' || camera_id || ''', cubeLst=[' || array_to_string(cubes, ', ')
        || '], tileExists=false}}'
FROM listed_tiles JOIN instants USING (ts) WHERE NOT arrived"""


def sample_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a deterministic 10% sample of instants and return their row counts per feed."""
    output = export.export_sample(
        *read_feeds(spark, data_dir), new_output_dir(spark), fraction=0.1
    )
    sample = merge_feeds((output / "manifests").read(), (output / "arrivals").read())
    return sample.groupBy("ts").agg(
        count_if(is_from_feed(MANIFEST)).alias("manifest_rows"),
        count_if(is_from_feed(ARRIVAL)).alias("arrival_rows"),
    )
