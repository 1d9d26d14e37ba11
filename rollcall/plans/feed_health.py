"""Report queries for feed data quality and delivery health."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.analytics import feed_health, sketches
from rollcall.jobs.export import export_daily_sketches
from rollcall.operators.parsing import parse_lines
from rollcall.plans.inputs import line_paths, new_output_dir, read_arrivals, read_log
from rollcall.plans.shared_sql import LOG_CTE, PARSED_CTES, RECONCILED_CTES, utc_period
from rollcall.sources.feed_files import read_lines


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, late and duplicate lines per raw feed and hour."""
    return feed_health.build_quality_report(
        parse_lines(read_lines(spark, line_paths(data_dir)))
    )


FEED_QUALITY_REPORT_SQL = f"""
WITH {PARSED_CTES}
SELECT feed, {utc_period("received_at", 3600)} AS hour_start, count(*) AS line_count,
    count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND received_at > ts + INTERVAL 25 MINUTE) AS late,
    count(*) FILTER (reason IS NULL AND copy_no > 1) AS repeated,
    rejected / line_count AS rejected_share
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY feed, reason, ts, fields[2] ORDER BY received_at, seq)
            AS copy_no
    FROM parsed
)
GROUP BY feed, hour_start"""


def late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows received after event time in both feeds had passed their deadline."""
    return feed_health.find_late_rows(read_log(spark, data_dir))


LATE_DATA_SQL = f"""
WITH {LOG_CTE}, frontiers AS (
    SELECT *, max(ts) FILTER (feed = 'manifest') OVER earlier_rows AS manifest_ts,
        max(ts) FILTER (feed = 'arrival') OVER earlier_rows AS arrival_ts
    FROM (SELECT DISTINCT * FROM log WHERE ts IS NOT NULL AND subject_id IS NOT NULL)
    WINDOW earlier_rows AS (
        ORDER BY received_at, feed DESC, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT feed, seq, ts, subject_id, least(manifest_ts, arrival_ts) AS progress_ts
FROM frontiers
WHERE manifest_ts > ts + INTERVAL 25 MINUTE AND arrival_ts > ts + INTERVAL 25 MINUTE"""


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retried and replayed deliveries per camera."""
    return feed_health.find_duplicate_deliveries(read_arrivals(spark, data_dir))


DUPLICATE_DELIVERIES_SQL = f"""
WITH {RECONCILED_CTES}
SELECT camera_id, count(DISTINCT ts) AS tiles, count(DISTINCT seq) - count(DISTINCT ts) AS retries,
    count(*) - count(DISTINCT seq) AS replays, max(copies) AS max_copies
FROM (SELECT *, count(*) OVER (PARTITION BY ts, camera_id) AS copies FROM kept_arrivals)
GROUP BY camera_id HAVING count(*) > count(DISTINCT ts)"""


def feed_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of out-of-order lag per feed, for choosing the allowed lateness."""
    return feed_health.compute_lag_histogram(read_log(spark, data_dir))


FEED_DISORDER_PROFILE_SQL = f"""
WITH {LOG_CTE}, lags AS (
    SELECT feed,
        (epoch(max(ts) OVER (PARTITION BY feed ORDER BY received_at, seq)) - epoch(ts))::BIGINT
            AS lag_s
    FROM (SELECT DISTINCT * FROM log WHERE ts IS NOT NULL)
)
SELECT feed,
    CASE WHEN lag_s = 0 THEN 'in_order' WHEN lag_s <= 10 THEN 'to_10s'
        WHEN lag_s <= 60 THEN 'to_60s' WHEN lag_s <= 1500 THEN 'to_25min' ELSE 'beyond'
    END AS bucket,
    count(*) AS row_count, max(lag_s) AS max_lag_s,
    count(*) / sum(count(*)) OVER (PARTITION BY feed) AS feed_share
FROM lags GROUP BY feed, bucket"""


def feed_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals where one feed was idle for over a minute while the other was active."""
    return feed_health.find_feed_stalls(read_log(spark, data_dir))


FEED_STALLS_SQL = f"""
WITH {LOG_CTE}, silences AS (
    SELECT feed, received_at AS silent_from,
        lead(received_at) OVER (PARTITION BY feed ORDER BY received_at) AS silent_to
    FROM log QUALIFY silent_to > silent_from + INTERVAL 60 SECOND
)
SELECT silences.*, count(DISTINCT seq) AS other_rows
FROM silences JOIN log ON silent_from < received_at AND received_at < silent_to
GROUP BY ALL"""


def hot_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty instants by row count."""
    return feed_health.find_hot_instants(read_log(spark, data_dir))


HOT_INSTANTS_SQL = f"""
WITH {RECONCILED_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, ts)::INTEGER AS rank_no, ts,
    count(cube_id) AS manifest_rows, count(camera_id) AS arrival_rows,
    count(DISTINCT camera_id) AS camera_count, count(*) / sum(count(*)) OVER () AS row_share
FROM (FROM kept_manifests UNION ALL BY NAME FROM kept_arrivals)
GROUP BY ts QUALIFY rank_no <= 20"""


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct instants, cameras and tiles per day and overall from stored sketches."""
    daily_sketches = export_daily_sketches(
        read_arrivals(spark, data_dir), new_output_dir(spark)
    )
    return sketches.estimate_cardinality(daily_sketches)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery delay percentiles per feed and day."""
    return sketches.compute_delay_quantiles(read_log(spark, data_dir))
