"""Shared DuckDB CTEs and expressions for the reference SQL that accompanies each query."""

# Selects the typed feed rows that were received by their deadline.
WITHIN_DEADLINE_PREDICATE = "received_at <= ts + INTERVAL 25 MINUTE"

LOG_CTE = """
log AS (
    SELECT 'manifest' AS feed, seq, received_at, ts, cube_id AS subject_id FROM manifests
    UNION ALL
    SELECT 'arrival', seq, received_at, ts, camera_id FROM arrivals
)"""

PARSED_CTES = r"""
split_lines AS (
    SELECT *, string_split(rtrim(line, ','), ',') AS fields
    FROM (
        SELECT 'manifest' AS feed, seq, received_at, line FROM manifest_lines
        UNION ALL
        SELECT 'arrival', seq, received_at, line FROM arrival_lines
    )
), read_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(fields[1][:10] || ' ' || fields[1][11:] || '+00', '%Y-%m-%d %X%z')
        END AS ts,
        CASE WHEN regexp_full_match(fields[3], '[+-]?\d+') THEN try_cast(fields[3] AS INTEGER)
        END AS n
    FROM split_lines
), parsed AS (
    SELECT *,
        CASE
            WHEN len(fields) < if(feed = 'manifest', 4, 2) THEN 'too_few_fields'
            WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN feed = 'arrival' THEN NULL
            WHEN n IS NULL THEN 'bad_count'
            WHEN n < 0 OR n > len(fields) - 3 THEN 'count_out_of_range'
        END AS reason
    FROM read_lines
), parsed_manifests AS (
    SELECT seq, received_at, ts, fields[2] AS cube_id, fields[4:3 + n::BIGINT] AS cameras
    FROM parsed WHERE feed = 'manifest' AND reason IS NULL
), parsed_arrivals AS (
    SELECT seq, received_at, ts, fields[2] AS camera_id
    FROM parsed WHERE feed = 'arrival' AND reason IS NULL
)"""


def build_reconciled_ctes(
    manifests_table: str = "manifests",
    arrivals_table: str = "arrivals",
    keep: str = "true",
    suffix: str = "",
) -> str:
    """Build the completion join CTEs, ending in ``verdicts``, for rows that match ``keep``."""
    return f"""
kept_manifests{suffix} AS (
    SELECT seq, received_at, ts, cube_id,
        list_filter(coalesce(cameras, []), lambda camera: camera IS NOT NULL) AS cameras
    FROM {manifests_table} WHERE ts IS NOT NULL AND cube_id IS NOT NULL AND {keep}
), kept_arrivals{suffix} AS (
    SELECT * FROM {arrivals_table} WHERE ts IS NOT NULL AND camera_id IS NOT NULL AND {keep}
), in_force{suffix} AS (
    SELECT * FROM kept_manifests{suffix}
    QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY received_at DESC, seq DESC) = 1
), tiles{suffix} AS (
    SELECT ts, camera_id, min(received_at) AS first_received_at,
        first(seq ORDER BY received_at, seq) AS first_seq, count(DISTINCT seq) AS deliveries
    FROM kept_arrivals{suffix} GROUP BY ALL
), entries{suffix} AS (
    SELECT *, first_received_at IS NOT NULL AS arrived
    FROM (
        SELECT ts, cube_id, (generate_subscripts(cameras, 1) - 1)::INTEGER AS pos,
            unnest(cameras) AS camera_id
        FROM in_force{suffix}
    ) LEFT JOIN tiles{suffix} USING (ts, camera_id)
), listed_tiles{suffix} AS (
    SELECT ts, camera_id, arrived, list_sort(list(DISTINCT cube_id)) AS cubes
    FROM entries{suffix} GROUP BY ALL
), verdicts{suffix} AS (
    SELECT ts, cube_id, seq, cameras, len(cameras) AS required, coalesce(unmet, 0) AS remaining,
        coalesce(unmet_cameras, []) AS missing,
        CASE WHEN unmet IS NULL THEN 'empty' WHEN unmet = 0 THEN 'complete' ELSE 'incomplete'
        END AS status,
        if(unmet = 0, last_camera, NULL) AS trigger_camera_id,
        if(unmet = 0, last_receipt, NULL) AS last_tile_at
    FROM in_force{suffix} LEFT JOIN (
        SELECT ts, cube_id, count(*) FILTER (NOT arrived) AS unmet,
            list_sort(list(DISTINCT camera_id) FILTER (NOT arrived)) AS unmet_cameras,
            last(camera_id ORDER BY first_received_at, camera_id) AS last_camera,
            max(first_received_at) AS last_receipt
        FROM entries{suffix} GROUP BY ALL
    ) USING (ts, cube_id)
)"""


# Derives the versions of each manifest, and those that completed before being superseded.
# Must follow the CTEs from `build_reconciled_ctes`.
COMPLETION_CTES = """
version_starts AS (
    SELECT * FROM kept_manifests
    QUALIFY cameras IS DISTINCT FROM
        lag(cameras) OVER (PARTITION BY ts, cube_id ORDER BY received_at, seq)
), versions AS (
    SELECT *, row_number() OVER by_delivery AS version_no,
        lead(received_at) OVER by_delivery AS replaced_at,
        coalesce(lag(cameras) OVER by_delivery, []) AS previous_cameras
    FROM version_starts WINDOW by_delivery AS (PARTITION BY ts, cube_id ORDER BY received_at, seq)
), completions AS (
    SELECT * FROM versions JOIN (
        SELECT seq, max(first_received_at) AS last_tile_at,
            last(camera_id ORDER BY first_received_at, camera_id) AS trigger_camera_id
        FROM (SELECT seq, ts, unnest(cameras) AS camera_id FROM versions)
        LEFT JOIN tiles USING (ts, camera_id)
        GROUP BY seq HAVING count(first_received_at) = count(*)
    ) USING (seq)
    WHERE replaced_at IS NULL OR last_tile_at < replaced_at
)"""

RECONCILED_CTES = build_reconciled_ctes()
RECONCILED_WITHIN_DEADLINE_CTES = build_reconciled_ctes(keep=WITHIN_DEADLINE_PREDICATE)
LINES_RECONCILED_CTES = (
    f"{PARSED_CTES}, {build_reconciled_ctes('parsed_manifests', 'parsed_arrivals')}"
)
LINES_RECONCILED_WITHIN_DEADLINE_CTES = f"{PARSED_CTES}, {build_reconciled_ctes('parsed_manifests', 'parsed_arrivals', WITHIN_DEADLINE_PREDICATE)}"


def utc_period(ts_expr: str, period_seconds: int) -> str:
    """Return SQL that floors ``ts_expr`` to the start of its ``period_seconds`` interval."""
    return (
        f"to_timestamp(floor(epoch({ts_expr}) / {period_seconds}) * {period_seconds})"
    )


def utc_date(ts_expr: str) -> str:
    """Return SQL for the UTC date of ``ts_expr``."""
    return f"make_timestamp(epoch_us({ts_expr}))::DATE"
