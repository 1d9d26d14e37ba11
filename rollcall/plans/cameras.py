"""Camera report queries: reliability, failures and missing-tile analysis."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.analytics import cameras, co_failures, gaps, similarity, topology
from rollcall.operators.join import settle, tile_status
from rollcall.plans.inputs import read_feeds, read_manifests
from rollcall.plans.shared_sql import RECONCILED_CTES, utc_date


def camera_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reliability metrics for each camera from its required and delivered tiles."""
    return cameras.compute_camera_reliability(tile_status(*read_feeds(spark, data_dir)))


CAMERA_RELIABILITY_SQL = f"""
WITH {RECONCILED_CTES}
SELECT camera_id, count(cubes) AS required_count,
    count(cubes) FILTER (first_received_at <= ts + INTERVAL 25 MINUTE) AS on_time,
    count(cubes) FILTER (first_received_at > ts + INTERVAL 25 MINUTE) AS late,
    count(cubes) FILTER (first_received_at IS NULL) AS missing,
    count(*) - required_count AS unclaimed, on_time / nullif(required_count, 0) AS on_time_share
FROM listed_tiles FULL JOIN tiles USING (ts, camera_id) GROUP BY camera_id"""


def sole_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten cameras by manifests in which they were the only missing camera."""
    return cameras.rank_sole_blocking_cameras(settle(*read_feeds(spark, data_dir)))


SOLE_BLOCKERS_SQL = f"""
WITH {RECONCILED_CTES}, blockers AS (
    SELECT {utc_date("ts")} AS ts_day, missing[1] AS camera_id, count(*) AS blocked_manifests,
        count(DISTINCT cube_id) AS blocked_cubes
    FROM verdicts WHERE len(missing) = 1 GROUP BY ALL
)
SELECT ts_day,
    row_number() OVER (PARTITION BY ts_day ORDER BY blocked_manifests DESC, camera_id)::INTEGER
        AS rank_no,
    camera_id, blocked_manifests, blocked_cubes
FROM blockers QUALIFY rank_no <= 10"""


def straggler_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cameras that arrive last for a manifest and the latency they add."""
    return cameras.compute_straggler_stats(*read_feeds(spark, data_dir))


STRAGGLER_CAMERAS_SQL = f"""
WITH {RECONCILED_CTES}, triggers AS (
    SELECT camera_id,
        epoch_ms(first_received_at) - epoch_ms(lag(first_received_at) OVER by_arrival) AS added_ms
    FROM (
        SELECT DISTINCT ts, cube_id, camera_id, first_received_at
        FROM entries JOIN verdicts USING (ts, cube_id) WHERE status = 'complete'
    )
    WINDOW by_arrival AS (PARTITION BY ts, cube_id ORDER BY first_received_at, camera_id)
    QUALIFY lead(camera_id) OVER by_arrival IS NULL AND added_ms IS NOT NULL
)
SELECT camera_id, count(*) AS trigger_count, sum(added_ms)::BIGINT AS total_added_ms,
    max(added_ms) AS max_added_ms
FROM triggers GROUP BY camera_id"""


def camera_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each camera's missing tiles into outages with start, end and recovery times."""
    return cameras.find_camera_outages(tile_status(*read_feeds(spark, data_dir)))


CAMERA_OUTAGES_SQL = f"""
WITH {RECONCILED_CTES}
SELECT missed.camera_id, min(missed.ts) AS first_ts, max(missed.ts) AS last_ts,
    count(*) AS missed_instants, sum(len(missed.cubes))::BIGINT AS blocked_manifests,
    met.ts AS recovered_ts
FROM (FROM listed_tiles WHERE NOT arrived) missed
ASOF LEFT JOIN (FROM listed_tiles WHERE arrived) met
    ON missed.camera_id = met.camera_id AND missed.ts < met.ts
GROUP BY missed.camera_id, met.ts"""


def camera_co_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find camera pairs that are repeatedly missing together, which suggests a shared fault."""
    return co_failures.find_co_failing_pairs(settle(*read_feeds(spark, data_dir)))


CAMERA_CO_FAILURES_SQL = f"""
WITH {RECONCILED_CTES}, unmet AS (
    SELECT ts, cube_id, camera_id, count(DISTINCT ts) OVER (PARTITION BY camera_id) AS missed
    FROM entries WHERE NOT arrived
)
SELECT a.camera_id AS camera_a, b.camera_id AS camera_b, count(DISTINCT ts) AS together,
    a.missed AS missed_a, b.missed AS missed_b,
    together / (missed_a + missed_b - together) AS overlap_share
FROM unmet a JOIN unmet b USING (ts, cube_id) WHERE a.camera_id < b.camera_id
GROUP BY camera_a, camera_b, missed_a, missed_b HAVING together >= 2"""


def camera_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten cameras whose successive repair would have completed the most manifests."""
    return cameras.build_repair_plan(settle(*read_feeds(spark, data_dir)))


def outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group missing tiles into incidents across cameras and time."""
    return topology.group_outage_incidents(settle(*read_feeds(spark, data_dir)))


def independent_cube_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each instant's cubes into connected components linked by shared cameras."""
    return topology.find_independent_cube_groups(read_manifests(spark, data_dir))


def similar_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cube pairs whose camera sets have high Jaccard similarity and tend to fail together."""
    return similarity.find_similar_cubes(read_manifests(spark, data_dir))


SIMILAR_CUBES_SQL = f"""
WITH {RECONCILED_CTES}, needs AS (
    SELECT *, count(*) OVER (PARTITION BY cube_id) AS size
    FROM (SELECT DISTINCT cube_id, camera_id FROM entries)
)
SELECT a.cube_id AS cube_a, b.cube_id AS cube_b, count(*) AS shared_cameras,
    shared_cameras / (a.size + b.size - shared_cameras) AS similarity
FROM needs a JOIN needs b USING (camera_id) WHERE a.cube_id < b.cube_id
GROUP BY cube_a, cube_b, a.size, b.size HAVING similarity >= 0.75"""


def nearest_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the same camera's nearest delivered tiles as substitutes for each missing tile."""
    return gaps.find_nearest_tiles(tile_status(*read_feeds(spark, data_dir)))


NEAREST_TILES_SQL = f"""
WITH {RECONCILED_CTES}
SELECT missed.ts, missed.camera_id, earlier.ts AS previous_ts, later.ts AS next_ts,
    if(epoch(next_ts) - epoch(missed.ts) < epoch(missed.ts) - epoch(previous_ts),
        next_ts, coalesce(previous_ts, next_ts)) AS nearest_ts
FROM (FROM listed_tiles WHERE NOT arrived) missed
ASOF LEFT JOIN tiles earlier ON missed.camera_id = earlier.camera_id AND missed.ts > earlier.ts
ASOF LEFT JOIN tiles later ON missed.camera_id = later.camera_id AND missed.ts < later.ts"""


def camera_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nonzero clock offsets of up to five seconds per camera and day."""
    return gaps.estimate_clock_offsets(*read_feeds(spark, data_dir))


CAMERA_CLOCK_OFFSETS_SQL = f"""
WITH {RECONCILED_CTES}, scores AS (
    SELECT trial.camera_id, {utc_date("trial.ts")} AS ts_day, offset_s::INTEGER AS offset_s,
        count(*) AS required_count, count(tiles.ts) AS score
    FROM (SELECT ts, camera_id, unnest(range(-5, 6)) AS offset_s FROM listed_tiles) trial
    LEFT JOIN tiles
        ON tiles.camera_id = trial.camera_id AND epoch(tiles.ts) = epoch(trial.ts) + offset_s
    GROUP BY ALL
)
SELECT camera_id, ts_day, offset_s, required_count,
    max(score) FILTER (offset_s = 0) OVER (PARTITION BY camera_id, ts_day) AS matched_now,
    score AS matched_shifted
FROM scores
QUALIFY offset_s <> 0 AND 1 = row_number()
    OVER (PARTITION BY camera_id, ts_day ORDER BY score DESC, abs(offset_s), offset_s)"""


def misspelled_camera_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match missing tiles to unclaimed tiles whose camera ID differs only in case or padding."""
    return gaps.find_misspelled_ids(tile_status(*read_feeds(spark, data_dir)))


MISSPELLED_CAMERA_IDS_SQL = f"""
WITH {RECONCILED_CTES}, strays AS (
    SELECT ts, camera_id, cubes, lower(trim(camera_id, ' ' || chr(9) || chr(160))) AS folded
    FROM listed_tiles FULL JOIN tiles USING (ts, camera_id) WHERE arrived IS NOT TRUE
)
SELECT ts, listed.camera_id AS listed_id, unclaimed.camera_id AS arrived_id,
    len(listed.cubes) AS blocked_cubes
FROM strays listed JOIN strays unclaimed USING (ts, folded)
WHERE listed.cubes IS NOT NULL AND unclaimed.cubes IS NULL AND folded <> ''"""


def salvageable_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete manifests that would complete with corrected camera IDs and clock offsets."""
    return gaps.find_salvageable_manifests(*read_feeds(spark, data_dir))


SALVAGEABLE_MANIFESTS_SQL = f"""
WITH {RECONCILED_CTES}, remedies AS (
    SELECT DISTINCT ts, cube_id, entries.camera_id, clock,
        EXISTS (
            FROM ({MISSPELLED_CAMERA_IDS_SQL}) typo
            WHERE typo.ts = entries.ts AND listed_id = entries.camera_id
        ) AS by_spelling,
        EXISTS (
            FROM tiles WHERE tiles.camera_id = entries.camera_id
                AND epoch(tiles.ts) - clock.offset_s = epoch(entries.ts)
        ) AS by_clock
    FROM entries LEFT JOIN ({CAMERA_CLOCK_OFFSETS_SQL}) clock
        ON clock.camera_id = entries.camera_id AND ts_day = {utc_date("entries.ts")}
    WHERE NOT arrived
), salvaged AS (
    SELECT ts, cube_id,
        coalesce(list(camera_id ORDER BY camera_id) FILTER (by_spelling), []) AS respelled,
        coalesce(list(clock ORDER BY camera_id) FILTER (NOT by_spelling), []) AS shifts
    FROM remedies GROUP BY ALL HAVING bool_and(by_spelling OR by_clock)
)
SELECT ts, cube_id, respelled,
    [shift.camera_id FOR shift IN shifts] AS retimed,
    [shift.offset_s FOR shift IN shifts] AS offset_s,
    [shift.required_count FOR shift IN shifts] AS required_count,
    [shift.matched_now FOR shift IN shifts] AS matched_now,
    [shift.matched_shifted FOR shift IN shifts] AS matched_shifted
FROM salvaged"""


def lost_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instants where all of a cube's tiles arrived but its manifest is missing."""
    return gaps.find_lost_manifests(*read_feeds(spark, data_dir))


LOST_MANIFESTS_SQL = f"""
WITH {RECONCILED_CTES}, pairs AS (
    SELECT cube_id, cameras, ts AS previous_ts,
        lead(ts) OVER (PARTITION BY cube_id ORDER BY ts) AS next_ts
    FROM in_force QUALIFY epoch(next_ts) - epoch(ts) <= 60
), between_pairs AS (
    SELECT *, unnest(range(previous_ts + INTERVAL 1 SECOND, next_ts, INTERVAL 1 SECOND)) AS ts
    FROM pairs
)
SELECT ts, cube_id, previous_ts, next_ts, cameras
FROM (SELECT *, unnest(cameras) AS camera_id FROM between_pairs) JOIN tiles USING (ts, camera_id)
GROUP BY ALL HAVING count(*) = len(cameras)"""
