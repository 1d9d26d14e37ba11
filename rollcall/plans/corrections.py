"""Queries that write a table and then merge updates and backfills into it."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs.corrections import ManifestTable, OutcomeTable, TileTable
from rollcall.jobs.missing_tiles import MissingTileCases
from rollcall.plans.inputs import (
    new_output_dir,
    read_arrivals,
    read_feeds,
    read_manifests,
)
from rollcall.plans.shared_sql import (
    WITHIN_DEADLINE_PREDICATE,
    RECONCILED_CTES,
    build_reconciled_ctes,
)

_ALL_ARRIVALS_SQL = "(FROM arrivals UNION ALL BY NAME FROM arrival_backfill)"
_ALL_MANIFESTS_SQL = """(
    FROM manifests
    UNION ALL BY NAME
    FROM manifest_updates ANTI JOIN manifests USING (ts, cube_id, received_at, seq)
)"""
_RECONCILED_BEFORE_AND_AFTER_CTES = f"{RECONCILED_CTES}, {build_reconciled_ctes(_ALL_MANIFESTS_SQL, _ALL_ARRIVALS_SQL, suffix='_after')}"


def upsert_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ``manifest_updates`` and return the latest manifests with their merge actions."""
    table = ManifestTable(spark, new_output_dir(spark))
    table.merge(read_manifests(spark, data_dir))
    table.merge(read_manifests(spark, data_dir, "manifest_updates"))
    return table.read()


UPSERT_MANIFESTS_SQL = f"""
WITH {_RECONCILED_BEFORE_AND_AFTER_CTES}
SELECT ts, cube_id, merged.seq, merged.received_at, merged.cameras,
    CASE
        WHEN earlier.seq IS NULL THEN 'inserted'
        WHEN earlier.seq = merged.seq AND earlier.received_at = merged.received_at THEN 'kept'
        WHEN earlier.cameras = merged.cameras THEN 'refreshed'
        ELSE 'replaced'
    END AS action
FROM in_force_after merged LEFT JOIN in_force earlier USING (ts, cube_id)"""


def backfill_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``arrival_backfill`` and return the delivered tiles with their merge actions."""
    table = TileTable(spark, new_output_dir(spark))
    table.merge(read_arrivals(spark, data_dir))
    table.merge(read_arrivals(spark, data_dir, "arrival_backfill"))
    return table.read()


BACKFILL_ARRIVALS_SQL = f"""
WITH {_RECONCILED_BEFORE_AND_AFTER_CTES}
SELECT ts, camera_id, merged.first_received_at, merged.deliveries,
    CASE
        WHEN earlier.deliveries IS NULL THEN 'inserted'
        WHEN earlier.deliveries = merged.deliveries
            AND earlier.first_received_at = merged.first_received_at THEN 'kept'
        ELSE 'updated'
    END AS action
FROM tiles_after merged LEFT JOIN tiles earlier USING (ts, camera_id)"""


def restate_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published outcomes changed by manifest updates and backfilled tiles."""
    manifests, arrivals = read_feeds(spark, data_dir)
    table = OutcomeTable(spark, new_output_dir(spark))
    table.create(manifests, arrivals)
    table.restate(
        read_manifests(spark, data_dir, "manifest_updates"),
        read_arrivals(spark, data_dir, "arrival_backfill"),
        earlier_arrivals=arrivals,
    )
    return table.last_changes()


RESTATE_OUTCOMES_SQL = f"""
WITH {_RECONCILED_BEFORE_AND_AFTER_CTES}
SELECT ts, cube_id, earlier.status AS old_status, restated.status AS new_status,
    earlier.missing AS old_missing, restated.missing AS new_missing
FROM verdicts_after restated LEFT JOIN verdicts earlier USING (ts, cube_id)
WHERE old_status IS DISTINCT FROM new_status OR old_missing <> new_missing"""


def job_follow_up_missing_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolution of each tile missing at its deadline or after corrections."""
    cases = MissingTileCases(spark, new_output_dir(spark))
    cases.follow(*read_feeds(spark, data_dir))
    cases.correct(
        read_manifests(spark, data_dir, "manifest_updates"),
        read_arrivals(spark, data_dir, "arrival_backfill"),
    )
    cases.publish_fetch_list()
    return cases.read()


JOB_FOLLOW_UP_MISSING_TILES_SQL = f"""
WITH {_RECONCILED_BEFORE_AND_AFTER_CTES}, {build_reconciled_ctes(keep=WITHIN_DEADLINE_PREDICATE, suffix="_then")}, cases AS (
    SELECT ts, camera_id, coalesce(len(earlier.cubes), 0) AS cubes_then,
        coalesce(len(later.cubes), 0) AS cubes_now
    FROM listed_tiles_then earlier FULL JOIN listed_tiles_after later USING (ts, camera_id)
    WHERE NOT earlier.arrived OR NOT later.arrived
)
SELECT cases.*, tiles_after.first_received_at AS delivered_at,
    CASE
        WHEN tiles.deliveries > 0 THEN 'came_late'
        WHEN tiles_after.deliveries > 0 THEN 'recovered'
        WHEN cubes_now = 0 THEN 'withdrawn'
        ELSE 'open'
    END AS resolution
FROM cases LEFT JOIN tiles USING (ts, camera_id) LEFT JOIN tiles_after USING (ts, camera_id)"""
