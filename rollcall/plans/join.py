"""Queries for the completion join over the typed tables and for its intermediate steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count

from rollcall.functions.records import has_status
from rollcall.operators import audit, feeds, history, join
from rollcall.plans.inputs import (
    read_arrivals,
    read_feeds,
    read_log,
    read_manifests,
    table_path,
)
from rollcall.plans.shared_sql import (
    COMPLETION_CTES,
    WITHIN_DEADLINE_PREDICATE,
    RECONCILED_CTES,
    build_reconciled_ctes,
)
from rollcall.schemas import EMPTY, MANIFEST_KEY, TILE_KEY


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both feeds, tagging each row with its source feed and event time in milliseconds."""
    log = feeds.with_event_time(read_log(spark, data_dir)).withColumnRenamed(
        "feed", "kind"
    )
    return log.select(
        "kind",
        "seq",
        "received_at",
        "ts",
        "event_ms",
        "cube_id",
        "cameras",
        "camera_id",
    )


TAGGED_UNION_SQL = """
SELECT kind, seq, received_at, ts, coalesce(epoch_ms(ts), 0) AS event_ms,
    cube_id, cameras, camera_id
FROM (
    SELECT 'manifest' AS kind, * FROM manifests
    UNION ALL BY NAME
    SELECT 'arrival' AS kind, * FROM arrivals
)"""


def required_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered manifest with its number of required camera entries."""
    manifests = feeds.with_required_count(read_manifests(spark, data_dir))
    return manifests.select("seq", *MANIFEST_KEY, "required")


REQUIRED_COUNT_SQL = """
SELECT seq, ts, cube_id, coalesce(list_count(cameras), 0) AS required FROM manifests"""


def latest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest manifest for each instant and cube, with the key's delivery count."""
    delivery_count = count("*").alias("deliveries")
    latest_manifests = feeds.get_latest_manifests(
        read_manifests(spark, data_dir), delivery_count
    )
    return latest_manifests.select(
        *MANIFEST_KEY, "seq", "received_at", "cameras", "deliveries"
    )


LATEST_MANIFEST_SQL = f"""
WITH {RECONCILED_CTES}
SELECT ts, cube_id, seq, received_at, cameras, deliveries
FROM in_force
JOIN (SELECT ts, cube_id, count(*) AS deliveries FROM kept_manifests GROUP BY ALL)
    USING (ts, cube_id)"""


def explode_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the camera lists of the latest manifests into one requirement per entry."""
    return join.explode_camera_lists(read_manifests(spark, data_dir))


EXPLODE_REQUIREMENTS_SQL = (
    f"WITH {RECONCILED_CTES} SELECT ts, cube_id, pos, camera_id FROM entries"
)


def distinct_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried and replayed arrivals to one row per tile."""
    return feeds.deduplicate_arrivals(read_arrivals(spark, data_dir))


DISTINCT_ARRIVALS_SQL = f"WITH {RECONCILED_CTES} SELECT * FROM tiles"


def waiting_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cubes that require each tile, keyed by instant and camera."""
    return join.index_cubes_by_tile(
        join.explode_camera_lists(read_manifests(spark, data_dir))
    )


WAITING_CUBES_SQL = (
    f"WITH {RECONCILED_CTES} SELECT ts, camera_id, cubes FROM listed_tiles"
)


def filter_by_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the completion join for only the cubes in the ``cube_watchlist`` table."""
    manifests, arrivals = read_feeds(spark, data_dir)
    watchlist = spark.read.parquet(table_path(data_dir, "cube_watchlist"))
    filtered_manifests = feeds.filter_cubes(manifests, watchlist)
    return join.settle(filtered_manifests, arrivals).select(
        *MANIFEST_KEY, "cameras", "remaining", "status"
    )


FILTER_BY_CUBE_SQL = f"""
WITH {RECONCILED_CTES}
SELECT ts, cube_id, cameras, remaining, status
FROM verdicts SEMI JOIN cube_watchlist USING (cube_id)"""


def match_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every requirement with its first matching arrival, if any."""
    return join.match_requirements(*read_feeds(spark, data_dir))


MATCH_REQUIREMENTS_SQL = f"""
WITH {RECONCILED_CTES}
SELECT ts, cube_id, pos, camera_id, arrived, first_received_at, first_seq FROM entries"""


def remaining_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unmatched requirements of each non-empty manifest."""
    verdicts = join.settle(*read_feeds(spark, data_dir)).filter(~has_status(EMPTY))
    return verdicts.select(*MANIFEST_KEY, "cameras", "required", "remaining")


REMAINING_COUNT_SQL = f"""
WITH {RECONCILED_CTES} SELECT ts, cube_id, cameras, required, remaining FROM verdicts WHERE required > 0"""


def completed_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manifests whose tiles all arrived, with the camera that triggered completion."""
    return join.completed(join.settle_and_time(*read_feeds(spark, data_dir)))


COMPLETED_MANIFESTS_SQL = f"""
WITH {RECONCILED_CTES}
SELECT ts, cube_id, cameras, required, trigger_camera_id FROM verdicts WHERE status = 'complete'"""


def incomplete_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manifests with at least one tile that never arrived, with their missing cameras."""
    return join.incomplete(join.settle(*read_feeds(spark, data_dir)))


INCOMPLETE_MANIFESTS_SQL = f"""
WITH {RECONCILED_CTES}
SELECT ts, cube_id, cameras, required, remaining, missing, ts + INTERVAL 25 MINUTE AS expires_at
FROM verdicts WHERE remaining > 0"""


def missing_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return required tiles that never arrived, with the cubes each one blocks."""
    return join.missing_cameras(*read_feeds(spark, data_dir))


MISSING_CAMERAS_SQL = f"""
WITH {RECONCILED_CTES} SELECT ts, camera_id, cubes FROM listed_tiles WHERE NOT arrived"""


def camera_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every required or delivered tile, the cubes that list it and whether it arrived."""
    return join.tile_status(*read_feeds(spark, data_dir)).select(
        *TILE_KEY, "cubes", "arrived"
    )


CAMERA_STATUS_SQL = f"""
WITH {RECONCILED_CTES}
SELECT ts, camera_id, coalesce(cubes, []) AS cubes, first_received_at IS NOT NULL AS arrived
FROM listed_tiles FULL JOIN tiles USING (ts, camera_id)"""


def unclaimed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered tiles that none of the latest manifests require."""
    return join.unclaimed_arrivals(*read_feeds(spark, data_dir))


UNCLAIMED_ARRIVALS_SQL = f"""
WITH {RECONCILED_CTES}
SELECT ts, camera_id, first_received_at FROM tiles ANTI JOIN entries USING (ts, camera_id)"""


def countdown_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per matched requirement, with the manifest's remaining count after it."""
    return join.countdown_trace(*read_feeds(spark, data_dir))


COUNTDOWN_TRACE_SQL = f"""
WITH {RECONCILED_CTES}
SELECT ts, cube_id, pos, camera_id, first_received_at,
    required
        - row_number() OVER (PARTITION BY ts, cube_id ORDER BY first_received_at, camera_id, pos)
        AS remaining_after
FROM entries JOIN verdicts USING (ts, cube_id) WHERE arrived"""


def manifest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every manifest version with its validity interval and added and removed cameras."""
    return history.manifest_versions(read_manifests(spark, data_dir))


MANIFEST_HISTORY_SQL = f"""
WITH {RECONCILED_CTES}, {COMPLETION_CTES}
SELECT ts, cube_id, version_no::INTEGER AS version_no, cameras, received_at AS valid_from,
    replaced_at AS valid_to,
    list_sort(list_distinct([c FOR c IN cameras IF c NOT IN previous_cameras])) AS added,
    list_sort(list_distinct([c FOR c IN previous_cameras IF c NOT IN cameras])) AS removed
FROM versions"""


def completion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in batch the completion events that the streaming join would emit, and when."""
    return history.completion_events(*read_feeds(spark, data_dir))


COMPLETION_EVENTS_SQL = f"""
WITH {RECONCILED_CTES}, {COMPLETION_CTES}
SELECT ts, cube_id, version_no::INTEGER AS version_no, len(cameras) AS required, trigger_camera_id,
    greatest(received_at, last_tile_at) AS completed_at
FROM completions"""


def premature_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manifests that would complete too early if arrivals were not deduplicated."""
    return audit.premature_completions(*read_feeds(spark, data_dir))


PREMATURE_COMPLETIONS_SQL = f"""
WITH {RECONCILED_CTES}, sent AS (
    SELECT seq AS manifest_seq, received_at AS sent_at, ts, cube_id, cameras,
        lead(received_at) OVER (PARTITION BY ts, cube_id ORDER BY received_at, seq) AS replaced_at
    FROM kept_manifests
), awaited AS (
    SELECT * EXCLUDE (cameras), count(*) AS weight
    FROM (SELECT *, unnest(cameras) AS camera_id FROM sent) LEFT JOIN tiles USING (ts, camera_id)
    WHERE first_received_at IS NULL OR first_received_at >= sent_at
    GROUP BY ALL
), steps AS (
    SELECT manifest_seq, ts, cube_id, received_at AS released_at, seq,
        sum(weight) OVER (
            PARTITION BY manifest_seq, ts, cube_id
            ORDER BY received_at, seq ROWS UNBOUNDED PRECEDING
        ) AS counted
    FROM awaited JOIN kept_arrivals USING (ts, camera_id)
    WHERE replaced_at IS NULL OR received_at < replaced_at
), releases AS (
    FROM steps NATURAL JOIN (
        SELECT manifest_seq, ts, cube_id, sum(weight) AS counted FROM awaited GROUP BY ALL
    )
)
SELECT manifest_seq, ts, cube_id, released_at, list(camera_id ORDER BY camera_id) AS absent,
    if(count(first_received_at) = count(*), max(first_received_at), NULL) AS available_at
FROM releases JOIN awaited USING (manifest_seq, ts, cube_id)
WHERE first_received_at IS NULL OR (first_received_at, first_seq) > (released_at, seq)
GROUP BY ALL"""


def late_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manifests whose status at the deadline was changed by late data."""
    return history.find_overturned_statuses(*read_feeds(spark, data_dir))


LATE_RECOVERY_SQL = f"""
WITH {RECONCILED_CTES}, {build_reconciled_ctes(keep=WITHIN_DEADLINE_PREDICATE, suffix="_then")}
SELECT ts, cube_id, coalesce(verdicts_then.status, 'absent') AS deadline_status,
    verdicts.status AS final_status
FROM verdicts LEFT JOIN verdicts_then USING (ts, cube_id)
WHERE deadline_status <> final_status"""


def order_supplier_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the completion join on ``orders`` and ``lineitem`` to check each order's suppliers.

    An order is complete when all of its suppliers have delivered. A supplier counts as delivered
    on a date if any order on that date has a line item from them with a non-null return flag
    other than ``R`` (returned).
    """
    keys = join.JoinKeys(instant="o_orderdate", item="o_orderkey", part="l_suppkey")
    orders = spark.read.parquet(table_path(data_dir, "orders"))
    line_items = spark.read.parquet(table_path(data_dir, "lineitem"))
    order_suppliers = (
        line_items.filter(col(keys.part).isNotNull())
        .groupBy(col("l_orderkey").alias(keys.item), keys.part)
        .agg(bool_or(col("l_returnflag") != "R").alias("kept"))
        .join(orders.filter(col(keys.instant).isNotNull()), keys.item)
    )
    requirements = order_suppliers.select(keys.instant, keys.item, keys.part)
    deliveries = (
        order_suppliers.filter("kept").select(keys.instant, keys.part).distinct()
    )
    return join.count_remaining(requirements, deliveries, keys=keys).select(
        keys.item, "required", "remaining", (col("remaining") == 0).alias("is_complete")
    )


ORDER_SUPPLIER_COMPLETION_SQL = """
WITH supplies AS (
    SELECT o_orderdate, o_orderkey, l_suppkey, l_returnflag
    FROM orders JOIN lineitem ON l_orderkey = o_orderkey
    WHERE o_orderdate IS NOT NULL AND l_suppkey IS NOT NULL
)
SELECT o_orderkey, count(*) AS required, count(*) - count(arrived) AS remaining,
    count(*) = count(arrived) AS is_complete
FROM (SELECT DISTINCT o_orderdate, o_orderkey, l_suppkey FROM supplies)
LEFT JOIN (
    SELECT DISTINCT o_orderdate, l_suppkey, true AS arrived FROM supplies WHERE l_returnflag <> 'R'
) USING (o_orderdate, l_suppkey)
GROUP BY o_orderkey"""
