"""Low-latency streaming join that releases a manifest as soon as its last tile arrives.

State is never keyed by timestamp alone, and only changes are sent downstream. Cubes are hashed into
salt buckets (``branch``), and a tile reaches them in two hops through three stateful stages:

* one row per *tile* stores its first arrival and the buckets that request it;
* one row per *tile and bucket* stores the cubes that request it, which avoids skew by spreading a
  tile listed by many cubes across many rows and tasks;
* one row per *cube* stores its first and last manifest and the tiles it has received, no matter
  how often the manifest is resent or revised.

A tile is emitted when it first arrives or is newly requested; retries are deduplicated at the first
stage. All three stages aggregate with sets, minima and maxima, so duplicates collapse before each
shuffle. The micro-batch in which a timestamp expires updates all of its cubes once more, so the
same state also identifies the incomplete ones just before the watermark evicts it.

Add these streams to a ``StreamJob`` with the ``CHAINED_UPDATE`` output mode.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from rollcall.functions.arrays import evaluate_once
from rollcall.functions.records import (
    clean_camera_list,
    has_all_tiles,
    last_tile,
    listed_tiles,
    sort_prefix,
    derive_status,
)
from rollcall.operators.feeds import clean_arrivals, clean_manifests
from rollcall.operators.instants import match_by_instant
from rollcall.schemas import DELIVERY_ORDER, MANIFEST_KEY, TILE_KEY
from rollcall.sources.folders import Folder
from rollcall.streaming.deadline import Deadline, to_watermark_time

# A tile listed by 100 million cubes has about 6,000 of them per bucket. The bucket is part of the
# state key, so a job cannot resume with a different value.
NUM_SALT_BUCKETS = 2**14


def stream_cube_updates(
    log_df: DataFrame,
    deadline: Deadline | None = None,
    branches: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Stream the state of the cubes updated in each micro-batch.

    ``first`` and ``last`` are a cube's first and last manifest deliveries, and ``revised`` is true
    if its ``deliveries`` had different camera lists. ``tiles`` is sorted by camera. Deliveries and
    tiles record the micro-batch they arrived in as ``portion``. ``expiring`` marks a cube's final
    update. Without a deadline, state is retained indefinitely.
    """
    salt = pmod(xxhash64("cube_id"), lit(branches)).cast("int")
    requests_df = _build_tile_requests(log_df).withColumn("branch", salt)
    arrivals_df = clean_arrivals(log_df).select(
        *TILE_KEY, "received_at", "portion", col("portion").alias("arrived_in")
    )
    tiles_df = (
        deadline.watermarked(arrivals_df, log_df)
        if deadline
        else arrivals_df.select(to_watermark_time("ts"), "*")
    )
    salted_df = _match_tiles_to_requests(tiles_df, requests_df, [], "branch")
    return _cubes(
        _match_tiles_to_requests(salted_df, requests_df, ["branch"], "cube_id"), log_df
    )


def stream_outcome_candidates(
    log_df: DataFrame,
    deadline: Deadline | None = None,
    branches: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Stream one row for each cube that may have an outcome in a micro-batch.

    * A cube whose camera list never changed is emitted with its ``last_tile`` when it completes.
    * A cube that expires incomplete is emitted with the ``shortfall`` against its latest list.
    * A ``revised`` cube is emitted with its ``tiles`` on every update, to track its versions.
    """
    return news_of(stream_cube_updates(log_df, deadline, branches))


def compute_cube_updates(log_df: DataFrame) -> DataFrame:
    """Compute each cube's final :func:`stream_cube_updates` row from a static DataFrame."""

    def aggregate_matches(matched_df: DataFrame) -> DataFrame:
        is_manifest = isnull("camera_id")
        arrived_in = col("arrived_in")
        arrival_cols = col("arrived_at").alias("received_at"), arrived_in.alias(
            "portion"
        )
        state_cols = {
            "tile": when(~is_manifest, struct("camera_id", *arrival_cols)),
            "seq": when(is_manifest, col("seq")),
            "portion": greatest("portion", arrived_in),
            "_cube_code": sort_prefix("cube_id"),
        }
        return _aggregate_cube_state(
            matched_df.filter(is_manifest | arrived_in.isNotNull()).withColumns(
                state_cols
            ),
            "_cube_code",
        )

    manifests_df = clean_manifests(log_df).select(
        *MANIFEST_KEY, "portion", *DELIVERY_ORDER, "cameras", "expiring"
    )
    arrivals_df = clean_arrivals(log_df).select(
        *TILE_KEY,
        col("received_at").alias("arrived_at"),
        col("portion").alias("arrived_in"),
    )
    return match_by_instant(manifests_df, arrivals_df, aggregate_matches)


def compute_outcome_candidates(log_df: DataFrame) -> DataFrame:
    """Compute :func:`stream_outcome_candidates` in batch, given all rows for each timestamp."""
    return news_of(compute_cube_updates(log_df))


def still_held(checkpoint: Folder) -> DataFrame:
    """Read the current manifests and received tiles from :func:`stream_cube_updates` state."""

    def read_first_aggregate(operator_id: int, alias: str) -> DataFrame:
        state_df = checkpoint.spark.read.load(
            checkpoint.path, "statestore", operatorId=operator_id
        )
        # State fields are named after their aggregate functions, so the names are not unique.
        value_schema = state_df.schema["value"].dataType
        indexed_schema = StructType(
            [
                StructField(str(i), field.dataType)
                for i, field in enumerate(value_schema)
            ]
        )
        return state_df.select(
            "key.*", col("value").cast(indexed_schema)["0"].alias(alias)
        )

    # Spark assigns stateful operator IDs from the last operator to the first.
    manifests_df = read_first_aggregate(0, "last").select(*MANIFEST_KEY, "last.cameras")
    tiles_df = read_first_aggregate(2, "received_at").dropna().select(*TILE_KEY)
    return manifests_df.unionByName(tiles_df, allowMissingColumns=True)


def stream_status_updates(
    log_df: DataFrame, branches: int = NUM_SALT_BUCKETS
) -> DataFrame:
    """Stream each current manifest's status when it is new or one of its tiles first arrives."""
    return extract_status_updates(stream_cube_updates(log_df, branches=branches))


def extract_status_updates(cubes: DataFrame) -> DataFrame:
    """Derive :func:`stream_status_updates` rows from :func:`stream_cube_updates` rows."""
    listed = col("listed")
    batch_id = col("portion")
    required = size(listed).cast("long")
    remaining = required - size(array_compact(listed))
    return (
        cubes.select("*", evaluate_once(listed=listed_tiles("last.cameras")))
        .filter(greatest("last.portion", array_max("listed.portion")) == batch_id)
        .select(
            *MANIFEST_KEY,
            col("last.seq").alias("manifest_seq"),
            required.alias("required"),
            remaining.alias("remaining"),
            derive_status(required, remaining).alias("status"),
        )
    )


def _build_tile_requests(log_df: DataFrame) -> DataFrame:
    camera_id = explode("cameras").alias("camera_id")
    return clean_manifests(log_df).select(
        to_watermark_time("ts"), *MANIFEST_KEY, camera_id, "portion"
    )


def _match_tiles_to_requests(
    tiles: DataFrame, requests_df: DataFrame, extra_keys: list[str], requester_col: str
) -> DataFrame:
    """Track each tile's requesters and emit a row for each when it is new or newly requested."""
    group_keys = ["mark", *TILE_KEY, *extra_keys]
    return (
        tiles.unionByName(
            requests_df.select(*group_keys, requester_col, "portion"),
            allowMissingColumns=True,
        )
        .groupBy(*group_keys)
        .agg(
            F.min("received_at").alias("received_at"),
            F.min("arrived_in").alias("arrived_in"),
            F.max(when(col(requester_col).isNotNull(), col("portion"))).alias(
                "wanted_in"
            ),
            F.max("portion").alias("portion"),
            collect_set(requester_col).alias("waiters"),
        )
        .filter(col("arrived_in").isNotNull())
        .filter(greatest("arrived_in", "wanted_in") == col("portion"))
        .select(
            *group_keys,
            "received_at",
            "arrived_in",
            "portion",
            explode("waiters").alias(requester_col),
        )
    )


def _cubes(cube_tiles_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Aggregate each cube's manifest deliveries, expiry timers (``alarm``) and matched tiles."""
    manifests_and_timers_df = (
        log_df.withColumns(
            {name: coalesce(name, f"alarm.{name}") for name in MANIFEST_KEY}
        )
        .dropna(subset=MANIFEST_KEY)
        .withColumn("cameras", clean_camera_list())
        .select(
            to_watermark_time("ts"),
            *MANIFEST_KEY,
            "portion",
            *DELIVERY_ORDER,
            "cameras",
            "expiring",
        )
    )
    tile = struct("camera_id", "received_at", col("arrived_in").alias("portion"))
    tiles_df = cube_tiles_df.select(
        "mark", *MANIFEST_KEY, "portion", tile.alias("tile")
    )
    return _aggregate_cube_state(
        tiles_df.unionByName(manifests_and_timers_df, allowMissingColumns=True), "mark"
    )


def _aggregate_cube_state(parts: DataFrame, *extra_keys: str) -> DataFrame:
    delivery = when(
        col("seq").isNotNull(), struct(*DELIVERY_ORDER, "cameras", "portion")
    )
    cameras_hash = when(col("seq").isNotNull(), xxhash64("cameras"))
    delivery_by_batch = when(
        col("seq").isNotNull(), struct("portion", *DELIVERY_ORDER, "cameras")
    )
    return (
        parts.groupBy(*extra_keys, *MANIFEST_KEY)
        .agg(
            F.max(delivery).alias("last"),
            F.min(delivery_by_batch).alias("first"),
            F.max("portion").alias("portion"),
            count("seq").alias("deliveries"),
            F.max("expiring").alias("expiring"),
            (F.min(cameras_hash) != F.max(cameras_hash)).alias("revised"),
            sort_array(collect_set("tile")).alias("tiles"),
        )
        .drop(*extra_keys)
    )


def news_of(cubes: DataFrame) -> DataFrame:
    """Derive :func:`stream_outcome_candidates` rows from :func:`stream_cube_updates` rows."""
    completion_batch = when(
        has_all_tiles("listed"), greatest("first.portion", array_max("listed.portion"))
    )
    is_newly_complete = ~col("revised") & completion_batch.eqNullSafe(col("portion"))
    remaining = (size("listed") - size(array_compact("listed"))).cast("long")
    is_incomplete = col("expiring") & (remaining > 0)
    shortfall = struct(
        "last.cameras",
        size("listed").cast("long").alias("required"),
        remaining.alias("remaining"),
        sort_array(array_except("last.cameras", "tiles.camera_id")).alias("missing"),
    )
    return (
        cubes.select("*", evaluate_once(listed=listed_tiles("last.cameras")))
        .filter(is_newly_complete | col("revised") | is_incomplete)
        .select(
            *MANIFEST_KEY,
            *("portion", "first", "deliveries", "expiring", "revised"),
            when(is_newly_complete, last_tile("listed")).alias("last_tile"),
            when(is_incomplete, shortfall).alias("shortfall"),
            when(col("revised"), col("tiles")).alias("tiles"),
        )
    )
