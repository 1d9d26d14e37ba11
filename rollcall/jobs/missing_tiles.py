"""Track each tile that missed its deadline until it arrives or is no longer required."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from rollcall.functions.times import is_received_within
from rollcall.jobs.corrections import ManifestTable
from rollcall.operators.feeds import delivered_tiles
from rollcall.operators.join import reconcile_by_instant
from rollcall.operators.sieve import prefilter_by_keys
from rollcall.schemas import DEFAULT_WAIT, MANIFEST_KEY, TILE_KEY
from rollcall.sources.folders import Folder
from rollcall.sources.ordered_files import create_ordered_writer
from rollcall.sources.tables import KeyedTable, collect_epoch_days, union_by_name

CAME_LATE = "came_late"
RECOVERED = "recovered"
WITHDRAWN = "withdrawn"
OPEN = "open"
FINDING_COLUMNS = ("cubes_then", "cubes_now", "delivered_at", "resolution")
CASE_SCHEMA = """
    ts timestamp, camera_id string, cubes_then bigint, cubes_now bigint, delivered_at timestamp,
    resolution string"""


class MissingTileCases:
    """A table with one *case* per tile that was missing at its deadline or is missing now.

    The active manifests and each tile's first receipt are stored alongside the cases. New rows are
    merged into those tables, and the cases at their timestamps are then recomputed. This reads only
    the affected days and writes only the changed cases. Updates are idempotent, and a failed update
    can be recovered by rerunning it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._lists = ManifestTable(spark, (self._folder / "lists").path)
        receipt_key = (*TILE_KEY, "first_received_at", "recovered")
        self._receipts = KeyedTable(self._folder / "receipts", receipt_key)
        self._cases = KeyedTable(self._folder / "cases", TILE_KEY, CASE_SCHEMA)

    def follow(
        self, manifests: DataFrame, arrivals: DataFrame, wait: timedelta = DEFAULT_WAIT
    ) -> None:
        """Open a case for each tile that is missing at the deadline, then apply the late rows.

        For each timestamp they cover, the feeds must contain every row received by the deadline.
        Further time ranges can be processed in later calls.
        """
        is_on_time = is_received_within(wait)
        self._open(manifests.filter(is_on_time), arrivals.filter(is_on_time))
        self._merge(manifests, arrivals, recovered=False)
        self._review(manifests.filter(~is_on_time), arrivals.filter(~is_on_time))

    def correct(self, updates: DataFrame, backfill: DataFrame) -> None:
        """Apply manifest corrections and tiles backfilled from camera storage."""
        self._merge(updates, backfill, recovered=True)
        self._review(updates, backfill)

    def read(self) -> DataFrame:
        """Return the cases, with the number of cubes listing each tile at the deadline and now.

        ``resolution`` is the first that applies: ``came_late`` (delivered by the feed),
        ``recovered`` (backfilled), ``withdrawn`` (no longer in any manifest) or ``open``.
        """
        is_reportable = (col("cubes_then") > 0) | (col("resolution") == OPEN)
        return (
            self._cases.read().filter(is_reportable).select(*TILE_KEY, *FINDING_COLUMNS)
        )

    def publish_fetch_list(self) -> Folder:
        """Publish the open cases under ``to_fetch``, in files sorted by camera and timestamp."""
        open_cases = self.read().filter(col("resolution") == OPEN)
        version = (self._folder / "to_fetch").next_version()
        with version.draft() as staging:
            sort_keys = ["camera_id", "ts"]
            create_ordered_writer(
                open_cases, sort_keys, [*sort_keys, "cubes_now"]
            ).parquet(staging.path)
        return version

    def _merge(
        self, manifests: DataFrame, arrivals: DataFrame, recovered: bool
    ) -> None:
        self._lists.merge(manifests)
        self._receipts.upsert(
            delivered_tiles(arrivals).withColumn("recovered", lit(recovered))
        )

    def _open(self, manifests: DataFrame, arrivals: DataFrame) -> None:
        """Insert an open case for each missing tile that does not already have a case."""
        missing_tiles = (
            reconcile_by_instant(manifests, arrivals)
            .select("ts", explode("missing").alias("camera_id"))
            .groupBy(*TILE_KEY)
            .agg(count("*").alias("cube_count"))
        )
        existing_cases = self._cases.read(collect_epoch_days(manifests))
        self._cases.upsert(
            missing_tiles.join(existing_cases, list(TILE_KEY), "left_anti").select(
                *TILE_KEY,
                col("cube_count").alias("cubes_then"),
                col("cube_count").alias("cubes_now"),
                lit(None).cast("timestamp").alias("delivered_at"),
                lit(OPEN).alias("resolution"),
            )
        )

    def _review(self, manifests: DataFrame, arrivals: DataFrame) -> None:
        """Recompute the cases at the timestamps of the given rows, which must already be merged.

        Only tiles that already have a case or are listed in these manifests can change.
        """
        days = collect_epoch_days(manifests, arrivals)
        timestamps = manifests.select("ts").union(arrivals.select("ts"))
        required_tiles = self._lists.read(days).select(
            *MANIFEST_KEY, explode(array_distinct("cameras")).alias("camera_id")
        )
        existing_cases = self._cases.read(days).select(
            *TILE_KEY, struct(*FINDING_COLUMNS).alias("stored")
        )
        combined = union_by_name(
            required_tiles, self._receipts.read(days), existing_cases
        )
        newly_required = manifests.select("ts", explode("cameras").alias("camera_id"))
        affected_tiles = union_by_name(
            prefilter_by_keys(existing_cases, timestamps, ["ts"]), newly_required
        )
        resolution = (
            when(~bool_and("recovered"), CAME_LATE)
            .when(bool_and("recovered"), RECOVERED)
            .when(count("cube_id") == 0, WITHDRAWN)
            .otherwise(OPEN)
        )
        recomputed = (
            prefilter_by_keys(combined, affected_tiles, TILE_KEY)
            .groupBy(*TILE_KEY)
            .agg(
                zeroifnull(F.max("stored.cubes_then")).alias("cubes_then"),
                count("cube_id").alias("cubes_now"),
                F.min("first_received_at").alias("delivered_at"),
                resolution.alias("resolution"),
                F.max("stored").alias("stored"),
            )
        )
        has_changed = coalesce(
            struct(*FINDING_COLUMNS) != col("stored"), col("resolution") == OPEN
        )
        self._cases.upsert(recomputed.filter(has_changed).drop("stored"))
