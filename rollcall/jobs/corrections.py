"""Tables that support incremental upserts of late data and corrections.

A merge reads only the stored days affected by its input and writes only the changed rows. Merges
are atomic and idempotent: an interrupted merge leaves the table unchanged, and merging the same
input again has no effect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, when

from rollcall.operators.feeds import (
    clean_arrivals,
    delivered_tiles,
    deduplicate_deliveries,
    get_latest_manifests,
)
from rollcall.operators.join import check_completion, settle
from rollcall.operators.sieve import prefilter_by_keys
from rollcall.operators.skew import skew_aware_join
from rollcall.schemas import DELIVERY_ORDER, MANIFEST_KEY, TILE_KEY
from rollcall.sources.folders import Folder
from rollcall.sources.scratch import materialized
from rollcall.sources.tables import KeyedTable, collect_epoch_days, build_day_filter

INSERTED = "inserted"
REPLACED = "replaced"
REFRESHED = "refreshed"
UPDATED = "updated"
KEPT = "kept"


class ManifestTable:
    """Stores the latest manifest for each instant and cube."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(Folder(spark, path), MANIFEST_KEY)

    def merge(self, manifests: DataFrame) -> None:
        """Upsert the latest manifest per key, if the key is new or the stored manifest is older."""
        incoming = get_latest_manifests(manifests)
        if not self._table.exists():
            self._table.upsert(incoming.withColumn("action", lit(INSERTED)))
            return
        action = (
            when(col("stored").isNull(), INSERTED)
            .when(col("cameras") == col("stored.cameras"), REFRESHED)
            .otherwise(REPLACED)
        )
        stored = prefilter_by_keys(
            self._table.read(collect_epoch_days(manifests)), manifests, MANIFEST_KEY
        )
        changes = _beside_stored(incoming, stored, MANIFEST_KEY).filter(
            _is_newer_than_stored()
        )
        self._table.upsert(changes.withColumn("action", action).drop("stored"))

    def read(self, days: set[int] | None = None) -> DataFrame:
        """Read the manifests with the last merge's ``action``, optionally filtered to ``days``."""
        return _read_with_last_action(self._table, days).select(
            *MANIFEST_KEY, "seq", "received_at", "cameras", "action"
        )


class TileTable:
    """Stores delivered tiles with their first receipt time and delivery count.

    A ledger of deduplicated deliveries prevents double-counting of overlapping inputs. Tile counts
    are recomputed from the ledger, so a merge that fails between the two writes recovers on retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self._ledger = KeyedTable(folder / "deliveries", (*TILE_KEY, "seq"))
        self._table = KeyedTable(folder / "tiles", TILE_KEY)

    def merge(self, arrivals: DataFrame) -> None:
        """Upsert the arrivals into the ledger and recompute the affected tiles."""
        days = collect_epoch_days(arrivals)
        self._enter(arrivals, days)
        if not self._table.exists():
            tiles = self._count(self._ledger.read())
            self._table.upsert(tiles.withColumn("action", lit(INSERTED)))
            return
        deliveries = prefilter_by_keys(self._ledger.read(days), arrivals, TILE_KEY)
        stored = prefilter_by_keys(self._table.read(days), arrivals, TILE_KEY)
        affected_deliveries = skew_aware_join(
            deliveries, delivered_tiles(arrivals), TILE_KEY, "left_semi"
        )
        is_unchanged = (col("first_received_at") == col("stored.first_received_at")) & (
            col("deliveries") == col("stored.deliveries")
        )
        action = (
            when(col("stored").isNull(), INSERTED)
            .when(is_unchanged, KEPT)
            .otherwise(UPDATED)
        )
        recomputed = _beside_stored(self._count(affected_deliveries), stored, TILE_KEY)
        changes = recomputed.withColumn("action", action).filter(col("action") != KEPT)
        self._table.upsert(changes.drop("stored"))

    def read(self) -> DataFrame:
        """Read the tiles, each with the ``action`` applied by the last merge."""
        return _read_with_last_action(self._table)

    def _enter(self, arrivals: DataFrame, days: set[int]) -> None:
        deliveries = deduplicate_deliveries(arrivals)
        if self._ledger.exists():
            is_new_or_earlier = coalesce(
                col("received_at") < col("stored.received_at"), lit(True)
            )
            stored = prefilter_by_keys(self._ledger.read(days), arrivals, TILE_KEY)
            joined = _beside_stored(deliveries, stored, self._ledger.key)
            deliveries = joined.filter(is_new_or_earlier).drop("stored")
        self._ledger.upsert(deliveries)

    @staticmethod
    def _count(deliveries: DataFrame) -> DataFrame:
        return deliveries.groupBy(*TILE_KEY).agg(
            F.min("received_at").alias("first_received_at"),
            count("*").alias("deliveries"),
        )


class OutcomeTable:
    """Stores the published outcome of each manifest, updated as corrections arrive."""

    _COLUMNS = (*MANIFEST_KEY, *DELIVERY_ORDER, "cameras", "status", "missing")

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(Folder(spark, path), MANIFEST_KEY)

    def create(self, manifests: DataFrame, arrivals: DataFrame) -> None:
        """Reconcile manifests with arrivals and write the initial outcomes."""
        if self._table.exists():
            raise FileExistsError(f"{self._table.folder.path} already holds outcomes")
        self._table.upsert(
            settle(manifests, arrivals).select(
                *self._COLUMNS,
                lit(None).cast("string").alias("old_status"),
                lit(None).cast("array<string>").alias("old_missing"),
            )
        )

    def restate(
        self, updates: DataFrame, backfill: DataFrame, earlier_arrivals: DataFrame
    ) -> None:
        """Recompute outcomes for manifests in ``updates`` or missing a tile found in ``backfill``.

        ``earlier_arrivals`` are the arrivals already reflected in the table. They are needed
        because a corrected camera list can reference any of them.
        """
        days = collect_epoch_days(updates, backfill)
        stored = self._table.read(days)
        missing_tiles = stored.select(
            *MANIFEST_KEY, explode("missing").alias("camera_id")
        )
        backfilled_tiles = skew_aware_join(
            missing_tiles, delivered_tiles(backfill), TILE_KEY, "left_semi"
        )
        incoming = get_latest_manifests(updates).join(
            backfilled_tiles.select(*MANIFEST_KEY).distinct(),
            list(MANIFEST_KEY),
            "full",
        )
        fields = (*DELIVERY_ORDER, "cameras")
        latest_manifest = when(_is_newer_than_stored(), struct(*fields)).otherwise(
            struct(*(f"stored.{name}" for name in fields))
        )
        affected = (
            _beside_stored(incoming, stored, MANIFEST_KEY)
            .withColumn("in_force", latest_manifest)
            .select(
                *MANIFEST_KEY,
                "in_force.*",
                col("stored.status").alias("old_status"),
                col("stored.missing").alias("old_missing"),
            )
        )
        with materialized(affected) as manifests:
            required_tiles = manifests.select(
                "ts", explode("cameras").alias("camera_id")
            ).distinct()
            arrivals = clean_arrivals(
                earlier_arrivals.filter(build_day_filter(days)).unionByName(backfill)
            )
            tiles = delivered_tiles(
                skew_aware_join(arrivals, required_tiles, TILE_KEY, "left_semi")
            )
            outcomes = check_completion(manifests, tiles)
            self._table.upsert(
                outcomes.select(*self._COLUMNS, "old_status", "old_missing")
            )

    def read(self) -> DataFrame:
        """Read the current outcomes."""
        return self._table.read().select(*self._COLUMNS)

    def last_changes(self) -> DataFrame:
        """Return manifests the last update inserted, or whose ``status`` or ``missing`` it changed."""
        is_unchanged = col("status").eqNullSafe(col("old_status")) & col(
            "missing"
        ).eqNullSafe(col("old_missing"))
        return (
            self._table.read()
            .filter((col("version") == self._table.version) & ~is_unchanged)
            .select(
                *MANIFEST_KEY,
                "old_status",
                col("status").alias("new_status"),
                "old_missing",
                col("missing").alias("new_missing"),
            )
        )


def _beside_stored(
    incoming: DataFrame, stored: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Left join the stored row on ``key`` as a ``stored`` struct column, null if unmatched."""
    stored_values = struct(*(name for name in stored.columns if name not in key))
    return incoming.join(
        stored.select(*key, stored_values.alias("stored")), list(key), "left"
    )


def _is_newer_than_stored() -> Column:
    """Check whether an incoming manifest has no ``stored`` match or follows it in delivery order."""
    stored_position = struct(*(f"stored.{name}" for name in DELIVERY_ORDER))
    return col("stored").isNull() | (struct(*DELIVERY_ORDER) > stored_position)


def _read_with_last_action(
    table: KeyedTable, days: set[int] | None = None
) -> DataFrame:
    action = when(col("version") == table.version, col("action")).otherwise(KEPT)
    return table.read(days).withColumn("action", action).drop("version")
