"""Track revisions of each cube's camera list incrementally, one batch of the feeds at a time.

A *version* is a camera list from its first delivery until a different list replaces it. It
completes if its last tile arrives before then. The only per-cube state carried between batches is
the current version and the completion count. Everything else comes from three running aggregates
over the cube's deliveries. These can be computed in blocks, so a hot cube is split across tasks.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, coalesce, col, isnull, lit, struct, when

from rollcall.functions.arrays import evaluate_once
from rollcall.functions.records import has_all_tiles, last_tile, listed_tiles
from rollcall.operators import skew
from rollcall.schemas import DELIVERY_ORDER, MANIFEST_KEY

VERSION_COLUMNS = (*DELIVERY_ORDER, "cameras")
# Sort order: a cube starts from its saved version, or from its first list if it has no saved state.
REMEMBERED, FIRST, DELIVERED = range(3)


def follow_revisions(
    cubes: DataFrame, saved_versions: DataFrame, deliveries: DataFrame, in_blocks: bool
) -> DataFrame:
    """Return the versions of revised cubes during a batch, flagging those that complete in it.

    ``cubes`` holds the cubes affected by the batch (``portion``), with their ``first`` delivery,
    ``tiles`` and ``expiring`` flag. ``deliveries`` holds the batch's manifests for any cube; those
    older than the current version are ignored. Set ``in_blocks`` unless every cube is known to
    have few deliveries.

    ``completes`` marks a version completed by its ``last_tile``, and ``emission_no`` numbers that
    completion within the cube. ``remains`` marks current versions that have not expired; pass those
    rows as ``saved_versions`` for the next batch.
    """

    def tag_step(
        df: DataFrame, step: int, is_old: Column, emitted: Column
    ) -> DataFrame:
        extra_cols = (
            lit(step).alias("step"),
            is_old.alias("is_old"),
            emitted.alias("emitted"),
        )
        return df.select(*MANIFEST_KEY, *VERSION_COLUMNS, *extra_cols)

    first_versions = cubes.withColumns(
        {name: col("first")[name] for name in VERSION_COLUMNS}
    )
    history = (
        tag_step(saved_versions, REMEMBERED, lit(True), col("emission_no"))
        .union(
            tag_step(
                first_versions, FIRST, col("first.portion") < col("portion"), lit(None)
            )
        )
        .union(tag_step(deliveries, DELIVERED, lit(False), lit(0)))
    )
    cube_states = cubes.select(*MANIFEST_KEY, "portion", "tiles", "expiring")
    had_all_tiles = has_all_tiles("listed") & (
        array_max("listed.portion") < col("portion")
    )
    was_complete = col("is_old") & had_all_tiles
    candidates = (
        skew.skew_aware_join(history, cube_states, MANIFEST_KEY, "left")
        .filter(col("tiles").isNotNull() | (col("step") == REMEMBERED))
        .select("*", evaluate_once(listed=listed_tiles("cameras")))
        .select(
            *MANIFEST_KEY,
            *("step", *VERSION_COLUMNS, "expiring"),
            coalesce("emitted", was_complete.cast("int")).alias("emitted"),
            when(has_all_tiles("listed") & ~was_complete, last_tile("listed")).alias(
                "last_tile"
            ),
        )
    )

    scan_fn = skew.scan_in_ranges if in_blocks else skew.scan_whole_keys
    add_running_aggs = partial(
        scan_fn, keys=MANIFEST_KEY, order=("step", *DELIVERY_ORDER)
    )
    delivery = struct(*VERSION_COLUMNS)
    previous = col("previous")
    is_revision = (delivery > previous) & (col("cameras") != previous["cameras"])
    version_starts = add_running_aggs(
        candidates, previous=skew.max_before(delivery)
    ).filter(previous.isNull() | is_revision)
    is_current = isnull("replaced_at")
    is_on_time = is_current | (col("last_tile.received_at") < col("replaced_at"))
    completes = col("last_tile").isNotNull() & is_on_time
    emission_count = col("emitted") + completes.cast("int")
    versions = add_running_aggs(
        version_starts.drop("previous"), replaced_at=skew.min_after(col("received_at"))
    )
    return add_running_aggs(versions, earlier=skew.sum_before(emission_count)).select(
        *MANIFEST_KEY,
        *VERSION_COLUMNS,
        "last_tile",
        (col("earlier") + emission_count).cast("int").alias("emission_no"),
        completes.alias("completes"),
        (is_current & ~col("expiring").eqNullSafe(True)).alias("remains"),
    )
