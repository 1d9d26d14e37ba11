"""Single-shuffle completion join for timestamps that are not skewed.

A camera list and its tiles share a timestamp. After repartitioning by timestamp, each task can
explode the lists into entries, match them and reaggregate them locally, so no entry is shuffled.
A hot timestamp would overload its task, so it is joined on the tile key instead. Measuring skew
scans both inputs when the plan is built, so they should be materialized tables.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnull,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from rollcall.functions.records import sort_prefix
from rollcall.operators.skew import skew_aware_join, estimate_task_count
from rollcall.schemas import TILE_KEY
from rollcall.sources.tables import union_by_name

# A timestamp is hot if its total number of lists, entries and arrivals exceeds this threshold.
BUSY_ROWS = 50_000
# With more hot timestamps than this, all timestamps fall back to the join on the tile key.
MAX_BUSY_INSTANTS = 10_000
# Memory multiplier for a timestamp with no arrivals, where every entry is unmatched.
UNMATCHED_LOAD_FACTOR = 2


def match_by_instant(
    camera_lists: DataFrame,
    arrivals: DataFrame,
    aggregate_matches: Callable[[DataFrame], DataFrame],
    **aggregates: Callable[[str], Column],
) -> DataFrame:
    """Match the entries of cleaned ``camera_lists`` to cleaned ``arrivals`` and aggregate them.

    ``aggregate_matches`` receives one row per list, with a null ``camera_id``, and one row per
    entry, with null ``cameras``. Each entry also carries the minimum of every non-key arrival
    column, or null if no arrival matches; ``aggregates`` overrides that function per column.
    ``aggregate_matches`` must not combine rows from different timestamps.
    """
    agg_exprs = {
        name: aggregates.get(name, F.min)(name)
        for name in arrivals.drop(*TILE_KEY).columns
    }
    combined_df = union_by_name(camera_lists, arrivals)
    is_hot, num_tasks = _measure_instant_skew(combined_df)

    is_list = col("cameras").isNotNull()
    empty_cameras = array().cast("array<string>")
    # arrays_zip pads the shorter array with nulls, which avoids copying the list to every entry.
    zipped = arrays_zip(
        concat(array("camera_id"), coalesce("cameras", empty_cameras)), array("cameras")
    )
    passthrough_cols = combined_df.drop("camera_id", "cameras").columns
    non_skewed_df = aggregate_matches(
        (combined_df if is_hot is None else combined_df.filter(~is_hot))
        .repartition(num_tasks, "ts")
        .select(
            *passthrough_cols,
            is_list.alias("_is_list"),
            inline(zipped).alias("camera_id", "cameras"),
        )
        .withColumn("_tile_code", sort_prefix("camera_id"))
        .withColumns(
            {name: expr.over(_tile_window()) for name, expr in agg_exprs.items()}
        )
        .filter("_is_list")
        .select(*combined_df.columns)
    )
    if is_hot is None:
        return non_skewed_df

    hot_lists = camera_lists.filter(is_hot)
    entries = hot_lists.withColumn("camera_id", explode("cameras")).drop("cameras")
    tile_aggs = (expr.alias(name) for name, expr in agg_exprs.items())
    tiles = arrivals.filter(is_hot).groupBy(*TILE_KEY).agg(*tile_aggs)
    skewed_df = aggregate_matches(
        union_by_name(hot_lists, skew_aware_join(entries, tiles, TILE_KEY, "left"))
    )
    return non_skewed_df.unionByName(skewed_df)


def _tile_window() -> WindowSpec:
    """Return a per-tile window.

    The sort prefix comes first, so the sort compares numbers and keeps timestamps in order.
    """
    return Window.partitionBy("_tile_code", *TILE_KEY)


def _measure_instant_skew(combined_df: DataFrame) -> tuple[Column | None, int]:
    """Return a predicate for hot timestamps (None if there are none) and a task count for the rest."""
    row_count = F.sum(zeroifnull(array_size("cameras")) + 1).alias("weight")
    hot_ts = when(col("weight") > BUSY_ROWS, unix_micros("ts"))
    load = (
        F.min(when(isnull("cameras"), 1).otherwise(UNMATCHED_LOAD_FACTOR)) * row_count
    )
    totals = (
        combined_df.groupBy("ts")
        .agg(row_count, load.alias("load"))
        .groupBy(hot_ts)
        .sum("load")
    )
    hot_loads = dict(totals.coalesce(1).take(MAX_BUSY_INSTANTS + 1))
    if len(hot_loads) > MAX_BUSY_INSTANTS:
        return lit(True), 1
    num_tasks = estimate_task_count(combined_df.sparkSession, hot_loads.pop(None, 0))
    return unix_micros("ts").isin(list(hot_loads)) if hot_loads else None, num_tasks
