"""Find camera pairs that are repeatedly missing together, which suggests a shared fault.

The search is exact, but avoids generating every pair of cameras in a single mass failure. Lists of
missing cameras are ranked by size. A qualifying pair co-occurs in lists at two timestamps, so for
the lower-ranked list both cameras have a higher-ranked one at another timestamp. Each camera
therefore generates candidates only from lists ranked at or below its ``runner_up``: its
highest-ranked list outside ``top_ts``, the timestamp of its top-ranked list. Co-occurrences skipped
by this pruning are then looked up for the candidate pairs only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    struct,
    when,
)

from rollcall.functions.records import has_status
from rollcall.operators.skew import explode_salts, salt_for, skew_aware_join
from rollcall.schemas import INCOMPLETE, MANIFEST_KEY, TILE_KEY
from rollcall.sources.scratch import materialize


def find_co_failing_pairs(verdicts: DataFrame) -> DataFrame:
    """Return camera pairs that were missing from the same manifest at two or more timestamps.

    ``together`` counts those timestamps. ``overlap_share`` divides that count by the number of
    timestamps at which either camera was missing.
    """
    missing_lists = verdicts.filter(has_status(INCOMPLETE)).groupBy("ts", "missing")
    misses = materialize(
        missing_lists.agg(F.min("cube_id").alias("cube_id")).select(
            *MANIFEST_KEY,
            F.size("missing").alias("size"),
            explode("missing").alias("camera_id")
        )
    )
    candidates = materialize(
        _find_candidate_pairs(misses, materialize(_summarize_camera_misses(misses)))
    )
    together = col("together")
    missed_a = col("a.missed")
    missed_b = col("b.missed")
    return (
        candidates.unionByName(_add_top_instant_counts(candidates, misses))
        .groupBy("a", "b")
        .agg(F.sum(together).alias("together"))
        .filter(together >= 2)
        .select(
            col("a.camera_id").alias("camera_a"),
            col("b.camera_id").alias("camera_b"),
            together,
            missed_a.alias("missed_a"),
            missed_b.alias("missed_b"),
            (together / (missed_a + missed_b - together)).alias("overlap_share"),
        )
    )


def _rank() -> Column:
    return struct("size", *MANIFEST_KEY)


def _summarize_camera_misses(misses: DataFrame) -> DataFrame:
    """Compute each camera's ``missed`` timestamp count, ``lists`` count, ``top_ts`` and ``runner_up``."""
    tile_stats = misses.groupBy(*TILE_KEY).agg(
        count("*").alias("lists"), F.max(_rank()).alias("rank")
    )
    camera_stats = tile_stats.groupBy("camera_id").agg(
        count("*").alias("missed"),
        F.sum("lists").alias("lists"),
        F.max("rank")["ts"].alias("top_ts"),
    )
    return (
        skew_aware_join(tile_stats.drop("lists"), camera_stats, ["camera_id"])
        .filter(col("ts") != col("top_ts"))
        .groupBy(*camera_stats.columns)
        .agg(F.max("rank").alias("runner_up"))
    )


def _find_candidate_pairs(misses: DataFrame, cameras: DataFrame) -> DataFrame:
    """Pair camera summaries as ``a`` and ``b``, counting co-failures outside either's ``top_ts``."""
    size, ts = col("size"), col("ts")
    pruned_misses = skew_aware_join(
        misses.filter(size > 1), cameras, ["camera_id"]
    ).filter(_rank() <= col("runner_up"))

    def build_join_side(salt: Column, alias: str) -> DataFrame:
        camera = struct("camera_id", "missed", "lists", "top_ts").alias(alias)
        return pruned_misses.select(*MANIFEST_KEY, salt.alias("lane"), camera)

    non_top_ts = when((ts != col("a.top_ts")) & (ts != col("b.top_ts")), ts)
    return (
        build_join_side(explode_salts(size), "a")
        .join(
            build_join_side(salt_for("camera_id", size), "b"), [*MANIFEST_KEY, "lane"]
        )
        .filter(col("a.camera_id") < col("b.camera_id"))
        .groupBy("a", "b")
        .agg(count_distinct(non_top_ts).alias("together"))
    )


def _add_top_instant_counts(pairs: DataFrame, misses: DataFrame) -> DataFrame:
    """Count each pair's additional co-failures at the ``top_ts`` of either camera.

    The camera that appears in fewer lists drives the join; its lists are probed for the other one.
    """
    a_is_rarer = col("a.lists") <= col("b.lists")
    probes = pairs.select(
        "a",
        "b",
        explode(array_distinct(array("a.top_ts", "b.top_ts"))).alias("ts"),
        when(a_is_rarer, col("a")).otherwise(col("b"))["camera_id"].alias("camera_id"),
        when(a_is_rarer, col("b")).otherwise(col("a"))["camera_id"].alias("other_id"),
    )
    other_misses = misses.withColumnRenamed("camera_id", "other_id")
    return (
        probes.join(misses, list(TILE_KEY))
        .join(other_misses, [*MANIFEST_KEY, "other_id"], "left_semi")
        .groupBy("a", "b")
        .agg(count_distinct("ts").alias("together"))
    )
