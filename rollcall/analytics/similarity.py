"""Set similarity join to find pairs of cubes that require nearly the same cameras.

The search is exact and uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008): two similar sets must share one of their least frequent cameras. A
camera listed by half of all cubes therefore does not turn them all into candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rollcall.operators.join import explode_camera_lists
from rollcall.operators.skew import (
    explode_salts,
    salt_for,
    skew_aware_join,
    with_running_aggregates,
    ceil_share,
    sum_before,
)
from rollcall.sources.scratch import materialize

# Number of hash buckets for ranking equally frequent cameras, so a huge set is split across tasks.
TIE_BLOCKS = 256


def find_similar_cubes(
    manifests: DataFrame, threshold: Fraction = Fraction(3, 4)
) -> DataFrame:
    """Return all cube pairs whose camera sets have a Jaccard similarity of at least ``threshold``.

    A cube's set is the union of cameras over the latest version of each of its manifests. Identical
    sets, identified by size and a 128-bit fingerprint, are deduplicated before the search.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    cube_cameras = materialize(
        explode_camera_lists(manifests).select("cube_id", "camera_id").distinct()
    )
    hashes = (
        bit_xor(xxhash64(lit(seed), "camera_id")).alias(f"h{seed}") for seed in (0, 1)
    )
    cubes = materialize(
        cube_cameras.groupBy("cube_id").agg(
            struct(count("*").alias("size"), *hashes).alias("set")
        )
    )
    distinct_sets = cubes.groupBy("set").agg(
        F.min("cube_id").alias("cube_id"), count("*").alias("cubes")
    )
    members = materialize(
        skew_aware_join(cube_cameras, distinct_sets, ["cube_id"]).select(
            "set", "camera_id"
        )
    )

    similar_pairs = (
        _find_candidate_set_pairs(members, threshold)
        .join(members.withColumnRenamed("set", "set_a"), "set_a")
        .join(members.withColumnRenamed("set", "set_b"), ["set_b", "camera_id"])
        .groupBy("set_a", "set_b")
        .agg(count("*").alias("shared_cameras"))
        .filter(col("shared_cameras") >= ceil_share(_union_size(), threshold))
    )
    identical_pairs = distinct_sets.filter(col("cubes") > 1).select(
        "set", "set", "set.size"
    )
    return _expand_to_cube_pairs(
        similar_pairs.union(identical_pairs), cubes, distinct_sets.drop("cube_id")
    ).select(
        least("cube_a", "cube_b").alias("cube_a"),
        greatest("cube_a", "cube_b").alias("cube_b"),
        "shared_cameras",
        (col("shared_cameras") / _union_size()).alias("similarity"),
    )


def _find_candidate_set_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct sets, smaller first, whose prefixes (rarest cameras) overlap."""
    size = col("set.size")
    suffix_size = col("rest")
    frequency = col("popularity")
    prefixes = materialize(
        _rank_cameras_by_frequency(members).filter(
            suffix_size >= ceil_share(size, threshold)
        )
    )

    def build_join_side(df: DataFrame, salt: Column, side: str) -> DataFrame:
        renames = {"set": f"set_{side}", "rest": f"rest_{side}"}
        return df.select("camera_id", salt.alias("lane"), *renames).withColumnsRenamed(
            renames
        )

    # The overlap must cover a larger fraction of the smaller set, so its prefix can be shorter.
    short_prefixes = prefixes.filter(
        suffix_size >= ceil_share(size, 2 * threshold / (1 + threshold))
    )
    min_overlap = ceil_share(
        col("set_a.size") + col("set_b.size"), threshold / (1 + threshold)
    )
    return (
        build_join_side(short_prefixes, explode_salts(frequency), "a")
        .join(
            build_join_side(prefixes, salt_for("set", frequency), "b"),
            ["camera_id", "lane"],
        )
        .filter(
            (col("set_a") < col("set_b")) & (least("rest_a", "rest_b") >= min_overlap)
        )
        .select("set_a", "set_b")
        .distinct()
    )


def _rank_cameras_by_frequency(members: DataFrame) -> DataFrame:
    """Add each camera's frequency (``popularity``) and suffix size (``rest``).

    The suffix is the camera plus all that follow it when its set is sorted by ascending frequency.
    """
    frequencies = members.groupBy("camera_id").agg(count("*").alias("popularity"))
    # All sets must use the same global camera ordering, so the sort key cannot depend on the set.
    block = struct(
        "popularity", pmod(F.hash("camera_id"), lit(TIE_BLOCKS)).alias("tie")
    )
    with_frequency = skew_aware_join(members, frequencies, ["camera_id"])
    ranked = with_running_aggregates(
        with_frequency, ["set"], ["camera_id"], block, rarer=sum_before(lit(1))
    )
    return ranked.select(
        *with_frequency.columns, (col("set.size") - col("rarer")).alias("rest")
    )


def _expand_to_cube_pairs(
    set_pairs: DataFrame, cubes: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Expand set pairs into cube pairs, salting the join to spread sets with many cubes over tasks."""
    salted_cubes = skew_aware_join(cubes, distinct_sets, ["set"]).select(
        "set", salt_for("cube_id", col("cubes")).alias("lane"), "cube_id"
    )
    pairs = set_pairs
    for side in "ab":
        renames = {"set": f"set_{side}", "cube_id": f"cube_{side}"}
        pairs = (
            skew_aware_join(
                pairs, distinct_sets.withColumnsRenamed(renames), [f"set_{side}"]
            )
            .withColumn("lane", explode_salts(col("cubes")))
            .join(salted_cubes.withColumnsRenamed(renames), [f"set_{side}", "lane"])
            .drop("cubes", "lane")
        )
    return pairs.filter(
        (col("set_a") != col("set_b")) | (col("cube_a") < col("cube_b"))
    )


def _union_size() -> Column:
    return col("set_a.size") + col("set_b.size") - col("shared_cameras")
