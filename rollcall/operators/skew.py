"""Skew-tolerant joins, running aggregates and quantiles.

A window partitioned by key sends all of a hot key's rows to one task. These operators split each
key into ordered blocks, process the blocks in parallel, and share only partial aggregates between
them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rollcall.functions.times import (
    to_millis,
    millis_between,
    period_index,
    add_duration,
)
from rollcall.sources.scratch import materialize

LANE_ROWS = 1024
QUANTILE_BUCKET_BITS = 14
LOOKBACKS_PER_BLOCK = 60
# The number of rows one task can sort or aggregate in memory, and the minimum that justifies a task.
TASK_ROWS = 500_000
MIN_TASK_ROWS = 10_000


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed to use all cores where worthwhile, with at most ``TASK_ROWS`` each."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_TASK_ROWS
    )
    return max(useful_parallelism, row_count // TASK_ROWS + 1)


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, so that Spark can split a hot key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which is not true of a table just aggregated on the join key. Adding the key's hash to
    the join key forces that shuffle, and lets both sorts compare an integer before any strings.
    """
    left, right = (
        side.withColumn("_key_hash", F.hash(*on)) for side in (rows, lookup_df)
    )
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def salt_for(member: Column | str, group_size: Column) -> Column:
    """Return a member's salt, which splits its group into buckets of about ``LANE_ROWS`` rows."""
    return pmod(xxhash64(member), ceil(group_size / LANE_ROWS))


def explode_salts(group_size: Column) -> Column:
    """Generate one row per salt value of a group, to join against :func:`salt_for`."""
    return explode(sequence(lit(0), ceil(group_size / LANE_ROWS) - 1))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before, or strictly after, the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, partition_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Aggregate ``value`` over the preceding or following rows of the window partition."""
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def max_before(value: Column) -> RunningAggregate:
    """Return the running maximum over preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Return the running minimum over following rows, or null if there are none."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def sum_before(value: Column) -> RunningAggregate:
    """Return the running sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    tasks: int | None = None,
    **folds: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate in ``folds``, computed per key in ``order``.

    ``block`` must be non-decreasing in that order, such as a timestamp truncated to the hour. A
    task holds one block of a key, or one summary row for each of the key's blocks. Keys and blocks
    must not be null. The input is read twice, so it is materialized first. ``tasks`` overrides the
    session's number of shuffle partitions.
    """
    blocked = materialize(rows).withColumn("_block", block)
    block_key = [*keys, "_block"]
    block_totals = blocked.groupBy(*block_key).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in folds.items())
    )
    cross_block_aggs = struct(
        *(
            agg.over(col(name), keys, ["_block"]).alias(name)
            for name, agg in folds.items()
        )
    )
    merged_aggs = {
        name: agg.merge(col("_outside")[name], agg.over(agg.value, block_key, order))
        for name, agg in folds.items()
    }
    partitioned = blocked.repartition(tasks, *block_key) if tasks else blocked
    return (
        partitioned.join(
            block_totals.select(*block_key, cross_block_aggs.alias("_outside")),
            block_key,
        )
        .withColumns(merged_aggs)
        .drop("_block", "_outside")
    )


def scan_in_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tasks: int | None = None,
    **folds: RunningAggregate,
) -> DataFrame:
    """Run :func:`with_running_aggregates` on equal-sized range partitions, so any burst is split.

    Rows that tie on ``order`` are processed in arbitrary order.
    """
    partitioned = range_partition(rows, *keys, *order, tasks=tasks)
    with_partition_id = partitioned.withColumn("_range", spark_partition_id())
    return with_running_aggregates(
        with_partition_id, keys, order, col("_range"), tasks, **folds
    ).drop("_range")


def scan_whole_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **folds: RunningAggregate,
) -> DataFrame:
    """Compute the same result as :func:`with_running_aggregates` in a single pass.

    Use only when every key has been measured to have few rows.
    """
    window_aggs = {
        name: agg.over(agg.value, keys, order) for name, agg in folds.items()
    }
    return rows.withColumns(
        {name: folds[name].merge(lit(None), window_aggs[name]) for name in folds}
    )


def range_partition(
    rows: DataFrame, *order: str, tasks: int | None = None
) -> DataFrame:
    """Range-partition ``rows`` in ascending order, breaking ties by source partition ID."""
    with_origin = rows.withColumn("_origin", spark_partition_id())
    partition_args = [tasks] if tasks else []
    return with_origin.repartitionByRange(*partition_args, *order, "_origin").drop(
        "_origin"
    )


def with_previous(
    rows: DataFrame, key: str, lookback: timedelta, *extra_cols: str
) -> DataFrame:
    """Add ``previous``: the ``ts`` and ``extra_cols`` of the key's prior row, if within ``lookback``.

    Rows must be unique on ``(key, ts)``. They are bucketed into time blocks, and those at the end
    of a block are replicated into the next one, so a single shuffle is enough.
    """
    block_length = lookback * LOOKBACKS_PER_BLOCK
    own_block = period_index("ts", block_length)
    blocks = sequence(
        own_block, period_index(add_duration("ts", lookback), block_length)
    )
    previous_row = lag(struct("ts", *extra_cols)).over(
        Window.partitionBy(key, "_block").orderBy("ts")
    )
    within_lookback = millis_between("previous.ts", "ts") <= to_millis(lookback)
    return (
        rows.withColumn("_block", explode(blocks))
        .withColumn("previous", previous_row)
        .filter(col("_block") == own_block)
        .withColumn("previous", when(within_lookback, col("previous")))
        .drop("_block")
    )


def ceil_share(count: Column, fraction: Fraction) -> Column:
    """Return ``count * fraction``, rounded up to an integer."""
    return ceil(count.cast("long") * fraction.numerator / fraction.denominator)


def exact_quantile(
    rows: DataFrame, key: str, value_col: str, probability: Fraction
) -> DataFrame:
    """Compute the exact nearest-rank quantile of the integer column ``value_col`` per key.

    A coarse histogram locates the bucket containing the target rank, and only that bucket's
    distinct values are sorted. Returns the key, ``quantile`` and ``value_count``.
    """
    bucketed = rows.select(
        key, value_col, shiftright(value_col, QUANTILE_BUCKET_BITS).alias("_bucket")
    )
    frequency, rank = col("count"), col("_rank")

    def filter_to_rank(counts: DataFrame, order: str) -> DataFrame:
        count_below = (
            F.sum(frequency).over(Window.partitionBy(key).orderBy(order)) - frequency
        )
        return counts.withColumn("_rank", rank - count_below).filter(
            rank.between(1, frequency)
        )

    histogram = (
        bucketed.groupBy(key, "_bucket")
        .count()
        .withColumn("value_count", F.sum(frequency).over(Window.partitionBy(key)))
        .withColumn("_rank", ceil_share(col("value_count"), probability))
    )
    target_buckets = filter_to_rank(histogram, "_bucket").drop("count")
    candidates = (
        bucketed.groupBy(key, "_bucket", value_col)
        .count()
        .join(target_buckets, [key, "_bucket"])
    )
    return filter_to_rank(candidates, value_col).select(
        key, col(value_col).alias("quantile"), "value_count"
    )
