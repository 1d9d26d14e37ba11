"""Feed health metrics: rejected records, duplicates, out-of-order data, stalls and bursts.

``log`` is the union of both feeds, as built by ``merge_feeds``. Within a feed, rows with the same
``seq`` are exact duplicates.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from rollcall.functions.records import is_from_feed, has_join_keys, subject_id
from rollcall.functions.times import (
    HOUR,
    MINUTE,
    to_millis,
    millis_between,
    period_index,
    period_start,
    is_received_within,
)
from rollcall.operators.feeds import clean_arrivals
from rollcall.operators.skew import (
    max_before,
    min_after,
    with_running_aggregates,
    scan_in_ranges,
    estimate_task_count,
)
from rollcall.schemas import ARRIVAL, DEFAULT_WAIT, FEEDS, MANIFEST, TILE_KEY

# Inclusive upper bound, in seconds, of each bucket in the lag histogram.
LAG_BUCKETS = {"in_order": 0, "to_10s": 10, "to_60s": 60, "to_25min": 1500}
OVERFLOW_BUCKET = "beyond"
BLOCKS_PER_TASK = 1024


def build_quality_report(
    parsed_lines: DataFrame, wait: timedelta = DEFAULT_WAIT
) -> DataFrame:
    """Count rejected, late and duplicate lines per feed and UTC hour of receipt.

    For each key, one valid line in its earliest hour is the original; the rest are duplicates.
    """
    dedup_key = ("feed", "ts", "subject_id")
    line_count = col("lines")
    is_valid = col("ts").isNotNull()
    in_first_hour = col("hour_start") == F.min("hour_start").over(
        Window.partitionBy(*dedup_key)
    )
    return (
        parsed_lines.withColumn("subject_id", subject_id())
        .groupBy(*dedup_key, period_start("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("lines"), count_if(~is_received_within(wait)).alias("late")
        )
        .withColumn(
            "repeated",
            when(is_valid, line_count - in_first_hour.cast("int")).otherwise(0),
        )
        .groupBy("feed", "hour_start")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum(when(is_valid, 0).otherwise(line_count)).alias("rejected"),
            F.sum("late").alias("late"),
            F.sum("repeated").alias("repeated"),
        )
        .withColumn("rejected_share", col("rejected") / col("line_count"))
    )


def find_duplicate_deliveries(arrivals: DataFrame) -> DataFrame:
    """Find cameras with duplicate tiles: ``retries`` have a new ``seq``, ``replays`` reuse one.

    Nearly all rows are distinct, so map-side aggregation would hold a whole input split in memory.
    Rows are first repartitioned into fixed-size partitions, salted to spread out a tile's retries.
    """
    deliveries = clean_arrivals(arrivals)
    num_partitions = estimate_task_count(arrivals.sparkSession, deliveries.count())
    return (
        deliveries.withColumn(
            "lane", pmod(xxhash64("seq"), lit(num_partitions)).cast("int")
        )
        .repartition(num_partitions, *TILE_KEY, "lane")
        .groupBy(*TILE_KEY, "lane")
        .agg(count("*").alias("rows"), count_distinct("seq").alias("deliveries"))
        .repartition(num_partitions, *TILE_KEY)
        .groupBy(*TILE_KEY)
        .agg(F.sum("rows").alias("rows"), F.sum("deliveries").alias("deliveries"))
        .groupBy("camera_id")
        .agg(
            count("*").alias("tiles"),
            F.sum(col("deliveries") - 1).alias("retries"),
            F.sum(col("rows") - col("deliveries")).alias("replays"),
            F.max("rows").alias("max_copies"),
        )
        .filter(col("max_copies") > 1)
    )


def find_hot_instants(log: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` timestamps by row count across both feeds, with their share of rows."""
    valid_rows = log.filter(has_join_keys())
    sort_order = (desc("rows"), asc("ts"))
    return (
        valid_rows.groupBy("ts")
        .agg(
            count("*").alias("rows"),
            count("cube_id").alias("manifest_rows"),
            count("camera_id").alias("arrival_rows"),
            count_distinct("camera_id").alias("camera_count"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("rank_no"), "*")
        .withColumn("row_share", col("rows") / valid_rows.agg(count("*")).scalar())
        .drop("rows")
    )


def with_high_watermarks(log: DataFrame, *extra_cols: Column) -> DataFrame:
    """Deduplicate the log and add a high watermark column for each feed.

    The high watermark is the feed's maximum ``ts`` over all preceding rows, ordered by receipt time
    with manifests first. Rows are range-partitioned into equal sizes, so bursts do not cause skew.
    The partition count scales with the row count, which keeps per-task memory bounded.
    """
    is_arrival = is_from_feed(ARRIVAL).alias("is_arrival")
    deliveries = log.select("feed", "received_at", is_arrival, "seq", "ts", *extra_cols)
    order_cols = ["received_at", "is_arrival", "seq"]
    num_partitions = estimate_task_count(log.sparkSession, log.count())
    deduplicated = deliveries.repartition(
        num_partitions, *deliveries.columns
    ).distinct()
    watermarks = {
        feed: max_before(when(is_from_feed(feed), col("ts"))) for feed in FEEDS
    }
    return scan_in_ranges(deduplicated, [], order_cols, num_partitions, **watermarks)


def find_late_rows(log: DataFrame, wait: timedelta = DEFAULT_WAIT) -> DataFrame:
    """Return rows received after the high watermarks of both feeds had passed their deadline."""
    has_both_watermarks = col(MANIFEST).isNotNull() & col(ARRIVAL).isNotNull()
    min_watermark = when(has_both_watermarks, least(*FEEDS)).alias("progress_ts")
    return (
        with_high_watermarks(
            log.filter(has_join_keys()), subject_id().alias("subject_id")
        )
        .select("feed", "seq", "ts", "subject_id", min_watermark)
        .filter(millis_between("ts", "progress_ts") > to_millis(wait))
    )


def compute_lag_histogram(
    log: DataFrame, buckets: Mapping[str, int] = LAG_BUCKETS
) -> DataFrame:
    """Compute a histogram of how far rows lag behind their own feed's high watermark."""
    feed_watermark = when(is_from_feed(MANIFEST), col(MANIFEST)).otherwise(col(ARRIVAL))
    lag_s = unix_seconds(greatest(feed_watermark, "ts")) - unix_seconds("ts")
    sorted_buckets = sorted(buckets, key=buckets.get)
    bucket_cases = (
        when(col("lag_s") <= buckets[name], name) for name in sorted_buckets
    )
    feed_row_count = F.sum("row_count").over(Window.partitionBy("feed"))
    return (
        with_high_watermarks(log.filter(col("ts").isNotNull()))
        .withColumn("lag_s", lag_s)
        .groupBy("feed", coalesce(*bucket_cases, lit(OVERFLOW_BUCKET)).alias("bucket"))
        .agg(count("*").alias("row_count"), F.max("lag_s").alias("max_lag_s"))
        .withColumn("feed_share", col("row_count") / feed_row_count)
    )


def find_feed_stalls(log: DataFrame, threshold: timedelta = MINUTE) -> DataFrame:
    """Find intervals over ``threshold`` in which one feed was idle while the other kept delivering.

    Time is bucketed into blocks of that length. A stall cannot fit inside one block, so each feed's
    first and last receipt time per block are enough to find all stalls that overlap the block.
    """
    bucketed = log.select("feed", "seq", "received_at").withColumn(
        "block", period_index("received_at", threshold)
    )

    def when_silent_feed(column: str) -> Column:
        return when(col("feed") == col("silent_feed"), col(column))

    blocks = (
        bucketed.groupBy("block", "feed")
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        .withColumn("silent_feed", explode(lit(list(FEEDS))))
        .groupBy("silent_feed", "block")
        .agg(
            F.min(when_silent_feed("first")).alias("first"),
            F.max(when_silent_feed("last")).alias("last"),
        )
    )
    blocks_with_neighbours = with_running_aggregates(
        blocks,
        ["silent_feed"],
        ["block"],
        floor(col("block") / BLOCKS_PER_TASK),
        before=max_before(col("last")),
        after=min_after(col("first")),
    )

    def build_gap(start: Column, end: Column) -> Column:
        return struct(start.alias("silent_from"), end.alias("silent_to"))

    leading_gap = build_gap(col("before"), coalesce("first", "after"))
    trailing_gap = build_gap(col("last"), col("after"))
    gaps = inline(array(leading_gap, trailing_gap))
    stalls = blocks_with_neighbours.select("silent_feed", "block", gaps).filter(
        millis_between("silent_from", "silent_to") > to_millis(threshold)
    )
    received_at = col("received_at")
    return (
        bucketed.join(stalls, "block")
        .filter((col("silent_from") < received_at) & (received_at < col("silent_to")))
        .groupBy(col("silent_feed").alias("feed"), "silent_from", "silent_to")
        .agg(count_distinct("seq").alias("other_rows"))
    )
