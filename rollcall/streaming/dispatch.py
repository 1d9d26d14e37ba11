"""Route ingested rows to micro-batches or side outputs, and add the control rows that drive expiry.

Spark applies a watermark one micro-batch after observing it, so the *heartbeat* carrying a batch's
clock progress is sent in the preceding batch. A timestamp's state is then evicted in the same
micro-batch that advances the feeds past its deadline.

An aggregation in update mode emits nothing when it evicts a key. The manifests in that micro-batch
are therefore flagged as ``expiring``, and each earlier manifest schedules an event-time *timer* for
it, represented as an ``alarm`` row. Timers that are not yet due carry over to the next ingest.

A timestamp without a timer has all its rows in the batch in which it expires. It is *transient* and
needs no state, so its rows can bypass the stream and use a batch join. In a backlog, this applies
to nearly every row.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    raise_error,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from rollcall.functions.arrays import count_below
from rollcall.functions.records import is_from_feed, has_join_keys
from rollcall.functions.times import to_millis, period_start, add_duration
from rollcall.operators.skew import skew_aware_join
from rollcall.schemas import LOG_COLUMNS, LOG_SCHEMA, MANIFEST_KEY
from rollcall.streaming.deadline import Deadline
from rollcall.streaming.timetable import PeriodStats, ScheduledBatch

QUARANTINE = "quarantine"
LATE = "late"
PENDING_TIMERS = "alarms"
TRANSIENT = "beside"
# Broadcast up to this many stateful timestamps to avoid shuffling the rows.
MAX_BROADCAST_TIMESTAMPS = 500_000

TIMER_SCHEMA = "alarm struct<ts: timestamp, cube_id: string>"
BATCH_SCHEMA = (
    f"{LOG_SCHEMA}, portion long, progress timestamp, expiring boolean, {TIMER_SCHEMA}"
)
SCHEDULE_SCHEMA = pa.schema(
    dict.fromkeys(("beginning", "portion", "before", "reached"), pa.int64())
    | {"ended": pa.list_(pa.string())}
)


def periods_of(df: DataFrame, feeds: Sequence[str]) -> list[PeriodStats]:
    """Collect the row count and each feed's maximum ``reading`` per period ``beginning``."""
    max_clock_exprs = (
        F.max(when(is_from_feed(feed), unix_millis("reading"))) for feed in feeds
    )
    period_rows = df.groupBy("beginning").agg(F.count("*"), *max_clock_exprs).collect()
    return [
        PeriodStats(
            start_ms,
            count,
            {feed: ms for feed, ms in zip(feeds, max_clocks) if ms is not None},
        )
        for start_ms, count, *max_clocks in sorted(period_rows)
    ]


@dataclass(frozen=True)
class Dispatcher:
    """Routes the rows of one ingest according to the schedule in ``turns``.

    ``reached`` maps each batch ID, in ascending order, to the feeds' progress after that batch.
    """

    turns: Sequence[ScheduledBatch]
    reached: Mapping[int, int]
    deadline: Deadline | None
    window: timedelta | None = None

    def send(self, df: DataFrame) -> DataFrame:
        """Assign each row a batch ID (``portion``) and a destination partition (``to``)."""
        schedule_rows = [
            entry._asdict() | {"reached": self.reached[entry.portion]}
            for entry in self.turns
        ]
        schedule_df = df.sparkSession.createDataFrame(
            pa.Table.from_pylist(schedule_rows, SCHEDULE_SCHEMA)
        )
        is_late = is_expiring = lit(False)
        if deadline := self.deadline:
            is_overdue = ~deadline.admits() | deadline.has_expired(col("before"))
            is_late = has_join_keys() & (
                is_overdue | array_contains("ended", col("feed"))
            )
            expiry_base_time = (
                add_duration(period_start("ts", self.window), self.window)
                if self.window
                else "ts"
            )
            is_expiring = deadline.has_expired(col("reached"), expiry_base_time)
        destination = coalesce(
            when(col("reason").isNotNull(), QUARANTINE).when(is_late, LATE),
            col("portion").cast("string"),
            raise_error(lit("the rows of a delivery changed while it was being taken")),
        )
        return df.join(broadcast(schedule_df), "beginning", "left").select(
            *LOG_COLUMNS,
            "line",
            "reason",
            "portion",
            is_expiring.alias("expiring"),
            destination.alias("to"),
        )

    def alarms(self, timers_df: DataFrame) -> DataFrame:
        """Route each timer to the first batch past its deadline, or leave it pending."""
        timeline_json = json.dumps(
            [{"portion": batch_id, "ms": ms} for batch_id, ms in self.reached.items()]
        )
        timeline = from_json(
            lit(timeline_json), "array<struct<portion: long, ms: long>>"
        )
        expiry_ms = unix_millis("alarm.ts") + to_millis(self.deadline.allowance) + 1
        due_batch_id = get(timeline, count_below(timeline, "ms", expiry_ms))["portion"]
        return timers_df.withColumns(
            {"portion": due_batch_id, "expiring": lit(True)}
        ).withColumn("to", coalesce(col("portion").cast("string"), lit(PENDING_TIMERS)))

    def heartbeats(self, spark: SparkSession) -> DataFrame:
        """Create one heartbeat per batch, carrying the ``progress`` that the next batch reaches."""
        next_progress = [
            self.reached.get(batch_id + 1, progress_ms)
            for batch_id, progress_ms in self.reached.items()
        ]
        heartbeats_df = spark.createDataFrame(
            pa.table({"portion": list(self.reached), "progress": next_progress})
        )
        return heartbeats_df.withColumns(
            {
                "progress": timestamp_millis("progress"),
                "to": col("portion").cast("string"),
            }
        )


def get_pending_timers(routed_df: DataFrame) -> DataFrame:
    """Return a timer for each row whose state outlives its batch. Arrivals have a null cube ID."""
    return routed_df.filter(_is_joinable() & ~col("expiring")).select(
        struct(*MANIFEST_KEY).alias("alarm")
    )


def route_transient_rows(routed_df: DataFrame, stateful_ts_df: DataFrame) -> DataFrame:
    """Reroute joinable rows whose timestamp needs no state to their batch's transient partition."""
    lookup_df = stateful_ts_df.withColumn("is_held", lit(True))
    can_broadcast = stateful_ts_df.count() <= MAX_BROADCAST_TIMESTAMPS
    flagged_df = skew_aware_join(
        routed_df, broadcast(lookup_df) if can_broadcast else lookup_df, ["ts"], "left"
    )
    transient_destination = when(
        _is_joinable() & isnull("is_held"), concat(lit(TRANSIENT), "to")
    )
    return flagged_df.withColumn("to", transient_destination.otherwise(col("to"))).drop(
        "is_held"
    )


def _is_joinable() -> Column:
    return has_join_keys() & (col("to") != LATE)
