"""Expiry deadlines for event timestamps, and the watermark that enforces them in Spark."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis, when, window

from rollcall.functions.records import has_join_keys
from rollcall.functions.times import (
    MILLISECOND,
    to_interval_string,
    to_millis,
    is_received_within,
    add_duration,
)
from rollcall.schemas import DEFAULT_WAIT, FEEDS

# Later than any timestamp that the input line format can represent.
END_OF_TIME_MS = 10**15
START_OF_TIME_MS = -END_OF_TIME_MS
# Spark's watermark starts at the Unix epoch and drops rows at or before it. Timestamps are shifted
# forward by this offset for watermarking, which covers all dates since year 0.
WATERMARK_OFFSET = timedelta(days=1_000_000)


class ProgressClock(StrEnum):
    """The time source used to measure a feed's progress."""

    # The feed's maximum ``received_at``. Results are then independent of batch boundaries.
    RECEIPT = "receipt"
    # The feed's maximum ``ts``, for feeds without reliable receipt times.
    EVENT = "event"


@dataclass(frozen=True)
class Deadline:
    """Expires a timestamp once the clocks of all ``feeds`` are strictly past ``ts + wait``.

    ``disorder`` extends the deadline for feeds that deliver out of order.
    """

    wait: timedelta = DEFAULT_WAIT
    clock: ProgressClock = ProgressClock.RECEIPT
    disorder: timedelta = timedelta(0)
    feeds: Sequence[str] = FEEDS

    def __post_init__(self):
        if min(self.wait, self.disorder) < timedelta(0):
            raise ValueError(
                "neither the wait nor the allowed disorder can be negative"
            )

    @property
    def allowance(self) -> timedelta:
        """The total allowed lateness before a timestamp expires."""
        return self.wait + self.disorder

    def reading(self) -> Column:
        """Return the feed clock value of a log row, or null if the row provides none."""
        if self.clock == ProgressClock.RECEIPT:
            return col("received_at")
        return when(has_join_keys(), col("ts"))

    def admits(self) -> Column:
        """Return whether a row is on time, based only on its own columns."""
        return (
            is_received_within(self.allowance)
            if self.clock == ProgressClock.RECEIPT
            else lit(True)
        )

    def has_expired(
        self, progress_ms: Column, event_time: Column | str = "ts"
    ) -> Column:
        """Return whether ``event_time`` has expired with the slowest clock at ``progress_ms``."""
        return progress_ms - unix_millis(event_time) > to_millis(self.allowance)

    def watermarked(self, df: DataFrame, log_df: DataFrame) -> DataFrame:
        """Add a watermarked ``mark`` column to ``df``, so that state keyed by it is evicted.

        The watermark tracks ``progress`` in the log's heartbeats through a union branch that emits
        no rows, so neither filters on ``df`` nor a far-future ``ts`` affect it. The allowance must
        be part of the watermark delay because Spark drops rows behind the watermark. The extra
        millisecond makes the deadline comparison strict.
        """
        max_watermark_time = add_duration(
            timestamp_millis(lit(END_OF_TIME_MS)), WATERMARK_OFFSET
        )
        return (
            log_df.filter(col("progress").isNotNull())
            .select(to_watermark_time("progress"))
            .withWatermark("mark", to_interval_string(self.allowance + MILLISECOND))
            .filter(col("mark") > max_watermark_time)
            .unionByName(
                df.select(to_watermark_time("ts"), "*"), allowMissingColumns=True
            )
        )


def to_watermark_time(time_column: str) -> Column:
    """Shift a timestamp column by ``WATERMARK_OFFSET`` and alias it as ``mark``."""
    return add_duration(time_column, WATERMARK_OFFSET).alias("mark")


def watermark_window(duration: timedelta, slide: timedelta | None = None) -> Column:
    """Build time windows over ``mark`` that group rows like the same windows over ``ts``."""
    slide = slide or duration
    return window(
        "mark",
        to_interval_string(duration),
        to_interval_string(slide),
        to_interval_string(WATERMARK_OFFSET % slide),
    )


def window_start() -> Column:
    """Return the start of a :func:`watermark_window` in unshifted event time."""
    return add_duration("window.start", -WATERMARK_OFFSET)
