"""Micro-batch scheduling and per-feed clock tracking for a delivery.

A delivery is split into time *periods*. The clocks advance from period to period, and this alone
determines which rows are late. Consecutive periods are packed into micro-batches (*portions*),
which affects only output latency. All times are in milliseconds since the epoch.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from rollcall.streaming.deadline import END_OF_TIME_MS, START_OF_TIME_MS

# A sentinel period before all others. Its micro-batch holds only the heartbeat for the next one.
INITIAL_PROGRESS_MS = START_OF_TIME_MS - 1


class PeriodStats(NamedTuple):
    """A period's row count and the maximum clock value of each feed that has rows in it."""

    beginning: int
    rows: int
    readings: Mapping[str, int]


class ScheduledBatch(NamedTuple):
    """A period's micro-batch, the minimum clock before and after it, and feeds already ended."""

    beginning: int
    portion: int
    before: int
    after: int
    ended: list[str]


@dataclass(frozen=True)
class BatchScheduler:
    """Assigns the periods of one delivery to micro-batches.

    A micro-batch accumulates periods until it has ``min_rows``, but never spans ``stop_before``. A
    feed ends at its time in ``ends`` or, if it is in ``closing``, after its last row in the
    delivery.
    """

    min_rows: int = 0
    stop_before: int = END_OF_TIME_MS
    ends: Mapping[str, int] = field(default_factory=dict)
    closing: Collection[str] = ()

    def schedule(
        self,
        periods: Sequence[PeriodStats],
        clocks: Mapping[str, int],
        first_batch_id: int,
    ) -> tuple[list[ScheduledBatch], dict[str, int]]:
        """Return the schedule for ``periods`` and the updated clocks.

        ``periods`` must be in ascending order. ``clocks`` may be empty.
        """
        if clocks:
            # Even an empty delivery can end a feed and therefore expire state.
            periods = periods or [PeriodStats(START_OF_TIME_MS, 0, {})]
            periods = [PeriodStats(INITIAL_PROGRESS_MS, self.min_rows, {}), *periods]
        last_seen = {
            feed: period.beginning for period in periods for feed in period.readings
        }
        clocks, scheduled = dict(clocks), []
        for (start, _, max_times), batch_id in zip(
            periods, self._pack(periods, first_batch_id)
        ):
            prev_progress, ended_feeds = progress(clocks), []
            for feed, clock in clocks.items():
                if clock == END_OF_TIME_MS or start >= self.ends.get(
                    feed, END_OF_TIME_MS
                ):
                    ended_feeds.append(feed)
                is_exhausted = start >= last_seen.get(feed, START_OF_TIME_MS)
                if feed in ended_feeds or (feed in self.closing and is_exhausted):
                    clocks[feed] = END_OF_TIME_MS
                else:
                    clocks[feed] = min(
                        max(clock, max_times.get(feed, clock)), END_OF_TIME_MS - 1
                    )
            scheduled.append(
                ScheduledBatch(
                    start, batch_id, prev_progress, progress(clocks), ended_feeds
                )
            )
        return scheduled, clocks

    def _pack(self, periods: Sequence[PeriodStats], first_batch_id: int) -> list[int]:
        batch_ids, row_count = [first_batch_id], 0
        for period, next_period in zip(periods, periods[1:]):
            row_count += period.rows
            crosses_stop = period.beginning < self.stop_before <= next_period.beginning
            if row_count >= self.min_rows or crosses_stop:
                batch_ids.append(batch_ids[-1] + 1)
                row_count = 0
            else:
                batch_ids.append(batch_ids[-1])
        return batch_ids


def progress(clocks: Mapping[str, int]) -> int:
    """Return the minimum clock across feeds. Idle feeds hold it back; ended feeds do not."""
    return min(clocks.values(), default=START_OF_TIME_MS)
