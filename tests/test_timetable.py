"""Tests for advancing feed clocks and grouping periods into batches."""

from hypothesis import given
from hypothesis import strategies as some

from rollcall.schemas import ARRIVAL, FEEDS, MANIFEST
from rollcall.streaming.deadline import END_OF_TIME_MS, START_OF_TIME_MS
from rollcall.streaming.timetable import BatchScheduler, PeriodStats

INITIAL_CLOCKS = dict.fromkeys(FEEDS, START_OF_TIME_MS)
IDLE_FEED_PERIODS = [
    PeriodStats(0, 1, {MANIFEST: 5}),
    PeriodStats(10, 2, {MANIFEST: 15, ARRIVAL: 0}),
    PeriodStats(20, 1, {MANIFEST: 25}),
    PeriodStats(30, 1, {MANIFEST: 22}),
]
CLOCK_READINGS = some.dictionaries(some.sampled_from(FEEDS), some.integers(-50, 50))
PERIOD_SPECS = some.tuples(some.integers(1, 9), CLOCK_READINGS)


def get_scheduled_progress(scheduler: BatchScheduler) -> list[int]:
    return [
        step.after
        for step in scheduler.schedule(IDLE_FEED_PERIODS, INITIAL_CLOCKS, 0)[0][1:]
    ]


def test_idle_feed_stalls_progress():
    assert get_scheduled_progress(BatchScheduler()) == [START_OF_TIME_MS, 0, 0, 0]


def test_feed_ends_at_configured_time_or_last_row():
    assert get_scheduled_progress(BatchScheduler(ends={ARRIVAL: 30})) == [
        START_OF_TIME_MS,
        0,
        0,
        25,
    ]
    assert get_scheduled_progress(BatchScheduler(closing=[ARRIVAL])) == [
        START_OF_TIME_MS,
        15,
        25,
        25,
    ]
    assert get_scheduled_progress(BatchScheduler(closing=FEEDS))[-2:] == [
        25,
        END_OF_TIME_MS,
    ]


def test_end_of_feed_persists_across_deliveries():
    _, clocks = BatchScheduler(closing=[ARRIVAL]).schedule([], INITIAL_CLOCKS, 0)

    steps, _ = BatchScheduler().schedule(IDLE_FEED_PERIODS, clocks, 2)

    assert all(step.ended == [ARRIVAL] for step in steps)
    assert [step.portion for step in steps] == [2, 3, 4, 5, 6]


@given(some.lists(PERIOD_SPECS), some.integers(0, 20), some.integers())
def test_batching_preserves_clocks_and_splits_at_min_rows_or_cutoff(
    specs, min_rows, cutoff
):
    periods = [PeriodStats(i, *spec) for i, spec in enumerate(specs)]

    batched, batched_clocks = BatchScheduler(min_rows, cutoff).schedule(
        periods, INITIAL_CLOCKS, 0
    )
    unbatched, unbatched_clocks = BatchScheduler(0, cutoff).schedule(
        periods, INITIAL_CLOCKS, 0
    )

    assert [step[2:] for step in batched] == [step[2:] for step in unbatched]
    assert batched_clocks == unbatched_clocks
    for batch_id in range(1, batched[-1].portion + 1):
        batch = [
            period
            for period, step in zip(periods, batched[1:])
            if step.portion == batch_id
        ]
        assert sum(period.rows for period in batch[:-1]) < max(min_rows, 1)
        assert len({period.beginning < cutoff for period in batch}) <= 1
