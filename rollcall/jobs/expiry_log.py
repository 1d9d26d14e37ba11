"""Streaming join with an audit log of when each instant expired and which rows went unused."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    nullif,
    struct,
    timestamp_millis,
)

from rollcall.functions.times import add_duration
from rollcall.jobs.tracking import ExpiryReports, add_expiry_reports
from rollcall.operators.skew import min_after, scan_in_ranges
from rollcall.sources.tables import AppendTable, union_by_name
from rollcall.streaming.deadline import START_OF_TIME_MS, Deadline
from rollcall.streaming.inbox import MicroBatch
from rollcall.streaming.intake import FeedSource
from rollcall.streaming.job import StreamJob

CLOCK_SCHEMA = "period_start timestamp, expired_before timestamp"


@dataclass(frozen=True)
class ExpiryLog:
    """Output tables: expiry ``reports``, ``instants`` evicted from state, and ``clock`` advances.

    Each ``clock`` row records that the feed period beginning at ``period_start`` expired all
    instants before ``expired_before``.
    """

    reports: ExpiryReports
    instants: AppendTable
    clock: AppendTable

    def by_instant(self) -> DataFrame:
        """Return the report row counts for each instant that has expired or has unused rows.

        ``expired_in`` is the start of the first period that advanced the clock past the instant's
        deadline, even if the instant's rows arrived later. It is null if no period did so and the
        instant expired only at the end of input.
        """
        report_tables = {
            "incomplete_count": self.reports.incomplete,
            "missing_count": self.reports.missing_camera,
            "unused_rows": self.reports.late,
        }
        indicators = (
            table.read().select("ts", lit(1).alias(name))
            for name, table in report_tables.items()
        )
        grouped = union_by_name(self.instants.read(), *indicators).groupBy("ts")
        clock_advances = self.clock.read().select(
            col("expired_before").alias("ts"),
            struct("expired_before", "period_start").alias("step"),
        )
        # On equal ts, a clock advance sorts first (null count), as it does not expire that instant.
        timeline = union_by_name(
            grouped.agg(*(count(name).alias(name) for name in report_tables)),
            clock_advances,
        )
        return (
            scan_in_ranges(
                timeline, [], ["ts", "unused_rows"], next=min_after(col("step"))
            )
            .filter(isnull("step"))
            .select("ts", col("next.period_start").alias("expired_in"), *report_tables)
        )


def run_expiry_log(
    source: FeedSource, output: str, deadline: Deadline | None = None, **options
) -> ExpiryLog:
    """Run ``report_expiries`` and also write the ``instants`` and ``clock`` tables.

    These show how long an idle feed delayed expiry, and which state was evicted once that feed was
    marked as ended.
    """
    job = StreamJob(source, output, deadline or Deadline(clock=source.clock), **options)
    instants = job.table("instants", "ts timestamp")
    clock = job.table("clock", CLOCK_SCHEMA)
    reports = add_expiry_reports(job, instants)

    def record_clock_advances(batch: MicroBatch) -> None:
        steps = [step for step in batch.turns if step.after > step.before]
        if not steps:
            return
        columns = {
            name: [getattr(step, name) for step in steps]
            for name in ("beginning", "after")
        }
        clock_advances = job.spark.createDataFrame(pa.table(columns)).select(
            timestamp_millis(nullif("beginning", lit(START_OF_TIME_MS))),
            add_duration(timestamp_millis("after"), -job.deadline.allowance),
        )
        clock.append(
            clock_advances.toDF("period_start", "expired_before").coalesce(1),
            batch.number,
        )

    job.add_follow_up(record_clock_advances)
    job.run()
    return ExpiryLog(reports, instants, clock)
