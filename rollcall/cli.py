"""Run a job over a manifest feed and an arrival feed."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from rollcall.functions.times import DAY
from rollcall.jobs import ingest, tracking
from rollcall.jobs.reconcile import reconcile
from rollcall.schemas import ARRIVAL, DEFAULT_WAIT, MANIFEST
from rollcall.session import build_session
from rollcall.sources.feed_files import FileFormat
from rollcall.streaming.deadline import Deadline
from rollcall.streaming.intake import FeedSource, FileBacklogSource, WatchedFileSource


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    options.run(spark or build_session(f"rollcall {options.job}"), options)


def _completions(spark: SparkSession, options: Namespace) -> None:
    """Emit each manifest as soon as all its cameras have arrived, waiting without limit."""
    source = _feeds(spark, options)
    tracking.track_completions(
        source, options.output, **_build_job_options(spark, options)
    )


def _run_expiries(spark: SparkSession, options: Namespace) -> None:
    """Report each instant's incomplete manifests and missing cameras at its deadline."""
    source = _feeds(spark, options)
    deadline = Deadline(options.wait, source.clock, options.max_delay)
    tracking.report_expiries(
        source, options.output, deadline, **_build_job_options(spark, options)
    )


def _run_outcomes(spark: SparkSession, options: Namespace) -> None:
    """Emit completions as they happen and both reports at the deadline, with bounded state."""
    source = _feeds(spark, options)
    deadline = Deadline(options.wait, source.clock, options.max_delay)
    tracking.track_outcomes(
        source, options.output, deadline, **_build_job_options(spark, options)
    )


def _run_reconcile(spark: SparkSession, options: Namespace) -> None:
    """Settle stored feeds in one batch, late lines included."""
    published = reconcile(
        spark,
        options.manifests,
        options.arrivals,
        options.output,
        options.format,
        options.strict,
    )
    print(f"published {published.path}")


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Land the lines of new files in typed tables."""
    source = WatchedFileSource(
        spark, _get_feed_paths(options), options.format, options.poll
    )
    ingest.ingest_feeds(source, options.output, options.strict, options.files_per_batch)


def _run_load(spark: SparkSession, options: Namespace) -> None:
    """Parse stored feeds into typed tables and a quarantine."""
    paths = _get_feed_paths(options)
    loaded = ingest.load_feeds(
        spark, paths, options.output, options.format, options.strict
    )
    if options.repair:
        loaded.readmit()
    print(f"published {loaded.folder.path}")


def _get_feed_paths(options: Namespace) -> dict[str, str]:
    return {MANIFEST: options.manifests, ARRIVAL: options.arrivals}


def _feeds(spark: SparkSession, options: Namespace) -> FeedSource:
    paths = _get_feed_paths(options)
    is_final = not options.growing and options.poll is None
    end_options = {"final": is_final, "ends": dict(options.ended)}
    if options.files_per_portion is None:
        batch_options = {
            "portion_length": options.portion,
            "min_portion_rows": options.min_portion_rows,
        }
        return WatchedFileSource(
            spark, paths, options.format, options.poll, **batch_options, **end_options
        )
    if options.format != FileFormat.TEXT or options.poll is not None:
        raise ValueError("--files-per-portion is for text files that are not polled")
    return FileBacklogSource(spark, paths, options.files_per_portion, **end_options)


def _build_job_options(spark: SparkSession, options: Namespace) -> dict:
    cubes = (
        spark.read.parquet(options.watchlist) if options.watchlist else options.cubes
    )
    return dict(
        strict=options.strict, cubes=cubes, show_rows=options.show, home=options.home
    )


def _parse_feed_end(text: str) -> tuple[str, datetime | None]:
    feed, _, iso_timestamp = text.partition("=")
    end_time = datetime.fromisoformat(iso_timestamp) if iso_timestamp else None
    return feed, end_time and end_time.replace(tzinfo=end_time.tzinfo or UTC)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    io_parser = ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--manifests", required=True, help="file or folder of the manifest feed"
    )
    io_parser.add_argument(
        "--arrivals", required=True, help="file or folder of the arrival feed"
    )
    io_parser.add_argument(
        "--output", required=True, help="folder for the tables and checkpoints"
    )
    io_parser.add_argument(
        "--format",
        type=FileFormat,
        choices=list(FileFormat),
        default=FileFormat.PARQUET,
        help="tables of seq, received_at and line, or plain text (default: %(default)s)",
    )
    io_parser.add_argument(
        "--strict", action="store_true", help="fail on an invalid line"
    )

    poll_parser = ArgumentParser(add_help=False)
    poll_parser.add_argument(
        "--poll",
        type=_parse_seconds,
        metavar="SECONDS",
        help="keep running; look for files this often",
    )

    join_parser = ArgumentParser(add_help=False)
    join_parser.add_argument(
        "--growing",
        action="store_true",
        help="more files will come: keep open instants for later",
    )
    join_parser.add_argument(
        "--portion",
        type=_parse_seconds,
        default=DAY,
        metavar="SECONDS",
        help="the time that one micro-batch of a backlog covers (default: %(default)s)",
    )
    join_parser.add_argument(
        "--min-portion-rows",
        type=int,
        default=FeedSource.min_portion_rows,
        metavar="ROWS",
        help="sparser stretches share a micro-batch (default: %(default)s)",
    )
    join_parser.add_argument(
        "--files-per-portion",
        type=int,
        metavar="FILES",
        help="take text files by name instead of by time, so many of each feed at once",
    )
    join_parser.add_argument(
        "--ended",
        type=_parse_feed_end,
        action="append",
        default=[],
        metavar="FEED[=TIME]",
        help="the manifest or arrival feed ends with its files, or ended at a time (UTC)",
    )
    join_parser.add_argument(
        "--home", help="folder for the checkpoints, if not the output"
    )
    join_parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many of each batch's rows",
    )
    cube_filter_group = join_parser.add_mutually_exclusive_group()
    cube_filter_group.add_argument(
        "--cubes", nargs="+", metavar="ID", help="follow only these cubes"
    )
    cube_filter_group.add_argument(
        "--watchlist", metavar="TABLE", help="follow only this table's cube_id"
    )

    batch_parser = ArgumentParser(add_help=False)
    batch_parser.add_argument(
        "--files-per-batch", type=int, metavar="FILES", help="limit for each feed"
    )

    repair_parser = ArgumentParser(add_help=False)
    repair_parser.add_argument(
        "--repair",
        action="store_true",
        help="readmit lines with another separator or time format",
    )

    wait_parser = ArgumentParser(add_help=False)
    wait_parser.add_argument(
        "--wait",
        type=_parse_seconds,
        default=DEFAULT_WAIT,
        metavar="SECONDS",
        help="how long an instant waits for its tiles (default: %(default)s)",
    )
    wait_parser.add_argument(
        "--max-delay",
        type=_parse_seconds,
        default=timedelta(0),
        metavar="SECONDS",
        help="how much longer it stays open for rows that are out of order (default: none)",
    )

    parser = ArgumentParser(prog="rollcall", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, handler, parents in [
        ("completions", _completions, [io_parser, poll_parser, join_parser]),
        ("expiries", _run_expiries, [io_parser, poll_parser, join_parser, wait_parser]),
        ("outcomes", _run_outcomes, [io_parser, poll_parser, join_parser, wait_parser]),
        ("reconcile", _run_reconcile, [io_parser]),
        ("ingest", _run_ingest, [io_parser, poll_parser, batch_parser]),
        ("load", _run_load, [io_parser, repair_parser]),
    ]:
        job_parser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
    return parser
