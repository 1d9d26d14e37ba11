"""Reconcile stored raw feeds in a single batch, with no cutoff for late data."""

from pyspark.sql import SparkSession

from rollcall.jobs.ingest import LoadedFeeds
from rollcall.operators.join import (
    blocking_cameras,
    completed,
    incomplete,
    settle_and_time,
)
from rollcall.schemas import ARRIVAL, MANIFEST
from rollcall.sources.feed_files import FileFormat, read_lines
from rollcall.sources.folders import Folder


def reconcile(
    spark: SparkSession,
    manifest_path: str,
    arrival_path: str,
    output: str,
    file_format: FileFormat = FileFormat.PARQUET,
    strict: bool = False,
) -> Folder:
    """Publish ``completed``, ``incomplete`` and ``missing_camera`` for two raw feeds.

    Also writes ``verdicts`` (the result for every active manifest), the typed feeds and a
    ``quarantine`` of invalid lines. With ``strict``, an invalid line fails the job instead. All
    tables are published together in the ``current`` folder under ``output``, which is returned.
    Tables from an earlier run are moved to ``superseded``.
    """
    paths = {MANIFEST: manifest_path, ARRIVAL: arrival_path}
    current = Folder(spark, output) / "current"
    with current.replacement() as staging:
        feeds = LoadedFeeds(staging)
        results_folder = staging / "verdicts"
        feeds.write(read_lines(spark, paths, file_format), strict)
        settle_and_time(*map(feeds.as_loaded, paths)).write.parquet(results_folder.path)
        results = results_folder.read()
        completed(results).write.parquet((staging / "completed").path)
        incomplete(results).write.parquet((staging / "incomplete").path)
        blocking_cameras(results).write.parquet((staging / "missing_camera").path)
    return current
