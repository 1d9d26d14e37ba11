"""Ingest raw feed lines into typed tables and quarantine the rejected lines."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from rollcall.functions.lines import repair_line
from rollcall.functions.records import is_from_feed
from rollcall.operators.feeds import extract_feed
from rollcall.operators.parsing import (
    get_valid_records,
    parse_lines,
    rejected,
    clear_valid_line_text,
)
from rollcall.schemas import (
    FEED_SCHEMAS,
    FEED_TABLES,
    LINE_SCHEMA,
    LOG_SCHEMA,
    QUARANTINE_SCHEMA,
)
from rollcall.sources.feed_files import FileFormat, read_lines
from rollcall.sources.folders import Folder
from rollcall.sources.tables import AppendTable
from rollcall.streaming.intake import WatchedFileSource


@dataclass(frozen=True)
class LoadedFeeds:
    """The ``manifests``, ``arrivals`` and ``quarantine`` tables of one load, plus repaired records.

    The three tables are written in a single pass, so their files also contain each other's
    columns, filled with nulls.
    """

    folder: Folder

    def write(self, lines: DataFrame, strict: bool = False) -> None:
        """Parse the lines in a single pass and route each to its feed table or the quarantine."""
        feed_cases = (
            when(is_from_feed(feed), table) for feed, table in FEED_TABLES.items()
        )
        target_table = coalesce(
            when(col("reason").isNotNull(), "quarantine"), *feed_cases
        )
        parsed = clear_valid_line_text(parse_lines(lines, strict)).withColumn(
            "table", target_table
        )
        parsed.write.partitionBy("table").parquet(self.folder.path)
        for name in (*FEED_TABLES.values(), "quarantine"):
            partition_folder = self.folder / f"table={name}"
            partition_folder.create()
            partition_folder.move_to(self.folder / name)

    def feed(self, feed: str) -> DataFrame:
        """Return a feed's typed records, including those reprocessed from the quarantine."""
        return self.as_loaded(feed).union(extract_feed(self.readmitted.read(), feed))

    def as_loaded(self, feed: str) -> DataFrame:
        """Return a feed's typed records that were valid without repair."""
        return self._read(FEED_TABLES[feed], FEED_SCHEMAS[feed])

    def quarantine(self) -> DataFrame:
        """Return the rejected lines that have not been repaired, each with its ``reason``."""
        lines = self._read("quarantine", f"feed string, {LINE_SCHEMA}, reason string")
        return lines.join(self.readmitted.read(), ["feed", "seq", "line"], "left_anti")

    @property
    def readmitted(self) -> AppendTable:
        """The table of repaired records, each with its original ``line``."""
        return AppendTable(self.folder / "readmitted", f"{LOG_SCHEMA}, line string")

    def readmit(self) -> None:
        """Reprocess quarantined lines whose only problem is the delimiter or timestamp format.

        A single write moves them from the quarantine to their feeds, so none is added twice.
        """
        lines = self.quarantine().drop("reason").withColumn("as_sent", col("line"))
        records = get_valid_records(
            parse_lines(lines.withColumn("line", repair_line()))
        )
        batch_id = len(self.readmitted.batch_ids())
        self.readmitted.append(records.withColumnRenamed("as_sent", "line"), batch_id)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet((self.folder / name).path)


def load_feeds(
    spark: SparkSession,
    paths: Mapping[str, str],
    output: str,
    file_format: FileFormat = FileFormat.PARQUET,
    strict: bool = False,
) -> LoadedFeeds:
    """Parse the raw lines at each feed's path into ``manifests`` and ``arrivals``.

    Invalid lines go to ``quarantine`` or, with ``strict``, fail the job before it publishes
    anything. Each load creates a new ``version=N`` under ``output``.
    """
    version = Folder(spark, output).next_version()
    with version.draft() as staging:
        LoadedFeeds(staging).write(read_lines(spark, paths, file_format), strict)
    return LoadedFeeds(version)


def validate_feeds(
    spark: SparkSession,
    paths: Mapping[str, str],
    output: str,
    file_format: FileFormat = FileFormat.PARQUET,
    strict: bool = False,
) -> DataFrame:
    """Publish and return only the ``quarantine`` table. ``strict`` fails on an invalid line."""
    parsed = parse_lines(read_lines(spark, paths, file_format), strict)
    version = Folder(spark, output).next_version()
    with version.draft() as staging:
        rejected(parsed).write.parquet((staging / "quarantine").path)
    return (version / "quarantine").read()


def ingest_feeds(
    feeds: WatchedFileSource,
    output: str,
    strict: bool = False,
    files_per_batch: int | None = None,
) -> dict[str, AppendTable]:
    """Incrementally ingest new files into ``manifests``, ``arrivals`` and ``quarantine``.

    Each line is written exactly once, even across restarts. Returns the tables by name.
    """
    folder = Folder(feeds.spark, output)
    schemas = {FEED_TABLES[feed]: FEED_SCHEMAS[feed] for feed in feeds.paths}
    schemas["quarantine"] = QUARANTINE_SCHEMA
    tables = {
        name: AppendTable(folder / name, schema) for name, schema in schemas.items()
    }

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(lines, strict).persist()
        try:
            tables["quarantine"].append(rejected(parsed), batch_id)
            for feed in feeds.paths:
                tables[FEED_TABLES[feed]].append(
                    extract_feed(get_valid_records(parsed), feed), batch_id
                )
        finally:
            parsed.unpersist()

    feeds.watch(write_batch, folder / "work", files_per_batch)
    return tables
