"""Readers for the raw feeds.

A feed is either a Parquet table of ``seq``, ``received_at`` and ``line``, or headerless plain text.
Both can be a single file or a directory. Text has no ingestion timestamps, so ``seq`` and
``received_at`` are assigned in line order.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from enum import StrEnum
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

from rollcall.schemas import LINE_SCHEMA, MANIFEST
from rollcall.sources.folders import Folder
from rollcall.sources.scratch import materialize, materialized


class FileFormat(StrEnum):
    """Storage format of a raw feed."""

    PARQUET = "parquet"
    TEXT = "text"


UNLIMITED_FILE_AGE = "100000d"

# The two supported sort orders for ingesting text files.
ORDER_BY_NAME = ("feed_no", "file_path")
ORDER_BY_APPEARANCE = ("appeared_at", "feed_no", "file_path")
# Part files written by one Spark job share this UUID, and are given the same `appeared_at`.
WRITE_UUID_PATTERN = r"part-\d+-([0-9a-f-]{36})[^/]*$"


def read_lines(
    spark: SparkSession,
    paths: Mapping[str, str],
    file_format: FileFormat = FileFormat.PARQUET,
) -> DataFrame:
    """Read each feed's raw lines as ``feed``, ``seq``, ``received_at`` and ``line``."""
    lines_df = load_raw(spark.read, paths, file_format)
    if file_format == FileFormat.TEXT:
        return assign_seq_and_received_at(
            materialize(with_read_order(lines_df)), ORDER_BY_NAME
        )
    return lines_df


def load_raw(
    reader: DataFrameReader | DataStreamReader,
    paths: Mapping[str, str | list[str]],
    file_format: FileFormat,
) -> DataFrame:
    """Load and union the lines from each feed's path or list of text files.

    Text input still needs :func:`assign_seq_and_received_at`.
    """

    def load_feed(path: str | list[str]) -> DataFrame:
        if FileFormat(file_format) is FileFormat.PARQUET:
            return (
                reader.schema(LINE_SCHEMA)
                .parquet(path)
                .select("seq", "received_at", "line")
            )
        return reader.text(path).select(
            col("value").alias("line"),
            "_metadata.file_modification_time",
            "_metadata.file_path",
            "_metadata.file_block_start",
        )

    feed_dfs = (
        load_feed(path).select(lit(feed).alias("feed"), "*")
        for feed, path in paths.items()
    )
    return reduce(DataFrame.union, feed_dfs)


def with_read_order(text: DataFrame) -> DataFrame:
    """Add each task's read order as ``read_no``. Materialize this before assigning ``seq``."""
    return text.withColumn("read_no", monotonically_increasing_id())


def assign_seq_and_received_at(
    text: DataFrame, file_order: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign ``seq`` and ``received_at`` in line order.

    ``text`` must be the materialized output of :func:`with_read_order`. Timestamps are one
    microsecond apart, starting just after the latest file modification time or ``after``, whichever
    is later. ``seq`` is that timestamp in epoch microseconds. Only one row per file split is sorted
    on a single partition, so files of any size are numbered in parallel.
    """
    split_key = ["feed", "file_path", "file_block_start"]
    splits_df = text.groupBy(*split_key).agg(
        F.max("file_modification_time").alias("file_modification_time"),
        F.min("read_no").alias("first_read_no"),
        count("*").alias("lines"),
        (col("feed") != MANIFEST).alias("feed_no"),
    )
    write_id = nullif(regexp_extract("file_path", WRITE_UUID_PATTERN, 1), lit(""))
    write_window = Window.partitionBy(coalesce(write_id, "file_path"))
    splits_df = splits_df.withColumn(
        "appeared_at", F.max("file_modification_time").over(write_window)
    )
    ordered_window = Window.orderBy(*file_order, "file_block_start")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_mtime_micros = unix_micros(
        F.max("file_modification_time").over(unbounded_window)
    )
    preceding_line_count = F.sum("lines").over(ordered_window) - col("lines")
    offset = (
        greatest(max_mtime_micros, lit(after))
        + 1
        + preceding_line_count
        - col("first_read_no")
    )
    seq = col("offset") + col("read_no")
    return text.join(
        broadcast(splits_df.select(*split_key, offset.alias("offset"))), split_key
    ).select(
        "feed", seq.alias("seq"), timestamp_micros(seq).alias("received_at"), "line"
    )


@contextmanager
def stamped(
    text: DataFrame,
    file_order: Sequence[str],
    after: int,
    spark: SparkSession | None = None,
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the result of :func:`assign_seq_and_received_at` and its maximum ``seq``.

    The DataFrame is only valid within the context. If it is empty, the maximum is ``after``.
    """
    with materialized(with_read_order(text), spark) as materialized_df:
        lines_df = assign_seq_and_received_at(materialized_df, file_order, after)
        yield lines_df, lines_df.agg(F.max("seq")).first()[0] or after


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a path that a file stream source accepts. A single file must be given as a glob."""
    if not Folder(spark, path).is_file():
        return path
    return f"{escape_glob(path[:-1])}[{path[-1]}]"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def create_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Create a stream reader with an optional limit on new files per path and micro-batch."""
    # By default, Spark ignores new files that are over a week older than the latest it has seen.
    reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    if max_files_per_trigger is None:
        return reader
    return reader.option("maxFilesPerTrigger", max_files_per_trigger)
