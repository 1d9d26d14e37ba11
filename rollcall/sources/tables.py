"""Parquet tables with idempotent appends and upserts."""

import json
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from rollcall.functions.times import DAY, EPOCH, period_index, add_duration
from rollcall.operators.sieve import split_by_key_filter
from rollcall.session import session_settings
from rollcall.sources.folders import Folder

CONTENTS_FILE = "contents.json"
# A task writes up to this many partitions concurrently before falling back to a sort-based write.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
# Spark's default INT96 timestamps take twelve bytes each and are slow to write and compress.
TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Dictionary codes grow with ID cardinality and hide the similarity of adjacent IDs from the codec.
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
# Small row groups reduce writer memory and let several tasks read one file in parallel.
ROW_GROUP_BYTES = 2 << 20


@dataclass(frozen=True)
class AppendTable:
    """An append-only streaming sink with one subfolder per micro-batch.

    Up to ``show_rows`` rows of each micro-batch are also printed for monitoring. A ``compact``
    table is written with zstd and eight-byte timestamps, regardless of the session configuration.
    """

    folder: Folder
    schema: StructType | str
    show_rows: int = 0
    compact: bool = False

    def batch_ids(self) -> list[int]:
        """Return the IDs of the committed micro-batches in ascending order."""
        return self.folder.committed("batch")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it is already committed."""
        if self._batch(batch_id).is_committed():
            _consume_batch(df)
            return
        if self.compact:
            with self._batch(batch_id).draft() as staging_dir:
                _write_compressed_parquet(
                    df.write.options(**NO_DICTIONARY_OPTIONS),
                    df.sparkSession,
                    staging_dir,
                )
        else:
            self._batch(batch_id).publish(df)
        self._show(batch_id)

    def adopt(self, source_dir: Folder, batch_id: int) -> None:
        """Like :meth:`append`, but commit a folder on the same file system, if it exists."""
        if source_dir.exists() and not self._batch(batch_id).is_committed():
            self._batch(batch_id).commit(source_dir)
            self._show(batch_id)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """All rows, or those of one micro-batch."""
        if batch_id is None:
            batch_dirs = list(map(self._batch, self.batch_ids()))
        else:
            batch_dirs = list(filter(Folder.is_committed, [self._batch(batch_id)]))
        return read_folders(self.folder.spark, self.schema, batch_dirs)

    def read_last(self) -> DataFrame:
        """Read the latest committed micro-batch."""
        return self.read(max(self.batch_ids(), default=0))

    def _batch(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"

    def _show(self, batch_id: int) -> None:
        if self.show_rows and not self.read(batch_id).isEmpty():
            print(self._batch(batch_id).path)
            self.read(batch_id).show(self.show_rows, truncate=False)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, partitioned by the UTC day of ``ts``.

    The key must include ``ts``. Each partition is stored as base files plus deltas, so an upsert
    writes only its own rows. A partition is compacted on its own after ``compact_after`` changes.
    If a ``schema`` is given, the table reads as empty until its first upsert.
    """

    folder: Folder
    key: Sequence[str]
    schema: StructType | str | None = None
    compact_after: int = 32

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if the table does not exist yet."""
        return max(self.folder.committed("version"), default=-1)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version >= 0

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Atomically upsert ``df``. Skip the write if ``version`` has already been applied."""
        current_version = self.version
        version = current_version + 1 if version is None else version
        if version <= current_version:
            _consume_batch(df)
            return
        version_dir = f"version={version}"
        versioned_df = _with_version(df, version)
        paths_by_day = self._contents()[1] if current_version >= 0 else {}
        with (self.folder / version_dir).draft() as staging_dir:
            changed_days = _write_partitioned_by_day(
                versioned_df, staging_dir / "changes"
            )
            days_to_compact = [
                day
                for day in changed_days
                if len(paths_by_day.get(day, [])) >= self.compact_after
            ]
            if days_to_compact:
                partition_dirs = [
                    [
                        *(self.folder / path for path in paths_by_day[day]),
                        staging_dir / f"changes/day={day}",
                    ]
                    for day in days_to_compact
                ]
                _write_partitioned_by_day(
                    self._merge(versioned_df.schema, partition_dirs),
                    staging_dir / "compacted",
                )
            paths_by_day |= {
                day: [*paths_by_day.get(day, []), f"{version_dir}/changes/day={day}"]
                for day in changed_days
            }
            paths_by_day |= {
                day: [f"{version_dir}/compacted/day={day}"] for day in days_to_compact
            }
            metadata = {
                "schema": versioned_df.schema.jsonValue(),
                "parts": paths_by_day,
            }
            (staging_dir / CONTENTS_FILE).write_text(json.dumps(metadata))

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, each with the ``version`` that last wrote it.

        Pass ``days``, as returned by :func:`collect_epoch_days`, to prune all other partitions.
        """
        if self.schema and not self.exists():
            return _with_version(create_empty_df(self.folder.spark, self.schema), -1)
        schema, paths_by_day = self._contents()
        selected_paths = (
            paths for day, paths in paths_by_day.items() if days is None or day in days
        )
        return self._merge(
            schema, [[self.folder / path for path in paths] for paths in selected_paths]
        )

    def _contents(self) -> tuple[StructType, dict[int, list[str]]]:
        """Return the schema and the relative paths of each day partition, oldest first."""
        metadata = json.loads(
            (self.folder.current_version() / CONTENTS_FILE).read_text()
        )
        paths_by_day = {int(day): paths for day, paths in metadata["parts"].items()}
        return StructType.fromJson(metadata["schema"]), paths_by_day

    def _merge(
        self, schema: StructType, partition_dirs: list[list[Folder]]
    ) -> DataFrame:
        base_df = read_folders(
            self.folder.spark, schema, (base_dir for base_dir, *_ in partition_dirs)
        )
        delta_dirs = [folder for _, *deltas in partition_dirs for folder in deltas]
        if not delta_dirs:
            return base_df
        value_columns = [name for name in base_df.columns if name not in self.key]
        delta_df = read_folders(self.folder.spark, schema, delta_dirs)
        latest_df = (
            delta_df.groupBy(*self.key)
            .agg(max_by(struct(*value_columns), "version").alias("_last"))
            .select(*self.key, "_last.*")
        )
        candidate_df, unchanged_df = split_by_key_filter(base_df, delta_df, self.key)
        return union_by_name(
            candidate_df.join(latest_df, list(self.key), "left_anti"),
            unchanged_df,
            latest_df,
        )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.read.schema(schema).parquet().limit(0)


def read_folders(
    spark: SparkSession, schema: StructType | str, folders: Iterable[Folder]
) -> DataFrame:
    """Read the Parquet files in zero or more folders into one DataFrame."""
    paths = [folder.path for folder in folders]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def write_partitioned(df: DataFrame, partition_column: str, folder: Folder) -> None:
    """Write intermediate Parquet files partitioned by a column, without a shuffle."""
    writer = df.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
        partition_column
    )
    with session_settings(df.sparkSession, CONCURRENT_WRITERS_CONF):
        _write_compressed_parquet(writer, df.sparkSession, folder)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def collect_epoch_days(*dfs: DataFrame) -> set[int]:
    """Collect the distinct UTC epoch days of ``ts`` across the DataFrames."""
    days_df = reduce(
        DataFrame.union, (df.select(period_index("ts", DAY)) for df in dfs)
    )
    return {day for (day,) in days_df.distinct().collect() if day is not None}


def build_day_filter(days: Collection[int]) -> Column:
    """Build a filter for ``ts`` in ``days``, with a range predicate that allows file skipping."""
    first_day, last_day = (
        EPOCH + agg_fn(days, default=0) * DAY for agg_fn in (min, max)
    )
    in_range = (col("ts") >= first_day) & (col("ts") < add_duration(lit(last_day), DAY))
    return in_range & period_index("ts", DAY).isin(list(days))


def _with_version(df: DataFrame, version: int) -> DataFrame:
    return df.withColumn("version", lit(version).cast("long"))


def _write_compressed_parquet(
    writer: DataFrameWriter, spark: SparkSession, folder: Folder
) -> None:
    with session_settings(spark, TIMESTAMP_MICROS_CONF):
        writer.parquet(folder.path, compression="zstd")


def _write_partitioned_by_day(df: DataFrame, folder: Folder) -> list[int]:
    with_day_df = df.withColumn("day", period_index("ts", DAY))
    with_day_df.write.partitionBy("day").parquet(folder.path)
    return folder.numbers("day")


def _consume_batch(df: DataFrame) -> None:
    """Write a replayed micro-batch to the noop sink, as Spark commits state only if it is read."""
    df.write.format("noop").mode("append").save()
