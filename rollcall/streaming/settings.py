"""Spark session configuration applied when starting streaming queries."""

from collections.abc import Mapping
from enum import Enum
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rollcall.session import session_settings
from rollcall.sources.folders import Folder
from rollcall.sources.scratch import is_local_master

# Values already set on the session override these defaults.
DEFAULT_CONF = {
    # RocksDB spills state to disk, and changelog checkpointing uploads only what changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress reports costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # collect_set would otherwise fall back to sort-based aggregation after only 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768",
    # An idle query would otherwise list its input folder almost continuously.
    "spark.sql.streaming.pollingDelay": "25ms",
}

# Without Hadoop's native library, the default file manager spawns subprocesses for local commits.
LOCAL_MASTER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# Heartbeats are sent one micro-batch early, so their watermark must not apply until the next one.
DISABLE_NO_DATA_BATCHES_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}

_query_start_lock = Lock()


class OutputMode(Enum):
    """When a query emits the row for a key: once it is final, or on every change."""

    APPEND = "append", {}
    UPDATE = "update", {}
    # For chained aggregations, where the downstream one sees every update of a key. This is only
    # correct if it computes sets, minima or maxima, or if the upstream one emits each key once.
    CHAINED_UPDATE = (
        "update",
        {"spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"},
    )

    def __init__(self, output: str, settings: dict[str, str]):
        self.output, self.settings = output, settings


def start_query(
    writer: DataStreamWriter,
    checkpoint: Folder,
    conf_overrides: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume a query. The query keeps its startup config; the session's is restored."""
    spark = checkpoint.spark
    with _query_start_lock, session_settings(
        spark, {**_resolve_default_conf(spark), **(conf_overrides or {})}
    ):
        return writer.option("checkpointLocation", checkpoint.path).start()


def get_last_planned_batch_id(checkpoint: Folder) -> int:
    """Return the ID of the last micro-batch in the query's offset log, or -1 if there is none."""
    return max(map(int, (checkpoint / "offsets").names("[0-9]*")), default=-1)


def _resolve_default_conf(spark: SparkSession) -> dict[str, str]:
    defaults = dict(DEFAULT_CONF)
    if is_local_master(spark):
        num_cores = str(spark.sparkContext.defaultParallelism)
        defaults |= LOCAL_MASTER_CONF | {"spark.sql.shuffle.partitions": num_cores}
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}
