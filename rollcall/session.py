"""SparkSession setup with recommended settings. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default timestamp type, this one has statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A streaming job uses more generated classes per micro-batch than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Every sort and aggregation zeroes a memory page first. At the usual 64 MB, that overhead
    # dominates small tasks.
    "spark.buffer.pageSize": "4m",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# For checkpoints on local disk, where Hadoop already keeps a checksum of every file.
LOCAL_DISK_SETTINGS = {"spark.sql.streaming.checkpoint.fileChecksum.enabled": "false"}

# Maps (session, setting name) to the original value followed by the active overrides.
_overrides: dict[tuple[SparkSession, str], list[tuple[object, str | None]]] = {}
_overrides_lock = Lock()


def build_session(
    name: str = "rollcall", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` extend or override the recommended defaults."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Contexts in different threads may overlap."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_session_setting(spark, name, value))
        yield


@contextmanager
def _override_session_setting(
    spark: SparkSession, name: str, value: str
) -> Iterator[None]:
    override_entry = object(), value
    with _overrides_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        entries = _overrides.setdefault((spark, name), [(None, previous_value)])
        entries.append(override_entry)
    try:
        yield
    finally:
        with _overrides_lock:
            entries.remove(override_entry)
            if len(entries) == 1:
                del _overrides[spark, name]
            if (restored_value := entries[-1][1]) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, restored_value)
