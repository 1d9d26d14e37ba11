"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import session_settings
from rollcall.sources.folders import Folder

# Upstream shuffle files are never read again once a table is written, so free their disk space.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local_master(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


class ScratchFolder(Folder):
    """A new folder under ``spark.checkpoint.dir``, removed at the latest when the application ends.

    Only a local session may leave that setting unset; it then uses the temporary directory.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{_get_scratch_root(spark).rstrip('/')}/rollcall-{uuid4().hex}"
        )
        self.create()
        self._file_system.deleteOnExit(self._location)
        if scope := _scope.get():
            scope.callback(self.discard)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as this folder's only table and read it back."""
        table_dir = self / "rows"
        with session_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(table_dir.path)
        return self.spark.read.schema(rows.schema).parquet(table_dir.path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` once to a scratch table that truncates lineage and survives executor loss."""
    return ScratchFolder(rows.sparkSession).store(rows)


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the context exits.

    If given, ``spark`` is the session used to read the table back.
    """
    scratch_dir = ScratchFolder(spark or rows.sparkSession)
    try:
        yield scratch_dir.store(rows)
    finally:
        scratch_dir.discard()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the context.

    To keep a result, store it in a folder created before entering the context.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_master(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
