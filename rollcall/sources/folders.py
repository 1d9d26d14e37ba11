"""Folder operations and atomic output commits on any Hadoop file system.

Output is written to a hidden staging path and then renamed. It is committed once it has an entry in
the adjacent commit log. Readers rely on that log, so this also works where renames are not atomic,
such as on object stores. Nothing is ever overwritten or deleted, so a failed job leaves all earlier
results readable. Each folder supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

COMMIT_LOG = "_commits"


@dataclass(frozen=True)
class Folder:
    """A path accessible to all executors. ``folder / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._location)

    def create(self) -> None:
        """Create the folder and any missing parents, if it does not exist."""
        self._file_system.mkdirs(self._location)

    def names(self, pattern: str) -> list[str]:
        """List the names in this folder that match a glob pattern."""
        statuses = self._file_system.globStatus((self / pattern)._location) or []
        return [status.getPath().getName() for status in statuses]

    def numbers(self, partition_key: str) -> list[int]:
        """List the integer values of the ``partition_key=value`` subfolders in ascending order."""
        return sorted(
            int(name.partition("=")[2]) for name in self.names(f"{partition_key}=*")
        )

    def move_to(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not exist."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def touch(self) -> None:
        """Create an empty file at this path, if it does not exist."""
        self._file_system.createNewFile(self._location)

    def is_committed(self) -> bool:
        """Return whether this folder has an entry in the commit log."""
        return self._log_entry().exists()

    def committed(self, partition_key: str) -> list[int]:
        """List the partition values from :meth:`numbers` that have been committed."""
        return (self / COMMIT_LOG).numbers(partition_key)

    def commit(self, source: Folder) -> None:
        """Move the fully written ``source`` to this path and record it in the commit log.

        Uncommitted output from an earlier attempt is moved to a hidden path.
        """
        if self.is_committed():
            raise FileExistsError(f"{self.path} has already been published")
        intent_marker = self._log_entry(".")
        if self.exists():
            if not intent_marker.exists():
                raise FileExistsError(f"{self.path} is taken")
            self.move_to(self._hidden_sibling())
        intent_marker.touch()
        source.move_to(self)
        intent_marker.move_to(self._log_entry())

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a hidden staging folder, and commit it to this path if the block succeeds."""
        staging_dir = self._hidden_sibling()
        yield staging_dir
        self.commit(staging_dir)

    @contextmanager
    def replacement(self) -> Iterator[Folder]:
        """Like :meth:`draft`, but archive any committed output in a ``superseded`` sibling."""
        with self.draft() as staging_dir:
            yield staging_dir
            if self.is_committed():
                self._log_entry().move_to(self._log_entry("."))
                (self._parent / "superseded").next_version().commit(self)

    def publish(self, df: DataFrame) -> None:
        """Write and commit ``df`` as a new Parquet table at this path."""
        with self.draft() as staging_dir:
            df.write.parquet(staging_dir.path)

    def read(self) -> DataFrame:
        """Read the Parquet table at this path."""
        return self.spark.read.parquet(self.path)

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._file_system.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small new file. Unlike a folder, it appears atomically on any file system."""
        staging_file = self._hidden_sibling()
        stream = self._file_system.create(staging_file._location, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        staging_file.move_to(self)

    def next_version(self) -> Folder:
        """Return the path for the next version, which supersedes earlier ones once committed."""
        return self / f"version={max(self.committed('version'), default=0) + 1}"

    def current_version(self) -> Folder:
        """Return the latest committed version in this folder."""
        versions = self.committed("version")
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return self / f"version={versions[-1]}"

    def _log_entry(self, prefix: str = "") -> Folder:
        return self._parent / COMMIT_LOG / f"{prefix}{self._location.getName()}"

    def _hidden_sibling(self) -> Folder:
        return self._parent / f".{uuid4().hex}"

    @cached_property
    def _parent(self) -> Folder:
        return Folder(self.spark, self._location.getParent().toString())

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
