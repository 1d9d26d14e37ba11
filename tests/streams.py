"""Streaming test helpers for supplying input, inspecting state and injecting failures."""

from contextlib import contextmanager
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollcall.schemas import ARRIVAL, MANIFEST
from rollcall.sources.feed_files import FileFormat
from rollcall.sources.folders import Folder
from rollcall.streaming import intake
from rollcall.streaming.job import get_checkpoint_folder
from tests.support import make_arrow_table, at, dicts

# Sources that emit one micro-batch per period, regardless of row count.
StoredFeeds = partial(intake.StoredLogSource, min_portion_rows=0)
WatchedFeeds = partial(intake.WatchedFileSource, min_portion_rows=0)


class LandingZone:
    """Manifest and arrival input directories that tests write raw feed files to."""

    def __init__(self, spark, root: Path, file_format: FileFormat):
        self._spark = spark
        self._format = file_format
        self._numbers = count()
        self._folders = {feed: root / feed for feed in (MANIFEST, ARRIVAL)}
        for folder in self._folders.values():
            folder.mkdir()

    def add(
        self, feed: str, second: int, *payloads: str, received: float | None = None
    ) -> Path:
        lines = [f"{at(second):%Y-%m-%d%H:%M:%S},{payload}" for payload in payloads]
        temp_path = self._folders[feed] / ".unfinished"
        if self._format == FileFormat.TEXT:
            temp_path.write_text("\n".join(lines))
        else:
            received_at = at(second if received is None else received)
            records = [(next(self._numbers), received_at, line) for line in lines]
            pq.write_table(make_arrow_table(f"{feed}_lines", records), temp_path)
        return temp_path.rename(
            temp_path.with_name(f"{next(self._numbers)}.{self._format}")
        )

    def reach(self, second: int, *feeds: str) -> None:
        for feed in feeds or self._folders:
            self.add(feed, second, "heartbeat,0,-")

    def feeds(self, **options) -> intake.WatchedFileSource:
        paths = {feed: str(folder) for feed, folder in self._folders.items()}
        return WatchedFeeds(self._spark, paths, self._format, **options)


def read_operator_states(spark, output: str, query_name: str, **options) -> list:
    """Read the checkpointed state of each stateful operator in a query, most downstream first."""
    checkpoint_path = get_checkpoint_folder(Folder(spark, output), query_name).path
    operators = (
        spark.read.format("state-metadata")
        .load(checkpoint_path)
        .select("operatorId")
        .collect()
    )
    reader = spark.read.format("statestore").options(**options)
    return [
        reader.load(checkpoint_path, operatorId=row[0]) for row in sorted(operators)
    ]


def get_state_timestamps(spark, output: str, query_name: str, **options) -> set:
    """Return the event timestamps still held in any of a query's state stores."""
    state_dfs = read_operator_states(spark, output, query_name, **options)
    return {
        row["ts"] for state_df in state_dfs for row in dicts(state_df.select("key.ts"))
    }


def collect_by_batch(table, column: str) -> list[list]:
    """Return a column's sorted values for each non-empty micro-batch."""
    batches = (table.read(batch_id) for batch_id in table.folder.numbers("batch"))
    return [
        values
        for batch in batches
        if (values := sorted(row[column] for row in dicts(batch)))
    ]


@contextmanager
def dying_after(monkeypatch, *endings: str):
    """Inject and expect a crash right after a job publishes a path ending in one of ``endings``."""
    original_move_to = Folder.move_to

    def publish_then_fail(staging_folder, target_folder):
        original_move_to(staging_folder, target_folder)
        if target_folder.path.endswith(endings):
            raise OSError("power cut")

    expect_failure = pytest.raises(
        (StreamingQueryException, OSError), match="power cut"
    )
    with monkeypatch.context() as patched, expect_failure:
        patched.setattr(Folder, "move_to", publish_then_fail)
        yield
