"""Tests for commits on storage with non-atomic renames, and for working file cleanup."""

import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from rollcall.sources.folders import Folder
from rollcall.sources.tables import AppendTable, KeyedTable
from rollcall.sources.working import Cursor, WorkingFolders
from tests.support import at, to_multiset, rows


@contextmanager
def renaming_halfway(monkeypatch, ending: str):
    """Simulate a file-by-file object store rename that fails after copying the first file."""
    original_move_to = Folder.move_to

    def copy_one_file_then_fail(source, target):
        if not target.path.endswith(ending) or source.is_file():
            return original_move_to(source, target)
        first_file = min(Path(source.path).rglob("part-*"))
        target_file = target.path / first_file.relative_to(source.path)
        target_file.parent.mkdir(parents=True)
        shutil.copy(first_file, target_file)
        raise OSError("power cut")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(Folder, "move_to", copy_one_file_then_fail)
        yield


def test_partial_micro_batch_is_invisible_and_recovered_on_retry(
    spark, output, monkeypatch
):
    table = AppendTable(Folder(spark, output), "id long")
    table.append(spark.range(4), 0)

    with renaming_halfway(monkeypatch, "batch=1"):
        table.append(spark.range(4, 8), 1)

    assert list(Path(output).glob("batch=1/part-*"))
    assert rows(table.read()) == rows(table.read_last()) == to_multiset(zip(range(4)))
    table.append(spark.range(4, 8), 1)
    assert (
        rows(table.read())
        == rows(spark.read.parquet(output), "id")
        == to_multiset(zip(range(8)))
    )


def test_interrupted_upsert_leaves_keyed_table_unchanged(spark, output, monkeypatch):
    table = KeyedTable(Folder(spark, output), ["ts", "id"])
    keys_df = spark.range(2).withColumn("ts", lit(at(0)))
    table.upsert(keys_df.withColumn("value", lit("old")))

    with renaming_halfway(monkeypatch, "version=1"):
        table.upsert(keys_df.withColumn("value", lit("new")))

    assert rows(table.read(), "value") == to_multiset([("old",)] * 2)
    table.upsert(keys_df.withColumn("value", lit("new")))
    assert rows(table.read(), "value") == to_multiset([("new",)] * 2)


@pytest.mark.parametrize("interrupted", ["superseded/version=1", "current"])
def test_interrupted_replacement_is_uncommitted(
    spark, output, monkeypatch, interrupted
):
    current = Folder(spark, output) / "current"
    current.publish(spark.range(4))

    def replace_current():
        with current.replacement() as staging_dir:
            spark.range(4, 8).write.parquet(staging_dir.path)

    with renaming_halfway(monkeypatch, interrupted):
        replace_current()

    assert not current.is_committed()
    replace_current()
    assert current.is_committed() and rows(current.read()) == to_multiset(
        zip(range(4, 8))
    )


def test_unmanaged_folder_is_not_overwritten(spark, tmp_path):
    (tmp_path / "theirs").mkdir()

    with pytest.raises(FileExistsError), (
        Folder(spark, str(tmp_path)) / "theirs"
    ).draft() as staging_dir:
        staging_dir.create()

    assert (tmp_path / "theirs").exists()


def test_run_deletes_only_its_own_working_folders(spark, tmp_path):
    previous_run, current_run = (
        WorkingFolders(Folder(spark, str(tmp_path))) for _ in range(2)
    )
    inherited = previous_run.new()
    retained = current_run.new()
    obsolete = current_run.new()
    for name in (inherited, retained, obsolete):
        (tmp_path / name / "rows").write_text(name)

    current_run.free(inherited, "rows")
    current_run.keep_only([retained])

    assert [path.read_text() for path in tmp_path.glob("*/rows")] == [retained]
    assert [path.read_text() for path in tmp_path.glob("leftovers/*/rows")] == [
        inherited
    ]


def test_cursor_restores_latest_position_despite_stale_marker(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    Cursor(folder, "done").advance(9, "first")
    Cursor(folder, "done").advance(10, "second")
    (tmp_path / "done=9=first").touch()

    restored = Cursor(folder, "done")

    assert (restored.number, restored.note) == (10, "second")
