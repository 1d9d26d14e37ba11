"""Tests that intermediate tables are cleaned up while results remain readable."""

import pytest

from rollcall.operators.components import connected_components
from rollcall.sources.scratch import ScratchFolder, materialize, scratch_scope
from tests.support import list_scratch_folders


def test_scope_removes_only_folders_created_within_it(spark):
    folders_before = list_scratch_folders(spark)

    with scratch_scope():
        outer_folder = ScratchFolder(spark)
        with scratch_scope():
            stored_df = outer_folder.store(materialize(spark.range(5)).filter("id > 1"))
        assert len(list_scratch_folders(spark) - folders_before) == 1
        assert materialize(stored_df).count() == 3

    assert list_scratch_folders(spark) == folders_before


def test_scope_cleans_up_on_exception(spark):
    with pytest.raises(KeyError), scratch_scope():
        scoped_folder = ScratchFolder(spark)
        raise KeyError

    assert not scoped_folder.exists()
    assert ScratchFolder(spark).exists()


def test_connected_components_retains_only_final_labels(spark):
    edges_df = spark.range(300).selectExpr("id AS node", "id + 1 AS neighbour")
    folders_before = list_scratch_folders(spark)

    labels_df = connected_components(edges_df, max_task_edges=100)

    assert len(list_scratch_folders(spark) - folders_before) == 1
    assert [
        row["count"] for row in labels_df.groupBy("component").count().collect()
    ] == [301]
