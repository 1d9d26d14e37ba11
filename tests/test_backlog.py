"""Tests for processing a backlog of text files in filename order. All input lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from rollcall import cli
from rollcall.jobs import tracking
from rollcall.schemas import FEEDS
from tests.streams import collect_by_batch
from tests.support import at, to_multiset, rows


def write_files(root: Path, **feeds: list[list[str]]) -> list[str]:
    """Write each feed's files, converting each line's leading offset in seconds to a timestamp."""
    for feed, files in feeds.items():
        (root / feed).mkdir()
        for file_index, lines in enumerate(files):
            split_lines = (line.split(",", 1) for line in lines)
            text = "".join(
                f"{at(int(second)):%Y-%m-%d%H:%M:%S},{payload}\n"
                for second, payload in split_lines
            )
            (root / feed / f"[{file_index}].txt").write_text(text)
    return [str(root / feed) for feed in FEEDS]


def test_earlier_files_are_published_before_later_files_are_read(
    spark, tmp_path, output
):
    # The count in the last manifest file is intentionally malformed.
    manifests = [["0,x,1,b", "0,x,1,a", "0,y,2,a,b"], [], ["0,x,1,b", "0,z,many,a"]]
    folders = write_files(
        tmp_path, manifest=manifests, arrival=[["0,a"], [], ["0,a"], ["0,b"]]
    )
    source = tracking.create_text_backlog(spark, *folders)

    with pytest.raises(PySparkException, match="z,many,a"):
        tracking.track_completions(source, output, strict=True)

    assert rows(spark.read.parquet(f"{output}/completed"), "cameras") == to_multiset(
        [(["a"],)]
    )

    for folder in folders:
        Path(folder, "[0].txt").write_text("would be quarantined if it were read again")
    completed = tracking.track_completions(source, output)

    assert rows(
        completed.read(), "cube_id", "emission_no", "delivery_no", "run_no"
    ) == to_multiset([("x", 1, 1, 1), ("x", 2, 4, 2), ("y", 1, 4, 2)])
    assert rows(spark.read.parquet(f"{output}/quarantine"), "reason") == to_multiset(
        [("bad_count",)]
    )

    Path(folders[0], "[1] forgotten.txt").touch()
    with pytest.raises(ValueError, match="sorts before"):
        tracking.track_completions(source, output)


def test_exhausted_feed_does_not_block_other_feed(spark, tmp_path, output):
    manifests = [[f"{3600 * hour},cube{hour},1,b"] for hour in range(4)]
    folders = write_files(tmp_path, manifest=manifests, arrival=[["0,a"]])
    path_args = [f"--{feed}s={folder}" for feed, folder in zip(FEEDS, folders)]

    options = [f"--output={output}", "--format=text", "--files-per-portion=2"]
    cli.main(["expiries", *path_args, *options], spark)

    reports = tracking.report_expiries(
        tracking.create_text_backlog(spark, *folders), output
    )
    assert collect_by_batch(reports.incomplete, "cube_id") == [
        ["cube0"],
        ["cube1", "cube2", "cube3"],
    ]


def test_missing_feed_directory_raises(spark, tmp_path, output):
    source = tracking.create_text_backlog(
        spark, *write_files(tmp_path, manifest=[["0,x,1,a"]])
    )

    with pytest.raises(NotADirectoryError, match="arrival"):
        tracking.report_expiries(source, output)
