"""Tests for parsing and writing the line formats. The malformed lines are synthetic test data."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from rollcall.jobs import export, ingest
from rollcall.operators.parsing import parse_lines
from rollcall.plans.inputs import read_feeds
from rollcall.schemas import ARRIVAL, MANIFEST
from rollcall.session import session_settings
from rollcall.sources.feed_files import FileFormat, read_lines
from rollcall.sources.folders import Folder
from tests.by_hand import clean_and_sort_records
from tests.support import (
    NOON,
    Arrival,
    Manifest,
    to_multiset,
    dicts,
    make_feed_dfs,
    rows,
    parse_scenario,
    read_feed_records,
)

T = "2024-05-0612:00:00"

# (feed, line, expected), where expected is the camera list, the camera ID or the rejection reason.
LINE_CASES = [
    (MANIFEST, f"{T},x,2,a,b", ["a", "b"]),
    (MANIFEST, f"{T},x,1,a,b", ["a"]),
    (MANIFEST, f"{T},x,0,a", []),
    (MANIFEST, f"{T},x,-0,a", []),
    (MANIFEST, f"{T},x,+01,a", ["a"]),
    (MANIFEST, f"{T},x,2,,b", ["", "b"]),
    (MANIFEST, f'{T},x,2,"a,b"', ['"a', 'b"']),
    (MANIFEST, f"{T},x,0", "too_few_fields"),
    (MANIFEST, f"{T},x,1,,,", "too_few_fields"),
    (MANIFEST, "never,x,many,a", "bad_timestamp"),
    (MANIFEST, f"{T},x,two,a", "bad_count"),
    (MANIFEST, f"{T},x, 1,a", "bad_count"),
    (MANIFEST, f"{T},x,2147483648,a", "bad_count"),
    (MANIFEST, f"{T},x,2147483647,a", "count_out_of_range"),
    (MANIFEST, f"{T},x,3,a,b", "count_out_of_range"),
    (MANIFEST, f"{T},x,-1,a", "count_out_of_range"),
    (MANIFEST, f"{T},x,2,a,", "count_out_of_range"),
    (ARRIVAL, f"{T},a", "a"),
    (ARRIVAL, f"{T},a,extra", "a"),
    (ARRIVAL, f"{T}, a", " a"),
    (ARRIVAL, f"{T},,extra", ""),
    (ARRIVAL, f"{T},", "too_few_fields"),
    (ARRIVAL, "", "too_few_fields"),
    (ARRIVAL, "2024-05-06 12:00:00,a", "bad_timestamp"),
    (ARRIVAL, "2023-02-2912:00:00,a", "bad_timestamp"),
    (ARRIVAL, "2024-05-0624:00:00,a", "bad_timestamp"),
    (ARRIVAL, "2024-05-0623:59:60,a", "bad_timestamp"),
    (ARRIVAL, f"{T}.250,a", "bad_timestamp"),
]


@pytest.fixture(scope="module")
def parsed(spark) -> dict:
    lines_df = spark.createDataFrame(
        [(feed, line) for feed, line, _ in LINE_CASES], ["feed", "line"]
    )
    return {(row["feed"], row["line"]): row for row in dicts(parse_lines(lines_df))}


@pytest.mark.parametrize(("feed", "line", "expected"), LINE_CASES)
def test_parses_or_rejects_line(parsed, feed, line, expected):
    row = parsed[feed, line]

    assert (
        row["reason"] or row["cameras" if feed == MANIFEST else "camera_id"]
    ) == expected
    assert row["ts"] == (None if row["reason"] else NOON)


def test_text_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"line {i} {'x' * (i % 37)}" for i in range(900)]
    (tmp_path / "b.txt").write_text("\r\n".join(lines[100:800]))
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]) + "\n")
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress("\n".join(lines[800:]).encode()))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.files.openCostInBytes": "1",
    }

    with session_settings(spark, small_split_conf):
        actual = dicts(read_lines(spark, {ARRIVAL: str(tmp_path)}, FileFormat.TEXT))

    for sort_col in ("seq", "received_at"):
        assert [
            row["line"] for row in sorted(actual, key=lambda row: row[sort_col])
        ] == lines
        assert len({row[sort_col] for row in actual}) == len(lines)


def test_load_quarantines_malformed_lines_unless_strict(spark, tmp_path, output):
    (tmp_path / "feed.txt").write_text(f"{T},a\nnot a line\n")
    paths = {ARRIVAL: str(tmp_path / "feed.txt")}

    published = ingest.load_feeds(spark, paths, output, FileFormat.TEXT)
    with pytest.raises(
        PySparkException, match=r"is invalid \(too_few_fields\): not a line"
    ):
        ingest.load_feeds(spark, paths, output, FileFormat.TEXT, strict=True)
    with pytest.raises(PySparkException, match="not a line"):
        ingest.validate_feeds(spark, paths, output, FileFormat.TEXT, strict=True)

    assert Folder(spark, output).current_version() == published.folder
    assert rows(published.feed(ARRIVAL), "ts", "camera_id") == to_multiset(
        [(NOON, "a")]
    )
    quarantine_df = published.quarantine()
    assert rows(quarantine_df, "line", "reason") == to_multiset(
        [("not a line", "too_few_fields")]
    )


def test_readmit_is_idempotent_and_keeps_audit_trail(spark, tmp_path, output):
    # These lines are intentionally malformed.
    repairable = [f"{T};b", " 2024-05-06T12:00:00Z ,c;d", "2024-05-06 12:00:00,e"]
    unrepairable = ["2024-05-06  12:00:00,f", f"{T} Z,g", f"{T};h,i"]
    (tmp_path / "feed.txt").write_text(
        "\n".join([f"{T},a", *repairable, *unrepairable])
    )
    paths = {ARRIVAL: str(tmp_path / "feed.txt")}
    loaded = ingest.load_feeds(spark, paths, output, FileFormat.TEXT)

    loaded.readmit()
    loaded.readmit()

    sorted_df = loaded.feed(ARRIVAL).orderBy("seq")
    assert [row["camera_id"] for row in dicts(sorted_df)] == ["a", "b", "c;d", "e"]
    assert rows(loaded.readmitted.read(), "ts", "line") == to_multiset(
        (NOON, line) for line in repairable
    )
    assert rows(loaded.quarantine(), "line", "reason") == to_multiset(
        (line, "bad_timestamp") for line in unrepairable
    )


def test_exported_lines_round_trip_in_order(spark, awkward_dir, tmp_path, output):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export.export_lines(*read_feeds(spark, awkward_dir), output)
    export_dir = Folder(spark, output).current_version()
    unwritable = rows((export_dir / "unwritable").read(), "feed", "seq")
    paths = {
        MANIFEST: (export_dir / "manifests").path,
        ARRIVAL: (export_dir / "arrivals").path,
    }

    loaded = ingest.load_feeds(
        spark, paths, str(tmp_path / "again"), FileFormat.TEXT, strict=True
    )

    assert unwritable
    records = clean_and_sort_records(read_feed_records(awkward_dir))
    for feed, record_type in [(MANIFEST, Manifest), (ARRIVAL, Arrival)]:
        fields_by_seq = {
            record.seq: record[2:]
            for record in records
            if isinstance(record, record_type)
        }
        reloaded = sorted(record_type(**row) for row in dicts(loaded.feed(feed)))
        expected = [
            fields
            for seq, fields in fields_by_seq.items()
            if (feed, seq) not in unwritable
        ]
        assert [record[2:] for record in reloaded] == expected


def test_results_are_exported_as_text_partitioned_by_kind(spark, output):
    export.export_results(
        *make_feed_dfs(spark, parse_scenario("x:b,a y:a,c z:c a b")), output
    )

    export_dir = Path(Folder(spark, output).current_version().path)
    lines_by_partition = {
        partition.name: sorted(
            "".join(map(Path.read_text, partition.glob("part-*"))).splitlines()
        )
        for partition in export_dir.glob("kind=*")
    }
    prefix = "{ts=2024-05-06T12:00:00.000Z,"
    assert lines_by_partition == {
        "kind=completed": [
            f"({prefix} cube='x', cameraLst=[b, a]}},{prefix} cam='b'}})"
        ],
        "kind=incomplete": [
            f"{prefix} cube='y', cameraLst=[a, c]}}",
            f"{prefix} cube='z', cameraLst=[c]}}",
        ],
        "kind=missing_camera": [
            f"{prefix} cam='c', cubeLst=[y, z], tileExists=false}}"
        ],
    }
