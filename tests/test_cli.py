"""CLI job tests using two plain text feeds with out-of-order timestamps."""

import pytest

from rollcall import cli
from tests.support import at, to_multiset, rows

# Both feeds are synthetic test data.
MANIFESTS = """\
2024-05-0612:00:00,north,2,left,right
2024-05-0612:00:07,south,2,floor,roof
2024-05-0612:00:04,east,3,crane,dolly,wide"""

ARRIVALS = """\
2024-05-0612:00:04,wide
2024-05-0612:00:00,left
2024-05-0612:00:00,right
2024-05-0612:00:04,dolly
2024-05-0612:00:04,crane
2024-05-0612:00:07,floor"""

EXPECTED_COMPLETED = to_multiset([("north", "right"), ("east", "crane")])


@pytest.fixture
def run(spark, tmp_path, output):
    (tmp_path / "manifests.csv").write_text(MANIFESTS)
    (tmp_path / "arrivals.csv").write_text(ARRIVALS)
    path_args = [
        f"--{feed}={tmp_path / feed}.csv" for feed in ("manifests", "arrivals")
    ]
    return lambda *args: cli.main(
        [*args, *path_args, "--format=text", f"--output={output}"], spark
    )


def test_completions_report_last_arriving_camera_as_trigger(spark, run, output, capsys):
    run("completions", "--show=5")

    completed_df = spark.read.parquet(f"{output}/completed")
    assert rows(completed_df, "cube_id", "trigger_camera_id") == EXPECTED_COMPLETED
    assert "[crane, dolly, wide]" in capsys.readouterr().out


def test_expiries_are_reported_once_at_end_of_input(spark, run, output):
    run("expiries", "--wait=90")
    run("expiries", "--wait=90")

    missing_df = spark.read.parquet(f"{output}/missing_camera")
    assert rows(missing_df, "camera_id", "cubes", "expires_at") == to_multiset(
        [("roof", ["south"], at(97))]
    )


@pytest.mark.parametrize(("max_delay", "late"), [(0, [("right",)]), (4, [])])
def test_max_delay_extends_wait_for_selected_cube(
    spark, tmp_path, output, max_delay, late
):
    def write_and_run(filename: str, *args: str, **feed_contents: str) -> None:
        for feed, text in feed_contents.items():
            (tmp_path / feed).mkdir(exist_ok=True)
            (tmp_path / feed / filename).write_text(text)
        path_args = [
            f"--{feed}={tmp_path / feed}" for feed in ("manifests", "arrivals")
        ]
        options = [
            "--format=text",
            "--wait=3",
            f"--max-delay={max_delay}",
            "--cubes",
            "north",
        ]
        cli.main(["expiries", *path_args, f"--output={output}", *options, *args], spark)

    write_and_run(
        "first",
        "--growing",
        manifests=MANIFESTS,
        arrivals=ARRIVALS.replace("right", "left"),
    )
    write_and_run("second", arrivals="2024-05-0612:00:00,right")

    assert rows(spark.read.parquet(f"{output}/late"), "camera_id") == to_multiset(late)
    assert rows(
        spark.read.parquet(f"{output}/missing_camera"), "camera_id"
    ) == to_multiset(late)


def test_lines_after_feed_end_are_treated_as_late(spark, run, tmp_path, output):
    ended_arg = "--ended=arrival=2024-05-06T12:00:04"
    home_arg = f"--home={tmp_path}/home"

    run("expiries", "--growing", "--wait=2", ended_arg, home_arg)

    assert rows(spark.read.parquet(f"{output}/incomplete"), "cube_id") == to_multiset(
        [("east",)]
    )
    assert spark.read.parquet(f"{output}/late").count() == 4


def test_rejects_negative_max_delay(run):
    with pytest.raises(ValueError, match="negative"):
        run("outcomes", "--max-delay=-1")


def test_load_with_repair_recovers_malformed_lines(spark, run, tmp_path, output):
    (tmp_path / "arrivals.csv").write_text(ARRIVALS + "\n2024-05-06T12:00:07Z;roof\n")

    run("load", "--repair")

    version_path = f"{output}/version=1"
    assert spark.read.parquet(f"{version_path}/arrivals").count() == 6
    assert rows(
        spark.read.parquet(f"{version_path}/readmitted"), "camera_id"
    ) == to_multiset([("roof",)])


def test_reconcile_rerun_supersedes_previous_result(spark, run, tmp_path, output):
    def read_published(table: str, *columns: str):
        return rows(spark.read.parquet(f"{output}/current/{table}"), *columns)

    run("reconcile")
    assert (
        read_published("completed", "cube_id", "trigger_camera_id")
        == EXPECTED_COMPLETED
    )
    assert read_published("missing_camera", "camera_id") == to_multiset([("roof",)])

    (tmp_path / "arrivals.csv").write_text(ARRIVALS + "\n2024-05-0612:00:07,roof\n")
    run("reconcile")
    assert read_published("completed", "cube_id") == to_multiset(
        [("north",), ("east",), ("south",)]
    )
    assert not read_published("incomplete") and not read_published("missing_camera")


@pytest.mark.parametrize("given", ["--manifests=m", "--arrivals=a"])
def test_both_feeds_are_required(given, capsys):
    with pytest.raises(SystemExit):
        cli.main(["outcomes", given, "--output=o"])

    assert "required" in capsys.readouterr().err
