"""Generators for small, random synthetic tables that cover edge cases."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import Arrival, Manifest, write_tables

# The last two values sort differently in UTF-8 and UTF-16.
PLAIN_CAMERAS = ["a", "b", "c", "d", "e", "f", "g", "é", "～", "\U0001f4f7"]
EDGE_CASE_CAMERAS = [
    "A",
    " b",
    "c\t",
    "d\u00a0",
    "É",
    "e\u0301",
    "",
    "g,h",
    "line\nbreak",
    None,
]
CUBES = ["x", "y", "z", "w", "X", "", "～", "\U0001f4e6", "p,q", None]

# These delays produce many ties, plus values at or just past each threshold the queries use.
TYPICAL_DELAYS_S = [0, 1, 1, 2, 2, 3, 5, 9.999, 10, 30]
EDGE_CASE_DELAYS_S = [
    -4000,
    -2,
    10.001,
    60,
    60.001,
    300,
    1499,
    1500,
    1500.001,
    3600,
    86400,
    90000,
]
GAPS_S = [1, 1, 1, 2, 2, 5, 30, 59, 60, 61, 1500]

# Start times of takes that span midnight, a daylight saving transition, and a job restart.
TYPED_STARTS = [(3, 8, 23, 58, 30), (3, 10, 2, 29, 0), (3, 10, 5, 28, 50)]
RAW_STARTS = [(2, 28, 9, 29, 58), (2, 29, 23, 59, 50), (3, 10, 2, 30, 0)]

# Malformed lines, and valid lines that look malformed; {} is replaced with a valid timestamp.
EDGE_CASE_LINES = [
    "",
    ",,,",
    "time,cube,count,cameras",
    "{}",
    "{},",
    "{},,x",
    "{},x,0",
    "{},x,0,a",
    "{},x,-0,a",
    "{},x,+1,a,b",
    "{},x,2,a,",
    "{},x,2,,b",
    "{},x, 1,a",
    "{},x,1.0,a",
    "{},x,١,a",
    "{},x,-1,a",
    "{},x,2147483647,a",
    "{},x,2147483648,a",
    "{};x;1;a",
    " {},x,1,a",
    "{} ,x,1,a",
    "2024-02-3012:00:00,x,1,a",
    "2024-02-2824:00:00,x,1,a",
    "2024-02-2823:59:60,x,1,a",
    "2024-2-2812:00:00,x,1,a",
    "1969-12-3123:59:59,x,1,a",
]


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    """Write every table to a data directory and return its path."""
    rng = random.Random(seed)
    manifests, arrivals = _feeds(rng, TYPED_STARTS)
    raw_manifests, raw_arrivals = _feeds(rng, RAW_STARTS)
    dates = [datetime(1999, 1, 1), datetime(1999, 1, 2), None]
    suppliers = [*range(12), None]
    return write_tables(
        data_dir,
        manifests=manifests,
        arrivals=arrivals,
        manifest_updates=_generate_manifest_updates(rng, manifests),
        arrival_backfill=_generate_arrival_backfill(rng, manifests, arrivals),
        manifest_lines=_lines(rng, raw_manifests),
        arrival_lines=_lines(rng, raw_arrivals),
        cube_watchlist=[(cube,) for cube in ["x", "x", "", "Y", None, "\U0001f4e6"]],
        orders=[(key, rng.choice(dates)) for key in range(-30, 0)],
        lineitem=[
            (rng.randrange(-35, 0), rng.choice(suppliers), rng.choice([*"RRRrN", None]))
            for _ in range(90)
        ],
    )


def _feeds(
    rng: random.Random, starts: list[tuple]
) -> tuple[list[Manifest], list[Arrival]]:
    timestamps = []
    for start in starts:
        timestamps.append(datetime(2024, *start, tzinfo=UTC))
        for _ in range(25):
            timestamps.append(timestamps[-1] + timedelta(seconds=rng.choice(GAPS_S)))
    default_cameras = {
        cube: rng.sample(PLAIN_CAMERAS, rng.randint(1, 4)) for cube in CUBES
    }
    hot_ts = timestamps[2]

    manifests, arrivals = [], []
    for ts in timestamps:
        for cube in rng.sample(CUBES, rng.randint(0, 7)):
            for _ in range(rng.choice([1, 1, 1, 2, 4])):
                cameras = (
                    default_cameras[cube]
                    if rng.random() < 0.7
                    else _random_camera_list(rng)
                )
                manifests.append((_random_received_at(rng, ts), ts, cube, cameras))
        for camera in rng.sample(PLAIN_CAMERAS, rng.randint(4, 10)):
            camera_id = camera if rng.random() < 0.9 else rng.choice(EDGE_CASE_CAMERAS)
            event_ts = ts + timedelta(seconds=2) if camera == "g" else ts
            for _ in range(rng.randint(1, 2)):
                arrivals.append((_random_received_at(rng, ts), event_ts, camera_id))

    # Add skew: one manifest key and one tile key each account for a third of their feed.
    for _ in range(len(manifests) // 2):
        cameras = rng.choice([["a"], ["a"], ["a"], ["a", "b"], ["b", "a"], ["nobody"]])
        manifests.append((_random_received_at(rng, hot_ts), hot_ts, "x", cameras))
    for _ in range(len(arrivals) // 2):
        arrivals.append((_random_received_at(rng, hot_ts), hot_ts, "a"))

    # Simulate clocks that are unset or were reset to the Unix epoch.
    for ts in [
        None,
        datetime(1970, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]:
        manifests += [
            (timestamps[5], ts, "x", ["a"]),
            (timestamps[5], ts, "y", ["a", "b"]),
        ]
        arrivals.append((timestamps[6], ts, "a"))

    typed_arrivals = _shuffle_and_assign_seq(rng, Arrival, arrivals)
    return (
        _shuffle_and_assign_seq(rng, Manifest, manifests),
        typed_arrivals + typed_arrivals[:60],
    )


def _random_received_at(rng: random.Random, ts: datetime) -> datetime:
    delays = TYPICAL_DELAYS_S if rng.random() < 0.8 else EDGE_CASE_DELAYS_S
    return ts + timedelta(seconds=rng.choice(delays))


def _random_camera_list(rng: random.Random) -> list[str | None] | None:
    cameras = rng.choices(PLAIN_CAMERAS * 3 + EDGE_CASE_CAMERAS, k=rng.randint(0, 5))
    return None if rng.random() < 0.1 else cameras


def _shuffle_and_assign_seq(
    rng: random.Random, record_type: type, records: list[tuple], first: int = 0
) -> list:
    shuffled = rng.sample(records, len(records))
    return [record_type(seq, *record) for seq, record in enumerate(shuffled, first)]


def _generate_manifest_updates(
    rng: random.Random, manifests: list[Manifest]
) -> list[Manifest]:
    corrections = [
        (
            original.received_at + timedelta(days=rng.choice([-1, 0, 2, 2])),
            original.ts,
            rng.choice([original.cube_id, original.cube_id, "new"]),
            rng.choice([original.cameras, _random_camera_list(rng)]),
        )
        for original in rng.choices(manifests, k=200)
    ]
    tied_updates = [
        original._replace(cameras=["other"]) for original in manifests[20:40]
    ]
    return (
        manifests[:20]
        + tied_updates
        + _shuffle_and_assign_seq(rng, Manifest, corrections, first=10**6)
    )


def _generate_arrival_backfill(
    rng: random.Random, manifests: list[Manifest], arrivals: list[Arrival]
) -> list[Arrival]:
    recovered = [
        (
            manifest.received_at + timedelta(days=rng.choice([-1, 1, 1, 2])),
            manifest.ts,
            camera,
        )
        for manifest in rng.choices(manifests, k=250)
        for camera in manifest.cameras or []
    ]
    backdated = [
        original._replace(received_at=original.received_at - timedelta(hours=5))
        for original in arrivals[20:30]
    ]
    new_arrivals = _shuffle_and_assign_seq(rng, Arrival, recovered, first=10**6)
    return arrivals[:20] + backdated + new_arrivals + new_arrivals[:10]


def _lines(rng: random.Random, records: list[Manifest] | list[Arrival]) -> list[tuple]:
    lines = []
    for seq, record in enumerate(records):
        formatted_ts = f"{record.ts:%Y-%m-%d%H:%M:%S}" if record.ts else "never"
        if isinstance(record, Manifest):
            fields = [
                record.cube_id,
                str(len(record.cameras or [])),
                *(record.cameras or []),
            ]
        else:
            fields = [record.camera_id]
        line = ",".join([formatted_ts, *(field or "" for field in fields)]).replace(
            "\n", " "
        )
        if seq < len(EDGE_CASE_LINES) or rng.random() < 0.02:
            line = EDGE_CASE_LINES[seq % len(EDGE_CASE_LINES)].format(formatted_ts)
        lines.append((seq, record.received_at, line))
    return lines
