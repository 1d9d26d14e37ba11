"""Pure-Python, row-by-row reference implementation of the join, used to verify the Spark jobs."""

from collections import Counter
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

from tests.support import Arrival, Manifest


def clean_and_sort_records(
    records: Iterable[Manifest | Arrival],
) -> list[Manifest | Arrival]:
    """Drop null keys and null cameras, then sort by receipt time with manifests first on ties."""
    valid_records = [
        record for record in records if record.ts is not None and record[3] is not None
    ]
    cleaned = [
        (
            record._replace(
                cameras=[
                    camera for camera in record.cameras or [] if camera is not None
                ]
            )
            if isinstance(record, Manifest)
            else record
        )
        for record in valid_records
    ]
    return sorted(
        cleaned, key=lambda row: (row.received_at, isinstance(row, Arrival), row.seq)
    )


class ReferenceReplay:
    """Join state built by replaying records one at a time."""

    def __init__(self, records: Iterable[Manifest | Arrival]):
        self.lists = {}
        self.first_receipt = {}
        self.completions = []
        self._waiting = {}
        self._emitted = Counter()
        for record in clean_and_sort_records(records):
            if isinstance(record, Arrival):
                self.first_receipt.setdefault(
                    (record.ts, record.camera_id), record.received_at
                )
            elif self.lists.get((record.ts, record.cube_id)) != record.cameras:
                self.lists[record.ts, record.cube_id] = record.cameras
                self._waiting.setdefault(record.ts, {})[record.cube_id] = record.seq
            self._release(record.ts)

    def missing(self) -> dict[tuple, set[str]]:
        """Return the missing cameras for each incomplete manifest."""
        return {
            key: missing_cameras
            for key in self.lists
            if (missing_cameras := self._lacking(*key))
        }

    def _lacking(self, ts, cube) -> set[str]:
        return {
            camera
            for camera in self.lists[ts, cube]
            if (ts, camera) not in self.first_receipt
        }

    def _release(self, ts) -> None:
        for cube, seq in list(self._waiting.get(ts, {}).items()):
            cameras = self.lists[ts, cube]
            if cameras and not self._lacking(ts, cube):
                del self._waiting[ts][cube]
                self._emitted[ts, cube] += 1
                _, trigger = max(
                    (self.first_receipt[ts, camera], camera) for camera in cameras
                )
                self.completions.append(
                    (seq, ts, cube, cameras, trigger, self._emitted[ts, cube])
                )


def find_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> set[frozenset]:
    """Return the connected components of a graph by checking every pair of nodes."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in combinations(list(component_by_node), 2):
        if component_by_node[left] is not component_by_node[right] and has_edge(
            left, right
        ):
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
