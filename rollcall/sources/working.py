"""Temporary job files that must survive a crash for as long as they are needed.

A run deletes only the uniquely named folders that it created itself. Obsolete folders from earlier
runs are moved to ``leftovers``, which an operator can safely empty at any time.
"""

from collections.abc import Collection
from uuid import uuid4

from rollcall.sources.folders import Folder

FOLDER_PREFIX = "files-"


class _UniqueFolder(Folder):
    """A newly created folder with a unique name."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, (parent / f"{FOLDER_PREFIX}{uuid4().hex}").path)
        self.create()

    def discard(self, subpath: str) -> None:
        self._file_system.delete((self / subpath)._location, True)


class WorkingFolders:
    """Manages the working folders under ``root``, identified by name."""

    def __init__(self, root: Folder):
        self.root = root
        self._made: dict[str, _UniqueFolder] = {}

    def new(self) -> str:
        """Create an empty folder and return its name."""
        folder = _UniqueFolder(self.root)
        name = folder.path.rpartition("/")[2]
        self._made[name] = folder
        return name

    def free(self, name: str, subpath: str = "") -> None:
        """Delete a folder, or a subpath within it, if this run created the folder."""
        if name in self._made:
            self._made[name].discard(subpath)

    def keep_only(self, names_to_keep: Collection[str]) -> None:
        """Delete all other folders, or move them to ``leftovers`` if from an earlier run."""
        for name in set(self.root.names(f"{FOLDER_PREFIX}*")).difference(names_to_keep):
            if name in self._made:
                self._made.pop(name).discard("")
            else:
                leftovers_dir = self.root / "leftovers"
                leftovers_dir.create()
                (self.root / name).move_to(leftovers_dir / uuid4().hex)


class Cursor:
    """A monotonically increasing number and a short note, stored in an empty marker file's name."""

    def __init__(self, folder: Folder, label: str):
        self._folder, self._label = folder, label
        markers = (name.split("=")[1:] for name in folder.names(f"{label}=*"))
        self.number, self.note = max(
            ((int(number), note) for number, note in markers), default=(-1, "")
        )

    def advance(self, number: int, note: str = "") -> None:
        """Advance the cursor and persist its new position."""
        new_marker = self._file(number, note)
        if self.number < 0:
            new_marker.touch()
        else:
            self._file(self.number, self.note).move_to(new_marker)
        self.number, self.note = number, note

    def _file(self, number: int, note: str) -> Folder:
        return self._folder / f"{self._label}={number}={note}"
