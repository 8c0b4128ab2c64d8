"""Replace data files in a Parquet table so that a crash at any point causes no data loss.

New files are written under ``_staged``. A manifest in ``_pending`` then lists the files they replace.
This is the commit point: if the swap is interrupted afterwards, the table's next writer completes it.
Old files are never deleted. They are archived under ``_replaced`` in the table's partition layout, where
they can be read to roll back a repair. Spark's readers ignore all three folders.
"""

import json
import posixpath
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from landfall.functions.times import utc_now
from landfall.storage.filesystem import FileSystem

MAX_CONCURRENT_PARTITIONS = 4
MAX_CONCURRENT_MOVES = 8


class Swap:
    """A single replacement of data files in the table at ``location``."""

    def __init__(self, files: FileSystem, location: str, swap_id: str | None = None):
        swap_id = swap_id or f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
        self._files = files
        self._location = location
        self._note = f"{location}/_pending/{swap_id}"
        self._replaced = f"{location}/_replaced/{swap_id}"
        self.staged = f"{location}/_staged/{swap_id}"

    @classmethod
    def unfinished(cls, files: FileSystem, location: str) -> list["Swap"]:
        """Return the swaps that were committed but not completed."""
        return [
            cls(files, location, swap_id)
            for swap_id in sorted(files.visible_names(f"{location}/_pending"))
        ]

    def decide(self, old_files: Sequence[str]) -> None:
        """Commit the swap by recording that the staged files replace ``old_files`` (paths relative to the table)."""
        self._files.publish_text(self._note, json.dumps(list(old_files)))

    def complete(self) -> None:
        """Apply the remaining file moves. Safe to retry after an interruption."""
        old_names = {
            name if "=" in name else "": set()
            for name in self._files.visible_names(self.staged)
        }
        for partition, name in map(
            posixpath.split, json.loads(self._files.read_text(self._note))
        ):
            old_names.setdefault(partition, set()).add(name)
        self._files.make_folder(self._replaced)
        with ThreadPoolExecutor(MAX_CONCURRENT_PARTITIONS) as pool:
            list(pool.map(self._exchange, old_names, old_names.values()))
        self._files.move(self._note, f"{self._replaced}/_files.json")

    def _exchange(self, partition: str, old_names: set[str]) -> None:
        """Swap one partition's files. Replacing an entire partition takes two renames, regardless of file count."""
        fs = self._files
        roots = (self.staged, self._location, self._replaced)
        staged, live, replaced = (
            posixpath.join(root, partition).rstrip("/") for root in roots
        )
        live_names = fs.visible_names(live)
        if (
            partition
            and live_names
            and live_names <= old_names
            and not fs.exists(replaced)
        ):
            fs.move(live, replaced)
        if not fs.exists(live):
            if fs.exists(staged):
                fs.move(staged, live)
            return
        # Object stores rename by copying, so an interrupted move can leave a file in both locations.
        self._move_all(
            (f"{staged}/{name}", f"{live}/{name}")
            for name in fs.visible_names(staged) - live_names
        )
        fs.make_folder(replaced)
        archived_names = fs.visible_names(replaced)
        self._move_all(
            (
                f"{live}/{name}",
                (
                    f"{replaced}/_{uuid.uuid4().hex}"
                    if name in archived_names
                    else f"{replaced}/{name}"
                ),
            )
            for name in live_names & old_names
        )

    def _move_all(self, moves: Iterable[tuple[str, str]]) -> None:
        with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(lambda move: self._files.move(*move), moves))
