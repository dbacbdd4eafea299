"""Versioned manifests that record which data directories make up a table.

Spark's overwrite mode clears a directory before writing to it. The lake instead writes alongside the old data and then
commits a small manifest, so readers see either the old version or the new one, and a failed job leaves the old version
current.
"""

import json
import logging
from collections.abc import Iterable
from dataclasses import dataclass, field

from tallylake.sources.filesystem import FileSystem

logger = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the table first. Nothing was published, so the job can be retried."""


@dataclass(frozen=True)
class Version:
    number: int = 0
    notes: dict = field(default_factory=dict)


class VersionLog:
    """Commit log of the table at ``path``. Version 0 is the table before its first write."""

    def __init__(self, files: FileSystem, path: str):
        self._files = files
        self._path = path

    def current(self) -> Version:
        """Return the latest version, using binary search to avoid listing a long history."""
        low, high = 0, 1
        while self._files.exists(self._note(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._files.exists(self._note(mid)) else (low, mid)
            )
        return self.get(low)

    def get(self, number: int) -> Version:
        return (
            Version(number, json.loads(self._files.read_text(self._note(number))))
            if number
            else Version()
        )

    def publish(self, after: Version, **changes) -> Version:
        """Commit the version that follows ``after``. If two writers start from it, only the first succeeds."""
        version = Version(after.number + 1, after.notes | changes)
        try:
            self._files.create_text(
                self._note(version.number), json.dumps(version.notes)
            )
        except FileExistsError:
            raise ConcurrentWriteError(
                f"{self._path} changed while this job was writing to it"
            ) from None
        logger.info("published version %d of %s", version.number, self._path)
        return version

    def new_folder(self) -> str:
        """Return the name of an unused data directory for the table."""
        return self._files.new_folder(self._path, "data").rpartition("/")[2]

    def folders_other_than(self, active_dirs: Iterable[str | None]) -> list[str]:
        """Return the paths of unreferenced data directories left by earlier versions and failed jobs."""
        unreferenced = set(self._files.children(self._path)) - set(active_dirs)
        return [
            f"{self._path}/{name}"
            for name in sorted(unreferenced)
            if name.startswith("data-")
        ]

    def _note(self, number: int) -> str:
        return f"{self._path}/_versions/{number:09d}.json"
