"""File operations using the session's Hadoop FileSystem API, supporting any path Spark can write to."""

import re
import threading
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import compress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# On local or mounted disks, Hadoop writes a checksum sidecar per data file, doubling the file count of a write to
# hundreds of day partitions. Parquet pages have their own checksums. Other file systems ignore these options.
WITHOUT_SIDE_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_REQUESTS_AT_ONCE = 8

_own_folders: set[str] = set()
# HDFS rejects a rename onto an existing file, but the local file system does not.
_naming_lock = threading.Lock()


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so the pattern matches only ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def existing(self, paths: Iterable[str]) -> list[str]:
        """Return the paths that exist. Checks run concurrently because remote storage has high latency."""
        paths = list(paths)
        with ThreadPoolExecutor(_REQUESTS_AT_ONCE) as pool:
            return list(compress(paths, pool.map(self.exists, paths)))

    def size(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def children(self, folder: str) -> list[str]:
        """List the entry names in a folder, excluding those Spark treats as hidden."""
        return sorted(self._visible_names(folder))

    def has_files(self, folder: str) -> bool:
        """Return whether the folder contains any non-hidden file, searching recursively."""
        paths = (f"{folder}/{name}" for name in self._visible_names(folder))
        return any(
            self._fs.isFile(self._path(path)) or self.has_files(path) for path in paths
        )

    def matching(self, folder: str, pattern: str) -> list[str]:
        """List the paths under ``folder`` that match a glob pattern."""
        entries = (
            self._fs.globStatus(self._path(f"{literal_pattern(folder)}/{pattern}"))
            or []
        )
        return sorted(
            entries[index].getPath().toString() for index in range(len(entries))
        )

    def create_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _naming_lock:
            if self.exists(path) or not self._fs.rename(
                self._path(temp_path), self._path(path)
            ):
                raise FileExistsError(path)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder, merging into the target folder if it exists. Retry to resume an interrupted move."""
        pending = self._move_or_descend(source, target)
        with ThreadPoolExecutor(_REQUESTS_AT_ONCE) as pool:
            while pending:
                pending = [
                    pair
                    for children in pool.map(self._move_or_descend, *zip(*pending))
                    for pair in children
                ]

    def new_folder(self, parent: str, prefix: str) -> str:
        """Return a unique path under ``parent`` that this process owns and may later delete."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        _own_folders.add(folder)
        return folder

    def is_own(self, path: str) -> bool:
        """Return whether the deepest UUID-suffixed folder in ``path`` came from ``new_folder`` in this process."""
        match = re.match(r".*-[0-9a-f]{32}(?=/|\Z)", path)
        return bool(match) and match[0] in _own_folders

    def remove_if_own(self, folder: str, at_exit: bool = False) -> bool:
        """Delete a folder only if this process owns it (see ``is_own``). Nothing else is ever deleted."""
        if not self.is_own(folder):
            return False
        if at_exit:
            return self._fs.mkdirs(self._path(folder)) and self._fs.deleteOnExit(
                self._path(folder)
            )
        _own_folders.discard(folder)
        return self._fs.delete(self._path(folder), True)

    def _move_or_descend(self, source: str, target: str) -> list[tuple[str, str]]:
        """Rename ``source``, or return (source, target) pairs for its children if ``target`` is an existing folder."""
        source_path = self._path(source)
        target_path = self._path(target)
        try:
            if self._fs.isDirectory(target_path):
                return [
                    (f"{source}/{name}", f"{target}/{name}")
                    for name in self.children(source)
                ]
            if self._fs.exists(target_path) or not self._fs.rename(
                source_path, target_path
            ):
                raise OSError(f"could not move {source} to {target}")
        except (OSError, Py4JJavaError):
            # If the source no longer exists, a concurrent writer has completed the same move.
            if self._fs.exists(source_path):
                raise
        return []

    def _visible_names(self, folder: str) -> Iterator[str]:
        entries = self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return (name for name in names if not name.startswith(("_", ".")))
