"""Streaming line-by-line file I/O inside Spark tasks, using PyArrow file systems.

This module is pickled by value with each job, so executors need only pyarrow and not the library itself.
"""

import errno
import gzip
import io
import sys
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import chain, islice
from urllib.parse import quote

from pyarrow import ArrowException, fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GZIP_SUFFIX = ".gz"

_BUFFER_BYTES = 1 << 16


class TaskFiles:
    """Reads and writes files under a directory URI, which must include its scheme. ``*.gz`` files use gzip."""

    def __init__(self, folder: str):
        scheme, _, location = folder.partition(":")
        uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
        self._store, self._root = fs.FileSystem.from_uri(uri)

    @classmethod
    def can_reach(cls, folder: str) -> bool:
        """Return whether PyArrow can access the directory.

        PyArrow does not support every Hadoop file system and does not see the Hadoop configuration.
        """
        try:
            files = cls(folder)
            return files._store.get_file_info(files._root).type == fs.FileType.Directory
        except (OSError, ArrowException):
            return False

    def find(self, path: str) -> fs.FileInfo | None:
        """Return the file's size and modification time, or None if the path is missing or is a directory."""
        try:
            info = self._store.get_file_info(f"{self._root}/{path}")
        except OSError as error:
            if error.errno == errno.ENAMETOOLONG:
                return None
            raise
        return info if info.is_file else None

    def read_lines(self, path: str) -> Iterator[bytes]:
        """Yield lines as Spark's text reader does: split on line feeds only, with the byte order mark stripped."""
        compression = "gzip" if path.endswith(GZIP_SUFFIX) else None
        stream = self._store.open_input_stream(
            f"{self._root}/{path}", compression=compression
        )
        with io.BufferedReader(stream, _BUFFER_BYTES) as reader:
            if first_line := reader.readline().removeprefix(BOM_UTF8):
                yield from (
                    line.removesuffix(b"\n") for line in chain([first_line], reader)
                )

    def write_lines(self, path: str, lines: Iterator[bytes]) -> None:
        """Write the file atomically. No file is created if ``lines`` is empty."""
        if not (head := list(islice(lines, 1))):
            return
        parent_dir = f"{self._root}/{path}".rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        self._store.create_dir(parent_dir)
        with self._store.open_output_stream(temp_path, compression=None) as stream:
            output_stream = (
                gzip.GzipFile("", "wb", 1, stream, mtime=0)
                if path.endswith(GZIP_SUFFIX)
                else stream
            )
            with io.BufferedWriter(output_stream, _BUFFER_BYTES) as writer:
                writer.writelines(line + b"\n" for line in chain(head, lines))
        self._store.move(temp_path, f"{self._root}/{path}")
