"""Read and write the Zstandard seekable format: independent frames, then a skippable frame that lists their sizes.

Any Zstandard decoder can read these files sequentially, and the seek table allows random access to individual frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts for the skippable frame header, the per-frame seek table entry, and the footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class FrameWriter:
    """Buffers records into frames of about ``frame_bytes``. Records are never split across frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._sink.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
        self._pending = bytearray()


class FrameReader:
    """Reads individual frames from a file written by ``FrameWriter``. A truncated or corrupt file raises an error."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER_BYTES
        num_frames, _, magic = (
            struct.unpack(_FOOTER, source.read_at(_FOOTER_BYTES, footer_offset))
            if footer_offset >= 0
            else (0, 0, 0)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        seek_table = source.read_at(
            num_frames * _ENTRY_BYTES, footer_offset - num_frames * _ENTRY_BYTES
        )
        self._starts = list(
            accumulate(
                (size for size, _ in struct.iter_unpack(_ENTRY, seek_table)), initial=0
            )
        )

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        start, stop = self._starts[index : index + 2]
        return zstandard.decompress(self._source.read_at(stop - start, start))
