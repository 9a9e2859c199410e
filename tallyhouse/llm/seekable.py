"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially; the seek table allows random access by frame.
"""

import io
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# The format's magic numbers and little-endian struct layouts.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        position = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._file.write(
            struct.pack(_HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._file.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
        self._pending.clear()


class SeekableReader:
    """Reads frames by index. Raises an error if the file is truncated or corrupt."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        file.seek(-_FOOTER_BYTES, io.SEEK_END)
        self.frame_count, descriptor, magic = struct.unpack(
            _FOOTER, file.read(_FOOTER_BYTES)
        )
        if (descriptor, magic) != (0, SEEKABLE_MAGIC):
            raise ValueError("The file doesn't end in a seek table.")
        table_bytes = self.frame_count * struct.calcsize(_ENTRY)
        file.seek(-_FOOTER_BYTES - table_bytes, io.SEEK_END)
        compressed_sizes = (
            size for size, _ in struct.iter_unpack(_ENTRY, file.read(table_bytes))
        )
        self._starts = list(accumulate(compressed_sizes, initial=0))

    def frame(self, index: int) -> bytes:
        """Read and decompress a single frame, verifying its checksum."""
        self._file.seek(self._starts[index])
        compressed = self._file.read(self._starts[index + 1] - self._starts[index])
        return self._decompressor.decompress(compressed)
