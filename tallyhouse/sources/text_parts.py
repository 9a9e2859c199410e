"""Helpers that run inside Spark's Python tasks to land text files and read them back.

Text is streamed in small blocks. Large files are split into parts that can be loaded in parallel.
"""

import hashlib
import io
import math
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

from tallyhouse.sources.files import resolve_filesystem

NOT_UTF8 = "not_utf8"

BLOCK_SIZE = 16 * 1024
# An output batch is flushed to Spark as soon as it reaches either limit.
ROWS_PER_BATCH = 1024
CHARACTERS_PER_BATCH = 256 * 1024


class Part(NamedTuple):
    """A landed file of consecutive source lines, or the ``fault`` that prevented landing it."""

    member_name: str | None
    fault: str | None = None
    part_no: int | None = None
    file_name: str | None = None
    line_count: int | None = None
    byte_count: int | None = None
    digest: str | None = None


class Block(NamedTuple):
    """Consecutive lines joined by LF."""

    first_line_no: int
    lines: str


class StagedFiles:
    """Files written under hidden temporary names and moved to their final paths only on success."""

    def __init__(self, folder_uri: str):
        self._files, self._folder = resolve_filesystem(folder_uri)
        self._targets: dict[str, str] = {}

    def write(
        self, blocks: Iterable[bytes], member_name: str, name: str, part_no: int
    ) -> Part:
        """Stage one part of a source. Parts after the first get their number as a name suffix."""
        file_name = f"{name}.{part_no}" if part_no else name
        temp_path = f"{self._folder}/.{uuid.uuid4().hex}"
        digest = hashlib.sha256()
        line_count = 0
        byte_count = 0
        with self._files.open_output_stream(temp_path) as output:
            self._targets[temp_path] = f"{self._folder}/{file_name}"
            for block in blocks:
                digest.update(block)
                line_count += block.count(b"\n")
                byte_count += output.write(block)
        counts = line_count, byte_count
        return Part(member_name, None, part_no, file_name, *counts, digest.hexdigest())

    def publish(self) -> None:
        """Move each staged file to its final path, overwriting any existing file."""
        for temp_path, target_path in self._targets.items():
            self._files.create_dir(posixpath.dirname(target_path))
            self._files.move(temp_path, target_path)

    def discard(self) -> None:
        """Delete the staged files."""
        for temp_path in self._targets:
            self._files.delete_file(temp_path)


def as_text(stream: io.IOBase) -> io.TextIOWrapper:
    """Decode a binary stream as strict UTF-8, normalizing CRLF and CR to LF."""
    return io.TextIOWrapper(stream, encoding="utf-8")


def skip_line(text: io.TextIOWrapper) -> None:
    """Skip one line of any length."""
    while (chunk := text.readline(BLOCK_SIZE)) and not chunk.endswith("\n"):
        pass


def iter_line_blocks(
    text: io.TextIOWrapper, min_bytes: float = math.inf
) -> Iterator[bytes]:
    """Yield blocks up to the first line end after ``min_bytes``, adding a final LF if missing."""
    bytes_read, at_line_end = 0, True
    while bytes_read < min_bytes or not at_line_end:
        block = (text.read if bytes_read < min_bytes else text.readline)(
            BLOCK_SIZE
        ).encode()
        if not block:
            break
        bytes_read = bytes_read + len(block)
        at_line_end = block.endswith(b"\n")
        yield block
    if not at_line_end:
        yield b"\n"


def land_range(landing: str, part_bytes: int, source: dict) -> list[Part]:
    """Land the lines that start in one byte range of a plain file, skipping the file's header."""
    fs, path = resolve_filesystem(source["path"])
    name = source["member_name"]
    part_no = source["part_no"]
    staged_files = StagedFiles(landing)
    with fs.open_input_file(path) as file:
        start, end = (
            _find_line_start(file, index * part_bytes)
            for index in (part_no, part_no + 1)
        )
        text = as_text(file.get_stream(start, end - start))
        try:
            if part_no == 0:
                skip_line(text)
            part = staged_files.write(iter_line_blocks(text), name, name, part_no)
        except UnicodeDecodeError:
            staged_files.discard()
            return [Part(name, NOT_UTF8)]
    staged_files.publish()
    return [part]


def read_part(landing: str, part: dict) -> Iterator[Block]:
    """Yield the lines of a landed part in blocks. Raise ``ValueError`` on a checksum mismatch."""
    fs, path = resolve_filesystem(f"{landing}/{part['file_name']}")
    digest = hashlib.sha256()
    line_no = part["first_line_no"]
    with io.BufferedReader(fs.open_input_file(path)) as file:
        while block := file.read(BLOCK_SIZE) + file.readline():
            digest.update(block)
            yield Block(line_no, block[:-1].decode())
            line_no += block.count(b"\n")
    if digest.hexdigest() != part["digest"]:
        raise ValueError(
            f"{path} has changed since it was listed; stage the source again."
        )


def map_records(
    expand: Callable[[dict], Iterable[NamedTuple]],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flat-map rows with ``expand``, merging each output record with its input row."""
    rows = (
        {name: row.get(name) for name in schema.names} | record._asdict()
        for batch in batches
        for row in batch.to_pylist()
        for record in expand(row)
    )
    buffer, char_count = [], 0
    for row in rows:
        buffer.append(row)
        char_count += sum(
            len(value) for value in row.values() if isinstance(value, str)
        )
        if len(buffer) == ROWS_PER_BATCH or char_count >= CHARACTERS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, char_count = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line boundary (file start, after an LF, or EOF) at or after ``offset``."""
    while 0 < offset < file.size():
        if (newline_index := file.read_at(BLOCK_SIZE, offset - 1).find(b"\n")) >= 0:
            return offset + newline_index
        offset += BLOCK_SIZE
    return min(offset, file.size())
