"""Zip extraction logic that runs on the executors, inside Spark's Python tasks.

Members are streamed in small blocks, so a decompressed member is never held in memory in full.
"""

import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

from tallyhouse.sources.text_parts import (
    BLOCK_SIZE,
    NOT_UTF8,
    StagedFiles,
    Part,
    as_text,
    skip_line,
    iter_line_blocks,
)

OK = "ok"
DAMAGED = "damaged"
UNREADABLE = "unreadable"
EMPTY = "empty"

# Exceptions raised when reading corrupt, encrypted, unsupported or undecodable content.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class Member(NamedTuple):
    """Metadata for one archive member, or the status of an empty or unreadable archive."""

    member_name: str | None
    status: str
    byte_count: int | None = None
    line_count: int | None = None
    header: str | None = None


class _MemberReadError(Exception):
    """Raised when reading a member fails, to distinguish it from a landing file write error."""


def list_members(content: bytes, data_only: bool = False) -> list[Member]:
    """Scan an archive and return metadata for each file.

    With ``data_only``, list only the CSV files and include their headers.
    """
    archive = _try_open_zip(content)
    if archive is None:
        return [Member(None, UNREADABLE)]
    entries = _data_files(archive) if data_only else _files(archive)
    return [_inspect_member(archive, entry, data_only) for entry in entries] or [
        Member(None, EMPTY)
    ]


def land_archive(landing: str, part_bytes: int, source: dict) -> list[Part]:
    """Extract an archive's CSV members to the landing folder, without their headers.

    If any CSV member can't be read, publish nothing and return only the failures. Each valid CSV
    member is decompressed once, and non-CSV files are never decompressed.
    """
    archive = _try_open_zip(source["zip_bytes"])
    if archive is None:
        return [Part(None, UNREADABLE)]
    staged = StagedFiles(landing)
    parts = []
    failures = []
    for entry in _data_files(archive):
        name = _landed_file_name(source["archive_id"], entry.filename)
        next_block = partial(next, _iter_part_blocks(archive, entry, part_bytes))
        try:
            for part_no in count():
                parts.append(
                    staged.write(iter(next_block, None), entry.filename, name, part_no)
                )
                if parts[-1].byte_count < part_bytes:
                    break
        except _MemberReadError:
            failures.append(
                Part(entry.filename, _diagnose_read_error(archive, entry).status)
            )
    if failures:
        staged.discard()
        return failures
    staged.publish()
    return parts


def _try_open_zip(content: bytes) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except _ZIP_ERRORS:
        return None


def _files(archive: zipfile.ZipFile) -> Iterable[zipfile.ZipInfo]:
    """Return non-directory entries, keeping the last of any duplicate name as extraction would."""
    return {
        entry.filename: entry for entry in archive.infolist() if not entry.is_dir()
    }.values()


def _data_files(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [
        entry for entry in _files(archive) if entry.filename.lower().endswith(".csv")
    ]


def _landed_file_name(archive_id: int, member_name: str) -> str:
    """Build a deterministic, path-safe file name for any member name."""
    sanitized = re.sub(r"[^A-Za-z0-9.-]", "_", member_name)[-80:]
    return f"{archive_id}-{hashlib.sha256(member_name.encode()).hexdigest()[:16]}-{sanitized}"


def _iter_part_blocks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, part_bytes: int
) -> Iterator[bytes | None]:
    """Yield blocks of the member's text after its header, with None ending each part."""
    try:
        with as_text(archive.open(entry)) as text:
            skip_line(text)
            while True:
                yield from iter_line_blocks(text, part_bytes)
                yield None
    except _ZIP_ERRORS as error:
        raise _MemberReadError from error


def _inspect_member(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, with_header: bool
) -> Member:
    try:
        with as_text(archive.open(entry)) as text:
            header = text.readline() if with_header else ""
            line_count = bool(header) + sum(
                block.count(b"\n") for block in iter_line_blocks(text)
            )
            size = text.buffer.tell()
    except _ZIP_ERRORS:
        return _diagnose_read_error(archive, entry)
    return Member(
        entry.filename,
        OK,
        size,
        line_count,
        header.removesuffix("\n") if header else None,
    )


def _diagnose_read_error(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> Member:
    """Classify a read error as corruption or invalid UTF-8.

    Corruption often surfaces as a decoding error first, so only the checksum can tell them apart.
    """
    try:
        with archive.open(entry) as stream:
            size = sum(map(len, iter(lambda: stream.read(BLOCK_SIZE), b"")))
    except _ZIP_ERRORS:
        return Member(entry.filename, DAMAGED)
    return Member(entry.filename, NOT_UTF8, size)
