"""Serialization and parsing of WARC 1.1 response and revisit records."""

import re
from typing import NamedTuple, Self
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Every record requires a target URI; this registered URI is the placeholder for a missing one.
UNKNOWN_TARGET = "about:invalid"

_VERSION = "WARC/1.1"
_LINE_END = "\r\n"
_GAP = b"\r\n\r\n"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _GAP
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")


class Record(NamedTuple):
    """A captured page. Revisits omit the payload and reference its record in ``refers_to``."""

    record_id: str
    page_id: int | None
    url: str | None
    payload_digest: str
    refers_to: str | None
    payload: bytes | None

    @property
    def record_type(self) -> str:
        """Either ``response`` or ``revisit``."""
        return "response" if self.refers_to is None else "revisit"

    def serialize(self, date: str) -> bytes:
        """Serialize the record with trailing blank lines, escaping URL control characters."""
        is_revisit = self.refers_to is not None
        block = _HTTP_HEADER if is_revisit else _HTTP_HEADER + self.payload
        url = UNKNOWN_TARGET if self.url is None else self.url
        headers = {
            "WARC-Type": self.record_type,
            "WARC-Record-ID": f"<{self.record_id}>",
            "WARC-Date": date,
            "WARC-Target-URI": _CONTROL_CHAR_PATTERN.sub(
                lambda match: quote(match[0]), url
            ),
            "WARC-Page-ID": self.page_id,
            "WARC-Payload-Digest": f"sha256:{self.payload_digest}",
            "WARC-Refers-To": f"<{self.refers_to}>" if is_revisit else None,
            "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        lines = [
            f"{name}: {value}" for name, value in headers.items() if value is not None
        ]
        return _LINE_END.join([_VERSION, *lines]).encode() + _GAP + block + _GAP

    @classmethod
    def parse(cls, content: bytes, offset: int) -> tuple[Self, int]:
        """Parse the record at ``offset`` and return it with the offset of the next record."""
        header_end = content.index(_GAP, offset)
        version, *lines = content[offset:header_end].decode().split(_LINE_END)
        headers = dict(line.split(": ", 1) for line in lines)
        block_start = header_end + len(_GAP)
        block_end = block_start + int(headers["Content-Length"])
        if version != _VERSION or not content.startswith(_GAP, block_end):
            raise ValueError(f"No whole WARC record starts at offset {offset}.")
        is_revisit = headers["WARC-Type"] == "revisit"
        url = headers["WARC-Target-URI"]
        record = cls(
            headers["WARC-Record-ID"].strip("<>"),
            int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
            None if url == UNKNOWN_TARGET else url,
            headers["WARC-Payload-Digest"].removeprefix("sha256:"),
            headers["WARC-Refers-To"].strip("<>") if is_revisit else None,
            (
                None
                if is_revisit
                else content[content.index(_GAP, block_start) + len(_GAP) : block_end]
            ),
        )
        return record, block_end + len(_GAP)
