"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record.

Output is deterministic: no field depends on the system clock, the host or random values.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

UNKNOWN_URL = "about:blank"
_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


class Capture(NamedTuple):
    """Unique key of a record. ``copy`` distinguishes otherwise identical rows."""

    page_id: int | None
    url: str | None
    sha1: bytes
    copy: int = 0

    def record_id(self) -> str:
        return _urn(ascii(tuple(self)))

    def target(self) -> str:
        return _UNSAFE_URL_CHARS.sub(
            lambda match: quote(match[0]), self.url or UNKNOWN_URL
        )


class RecordFormat(NamedTuple):
    """Header values and gzip compression ``level`` shared by all records in an archive."""

    date: str = "1970-01-01T00:00:00Z"
    content_type: str = "text/html; charset=utf-8"
    level: int = 6

    def info(self, file_name: str) -> bytes:
        """Build the warcinfo record written at the start of each file."""
        fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
        block = b"software: wiretally\r\nformat: WARC File Format 1.1\r\n"
        return self._member("warcinfo", _urn(f"{self.date}/{file_name}"), fields, block)

    def response(self, capture: Capture, payload: bytes) -> bytes:
        block = self._http_head(len(payload)) + payload
        return self._member(
            "response", capture.record_id(), _capture_fields(capture), block
        )

    def revisit(self, capture: Capture, payload_bytes: int, original: Capture) -> bytes:
        """Build a revisit record with HTTP headers and a reference to the ``original`` payload."""
        fields = {
            **_capture_fields(capture),
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": self.date,
            "Refers-To-Page-ID": original.page_id,
        }
        return self._member(
            "revisit", capture.record_id(), fields, self._http_head(payload_bytes)
        )

    def _http_head(self, payload_bytes: int) -> bytes:
        fields = {"Content-Type": self.content_type, "Content-Length": payload_bytes}
        return b"HTTP/1.1 200 OK\r\n" + _format_fields(fields)

    def _member(
        self, record_type: str, record_id: str, fields: Mapping, block: bytes
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
            **fields,
            "WARC-Block-Digest": digest(block),
            "Content-Length": len(block),
        }
        compressor = zlib.compressobj(self.level, wbits=_GZIP_WINDOW)
        record = b"".join([_VERSION, _format_fields(headers), block, _BLANK_LINE])
        return compressor.compress(record) + compressor.flush()


def digest(data: bytes) -> str:
    return _format_digest(hashlib.sha1(data).digest())


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in a decompressed stream; raise if corrupt."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"A record starts with {version[:40]!r}")
        lines = []
        while line := stream.readline().removesuffix(b"\r\n"):
            lines.append(line)
        fields = _parse_fields(lines)
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"The record {fields['WARC-Record-ID']} is damaged")
        yield fields, block


def parse_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP response into its header fields and payload."""
    headers, _, payload = block.partition(_BLANK_LINE)
    return _parse_fields(headers.split(b"\r\n")[1:]), payload


def _capture_fields(capture: Capture) -> dict:
    return {
        "WARC-Target-URI": capture.target(),
        "WARC-Payload-Digest": _format_digest(capture.sha1),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture.page_id,
    }


def _format_fields(fields: Mapping) -> bytes:
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return "".join([*lines, "\r\n"]).encode()


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _urn(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
