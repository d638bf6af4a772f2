"""The bytes of WARC 1.1 records (ISO 28500), as tasks write and read them."""

import base64
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"
PAGE_ID_FIELD = "page-id"

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string,"
    " concurrent_to array<string>, refers_to string, start_line string,"
    " fields map<string, string>, payload binary, payload_bytes long, payload_digest string,"
    " truncated boolean"
)

# The standard's name for revisits whose payload has the digest of an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1024**2


def _format_fields(fields: dict[str, object]) -> str:
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


@dataclass(frozen=True)
class CaptureWriter:
    """Turns a page into its request, response or revisit, and metadata records."""

    namespace: uuid.UUID
    date: str
    compression_level: int

    def _record_id(self, kind: str, page: dict) -> str:
        name = f"{kind}/{page['page_id']}/{page['tie']}"
        return f"<{uuid.uuid5(self.namespace, name).urn}>"

    def _member(
        self, kind: str, page: dict, content_type: str, block: bytes, extra: dict
    ) -> bytes:
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": self._record_id(kind, page),
            "WARC-Date": self.date,
            "WARC-Target-URI": _encode_uri(page["url"]),
            **extra,
            "Content-Type": content_type,
            "Content-Length": len(block),
        }
        record = (
            f"WARC/1.1\r\n{_format_fields(fields)}\r\n".encode() + block + BLANK_LINE
        )
        return zlib.compress(record, self.compression_level, _GZIP_WBITS)

    def members(
        self, page: dict, payload: bytes, digest: str, original: dict | None
    ) -> bytes:
        """Three gzip members. A page with an ``original`` revisits it and omits the payload."""
        host, _, path = (
            _encode_uri(page["url"])
            .partition("#")[0]
            .partition("://")[2]
            .partition("/")
        )
        request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
        http_fields = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(payload),
        }
        response = f"HTTP/1.1 200 OK\r\n{_format_fields(http_fields)}\r\n".encode()
        about = {
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"
        }
        if original is None:
            kind, response = "response", response + payload
        else:
            kind = "revisit"
            about["WARC-Profile"] = _REVISIT_PROFILE
            about["WARC-Refers-To"] = self._record_id("response", original)
            about["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
            about["WARC-Refers-To-Date"] = self.date
        link = {"WARC-Concurrent-To": self._record_id(kind, page)}
        metadata = _format_fields({PAGE_ID_FIELD: page["page_id"]}).encode()
        return (
            self._member(
                "request", page, "application/http;msgtype=request", request, link
            )
            + self._member(
                kind, page, "application/http;msgtype=response", response, about
            )
            + self._member("metadata", page, "application/warc-fields", metadata, link)
        )


class _ChunkedStream(io.RawIOBase):
    """Consecutive pieces of bytes as one stream."""

    def __init__(self, pieces: Iterable[bytes]):
        self._pieces = filter(None, pieces)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        piece = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(target), len(piece))
        target[:size], self._rest = piece[:size], piece[size:]
        return size


def _parse_fields(text: bytes) -> dict[str, str]:
    """Names are lower-cased, folded lines unfolded, and repeated fields joined by commas."""
    fields, name = {}, None
    for line in text.decode(errors="replace").split("\n"):
        if line.startswith((" ", "\t")) and name is not None:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _iter_raw_records(
    stream: io.BufferedReader,
) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Headers, blocks and whether they are cut off. All else is skipped up to a version line."""
    for line in stream:
        if not line.startswith(b"WARC/"):
            continue
        header = bytearray()
        while (line := stream.readline()).strip(b"\r\n"):
            header += line
        fields = _parse_fields(header)
        if fields.get("content-length", "").isdecimal():
            missing, parts = int(fields["content-length"]), []
            while part := stream.read(min(missing, _READ_BYTES)):
                parts.append(part)
                missing -= len(part)
            yield fields, b"".join(parts), missing > 0 or "warc-truncated" in fields


def parse_archive(
    name: str, pieces: Iterable[bytes], payloads: bool
) -> Iterator[tuple]:
    """The rows of ``RECORD_SCHEMA`` for one uncompressed archive, read a record at a time."""
    records = _iter_raw_records(io.BufferedReader(_ChunkedStream(pieces)))
    for number, (header, payload, truncated) in zip(count(), records):
        content_type = header.get("content-type", "").lower()
        start_line = None
        fields = {}
        if content_type.startswith("application/http"):
            head, _, payload = payload.partition(
                BLANK_LINE if BLANK_LINE in payload else b"\n\n"
            )
            first, _, rest = head.partition(b"\n")
            start_line = first.strip().decode(errors="replace")
            fields = _parse_fields(rest)
        elif content_type.startswith("application/warc-fields"):
            fields = _parse_fields(payload)
        yield (
            header.get("warc-record-id") or f"<{name}#{number}>",
            header.get("warc-type", "").lower(),
            header.get("warc-target-uri"),
            header.get("warc-date"),
            list(filter(None, header.get("warc-concurrent-to", "").split(", "))),
            header.get("warc-refers-to"),
            start_line,
            fields,
            payload if payloads else None,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            truncated,
        )
