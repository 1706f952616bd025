"""Encode and decode WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """An archived page. A revisit has no ``payload``; ``refers_to`` is the id of the page that stores it."""

    page_id: int
    url: str | bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def encode(record: Record, date: str, compression_level: int) -> bytes:
    """Serialize and gzip a record. Headers, record id and digests are derived only from the arguments."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = (
        b"HTTP/1.1 200 OK\r\n"
        + _serialize_fields(http_headers)
        + (record.payload or b"")
    )
    fields = {
        "WARC-Type": "response" if record.refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(record.page_id, record.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(record.url or UNKNOWN_URL, safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{record.payload_digest}",
        "WARC-Block-Digest": _labelled_digest(block),
        "Page-ID": record.page_id,
    }
    if record.refers_to is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(record.refers_to, record.payload_digest)
        fields["Refers-To-Page-ID"] = record.refers_to
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _VERSION + _serialize_fields(fields) + block + _BLANK_LINE,
        compression_level,
        _GZIP_FORMAT,
    )


def decode(stream: BinaryIO) -> Iterator[Record]:
    """Parse records written by ``encode`` from a decompressed stream. Raise ``ValueError`` on corruption."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"expected a WARC 1.1 record, found {version[:40]!r}")
        fields = _parse_fields(iter(stream.readline, b"\r\n"))
        block = stream.read(int(fields["Content-Length"]))
        http_head, _, payload = block.partition(_BLANK_LINE)
        refers_to = (
            int(fields["Refers-To-Page-ID"])
            if fields["WARC-Type"] == "revisit"
            else None
        )
        if refers_to is None:
            payload_bytes = len(payload)
            digest_matches = _labelled_digest(payload) == fields["WARC-Payload-Digest"]
        else:
            payload_bytes = int(
                _parse_fields(http_head.split(b"\r\n")[1:])["Content-Length"]
            )
            payload = None
            digest_matches = _labelled_digest(block) == fields["WARC-Block-Digest"]
        if not digest_matches or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        yield Record(
            int(fields["Page-ID"]),
            fields["WARC-Target-URI"],
            payload_bytes,
            digest,
            refers_to,
            payload,
        )


def _record_id(page_id: int, payload_digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{payload_digest}').urn}>"


def _labelled_digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _serialize_fields(fields: dict[str, object]) -> bytes:
    return (
        "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()
        + b"\r\n"
    )


def _parse_fields(lines: Iterator[bytes]) -> dict[str, str]:
    return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines)
