"""Write and parse WARC 1.1 records (ISO 28500)."""

import hashlib
import io
import string
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def target_uri(url: str | None) -> str:
    """Return a header-safe URL by percent-encoding everything except visible ASCII."""
    return quote(url or "about:blank", safe=string.punctuation)


def format_record(
    record_id: str, uri: str, date: str, payload: bytes, refers_to: str | None = None
) -> bytes:
    """Serialize an HTML response record, or a revisit without the payload if `refers_to` is set."""
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode() + (b"" if refers_to else payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{refers_to}>",
    }
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        **(revisit_fields if refers_to else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records in a stream. Raises ValueError on a truncated or malformed record."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record should start where there is {line[:40]!r}")
        fields = _read_header_fields(stream)
        size = int(fields.get("content-length", ""))
        block = stream.read(size)
        if len(block) != size:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield _record_to_dict(fields, io.BytesIO(block))


def _record_to_dict(fields: dict[str, str], block: BinaryIO) -> dict:
    status, http_fields = [], {}
    if fields.get("content-type", "").startswith("application/http"):
        status = block.readline().decode("latin-1").split()[1:2]
        http_fields = _read_header_fields(block)
    payload = block.read()
    algorithm, _, declared = fields.get("warc-payload-digest", "").partition(":")
    declared = declared.upper() if algorithm.lower() == "sha1" else None
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(http_fields.get("content-length", ""))
        digest = declared
    else:
        size, digest = len(payload), _digest(payload)
    return {
        "record_id": _strip_angle_brackets(fields.get("warc-record-id")),
        "record_type": fields.get("warc-type"),
        "url": _strip_angle_brackets(fields.get("warc-target-uri")),
        "date": fields.get("warc-date"),
        "refers_to": _strip_angle_brackets(fields.get("warc-refers-to")),
        "http_status": _parse_int("".join(status)),
        "content_type": (http_fields or fields).get("content-type"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "digest_matches": (
            digest == declared if declared and payload is not None else None
        ),
    }


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read headers up to an empty line, keyed by lowercase name. Indented lines continue a value."""
    fields, name = {}, None
    while line := stream.readline().decode("utf-8", "replace").rstrip("\r\n"):
        if line[0] in " \t" and name in fields:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _parse_int(text: str) -> int | None:
    return int(text) if text.isdecimal() and len(text) < 19 else None


def _strip_angle_brackets(uri: str | None) -> str | None:
    return uri[1:-1] if uri and uri[0] + uri[-1] == "<>" else uri
