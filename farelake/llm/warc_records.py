"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as its own gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Mapping
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 31
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def base32_sha1(content: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers and indexes, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(*key_parts: object) -> str:
    """Return a deterministic record ID that is stable across task retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def target_uri(url: str | None) -> str:
    """Escape a URL for use in a header line, defaulting to ``about:blank``."""
    return (
        _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP response header that precedes a page's payload."""
    header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return f"{header}{payload_bytes}".encode() + BLANK_LINE


def pack_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Build a compressed record with the non-null ``fields`` and the block's length and digest."""
    fields = {**fields, "WARC-Block-Digest": f"sha1:{base32_sha1(block)}"}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
    return (
        compressor.compress(b"".join([header, BLANK_LINE, block, BLANK_LINE]))
        + compressor.flush()
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def unpack_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record into its fields and block. Corruption raises a gzip checksum error."""
    record = zlib.decompress(member, GZIP_WBITS)
    fields, body = split_message(record)
    if (
        not record.startswith(b"WARC/")
        or body[int(fields["content-length"]) :] != BLANK_LINE
    ):
        raise ValueError("the bytes are not one whole WARC record")
    return fields, body[: -len(BLANK_LINE)]
