"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping

RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ (\d{3})\b")
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")


def build_record_id(name: str) -> str:
    """Build a deterministic record id from `name`, so that a retried task writes the same id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _parse_headers(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line into a dict keyed by lowercase name."""
    lines = _HEADER_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for the payload using chunked transfer encoding."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, discarding extensions and trailers. Return None if the framing is malformed."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER_PATTERN.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            return None
        chunks.append(body[header.end() : end])
        offset = end + 2
    return None


def parse_http_response(block: bytes) -> tuple[int | None, bytes | None, str | None]:
    """Parse an HTTP response into (status, dechunked payload, error code). The error code is None on success."""
    header, blank_line, body = block.partition(_BLANK_LINE)
    if not (blank_line and (status := _STATUS_LINE_PATTERN.match(header))):
        return None, None, "not_http"
    payload = (
        decode_chunked(body)
        if _parse_headers(header)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
        else body
    )
    return int(status[1]), payload, "broken_chunks" if payload is None else None


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}".encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def build_segmented_records(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record if the block fits in `segment_bytes`, otherwise a first segment and its continuation records."""
    if len(block) <= segment_bytes:
        yield build_record(fields, block)
        return
    yield build_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": build_record_id(
                f"{fields['WARC-Record-ID']}#{segment_number}"
            ),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield build_record(continuation, block[start : start + segment_bytes])


def split_records(
    fragments: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield (fields, block) for each record, given the fragments of a file split on RECORD_START.

    The delimiter can also occur inside a header or block, so fragments are buffered until the record reaches its
    declared length. If it does not end there, its block is None and the extra fragments are pushed back and reparsed.
    """
    fragments, pushback = iter(fragments), []

    def next_fragment() -> bytes | None:
        return pushback.pop() if pushback else next(fragments, None)

    def extend_buffer(buffer: bytearray) -> bool:
        if (fragment := next_fragment()) is not None:
            buffer += RECORD_START + fragment
        return fragment is not None

    next_fragment()
    while (first_fragment := next_fragment()) is not None:
        buffer = bytearray(first_fragment)
        while (header_end := buffer.find(_BLANK_LINE)) < 0 and extend_buffer(buffer):
            pass
        fields = _parse_headers(
            buffer[:header_end] if header_end >= 0 else first_fragment
        )
        if header_end >= 0 and _CONTENT_LENGTH_PATTERN.fullmatch(
            length := fields.get("content-length", "")
        ):
            start = header_end + len(_BLANK_LINE)
            end = start + int(length)
            while len(buffer) < end + len(_BLANK_LINE) and extend_buffer(buffer):
                pass
            if buffer.startswith(_BLANK_LINE, end):
                yield fields, bytes(buffer[start:end])
                continue
        pushback += reversed(buffer.split(RECORD_START)[1:])
        yield fields, None
