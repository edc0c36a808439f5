"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import re
from collections.abc import Iterable, Iterator, Mapping

RECORD_START = b"WARC/1."

_BLANK_LINE = b"\r\n\r\n"
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def serialise_message(
    start_line: str, fields: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Serialise a start line, header fields, a blank line and a body. Fields set to None are omitted."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise one WARC record."""
    return (
        serialise_message("WARC/1.1", {**fields, "Content-Length": len(block)}, block)
        + _BLANK_LINE
    )


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Apply chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def parse_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields and block from a stream of archive chunks, buffering one record at a time.

    Field names are lowercased. Bytes between records are skipped, a record without a valid length has an empty
    block, and a truncated record has a partial block. If there is no record terminator at the declared length,
    the block ends at the start of the next record, so the corruption does not affect subsequent records.
    """
    chunks, buffer = iter(chunks), bytearray()

    def read_more() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    def find(marker: bytes) -> int:
        search_start = 0
        while (pos := buffer.find(marker, search_start)) < 0:
            search_start = max(len(buffer) - len(marker), 0)
            if not read_more():
                break
        return pos

    while (start := find(RECORD_START)) >= 0:
        del buffer[:start]
        header_end = pos if (pos := find(_BLANK_LINE)) >= 0 else len(buffer)
        fields = _parse_fields(buffer[:header_end])
        del buffer[: header_end + len(_BLANK_LINE)]
        length = try_parse_int(fields.get("content-length")) or 0
        while len(buffer) < length + len(RECORD_START) and read_more():
            pass
        is_terminated = len(buffer) >= length and _BLANK_LINE.startswith(
            buffer[length : length + len(_BLANK_LINE)]
        )
        if (
            not is_terminated
            and (next_start := buffer.find(RECORD_START, 0, length + len(RECORD_START)))
            >= 0
        ):
            length = next_start
        yield fields, bytes(buffer[:length])
        del buffer[:length]


def parse_response(block: bytes) -> tuple[int | None, bytes | None]:
    """Return an HTTP response's status code and payload. The payload is None if the framing is invalid."""
    header, blank_line, body = block.partition(_BLANK_LINE)
    status = re.match(rb"HTTP/\S+ ([0-9]{3})", header)
    is_chunked = (
        _parse_fields(header).get("transfer-encoding", "").lower().endswith("chunked")
    )
    payload = _parse_chunks(body) if is_chunked else body
    return int(status[1]) if status else None, payload if blank_line else None


def try_parse_int(text: str | None) -> int | None:
    """Parse a non-negative integer of up to 18 digits, or return None."""
    return int(text) if text and re.fullmatch("[0-9]{1,18}", text) else None


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_chunks(body: bytes) -> bytes | None:
    """Decode a chunked body up to the zero-length chunk. Chunk extensions and trailers are dropped."""
    chunks, pos = [], 0
    while size_line := _CHUNK_SIZE.match(body, pos):
        start = size_line.end()
        end = start + int(size_line[1], 16)
        if end == start:
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[start:end])
        pos = end + 2
    return None
