"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

Fields = list[tuple[str, str]]

_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


def format_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize `name: value` lines, skipping nulls and percent-encoding control characters."""
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    escaped = (
        line if line.isprintable() else _CONTROL_CHAR_PATTERN.sub(_percent_encode, line)
        for line in lines
    )
    return "".join(f"{line}\r\n" for line in escaped).encode()


def parse_fields(content: bytes) -> Fields:
    """Parse `name: value` lines into pairs, lowercasing names and joining folded lines."""
    lines = _LINE_FOLD_PATTERN.sub(" ", content.decode(errors="replace")).split("\n")
    parts = (line.partition(":") for line in lines)
    return [
        (name.lower(), value.strip(" \t\r")) for name, colon, value in parts if colon
    ]


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record."""
    header_bytes = format_fields([*headers.items(), ("Content-Length", len(block))])
    return b"".join([b"WARC/1.1\r\n", header_bytes, b"\r\n", block, b"\r\n\r\n"])


def parse_records(stream: BinaryIO) -> Iterator[tuple[Fields, bytes]]:
    """Yield each record's headers and block. Raise `ValueError` if it is malformed or truncated."""
    for version in stream:
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {version[:40]!r}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        headers = parse_fields(b"".join(lines))
        length = dict(headers).get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError("a record is cut off")
        yield headers, block


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head and raw body, dropping the blank line between them."""
    head, *body = _HEADER_END_PATTERN.split(block, maxsplit=1)
    return head.decode(errors="replace"), b"".join(body)


def _percent_encode(match: re.Match[str]) -> str:
    return quote(match[0])
