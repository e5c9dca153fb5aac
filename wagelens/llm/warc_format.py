"""Encode, locate and decode individual WARC records (ISO 28500), uncompressed or as one gzip member each."""

import base64
import re
import uuid
import zlib
from typing import BinaryIO
from urllib.parse import quote

from wagelens.session import register_pickle_by_value

register_pickle_by_value(__name__)

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 13
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_START = re.compile(rb"WARC/1\.\d\r\n[\w-]+:")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)


def make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id from the page id and payload digest, so any task can reference any response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def encode_record(page: dict, date: str, compress: bool) -> bytes:
    """Encode `page_id`, `url`, `payload` and `digest` as a revisit record if `refers_to` is set, else a response."""
    is_revisit = page["refers_to"] is not None
    block = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            make_record_id(page["refers_to"], page["digest"]) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *[
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ],
        ]
    )
    record = header.encode() + _BLANK_LINE + block + _BLANK_LINE
    return zlib.compress(record, level=3, wbits=_GZIP_WBITS) if compress else record


def scan_plain_offsets(file: BinaryIO, split: range, file_size: int) -> dict[int, int]:
    """Map the offset of each complete record starting in a `split` of an uncompressed file to its end offset.

    Headers embedded in a payload may share a blank line and a Content-Length, so both search results are reused.
    """
    file.seek(split.start)
    content = file.read(len(split) + _READ_BYTES)
    starts = [
        header.start()
        for header in _HEADER_START.finditer(content)
        if header.start() < len(split)
    ]
    while (
        starts
        and content.find(_BLANK_LINE, starts[-1]) < 0
        and (chunk := file.read(len(content)))
    ):
        content += chunk
    block_ends = {}
    header_end = -1
    length_match = None
    for start in starts:
        if header_end < start:
            header_end = content.find(_BLANK_LINE, start)
        if not length_match or length_match.start() < start:
            length_match = _CONTENT_LENGTH.search(content, start)
        if header_end < 0 or not length_match:
            break
        if length_match.start() < header_end:
            block_ends[split.start + start] = (
                split.start + header_end + len(_BLANK_LINE) + int(length_match[1])
            )

    def has_terminator(block_end: int) -> bool:
        file.seek(min(block_end, file_size))
        return file.read(len(_BLANK_LINE)) == _BLANK_LINE

    valid_ends = set(filter(has_terminator, sorted(set(block_ends.values()))))
    return {
        offset: end + len(_BLANK_LINE)
        for offset, end in block_ends.items()
        if end in valid_ends
    }


def scan_gzip_offsets(file: BinaryIO, split: range) -> dict[int, int]:
    """Map the offset of each gzip member that starts in `split` and holds one complete record to its end offset."""
    file.seek(split.start)
    content = file.read(len(split) + len(GZIP_MAGIC) - 1)
    successors = {}
    for offset in [split[match.start()] for match in re.finditer(GZIP_MAGIC, content)]:
        file.seek(offset)
        if end := _find_gzip_member_end(file, file.read(_READ_BYTES)):
            successors[offset] = end
    return successors


def decode_record(data: bytes) -> dict:
    """Decode a complete record into its main header fields and payload, stripping any HTTP header."""
    record = zlib.decompress(data, _GZIP_WBITS) if data.startswith(GZIP_MAGIC) else data
    header, _, body = record.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    payload = body.removesuffix(_BLANK_LINE)
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": fields.get("warc-page-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload": payload,
    }


def _find_gzip_member_end(file: BinaryIO, first_chunk: bytes) -> int | None:
    """Return the end offset of the gzip member starting with `first_chunk`, if valid and holding exactly one record."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    header_buffer = b""
    decompressed_size = 0
    chunk = first_chunk
    while chunk:
        try:
            content = decompressor.decompress(chunk)
        except zlib.error:
            return None
        decompressed_size += len(content)
        if _BLANK_LINE not in header_buffer:
            header_buffer += content
            if not header_buffer.startswith(PLAIN_MAGIC[: len(header_buffer)]):
                return None
        chunk = b"" if decompressor.eof else file.read(_READ_BYTES)
    header, blank_line, _ = header_buffer.partition(_BLANK_LINE)
    length_match = _CONTENT_LENGTH.search(header + blank_line)
    if (
        decompressor.eof
        and length_match
        and decompressed_size
        == len(header) + int(length_match[1]) + 2 * len(_BLANK_LINE)
    ):
        return file.tell() - len(decompressor.unused_data)
    return None
