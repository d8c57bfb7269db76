"""Serialize and parse individual WARC records."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from eventlake.storage import task_files

WARC_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

# Extension header field that stores the key of the record's source row.
KEY_FIELD = "WARC-Page-ID"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 31
_INFLATE_BYTES = 4096


def open_archive(path: str) -> tuple[BinaryIO, bool]:
    """Open an archive and return a seekable stream and whether it is gzip-compressed."""
    fs, fs_path = task_files.locate(path)
    stream = io.BufferedReader(fs.open_input_file(fs_path), 2**18)
    return stream, stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC


def sha1_base32(data: bytes) -> str:
    """Return the base32 SHA-1 digest conventionally used for WARC blocks and payloads."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode(fields: Mapping[str, str | None], block: bytes, compress: bool) -> bytes:
    """Serialize a complete record, omitting header fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join(
        [_VERSION_LINES[-1], header, _RECORD_TERMINATOR, block, _RECORD_TERMINATOR]
    )
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


def next_record_offset(
    stream: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int | None:
    """Return the offset following the record at ``offset``, or ``None`` if no well-formed record starts there."""
    stream.seek(offset)
    try:
        if compressed:
            prefix = b""
            for chunk in _inflate_member(stream):
                prefix += chunk[: len(WARC_MAGIC) - len(prefix)]
            return stream.tell() if prefix == WARC_MAGIC else None
        block_end = _read_header(stream)[1] + stream.tell()
    except (ValueError, zlib.error):
        return None
    stream.seek(min(block_end, file_size))
    return (
        stream.tell()
        if stream.read(len(_RECORD_TERMINATOR)) == _RECORD_TERMINATOR
        else None
    )


def read_next_record(
    stream: BinaryIO, compressed: bool
) -> tuple[dict[str, str], bytes]:
    """Read the record at the current position and return its header fields (keyed by lowercase name) and payload.

    The payload is the content block without its HTTP header. Transfer and content encodings are not decoded.
    """
    record = io.BytesIO(b"".join(_inflate_member(stream))) if compressed else stream
    fields, content_length = _read_header(record)
    block = record.read(content_length)
    if record.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR or (
        compressed and record.read(1)
    ):
        raise ValueError("A gzip member must hold exactly one whole record")
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return fields, block.partition(_RECORD_TERMINATOR)[2] if is_http else block


def _read_header(stream: BinaryIO) -> tuple[dict[str, str], int]:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise ValueError("No version line")
    fields: dict[str, str] = {}
    name = None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
            continue
        raw_name, colon, value = line.partition(":")
        if not colon or not line.endswith("\r\n"):
            raise ValueError("Not a header line")
        name = raw_name.strip().lower()
        fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("No content length")
    return fields, int(fields["content-length"])


def _inflate_member(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the decompressed chunks of one gzip member, leaving the stream at the end of the member."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (chunk := stream.read(_INFLATE_BYTES)):
            raise ValueError("The member is cut off")
        yield decompressor.decompress(chunk)
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
