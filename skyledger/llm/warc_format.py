"""Encode and decode WARC 1.1 records (ISO 28500). Each is a separate gzip member, allowing random access by offset."""

import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, content block, and compressed byte offset and length."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP headers."""
        return self.block.partition(_BLANK_LINE)[2]


def encode_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize and gzip one record, omitting fields whose value is None."""
    field_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = "\r\n".join(["WARC/1.1", *field_lines, f"Content-Length: {len(block)}"])
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), wbits=_GZIP_WBITS
    )


def decode_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive, raising an error if it is corrupt or truncated."""
    for content, offset, length in _iter_gzip_members(archive):
        header, _, body = content.partition(_BLANK_LINE)
        version, *lines = header.decode(errors="replace").split("\r\n")
        fields = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        content_length = int(fields.get("content-length", -1))
        if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
            raise ValueError(f"the gzip member at byte {offset} is not one WARC record")
        yield Record(fields, body[:content_length], offset, length)


def _iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[bytes, int, int]]:
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or archive.read(_READ_BYTES)):
                raise ValueError(f"the archive ends within the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield b"".join(chunks), offset, length
        offset += length
