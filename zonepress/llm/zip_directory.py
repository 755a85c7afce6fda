"""List the members of a ZIP file using range reads of its central directory, per the public APPNOTE 6.3.10 spec."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa


class RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError(f"a ZIP record {self.signature!r} is missing or cut off")
        return struct.unpack_from(self.layout, data, offset)


# Signatures and struct layouts of the ZIP records. Unused fields are skipped.
EOCD = RecordLayout(b"PK\x05\x06", "<4x6xHIIH")
ZIP64_EOCD_LOCATOR = RecordLayout(b"PK\x06\x07", "<4x4xQ4x")
ZIP64_EOCD = RecordLayout(b"PK\x06\x06", "<4x28xQQQ")
DIRECTORY_ENTRY = RecordLayout(b"PK\x01\x02", "<4x4xHH8xIIHHH8xI")
LOCAL_HEADER = RecordLayout(b"PK\x03\x04", "<4x22xHH")
ZIP64_EXTRA_ID = 0x0001
ZIP64_SENTINEL = 0xFFFFFFFF
MAX_COMMENT_LENGTH = 0xFFFF
ENCRYPTED, UTF8_NAME = 1 << 0, 1 << 11
STORED, DEFLATED = 0, 8


class Member(NamedTuple):
    """A ZIP member whose raw, possibly compressed data occupies ``size`` bytes starting at ``data_offset``."""

    name: str
    method: int
    data_offset: int
    size: int


def iter_members(package: pa.NativeFile) -> Iterator[Member]:
    """Yield the members in central directory order. Raises ``ValueError`` if the file is not a readable ZIP."""
    n_entries, size, offset = _locate_central_directory(package)
    directory, pos = package.read_at(size, offset), 0
    for _ in range(n_entries):
        entry = DIRECTORY_ENTRY.fields(directory, pos)
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        name_end = pos + DIRECTORY_ENTRY.size + name_size
        name = directory[name_end - name_size : name_end].decode(
            "utf-8" if flags & UTF8_NAME else "cp437"
        )
        if flags & ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        _, size, header_offset = _apply_zip64_extra(
            [uncompressed_size, size, header_offset],
            directory[name_end : name_end + extra_size],
        )
        local_sizes = LOCAL_HEADER.fields(
            package.read_at(LOCAL_HEADER.size, header_offset)
        )
        yield Member(
            name, method, header_offset + LOCAL_HEADER.size + sum(local_sizes), size
        )
        pos = name_end + extra_size + comment_size


def _locate_central_directory(package: pa.NativeFile) -> tuple[int, ...]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(
        package.size(), ZIP64_EOCD_LOCATOR.size + EOCD.size + MAX_COMMENT_LENGTH
    )
    tail = package.read_at(tail_size, package.size() - tail_size)
    # The archive comment may also contain the signature, but only the real EOCD record's comment ends at EOF.
    pos = tail.rfind(
        EOCD.signature, 0, max(len(tail) - EOCD.size + len(EOCD.signature), 0)
    )
    while pos >= 0 and pos + EOCD.size + EOCD.fields(tail, pos)[-1] != len(tail):
        pos = tail.rfind(EOCD.signature, 0, pos)
    if pos < 0:
        raise ValueError("the file does not end with a ZIP directory")
    if pos >= ZIP64_EOCD_LOCATOR.size and tail.startswith(
        ZIP64_EOCD_LOCATOR.signature, pos - ZIP64_EOCD_LOCATOR.size
    ):
        (offset,) = ZIP64_EOCD_LOCATOR.fields(tail, pos - ZIP64_EOCD_LOCATOR.size)
        return ZIP64_EOCD.fields(package.read_at(ZIP64_EOCD.size, offset))
    return EOCD.fields(tail, pos)[:-1]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those in the ZIP64 extra field, which stores only those values."""
    n_overflows, pos = values.count(ZIP64_SENTINEL), 0
    while n_overflows and pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == ZIP64_EXTRA_ID and 8 * n_overflows <= min(
            size, len(extra) - pos - 4
        ):
            zip64_values = iter(struct.unpack_from(f"<{n_overflows}Q", extra, pos + 4))
            return [
                next(zip64_values) if value == ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + size
    return values
