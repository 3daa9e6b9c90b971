"""Locate the members of a ZIP file from its central directory, using a few range reads."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordFormat(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise ValueError(
                f"the ZIP record {self.signature!r} is not where it should be"
            )
        return struct.unpack_from(self.layout, data, offset + len(self.signature))


# ZIP record layouts; unused fields are skipped.
_END = _RecordFormat(b"PK\x05\x06", "<6xHIIH")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<4xQ4x")
_ZIP64_END = _RecordFormat(b"PK\x06\x06", "<28xQQQ")
_ENTRY = _RecordFormat(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<22xHH")
_MAX_COMMENT_BYTES = 0xFFFF
_SEE_ZIP64, _ZIP64_FIELD = 0xFFFFFFFF, 1
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800


class Member(NamedTuple):
    """A file in the archive: `size` bytes at offset `start`, compressed with `method`."""

    name: str
    method: int
    start: int
    size: int


def read_directory(file: pa.NativeFile) -> Iterator[Member]:
    """Yield members in directory order. Raise ValueError if the file is corrupt or encrypted."""
    n_entries, directory_size, directory_start = _find_directory(file)
    directory = file.read_at(directory_size, directory_start)
    offset = 0
    for _ in range(n_entries):
        flags, method, size, uncompressed_size, *lengths, header_start = _ENTRY.unpack(
            directory, offset
        )
        name_start = offset + _ENTRY.size
        extra_start = name_start + lengths[0]
        offset = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"member {name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, size, header_start = _apply_zip64_extra(
            [uncompressed_size, size, header_start], extra
        )
        # The local header has its own extra field, whose length can differ from the entry's.
        header = file.read_at(_LOCAL_HEADER.size, header_start)
        start = header_start + len(header) + sum(_LOCAL_HEADER.unpack(header))
        yield Member(name, method, start, size)


def _find_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Read the central directory's entry count, size and offset from the file's end records."""
    end_size = _END.size
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + end_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    offset = tail.rfind(
        _END.signature, 0, max(len(tail) - end_size + len(_END.signature), 0)
    )
    # The signature may also appear in the comment; the real record's comment ends exactly at EOF.
    while offset >= 0 and offset + end_size + _END.unpack(tail, offset)[-1] != len(
        tail
    ):
        offset = tail.rfind(_END.signature, 0, offset)
    if offset < 0:
        raise ValueError("no ZIP directory at the end of the file")
    if offset < locator_size or not tail.startswith(
        _ZIP64_LOCATOR.signature, offset - locator_size
    ):
        return _END.unpack(tail, offset)[:-1]
    (start,) = _ZIP64_LOCATOR.unpack(tail, offset - locator_size)
    return _ZIP64_END.unpack(file.read_at(_ZIP64_END.size, start))


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the entry's ZIP64 extra field."""
    n_overflowed, offset = values.count(_SEE_ZIP64), 0
    while n_overflowed and offset + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, offset)
        if field_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{n_overflowed}Q", extra, offset + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        offset += 4 + size
    return values
