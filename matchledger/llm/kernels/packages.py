"""Executor-side archive I/O: write packages, list members, and read indexes and byte ranges."""

import gzip
import io
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext

from matchledger.kernels.documents import locate
from matchledger.llm.kernels.intervals import merged
from matchledger.llm.kernels.text import split_batches
from matchledger.llm.kernels.warc import format_record, parse_records, target_uri
from matchledger.llm.kernels.zip_directory import DEFLATED, STORED, read_directory

_BUFFER_BYTES = 2**18
_BATCH_BYTES = 4 * 2**20


def write_package(
    prefix: str, date: str, records_per_member: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages as one package, and yield its path and record count.

    The package is written to a temporary file and moved into place once complete. Its name is
    derived from the partition ID, so a retried task overwrites its own earlier output.
    """
    pages = (page for batch in split_batches(batches) for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    package = f"{prefix}-{TaskContext.get().partitionId():06d}.zip"
    filesystem, path = locate(package)
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    n_records = 0
    with (
        filesystem.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream,
        zipfile.ZipFile(stream, "w") as archive,
    ):
        for member_index in count():
            member_pages = chain([first_page], islice(pages, records_per_member - 1))
            n_records += _write_member(
                archive, f"data-{member_index:04d}", date, member_pages
            )
            if (first_page := next(pages, None)) is None:
                break
    filesystem.move(temp_path, path)
    yield pa.record_batch({"package": [package], "n_records": [n_records]})


def _write_member(
    archive: zipfile.ZipFile, stem: str, date: str, pages: Iterable[dict]
) -> int:
    """Write a ZIP_STORED WARC file of individually gzipped records, and its CDXJ index."""
    index_lines = []
    offset = 0
    timestamp = re.sub(r"\D", "", date)
    with archive.open(f"archive/{stem}.warc.gz", "w", force_zip64=True) as member:
        for page in pages:
            uri, payload = target_uri(page["url"]), page["text"].encode()
            record = format_record(
                page["record_id"], uri, date, payload, page["refers_to"]
            )
            length = member.write(gzip.compress(record, compresslevel=3, mtime=0))
            entry = {
                "url": uri,
                "filename": f"{stem}.warc.gz",
                "offset": offset,
                "length": length,
            }
            index_lines.append(f"{_surt_key(uri)} {timestamp} {json.dumps(entry)}\n")
            offset += length
    archive.writestr(
        f"indexes/{stem}.cdxj", "".join(sorted(index_lines)), zipfile.ZIP_DEFLATED
    )
    return len(index_lines)


def _surt_key(uri: str) -> str:
    """Convert a URL to the SURT sort key used by indexes, such as `org,example)/page`."""
    host, _, path = uri.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


def read_each(
    reader: Callable[[pa.NativeFile, dict], Iterable[dict]],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `reader` to each row's `package`, and yield the results in batches of a few MB."""
    buffer, buffered_bytes = [], 0
    for row in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        filesystem, path = locate(row["package"])
        with filesystem.open_input_file(path) as file:
            try:
                for record in reader(file, row):
                    buffer.append({"package": row["package"], **record})
                    buffered_bytes += 256 + len(record.get("payload") or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
            except (OSError, ValueError, zlib.error) as error:
                raise ValueError(f"can't read {row['package']}: {error}") from error
    yield pa.RecordBatch.from_pylist(buffer, schema)


def members_in(file: pa.NativeFile, _: dict) -> Iterator[dict]:
    return (member._asdict() for member in read_directory(file))


def lines_in(file: pa.NativeFile, member: dict) -> Iterator[dict]:
    stream = _open_range(
        file, member, member["start"], member["start"] + member["size"]
    )
    return ({"line": line.decode("utf-8", "replace")} for line in stream)


def records_in(file: pa.NativeFile, member: dict) -> Iterator[dict]:
    """Yield the records in a member's byte `ranges`, coalescing adjacent or overlapping reads."""
    for start, end in merged((span["start"], span["end"]) for span in member["ranges"]):
        yield from parse_records(_open_range(file, member, start, end))


def _open_range(file: pa.NativeFile, member: dict, start: int, end: int) -> BinaryIO:
    """Open a byte range of a package as a stream, decompressing ZIP and gzip layers as needed."""
    stream = file.get_stream(start, end - start)
    if member["method"] == DEFLATED:
        stream = _DeflateReader(stream)
    elif member["method"] != STORED:
        raise ValueError(
            f"member {member['name']} uses compression method {member['method']}"
        )
    if member["name"].endswith(".gz"):
        stream = pa.CompressedInputStream(stream, "gzip")
    return io.BufferedReader(stream, _BUFFER_BYTES)


class _DeflateReader(io.RawIOBase):
    """Streaming decompressor for raw DEFLATE data."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                _BUFFER_BYTES
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or decompressed or self._inflater.eof):
                raise ValueError("a compressed member is cut short")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
