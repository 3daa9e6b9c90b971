"""Write rows to individually named files, which Spark's built-in writers don't support."""

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_files(
    output_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each `body` to its `file_name` under `output_uri` and yield the file names.

    Each file is written atomically, so a failed task can safely be retried.
    """
    filesystem, root = locate(output_uri)
    for batch in batches:
        for name, body in zip(batch["file_name"], batch["body"], strict=True):
            temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(body.as_buffer())
            filesystem.move(temp_path, f"{root}/{name}")
        yield batch.select(["file_name"])
