"""Arrow files that tasks write and memory-map on shared storage, used for models too large to broadcast."""

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def save_batch(batch: pa.RecordBatch, uri: str) -> None:
    """Write a record batch atomically, so that no task attempt exposes a partial file."""
    fs, path = resolve_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)
    fs.move(temp_path, path)


def memory_map_batch(uri: str) -> pa.RecordBatch:
    """Memory-map a saved record batch, falling back to a regular read on non-local file systems."""
    fs, path = resolve_uri(uri)
    with (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    ) as file:
        return pa.ipc.open_file(file).get_batch(0)
