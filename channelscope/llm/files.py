"""Files that tasks write to and read from shared storage themselves."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet


def filesystem_of(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(uri)


def write_file(uri: str, data: bytes) -> None:
    filesystem, path = filesystem_of(uri)
    filesystem.create_dir(path.rpartition("/")[0], recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(data)


def mapped_file(uri: str) -> pa.Buffer:
    """The file's bytes: mapped into memory where the storage is mounted, read otherwise."""
    filesystem, path = filesystem_of(uri)
    if isinstance(filesystem, pyarrow.fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with filesystem.open_input_file(path) as f:
        return f.read_buffer()


@contextmanager
def mapped_for_now(folder: str, data: bytes) -> Iterator[pa.Buffer]:
    """``data``, mapped into memory from a new file in ``folder``, which is removed afterwards."""
    file = f"{folder}/{uuid.uuid4().hex}"
    write_file(file, data)
    try:
        yield mapped_file(file)
    finally:
        filesystem, path = filesystem_of(file)
        filesystem.delete_file(path)


def read_rows(uri: str) -> list[dict]:
    """Rows of the Parquet files in a folder; none if there is no such folder."""
    filesystem, path = filesystem_of(uri)
    if filesystem.get_file_info(path).type == pyarrow.fs.FileType.NotFound:
        return []
    return pyarrow.parquet.read_table(path, filesystem=filesystem, partitioning=None).to_pylist()
