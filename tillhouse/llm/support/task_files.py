"""Binary files that tasks write to and read from shared storage, at any URI that Arrow opens."""

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that takes its name only once it is whole, so that a task may be repeated."""
    system, name = _resolve(path)
    folder = name.rpartition("/")[0]
    system.create_dir(folder)
    draft = f"{folder}/_draft-{uuid.uuid4().hex}"
    with system.open_output_stream(draft, compression=None) as stream:
        yield stream
    system.move(draft, name)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reads at any position."""
    system, name = _resolve(path)
    return system.open_input_file(name)


def save_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Store flat arrays uncompressed, as one row of an Arrow file."""
    lists = {
        name: pa.LargeListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    row = pa.record_batch(lists)
    with create_file(path) as stream, pa.ipc.new_file(stream, row.schema) as writer:
        writer.write_batch(row)


def mmap_arrays(path: str) -> dict[str, np.ndarray]:
    """Memory-map stored arrays, so that all workers of a machine share one copy of their pages."""
    with pa.memory_map(_ensure_local_file(path)) as source:
        row = pa.ipc.open_file(source).get_batch(0)
    return {name: row[name].values.to_numpy() for name in row.schema.names}


def _ensure_local_file(path: str) -> str:
    """The file itself if it is mounted, else a copy of its present version on the executor."""
    system, name = _resolve(path)
    if isinstance(system, fs.LocalFileSystem):
        return name
    info = system.get_file_info(name)
    version = f"{path} {info.size} {info.mtime_ns}".encode()
    copy = os.path.join(
        SparkFiles.getRootDirectory(), xxhash.xxh3_128_hexdigest(version)
    )
    if not os.path.exists(copy):
        with system.open_input_stream(name, compression=None) as source, create_file(
            copy
        ) as sink:
            while chunk := source.read(1 << 22):
                sink.write(chunk)
    return copy
