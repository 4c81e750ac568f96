"""Binary files in the shared folder, written and read by the executors."""

from __future__ import annotations

import io
import pickle
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyarrow import CompressedInputStream, CompressedOutputStream, NativeFile
from pyarrow.fs import FileSystem


@contextmanager
def new_file(folder: str, kind: str) -> Iterator[tuple[str, NativeFile]]:
    """A new file of its own name in ``folder``, as (path, stream).

    A repeated task writes another file. Readers must take paths only from the
    rows of the task that succeeded, so a lost attempt leaves nothing but an
    unused file.
    """
    path = f"{folder}/{kind}-{uuid.uuid4().hex}"
    system, inner = FileSystem.from_uri(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    with system.open_output_stream(inner) as stream:
        yield path, stream


@contextmanager
def open_file(path: str) -> Iterator[NativeFile]:
    """The file for reading at any position."""
    system, inner = FileSystem.from_uri(path)
    with system.open_input_file(inner) as stream:
        yield stream


def write_values(folder: str, kind: str, values: Iterable) -> str:
    """Write Python values one after the other to a new compressed file, and return its path."""
    with new_file(folder, kind) as (path, stream), CompressedOutputStream(stream, "zstd") as out:
        for value in values:
            out.write(pickle.dumps(value))
    return path


def read_values(path: str) -> Iterator:
    """The values that ``write_values`` wrote, one at a time."""
    with open_file(path) as stream, io.BufferedReader(CompressedInputStream(stream, "zstd")) as values:
        while values.peek(1):
            yield pickle.load(values)
