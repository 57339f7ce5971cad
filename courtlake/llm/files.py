"""Binary files in shared storage, written and read by tasks."""

from __future__ import annotations

from typing import BinaryIO

from pyarrow import fs


def create(path: str) -> BinaryIO:
    """Opens a new file for writing; ``path`` is a path or URI that all executors reach."""
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)


def read(path: str) -> BinaryIO:
    """Opens a file for reading from any position."""
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)
