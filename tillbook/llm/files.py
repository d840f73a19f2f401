"""Binary files on the shared storage that a Spark path names, written from inside tasks."""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

import pyarrow.fs as pafs


def _resolve(path: str) -> tuple[pafs.FileSystem, str]:
    parts = urlparse(path)
    if parts.scheme in ("", "file"):
        return pafs.LocalFileSystem(), parts.path
    return pafs.FileSystem.from_uri(path)


def make_folder(path: str) -> None:
    fs, name = _resolve(path)
    fs.create_dir(name, recursive=True)


def write_whole(path: str, parts) -> int:
    """Write byte strings to ``path`` in one step and return their total length.

    The bytes go to a name of their own first and are moved at the end, so a task that
    dies leaves no half file under ``path`` and its repetition replaces the same content.
    """
    fs, name = _resolve(path)
    fresh, size = f"{name}.{uuid.uuid4().hex}.tmp", 0
    with fs.open_output_stream(fresh) as out:
        for part in parts:
            out.write(part)
            size += len(part)
    fs.move(fresh, name)
    return size


def read_whole(path: str):
    """The content of a file as a buffer."""
    fs, name = _resolve(path)
    with fs.open_input_file(name) as file:
        return file.read_buffer()
