"""Files that tasks write and read themselves, in a folder that pyarrow can open everywhere."""

from __future__ import annotations

import hashlib
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe="/:@"))


class FileWriter:
    """A new file that gets its name, a hash of its content, only once it is complete.

    A lost task thus leaves no half-written file under a real name, and a retry that writes the same
    bytes leaves no second copy.
    """

    def __init__(self, folder: str, suffix: str) -> None:
        self._system, self._root = _resolve_filesystem(folder)
        self._system.create_dir(self._root)
        self._suffix = suffix
        self._unfinished = f"{self._root}/_{uuid4().hex}.open"
        self._stream = self._system.open_output_stream(
            self._unfinished, buffer_size=1 << 20
        )
        self._hash = hashlib.sha256()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Write some bytes, and return their offset and length."""
        self._stream.write(content)
        self._hash.update(content)
        self.size += len(content)
        return self.size - len(content), len(content)

    def finish(self) -> str:
        """Close the file and return its name."""
        self._stream.close()
        name = self._hash.hexdigest()[:32] + self._suffix
        self._system.move(self._unfinished, f"{self._root}/{name}")
        return name


class RangeReader:
    """Reads parts of a folder's files, and keeps the last one open."""

    def __init__(self, folder: str) -> None:
        self._system, self._root = _resolve_filesystem(folder)
        self._name = ""
        self._file: pa.NativeFile = pa.BufferReader(b"")

    def __enter__(self) -> RangeReader:
        return self

    def __exit__(self, *failure: object) -> None:
        self._file.close()

    def read(self, file: str, offset: int, length: int) -> bytes:
        if file != self._name:
            self._file.close()
            self._name, self._file = file, self._system.open_input_file(
                f"{self._root}/{file}"
            )
        return self._file.read_at(length, offset)
