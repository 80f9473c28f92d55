"""Files on shared storage, as tasks open them. Any store that pyarrow reaches will do."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

COMPRESSION_LEVEL = 1
BUFFER_BYTES = 1 << 20

_GZIP_WBITS = 16 + zlib.MAX_WBITS


class FileStore:
    """The files under one folder, given with its scheme."""

    def __init__(self, folder: str):
        if folder.startswith("file:"):
            self._system = fs.LocalFileSystem()
            self._root = folder.removeprefix("file:")
        else:
            self._system, self._root = fs.FileSystem.from_uri(folder)
        self._open_files: dict[str, pa.NativeFile] = {}

    def create(self, name: str) -> pa.NativeFile:
        self._system.create_dir(self._root)
        path = f"{self._root}/{name}"
        return self._system.open_output_stream(
            path, compression=None, buffer_size=BUFFER_BYTES
        )

    def read_member(self, name: str, offset: int, length: int) -> bytes:
        """One gzip member, by a range read."""
        return zlib.decompress(self._file(name).read_at(length, offset), _GZIP_WBITS)

    def read_members(self, name: str) -> Iterator[bytes]:
        """All gzip members of a file in order, one in memory at a time."""
        with self._system.open_input_file(f"{self._root}/{name}") as file:
            pending = file.read(BUFFER_BYTES >> 4)
            while pending:
                inflater, parts = zlib.decompressobj(_GZIP_WBITS), []
                while not inflater.eof:
                    if not pending:
                        raise EOFError(f"{name} ends inside a record")
                    parts.append(inflater.decompress(pending))
                    pending = inflater.unused_data or file.read(BUFFER_BYTES >> 4)
                yield b"".join(parts)

    def _file(self, name: str) -> pa.NativeFile:
        if name not in self._open_files:
            # Readers go through their files in order, so few are needed at a time.
            if len(self._open_files) >= 16:
                self._open_files.pop(next(iter(self._open_files))).close()
            self._open_files[name] = self._system.open_input_file(
                f"{self._root}/{name}"
            )
        return self._open_files[name]


def gzip_member(content: bytes) -> bytes:
    return zlib.compress(content, COMPRESSION_LEVEL, _GZIP_WBITS)


def unique_attempt_name() -> str:
    """A file name that no other attempt of any task uses, so that retries never collide."""
    return f"part-{uuid4().hex}"
