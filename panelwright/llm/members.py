"""Multi-member gzip files, each written by a single task and read by byte range.

Tasks access the files through PyArrow, so the directory must be on a file system it supports: HDFS, S3, GCS, Azure,
or a mount shared by all nodes. Each task attempt writes to unique file names, and only files referenced by the tables
that Spark commits are valid. Orphaned files from failed attempts are therefore never read.
"""

from __future__ import annotations

import uuid
import zlib
from contextlib import AbstractContextManager

from pyarrow import NativeFile, fs

GZIP_FORMAT = 16 + zlib.MAX_WBITS
GZIP_LEVEL = 3


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    if directory.startswith("file:"):
        return fs.LocalFileSystem(), "/" + directory.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(directory.replace("s3a://", "s3://", 1))


class _OpenFile(AbstractContextManager):
    def __init__(self, directory: str):
        self._store, self._folder = _resolve_filesystem(directory)
        self._file: NativeFile | None = None
        self._name = ""

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        self._file, self._name = None, ""


class MemberWriter(_OpenFile):
    """Appends gzip members to a new file in the directory, rolling over once it reaches ``file_bytes``."""

    def __init__(self, directory: str, suffix: str, file_bytes: int):
        super().__init__(directory)
        self._suffix = suffix
        self._file_bytes = file_bytes

    def append(self, content: bytes) -> tuple[str, int, int]:
        """Write one gzip member and return its file name, offset and compressed length."""
        if self._file is None or self._file.tell() >= self._file_bytes:
            self.close()
            self._name = uuid.uuid4().hex + self._suffix
            self._store.create_dir(self._folder)
            self._file = self._store.open_output_stream(
                f"{self._folder}/{self._name}", compression=None
            )
        offset = self._file.tell()
        return (
            self._name,
            offset,
            self._file.write(zlib.compress(content, GZIP_LEVEL, GZIP_FORMAT)),
        )


class MemberReader(_OpenFile):
    """Reads gzip members from files in the directory, keeping the most recently used file open."""

    def read(self, file_name: str, offset: int, length: int) -> bytes:
        if file_name != self._name:
            self.close()
            self._file, self._name = (
                self._store.open_input_file(f"{self._folder}/{file_name}"),
                file_name,
            )
        return zlib.decompress(self._file.read_at(length, offset), GZIP_FORMAT)
