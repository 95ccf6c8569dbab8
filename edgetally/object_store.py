"""Read and write individual storage objects from inside Spark tasks.

Spark's built-in readers and writers work on directories of interchangeable files. Log objects need
per-file handling: errors are reported by line number, one corrupt file must not fail the rest, and
each output must be written to a specific key. These helpers stream one object at a time.
"""

import errno
import gzip
import posixpath
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

_BLOCK_BYTES = 1 << 20
_HADOOP_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Error codes for a name that is too long, or a path conflict between a file and a directory.
_BAD_PATH_ERRNOS = (errno.ENAMETOOLONG, errno.ENOTDIR, errno.EISDIR, errno.EEXIST)

DECOMPRESSION_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)


class UnstorableKeyError(ValueError):
    """Raised when an object cannot be stored under the exact key given."""


class Bucket:
    """Access objects under a root URI such as ``s3a://logs``, ``s3a://`` or ``file:/data``."""

    def __init__(self, root: str):
        scheme, _, location = root.partition(":")
        if scheme == "file":
            self._system = fs.LocalFileSystem()
            self._root = "/" + location.lstrip("/")
        else:
            uri = f"{_HADOOP_SCHEMES.get(scheme, scheme)}:{location}"
            self._system, self._root = fs.FileSystem.from_uri(uri)

    def size(self, key: str) -> int | None:
        """Return the stored size in bytes, or ``None`` if the key is missing or invalid."""
        try:
            with _translate_path_errors(key):
                return self._system.get_file_info(self._path(key)).size
        except UnstorableKeyError:
            return None

    def entries(self, folder: str) -> list[fs.FileInfo]:
        """List ``folder`` non-recursively. It must end in a slash, or be empty for the root."""
        path = self._path(folder[:-1]) if folder else self._root
        if self._system.get_file_info(path).type != fs.FileType.Directory:
            return []
        return self._system.get_file_info(fs.FileSelector(path))

    def text_blocks(self, key: str) -> Iterator[bytes]:
        """Stream an object in blocks, decompressing it if the key ends in ``gz``.

        Corrupt gzip data raises one of ``DECOMPRESSION_ERRORS``.
        """
        with self._system.open_input_stream(
            self._path(key), compression=None
        ) as stream:
            yield from _gunzip(stream) if key.endswith("gz") else _blocks(stream)

    def put(self, key: str, chunks: Iterable[bytes]) -> None:
        """Write an object atomically, so readers never see a partial write."""
        path = self._path(key)
        folder = posixpath.dirname(path)
        temp_path = posixpath.join(folder, f".draft-{uuid.uuid4().hex}")
        with _translate_path_errors(key):
            if self._system.get_file_info(path).type == fs.FileType.Directory:
                raise UnstorableKeyError(key)
            self._system.create_dir(folder)
            with self._system.open_output_stream(temp_path, compression=None) as output:
                for chunk in chunks:
                    output.write(chunk)
            self._system.move(temp_path, path)

    def _path(self, key: str) -> str:
        """Resolve an untrusted key, rejecting path traversal and aliases of other keys."""
        if "\0" in key or {"", ".", ".."}.intersection(key.split("/")):
            raise UnstorableKeyError(key)
        return posixpath.join(self._root, key)


def split_lines(blocks: Iterable[bytes]) -> Iterator[pa.Array]:
    """Yield batches of lines with LF or CRLF stripped. Lines with invalid UTF-8 become null."""
    buffer = []
    for block in blocks:
        end = block.rfind(b"\n") + 1
        if end:
            yield _decode_lines(b"".join((*buffer, memoryview(block)[:end])))[:-1]
            buffer = []
        buffer.append(block[end:])
    if last_line := b"".join(buffer):
        yield _decode_lines(last_line)


def _decode_lines(data: bytes) -> pa.Array:
    if b"\r" in data:
        data = data.replace(b"\r\n", b"\n")
    lines = pc.split_pattern(pa.array([data], pa.binary()), b"\n").flatten()
    try:
        return lines.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(map(_decode_or_none, lines.to_pylist()), pa.string())


def _decode_or_none(line: bytes) -> str | None:
    try:
        return line.decode()
    except UnicodeDecodeError:
        return None


def _blocks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(partial(stream.read, _BLOCK_BYTES), b"")


def _gunzip(stream: BinaryIO) -> Iterator[bytes]:
    with gzip.GzipFile(fileobj=stream, mode="rb") as gzip_file:
        yield from _blocks(gzip_file)
        if gzip_file.mtime is None:
            raise EOFError("no gzip header")


@contextmanager
def _translate_path_errors(key: str) -> Iterator[None]:
    try:
        yield
    except OSError as error:
        if error.errno not in _BAD_PATH_ERRNOS:
            raise
        raise UnstorableKeyError(key) from error


# Pickle this module by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
