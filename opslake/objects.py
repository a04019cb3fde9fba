"""Read and write files in a directory by object key from within Spark tasks.

Spark writers generate their own file names, and Spark readers skip hidden files. Jobs that must
preserve keys use Arrow file systems instead, which support local, HDFS and cloud storage.
"""

from __future__ import annotations

import errno
import shutil
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark.sql import SparkSession

from opslake import storage

# Key segments that a file system cannot store verbatim are percent-encoded and given this prefix.
# It includes the library name so that only names written by this library are ever decoded.
ESCAPE_MARK = "%%opslake%%"
# Marks a leading chunk of a segment that exceeds the name limit; the rest is nested beneath it.
_CONTINUATION_MARK = f"{ESCAPE_MARK}+"
# Marks a file whose default name collides with an existing directory, or vice versa.
_COLLISION_MARK = f"{ESCAPE_MARK}="
_TEMP_FILE_MARK = f"{ESCAPE_MARK}!"
_MAX_NAME_BYTES, _PIECE_BYTES = 255, 240
_PATH_CONFLICT_ERRNOS = (errno.ENOTDIR, errno.EISDIR, errno.EEXIST)


class LocalObjectStore:
    """An object store backed by a directory. Keys are escaped to prevent path traversal."""

    def __init__(self, spark: SparkSession, path: str):
        self.uri = storage.qualify_path(spark, path)
        self._opened: tuple[fs.FileSystem, str] | None = None

    def put(self, key: str, content: BinaryIO) -> str | None:
        """Atomically create or replace an object, returning None on success.

        Returns an error code if the key exceeds the maximum path length (several thousand bytes).
        Any other failure is raised so that Spark retries the task.
        """
        return self.put_joined(key, [content])

    def put_joined(self, key: str, parts: Iterable[BinaryIO]) -> str | None:
        """Like ``put``, but concatenate multiple streams into one object."""
        file_system, root = self._location
        # Object store uploads are atomic; hierarchical file systems need a temp file and a rename.
        write_path = (
            f"{root}/{_TEMP_FILE_MARK}{uuid.uuid4().hex}"
            if self._has_folders
            else self.path_of(key)
        )
        if self._has_folders:
            file_system.create_dir(root)
        with file_system.open_output_stream(write_path, compression=None) as stream:
            for part in parts:
                with part:
                    shutil.copyfileobj(part, stream)
        return self._publish(write_path, key) if self._has_folders else None

    def open(self, key: str) -> BinaryIO:
        """Open an object as a seekable stream."""
        return self._location[0].open_input_file(self.path_of(key))

    def try_open(self, key: str) -> BinaryIO | None:
        """Like ``open``, but return None if the object cannot be opened."""
        try:
            return self.open(key)
        except OSError:
            return None

    def get(self, key: str) -> bytes | None:
        """Return an object's content, or None if it cannot be read."""
        try:
            with self.open(key) as stream:
                return stream.read()
        except OSError:
            return None

    def children(self, prefix: str) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield (key, file info) for each direct child of ``prefix`` (empty or ending in ``/``)."""
        file_system, root = self._location
        pending_dirs = [
            (self.path_of(prefix[:-1], fs.FileType.Directory) if prefix else root, "")
        ]
        while pending_dirs:
            directory, segment_prefix = pending_dirs.pop()
            for entry in file_system.get_file_info(
                fs.FileSelector(directory, allow_not_found=True)
            ):
                name = entry.base_name
                if name.startswith(_CONTINUATION_MARK):
                    pending_dirs.append(
                        (
                            entry.path,
                            segment_prefix + name.removeprefix(_CONTINUATION_MARK),
                        )
                    )
                elif not name.startswith(ESCAPE_MARK):
                    yield prefix + name, entry
                elif not name.startswith(_TEMP_FILE_MARK):
                    last_chunk = name.removeprefix(_COLLISION_MARK).removeprefix(
                        ESCAPE_MARK
                    )
                    yield prefix + unquote(segment_prefix + last_chunk), entry

    def path_of(self, key: str, file_type: fs.FileType = fs.FileType.File) -> str:
        """Resolve a key to its existing file or directory path, or to where it would be created."""
        file_system, path = self._location
        *parents, basename = key.split("/")
        for segment, expected_type in [
            *((name, fs.FileType.Directory) for name in parents),
            (basename, file_type),
        ]:
            default_path = f"{path}/{segment if _is_safe_segment(segment) else _escape_segment(segment, ESCAPE_MARK)}"
            actual_type = (
                file_system.get_file_info(default_path).type
                if self._has_folders
                else expected_type
            )
            is_available = actual_type in (expected_type, fs.FileType.NotFound)
            path = (
                default_path
                if is_available
                else f"{path}/{_escape_segment(segment, _COLLISION_MARK)}"
            )
        return path

    def _publish(self, temp_path: str, key: str) -> str | None:
        """Move a temp file to its final path, retrying if another task causes a path conflict."""
        file_system, path = self._location[0], None
        while True:
            previous_path = path
            try:
                path = self.path_of(key)
                file_system.create_dir(path.rpartition("/")[0])
                file_system.move(temp_path, path)
                return None
            except OSError as error:
                if error.errno in _PATH_CONFLICT_ERRNOS and path != previous_path:
                    continue
                file_system.delete_file(temp_path)
                if error.errno == errno.ENAMETOOLONG:
                    return "unwritable_key"
                raise

    @property
    def _has_folders(self) -> bool:
        return self._location[0].type_name in ("local", "hdfs")

    @property
    def _location(self) -> tuple[fs.FileSystem, str]:
        self._opened = self._opened or locate(self.uri)
        return self._opened


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest.removeprefix("//")
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def _is_safe_segment(segment: str) -> bool:
    is_special = (
        segment in ("", ".", "..") or "\0" in segment or segment.startswith(ESCAPE_MARK)
    )
    return not is_special and len(segment.encode()) <= _MAX_NAME_BYTES


def _escape_segment(segment: str, marker: str) -> str:
    encoded = quote(segment)
    *leading_chunks, last_chunk = (
        encoded[start : start + _PIECE_BYTES]
        for start in range(0, len(encoded) + 1, _PIECE_BYTES)
    )
    return "/".join(
        [*(_CONTINUATION_MARK + chunk for chunk in leading_chunks), marker + last_chunk]
    )
