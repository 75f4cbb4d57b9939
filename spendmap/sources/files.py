"""Utilities for listing and moving files on any storage backend Spark is configured for."""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

# Moves are I/O-bound storage calls, so many can run concurrently.
PARALLEL_MOVES = 16

_FILE_SIZE_SAMPLE_COUNT = 16
_HIDDEN_PREFIXES = ("_", ".")


class FileEntry(NamedTuple):
    """A file or directory matched by a glob pattern."""

    path: str
    size: int

    @property
    def name(self) -> str:
        """The base name of the path."""
        return posixpath.basename(self.path)


def unique_name() -> str:
    """Generate a unique name for use in file names and SQL identifiers."""
    return uuid.uuid4().hex[:16]


class Files:
    """Wrapper around the Hadoop ``FileSystem`` for ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: set[str] = set()

    @property
    def is_local(self) -> bool:
        """Whether this is a locally mounted file system rather than a storage service."""
        return self._fs.getUri().getScheme() == "file"

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[FileEntry]:
        """Return matching entries sorted by path, excluding hidden ones that readers skip."""
        return sorted(self.listing(pattern))

    def listing(self, pattern: str) -> Iterator[FileEntry]:
        """Evaluate a glob immediately, but fetch its non-hidden entries lazily from the JVM."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        entries = (
            FileEntry(status.getPath().toString(), status.getLen())
            for status in statuses
        )
        return (
            entry for entry in entries if not entry.name.startswith(_HIDDEN_PREFIXES)
        )

    def estimate_size(self, pattern: str) -> int | None:
        """Estimate total bytes from a sample of matches; return None if no visible file matches.

        The listing stays in the JVM, so the number of Py4J calls does not grow with the file count.
        """
        statuses = self._fs.globStatus(self._path(pattern)) or []
        count = len(statuses)
        if all(
            statuses[i].getPath().getName().startswith(_HIDDEN_PREFIXES)
            for i in range(count)
        ):
            return None
        sample_indices = range(0, count, math.ceil(count / _FILE_SIZE_SAMPLE_COUNT))
        return (
            sum(statuses[i].getLen() for i in sample_indices)
            * count
            // len(sample_indices)
        )

    def is_filled(self, directory: str) -> bool:
        """Return whether a directory has a non-hidden entry, stopping at the first match."""
        entries = self._fs.listStatusIterator(self._path(directory))
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(_HIDDEN_PREFIXES):
                return True
        return False

    def starts_with(self, path: str, prefix: bytes) -> bool:
        """Return whether a file's contents start with ``prefix``."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readNBytes(len(prefix))) == prefix

    def parts(self, path: str) -> list[FileEntry]:
        """List the file at ``path``, or its part files if it is a directory. Raise if missing."""
        if not self.exists(path):
            raise FileNotFoundError(f"There is no file or folder at {path}.")
        is_dir = self._fs.getFileStatus(self._path(path)).isDirectory()
        return self.glob(f"{path}/*" if is_dir else path)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file idempotently: repeating a completed move is a no-op."""
        if not self.exists(source) and self.exists(target):
            return
        self.make_folder(posixpath.dirname(target))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}.")

    def move_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Run independent ``(source, target)`` moves in parallel."""
        with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
            list(pool.map(lambda pair: self.move(*pair), moves))

    def set_modified(self, path: str, epoch_seconds: int) -> None:
        """Set a file's modification time."""
        self._fs.setTimes(self._path(path), epoch_seconds * 1000, -1)

    def write_note(self, path: str, text: str = "") -> None:
        """Write a small text file atomically by renaming a temporary file."""
        temp_path = f"{posixpath.dirname(path)}/_draft-{unique_name()}"
        stream = self._fs.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_note(self, path: str) -> str:
        """Read a file written by ``write_note``."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def require_only(self, directory: str, prefix: str) -> None:
        """Guard against overwriting unrelated data: raise if a visible entry lacks ``prefix``."""
        for entry in self.glob(f"{directory}/*"):
            if not entry.name.startswith(prefix):
                raise FileExistsError(
                    f"Will not replace {directory}, which holds {entry.name}."
                )

    def new_own_folder(self, parent: str) -> str:
        """Return a unique working directory path and track it as owned by this instance."""
        directory = f"{parent}/{unique_name()}"
        self._own_folders.add(directory)
        return directory

    def discard_if_own(self, directory: str) -> None:
        """Delete a directory only if it came from this instance's ``new_own_folder``."""
        if directory in self._own_folders:
            self._own_folders.remove(directory)
            self._fs.delete(self._path(directory), True)
