"""Access to small metadata files on any file system that Spark is configured to use."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class PathStats(NamedTuple):
    """A path's recursive file count and total size, and its own modification time."""

    file_count: int
    byte_count: int
    modified_at: int


class FileStore:
    """A Hadoop file system wrapper rooted at one folder. All paths are relative to that folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(folder)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` exists and is a file."""
        return self._fs.isFile(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._matches(pattern))

    def extent(self, path: str) -> PathStats:
        """Return stats for ``path``, using a content summary to avoid fetching a file listing."""
        summary = self._fs.getContentSummary(self._path(path))
        modified_at = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return PathStats(summary.getFileCount(), summary.getLength(), modified_at)

    def read_text(self, path: str) -> str:
        """Read the entire content of a small text file."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a new text file. Fail if ``path`` already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or folder, raising ``OSError`` on failure."""
        self._fs.mkdirs(self._path(new_path).getParent())
        if not self._fs.rename(self._path(path), self._path(new_path)):
            raise OSError(f"Could not rename {path} to {new_path} in {self.uri}.")

    def claim(self, path: str, text: str) -> bool:
        """Atomically create a file containing ``text``. Return ``False`` if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.proposed"
        self.write_text(temp_path, text)
        source = self._path(temp_path)
        target = self._path(path)
        try:
            if self.uri.startswith("file:"):
                # A POSIX rename would overwrite an existing target, whereas a hard link fails.
                os.link(source.toUri().getPath(), target.toUri().getPath())
            else:
                self.rename(temp_path, path)
        except OSError:
            if self._fs.exists(target):
                return False
            raise
        finally:
            self._fs.delete(source, False)
        return True

    def discard(self, owned_path: str) -> None:
        """Delete recursively. Use only on randomly named paths the caller created in this run."""
        self._fs.delete(self._path(owned_path), True)

    @contextmanager
    def scratch_folder(self) -> Iterator[str]:
        """Yield the URI of a randomly named temporary subfolder, which is deleted on exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        try:
            yield f"{self.uri}/{name}"
        finally:
            self.discard(name)

    def _path(self, path: str):
        return self._new_path(f"{self.uri}/{path}")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or ()
