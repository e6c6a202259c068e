"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._new_path(self / name)

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._locate(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether the path exists and is a file."""
        return (
            self.exists(name) and self._files.getFileStatus(self._locate(name)).isFile()
        )

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory's entries in sorted order, excluding those Spark treats as hidden."""
        if not self.exists(name):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate(name))
        )
        return sorted(entry for entry in names if not entry.startswith((".", "_")))

    def last_match(self, glob: str) -> str | None:
        """Return the last name in sort order that matches `glob`, or None if nothing matches."""
        matches = self._files.globStatus(self._locate(glob))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def age_seconds(self, name: str) -> float:
        """Return the number of seconds since the path was last modified."""
        modified_ms = self._files.getFileStatus(
            self._locate(name)
        ).getModificationTime()
        return time.time() - modified_ms / 1_000

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 text file. The file must not already exist."""
        stream = self._files.create(self._locate(name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small text file atomically. If it exists, change nothing and return False."""
        parent, separator, _ = name.rpartition("/")
        staging_file = f"{parent}{separator}.draft-{uuid4().hex}"
        self.write_text(staging_file, text)
        created = self.rename(staging_file, name)
        if not created:
            self.remove_own(staging_file)
        return created

    def rename(self, src: str, dst: str) -> bool:
        """Rename `src` to `dst`. If `dst` exists, change nothing and return False."""
        with _RENAME_LOCK:
            if self.exists(dst):
                return False
            renamed = self._files.rename(self._locate(src), self._locate(dst))
        if not renamed and not self.exists(dst):
            raise OSError(f"could not rename {self / src} to {self / dst}")
        return renamed

    def move(self, src: str, dst: str) -> None:
        """Move `src` to `dst`, creating parent directories. Does nothing if `src` is missing."""
        if self.exists(src):
            self.create_folder(dst.rpartition("/")[0])
            with self.unless_gone(src):
                self.rename(src, dst)

    def create_folder(self, name: str) -> None:
        """Create a subdirectory and its parents if they do not exist."""
        self._files.mkdirs(self._locate(name))

    @contextmanager
    def unless_gone(self, name: str) -> Iterator[None]:
        """Suppress I/O errors if the path no longer exists, as when a concurrent job moved it."""
        try:
            yield
        except (OSError, Py4JJavaError):
            if self.exists(name):
                raise

    def remove_own(self, name: str) -> None:
        """Recursively delete a randomly named path. The caller must have created it in this run."""
        self._files.delete(self._locate(name), True)

    def create_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self.create_folder(name)
        self._files.deleteOnExit(self._locate(name))
        return self / name
