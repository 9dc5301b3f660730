"""Directory operations that Spark's readers and writers lack, for any Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Published outputs are moved here when a new version replaces them.
RETIRED_DIR = "_retired"
_STAGING_DIR = "_staging"

# Paths created by this process. It never deletes a path that it did not create.
_OWN: set[str] = set()


class Folder:
    """A directory on the file system resolved from its path: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_hadoop = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._to_hadoop(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry in this directory."""
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._locate(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._locate(pattern)) or []
        return sorted(
            "/".join(str(match.getPath()).split("/")[-depth:]) for match in matches
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Rename an entry within this directory, raising ``FileExistsError`` if ``dst`` exists."""
        if self.holds(dst):
            raise FileExistsError(self.child(dst))
        self._fs.mkdirs(self._locate(dst).getParent())
        if not self._fs.rename(self._locate(src), self._locate(dst)):
            raise OSError(f"cannot rename {self.child(src)} to {dst}")

    def claim(self, name: str) -> bool:
        """Register a subdirectory that the caller is about to create as owned by this process.

        Return False without registering it if the path already exists.
        """
        is_available = not self.holds(name)
        if is_available:
            _OWN.add(self.child(name))
        return is_available

    def swap_in(self, staging_name: str, name: str) -> None:
        """Rename a staging directory to ``name``, moving any existing one under ``RETIRED_DIR``."""
        if self.holds(name):
            archive_dir = f"{RETIRED_DIR}/{uuid.uuid4().hex}"
            if self.child(name) in _OWN:
                self.claim(archive_dir)
            self.rename(name, f"{archive_dir}/{name}")
        self.claim(name)
        self.rename(staging_name, name)

    def leftovers(self) -> list[str]:
        """Return the paths of retired outputs and of staging directories left by killed jobs."""
        return list(
            map(
                self.child,
                self.names(f"{RETIRED_DIR}/*") + self.names(f"{_STAGING_DIR}-*"),
            )
        )

    def remove_if_own(self) -> bool:
        """Delete this directory if this process created it, and return whether it was deleted."""
        is_owned = self.path in _OWN
        _OWN.discard(self.path)
        return is_owned and self._fs.delete(self._to_hadoop(self.path), True)

    def temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted when the application exits, and return its path."""
        name = self._make_unique(prefix)
        self._fs.deleteOnExit(self._locate(name))
        return self.child(name)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a hidden staging directory and yield its name, deleting what remains on exit."""
        name = self._make_unique(_STAGING_DIR)
        try:
            yield name
        finally:
            self._fs.delete(self._locate(name), True)

    def _make_unique(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        try:
            created = self._fs.mkdirs(self._locate(name))
        except Py4JJavaError as error:
            raise OSError(f"cannot write to {self.path}") from error
        if not created:
            raise OSError(f"cannot write to {self.path}")
        return name

    def _locate(self, name: str):
        return self._to_hadoop(self.child(name))
