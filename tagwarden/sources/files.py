"""File utilities for any file system that Spark can access."""

from __future__ import annotations

import re
from hashlib import sha256
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Spark part file names are unique, so the name alone identifies the content.
_PART_FILE_PATTERN = re.compile(r"/part-\d+-[0-9a-f-]{36}[^/]*$")


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List entry names, fetched from the JVM in bulk. Returns an empty list if the directory does not exist."""
        if not self.exists():
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._entry(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        """Return this path's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def claim(self, name: str, text: str) -> bool:
        """Atomically write `text` under `name` if absent, and return whether the stored value equals `text`.

        The text is written to a staging directory, which is then renamed. Unlike a file rename, a directory
        rename never overwrites a non-empty destination.
        """
        if not self.holds(name):
            staging_dir = f".draft-{uuid4().hex}"
            stream = self._files.create(self._entry(f"{staging_dir}/text"))
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()
            self._files.rename(self._entry(staging_dir), self._entry(name))
        return self.claimed(name) == text

    def claimed(self, name: str) -> str:
        """Read the text that `claim` wrote under this name."""
        stream = self._files.open(self._entry(f"{name}/text"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _entry(self, name: str) -> object:
        return self._new_path(self._path, name)


class TemporaryFolder(Folder):
    """A randomly named temporary directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def files_fingerprint(df: DataFrame) -> str:
    """Return a digest that changes when an input file of `df` is added, removed or rewritten."""
    digest = sha256()
    for path in sorted(df.inputFiles()):
        digest.update(path.rpartition("/")[2].encode())
        if not _PART_FILE_PATTERN.search(path):
            file = Folder(df.sparkSession, unquote(path))
            digest.update(f" {file.size()} {file.modified_at()} ".encode())
    return digest.hexdigest()
