"""Lightweight file operations on any file system that Spark is configured for."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The partition directory value that Spark uses for nulls and empty strings.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class SharedPath:
    """A path backed by the Hadoop FileSystem API. Used for commit markers and directory swaps, never for data I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI. A path without a scheme resolves to the cluster's default file system."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def usage(self) -> tuple[int, int]:
        """Return the count and total size in bytes of the files at or under this path."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def make_directory(self) -> None:
        self._fs.mkdirs(self._path)

    @contextmanager
    def temporary_directory(self) -> Iterator["SharedPath"]:
        """Create a uniquely named subdirectory and delete it on exit."""
        temp_dir = self / f"temporary-{uuid.uuid4().hex}"
        temp_dir.make_directory()
        try:
            yield temp_dir
        finally:
            temp_dir._fs.delete(temp_dir._path, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write `text` to a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a file atomically. With concurrent writers, one succeeds and the others get a FileExistsError.

        Requires either a rename that never overwrites its target (HDFS) or hard links (local and mounted disks).
        """
        folder, _, name = self._text.rpartition("/")
        temp_file = SharedPath(self._spark, f"{folder}/_{name}-{uuid.uuid4().hex}.tmp")
        temp_file.create_text(text)
        try:
            if self._fs.getUri().getScheme() == "file":
                os.link(
                    *[
                        path._fs.makeQualified(path._path).toUri().getPath()
                        for path in (temp_file, self)
                    ]
                )
            else:
                temp_file.move_to(self)
        finally:
            temp_file._fs.delete(temp_file._path, False)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise (FileExistsError if target.exists() else OSError)(
                f"could not move {self} to {target}"
            )
