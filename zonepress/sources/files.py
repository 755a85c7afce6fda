"""Read and write small control files on any file system that Spark is configured for."""

from __future__ import annotations

import os
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Relative names are resolved against it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        folder = self._path_class(path)
        self._system = folder.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._folder = self._system.makeQualified(folder)

    def _path(self, name: str):
        return self._path_class(self._folder, name)

    def resolve(self, name: str) -> str:
        return self._path(name).toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def last(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a glob pattern, or ``None`` if there is no match."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def entries(self) -> list[str]:
        """List the paths in the folder, or its own path if it is a file, fetching them from the JVM in one batch."""
        apache = self._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._folder)
        )
        path_iterator = apache.commons.collections4.IteratorUtils.getIterator(paths)
        joined = apache.commons.lang3.StringUtils.join(path_iterator, "\0")
        return joined.split("\0") if joined else []

    def file_status(self, name: str) -> tuple[datetime, int] | None:
        """Return a file's modification time and length, or ``None`` for a folder."""
        status = self._system.getFileStatus(self._path(name))
        modified_at = datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)
        return (modified_at, status.getLen()) if status.isFile() else None

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or folder, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path(name)).getLength()
            if self.exists(name)
            else 0
        )

    def read(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Atomically create a file with the given text. If concurrent runs create the same file, only one succeeds."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._system.getScheme() == "file":
                # A local rename would overwrite another run's file, whereas a hard link fails if the target exists.
                os.link(
                    *(
                        self._path(file_name).toUri().getPath()
                        for file_name in (temp_name, name)
                    )
                )
            elif not self._system.rename(self._path(temp_name), self._path(name)):
                raise FileExistsError(
                    f"{self.resolve(name)} was written by another run"
                )
        finally:
            self._system.delete(self._path(temp_name), False)
